"""Column profiles of raw tables, for checking deliveries before they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls, missing values, distinct values and greatest length of every column.

    Each value is first counted, which Spark combines before the shuffle, so a
    frequent value or a wide table costs one task no more than a rare one. A
    struct gives a row per field. ``no_value`` counts texts that are empty or ``\\N``.
    """
    columns = []
    for field in df.schema:
        inner = field.dataType.fields if isinstance(field.dataType, StructType) else [None]
        for part in inner:
            name = f"{field.name}.{part.name}" if part else field.name
            kind = (part or field).dataType
            value = F.col(field.name)[part.name] if part else F.col(field.name)
            if isinstance(kind, (FloatType, DoubleType)):
                value = value + F.lit(0.0)  # 0.0 and -0.0 are one value
            columns.append((name, isinstance(kind, StringType), value.cast("string")))
    cells = F.array(*[F.struct(F.lit(name).alias("column_name"), F.lit(is_text).alias("is_text"), value.alias("value"))
                      for name, is_text, value in columns])
    counted = df.select(F.inline(cells)).groupBy("column_name", "is_text", "value").agg(F.count(F.lit(1)).alias("n"))
    # A table without rows has its columns, too.
    every = df.sparkSession.createDataFrame([(name, is_text, None, 0) for name, is_text, _ in columns], counted.schema)
    missing = F.col("is_text") & F.col("value").isin("", "\\N")
    return (counted.unionByName(every).groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(missing, F.col("n")).otherwise(0)).alias("no_value"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(F.col("is_text"), F.length("value"))).alias("longest"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "no_value", "distinct_values", "longest"))

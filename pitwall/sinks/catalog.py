"""Catalog definitions: layer databases, raw tables over files, views.

Every table name used by the jobs is qualified with its database, so no
job depends on the session's current database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.sources.schemas import RAW_LAYOUT, raw_schema


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_layer_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a layer's database if it is missing."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(name)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def reset_layer_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Drop a database with its table definitions and create it again.

    Only definitions go: dropping a managed table would delete its files, so a
    database that holds one is left as it is and an error names the table.
    """
    if spark.catalog.databaseExists(name):
        managed = [t.name for t in spark.catalog.listTables(name) if t.tableType == "MANAGED"]
        if managed:
            raise ValueError(f"{name} holds managed tables, whose files would be lost: {managed}")
    spark.sql(f"DROP DATABASE IF EXISTS {_quote(name)} CASCADE")
    create_layer_database(spark, name, location)


def register_table(spark: SparkSession, table: str, path: str, fmt: str,
                   schema: StructType | None = None, **options: str) -> DataFrame:
    """(Re)define a table over existing files, with a declared schema."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    kwargs = dict(options)
    if schema is not None:
        return spark.catalog.createTable(table, path=path, source=fmt, schema=schema, **kwargs)
    return spark.catalog.createTable(table, path=path, source=fmt, **kwargs)


def register_raw_file_table(spark: SparkSession, table: str, root: str, name: str,
                            delivered: bool = True) -> None:
    """(Re)define a table over a raw CSV or JSON dataset where it lies, with its declared schema.

    The table spans the dated folders under ``root``, those added later too. Replacing
    the definition leaves the files alone. A dataset that was not ``delivered`` yet
    is a table without files.
    """
    layout = RAW_LAYOUT[name]
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in raw_schema(name))
    options = ", ".join(f"'{key}' '{value}'" for key, value in layout.options)
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    spark.sql(f"CREATE TABLE {_quote(table)} ({columns}) USING {layout.fmt}"
              + (f" OPTIONS ({options})" if options else "")
              + (f" LOCATION '{root}/*/{layout.location}'" if delivered else ""))


def replace_table_as_select(spark: SparkSession, table: str, df: DataFrame,
                            fmt: str = "parquet", path: str | None = None) -> None:
    """Drop a table and store a query result under its name."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    writer = df.write.format(fmt).mode("overwrite")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def temp_view(df: DataFrame, name: str) -> DataFrame:
    """Name a query for the session."""
    df.createOrReplaceTempView(name)
    return df


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Columns, format, partitioning and location of a table."""
    return spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(table)}")

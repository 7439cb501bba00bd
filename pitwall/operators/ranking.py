"""Ranks over a whole table without a task that sorts it whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_descending(df: DataFrame, column: str, name: str = "rank") -> DataFrame:
    """Adds the rank by ``column``, greatest first; ties share a rank and leave gaps.

    Rows are dealt to tasks by ranges of ``column``, which keeps ties together. Each
    task ranks its own range, and the sizes of the ranges before it are added: one
    number per task reaches the driver. The dealt rows are checkpointed, so that
    both steps see the same ranges.
    """
    spark = df.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = (df.repartitionByRange(tasks, F.desc(column)).withColumn("_range", F.spark_partition_id()).checkpoint())
    before, total = [], 0
    for number, size in sorted(dealt.groupBy("_range").count().collect()):
        before.append((number, total))
        total += size
    offsets = spark.createDataFrame(before, "_range int, _before bigint")
    own = F.rank().over(Window.partitionBy("_range").orderBy(F.desc(column)))
    return (dealt.withColumn(name, own).join(F.broadcast(offsets), "_range")
            .withColumn(name, (F.col(name) + F.col("_before")).cast("int")).drop("_range", "_before"))

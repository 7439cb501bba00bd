"""Versions of dimension rows: what changed between dated full snapshots, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.schemas import DELIVERY_COLUMN


def dimension_versions(snapshots: DataFrame, key: str) -> DataFrame:
    """One row for each run of consecutive snapshots in which an id's values stay the same.

    Returns the columns of ``snapshots`` but the delivery date, and

    * ``valid_from``: date of the run's first snapshot; ``valid_to``: date of the
      snapshot after its last, null if there is none;
    * ``changed``: names of the columns that differ from the id's previous version,
      in byte order; empty for its first.

    The versions with ``valid_from <= d < valid_to``, or no ``valid_to``, are the
    snapshot of date d. Null equals null. An id has one row per snapshot, so the
    windows stay as short as the list of deliveries.
    """
    names = [name for name in snapshots.columns if name not in (key, DELIVERY_COLUMN)]
    dates = snapshots.agg(F.sort_array(F.collect_set(DELIVERY_COLUMN))).scalar()
    by_id = Window.partitionBy(key).orderBy("_number")
    numbered = snapshots.withColumn("_dates", dates).withColumn("_number", F.array_position("_dates", F.col(DELIVERY_COLUMN)))
    before = numbered.withColumn("_before", F.lag(F.struct("_number", *names)).over(by_id))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(name).eqNullSafe(F.col("_before")[name]), F.lit(name)) for name in sorted(names, key=str.encode)]))
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(differing)
    starts = first | (F.col("_before._number") + 1 < F.col("_number")) | (F.size("_changed") > 0)
    versions = (before.withColumn("_changed", changed).withColumn("_version", F.sum(starts.cast("int")).over(by_id))
                .groupBy(key, "_version").agg(
                    F.min_by(F.struct(*names, F.col("_changed").alias("_changed")), "_number").alias("_values"),
                    F.min(DELIVERY_COLUMN).alias("valid_from"),
                    F.max("_number").alias("_last"), F.first("_dates").alias("_dates")))
    return versions.select(key, *[F.col("_values")[name].alias(name) for name in names], "valid_from",
                           F.get("_dates", F.col("_last").cast("int")).alias("valid_to"), F.col("_values._changed").alias("changed"))

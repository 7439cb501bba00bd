"""Fact loads that hold back incomplete redeliveries.

A later delivery of a race replaces it as a whole, so a partial one, even a single stray
row, would lose the rest. Here it only does so if it has every key of the stored rows;
otherwise its rows go to a quarantine table and the stored race stays.

What a delivery may replace is decided and stored first, then applied. A load that
stopped anywhere is completed by running it again, and a finished one changes nothing
but audit stamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators.conform import conform_batch
from pitwall.plans.incremental import load_fact_batch
from pitwall.plans.layout import Layout
from pitwall.sinks.writers import overwrite_partitions_table, read_partitions
from pitwall.sources.deliveries import DeliveryTables, collect_delivery_dates

#: What tells the rows of a race apart in each fact table.
KEYS = {
    "results": ["result_id"], "qualifying": ["qualify_id"],
    "pit_stops": ["driver_id", "stop"], "lap_times": ["driver_id", "lap"],
}
DECISIONS = "load_decisions"


def compare_keys(stored: DataFrame, delivered: DataFrame, keys: list[str]) -> DataFrame:
    """For each delivered race: is it the ``first`` delivery, and how many keys are ``missing`` and ``added``.

    Keys with a null part do not count, repeated ones count once.
    """
    races = delivered.select("race_id").distinct()
    held = stored.join(races, "race_id", "left_semi")
    sides = [df.select("race_id", *keys, F.lit(side).alias("side")) for df, side in ((held, "stored"), (delivered, "delivered"))]
    is_key = F.lit(True)
    for key in keys:
        is_key = is_key & F.col(key).isNotNull()
    has = lambda side: F.max(F.col("side") == side)
    # Rows without a key still show that the race is stored.
    found = sides[0].unionByName(sides[1]).groupBy("race_id", *keys).agg(has("stored").alias("old"), has("delivered").alias("new"))
    return found.groupBy("race_id").agg(
        (~F.max("old")).alias("first"), F.count_if(is_key & F.col("old") & ~F.col("new")).alias("missing"),
        F.count_if(is_key & F.col("new") & ~F.col("old")).alias("added"))


def load_guarded(raw: DeliveryTables, name: str, file_date: str, data_source: str, layout: Layout, stamp=None) -> None:
    """Load one delivery of a fact table, race by race, or hold it back."""
    spark = raw.spark
    rows = conform_batch(raw.at(name, file_date).where("raceId is not null"), name, file_date, data_source, stamp)
    table, decisions = layout.processed_table(name), layout.processed_table(DECISIONS)
    if not spark.catalog.tableExists(table):
        load_fact_batch(raw, name, "", data_source, layout, stamp)  # no delivery has this date: creates the table
    decided = spark.catalog.tableExists(decisions) and not spark.table(decisions).where(
        (F.col("dataset") == name) & (F.col("file_date") == file_date)).isEmpty()
    if not decided:
        schema = StructType([rows.schema[column] for column in ("race_id", *KEYS[name])])
        held = read_partitions(spark, layout.processed_path(name), schema, "race_id", layout.fmt, rows.select("race_id").distinct())
        found = compare_keys(held, rows, KEYS[name])
        overwrite_partitions_table(
            found.select("race_id", "first", "missing", "added", (F.col("first") | (F.col("missing") == 0)).alias("replaced"),
                         F.lit(name).alias("dataset"), F.lit(file_date).alias("file_date")),
            decisions, ["dataset", "file_date"], layout.fmt, layout.processed_path(DECISIONS))
    verdict = spark.table(decisions).where((F.col("dataset") == name) & (F.col("file_date") == file_date))
    overwrite_partitions_table(rows.join(verdict.where("replaced"), "race_id", "left_semi"), table, ["race_id"], layout.fmt)
    overwrite_partitions_table(rows.join(verdict.where("not replaced"), "race_id", "left_semi"), f"{table}_quarantine",
                               ["file_date", "race_id"], layout.fmt, f"{layout.processed_path(name)}_quarantine")


def guarded_load(raw: DeliveryTables, data_source: str, layout: Layout,
                 facts: tuple[str, ...] = tuple(KEYS)) -> DataFrame:
    """Load all deliveries of the facts in date order.

    Returns a row for each race delivered again: ``dataset, race_id, file_date, missing,
    added, replaced``.
    """
    for name in facts:
        for file_date in collect_delivery_dates(raw.read(name)):
            load_guarded(raw, name, file_date, data_source, layout)
    return raw.spark.table(layout.processed_table(DECISIONS)).where("not first").select(
        "dataset", "race_id", "file_date", "missing", "added", "replaced")

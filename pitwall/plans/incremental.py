"""Incremental loads: apply one dated delivery to both layers.

For delivery ``D`` with data source ``S``:

1. each dimension snapshot of D is written to its own dated folder and the
   processed table is pointed at it (earlier snapshots stay readable);
2. each fact table gets D's rows by replacing only the ``race_id``
   partitions D contains;
3. the presentation race results of D (D's results joined to D's
   snapshots) replace their ``race_id`` partitions;
4. driver and team standings are recomputed for the seasons D touched,
   from all rows of those seasons, replacing only those ``race_year``
   partitions (a season that lost its last race becomes empty);
5. the scored finishes are rebuilt in full from the processed tables.

Every stored dataset is a catalog table, created on first use with its
declared schema, also when a delivery has no rows for it.

Every step overwrites exactly what it owns, so any step can run again:
after a stop anywhere, even mid-write, running the same delivery again
gives the same stored state as one clean run. There is no transaction
across tables; recovery is re-running the delivery. Deliveries must be
applied in date order: the last write of a race wins, whatever its date.
"""

from __future__ import annotations

import datetime as _dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.columns import audit_clock
from pitwall.operators.conform import conform_batch
from pitwall.operators.dominance import score_finishes
from pitwall.operators.enrich import RACE_RESULT_COLUMNS, join_enriched
from pitwall.operators.standings import CONSTRUCTOR, DRIVER, STANDINGS_COLUMNS, delivery_seasons, refresh_seasons
from pitwall.plans.layout import Layout
from pitwall.sinks.catalog import create_layer_database
from pitwall.sinks.writers import read_partitions, refresh_partitions, store_partitions, write_path, write_table
from pitwall.sources.deliveries import DeliveryTables, check_file_date
from pitwall.sources.schemas import DIMENSIONS, FACTS, raw_schema

SNAPSHOT_STEPS = [f"snapshot_{name}_batch" for name in
                  ("circuits", "constructors", "drivers", "races")]
FACT_STEPS = [f"load_{name}_batch" for name in FACTS]
PRESENTATION_STEPS = ["race_results_batch", "refresh_driver_standings_seasons",
                      "refresh_constructor_standings_seasons", "calculated_race_results"]
STEPS = SNAPSHOT_STEPS + FACT_STEPS + PRESENTATION_STEPS

_STEP_DATASET = {f"snapshot_{n}_batch": n for n in DIMENSIONS}
_STEP_DATASET.update({f"load_{n}_batch": n for n in FACTS})


class Stored(NamedTuple):
    """A stored dataset: its folder, the schema it was written with, its table if it has one, and whether each race has a folder."""

    path: str
    schema: StructType
    table: str | None = None
    by_race: bool = False

    def only(self, *columns: str) -> "Stored":
        """The same dataset, read with these columns."""
        return self._replace(schema=StructType([self.schema[name] for name in columns]))


def read_stored(spark: SparkSession, layout: Layout, where: Stored) -> DataFrame:
    """Read a stored dataset back with its written types and column order.

    For a folder without a table, the explicit schema keeps partition columns
    at their written type (``race_id`` stays BIGINT instead of being inferred
    from folder names).
    """
    if where.by_race:
        return read_partitions(spark, where.path, where.schema, "race_id", layout.fmt)
    df = spark.table(where.table) if where.table else layout.read(spark, where.path, where.schema)
    return df.select(*where.schema.fieldNames())


# Presentation folders of the incremental layout.
RACE_RESULTS = "race_results"
STANDINGS = {DRIVER: "driver_standings", CONSTRUCTOR: "constructor_standings"}
SCORED = "calculated_race_results"


def read_races(spark: SparkSession, layout: Layout, name: str, *columns: str) -> DataFrame:
    """These columns of a fact table or of the race results, as stored by race."""
    path, table = ((layout.presentation_path(name), layout.presentation_table(name)) if name == RACE_RESULTS
                   else (layout.processed_path(name), layout.processed_table(name)))
    return read_stored(spark, layout, Stored(path, spark.table(table).schema, table, by_race=True).only(*columns))


def snapshot_batch(raw: DeliveryTables, name: str, file_date: str, data_source: str,
                   layout: Layout, stamp=None, register: bool = True) -> Stored:
    """Write D's snapshot of a dimension to its dated folder; point the table at it."""
    df = conform_batch(raw.at(name, file_date), name, file_date, data_source, stamp)
    path = layout.snapshot_path(name, file_date)
    parts = ["race_year"] if name == "races" else None
    if not register:
        write_path(df, path, layout.fmt, parts)
        return Stored(path, df.schema)
    create_layer_database(raw.spark, layout.processed_db, layout.processed)
    write_table(df, layout.processed_table(name), layout.fmt, parts, path)
    return Stored(path, df.schema, layout.processed_table(name))


def load_fact_batch(raw: DeliveryTables, name: str, file_date: str, data_source: str,
                    layout: Layout, stamp=None, register: bool = True) -> Stored:
    """Replace the race partitions of a fact table that delivery D contains."""
    rows = raw.at(name, file_date).filter(F.col("raceId").isNotNull())
    df = conform_batch(rows, name, file_date, data_source, stamp)
    table = layout.processed_table(name) if register else None
    if register:
        create_layer_database(raw.spark, layout.processed_db, layout.processed)
    store_partitions(df, layout.processed_path(name), ["race_id"], layout.fmt, table)
    return Stored(layout.processed_path(name), df.schema, table, by_race=True)


def batch_schema(spark: SparkSession, name: str) -> StructType:
    """Schema of a dataset as a dated batch stores it (no job runs)."""
    empty = spark.createDataFrame([], raw_schema(name, with_delivery=True))
    return conform_batch(empty, name, "0000-00-00", "").schema


def read_processed(spark: SparkSession, layout: Layout, name: str, *columns: str) -> DataFrame:
    """A processed fact table, typed as written (``race_id`` stays BIGINT); all columns or those named."""
    where = Stored(layout.processed_path(name), batch_schema(spark, name), by_race=True)
    return read_stored(spark, layout, where.only(*columns) if columns else where)


def _snapshot(spark: SparkSession, layout: Layout, name: str, file_date: str) -> DataFrame:
    return read_stored(spark, layout, Stored(layout.snapshot_path(name, file_date),
                                             batch_schema(spark, name)))


def batch_rows_from_processed(spark: SparkSession, layout: Layout, file_date: str,
                              stamp=None, results: DataFrame | None = None) -> DataFrame:
    """Presentation rows of D from the processed layer.

    D's results (now stored under the races D replaced) joined to D's
    dimension snapshots on the same keys as the full enrichment. The caller
    may pass D's conformed results, exactly the rows just stored, which
    spares listing every race partition of the processed table.
    """
    stamp = audit_clock() if stamp is None else stamp
    if results is None:
        results = read_processed(spark, layout, "results")
    results = (results.filter(F.col("file_date") == F.lit(file_date))
               .select("race_id", "driver_id", "constructor_id", "grid", "position",
                       "fastest_lap", F.col("time").alias("race_time"), "points", "file_date"))
    races = _snapshot(spark, layout, "races", file_date).select(
        "race_id", "race_year", "circuit_id", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), F.lit(file_date).alias("file_date"))
    circuits = _snapshot(spark, layout, "circuits", file_date).select(
        "circuit_id", F.col("location").alias("circuit_location"), "file_date")
    drivers = _snapshot(spark, layout, "drivers", file_date).select(
        "driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
        F.col("nationality").alias("driver_nationality"), "file_date")
    teams = _snapshot(spark, layout, "constructors", file_date).select(
        "constructor_id", F.col("name").alias("team"), "file_date")
    joined = join_enriched(results, races, circuits, drivers, teams, same_delivery=True)
    return joined.select(*RACE_RESULT_COLUMNS[:-1], stamp.alias("created_date"))


def _presented(layout: Layout, name: str, df: DataFrame, register: bool) -> Stored:
    if register:
        create_layer_database(df.sparkSession, layout.presentation_db, layout.presentation)
    return Stored(layout.presentation_path(name), df.schema,
                  layout.presentation_table(name) if register else None)


def write_race_results(batch_rows: DataFrame, layout: Layout, register: bool = True) -> Stored:
    """Replace the race partitions of the presentation race results."""
    where = _presented(layout, RACE_RESULTS, batch_rows, register)._replace(by_race=True)
    store_partitions(batch_rows, where.path, ["race_id"], layout.fmt, where.table)
    return where


def refresh_standings(race_results: DataFrame, seasons: DataFrame, entity: str, layout: Layout,
                      register: bool = True) -> Stored:
    """Recompute the given seasons (column ``season``) and replace only their partitions."""
    df = refresh_seasons(race_results, seasons, entity)
    where = _presented(layout, STANDINGS[entity], df, register)
    refresh_partitions(df, seasons.select("season"), where.path, "race_year", layout.fmt, where.table)
    return where


def rebuild_scored(spark: SparkSession, layout: Layout, file_date: str,
                   register: bool = True) -> Stored:
    """Rebuild the scored finishes in full from the processed tables after D."""
    results = read_processed(spark, layout, "results", "race_id", "driver_id", "constructor_id", "position", "points")
    drivers = _snapshot(spark, layout, "drivers", file_date)
    teams = _snapshot(spark, layout, "constructors", file_date)
    races = _snapshot(spark, layout, "races", file_date)
    df = score_finishes(results, drivers, teams, races)
    where = _presented(layout, SCORED, df, register)
    if register:
        write_table(df, where.table, layout.fmt, path=where.path)
    else:
        write_path(df, where.path, layout.fmt)
    return where


def incremental_load(raw: DeliveryTables, file_date: str, data_source: str, layout: Layout,
                     clock: _dt.datetime | None = None, stop_after: str | None = None,
                     register: bool = True) -> DataFrame:
    """Apply delivery D to both layers; returns ``(dataset, rows)`` per stored dataset.

    A missing or malformed date is rejected before anything is written.
    ``stop_after`` names the last step to run, for running the ingestion
    alone or a planned partial run; running the delivery again completes it.
    """
    check_file_date(file_date)
    if stop_after is not None and stop_after not in STEPS:
        raise ValueError(f"unknown step {stop_after!r}")
    spark = raw.spark
    stamp = audit_clock(clock or _dt.datetime.now(_dt.timezone.utc))
    seasons = delivery_seasons(raw.read("races"), raw.at("results", file_date), file_date)
    stored: dict[str, Stored] = {}
    results = None
    for step in STEPS:
        name = _STEP_DATASET.get(step)
        if step in SNAPSHOT_STEPS:
            stored[step] = snapshot_batch(raw, name, file_date, data_source, layout, stamp,
                                          register)
        elif step in FACT_STEPS:
            stored[step] = load_fact_batch(raw, name, file_date, data_source, layout, stamp,
                                           register)
        elif step == "race_results_batch":
            delivered = conform_batch(raw.at("results", file_date)
                                      .filter(F.col("raceId").isNotNull()),
                                      "results", file_date, data_source, stamp)
            rows = batch_rows_from_processed(spark, layout, file_date, stamp, delivered)
            stored[step] = write_race_results(rows, layout, register)
        elif step == "calculated_race_results":
            stored[step] = rebuild_scored(spark, layout, file_date, register)
        else:
            entity = DRIVER if step == "refresh_driver_standings_seasons" else CONSTRUCTOR
            if results is None:  # read once for both standings
                results = read_stored(spark, layout, stored["race_results_batch"].only(*STANDINGS_COLUMNS)).persist()
            stored[step] = refresh_standings(results, seasons, entity, layout, register)
        if step == stop_after:
            break
    if results is not None:
        results.unpersist()
    return stored_counts(spark, layout, stored)


def stored_counts(spark: SparkSession, layout: Layout, stored: dict[str, Stored]) -> DataFrame:
    """``(dataset, rows)`` of each stored folder, counted by Spark."""
    out = None
    for step, where in stored.items():
        if where.by_race:
            where = where.only("race_id")
        c = (read_stored(spark, layout, where).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
             .select(F.lit(step).alias("dataset"), "rows"))
        out = c if out is None else out.unionByName(c)
    return out


def replay_all_batches(raw: DeliveryTables, data_source: str, layout: Layout,
                       up_to: str | None = None, clock: _dt.datetime | None = None,
                       register: bool = True) -> DataFrame | None:
    """Apply every delivery (up to ``up_to``) in date order, one pass each.

    Each pass leaves a consistent state a stop can resume from. Returns the
    counts of the last pass.
    """
    result = None
    for file_date in raw.dates():
        if up_to is not None and file_date > up_to:
            break
        result = incremental_load(raw, file_date, data_source, layout, clock,
                                  register=register)
    return result

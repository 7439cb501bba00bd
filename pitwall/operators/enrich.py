"""Enriched results: results joined once to races, circuits, drivers and teams.

All joins are inner equi-joins, so orphans and null keys drop out. Races
are joined to circuits first: the dimension join is small and narrows what
meets the fact table. Join algorithms are left to Spark, which broadcasts a
side only when its measured size is under ``autoBroadcastJoinThreshold``
and otherwise sort-merge joins, with adaptive execution splitting a skewed
key (a driver who starts every race) into several tasks.

The "same delivery" form additionally matches ``file_date`` on every join,
so each delivery's results take the names of that delivery's snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import audit_clock
from pitwall.operators.conform import (
    circuit_dimension,
    constructor_dimension,
    driver_dimension,
    race_dimension,
    result_facts,
)
from pitwall.sources.deliveries import DeliveryTables

# Columns of the stored enriched results, in order.
ENRICHED_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location",
    "driver_id", "driver_name", "driver_number", "driver_nationality",
    "constructor_id", "team", "grid", "fastest_lap", "race_time", "points", "position",
]

# Columns of a presentation race-results row of one delivery, in order.
RACE_RESULT_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location",
    "driver_name", "driver_number", "driver_nationality", "team", "grid",
    "fastest_lap", "race_time", "points", "position", "file_date", "created_date",
]

# Extra columns some reports need from the same join.
_EXTRA_COLUMNS = ["result_id", "circuit_id", "circuit_name", "race_day", "driver_dob"]


def join_enriched(results: DataFrame, races: DataFrame, circuits: DataFrame,
                  drivers: DataFrame, constructors: DataFrame,
                  same_delivery: bool = False) -> DataFrame:
    """Join prepared result facts to prepared dimension views.

    Inputs use the snake-case view columns of :mod:`pitwall.operators.conform`.
    The output holds :data:`ENRICHED_COLUMNS` plus whatever extra view
    columns are present (result id, circuit name, race day, date of birth),
    and ``file_date`` when ``same_delivery``.
    """
    extra = ["file_date"] if same_delivery else []
    race_circuit = races.join(circuits, ["circuit_id"] + extra, "inner")
    joined = (results
              .join(race_circuit, ["race_id"] + extra, "inner")
              .join(drivers, ["driver_id"] + extra, "inner")
              .join(constructors, ["constructor_id"] + extra, "inner"))
    present = set(joined.columns)
    keep = ENRICHED_COLUMNS + [c for c in _EXTRA_COLUMNS if c in present] + extra
    return joined.select(*keep)


def enrich_current(tables: DeliveryTables) -> DataFrame:
    """Current results joined to the latest snapshots (wide form)."""
    return join_enriched(
        result_facts(tables.current("results")),
        race_dimension(tables.latest("races")),
        circuit_dimension(tables.latest("circuits")),
        driver_dimension(tables.latest("drivers")),
        constructor_dimension(tables.latest("constructors")),
    )


def enriched_results(tables: DeliveryTables) -> DataFrame:
    """The enriched results table: one row per surviving current result row."""
    return enrich_current(tables).select(*ENRICHED_COLUMNS)


def enrich_processed(results: DataFrame, races: DataFrame, circuits: DataFrame,
                     drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Enriched results from processed (conformed) tables of a full load."""
    return join_enriched(
        results.select("result_id", "race_id", "driver_id", "constructor_id", "grid",
                       "position", "fastest_lap", F.col("time").alias("race_time"), "points"),
        races.select("race_id", "race_year", "circuit_id", F.col("name").alias("race_name"),
                     F.col("race_timestamp").alias("race_date")),
        circuits.select("circuit_id", F.col("location").alias("circuit_location"),
                        F.col("name").alias("circuit_name")),
        drivers.select("driver_id", F.col("name").alias("driver_name"),
                       F.col("number").alias("driver_number"),
                       F.col("nationality").alias("driver_nationality"),
                       F.col("dob").alias("driver_dob")),
        constructors.select("constructor_id", F.col("name").alias("team")),
    )


def race_report(enriched: DataFrame, race_year: int = 2020,
                race_name: str = "Abu Dhabi Grand Prix",
                stamp: Column | None = None) -> DataFrame:
    """Result sheet of one race, by points descending (nulls last).

    The name must match exactly, trailing spaces included. Every race of
    that season with that name counts.
    """
    stamp = audit_clock() if stamp is None else stamp
    return (enriched
            .filter((F.col("race_year") == F.lit(race_year))
                    & (F.col("race_name") == F.lit(race_name)))
            .select("race_year", "race_name", "race_date", "circuit_location",
                    "driver_name", "driver_number", "driver_nationality", "team",
                    "grid", "fastest_lap", "race_time", "points",
                    stamp.alias("created_date"))
            .orderBy(F.col("points").desc_nulls_last()))


# ---- per-delivery (incremental) race results --------------------------------

def batch_views(tables: DeliveryTables, file_date: str | None = None):
    """Result facts and dimension views keyed by delivery date.

    With ``file_date`` only that delivery is kept; otherwise every delivery.
    Results with a null race id are dropped.
    """
    def pick(name: str) -> DataFrame:
        df = tables.read(name)
        return df if file_date is None else df.filter(F.col("file_date") == F.lit(file_date))

    results = pick("results").filter(F.col("raceId").isNotNull())
    return (
        result_facts(results, keep_delivery=True),
        race_dimension(pick("races"), keep_delivery=True),
        circuit_dimension(pick("circuits"), keep_delivery=True),
        driver_dimension(pick("drivers"), keep_delivery=True),
        constructor_dimension(pick("constructors"), keep_delivery=True),
    )


def batch_race_results(tables: DeliveryTables, file_date: str | None = None,
                       stamp: Column | None = None) -> DataFrame:
    """Presentation rows of one delivery (or of every delivery).

    Results of a delivery joined to the same delivery's snapshots, so a
    team renamed in snapshot D shows its new name only for races delivered
    from D on. Repeated rows are kept.
    """
    stamp = audit_clock() if stamp is None else stamp
    joined = join_enriched(*batch_views(tables, file_date), same_delivery=True)
    return joined.select(*RACE_RESULT_COLUMNS[:-1], stamp.alias("created_date"))


def latest_per_race(rows: DataFrame) -> DataFrame:
    """Keep, for each race, the rows of the latest delivery present in ``rows``.

    This is the state partition replacement by ``race_id`` leaves after the
    deliveries are applied in date order. ``rows`` may be a wide join, so it is
    read once and compared within each race, which has a few dozen rows.
    """
    last = F.max("file_date").over(Window.partitionBy("race_id"))
    return rows.withColumn("_last", last).where(F.col("file_date") == F.col("_last")).drop("_last")


def race_results_current(tables: DeliveryTables, up_to: str | None = None,
                         stamp: Column | None = None) -> DataFrame:
    """Presentation race results after the deliveries (up to ``up_to``) in order."""
    rows = batch_race_results(tables, None, stamp)
    if up_to is not None:
        rows = rows.filter(F.col("file_date") <= F.lit(up_to))
    return latest_per_race(rows).select(*RACE_RESULT_COLUMNS)

"""Checks on raw deliveries: what a data team looks at before and after a load.

They explain rows that vanish or split in the reports: orphans of the
enriched join, repeated rows, unreadable lines, corrections and late
races, renamed teams, drivers who changed team, unparsable start times and
namesakes that the name-keyed analyses merge.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from pitwall.functions.columns import full_name, race_timestamp
from pitwall.sources.deliveries import DeliveryTables
from pitwall.sources.schemas import DATASETS


def orphan_results(tables: DeliveryTables) -> DataFrame:
    """Current result rows that the enriched join drops, with the first failing link.

    Links are checked in the order race, circuit, driver, constructor; a
    null key is no match. Dimension keys are unique within a snapshot, so
    the left joins never multiply rows.
    """
    results = tables.current("results").select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "file_date")
    races = tables.latest("races").select(
        F.col("raceId").alias("race_id"), F.col("circuitId").alias("race_circuit"),
        F.lit(True).alias("has_race")).dropDuplicates(["race_id"])
    circuits = tables.latest("circuits").select(
        F.col("circuitId").alias("race_circuit"), F.lit(True).alias("has_circuit")).distinct()
    drivers = tables.latest("drivers").select(
        F.col("driverId").alias("driver_id"), F.lit(True).alias("has_driver")).distinct()
    teams = tables.latest("constructors").select(
        F.col("constructorId").alias("constructor_id"), F.lit(True).alias("has_team")).distinct()
    checked = (results.join(races, "race_id", "left")
               .join(circuits, "race_circuit", "left")
               .join(drivers, "driver_id", "left")
               .join(teams, "constructor_id", "left"))
    missing = (F.when(F.col("has_race").isNull(), "race")
               .when(F.col("has_circuit").isNull(), "circuit")
               .when(F.col("has_driver").isNull(), "driver")
               .when(F.col("has_team").isNull(), "constructor"))
    return (checked.select("result_id", "race_id", "driver_id", "constructor_id", "file_date",
                           missing.alias("missing"))
            .filter(F.col("missing").isNotNull()))


def duplicate_result_rows(tables: DeliveryTables) -> DataFrame:
    """(result, delivery) pairs that occur more than once, with their copies."""
    return (tables.read("results").filter(F.col("resultId").isNotNull())
            .groupBy(F.col("resultId").alias("result_id"), "file_date")
            .agg(F.max("raceId").alias("race_id"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select("result_id", "race_id", "file_date", "copies"))


def _unreadable(df: DataFrame) -> F.Column:
    cond = F.lit(True)
    for field in df.schema.fields:
        if field.name == "file_date":
            continue
        c = F.col(field.name)
        if field.name == "name" and field.dataType.typeName() == "struct":
            cond = cond & (c.isNull() | (c.getField("forename").isNull()
                                         & c.getField("surname").isNull()))
        else:
            cond = cond & c.isNull()
    return cond


def unreadable_rows(tables: DeliveryTables) -> DataFrame:
    """Rows with every field but the delivery date null, per table and delivery.

    Each table is filtered and counted on its own (a partial aggregate per
    scan); only the small counts are unioned.
    """
    parts = []
    for name in DATASETS:
        df = tables.read(name)
        parts.append(df.filter(_unreadable(df)).groupBy("file_date")
                     .agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("table_name"), "file_date", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def superseded_deliveries(tables: DeliveryTables) -> DataFrame:
    """Races whose results came in more than one delivery.

    Rows are first counted per (race, delivery), a small partial aggregate;
    the per-race figures come from those counts, with no distinct aggregate.
    """
    per_delivery = (tables.read("results").filter(F.col("raceId").isNotNull())
                    .groupBy(F.col("raceId").alias("race_id"), "file_date")
                    .agg(F.count(F.lit(1)).alias("rows")))
    return (per_delivery.groupBy("race_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("file_date").alias("first_file_date"),
                 F.max("file_date").alias("last_file_date"),
                 F.max_by("rows", "file_date").alias("last_rows"))
            .filter(F.col("deliveries") > 1))


def late_race_deliveries(tables: DeliveryTables) -> DataFrame:
    """Races whose results first arrived after the delivery that should carry them.

    The expected delivery is the first delivery date on or after the race
    date. The sorted delivery dates are one small array computed as a
    scalar subquery and searched per race with a higher-order function, so
    neither a cross join nor a driver-side loop is needed.
    """
    results = tables.read("results")
    deliveries = (results.filter(F.col("file_date").isNotNull())
                  .select(F.array_sort(F.collect_set("file_date"))).scalar())
    first = (results.filter(F.col("raceId").isNotNull())
             .groupBy(F.col("raceId").alias("race_id"))
             .agg(F.min("file_date").alias("first_file_date")))
    races = tables.latest("races").select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
        F.col("date").alias("race_date"))
    day = F.col("race_date").cast("string")
    expected = F.array_min(F.filter(F.col("deliveries"), lambda d: d >= day))
    return (first.join(races, "race_id")
            .withColumn("deliveries", deliveries)
            .withColumn("expected_file_date", expected)
            .filter(F.col("expected_file_date").isNotNull()
                    & (F.col("first_file_date") > F.col("expected_file_date")))
            .select("race_id", "race_year", "race_date", "expected_file_date",
                    "first_file_date"))


def delivery_manifest(tables: DeliveryTables) -> DataFrame:
    """Per delivery: result rows, races, seasons, and races it corrects."""
    results = tables.read("results")
    rows = results.groupBy("file_date").agg(F.count(F.lit(1)).alias("result_rows"))
    pairs = (results.filter(F.col("raceId").isNotNull())
             .select(F.col("raceId").alias("race_id"), "file_date").distinct())
    first = pairs.groupBy("race_id").agg(F.min("file_date").alias("first_date"))
    years = tables.latest("races").select(F.col("raceId").alias("race_id"),
                                          F.col("year").alias("race_year"))
    per = (pairs.join(first, "race_id").join(years, "race_id", "left")
           .groupBy("file_date")
           .agg(F.count(F.lit(1)).alias("races"),
                F.count_distinct("race_year").alias("seasons"),
                F.count_if(F.col("file_date") > F.col("first_date")).alias("corrections")))
    return (rows.join(per, "file_date", "left")
            .select("file_date", "result_rows",
                    F.coalesce("races", F.lit(0)).cast("bigint").alias("races"),
                    F.coalesce("seasons", F.lit(0)).cast("bigint").alias("seasons"),
                    F.coalesce("corrections", F.lit(0)).cast("bigint").alias("corrections")))


def constructor_name_changes(tables: DeliveryTables) -> DataFrame:
    """Teams whose name differs from their name in the previous snapshot.

    The window holds one row per snapshot of a team, a bounded partition.
    """
    teams = tables.read("constructors").select(
        F.col("constructorId").alias("constructor_id"), "file_date", "name")
    order = Window.partitionBy("constructor_id").orderBy("file_date")
    return (teams.select("constructor_id", "file_date",
                         F.lag("file_date").over(order).alias("prev_date"),
                         F.lag("name").over(order).alias("old_name"),
                         F.col("name").alias("new_name"))
            .filter(F.col("prev_date").isNotNull()
                    & ~F.col("old_name").eqNullSafe(F.col("new_name")))
            .select("constructor_id", "file_date", "old_name", "new_name"))


def driver_team_changes(enriched: DataFrame) -> DataFrame:
    """Drivers with more than one team name in a season.

    The set of names per driver and season is bounded by the number of
    teams, so collecting it is safe.
    """
    return (enriched.groupBy("race_year", "driver_id")
            .agg(F.max("driver_name").alias("driver_name"),
                 F.array_sort(F.collect_set("team")).alias("team_list"))
            .withColumn("teams", F.size("team_list").cast("bigint"))
            .filter(F.col("teams") > 1)
            .select("race_year", "driver_id", "driver_name", "teams", "team_list"))


def unparsed_race_times(tables: DeliveryTables) -> DataFrame:
    """Races of the latest snapshot whose start timestamp cannot be built."""
    return (tables.latest("races")
            .filter(race_timestamp("date", "time").isNull())
            .select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                    "name", "date", "time"))


@pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC form; Spark has no built-in for normalization."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


def namesake_drivers(tables: DeliveryTables) -> DataFrame:
    """Names (after NFC normalization) held by several driver ids.

    ``forms`` counts the byte-exact spellings among them; more than one
    means the name-keyed analyses keep them apart.
    """
    drivers = (tables.latest("drivers")
               .select(F.col("driverId").alias("driver_id"), full_name("name").alias("name"))
               .filter(F.col("name").isNotNull()))
    return (drivers.withColumn("normalized_name", nfc("name"))
            .groupBy("normalized_name")
            .agg(F.array_sort(F.collect_set("driver_id")).alias("driver_ids"),
                 F.count_distinct("name").alias("forms"))
            .filter(F.size("driver_ids") > 1))

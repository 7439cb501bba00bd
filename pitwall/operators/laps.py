"""Lap pace between pit stops, and places between qualifying and grid.

Laps meet their driver's stops as one short array per driver and race, so the largest
table is shuffled once, by race and driver, and never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.sources.deliveries import DeliveryTables


def _timed_laps(tables: DeliveryTables) -> DataFrame:
    """Current laps with a time, repeated rows once, and ``stops``: the driver's stop laps in the race.

    Laps on which the driver stopped are left out.
    """
    stops = (tables.current("pit_stops").where("driverId is not null and lap is not null")
             .groupBy("raceId", "driverId").agg(F.collect_set("lap").alias("stops")))
    laps = tables.current("lap_times").where("milliseconds is not null").repartition("raceId", "driverId").distinct()
    none = F.array().cast("array<int>")
    return (laps.join(stops, ["raceId", "driverId"], "left").withColumn("stops", F.coalesce("stops", none))
            .where(~F.array_contains("stops", F.col("lap"))))


def stint_pace(tables: DeliveryTables) -> DataFrame:
    """Mean lap time of each stint, and how many milliseconds each further lap cost.

    A stint is what a driver laps between pit stops; the first lap and the laps with a
    stop are left out. Only races with pit-stop data count.
    """
    with_stops = tables.current("pit_stops").select("raceId").distinct()
    laps = (_timed_laps(tables).where("lap <> 1").join(with_stops, "raceId", "left_semi")
            .withColumn("stint", 1 + F.size(F.filter("stops", lambda stop: stop < F.col("lap")))))
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
        F.avg("milliseconds").alias("avg_ms"),
        F.when(F.min("lap") < F.max("lap"), F.regr_slope("milliseconds", "lap")).alias("wear_ms"))


def lap_time_consistency(tables: DeliveryTables) -> DataFrame:
    """Mean and sample standard deviation of each driver's lap times in each race, without laps with a pit stop."""
    return _timed_laps(tables).groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("avg_ms"),
        F.when(F.count(F.lit(1)) > 1, F.stddev_samp("milliseconds")).alias("spread_ms"))


def race_trace(tables: DeliveryTables) -> DataFrame:
    """Each driver's total time after every lap, and the gaps to the leader and to the car ahead.

    Drivers are compared on the same lap number. From a lap without a time on, a driver
    has no total and no gaps. Laps are dealt out by race, which serves every step, so the
    largest table is shuffled once.
    """
    laps = tables.current("lap_times").where("lap >= 1").select("raceId", "driverId", "lap", "milliseconds").repartition("raceId").groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap").agg(F.min("milliseconds").alias("ms"))
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    totals = laps.withColumn("total_ms", F.when(F.count("ms").over(so_far) == F.col("lap"), F.sum("ms").over(so_far)))
    field = Window.partitionBy("race_id", "lap")
    faster = field.orderBy("total_ms").rangeBetween(Window.unboundedPreceding, -1)
    timed = F.col("total_ms").isNotNull()
    return totals.select(
        "race_id", "driver_id", "lap", "total_ms", (F.col("total_ms") - F.min("total_ms").over(field)).alias("gap_ms"),
        F.when(timed, F.col("total_ms") - F.max("total_ms").over(faster)).alias("interval_ms"))


def qualifying_to_race_gap(tables: DeliveryTables) -> DataFrame:
    """Mean grid position against qualifying position per driver and season: what penalties cost.

    Starts from the pit lane have no grid position and are counted apart.
    """
    key = ["raceId", "driverId"]
    qualified = tables.current("qualifying").groupBy(*key).agg(F.min("position").alias("qualifying"))
    started = tables.current("results").groupBy(*key).agg(
        F.min(F.when(F.col("grid") > 0, F.col("grid"))).alias("grid"),
        ((F.min("grid") == 0) & (F.max("grid") == 0)).alias("pit_lane"))
    seasons = tables.latest("races").select("raceId", F.col("year").alias("race_year"))
    both = (qualified.where("qualifying is not null").join(started.where("grid is not null or pit_lane"), key)
            .join(seasons, "raceId"))
    gridded = F.col("grid").isNotNull()
    return both.groupBy("race_year", F.col("driverId").alias("driver_id")).agg(
        F.count("grid").alias("starts"), F.avg(F.when(gridded, F.col("qualifying"))).alias("avg_qualifying"),
        F.avg("grid").alias("avg_grid"), F.avg(F.col("grid") - F.col("qualifying")).alias("avg_gap"),
        F.count_if(F.col("pit_lane")).alias("pit_lane_starts"))

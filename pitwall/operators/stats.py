"""Race statistics over the current results, laps, stops and qualifying.

Each report aggregates before it ranks or windows: windows only ever see
one row per driver and race (or per race), never raw lap rows, and every
aggregate is combined map-side first, so a driver who starts every race
does not become one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import session_time_ms
from pitwall.sources.deliveries import DeliveryTables


def race_winners(enriched: DataFrame) -> DataFrame:
    """Winner(s) of every race, with name, team and circuit."""
    return (enriched.filter(F.col("position") == 1)
            .groupBy("race_id", "driver_id")
            .agg(F.max("race_year").alias("race_year"), F.max("race_name").alias("race_name"),
                 F.max("circuit_location").alias("circuit_location"),
                 F.max("driver_name").alias("driver_name"), F.max("team").alias("team"))
            .select("race_id", "race_year", "race_name", "circuit_location", "driver_id",
                    "driver_name", "team"))


def youngest_winners(enriched: DataFrame, top: int = 10) -> DataFrame:
    """The youngest race winners by age at their first win, ties included.

    One row per winning driver is ranked; the rank filter lets Spark keep
    only the top rows of every partition before the single global ranking.
    """
    firsts = (enriched.filter((F.col("position") == 1) & F.col("driver_dob").isNotNull())
              .groupBy("driver_id")
              .agg(F.max("driver_name").alias("driver_name"),
                   F.max("driver_dob").alias("dob"),
                   F.min("race_day").alias("first_win_date"))
              .filter(F.col("first_win_date").isNotNull())
              .withColumn("age_days", F.datediff("first_win_date", "dob")))
    ranked = firsts.withColumn("age_rank", F.rank().over(Window.orderBy("age_days")))
    return (ranked.filter(F.col("age_rank") <= F.lit(top))
            .select("driver_id", "driver_name", "dob", "first_win_date", "age_days",
                    "age_rank"))


def qualifying_best_times(tables: DeliveryTables) -> DataFrame:
    """Each driver's best parsed session time per race, and sessions with a time."""
    q = tables.current("qualifying").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        session_time_ms("q1").alias("q1"), session_time_ms("q2").alias("q2"),
        session_time_ms("q3").alias("q3"))
    agg = q.groupBy("race_id", "driver_id").agg(
        F.min("q1").alias("b1"), F.min("q2").alias("b2"), F.min("q3").alias("b3"))
    sessions = sum(F.col(c).isNotNull().cast("int") for c in ("b1", "b2", "b3"))
    return (agg.select("race_id", "driver_id", F.least("b1", "b2", "b3").alias("best_ms"),
                       sessions.cast("int").alias("sessions"))
            .filter(F.col("best_ms").isNotNull()))


def team_points_share(enriched: DataFrame) -> DataFrame:
    """Each team's share of all points of a season."""
    teams = enriched.groupBy("race_year", "team").agg(F.sum("points").alias("team_points"))
    season = F.sum("team_points").over(Window.partitionBy("race_year"))
    return (teams.withColumn("season_points", season)
            .withColumn("share", F.when(F.col("season_points") != 0,
                                        F.col("team_points") / F.col("season_points")))
            .select("race_year", "team", "team_points", "season_points", "share"))


def driver_career_summary(enriched: DataFrame) -> DataFrame:
    """Seasons, starts, wins, podiums and points per driver; exact repeats once."""
    rows = enriched.select("result_id", "race_id", "driver_id", "driver_name", "race_year",
                           "position", "points").dropDuplicates()
    per_race = rows.groupBy("driver_id", "race_id").agg(
        F.max("driver_name").alias("driver_name"), F.max("race_year").alias("race_year"),
        F.max((F.col("position") == 1).cast("int")).alias("won"),
        F.max((F.col("position") <= 3).cast("int")).alias("podium"),
        F.sum("points").alias("points"))
    return (per_race.groupBy("driver_id")
            .agg(F.max("driver_name").alias("driver_name"),
                 F.min("race_year").alias("first_season"),
                 F.max("race_year").alias("last_season"),
                 F.count(F.lit(1)).alias("starts"),
                 F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("wins"),
                 F.coalesce(F.sum("podium"), F.lit(0)).cast("bigint").alias("podiums"),
                 F.sum("points").alias("total_points")))


def _latest_delivery(figures: DataFrame) -> DataFrame:
    """Of figures by race and delivery, those of each race's latest delivery.

    Laps are summed up for every delivery and the older figures dropped afterwards, so
    that the largest table is read once.
    """
    last = F.max("file_date").over(Window.partitionBy("race_id"))
    return figures.withColumn("_last", last).filter(F.col("file_date") == F.col("_last")).drop("_last")


def fastest_lap_per_race(tables: DeliveryTables) -> DataFrame:
    """Fastest lap of each race, with every driver who set that time."""
    timed = F.when(F.col("milliseconds").isNotNull(), F.struct("milliseconds", "lap"))
    best = _latest_delivery(
        tables.read("lap_times").filter(F.col("raceId").isNotNull())
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "file_date")
        .agg(F.min(timed).alias("b")))
    race_best = F.min("b.milliseconds").over(Window.partitionBy("race_id"))
    return (best.withColumn("race_best", race_best)
            .filter(F.col("b.milliseconds") == F.col("race_best"))
            .select("race_id", "driver_id", F.col("b.lap").alias("lap"),
                    F.col("b.milliseconds").alias("milliseconds")))


def pit_stop_summary(tables: DeliveryTables) -> DataFrame:
    """Stops, total and longest stationary time per driver and race.

    Exact repeats count once. The rows are clustered by (race, driver)
    once, and both the de-duplication and the aggregate reuse that
    clustering, so there is a single shuffle.
    """
    stops = (tables.current("pit_stops").filter(F.col("driverId").isNotNull())
             .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                     "stop", "lap", "time", "duration", "milliseconds", "file_date")
             .repartition("race_id", "driver_id")
             .dropDuplicates())
    return stops.groupBy("race_id", "driver_id").agg(
        F.count_distinct("stop").alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_milliseconds"),
        F.max("milliseconds").alias("longest_milliseconds"))


def lap_time_percentiles(tables: DeliveryTables, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile lap time per race.

    ``percentile_approx`` keeps a bounded quantile sketch per race and
    merges sketches map-side; the rank error is at most n/accuracy, so the
    default stays ten times inside a 1% rank tolerance while keeping the
    sketches small.
    """
    laps = tables.read("lap_times").filter(F.col("raceId").isNotNull())
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (_latest_delivery(laps.groupBy(F.col("raceId").alias("race_id"), "file_date")
                             .agg(F.count("milliseconds").alias("laps_timed"), q.alias("q")))
            .filter(F.col("laps_timed") > 0)
            .select("race_id", "laps_timed", F.col("q")[0].cast("int").alias("p50_ms"),
                    F.col("q")[1].cast("int").alias("p90_ms")))


def distinct_drivers_per_season(tables: DeliveryTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct starters per season (HyperLogLog++ sketch)."""
    results = tables.current("results").select(F.col("raceId").alias("race_id"),
                                               F.col("driverId").alias("driver_id"))
    races = tables.latest("races").select(F.col("raceId").alias("race_id"),
                                          F.col("year").alias("race_year"))
    return (results.join(races, "race_id").groupBy("race_year")
            .agg(F.approx_count_distinct("driver_id", rsd).alias("drivers")))


def laps_led(tables: DeliveryTables) -> DataFrame:
    """Distinct laps at position 1 per driver and race."""
    return (tables.current("lap_times").filter(F.col("position") == 1)
            .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
            .agg(F.count_distinct("lap").alias("laps_led")))


def grid_vs_finish(tables: DeliveryTables) -> DataFrame:
    """Places gained from grid to finish per driver and season; exact repeats once."""
    results = (tables.current("results").dropDuplicates()
               .filter(F.col("position").isNotNull() & (F.col("grid") > 0))
               .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                       (F.col("grid") - F.col("position")).alias("gained")))
    races = tables.latest("races").select(F.col("raceId").alias("race_id"),
                                          F.col("year").alias("race_year"))
    return (results.join(races, "race_id").groupBy("race_year", "driver_id")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.sum("gained").cast("bigint").alias("total_gained"))
            .withColumn("avg_gained", F.col("total_gained") / F.col("starts")))


def pole_conversion(tables: DeliveryTables) -> DataFrame:
    """Share of poles turned into wins, per season."""
    poles = (tables.current("qualifying").filter(F.col("position") == 1)
             .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
             .distinct())
    wins = (tables.current("results").filter(F.col("position") == 1)
            .select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                    F.lit(1).alias("won"))
            .distinct())
    races = tables.latest("races").select(F.col("raceId").alias("race_id"),
                                          F.col("year").alias("race_year"))
    return (poles.join(races, "race_id")
            .join(wins, ["race_id", "driver_id"], "left")
            .groupBy("race_year")
            .agg(F.count(F.lit(1)).alias("poles"),
                 F.count("won").alias("wins_from_pole"))
            .withColumn("rate", F.col("wins_from_pole") / F.col("poles")))


def circuit_winners(enriched: DataFrame) -> DataFrame:
    """Wins per driver at each circuit over all seasons."""
    return (enriched.filter(F.col("position") == 1)
            .groupBy("circuit_id", "driver_id")
            .agg(F.max("circuit_name").alias("circuit_name"),
                 F.max("driver_name").alias("driver_name"),
                 F.count_distinct("race_id").alias("wins"))
            .select("circuit_id", "circuit_name", "driver_id", "driver_name", "wins"))


def nationality_points_by_season(enriched: DataFrame) -> DataFrame:
    """Points and distinct drivers per nationality and season."""
    return (enriched.groupBy("race_year", "driver_nationality")
            .agg(F.sum("points").alias("total_points"),
                 F.count_distinct("driver_id").alias("drivers")))


def standings_after_each_race(enriched: DataFrame) -> DataFrame:
    """Running season points of each driver after every race they started.

    Races on the same day count together. A
    race without a date is on or before no date: it adds to no running
    total and has none of its own.
    """
    per_race = (enriched.groupBy("race_id", "driver_id")
                .agg(F.max("race_year").alias("race_year"), F.max("race_day").alias("race_date"),
                     F.sum("points").alias("points")))
    # Summed by day first, so that a driver who starts every race is as long as the season.
    days = (per_race.filter(F.col("race_date").isNotNull()).groupBy("race_year", "driver_id", "race_date")
            .agg(F.sum("points").alias("points"), F.collect_list("race_id").alias("races")))
    running = (Window.partitionBy("race_year", "driver_id").orderBy("race_date")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    dated = days.withColumn("cumulative_points", F.sum("points").over(running))
    undated = per_race.filter(F.col("race_date").isNull())
    return (dated.select("race_year", F.explode("races").alias("race_id"), "race_date", "driver_id", "cumulative_points")
            .unionByName(undated.select("race_year", "race_id", "race_date", "driver_id",
                                        F.lit(None).cast("double").alias("cumulative_points"))))


def team_reliability(enriched: DataFrame) -> DataFrame:
    """Starts, retirements and finishing rate per team and season.

    A retirement is a start without a classified position. Exact repeats
    count once.
    """
    starts = enriched.select("result_id", "race_id", "driver_id", "race_year", "team",
                             "position").dropDuplicates()
    return (starts.groupBy("race_year", "team")
            .agg(F.count(F.lit(1)).alias("starts"),
                 F.count_if(F.col("position").isNull()).alias("retirements"))
            .withColumn("finish_rate",
                        (F.col("starts") - F.col("retirements")) / F.col("starts")))

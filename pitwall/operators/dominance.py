"""Scored finishes and the dominance analyses built on them.

Scored finishes give every top-ten finish an era-independent score, 10 for
first down to 1 for tenth, so drivers and teams of different points systems
compare. The analyses count, sum and average those scores per driver or team
name, keep names with enough finishes, and rank them.

The global rank runs over one row per kept name, after the threshold, and
is found by ranges of the mean score, so no task sorts all names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.columns import position_score
from pitwall.operators.conform import constructor_dimension, driver_dimension
from pitwall.operators.ranking import rank_descending
from pitwall.sources.deliveries import DeliveryTables

SCORED_COLUMNS = ["race_year", "team_name", "driver_name", "position", "points",
                  "calculated_points"]


def score_finishes(results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                   races: DataFrame, cutoff: int = 10) -> DataFrame:
    """Top-``cutoff`` finishes with ``calculated_points = cutoff + 1 - position``.

    Inputs are processed-shape tables (snake case, ``name`` columns).
    Circuits are not joined, so races at unknown circuits still count.
    """
    return (results.select("race_id", "driver_id", "constructor_id", "position", "points")
            .filter(F.col("position") <= F.lit(cutoff))
            .join(drivers.select("driver_id", F.col("name").alias("driver_name")), "driver_id")
            .join(constructors.select("constructor_id", F.col("name").alias("team_name")),
                  "constructor_id")
            .join(races.select("race_id", "race_year"), "race_id")
            .select("race_year", "team_name", "driver_name", "position", "points",
                    position_score("position", cutoff).alias("calculated_points")))


def scored_finishes(tables: DeliveryTables, cutoff: int = 10) -> DataFrame:
    """Scored finishes of the current results against the latest snapshots."""
    results = tables.current("results").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"), "position", "points")
    drivers = driver_dimension(tables.latest("drivers")).select(
        "driver_id", F.col("driver_name").alias("name"))
    constructors = constructor_dimension(tables.latest("constructors")).select(
        "constructor_id", F.col("team").alias("name"))
    races = tables.latest("races").select(F.col("raceId").alias("race_id"),
                                          F.col("year").alias("race_year"))
    return score_finishes(results, drivers, constructors, races, cutoff)


def dominance(scored: DataFrame, by: str, min_finishes: int,
              first_season: int | None = None, last_season: int | None = None,
              name: str | None = None) -> DataFrame:
    """Count, total and mean score per ``by`` value with enough finishes.

    The season range applies before the threshold. A null name is one group.
    Sorted by mean score descending.
    """
    df = scored
    if first_season is not None:
        df = df.filter(F.col("race_year") >= F.lit(first_season))
    if last_season is not None:
        df = df.filter(F.col("race_year") <= F.lit(last_season))
    out = name or by
    return (df.groupBy(F.col(by).alias(out))
            .agg(F.count(F.lit(1)).alias("total_races"),
                 F.sum("calculated_points").cast("bigint").alias("total_points"),
                 F.avg("calculated_points").alias("avg_points"))
            .filter(F.col("total_races") >= F.lit(min_finishes))
            .orderBy(F.col("avg_points").desc()))


def rank_dominance(groups: DataFrame, rank_name: str) -> DataFrame:
    """Rank kept groups by mean score, ties sharing a rank with gaps."""
    return rank_descending(groups, "avg_points", rank_name).orderBy(F.col("avg_points").desc())


def season_trend(scored: DataFrame, by: str, min_finishes: int, top: int) -> DataFrame:
    """Per-season figures of the names ranked at most ``top`` over all seasons (ties included).

    A name needs ``min_finishes`` in total; single seasons have no threshold.
    A null name takes its rank but is not shown. The finishes are read and
    summed once: each name carries its seasons, at most one entry a year,
    through the ranking.
    """
    seasons = scored.groupBy("race_year", by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("bigint").alias("total_points"))
    names = (seasons.groupBy(by).agg(
        F.sum("total_races").alias("finishes"),
        (F.sum("total_points") / F.sum("total_races")).alias("avg_points"),
        F.collect_list(F.struct("race_year", "total_races", "total_points")).alias("seasons"))
        .filter(F.col("finishes") >= F.lit(min_finishes)))
    chosen = (names.withColumn("overall_rank", F.rank().over(Window.orderBy(F.col("avg_points").desc())))
              .filter((F.col("overall_rank") <= F.lit(top)) & F.col(by).isNotNull()))
    return (chosen.select(by, F.inline("seasons"))
            .select("race_year", by, "total_races", "total_points",
                    (F.col("total_points") / F.col("total_races")).alias("avg_points"))
            .orderBy(F.col("race_year").asc(), F.col("avg_points").desc()))

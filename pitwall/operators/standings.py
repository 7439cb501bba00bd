"""Season standings of drivers and teams under the two ranking rules.

* dense: points per id-keyed group, ``dense_rank`` within the season
  (1, 1, 2). Built from the full load's enriched results.
* wins: points and wins per name-keyed group, ``rank`` by points then wins
  (1, 1, 3). Built from the incremental presentation race results, so
  namesakes merge and a renamed team splits.

Aggregation is two-phase (partial sums map-side), and the ranking window
is partitioned by season over the aggregated rows only: one row per driver
or team and season, never raw results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIVER = "driver"
CONSTRUCTOR = "constructor"

#: What the standings by wins need of the race results.
STANDINGS_COLUMNS = ["race_year", "driver_name", "driver_nationality", "team", "points", "position"]

_DENSE_KEYS = {
    DRIVER: ["driver_id", "race_year", "driver_name", "team", "driver_nationality"],
    CONSTRUCTOR: ["constructor_id", "race_year", "team"],
}
_WINS_KEYS = {
    DRIVER: ["race_year", "driver_name", "driver_nationality", "team"],
    CONSTRUCTOR: ["race_year", "team"],
}


def dense_standings(enriched: DataFrame, entity: str) -> DataFrame:
    """Points per season, dense-ranked (ties share a rank, no gaps)."""
    keys = _DENSE_KEYS[entity]
    totals = enriched.groupBy(*keys).agg(F.sum("points").alias("total_points"))
    season = Window.partitionBy("race_year").orderBy(F.col("total_points").desc_nulls_last())
    return totals.select(*keys, "total_points", F.dense_rank().over(season).alias("rank"))


def wins_standings(race_results: DataFrame, entity: str) -> DataFrame:
    """Points and wins per season, ranked by points then wins (with gaps)."""
    keys = _WINS_KEYS[entity]
    totals = race_results.groupBy(*keys).agg(
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    season = Window.partitionBy("race_year").orderBy(
        F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last())
    return totals.select(*keys, "total_points", "wins", F.rank().over(season).alias("rank"))


def affected_seasons(race_results: DataFrame, file_date: str) -> DataFrame:
    """Distinct seasons of the presentation rows delivered on ``file_date``."""
    return (race_results.filter(F.col("file_date") == F.lit(file_date))
            .select("race_year").distinct())


def delivery_seasons(races: DataFrame, results: DataFrame, file_date: str) -> DataFrame:
    """Seasons whose standings a delivery may change, from the raw tables.

    These are all seasons that any snapshot up to the delivery gave to a race
    it carries: a corrected race can move to another season, and the one it
    left changes too. Nothing stored is needed, so a load that stopped half
    way finds the same seasons when it runs again.
    """
    carried = results.filter(F.col("file_date") == F.lit(file_date)).select("raceId")
    return (races.filter(F.col("file_date") <= F.lit(file_date)).join(carried, "raceId", "left_semi")
            .select(F.col("year").alias("season")).distinct())


def refresh_seasons(race_results: DataFrame, seasons: DataFrame, entity: str) -> DataFrame:
    """Standings of the given seasons (column ``season``), from all their rows.

    A null season is a season like any other. The seasons stay a DataFrame and
    drive a left semi join, so no list of them passes through the driver.
    """
    same = race_results["race_year"].eqNullSafe(seasons["season"])
    return wins_standings(race_results.join(seasons, same, "left_semi"), entity)


def standings_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the driver standings that were added, removed or got other figures.

    Both sides hold the same seasons. Null equals null, in names as well.
    """
    keys, figures = _WINS_KEYS[DRIVER], ["total_points", "wins", "rank"]
    kind = "struct<total_points:double,wins:bigint,rank:int>"
    none = F.lit(None).cast(kind)
    both = before.select(*keys, F.struct(*figures).cast(kind).alias("old"), none.alias("new")).unionByName(
        after.select(*keys, none.alias("old"), F.struct(*figures).cast(kind).alias("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return (both.groupBy(*keys).agg(F.max("old").alias("old"), F.max("new").alias("new"))
            .where(~F.col("old").eqNullSafe(F.col("new")))
            .select(*keys, change.alias("change"), *[
                F.col(f"{side}.{figure}").alias(f"{side}_{figure.removeprefix('total_')}")
                for figure in figures for side in ("old", "new")]))

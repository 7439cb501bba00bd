"""How a running season may end, by drawing the races still to run from those run.

Each race to come repeats a race of the season, drawn independently and with equal
chance. Many such endings are drawn on Spark; a driver's chance is the share of them.

An ending is drawn as the number of times that each race of the season is repeated. Its
cost so follows the results of the season, not those of the races to come.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: With this many endings, a chance is off by 0.01 once in about four million times.
ENDINGS = 1 << 16
#: Endings drawn in one task; their number is rounded up to whole blocks.
BLOCK = 1024
#: Scores that a task holds at once: it takes as many endings together as that allows.
SCORES = 1 << 20


def _best_places(seed: int, run: int, left: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Draw a block of endings from a season's scores and count titles and top-three places.

    ``run`` races are behind, ``left`` still to come.
    """
    def count(scored: pd.DataFrame) -> pd.DataFrame:
        scored = scored.sort_values(["driver_id", "race_id"])
        drivers, first = np.unique(scored["driver_id"], return_index=True)
        races, race = np.unique(scored["race_id"], return_inverse=True)
        # Complex numbers are ordered by points, then by wins.
        score = scored["points"].to_numpy() + 1j * scored["wins"].to_numpy()
        standing = np.add.reduceat(score, first)
        # The last chance is that of the races in which no known driver started.
        chances = np.append(np.full(races.size, 1 / run), max(0.0, 1 - races.size / run))
        draw = np.random.default_rng([int(scored["block"].iloc[0]), seed])
        titles, top3 = np.zeros((2, drivers.size), "int64")
        together = max(1, SCORES // score.size)
        for start in range(0, BLOCK, together):
            repeats = draw.multinomial(left, chances, min(together, BLOCK - start))
            # Rounded, so that equal totals stay equal in whatever order they were summed.
            final = np.round(standing + np.add.reduceat(repeats[:, race] * score, first, axis=1), 6)
            third = max(0, drivers.size - 3)
            titles += (final == final.max(axis=1, keepdims=True)).sum(axis=0)
            top3 += (final >= np.partition(final, third, axis=1)[:, third, None]).sum(axis=0)
        return pd.DataFrame({"driver_id": drivers, "titles": titles, "top3": top3})

    return count


def season_chances(results: DataFrame, races: DataFrame, endings: int = ENDINGS, seed: int = 2024) -> DataFrame:
    """``driver_id, points, wins, title_chance, top3_chance`` of each driver of the running season.

    ``results`` are current rows without repeats, ``races`` a snapshot. The running season
    is the last one with a result. Drivers rank by points, then by races won; ties share a
    rank, so several may hold the title. The same ``seed`` draws the same endings.
    """
    spark = results.sparkSession
    held = results.select(F.col("raceId").alias("race_id")).distinct().withColumn("held", F.lit(True))
    calendar = races.select(F.col("raceId").alias("race_id"), "year").distinct().join(held, "race_id", "left")
    season = calendar.where("held").select(F.max("year")).first()[0]
    calendar = calendar.where(F.col("year") == season).checkpoint()
    run, left = calendar.select(F.count_if("held"), F.count_if(F.col("held").isNull())).first()
    scored = (results.where("driverId is not null").join(calendar.where("held"), F.col("raceId") == F.col("race_id"))
              .groupBy("race_id", F.col("driverId").alias("driver_id"))
              .agg(F.coalesce(F.sum(F.col("points").cast("double")), F.lit(0.0)).alias("points"),
                   F.coalesce(F.max(F.col("position") == 1), F.lit(False)).cast("bigint").alias("wins")).checkpoint())
    standing = scored.groupBy("driver_id").agg(F.sum("points").alias("points"), F.sum("wins").alias("wins"))

    # Every block of endings needs the scores of the season, but no other block.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = -(-endings // BLOCK)
    best = (scored.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).repartition(tasks, "block")
            .groupBy("block").applyInPandas(_best_places(seed, run, left), "driver_id bigint, titles bigint, top3 bigint")
            .groupBy("driver_id").agg(F.sum("titles").alias("titles"), F.sum("top3").alias("top3")))
    share = lambda name: F.coalesce(F.col(name) / F.lit(blocks * BLOCK), F.lit(0.0))
    return standing.join(best, "driver_id", "left").select(
        "driver_id", "points", "wins", share("titles").alias("title_chance"), share("top3").alias("top3_chance"))

"""Driver ratings by whom they beat, over all eras.

A driver's score flows to those who finished ahead of them, in proportion to how often
they did, so a win over a strong field counts more. Within a race, a driver receives the
shares of everyone placed behind, which is one running sum: no table of driver pairs is
built, however many drivers meet.

Scores are the fixed point ``y = 1 + damping * received(y)``, scaled to a sum of 1.
What drivers without a defeat hold is thereby spread evenly over all, like the constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Steps planned together before the scores are stored and compared.
_STEPS = 4


def _step(placed: DataFrame, scores: DataFrame, damping: float) -> DataFrame:
    """Scores after one more flow; the last two are kept as ``before`` and ``earlier``."""
    behind = Window.partitionBy("race_id").orderBy("_from_last").rangeBetween(Window.unboundedPreceding, -1)
    share = F.when(F.col("lost") > 0, F.col("score") / F.col("lost"))
    received = placed.join(scores, "driver_id").withColumn("_share", share).withColumn("_received", F.sum("_share").over(behind))
    return received.groupBy("driver_id").agg(
        F.first("races").alias("races"), F.first("lost").alias("lost"),
        (1 + damping * F.coalesce(F.sum("_received"), F.lit(0.0))).alias("score"),
        F.first("score").alias("before"), F.first("before").alias("earlier"))


def driver_scores(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """``driver_id``, ``races`` (with a place) and ``score`` of every driver with a place.

    ``results`` has raceId, driverId and position; a driver's place is the smallest
    of their positions in a race. Iterates until no score is off by more than about
    ``tolerance`` of itself.
    """
    placed = (results.where("driverId is not null and position is not null")
              .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
              .agg(F.min("position").cast("int").alias("place")))
    ahead = Window.partitionBy("race_id").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    placed = placed.select("race_id", "driver_id", (-F.col("place")).alias("_from_last"), F.count("driver_id").over(ahead).alias("_ahead")).checkpoint()
    one = F.lit(1.0)
    scores = placed.groupBy("driver_id").agg(F.count(F.lit(1)).alias("races"), F.sum("_ahead").alias("lost")).select(
        "*", one.alias("score"), one.alias("before"), one.alias("earlier"))
    placed = placed.drop("_ahead")
    while True:
        for _ in range(_STEPS):
            scores = _step(placed, scores, damping)
        scores = scores.checkpoint()
        change = F.abs(F.col("score") - F.col("before"))
        off, last, previous, total = scores.agg(
            F.max(change / F.col("score")), F.sum(change), F.sum(F.abs(F.col("before") - F.col("earlier"))), F.sum("score")).first()
        if total is None or off * damping / (1 - damping) <= tolerance:
            return scores.select("driver_id", "races", (F.col("score") / F.lit(total)).alias("score"))
        # Changes shrink by a steady factor after a few steps: go to where they lead.
        factor = min(last / previous, damping) if previous else 0.0
        ahead_ = F.col("score") + (F.col("score") - F.col("before")) * F.lit(factor / (1 - factor))
        scores = scores.withColumn("score", F.greatest(ahead_, one))

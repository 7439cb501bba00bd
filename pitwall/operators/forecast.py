"""Podium forecasts from what is known before a start.

A start is described by the grid position and by the driver's podiums on earlier
dates. A logistic model is learned once on past seasons and stored; new races are
forecast from it without learning again.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["front", "log_grid", "pit_lane", "no_grid", "form", "experience"]


def starts(results: DataFrame, races: DataFrame) -> DataFrame:
    """One row per race and driver: ``podium``, the race's season and date, and the features.

    ``results`` are current rows, ``races`` a snapshot. The driver's record only counts
    races on earlier dates; a race without a date has none.
    """
    rows = (results.where("driverId is not null").groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"))
            .agg(F.min(F.when(F.col("grid") > 0, F.col("grid"))).alias("grid"), (F.max("grid") == 0).alias("pit"),
                 F.coalesce(F.max(F.col("position") <= 3), F.lit(False)).alias("podium"))
            .join(races.select(F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), "date"), "race_id"))
    # Summed by date first, so that a driver who starts every race is as long as the calendar.
    days = rows.where("date is not null").groupBy("driver_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("podium").alias("podiums"))
    earlier = Window.partitionBy("driver_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    record = days.select("driver_id", "date", F.sum("n").over(earlier).alias("past"), F.sum("podiums").over(earlier).alias("past_podiums"))
    past, won = (F.coalesce(name, F.lit(0)) for name in ("past", "past_podiums"))
    grid = F.coalesce("grid", F.lit(10)).cast("double")
    share = (won + 1) / (past + 4)  # a newcomer counts as one podium in four starts
    return rows.join(record, ["driver_id", "date"], "left").select(
        "race_id", "driver_id", "race_year", "podium",
        (1 / grid).alias("front"), F.log(grid).alias("log_grid"),
        F.coalesce(F.col("grid").isNull() & F.col("pit"), F.lit(False)).cast("double").alias("pit_lane"),
        F.col("grid").isNull().cast("double").alias("no_grid"),
        F.log(share / (1 - share)).alias("form"), F.log1p(past).alias("experience"))


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def learn_podiums(rows: DataFrame, path: str) -> None:
    """Learn from ``rows`` (as from ``starts``) and store the model at ``path``; there must be a start."""
    known = _vectors(rows).select("features", F.col("podium").cast("double").alias("label"))
    LogisticRegression(regParam=1e-4, maxIter=50).fit(known).write().overwrite().save(path)


def forecast_podiums(rows: DataFrame, path: str) -> DataFrame:
    """``probability`` of a podium for each start, by the model stored at ``path``."""
    found = LogisticRegressionModel.load(path).transform(_vectors(rows))
    return found.select("race_id", "driver_id", "race_year", F.get(vector_to_array("probability"), F.lit(1)).alias("probability"), "podium")

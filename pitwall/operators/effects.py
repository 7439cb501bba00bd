"""The driver's part in a result and the car's, told apart.

A start's score is taken as mean + driver + car. Drivers who changed cars, and team mates,
tie the effects together; a penalty on large effects settles what the results leave open.

The effects solve a sparse linear system with a row for each driver and car. Drivers are
eliminated, and conjugate gradients find the cars' effects: each step is two joins and sums
over the (driver, car) pairs that occur, and only a few sums reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_cars(pairs: DataFrame, drivers: DataFrame, name: str) -> DataFrame:
    """Each car's sum of its drivers' values, weighted by starts."""
    return pairs.join(drivers, "driver").groupBy("car").agg(F.sum(F.col("n") * F.col(name)).alias(name))


def _to_drivers(pairs: DataFrame, cars: DataFrame, name: str) -> DataFrame:
    """Each driver's sum of their cars' values, weighted by starts."""
    return pairs.join(cars, "car").groupBy("driver").agg(F.sum(F.col("n") * F.col(name)).alias(name))


def driver_and_car_effects(starts: DataFrame, penalty: float = 10.0, tolerance: float = 1e-7) -> DataFrame:
    """``kind`` (driver or car), ``key``, ``starts`` and ``expected`` (mean + effect).

    ``starts`` has ``driver`` and ``car`` (of one type, never null) and ``score``. The
    effects minimise the squared errors plus ``penalty`` times the sum of squared effects.
    Iterates until the remaining error is ``tolerance`` of the first.
    """
    mean = starts.agg(F.avg("score")).first()[0]
    pairs = starts.groupBy("driver", "car").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("score") - F.lit(mean)).alias("over")).checkpoint()
    weight = F.sum("n") + F.lit(penalty)
    drivers = pairs.groupBy("driver").agg(F.sum("n").alias("starts"), weight.alias("weight"), F.sum("over").alias("over")).checkpoint()
    alone = _to_cars(pairs, drivers.select("driver", (F.col("over") / F.col("weight")).alias("theirs")), "theirs")
    # rest: what the effects found so far leave unexplained; toward: the direction of the next step.
    rest = F.col("over") - F.col("theirs")
    cars = (pairs.groupBy("car").agg(F.sum("n").alias("starts"), weight.alias("weight"), F.sum("over").alias("over")).join(alone, "car")
            .select("car", "starts", "weight", F.lit(0.0).alias("effect"), rest.alias("rest"), (rest / F.col("weight")).alias("toward")))
    first = None
    while True:
        felt = _to_drivers(pairs, cars.select("car", "toward"), "toward").join(drivers.select("driver", "weight"), "driver")
        back = _to_cars(pairs, felt.select("driver", (F.col("toward") / F.col("weight")).alias("shared")), "shared")
        cars = cars.join(back, "car").withColumn("moved", F.col("weight") * F.col("toward") - F.col("shared")).drop("shared").checkpoint()
        left, slope, mixed, square = cars.agg(
            F.sum(F.col("rest") ** 2 / F.col("weight")), F.sum(F.col("toward") * F.col("moved")),
            F.sum(F.col("rest") * F.col("moved") / F.col("weight")), F.sum(F.col("moved") ** 2 / F.col("weight"))).first()
        first = left if first is None else first
        if not left or left <= tolerance ** 2 * first:
            break
        step = left / slope
        turn = max(left - 2 * step * mixed + step ** 2 * square, 0.0) / left
        rest = F.col("rest") - F.lit(step) * F.col("moved")
        cars = cars.select("car", "starts", "weight", (F.col("effect") + F.lit(step) * F.col("toward")).alias("effect"),
                           rest.alias("rest"), (rest / F.col("weight") + F.lit(turn) * F.col("toward")).alias("toward"))
    theirs = _to_drivers(pairs, cars.select("car", "effect"), "effect")
    found = drivers.join(theirs, "driver").select(
        F.lit("driver").alias("kind"), F.col("driver").alias("key"), "starts", ((F.col("over") - F.col("effect")) / F.col("weight")).alias("effect"))
    return found.unionByName(cars.select(F.lit("car").alias("kind"), F.col("car").alias("key"), "starts", "effect")).select(
        "kind", "key", "starts", (F.lit(mean) + F.col("effect")).alias("expected"))

"""Season forecasts against every possible ending; driver and car effects against a dense solution."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall import reports
from pitwall.operators.effects import driver_and_car_effects
from pitwall.operators.season import season_chances

# Made-up results: (race, driver, position, points). Driver 4 has no points, one row has no driver.
RUN = [(1, 1, 1, 10.0), (1, 2, 2, 6.0), (1, 3, 3, 4.0), (2, 2, 1, 10.0), (2, 1, 3, 4.0), (2, 4, None, None),
       (3, 3, 1, 10.0), (3, 1, 2, 6.0), (3, None, 3, 4.0), (90, 5, 1, 10.0)]
RESULTS, RACES = "raceId long, driverId long, position int, points float", "raceId long, year int"


def exact_chances(to_come):
    """Every ending of races 1 to 3, each as likely as the others."""
    drivers, first, top = (1, 2, 3, 4), Counter(), Counter()
    endings = list(itertools.product((1, 2, 3), repeat=to_come))
    for ending in endings:
        total = {driver: [0, 0] for driver in drivers}
        for race in (1, 2, 3, *ending):
            for r, driver, position, points in RUN:
                if r == race and driver:
                    total[driver][0] += points or 0
                    total[driver][1] += position == 1
        for driver in drivers:
            ahead = sum(total[other] > total[driver] for other in drivers)
            first[driver] += ahead == 0
            top[driver] += ahead < 3
    return {driver: (first[driver] / len(endings), top[driver] / len(endings)) for driver in drivers}


@pytest.mark.parametrize("to_come", [0, 3])
def test_chances_equal_those_of_all_endings(spark, to_come):
    races = [(1, 2021), (2, 2021), (3, 2021), (90, 2020), (91, 2020), (92, None), (95, 2022)]
    races += [(10 + i, 2021) for i in range(to_come)]
    got = {x.driver_id: x for x in season_chances(spark.createDataFrame(RUN, RESULTS), spark.createDataFrame(races, RACES)).collect()}
    want = exact_chances(to_come)
    assert set(got) == set(want)
    for driver, (title, top3) in want.items():
        allowed = 0.01 if to_come else 0
        assert abs(got[driver].title_chance - title) <= allowed and abs(got[driver].top3_chance - top3) <= allowed
    assert (got[1].points, got[1].wins, got[4].points) == (20.0, 1, 0.0)


def test_a_long_calendar_costs_no_more(spark):
    """Two of three races were won by driver 1, so twenty thousand more leave no doubt; they are never listed for each ending."""
    runs = [(race, driver, 1 if driver == winner else 2, 10.0 if driver == winner else 6.0)
            for race, winner in ((1, 1), (2, 1), (3, 2)) for driver in (1, 2)]
    races = spark.range(1, 20_004).select(F.col("id").alias("raceId"), F.lit(2021).alias("year"))
    got = {x.driver_id: (x.points, x.wins, x.title_chance, x.top3_chance) for x in season_chances(spark.createDataFrame(runs, RESULTS), races).collect()}
    assert got == {1: (26.0, 2, 1.0, 1.0), 2: (22.0, 1, 0.0, 1.0)}


def test_no_season_has_no_chances(spark):
    assert season_chances(spark.createDataFrame([], RESULTS), spark.createDataFrame([(1, 2021)], RACES)).count() == 0


def test_effects_equal_a_dense_solution(spark):
    """Made-up drivers in made-up cars; some never change cars, one starts everywhere."""
    pick = random.Random(5)
    starts = [(pick.randrange(25), 100 + pick.randrange(12), float(pick.randrange(11))) for _ in range(400)]
    starts += [(99, 100 + car, 9.0) for car in range(12) for _ in range(40)] + [(77, 130, 3.0)]
    names = sorted({x[0] for x in starts} | {x[1] for x in starts})
    design = np.zeros((len(starts), len(names)))
    for row, (driver, car, _) in enumerate(starts):
        design[row, names.index(driver)] = design[row, names.index(car)] = 1
    score = np.array([x[2] for x in starts])
    effects = np.linalg.solve(design.T @ design + 10 * np.eye(len(names)), design.T @ (score - score.mean()))
    want = dict(zip(names, effects + score.mean()))
    got = driver_and_car_effects(spark.createDataFrame(starts, "driver long, car long, score double")).collect()
    assert {x.key for x in got} == set(names) and sum(x.starts for x in got) == 2 * len(starts)
    assert all(abs(x.expected / want[x.key] - 1) < 1e-5 for x in got)


def test_registered_effects_keep_a_season_without_year(spark, tmp_path, sf001):
    """The races of 2019 lose their year, which makes them one season."""
    for name in ("results", "races"):
        df = spark.read.parquet(f"{sf001}/{name}.parquet")
        if name == "races":
            df = df.withColumn("year", F.when(F.col("year") != 2019, F.col("year")))
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    got = reports.driver_or_car(spark, str(tmp_path)).persist()
    years = got.where("kind = 'car'").select("race_year").distinct()
    assert years.where("race_year is null").count() == 1 and years.where("race_year = 2019").count() == 0
    sums = {x.kind: x.n for x in got.groupBy("kind").agg(F.sum("starts").alias("n")).collect()}
    assert sums["driver"] == sums["car"] > 1000

"""Driver ratings against a dense solution; podium forecasts against a constant one."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall import reports
from pitwall.operators.forecast import forecast_podiums, learn_podiums, starts
from pitwall.operators.ranking import rank_descending
from pitwall.operators.rating import driver_scores
from pitwall.sources.deliveries import DeliveryTables


def dense_scores(rows):
    """The same scores, solved as a matrix of all pairs."""
    places = {}
    for race, driver, position in rows:
        if driver is not None and position is not None:
            places[race, driver] = min(position, places.get((race, driver), position))
    drivers = sorted({driver for _, driver in places})
    n, index = len(drivers), {driver: i for i, driver in enumerate(drivers)}
    wins = np.zeros((n, n))
    for (race, a), place in places.items():
        for (other, b), better in places.items():
            if race == other and better < place:
                wins[index[b], index[a]] += 1
    lost = wins.sum(0)
    flow = np.where(lost > 0, wins / np.maximum(lost, 1), 1 / n)
    return dict(zip(drivers, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


@pytest.mark.parametrize("seed", [1, 2])
def test_scores_equal_a_dense_solution(spark, seed):
    """Made-up races of drivers of different strength, with repeats, ties, retirements and an unbeaten one."""
    pick = random.Random(seed)
    rows = [(999, 77, 1), (999, 3, 2), (998, 50, 1)]
    for race in range(40):
        field = sorted(pick.sample(range(30), 8), key=lambda driver: driver + pick.gauss(0, 6))
        rows += [(race, driver, pick.choice([place, place, place, None, max(1, place - 1)])) for place, driver in enumerate(field, 1)]
    rows += rows[:9] + [(3, None, 1)]
    got = driver_scores(spark.createDataFrame(rows, "raceId long, driverId long, position int")).collect()
    want = dense_scores(rows)
    assert {x.driver_id for x in got} == set(want)
    assert abs(sum(x.score for x in got) - 1) < 1e-9
    assert all(abs(x.score / want[x.driver_id] - 1) < 1e-3 for x in got)


def test_ranks_share_ties_and_leave_gaps(spark):
    rows = spark.range(500).select((F.col("id") % 100).cast("double").alias("x"))
    got = rank_descending(rows, "x").collect()
    assert len(got) == 500 and all(r["rank"] == 1 + 5 * (99 - r.x) for r in got)
    assert rank_descending(rows.limit(0), "x").count() == 0


def test_forecasts_beat_a_constant_and_do_not_know_the_future(spark, sf001, tmp_path):
    tables = DeliveryTables(spark, sf001)
    results, races = tables.current("results"), tables.latest("races")
    rows = starts(results, races)
    learn_podiums(rows.where("race_year <= 2010"), str(tmp_path / "model"))
    got = forecast_podiums(rows.where("race_year > 2010"), str(tmp_path / "model")).collect()
    constant = rows.where("race_year <= 2010").agg(F.avg(F.col("podium").cast("int"))).first()[0]
    error = lambda forecast: sum((forecast(x) - x.podium) ** 2 for x in got) / len(got)
    assert error(lambda x: x.probability) < 0.8 * error(lambda x: constant)

    # The same races with made-up outcomes from a date on: forecasts up to that date stay.
    day = races.where("year = 2015").agg(F.max("date")).first()[0]
    late = races.where(F.col("date") >= day).select("raceId", F.lit(True).alias("late"))
    other = results.join(late, "raceId", "left").withColumn("position", F.when(F.col("late"), 20 - F.col("position")).otherwise(F.col("position")))
    again = forecast_podiums(starts(other, races).where("race_year > 2010"), str(tmp_path / "model"))
    dates = races.select(F.col("raceId").alias("race_id"), "date")
    known = {(x.race_id, x.driver_id): x.probability for x in again.join(dates, "race_id").where(F.col("date") <= day).collect()}
    before = {(x.race_id, x.driver_id): x.probability for x in got}
    assert len(known) > 100 and all(abs(before[key] - p) < 1e-12 for key, p in known.items())


def test_registered_forms(spark, sf001):
    rated = reports.driver_rating(spark, sf001).collect()
    best = sorted(rated, key=lambda x: -x.score)
    assert best[0]["rank"] == 1 and best[-1]["rank"] <= len(rated)
    assert reports.podium_forecast(spark, sf001).where("probability is null or not probability between 0 and 1").count() == 0
    assert reports.podium_forecast(spark, sf001, last_learned=1900).where("probability <> 0.5").count() == 0

"""Streamed loads equal the batch state; approximate reports stay in bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall.operators import stats
from pitwall.operators.enrich import RACE_RESULT_COLUMNS, race_results_current
from pitwall.operators.standings import DRIVER, delivery_seasons, refresh_seasons, wins_standings
from pitwall.sources.deliveries import DeliveryTables, current_rows
from pitwall.streaming.deliveries import land_deliveries, stream_lap_times, stream_results

from golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden-stream"))
    write_golden(spark, folder)
    return DeliveryTables(spark, folder)


def _content(df):
    cols = [c for c in df.columns if c not in ("created_date", "ingestion_date")]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_equals_batch_and_restart_changes_nothing(spark, golden, tmp_path):
    landing = land_deliveries(golden, "results", str(tmp_path / "landing"))
    sink = str(tmp_path / "race_results")
    progress = str(tmp_path / "progress")
    stream_results(spark, golden, landing, sink, progress, files_per_batch=1)
    first = spark.read.parquet(sink).select(*RACE_RESULT_COLUMNS)
    expected = race_results_current(golden)
    assert _content(first) == _content(expected)
    before = _content(first)
    stream_results(spark, golden, landing, sink, progress)
    assert _content(spark.read.parquet(sink).select(*RACE_RESULT_COLUMNS)) == before


def test_streamed_lap_times_keep_latest_delivery(spark, golden, tmp_path):
    landing = land_deliveries(golden, "lap_times", str(tmp_path / "laps"))
    sink = str(tmp_path / "lap_sink")
    stream_lap_times(spark, landing, sink, str(tmp_path / "lap_progress"), "test")
    got = spark.read.parquet(sink)
    assert got.count() == current_rows(golden.read("lap_times")).count()
    assert got.filter(F.col("data_source") != "test").count() == 0


def test_delivery_in_several_files_is_applied_whole(spark, golden, tmp_path):
    """One file a micro-batch, with a race's rows spread over the files of its delivery."""
    landing = str(tmp_path / "parts")
    rows = golden.read("results").repartition(4, "driverId")
    rows.write.partitionBy("file_date").parquet(landing)
    sink, standings = str(tmp_path / "sink"), str(tmp_path / "standings")
    stream_results(spark, golden, landing, sink, str(tmp_path / "progress"),
                   standings_sink=standings, files_per_batch=1)
    expected = race_results_current(golden)
    assert _content(spark.read.parquet(sink).select(*RACE_RESULT_COLUMNS)) == _content(expected)
    columns = ["race_year", "driver_name", "team", "total_points", "wins", "rank"]
    assert (_content(spark.read.parquet(standings).select(*columns))
            == _content(wins_standings(expected, DRIVER).select(*columns)))


def test_season_that_a_race_left_is_refreshed(spark):
    """Made-up races: number 1 moves from 2020 to no season at all, number 2 is not delivered again."""
    races = spark.createDataFrame([(1, 2020, "a"), (2, 2019, "a"), (1, None, "b"), (2, 2019, "b")],
                                  "raceId long, year int, file_date string")
    results = spark.createDataFrame([(1, "a"), (2, "a"), (1, "b")], "raceId long, file_date string")
    seasons = delivery_seasons(races, results, "b")
    assert {r.season for r in seasons.collect()} == {2020, None}
    state = spark.createDataFrame([(None, "x", "n", "t", 5.0, 1), (2020, "y", "n", "t", 3.0, 2), (2019, "z", "n", "t", 1.0, 3)],
                                  "race_year int, driver_name string, driver_nationality string, team string, points double, position int")
    assert {r.driver_name for r in refresh_seasons(state, seasons, DRIVER).collect()} == {"x", "y"}


def test_lap_time_percentiles_within_rank_error(spark, sf001):
    tables = DeliveryTables(spark, sf001)
    approx = stats.lap_time_percentiles(tables)
    laps = (current_rows(tables.read("lap_times")).filter(F.col("milliseconds").isNotNull())
            .select(F.col("raceId").alias("race_id"), "milliseconds"))
    joined = laps.join(approx, "race_id")
    below = joined.groupBy("race_id", "laps_timed", "p50_ms", "p90_ms").agg(
        F.count_if(F.col("milliseconds") < F.col("p50_ms")).alias("lt50"),
        F.count_if(F.col("milliseconds") <= F.col("p50_ms")).alias("le50"),
        F.count_if(F.col("milliseconds") < F.col("p90_ms")).alias("lt90"),
        F.count_if(F.col("milliseconds") <= F.col("p90_ms")).alias("le90"))
    for r in below.collect():
        n = r.laps_timed
        for lo, hi, q in ((r.lt50, r.le50, 0.5), (r.lt90, r.le90, 0.9)):
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_drivers_within_bound(spark, sf001):
    tables = DeliveryTables(spark, sf001)
    approx = {r.race_year: r.drivers for r in stats.distinct_drivers_per_season(tables).collect()}
    races = tables.latest("races").select(F.col("raceId"), F.col("year").alias("race_year"))
    exact = (current_rows(tables.read("results")).join(races, "raceId")
             .groupBy("race_year").agg(F.count_distinct("driverId").alias("n")).collect())
    for r in exact:
        bound = 1 if r.n < 20 else 0.05 * r.n
        assert abs(approx[r.race_year] - r.n) <= bound

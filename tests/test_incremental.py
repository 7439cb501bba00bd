"""Incremental loads on the golden deliveries: laws of partition replacement."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pitwall import reports, streaming
from pitwall.operators.enrich import race_results_current
from pitwall.operators.standings import DRIVER, wins_standings
from pitwall.plans import incremental as inc
from pitwall.plans.layout import Layout
from pitwall.sources.deliveries import DeliveryTables

from pitwall.sources.schemas import raw_schema

from golden import CIRCUITS, CONSTRUCTORS, DELIVERIES, DRIVERS, RACES, result_rows, write_golden

STANDINGS = ["race_year", "driver_name", "driver_nationality", "team", "total_points", "wins", "rank"]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden-inc"))
    write_golden(spark, folder)
    return DeliveryTables(spark, folder)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            full = os.path.join(root, n)
            out[full] = os.stat(full).st_mtime_ns
    return out


def _content(df, drop=("ingestion_date", "created_date")):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_replay_matches_declarative_state_and_keeps_old_seasons(spark, golden, tmp_path):
    layout = Layout.under(str(tmp_path / "layers"))
    inc.incremental_load(golden, DELIVERIES[0], "test", layout)
    season_2020 = layout.presentation_path("driver_standings") + "/race_year=2020"
    before = _files(season_2020)
    assert before
    for d in DELIVERIES[1:]:
        counts = {r.dataset: r.rows for r in
                  inc.incremental_load(golden, d, "test", layout).collect()}
    assert _files(season_2020) == before
    assert len(counts) == 12
    stored = spark.read.parquet(layout.presentation_path("driver_standings"))
    expected = wins_standings(race_results_current(golden), DRIVER)
    cols = ["race_year", "driver_name", "driver_nationality", "team", "total_points", "wins",
            "rank"]
    assert _content(stored.select(*cols)) == _content(expected.select(*cols))
    results = spark.read.parquet(layout.presentation_path("race_results"))
    assert results.count() == race_results_current(golden).count() == counts["race_results_batch"]


def test_rerun_and_resume_change_nothing_but_stamps(spark, golden, tmp_path):
    clean = Layout.under(str(tmp_path / "clean"))
    resumed = Layout.under(str(tmp_path / "resumed"))
    for d in DELIVERIES:
        inc.incremental_load(golden, d, "test", clean, register=False)
    for d in DELIVERIES[:-1]:
        inc.incremental_load(golden, d, "test", resumed, register=False)
    inc.incremental_load(golden, DELIVERIES[-1], "test", resumed,
                         stop_after="race_results_batch", register=False)
    inc.incremental_load(golden, DELIVERIES[-1], "test", resumed, register=False)
    inc.incremental_load(golden, DELIVERIES[-1], "test", resumed, register=False)
    for folder in ("race_results", "driver_standings", "constructor_standings",
                   "calculated_race_results"):
        a = spark.read.parquet(clean.presentation_path(folder))
        b = spark.read.parquet(resumed.presentation_path(folder))
        assert _content(a) == _content(b), folder
    for name in ("results", "lap_times", "pit_stops", "qualifying"):
        a = spark.read.parquet(clean.processed_path(name))
        b = spark.read.parquet(resumed.processed_path(name))
        assert _content(a) == _content(b), name


def test_rejects_missing_or_malformed_dates(golden, tmp_path):
    layout = Layout.under(str(tmp_path / "bad"))
    for bad in (None, "", "2021-3-21", "21-03-2021", "2021-02-30"):
        with pytest.raises(ValueError):
            inc.incremental_load(golden, bad, "test", layout)
    assert not os.path.exists(layout.processed)


def test_fact_load_keeps_only_latest_delivery_of_a_race(spark, golden, tmp_path):
    layout = Layout.under(str(tmp_path / "facts"))
    where = None
    for d in DELIVERIES:
        where = inc.load_fact_batch(golden, "results", d, "test", layout, register=False)
    stored = inc.read_stored(spark, layout, where)
    assert stored.schema["race_id"].dataType.simpleString() == "bigint"
    assert stored.columns[:2] == ["result_id", "race_id"]
    assert stored.count() == 14
    assert stored.filter(F.col("filename") != F.col("file_date")).count() == 0


def _written(spark, folder, name, rows):
    spark.createDataFrame(rows, raw_schema(name, with_delivery=True)).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_season_that_loses_its_last_race_is_emptied(spark, tmp_path):
    """Made-up correction: race 3, the only one of 2021 so far, moves to 2020."""
    folder, dates = write_golden(spark, str(tmp_path / "raw")), DELIVERIES[:2]
    moved = {r[0]: r if r[0] != 3 else (3, 2020, 4, 1, "Moved Grand Prix", r[5], r[6], "u") for r in RACES}
    _written(spark, folder, "races", [r + (d,) for d in dates for r in RACES] + [r + ("2021-05-02",) for r in moved.values()])
    results = [r for r in result_rows() if r[-1] in dates]
    _written(spark, folder, "results", results + [r[:-1] + ("2021-05-02",) for r in results if r[1] == 3])
    for name, rows in (("circuits", CIRCUITS), ("constructors", CONSTRUCTORS), ("drivers", DRIVERS)):
        _written(spark, folder, name, [r + (d,) for d in (*dates, "2021-05-02") for r in rows])

    expected = _content(reports.driver_standings_wins(spark, folder))
    assert {r[0] for r in expected} == {2020}
    assert _content(reports.refresh_driver_standings_seasons(spark, folder)) == expected
    assert _content(streaming.stream_driver_standings(spark, folder)) == expected
    layout = Layout.under(str(tmp_path / "layers"), processed_db="emptied_processed", presentation_db="emptied_presentation")
    inc.replay_all_batches(DeliveryTables(spark, folder), "test", layout)
    assert _content(spark.table("emptied_presentation.driver_standings").select(*STANDINGS)) == expected


def test_a_first_delivery_without_a_fact_still_loads(spark, tmp_path):
    folder = write_golden(spark, str(tmp_path / "raw"))
    stops = spark.read.parquet(f"{folder}/pit_stops.parquet").filter(F.col("file_date") > DELIVERIES[0]).collect()
    _written(spark, folder, "pit_stops", stops)
    layout = Layout.under(str(tmp_path / "layers"), processed_db="absent_processed", presentation_db="absent_presentation")
    for date in DELIVERIES[:2]:
        counts = {r.dataset: r.rows for r in inc.incremental_load(DeliveryTables(spark, folder), date, "test", layout).collect()}
        assert counts["load_pit_stops_batch"] == sum(r.file_date <= date for r in stops)
    for table in ("absent_processed.results", "absent_processed.pit_stops", "absent_presentation.race_results"):
        columns = {c.name: c for c in spark.catalog.listColumns(table)}
        assert [c.name for c in columns.values() if c.isPartition] == ["race_id"] and columns["race_id"].dataType == "bigint"

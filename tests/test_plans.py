"""Plan shape: filters reach the scans, no cartesian products, no Python rows."""

from __future__ import annotations

import re

import pytest

from pitwall import reports
from pitwall.sources.deliveries import DeliveryTables

READ_ONLY = [
    "dominant_drivers_all_time", "ranked_dominant_teams", "top_drivers_by_season",
    "driver_standings_wins", "constructor_standings_wins", "orphan_results",
    "late_race_deliveries", "delivery_manifest", "race_winners", "youngest_winners",
    "qualifying_best_times", "driver_career_summary", "fastest_lap_per_race",
    "pit_stop_summary", "lap_time_percentiles", "standings_after_each_race", "grid_vs_finish",
]


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_product_or_python_rows(spark, sf001, name, capsys):
    plan = _plan(getattr(reports, name)(spark, sf001), capsys)
    spark.catalog.dropTempView("v_dominant_teams")  # a session view is listed in every database
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


def test_latest_snapshot_filter_is_pushed_to_the_scan(spark, sf001, capsys):
    plan = _plan(DeliveryTables(spark, sf001).latest("races"), capsys)
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,ScalarSubquery" in plan


def test_current_rows_prune_columns_on_the_key_side(spark, sf001, capsys):
    plan = _plan(DeliveryTables(spark, sf001).current("lap_times").select("raceId", "lap"),
                 capsys)
    assert "ReadSchema: struct<raceId:bigint,file_date:string>" in plan


def test_season_trend_scans_the_finishes_once(spark, sf001, capsys):
    trend, ranking = (_plan(getattr(reports, name)(spark, sf001), capsys).count("ReadSchema")
                      for name in ("top_drivers_by_season", "dominant_drivers_all_time"))
    assert trend == ranking


def test_laps_are_dealt_out_by_race_alone(spark, sf001, capsys):
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", _plan(reports.race_trace(spark, sf001), capsys))
    assert keys and not [key for key in keys if "driver" in key.lower() or "lap" in key]

"""Hand-checked results on the small golden deliveries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitwall import reports
from pitwall.operators.dominance import dominance, rank_dominance, scored_finishes, season_trend
from pitwall.operators.enrich import enriched_results, race_report
from pitwall.operators.standings import CONSTRUCTOR, DRIVER, dense_standings, wins_standings
from pitwall.operators.enrich import race_results_current
from pitwall.sources.deliveries import DeliveryTables

from golden import CORRECTION, write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    write_golden(spark, folder)
    return DeliveryTables(spark, folder)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_driver_standings_both_rules(golden):
    dense = dense_standings(enriched_results(golden), DRIVER)
    wins = wins_standings(race_results_current(golden), DRIVER)
    assert _rows(dense, "race_year", "driver_name", "team", "total_points", "rank") == sorted([
        (2020, "Ann Ash", "Red", 10.0, 1), (2020, "Bo Birch", "Blue", 10.0, 1),
        (2020, "Cy Cedar", "Blue", 10.0, 1), (2020, "Di Dale", "Blue", 0.5, 2),
        (2020, "Di Dale", "Red", 0.0, 3), (2021, "Bo Birch", "Blue", 16.0, 1),
        (2021, "Ann Ash", "Red", 14.0, 2)])
    assert _rows(wins, "race_year", "driver_name", "team", "total_points", "wins", "rank") == \
        sorted([(2020, "Ann Ash", "Red", 10.0, 1, 1), (2020, "Bo Birch", "Blue", 10.0, 0, 2),
                (2020, "Cy Cedar", "Blue", 10.0, 0, 2), (2020, "Di Dale", "Blue", 0.5, 0, 4),
                (2020, "Di Dale", "Red", 0.0, 0, 5), (2021, "Bo Birch", "Blue", 16.0, 1, 1),
                (2021, "Ann Ash", "Red", 14.0, 1, 2)])


def test_team_standings(golden):
    dense = dense_standings(enriched_results(golden), CONSTRUCTOR)
    wins = wins_standings(race_results_current(golden), CONSTRUCTOR)
    assert _rows(dense, "race_year", "team", "total_points", "rank") == sorted([
        (2020, "Blue", 20.5, 1), (2020, "Red", 10.0, 2),
        (2021, "Blue", 16.0, 1), (2021, "Red", 14.0, 2)])
    assert _rows(wins, "race_year", "team", "total_points", "wins", "rank") == sorted([
        (2020, "Blue", 20.5, 0, 1), (2020, "Red", 10.0, 1, 2),
        (2021, "Blue", 16.0, 1, 1), (2021, "Red", 14.0, 1, 2)])


def test_race_report_order(golden):
    report = race_report(enriched_results(golden)).collect()
    assert [(r.driver_name, r.points) for r in report] == [
        ("Cy Cedar", 6.0), ("Bo Birch", 4.0), ("Di Dale", 0.5), ("Ann Ash", 0.0)]
    assert report[0].race_date is not None and report[0].circuit_location == "Abu Dhabi"


def test_scored_finishes_and_dominance(golden):
    scored = scored_finishes(golden)
    assert scored.count() == 11
    dom = dominance(scored, "driver_name", 2).collect()
    assert [(r.driver_name, r.total_races, r.total_points, r.avg_points) for r in dom] == [
        ("Ann Ash", 4, 38, 9.5), ("Bo Birch", 4, 36, 9.0), ("Cy Cedar", 2, 17, 8.5)]
    ranked = rank_dominance(dominance(scored, "driver_name", 2), "driver_rank")
    assert [r.driver_rank for r in ranked.collect()] == [1, 2, 3]


def test_unknown_circuit_counts_only_where_circuits_are_not_joined(golden):
    scored = scored_finishes(golden)
    assert scored.filter(F.col("race_year") == 2020).filter(
        F.col("driver_name") == "Ann Ash").count() == 2
    enriched = enriched_results(golden)
    assert enriched.filter(F.col("race_id") == 5).count() == 0
    assert enriched.filter(F.col("driver_id") == 99).count() == 0


def test_race_winners_and_career(spark, golden):
    winners = reports.race_winners(spark, golden.folder)
    assert _rows(winners, "race_id", "driver_name") == [
        (1, "Ann Ash"), (3, "Ann Ash"), (4, "Bo Birch")]
    career = {r.driver_id: r for r in reports.driver_career_summary(spark, golden.folder).collect()}
    assert (career[1].starts, career[1].wins, career[1].podiums) == (4, 2, 3)
    assert career[1].first_season == 2020 and career[1].last_season == 2021


def test_season_trend_of_the_best_names(golden):
    trend = season_trend(scored_finishes(golden), "driver_name", 2, 2).collect()
    assert [(r.race_year, r.driver_name, r.total_races, r.total_points, r.avg_points) for r in trend] == [
        (2020, "Ann Ash", 2, 20, 10.0), (2020, "Bo Birch", 2, 17, 8.5),
        (2021, "Bo Birch", 2, 19, 9.5), (2021, "Ann Ash", 2, 18, 9.0)]


def test_a_later_delivery_replaces_the_race(spark, tmp_path):
    folder = write_golden(spark, str(tmp_path / "corrected"), corrected=True)
    loaded = reports.load_results_batch(spark, folder).filter("race_id = 4")
    assert sorted((r.driver_id, r.position, r.points, r.file_date) for r in loaded.collect()) == [
        (1, 1, 10.0, CORRECTION), (2, None, 0.0, CORRECTION)]

    # Race 4 left 2021, and only its own delivery knows the team's new name.
    drivers = [(2021, "Ann Ash", "Red", 10.0, 1, 1), (2021, "Bo Birch", "Blue", 6.0, 0, 2),
               (2022, "Ann Ash", "Red", 10.0, 1, 1), (2022, "Bo Birch", "Azure", 0.0, 0, 2)]
    teams = [(2021, "Blue", 6.0, 0, 2), (2021, "Red", 10.0, 1, 1),
             (2022, "Azure", 0.0, 0, 2), (2022, "Red", 10.0, 1, 1)]
    for job in (reports.driver_standings_wins, reports.refresh_driver_standings_seasons):
        rows = job(spark, folder).filter("race_year > 2020")
        assert _rows(rows, "race_year", "driver_name", "team", "total_points", "wins", "rank") == drivers
    for job in (reports.constructor_standings_wins, reports.refresh_constructor_standings_seasons):
        rows = job(spark, folder).filter("race_year > 2020")
        assert _rows(rows, "race_year", "team", "total_points", "wins", "rank") == teams

"""Loads that hold back partial redeliveries, and the changes that deliveries make to standings."""

from __future__ import annotations

from pitwall import reports
from pitwall.plans import guarded
from pitwall.plans.layout import Layout
from pitwall.sources.deliveries import DeliveryTables
from pitwall.sources.schemas import raw_schema

from golden import CORRECTION, DELIVERIES, result_rows, write_golden


def test_partial_redeliveries_are_held_back(spark, tmp_path):
    """Made-up redeliveries: race 1 lacks a row, then comes whole with one more; race 2 without its null id."""
    folder = write_golden(spark, str(tmp_path / "raw"))
    rows = result_rows()
    of = lambda race, date: [r[:-1] + (date,) for r in rows if r[1] == race]
    rows += of(1, "2021-05-01")[1:] + of(1, "2021-05-02") + [(99, 1, 9) + rows[0][3:-1] + ("2021-05-02",)]
    rows += [(None, 2, 9) + rows[0][3:-1] + (DELIVERIES[0],)] + of(2, "2021-05-02") * 2
    spark.createDataFrame(rows, raw_schema("results", with_delivery=True)).write.mode("overwrite").parquet(f"{folder}/results.parquet")
    tables = DeliveryTables(spark, folder)
    layout = Layout.under(str(tmp_path / "layers"), processed_db="guarded_processed", presentation_db="guarded_presentation")
    expected = [("results", 1, "2021-05-01", 1, 0, False), ("results", 1, "2021-05-02", 0, 1, True), ("results", 2, "2021-05-02", 0, 0, True)]
    assert sorted(tuple(x) for x in guarded.guarded_load(tables, "test", layout, ("results",)).collect()) == expected
    stored = lambda: sorted((x.race_id, x.result_id or 0, x.file_date) for x in spark.table("guarded_processed.results").collect())
    before = stored()
    assert [x for x in before if x[0] == 1] == [(1, i, "2021-05-02") for i in (1, 2, 3, 4, 99)]
    held = spark.table("guarded_processed.results_quarantine").collect()
    assert sorted((x.race_id, x.result_id, x.file_date) for x in held) == [(1, i, "2021-05-01") for i in (2, 3, 4)]

    guarded.load_guarded(tables, "results", "2021-05-02", "test", layout)
    assert stored() == before
    assert sorted(tuple(x) for x in guarded.guarded_load(tables, "test", layout, ("results",)).collect()) == expected


def test_changes_in_date_order_give_the_standings(spark, tmp_path):
    folder = write_golden(spark, str(tmp_path / "corrected"), corrected=True)
    found = reports.standings_changes(spark, folder).collect()
    state = {}
    for row in sorted(found, key=lambda x: x.file_date):
        key, old, new = row[1:5], (row.old_points, row.old_wins, row.old_rank), (row.new_points, row.new_wins, row.new_rank)
        assert state.get(key, (None,) * 3) == old and (row.change == "added") == (key not in state)
        if row.change == "removed":
            assert new == (None,) * 3
            del state[key]
        else:
            state[key] = new
    assert state == {tuple(x)[:4]: tuple(x)[4:] for x in reports.driver_standings_wins(spark, folder).collect()}
    assert {x.change for x in found} == {"added", "changed"} and all(x.race_year > 2020 for x in found if x.file_date > DELIVERIES[0])


def test_pit_stops_are_told_apart_by_driver_and_stop(spark, tmp_path):
    """The made-up correction of race 4 has both drivers' stops, so it replaces them."""
    tables = DeliveryTables(spark, write_golden(spark, str(tmp_path / "raw"), corrected=True))
    layout = Layout.under(str(tmp_path / "layers"), processed_db="stops_processed")
    assert [tuple(x) for x in guarded.guarded_load(tables, "test", layout, ("pit_stops",)).collect()] == [
        ("pit_stops", 4, CORRECTION, 0, 0, True)]

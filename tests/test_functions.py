"""Column expressions on edge cases."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from pitwall.functions.columns import full_name, position_score, race_timestamp, session_time_ms


def test_race_timestamp_is_utc_and_null_for_bad_times(spark):
    rows = [(_dt.date(2020, 7, 5), "13:10:00"), (_dt.date(2020, 7, 5), "\\N"),
            (_dt.date(2020, 7, 5), "25:00:00"), (_dt.date(2020, 7, 5), None),
            (None, "13:10:00"), (_dt.date(2020, 7, 5), "13:10")]
    df = spark.createDataFrame(rows, "d DATE, t STRING")
    got = [r.ts for r in df.select(
        F.date_format(race_timestamp("d", "t"), "yyyy-MM-dd HH:mm:ss").alias("ts")).collect()]
    assert got == ["2020-07-05 13:10:00", None, None, None, None, None]


def test_session_time_parsing(spark):
    texts = ["1:20.500", "0:59.999", "12:00.000", "\\N", "", None, "1:2.500", "1:20.5",
             "80.500", "1:60.000"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.ms for r in df.select(session_time_ms("t").alias("ms")).collect()]
    assert got == [80500, 59999, 720000, None, None, None, None, None, None, None]


def test_full_name_keeps_nulls_and_bytes(spark):
    # Made-up names; the second forename is in decomposed Unicode form.
    df = spark.createDataFrame(
        [(("Ann", "Ash"),), (("Zoe\u0301", "Ash"),), ((None, "Ash"),), (None,)],
        "name STRUCT<forename: STRING, surname: STRING>")
    got = [r.n for r in df.select(full_name("name").alias("n")).collect()]
    assert got == ["Ann Ash", "Zoe\u0301 Ash", None, None]


def test_position_score(spark):
    df = spark.createDataFrame([(1,), (10,), (None,)], "p INT")
    assert [r.s for r in df.select(position_score("p").alias("s")).collect()] == [10, 1, None]


def test_namesakes_merge_only_after_normalization(spark, tmp_path):
    from pitwall.operators.quality import namesake_drivers
    from pitwall.sources.deliveries import DeliveryTables
    from pitwall.sources.schemas import raw_schema

    # Made-up drivers: ids 1 and 2 share a name, id 3 spells it decomposed,
    # id 4 is alone; an older snapshot must be ignored.
    rows = [(1, "a", None, "\\N", ("Jos\u00e9", "Ash"), None, "X", "u", "2021-03-28"),
            (2, "b", None, "\\N", ("Jos\u00e9", "Ash"), None, "X", "u", "2021-03-28"),
            (3, "c", None, "\\N", ("Jose\u0301", "Ash"), None, "X", "u", "2021-03-28"),
            (4, "d", None, "\\N", ("Ann", "Ash"), None, "X", "u", "2021-03-28"),
            (5, "e", None, "\\N", ("Ann", "Ash"), None, "X", "u", "2021-03-21")]
    spark.createDataFrame(rows, raw_schema("drivers", with_delivery=True)) \
        .write.parquet(str(tmp_path / "drivers.parquet"))
    got = namesake_drivers(DeliveryTables(spark, str(tmp_path))).collect()
    assert [(r.normalized_name, r.driver_ids, r.forms) for r in got] == [
        ("Jos\u00e9 Ash", [1, 2, 3], 2)]


"""Raw file readers with declared schemas, and partition-replacing writers."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pitwall.sinks.catalog import create_layer_database, reset_layer_database
from pitwall.session import LISTING_TASKS, RECOMMENDED_CONF, run_folder
from pitwall.sinks.writers import (
    overwrite_partitions_path,
    overwrite_partitions_table,
    read_partitions,
    refresh_partitions,
    write_routed,
)


def test_partition_replacement_on_paths_keeps_other_partitions(spark, tmp_path):
    path = str(tmp_path / "facts")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "race_id BIGINT, v STRING")
    overwrite_partitions_path(first, path, ["race_id"])
    kept = os.listdir(os.path.join(path, "race_id=1"))
    overwrite_partitions_path(spark.createDataFrame([(2, "c")], "race_id BIGINT, v STRING"),
                              path, ["race_id"])
    assert os.listdir(os.path.join(path, "race_id=1")) == kept
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("race_id", "v").collect())
    assert got == [(1, "a"), (2, "c")]


def test_partition_replacement_on_tables_binds_by_name(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_test")
    table = "sink_test.facts"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "race_id BIGINT, v STRING, w STRING")
    overwrite_partitions_table(df, table, ["race_id"], path=str(tmp_path / "t"))
    swapped = spark.createDataFrame([("y2", "b2", 2)], "w STRING, v STRING, race_id BIGINT")
    overwrite_partitions_table(swapped, table, ["race_id"])
    got = sorted(tuple(r) for r in spark.table(table).select("race_id", "v", "w").collect())
    assert got == [(1, "a", "x"), (2, "b2", "y2")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").upper() == "STATIC"


def test_first_load_by_race_equals_spark_writer(spark, tmp_path):
    """One file a race, also for a null race, with the values and types that Spark's writer stores."""
    rows = spark.range(4000).selectExpr(
        "nullif(id % 40, 7) AS race_id", "nullif(concat('\u00e9 ', id), '\u00e9 3') AS v", "CAST(id AS FLOAT) / 3 AS points",
        "CAST(id AS INT) AS lap", "timestamp_micros(id * 1000003 - 900000000000000) AS at", "DATE'1950-05-13' AS day")
    rows.write.partitionBy("race_id").parquet(str(tmp_path / "spark"))
    overwrite_partitions_path(rows, str(tmp_path / "path"), ["race_id"])
    create_layer_database(spark, "first_load")
    overwrite_partitions_table(rows.limit(0), "first_load.laps", ["race_id"], path=str(tmp_path / "table"))  # no row yet
    overwrite_partitions_table(rows, "first_load.laps", ["race_id"])
    expected = spark.read.schema(rows.schema).parquet(str(tmp_path / "spark")).select(*rows.columns)
    for stored in (spark.read.schema(rows.schema).parquet(str(tmp_path / "path")), spark.table("first_load.laps")):
        stored = stored.select(*rows.columns)
        assert stored.dtypes == rows.dtypes and stored.count() == 4000
        assert stored.exceptAll(expected).isEmpty()
    for name in ("path", "table"):
        folders = [x for x in (tmp_path / name).iterdir() if x.is_dir()]
        assert len(folders) == 40 and all(os.listdir(x) == ["part-0.parquet"] for x in folders)
    # A later load replaces its races only.
    overwrite_partitions_table(rows.where("race_id = 5").limit(1), "first_load.laps", ["race_id"])
    assert spark.table("first_load.laps").count() == 3901


def test_later_loads_by_race_keep_one_file_a_race(spark, tmp_path):
    """Later loads replace files in place, also for a null race and one that lost its rows, and show in the table."""
    create_layer_database(spark, "later_load")
    table, path = "later_load.laps", str(tmp_path / "laps")
    schema = "race_id BIGINT, at TIMESTAMP, v STRING"
    rows = lambda *ids, v: spark.createDataFrame([(i, None, v) for i in ids], schema).withColumn("at", F.lit("1500-01-01 00:00:01").cast("timestamp"))
    overwrite_partitions_table(rows(1, 2, None, v="first"), table, ["race_id"], path=path)
    assert spark.table(table).count() == 3
    overwrite_partitions_table(rows(2, None, 4, v="second"), table, ["race_id"], path=path)
    refresh_partitions(rows(5, v="third"), spark.createDataFrame([(1,), (5,)], "r BIGINT"), path, "race_id", table=table)
    assert all(os.listdir(x) == ["part-0.parquet"] for x in (tmp_path / "laps").iterdir() if x.is_dir())
    expected = {(2, "second"), (None, "second"), (4, "second"), (5, "third")}
    stored = read_partitions(spark, path, rows(1, v="").schema, "race_id")
    for found in (stored, spark.table(table)):
        assert {tuple(x) for x in found.select("race_id", "v").collect()} == expected
    assert stored.exceptAll(spark.table(table).select(*stored.columns)).isEmpty()
    asked = spark.createDataFrame([(2,), (3,), (None,)], "race_id BIGINT")
    assert read_partitions(spark, path, stored.select("v").schema, "race_id", values=asked).count() == 2


def test_races_of_another_writer_are_replaced_as_a_whole(spark, tmp_path):
    path = str(tmp_path / "laps")
    old = spark.range(6).selectExpr("id % 3 AS race_id", "id AS v", "timestamp_seconds(id - 9000000000) AS at")
    old.repartition(3).write.partitionBy("race_id").parquet(path)
    overwrite_partitions_path(old.where("v in (1, 2, 5)").withColumn("v", F.lit(9).cast("bigint")), path, ["race_id"])
    expected = spark.read.schema(old.schema).parquet(path).select(*old.columns)
    stored = read_partitions(spark, path, old.schema, "race_id")
    assert stored.count() == 5 and stored.where("v = 9").count() == 3
    assert stored.exceptAll(expected).isEmpty()


def test_routed_writer_rejects_unknown_targets(spark, tmp_path):
    df = spark.range(1)
    write_routed(df, "path", path=str(tmp_path / "p"))
    assert spark.read.parquet(str(tmp_path / "p")).count() == 1
    try:
        write_routed(df, "adls", path=str(tmp_path / "q"))
    except ValueError:
        pass
    else:
        raise AssertionError("unknown target accepted")
    assert not (tmp_path / "q").exists()


def test_reset_keeps_a_database_with_managed_tables(spark, tmp_path):
    create_layer_database(spark, "reset_test")
    spark.range(3).write.format("parquet").option("path", str(tmp_path / "t")).saveAsTable("reset_test.external")
    reset_layer_database(spark, "reset_test")
    assert not spark.catalog.tableExists("reset_test.external")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3
    spark.range(3).write.saveAsTable("reset_test.managed")
    with pytest.raises(ValueError, match="managed"):
        reset_layer_database(spark, "reset_test")
    assert spark.table("reset_test.managed").count() == 3


def test_jobs_list_their_folders_with_few_tasks(spark):
    spark.conf.unset(LISTING_TASKS)
    run_folder(spark, "listing")
    assert spark.conf.get(LISTING_TASKS) == RECOMMENDED_CONF[LISTING_TASKS]
    spark.conf.set(LISTING_TASKS, "7")
    run_folder(spark, "listing")
    assert spark.conf.get(LISTING_TASKS) == "7"
    spark.conf.unset(LISTING_TASKS)

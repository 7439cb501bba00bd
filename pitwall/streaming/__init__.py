"""Continuous loads: deliveries read as a stream, each replacing its races.

The functions here take a Spark session and the folder of raw delivery
tables, land the deliveries as one folder per date under a new run folder
in the shared checkpoint folder, run the stream until every delivery is
consumed, and return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pitwall.operators.enrich import RACE_RESULT_COLUMNS
from pitwall.session import run_folder
from pitwall.sinks.writers import read_partitions
from pitwall.sources.deliveries import DeliveryTables
from pitwall.streaming.deliveries import (
    land_deliveries,
    stream_lap_times,
    stream_results,
)

# Data-source label stored in the lineage columns of the streamed loads.
DATA_SOURCE = "raw-deliveries"

# Stored schemas (DDL), so partition columns keep their written types on reading.
RACE_RESULTS_SCHEMA = (
    "race_id BIGINT, race_year INT, race_name STRING, race_date TIMESTAMP, "
    "circuit_location STRING, driver_name STRING, driver_number INT, "
    "driver_nationality STRING, team STRING, grid INT, fastest_lap INT, race_time STRING, "
    "points FLOAT, position INT, file_date STRING, created_date TIMESTAMP")
STANDINGS_SCHEMA = (
    "race_year INT, driver_name STRING, driver_nationality STRING, team STRING, "
    "total_points DOUBLE, wins BIGINT, rank INT")
LAP_TIMES_SCHEMA = (
    "race_id BIGINT, driver_id BIGINT, lap INT, position INT, time STRING, "
    "milliseconds INT, ingestion_date TIMESTAMP, filename STRING, data_source STRING, "
    "file_date STRING")


def stream_race_results(spark: SparkSession, folder: str) -> DataFrame:
    """Race results kept current as result deliveries stream in."""
    raw = DeliveryTables(spark, folder)
    root = run_folder(spark, "stream-results")
    landing = land_deliveries(raw, "results", f"{root}/landing/results")
    sink = f"{root}/presentation/race_results"
    stream_results(spark, raw, landing, sink, f"{root}/progress/race_results")
    return read_partitions(spark, sink, StructType.fromDDL(RACE_RESULTS_SCHEMA), "race_id").select(*RACE_RESULT_COLUMNS)


def stream_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Driver standings (points, then wins) kept current as results stream in."""
    raw = DeliveryTables(spark, folder)
    root = run_folder(spark, "stream-standings")
    landing = land_deliveries(raw, "results", f"{root}/landing/results")
    sink = f"{root}/presentation/race_results"
    standings = f"{root}/presentation/driver_standings"
    stream_results(spark, raw, landing, sink, f"{root}/progress/race_results",
                   standings_sink=standings)
    return spark.read.schema(STANDINGS_SCHEMA).parquet(standings).select(
        "race_year", "driver_name", "driver_nationality", "team", "total_points", "wins",
        "rank")


def stream_lap_times_load(spark: SparkSession, folder: str) -> DataFrame:
    """Lap times loaded continuously, each delivery replacing its races."""
    raw = DeliveryTables(spark, folder)
    root = run_folder(spark, "stream-laps")
    landing = land_deliveries(raw, "lap_times", f"{root}/landing/lap_times")
    sink = f"{root}/processed/lap_times"
    stream_lap_times(spark, landing, sink, f"{root}/progress/lap_times", DATA_SOURCE)
    return read_partitions(spark, sink, StructType.fromDDL(LAP_TIMES_SCHEMA), "race_id").select(
        "race_id", "driver_id", "lap", "position", "time", "milliseconds", "ingestion_date",
        "filename", "data_source", "file_date")

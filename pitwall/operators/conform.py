"""Conforming raw datasets into the processed layer.

Each dataset is renamed to snake case, loses its ``url`` (and, for
results, ``statusId``), and gets audit columns. A full load appends
``ingestion_date``; a dated batch appends the lineage columns
``data_source``, ``file_date``, ``ingestion_date`` and ``filename`` in the
order each processed table has always had. Races keep the seven full-load
columns in both modes.

Every function ends in one ``select``, so the output column order never
depends on the sink.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import audit_clock, full_name, race_timestamp

# Output columns of each dataset before the audit columns: (name, raw source).
_RENAMES = {
    "circuits": [
        ("circuit_id", "circuitId"), ("circuit_ref", "circuitRef"), ("name", "name"),
        ("location", "location"), ("country", "country"), ("latitude", "lat"),
        ("longitude", "lng"), ("altitude", "alt"),
    ],
    "constructors": [
        ("constructor_id", "constructorId"), ("constructor_ref", "constructorRef"),
        ("name", "name"), ("nationality", "nationality"),
    ],
    "results": [
        ("result_id", "resultId"), ("race_id", "raceId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"), ("number", "number"), ("grid", "grid"),
        ("position", "position"), ("position_text", "positionText"),
        ("position_order", "positionOrder"), ("points", "points"), ("laps", "laps"),
        ("time", "time"), ("milliseconds", "milliseconds"), ("fastest_lap", "fastestLap"),
        ("rank", "rank"), ("fastest_lap_time", "fastestLapTime"),
        ("fastest_lap_speed", "fastestLapSpeed"),
    ],
    "pit_stops": [
        ("race_id", "raceId"), ("driver_id", "driverId"), ("stop", "stop"), ("lap", "lap"),
        ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds"),
    ],
    "lap_times": [
        ("race_id", "raceId"), ("driver_id", "driverId"), ("lap", "lap"),
        ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds"),
    ],
    "qualifying": [
        ("qualify_id", "qualifyId"), ("race_id", "raceId"), ("driver_id", "driverId"),
        ("constructor_id", "constructorId"), ("number", "number"),
        ("position", "position"), ("q1", "q1"), ("q2", "q2"), ("q3", "q3"),
    ],
}

# Lineage column order of a dated batch, per dataset.
_LINEAGE_SOURCE_FIRST = ("data_source", "file_date", "ingestion_date", "filename")
_LINEAGE_STAMP_FIRST = ("ingestion_date", "filename", "data_source", "file_date")
BATCH_LINEAGE = {
    "circuits": _LINEAGE_SOURCE_FIRST,
    "constructors": _LINEAGE_SOURCE_FIRST,
    "results": _LINEAGE_SOURCE_FIRST,
    "drivers": _LINEAGE_STAMP_FIRST,
    "pit_stops": _LINEAGE_STAMP_FIRST,
    "lap_times": _LINEAGE_STAMP_FIRST,
    "qualifying": _LINEAGE_STAMP_FIRST,
    "races": (),
}

# Column each processed table is stored by, where it has one.
PARTITION_COLUMN = {"races": "race_year", "results": "race_id"}


def _base_columns(name: str) -> list[Column]:
    """Conformed columns of a dataset, without audit columns."""
    if name == "races":
        return [
            F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
            F.col("round"), F.col("circuitId").alias("circuit_id"), F.col("name"),
        ]
    if name == "drivers":
        return [
            F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
            F.col("number"), F.col("code"), full_name("name").alias("name"),
            F.col("dob"), F.col("nationality"),
        ]
    return [F.col(src).alias(out) for out, src in _RENAMES[name]]


def conform_full(df: DataFrame, name: str, stamp: Column | None = None) -> DataFrame:
    """Full-load shape of a raw dataset, with ``ingestion_date``."""
    stamp = audit_clock() if stamp is None else stamp
    cols = _base_columns(name) + [stamp.alias("ingestion_date")]
    if name == "races":
        cols.append(race_timestamp("date", "time").alias("race_timestamp"))
    return df.select(*cols)


def conform_batch(df: DataFrame, name: str, file_date: str, data_source: str,
                  stamp: Column | None = None) -> DataFrame:
    """Dated-batch shape of a raw dataset, with its lineage columns.

    ``filename`` holds the delivery date, as the processed tables always
    have. Races compute the lineage and then keep only the seven full-load
    columns.
    """
    if name == "races":
        return conform_full(df, name, stamp)
    stamp = audit_clock() if stamp is None else stamp
    lineage = {
        "data_source": F.lit(data_source).cast("string"),
        "file_date": F.lit(file_date).cast("string"),
        "ingestion_date": stamp,
        "filename": F.lit(file_date).cast("string"),
    }
    cols = _base_columns(name) + [lineage[c].alias(c) for c in BATCH_LINEAGE[name]]
    return df.select(*cols)


# Processed dimension views used by the joins; they keep what the reports need.
def race_dimension(races: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """Races with the columns the joins use, from raw races."""
    cols = [
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
        F.col("circuitId").alias("circuit_id"), F.col("name").alias("race_name"),
        race_timestamp("date", "time").alias("race_date"), F.col("date").alias("race_day"),
    ]
    if keep_delivery:
        cols.append(F.col("file_date"))
    return races.select(*cols)


def circuit_dimension(circuits: DataFrame, keep_delivery: bool = False) -> DataFrame:
    cols = [F.col("circuitId").alias("circuit_id"), F.col("location").alias("circuit_location"),
            F.col("name").alias("circuit_name")]
    if keep_delivery:
        cols.append(F.col("file_date"))
    return circuits.select(*cols)


def driver_dimension(drivers: DataFrame, keep_delivery: bool = False) -> DataFrame:
    cols = [F.col("driverId").alias("driver_id"), full_name("name").alias("driver_name"),
            F.col("number").alias("driver_number"),
            F.col("nationality").alias("driver_nationality"), F.col("dob").alias("driver_dob")]
    if keep_delivery:
        cols.append(F.col("file_date"))
    return drivers.select(*cols)


def constructor_dimension(constructors: DataFrame, keep_delivery: bool = False) -> DataFrame:
    cols = [F.col("constructorId").alias("constructor_id"), F.col("name").alias("team")]
    if keep_delivery:
        cols.append(F.col("file_date"))
    return constructors.select(*cols)


def result_facts(results: DataFrame, keep_delivery: bool = False) -> DataFrame:
    """Results with the columns the reports use, from raw results."""
    cols = [
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        F.col("grid"), F.col("position"), F.col("fastestLap").alias("fastest_lap"),
        F.col("time").alias("race_time"), F.col("points"),
    ]
    if keep_delivery:
        cols.append(F.col("file_date"))
    return results.select(*cols)

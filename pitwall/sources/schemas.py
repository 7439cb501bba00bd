"""Declared schemas of the eight raw motor-racing datasets.

Raw data is always read with these schemas, never inferred. Ids are 64-bit
integers; lap, stop and session times stay text. Every raw delivery row also
carries ``file_date``, the ``yyyy-MM-dd`` date of the delivery it arrived in.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

# Raw field lists of each dataset, in file order, as DDL.
RAW_DDL = {
    "circuits": (
        "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, "
        "country STRING, lat DOUBLE, lng DOUBLE, alt INT, url STRING"
    ),
    "races": (
        "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, "
        "date DATE, time STRING, url STRING"
    ),
    "constructors": (
        "constructorId BIGINT, constructorRef STRING, name STRING, "
        "nationality STRING, url STRING"
    ),
    "drivers": (
        "driverId BIGINT, driverRef STRING, number INT, code STRING, "
        "name STRUCT<forename: STRING, surname: STRING>, dob DATE, "
        "nationality STRING, url STRING"
    ),
    "results": (
        "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
        "number INT, grid INT, position INT, positionText STRING, "
        "positionOrder INT, points FLOAT, laps INT, time STRING, "
        "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
        "fastestLapSpeed FLOAT, statusId STRING"
    ),
    "pit_stops": (
        "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, "
        "duration STRING, milliseconds INT"
    ),
    "lap_times": (
        "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, "
        "milliseconds INT"
    ),
    "qualifying": (
        "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, "
        "number INT, position INT, q1 STRING, q2 STRING, q3 STRING"
    ),
}

DELIVERY_COLUMN = "file_date"


@dataclass(frozen=True)
class RawLayout:
    """How a dataset arrives as files: format, file or folder name, options."""

    fmt: str
    location: str
    options: tuple[tuple[str, str], ...] = ()


# File layout of each raw dataset inside one delivery folder.
RAW_LAYOUT = {
    "circuits": RawLayout("csv", "circuits.csv", (("header", "true"),)),
    "races": RawLayout("csv", "races.csv", (("header", "true"),)),
    "constructors": RawLayout("json", "constructors.json"),
    "drivers": RawLayout("json", "drivers.json"),
    "results": RawLayout("json", "results.json"),
    "pit_stops": RawLayout("json", "pit_stops.json", (("multiLine", "true"),)),
    "lap_times": RawLayout("csv", "lap_times"),
    "qualifying": RawLayout("json", "qualifying", (("multiLine", "true"),)),
}

DIMENSIONS = ("circuits", "races", "constructors", "drivers")
FACTS = ("results", "pit_stops", "lap_times", "qualifying")
DATASETS = DIMENSIONS + FACTS


def raw_schema(name: str, with_delivery: bool = False) -> StructType:
    """The declared schema of a raw dataset, optionally with ``file_date``."""
    ddl = RAW_DDL[name]
    if with_delivery:
        ddl = f"{ddl}, {DELIVERY_COLUMN} STRING"
    return StructType.fromDDL(ddl)

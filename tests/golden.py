"""A small hand-checkable set of raw deliveries.

All names are made up for the tests. Three deliveries: 2021-03-21 carries
2020 (three races) and the first 2021 race is absent; 2021-03-28 and
2021-04-18 add one 2021 race each. It covers a tie broken by wins, a
retirement, a team change within a season, half points, the top-ten cutoff,
an unknown driver, and a race at an unknown circuit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from pitwall.sources.schemas import raw_schema

DELIVERIES = ["2021-03-21", "2021-03-28", "2021-04-18"]

CIRCUITS = [(1, "one", "Ring One", "Alpha", "Nowhere", 1.0, 2.0, 10, "u"),
            (2, "two", "Ring Two", "Abu Dhabi", "Elsewhere", 3.0, 4.0, None, "u")]
CONSTRUCTORS = [(1, "red", "Red", "Made-up", "u"), (2, "blue", "Blue", "Made-up", "u")]
DRIVERS = [(1, "ash", 11, "ASH", ("Ann", "Ash"), _dt.date(2000, 1, 1), "Northern", "u"),
           (2, "birch", 22, "BIR", ("Bo", "Birch"), _dt.date(1999, 5, 5), "Southern", "u"),
           (3, "cedar", 33, "CED", ("Cy", "Cedar"), _dt.date(1998, 2, 2), "Eastern", "u"),
           (4, "dale", 44, "\\N", ("Di", "Dale"), None, "Western", "u")]
RACES = [(1, 2020, 1, 1, "First Grand Prix", _dt.date(2020, 7, 5), "13:10:00", "u"),
         (2, 2020, 2, 2, "Abu Dhabi Grand Prix", _dt.date(2020, 12, 13), "13:10:00", "u"),
         (5, 2020, 3, 99, "Lost Grand Prix", _dt.date(2020, 12, 20), "\\N", "u"),
         (3, 2021, 1, 1, "First Grand Prix", _dt.date(2021, 3, 27), "15:00:00", "u"),
         (4, 2021, 2, 2, "Second Grand Prix", _dt.date(2021, 4, 17), "15:00:00", "u")]

# (delivery, race, driver, constructor, position, points)
RESULTS = [
    ("2021-03-21", 1, 1, 1, 1, 10.0), ("2021-03-21", 1, 2, 2, 2, 6.0),
    ("2021-03-21", 1, 3, 2, 3, 4.0), ("2021-03-21", 1, 4, 1, 11, 0.0),
    ("2021-03-21", 2, 1, 1, None, 0.0), ("2021-03-21", 2, 2, 2, 3, 4.0),
    ("2021-03-21", 2, 3, 2, 2, 6.0), ("2021-03-21", 2, 4, 2, 10, 0.5),
    ("2021-03-21", 2, 99, 1, 1, 10.0), ("2021-03-21", 5, 1, 1, 1, 10.0),
    ("2021-03-28", 3, 1, 1, 1, 10.0), ("2021-03-28", 3, 2, 2, 2, 6.0),
    ("2021-04-18", 4, 2, 2, 1, 10.0), ("2021-04-18", 4, 1, 1, 3, 4.0),
]

# A later, equally made-up delivery: race 4 again, now with driver 2 disqualified and in
# another season, and team 2 under a new name.
CORRECTION = "2021-05-02"
CORRECTED_RESULTS = [(CORRECTION, 4, 1, 1, 1, 10.0), (CORRECTION, 4, 2, 2, None, 0.0)]
CORRECTED_ROWS = {
    "constructors": {2: (2, "blue", "Azure", "Made-up", "u")},
    "races": {4: (4, 2022, 1, 2, "Second Grand Prix", _dt.date(2022, 4, 17), "15:00:00", "u")},
}


def result_rows(results=RESULTS):
    rows = []
    for i, (fd, race, driver, team, pos, pts) in enumerate(results, start=1):
        text = "R" if pos is None else str(pos)
        order = 20 if pos is None else pos
        rows.append((i, race, driver, team, driver, 1, pos, text, order, pts, 50, "\\N",
                     None, None, None, "\\N", None, "1", fd))
    return rows


def write_golden(spark: SparkSession, folder: str, corrected: bool = False) -> str:
    """Write the raw delivery tables as ``<folder>/<dataset>.parquet``, on request with the correction."""
    results = result_rows(RESULTS + CORRECTED_RESULTS if corrected else RESULTS)
    dims = {"circuits": CIRCUITS, "constructors": CONSTRUCTORS, "drivers": DRIVERS,
            "races": RACES}
    for name, rows in dims.items():
        every = [r + (fd,) for fd in DELIVERIES for r in rows]
        if corrected:
            every += [CORRECTED_ROWS.get(name, {}).get(r[0], r) + (CORRECTION,) for r in rows]
        spark.createDataFrame(every, raw_schema(name, with_delivery=True)) \
            .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame(results, raw_schema("results", with_delivery=True)) \
        .write.mode("overwrite").parquet(f"{folder}/results.parquet")
    laps = [(r[1], r[2], 1, r[6] or 20, "1:30.000", 90000, r[18]) for r in results]
    spark.createDataFrame(laps, raw_schema("lap_times", with_delivery=True)) \
        .write.mode("overwrite").parquet(f"{folder}/lap_times.parquet")
    stops = [(r[1], r[2], "1", 10, "14:00:00", "22.5", 22500, r[18]) for r in results]
    spark.createDataFrame(stops, raw_schema("pit_stops", with_delivery=True)) \
        .write.mode("overwrite").parquet(f"{folder}/pit_stops.parquet")
    quali = [(r[0], r[1], r[2], r[3], r[4], r[6], "1:20.500", "\\N", "", r[18])
             for r in results]
    spark.createDataFrame(quali, raw_schema("qualifying", with_delivery=True)) \
        .write.mode("overwrite").parquet(f"{folder}/qualifying.parquet")
    return folder

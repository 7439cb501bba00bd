"""Raw deliveries: reading them and choosing the rows that are current.

Raw data arrives in dated deliveries. Each delivery repeats every dimension
(circuits, races, constructors, drivers) as a full snapshot, and carries
the fact rows (results, pit stops, lap times, qualifying) of the races it
contains. A later delivery of a race replaces the earlier one as a whole.

Two selections follow from that:

* the latest snapshot of a dimension: its rows with the greatest
  ``file_date``. Expressed as a scalar subquery, which Spark runs once and
  pushes into the Parquet scan as a filter, so no shuffle and no driver
  round trip are needed.
* the current rows of a fact: for every race, the rows of the latest
  delivery that carries it. Computed as a partially aggregated
  ``(raceId, max(file_date))`` table (one row per race, combined map-side)
  joined back with a left semi join. A window over ``raceId`` would sort and
  shuffle whole rows and put a hot race in a single task; the semi join
  lets adaptive execution broadcast the small side or split a skewed race.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.schemas import DATASETS, DELIVERY_COLUMN, raw_schema

RACE_KEY = "raceId"


class DeliveryTables:
    """Raw delivery tables stored as ``<folder>/<dataset>.parquet``.

    Each table holds every delivery, told apart by ``file_date``. Tables
    are read with the declared schema, so a change of type upstream fails
    loudly instead of being inferred.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in DATASETS:
            raise ValueError(f"unknown raw dataset {name!r}")
        return (self.spark.read.schema(raw_schema(name, with_delivery=True))
                .parquet(self.path(name)))

    def latest(self, name: str) -> DataFrame:
        """Latest snapshot of a dimension."""
        return latest_snapshot(self.read(name))

    def current(self, name: str) -> DataFrame:
        """Current rows of a fact (latest delivery of each race)."""
        return current_rows(self.read(name))

    def at(self, name: str, file_date: str) -> DataFrame:
        """Rows of one delivery."""
        return snapshot_at(self.read(name), file_date)

    def dates(self) -> list[str]:
        """Every delivery date found in any table, ascending; only distinct dates reach the driver."""
        found = None
        for name in DATASETS:
            one = self.read(name).select(DELIVERY_COLUMN).where(F.col(DELIVERY_COLUMN).isNotNull()).distinct()
            found = one if found is None else found.union(one)
        return sorted(row[0] for row in found.distinct().collect())


def latest_delivery(df: DataFrame) -> Column:
    """The greatest delivery date of ``df`` as a scalar subquery column."""
    return df.select(F.max(DELIVERY_COLUMN)).scalar()


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Rows of the greatest ``file_date``."""
    return df.filter(F.col(DELIVERY_COLUMN) == latest_delivery(df))


def snapshot_at(df: DataFrame, file_date: str) -> DataFrame:
    """Rows of one delivery date."""
    return df.filter(F.col(DELIVERY_COLUMN) == F.lit(file_date))


def delivered_up_to(df: DataFrame, file_date: str) -> DataFrame:
    """Rows of the deliveries on or before ``file_date``."""
    return df.filter(F.col(DELIVERY_COLUMN) <= F.lit(file_date))


def current_rows(df: DataFrame, key: str = RACE_KEY) -> DataFrame:
    """For each non-null ``key``, the rows of the latest delivery carrying it.

    Repeated rows are kept. Rows with a null key are dropped.
    """
    last = (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.max(DELIVERY_COLUMN).alias(DELIVERY_COLUMN)))
    return df.join(last, [key, DELIVERY_COLUMN], "left_semi")


def delivery_dates(df: DataFrame) -> DataFrame:
    """Distinct delivery dates of a raw table, ascending (one column)."""
    return (df.select(DELIVERY_COLUMN).where(F.col(DELIVERY_COLUMN).isNotNull())
            .distinct().orderBy(DELIVERY_COLUMN))


def collect_delivery_dates(df: DataFrame) -> list[str]:
    """Delivery dates as a Python list, for driving one load per delivery.

    Only the distinct dates reach the driver: one value per delivery.
    """
    return [r[0] for r in delivery_dates(df).collect()]


def check_file_date(file_date: str | None) -> str:
    """Reject a missing or malformed delivery date before anything runs."""
    import datetime as _dt

    if not file_date or not isinstance(file_date, str):
        raise ValueError("a delivery date (yyyy-MM-dd) is required")
    try:
        parsed = _dt.date.fromisoformat(file_date)
    except ValueError as exc:
        raise ValueError(f"malformed delivery date {file_date!r}") from exc
    if parsed.isoformat() != file_date:
        raise ValueError(f"malformed delivery date {file_date!r}")
    return file_date

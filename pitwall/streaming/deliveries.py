"""Deliveries as a stream: results and lap times kept current as files land.

Raw deliveries land as one folder per delivery date. A Structured Streaming
file source picks new files up; every micro-batch is applied with
``foreachBatch``:

* a micro-batch only tells which deliveries have new files; each of these is
  read again in full from where it landed, so a delivery in several files is
  never applied in part only;
* the deliveries are joined to their own dimension
  snapshots (a stream-static join done as a batch join per micro-batch);
* for each race, only the latest delivery wins, both within the micro-batch
  and against what the sink already holds, so applying a micro-batch twice
  (after a restart) or out of order changes nothing;
* the sink replaces only the ``race_id`` partitions the micro-batch
  carries.

Progress lives in the query's checkpoint folder, so a restarted stream
resumes after the last committed micro-batch without doubling or losing
rows. Lineage to the sink is cut with a reliable ``checkpoint()`` before
the sink is overwritten, since a query must not overwrite what it reads.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.functions.columns import audit_clock
from pitwall.operators.conform import (
    circuit_dimension,
    conform_batch,
    constructor_dimension,
    driver_dimension,
    race_dimension,
    result_facts,
)
from pitwall.operators.enrich import RACE_RESULT_COLUMNS, join_enriched
from pitwall.operators.standings import DRIVER, STANDINGS_COLUMNS, delivery_seasons, refresh_seasons
from pitwall.sinks.writers import overwrite_partitions_path, read_partitions, refresh_partitions
from pitwall.sources.deliveries import DeliveryTables
from pitwall.sources.schemas import raw_schema


def land_deliveries(raw: DeliveryTables, name: str, landing: str) -> str:
    """Lay a raw table out as one folder per delivery (``file_date=<D>``).

    This is the landing layout the stream reads; new deliveries are new
    folders. Rows are written as they are.
    """
    raw.read(name).write.mode("overwrite").partitionBy("file_date").parquet(landing)
    return landing


def read_delivery_stream(spark: SparkSession, name: str, landing: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Stream the landed deliveries of one raw table, with declared schema."""
    reader = spark.readStream.schema(raw_schema(name, with_delivery=True))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _changed_deliveries(batch: DataFrame, name: str, landing: str) -> Iterator[tuple[str, DataFrame]]:
    """Each delivery with files in the micro-batch, in date order, with all its landed rows."""
    landed = batch.sparkSession.read.schema(raw_schema(name, with_delivery=True)).parquet(landing)
    for (file_date,) in sorted(batch.select("file_date").where("file_date is not null").distinct().collect()):
        yield file_date, landed.filter(F.col("file_date") == F.lit(file_date))


def _newer_than_sink(rows: DataFrame, sink: str) -> DataFrame:
    """Rows of each race's latest delivery, unless the sink holds a later one.

    Only the races of ``rows`` are looked up in the sink.
    """
    spark = rows.sparkSession
    last = rows.groupBy("race_id").agg(F.max("file_date").alias("file_date")).checkpoint()
    try:
        held = read_partitions(spark, sink, StructType([rows.schema["race_id"], rows.schema["file_date"]]), "race_id",
                               values=last.select("race_id"))
    except AnalysisException as exc:  # before the first micro-batch
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        held = held.groupBy("race_id").agg(F.max("file_date").alias("held"))
        last = (last.join(held, "race_id", "left")
                .filter(F.col("held").isNull() | (F.col("file_date") >= F.col("held")))
                .select("race_id", "file_date")).checkpoint()
    return rows.join(last, ["race_id", "file_date"], "left_semi")


def apply_result_batch(batch: DataFrame, raw: DeliveryTables, sink: str,
                       stamp=None) -> DataFrame:
    """Apply one micro-batch of raw results to the race-results sink.

    Returns the rows written (the new state of the races touched).
    """
    spark = batch.sparkSession
    stamp = audit_clock() if stamp is None else stamp
    results = result_facts(batch.filter(F.col("raceId").isNotNull()), keep_delivery=True)
    dates = results.select("file_date").distinct()
    pick = (lambda name: raw.read(name).join(dates, "file_date", "left_semi"))
    rows = join_enriched(
        results,
        race_dimension(pick("races"), keep_delivery=True),
        circuit_dimension(pick("circuits"), keep_delivery=True),
        driver_dimension(pick("drivers"), keep_delivery=True),
        constructor_dimension(pick("constructors"), keep_delivery=True),
        same_delivery=True,
    ).select(*RACE_RESULT_COLUMNS[:-1], stamp.alias("created_date"))
    fresh = _newer_than_sink(rows, sink)
    overwrite_partitions_path(fresh, sink, ["race_id"])
    return fresh


def refresh_streamed_standings(raw: DeliveryTables, landed: DataFrame, race_results: str,
                               schema: StructType, file_date: str, sink: str,
                               entity: str = DRIVER) -> None:
    """Recompute the standings of the seasons a delivery touched."""
    stored = read_partitions(raw.spark, race_results, StructType([schema[name] for name in STANDINGS_COLUMNS]), "race_id")
    seasons = delivery_seasons(raw.read("races"), landed, file_date)
    refresh_partitions(refresh_seasons(stored, seasons, entity), seasons, sink, "race_year")


def stream_results(spark: SparkSession, raw: DeliveryTables, landing: str, sink: str,
                   checkpoint: str, standings_sink: str | None = None,
                   files_per_batch: int | None = None, clock: _dt.datetime | None = None):
    """Run the race-results stream until every landed delivery is consumed.

    With ``standings_sink`` the driver standings of touched seasons are
    refreshed after every micro-batch.
    """
    stamp = audit_clock(clock or _dt.datetime.now(_dt.timezone.utc))

    def apply(batch: DataFrame, batch_id: int) -> None:
        for file_date, one in _changed_deliveries(batch, "results", landing):
            written = apply_result_batch(one, raw, sink, stamp)
            if standings_sink is not None:
                refresh_streamed_standings(raw, one, sink, written.schema, file_date,
                                           standings_sink)

    query = (read_delivery_stream(spark, "results", landing, files_per_batch)
             .writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def apply_lap_batch(batch: DataFrame, sink: str, data_source: str, stamp=None) -> None:
    """Apply one delivery of raw lap times to the processed lap-times sink."""
    file_date = batch.select(F.max("file_date")).first()[0]
    rows = conform_batch(batch.filter(F.col("raceId").isNotNull()), "lap_times", file_date,
                         data_source, stamp)
    fresh = _newer_than_sink(rows, sink)
    overwrite_partitions_path(fresh, sink, ["race_id"])


def stream_lap_times(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                     data_source: str, files_per_batch: int | None = None,
                     clock: _dt.datetime | None = None):
    """Run the lap-times stream until every landed delivery is consumed."""
    stamp = audit_clock(clock or _dt.datetime.now(_dt.timezone.utc))

    def apply(batch: DataFrame, batch_id: int) -> None:
        for _, one in _changed_deliveries(batch, "lap_times", landing):
            apply_lap_batch(one, sink, data_source, stamp)

    query = (read_delivery_stream(spark, "lap_times", landing, files_per_batch)
             .writeStream.foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query

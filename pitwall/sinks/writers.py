"""Writers for the processed and presentation layers.

Every write replaces: a whole folder or table, or only the partitions
present in the input. Partition replacement is the unit of incremental
loading, and it is repeatable: running the same input again rewrites the
same partitions, so a load that stopped half-way is repaired by running it
again.

Two Spark behaviours shape this module:

* ``insertInto`` ignores the per-writer ``partitionOverwriteMode`` option
  and replaces the whole table unless the session is in dynamic mode, so
  the session setting is switched for the write and restored afterwards.
* ``insertInto`` binds columns by position, so the input is first put in
  the target table's column order by name.

Path writes honour the per-writer option and need neither.

A dataset stored by race has a folder for each race. On a mounted file system
Spark's writer starts three processes for each of them, to set permissions, which
takes far longer than writing the rows, and its reader prepares settings anew for
each file. There, tasks write and read the files of a race with Arrow
(``fill_partitions``, ``read_partitions``). Both ways store the same layout, and
races that Spark's writer stored are replaced by it again.
"""

from __future__ import annotations

import contextlib
import os
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, StructField, StructType

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
#: The one file of a partition that Arrow wrote.
_FILE = "part-0.parquet"
_NULL = "__HIVE_DEFAULT_PARTITION__"
#: Rows handed to Spark at once, when the files read are smaller.
_ROWS_A_BATCH = 10_000
#: Partitions named in one statement.
_NAMES_A_STATEMENT = 2_000


def _spread(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """Cluster rows by the partition columns so each folder gets few files.

    The number of tasks is the session's; left to itself, adaptive execution
    would merge small folders into a single writing task.
    """
    if partition_by:
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(tasks, *partition_by)
    return df


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """Where ``path`` is mounted; None for other stores."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _is_empty(folder: str) -> bool:
    """Whether a folder is missing or holds no data yet."""
    if not os.path.exists(folder):
        return True
    with os.scandir(folder) as entries:
        return all(entry.name[0] in "._" for entry in entries)


def _fillable(df: DataFrame, path: str | None, fmt: str, partition_by: list[str] | None) -> str | None:
    """The folder whose partitions ``fill_partitions`` can write, or None."""
    if path is None or fmt != "parquet" or not partition_by or len(partition_by) > 1:
        return None
    if not isinstance(df.schema[partition_by[0]].dataType, IntegralType):
        return None
    return mounted_folder(df.sparkSession, path)


def _home(folder: str, column: str, value: int | None) -> str:
    return f"{folder}/{column}={_NULL if value is None else value}"


def _files_written(df: DataFrame, folder: str, column: str) -> DataFrame:
    """Write a file for each value of ``column`` when run; returns ``value, done``.

    A file takes its name, and the place of the one before, once it is complete. A
    partition with files of another writer is left alone and not ``done``.
    """
    def write(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        def close() -> None:
            if writer is None:
                return
            writer.close()
            home = os.path.dirname(part)
            done = all(name == _FILE or name[0] in "._" for name in os.listdir(home))
            if done:
                os.replace(part, f"{home}/{_FILE}")
            else:
                os.remove(part)
            closed.append((current, done))

        writer, part, current, closed = None, "", None, []
        for batch in batches:
            runs = pc.run_end_encode(batch.column(column), run_end_type=pa.int32())
            rows = batch.drop_columns([column])
            start = 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if writer is None or value != current:
                    close()
                    home = f"{folder}/{column}={_NULL if value is None else value}"
                    os.makedirs(home, exist_ok=True)
                    part, current = f"{home}/.{uuid.uuid4().hex}", value
                    # Dictionaries and statistics cost more than they save in files this small.
                    writer = pq.ParquetWriter(part, rows.schema, use_dictionary=False, write_statistics=False, store_schema=False)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        close()
        values, done = zip(*closed) if closed else ((), ())
        yield pa.record_batch([pa.array(values, pa.int64()), pa.array(done, pa.bool_())], ["value", "done"])

    return _spread(df, [column]).sortWithinPartitions(column).mapInArrow(write, "value BIGINT, done BOOLEAN")


def fill_partitions(df: DataFrame, folder: str, column: str) -> None:
    """Write ``df`` into an empty folder, one Parquet file for each value of ``column``.

    A task that runs again writes the same names, so no row is stored twice.
    """
    os.makedirs(folder, exist_ok=True)
    _files_written(df, folder, column).write.format("noop").mode("overwrite").save()


def replace_partitions(df: DataFrame, folder: str, column: str) -> list[int | None] | None:
    """Replace the partitions present in ``df``; returns their values.

    None if some of them hold files of another writer, which then has to replace them.
    """
    written = _files_written(df, folder, column).collect()  # a row a partition
    return [row.value for row in written] if all(row.done for row in written) else None


def stored_values(folder: str, column: str) -> list[int | None]:
    """The values of ``column`` that have a partition in a mounted folder."""
    names = [name.partition("=")[2] for name in os.listdir(folder) if name.startswith(f"{column}=")]
    return [int(name) if name.lstrip("-").isdigit() else None for name in names]


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str,
                    fmt: str = "parquet", values: DataFrame | None = None) -> DataFrame:
    """The columns ``schema`` of a folder that is partitioned by ``column``.

    With ``values``, a DataFrame of one column without repeats, only their partitions
    are read; values that have none are passed over.
    """
    folder = mounted_folder(spark, path) if fmt == "parquet" else None
    if folder is None:
        rows = spark.read.format(fmt).schema(schema).load(path)
        if values is not None:
            rows = rows.join(values.toDF("_value"), F.col("_value").eqNullSafe(F.col(column)), "left_semi")
        return rows.select(*schema.names)

    def read(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.dataset as ds
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(schema)
        key = fields.field(column) if column in fields.names else pa.field(column, pa.int64())
        every = fields if column in fields.names else fields.append(key)
        parquet = ds.ParquetFileFormat(read_options=ds.ParquetReadOptions(coerce_int96_timestamp_unit="us"))
        held, count = [], 0
        for batch in batches:
            files = []
            for value in batch.column(0).to_pylist():
                home = f"{folder}/{column}={_NULL if value is None else value}"
                if os.path.isdir(home):
                    files += [f"{home}/{name}" for name in os.listdir(home) if name[0] not in "._"]
            if not files:
                continue
            stored = ds.dataset(files, schema=every, format=parquet, partition_base_dir=folder,
                                partitioning=ds.partitioning(pa.schema([key]), flavor="hive"))
            for rows in stored.to_batches(columns=fields.names, use_threads=False):
                held.append(rows)
                count += len(rows)
                if count >= _ROWS_A_BATCH:
                    yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                    held, count = [], 0
        if count:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    if values is None:
        found = stored_values(folder, column) if os.path.isdir(folder) else []
        values = spark.createDataFrame([(value,) for value in found], StructType([StructField(column, LongType())]))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return values.repartition(tasks).mapInArrow(read, schema)


def _add_partitions(spark: SparkSession, table: str, column: str, values: list[int | None]) -> None:
    """Make partitions known to the catalog, and files that were replaced."""
    for start in range(0, len(values), _NAMES_A_STATEMENT):
        names = " ".join(f"PARTITION (`{column}`={'NULL' if value is None else value})" for value in values[start:start + _NAMES_A_STATEMENT])
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {names}")


def write_path(df: DataFrame, path: str, fmt: str = "parquet",
               partition_by: list[str] | None = None) -> None:
    """Replace a folder (optionally partitioned) with ``df``."""
    folder = _fillable(df, path, fmt, partition_by)
    if folder is not None and _is_empty(folder):
        fill_partitions(df, folder, partition_by[0])
        return
    writer = _spread(df, partition_by).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_table(df: DataFrame, table: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, path: str | None = None) -> None:
    """Replace a catalog table; with ``path`` the table is external.

    An external table keeps its files when it is dropped, so pointing a
    table at a new dated snapshot leaves earlier snapshots readable.
    """
    spark = df.sparkSession
    folder = None if spark.catalog.tableExists(table) else _fillable(df, path, fmt, partition_by)
    if folder is not None and _is_empty(folder):
        none = spark.createDataFrame([], df.schema).write.format(fmt).partitionBy(*partition_by)
        none.option("path", path).saveAsTable(table)
        fill_partitions(df, folder, partition_by[0])
        _add_partitions(spark, table, partition_by[0], stored_values(folder, partition_by[0]))
        return
    writer = _spread(df, partition_by).write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def write_routed(df: DataFrame, target: str, *, path: str | None = None,
                 table: str | None = None, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Send output to a path (``"path"``) or a catalog table (``"table"``)."""
    if target == "path":
        if path is None:
            raise ValueError("a path target needs a path")
        write_path(df, path, fmt, partition_by)
    elif target == "table":
        if table is None:
            raise ValueError("a table target needs a table name")
        write_table(df, table, fmt, partition_by)
    else:
        raise ValueError(f"unknown target {target!r}; use 'path' or 'table'")


def overwrite_partitions_path(df: DataFrame, path: str, partition_by: list[str],
                              fmt: str = "parquet") -> None:
    """Replace only the partitions of ``path`` present in ``df``.

    Creates the folder on first use. Other partitions keep their files.
    """
    folder = _fillable(df, path, fmt, partition_by)
    if folder is not None:
        if _is_empty(folder):
            fill_partitions(df, folder, partition_by[0])
            return
        if replace_partitions(df, folder, partition_by[0]) is not None:
            return
    (_spread(df, partition_by).write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))


@contextlib.contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Put the session in dynamic partition-overwrite mode for one write."""
    previous = spark.conf.get(_OVERWRITE_MODE, None)
    spark.conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(_OVERWRITE_MODE)
        else:
            spark.conf.set(_OVERWRITE_MODE, previous)


def overwrite_partitions_table(df: DataFrame, table: str, partition_by: list[str],
                               fmt: str = "parquet", path: str | None = None) -> None:
    """Replace only the partitions of a catalog table present in ``df``.

    On first use the table is created partitioned (external when ``path``
    is given). Afterwards the input is ordered by the table's columns, by
    name, and inserted with the session in dynamic mode.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        write_table(df, table, fmt, partition_by, path)
        return
    target_columns = spark.table(table).columns
    missing = set(target_columns) - set(df.columns)
    if missing:
        raise ValueError(f"input lacks columns of {table}: {sorted(missing)}")
    described = {row.col_name: row.data_type for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    rows = df.select(*target_columns)
    folder = _fillable(rows, described.get("Location"), described.get("Provider", "").lower(), partition_by)
    if folder is not None and [f.dataType for f in rows.schema] == [f.dataType for f in spark.table(table).schema]:
        column = partition_by[0]
        if _is_empty(folder):
            fill_partitions(rows, folder, column)
            values = stored_values(folder, column)
        else:
            values = replace_partitions(rows, folder, column)
        if values is not None:
            _add_partitions(spark, table, column, values)
            return
    ordered = _spread(df, partition_by).select(*target_columns)
    with dynamic_partition_overwrite(spark):
        ordered.write.insertInto(table, overwrite=True)


def store_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet",
                     table: str | None = None) -> None:
    """Replace the partitions present in ``df``, in a folder or in a table kept there."""
    if table is None:
        overwrite_partitions_path(df, path, partition_by, fmt)
    else:
        overwrite_partitions_table(df, table, partition_by, fmt, path)


def _empty_partition(home: str, schema: StructType) -> bool:
    """Replace the file of a mounted partition by an empty one, unless another writer has files there."""
    import pyarrow.parquet as pq
    from pyspark.sql.pandas.types import to_arrow_schema

    os.makedirs(home, exist_ok=True)
    if any(name != _FILE and name[0] not in "._" for name in os.listdir(home)):
        return False
    part = f"{home}/.{uuid.uuid4().hex}"
    pq.write_table(to_arrow_schema(schema).empty_table(), part, store_schema=False)
    os.replace(part, f"{home}/{_FILE}")
    return True


def refresh_partitions(df: DataFrame, touched: DataFrame, path: str, column: str,
                       fmt: str = "parquet", table: str | None = None) -> None:
    """Replace every partition named in ``touched`` by the rows ``df`` has for it.

    ``touched`` has one column of values of the partition ``column``. Dynamic
    overwriting leaves a partition alone when ``df`` has no row for it, so
    those that lost all rows are then overwritten by an empty file. Only their
    names reach the driver.
    """
    spark = df.sparkSession
    df = df.persist()
    try:
        store_partitions(df, path, [column], fmt, table)
        names = touched.toDF("_touched").distinct()
        emptied = names.join(df.select(column).distinct(), F.col("_touched").eqNullSafe(F.col(column)),
                             "left_anti").collect()
    finally:
        df.unpersist()
    rest = spark.createDataFrame([], StructType([field for field in df.schema if field.name != column]))
    mounted = _fillable(df, path, fmt, [column])
    for (value,) in emptied:
        if mounted is None or not _empty_partition(_home(mounted, column, value), rest.schema):
            rest.write.format(fmt).mode("overwrite").save(_home(path, column, value))
    if emptied and table is not None:
        spark.catalog.refreshTable(table)

"""Shuffles of long numeric columns as a few binary cells instead of one row per value.

A task groups its arrays by target partition and emits one row per target, whose
cells hold the values end to end. Spark moves and compresses these rows as any
others, and the task that receives them reads the arrays back without copying.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.memory import tidy
from pitwall.llm.text import mix


def partitions(spark: SparkSession) -> int:
    """How many tasks a shuffle is dealt to, as the session is configured."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each 64-bit hash, by its upper half."""
    return (((hashes >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def cells(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose i-th cell holds the bytes of values[cuts[i]:cuts[i + 1]]."""
    values = np.ascontiguousarray(values)
    width = values.nbytes // max(1, len(values))
    offsets = (cuts * width).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


_ZSTD = pa.Codec("zstd", 1)


def squeezed(column: pa.Array) -> pa.Array:
    """Compresses every cell; for text, whose long cells shrink far more than in Spark's own compression."""
    return pa.array([len(x).to_bytes(8, "little") + _ZSTD.compress(x, asbytes=True) for x in column.to_pylist()], pa.binary())


def unsqueezed(cell: bytes) -> bytes:
    return _ZSTD.decompress(cell[8:], int.from_bytes(cell[:8], "little"), asbytes=True)


def dealt(to: np.ndarray, columns: dict[str, np.ndarray], squeeze: tuple[str, ...] = ()) -> pa.RecordBatch:
    """One row per value of `to`: that value as `part`, and its share of every column as a binary cell.

    Cells of the columns in `squeeze` are compressed; `gathered` must be told so, too.
    """
    order = np.argsort(to, kind="stable")
    to = to[order]
    cuts = np.concatenate([np.flatnonzero(np.diff(to, prepend=to[:1] - 1)), [len(to)]]) if len(to) else np.zeros(1, np.int64)
    rows = {"part": pa.array(to[cuts[:-1]].astype(np.int64), pa.int64())}
    rows |= {name: cells(values[order], cuts) for name, values in columns.items()}
    rows |= {name: squeezed(rows[name]) for name in squeeze}
    return pa.RecordBatch.from_pydict(rows)


def schema(*columns: str) -> str:
    """The Spark schema of what `dealt` returns for these columns."""
    return ", ".join(["part long", *(f"{name} binary" for name in columns)])


def exchanged(rows: DataFrame) -> DataFrame:
    """Moves every row to the task numbered `part`."""
    return rows.repartitionById(partitions(rows.sparkSession), F.col("part").cast("int"))


def gathered(batches: Iterable[pa.RecordBatch], kinds: dict[str, np.dtype | str], squeeze: tuple[str, ...] = ()) -> dict[str, np.ndarray]:
    """All cells of the columns in `kinds` as one array each, in one and the same order."""
    found: dict[str, list[bytes]] = {name: [] for name in kinds}
    for batch in batches:
        for name in kinds:
            own = [cell.as_buffer() for cell in batch.column(name) if cell.is_valid]
            found[name] += [unsqueezed(cell.to_pybytes()) for cell in own] if name in squeeze else own
    return {name: np.frombuffer(b"".join(found.pop(name)), kind) for name, kind in kinds.items()}


def document_part(doc: np.ndarray, parts: int) -> np.ndarray:
    """The partition in which everything about a document meets."""
    return part_of(mix(doc.astype(np.uint64)), parts)


def per_document(rows: DataFrame, kinds: dict[str, np.dtype | str]) -> DataFrame:
    """One row per document: doc_id, and for each column in `kinds` all its values in one cell.

    `rows` come from `dealt` with `document_part` and have the document of each value in `doc`.
    """

    def group(batches):
        found = gathered(batches, {"doc": np.int64} | kinds)
        out = dealt(found.pop("doc"), found)
        yield pa.RecordBatch.from_arrays(out.columns, ["doc_id", *kinds])

    return exchanged(rows).mapInArrow(tidy(group), ", ".join(["doc_id long", *(f"{name} binary" for name in kinds)]))


def narrow(hashes: np.ndarray) -> np.ndarray:
    """The lower six bytes of each hash: beside the partition, enough to tell values apart."""
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]


def widened(data: np.ndarray) -> np.ndarray:
    """Bytes that `narrow` made, as integers again."""
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = data.reshape(-1, 6)
    return out.view("<u8").reshape(-1)


def batched(batches: Iterator[dict[str, np.ndarray]], limit: int) -> Iterator[dict[str, np.ndarray]]:
    """Joins small groups of arrays until their first column has `limit` values."""
    held: list[dict[str, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += len(next(iter(batch.values())))
        if size >= limit:
            yield {name: np.concatenate([x[name] for x in held]) for name in held[0]}
            held, size = [], 0
    if held:
        yield {name: np.concatenate([x[name] for x in held]) for name in held[0]}

"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import exchange
from pitwall.llm.text import mix


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of different nodes, ordered by a, then b."""
    order = np.lexsort([b, a])
    a, b = a[order], b[order]
    keep = a != b
    keep[1:] &= (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return a[keep], b[keep]


def _least(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each link, the smallest of a and all its b; links are ordered as by `_distinct`."""
    first = np.flatnonzero(np.diff(a, prepend=a[:1] - 1))
    return np.repeat(np.minimum(a[first], b[first]), np.diff(np.append(first, len(a))))


def components(links: DataFrame) -> DataFrame:
    """The smallest reachable node for each node of the links (a, b): columns node, component.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to its smallest neighbour. Links keep their components and
    turn into stars around the smallest node, after a number of steps that grows with
    the logarithm of the graph's size. The state of each step is checkpointed. Nodes
    are integers; links with a null are ignored.
    """
    parts = exchange.partitions(links.sparkSession)

    def dealt(a: np.ndarray, b: np.ndarray, both: bool) -> pa.RecordBatch:
        state = np.full(len(a), 0, np.int64) if not both else (mix(mix(a.astype(np.uint64)) + b.astype(np.uint64)) >> np.uint64(24)).astype(np.int64)
        if both:
            a, b, state = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([state, np.zeros_like(state)])
        return exchange.dealt(exchange.document_part(a, parts), {"a": a, "b": b, "state": state})

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield dealt(*_distinct(batch.column("a").to_numpy(), batch.column("b").to_numpy()), both=True)

    def read(batches) -> tuple[np.ndarray, np.ndarray]:
        found = exchange.gathered(batches, {"a": np.int64, "b": np.int64})
        return _distinct(found["a"], found["b"])

    def larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = read(batches)
        least = _least(a, b)
        yield dealt(b[b > a], least[b > a], both=False)

    def smaller(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = read(batches)
        least = _least(a, b)
        yield dealt(*_distinct(np.concatenate([a, b]), np.concatenate([least, least])), both=True)

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = read(batches)
        node, first = np.unique(a, return_index=True)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(np.minimum(node, b[first]))], ["node", "component"])

    schema = exchange.schema("a", "b", "state")
    total = F.sum("sum")

    def checked(rows: DataFrame) -> tuple[DataFrame, int | None]:
        def add(batches):
            for batch in batches:
                sums = [int(np.frombuffer(x, np.int64).sum()) % (1 << 40) for x in batch.column("state").to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(sums, pa.int64())], ["sum"])

        rows = rows.checkpoint()
        return rows, rows.mapInArrow(add, "sum long").agg(F.pmod(total, F.lit(1 << 40))).first()[0]

    state, seen = checked(links.select(F.col("a").cast("long"), F.col("b").cast("long")).where("a <> b").mapInArrow(start, schema))
    while True:
        large = exchange.exchanged(state).mapInArrow(larger, schema)
        state, now = checked(exchange.exchanged(large).mapInArrow(smaller, schema))
        if now == seen:
            return exchange.exchanged(state).mapInArrow(nodes, "node long, component long")
        seen = now

"""Packs tokenized documents into training sequences by vector best fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.memory import tidy
from pitwall.llm.text import slices
from pitwall.llm.tokens import default_tokenizer, word_tokenizer

LENGTH = 4096
#: Bytes of text that one task packs together. Each task may leave one sequence half empty.
TEXT_A_TASK = 32 << 20


def token_pieces(docs: DataFrame, tokenizer: str | None = None, length: int = LENGTH, last: int = 1) -> DataFrame:
    """Token ids of each document, followed by the id `last`, in pieces of at most `length`.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length
    and ids (binary, unsigned 32-bit little-endian). A null text counts as empty and so
    has the id `last` only. `tokenizer` is a file of the tokenizers library whose tokens
    do not span white space.
    """
    path = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(path)
        for batch in batches:
            for texts in slices(batch.column("text")):
                ids, begins = words.encode(texts, last)
                sizes = np.diff(begins)
                many = -(-sizes // length)
                document = np.repeat(np.arange(len(sizes)), many)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(many) - many, many)
                start = piece * length
                cuts = np.append(begins[document] + start, len(ids))
                cells = pa.Array.from_buffers(pa.binary(), len(piece), [None, pa.py_buffer((cuts * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(document + texts.first)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(np.diff(cuts)), cells],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(tidy(encode), "doc_id long, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int, documents: int, attention: int, weights: tuple[float, float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset for each piece, longest first.

    A sequence has three capacities: tokens, documents and attention cost (the sum of
    squared lengths). Of the sequences that can take a piece, it goes to the one whose
    capacities then have the smallest weighted norm left. Open sequences are kept by what
    they have left of each capacity that can bind or weighs; those with the same left are
    alike, and a choice looks at every such state once. Where only tokens count, these
    are at most `capacity`.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = np.array([capacity, documents, attention], float)
    scale = np.array(weights) / full**2
    counts, squares = documents < capacity or weights[1] != 0, attention < capacity**2 or weights[2] != 0
    left = np.full((3, len(lengths) + 1), -1.0)  # tokens, documents and attention left in each state
    slots: dict[tuple[int, int, int], int] = {}
    alike: list[list[int]] = []
    unused: list[int] = []
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        one, cost = int(counts), size * size * squares
        tokens, docs, costs = left[:, : len(alike)]
        fits = tokens >= size
        if counts:
            fits &= docs >= one
        if squares:
            fits &= costs >= cost
        fits = np.flatnonzero(fits)
        if len(fits):
            rest = scale[0] * (tokens[fits] - size) ** 2
            if counts or squares:
                rest += scale[1] * (docs[fits] - one) ** 2 + scale[2] * (costs[fits] - cost) ** 2
            slot = int(fits[np.argmin(rest)])
            state = tuple(int(x) for x in left[:, slot])
            own = alike[slot].pop()
            if not alike[slot]:
                left[:, slot] = -1
                del slots[state]
                unused.append(slot)
        else:
            state, own = (capacity, documents, attention), opened
            opened += 1
        sequence[i], offset[i] = own, capacity - state[0]
        state = state[0] - size, state[1] - one, state[2] - cost
        if min(state) > 0:
            if state not in slots:
                if not unused:
                    unused.append(len(alike))
                    alike.append([])
                slots[state] = unused.pop()
                left[:, slots[state]] = state
            alike[slots[state]].append(own)
    return sequence, offset


def pack(pieces: DataFrame, tasks: int, capacity: int = LENGTH, documents: int | None = None, attention: int | None = None,
         weights: tuple[float, float, float] = (1.0, 0.0, 0.0)) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces, given their `length` (1 to `capacity`).

    `documents` and `attention` bound the pieces of a sequence and the sum of their
    squared lengths; by default neither binds. Pieces are spread evenly over `tasks`
    tasks, each of which fills sequences of its own.
    """
    documents, attention = documents or capacity, attention or capacity**2

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        lengths = np.concatenate([x.column("length").to_numpy() for x in held])
        if len(lengths) and int(lengths.max()) ** 2 > attention:
            raise ValueError("a piece costs more attention than a sequence may have")
        sequence, offset = best_fit(lengths, capacity, documents, attention, weights)
        number, at = held[0].column("_task")[0].as_py() << 32, 0
        for batch in held:
            own = slice(at, at := at + len(batch))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[own] + number), pa.array(offset[own])], [*batch.schema.names[:-1], "sequence_id", "offset"])

    task = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(tasks)).cast("int")
    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in pieces.schema)
    return (pieces.withColumn("_task", task).repartitionById(tasks, "_task")
            .mapInArrow(tidy(fill), f"{fields}, sequence_id long, offset long"))


def packing_tasks(docs: DataFrame) -> int:
    """Enough tasks for `TEXT_A_TASK` bytes each, whether in many documents or in few long ones."""
    return 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // TEXT_A_TASK


def packed_documents(spark, folder: str) -> DataFrame:
    """Where each piece of each document stands in the packed sequences, with a checksum of its ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, packing_tasks(docs))

"""Removes passages that an earlier document already has, by suffix sorting.

Every string of `length` bytes that also starts in a document with a smaller id is
removed. Strings are compared as in a suffix array, but no task ever sorts more
than one bucket of suffixes:

* **Cover sample.** Every `length`-byte string holds a sampled position, and equal
  strings hold it at the same place. This is what a difference cover guarantees for
  long ties. The sample is chosen by content (the smallest hash of the short strings
  inside), which takes a third of the positions that a periodic cover takes.
* **Candidates.** Sampled positions whose short string occurs in one document only
  cannot lie in a repeated passage and are dropped before any text is moved.
* **Buckets.** Tasks receive the surroundings of equal short strings. They rank the
  suffixes at sampled positions once. The suffixes `a` bytes before a sampled
  position form bucket `a`; their order follows from the order of bucket `a - 1` by
  one pass over a single byte, and ties longer than that are settled by the ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import exchange
from pitwall.llm.memory import tidy
from pitwall.llm.text import Texts, mix, slices

_SLICE = 1 << 19
_HELD = 1 << 20
_ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def _short(length: int) -> int:
    """Length of the short strings that choose the sample: a third of `length`, in whole words of 8 bytes."""
    return max(8, length // 24 * 8)


def _widened(x: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over every run of `width` values."""
    have = 1
    while have * 2 <= width:
        x = pick(x[:-have], x[have:])
        have *= 2
    return pick(x[: len(x) - (width - have)], x[width - have :]) if width > have else x


def sampled(texts: Texts, length: int) -> np.ndarray:
    """Positions of the cover sample, ascending."""
    short, size = _short(length), int(texts.offsets[-1])
    if size < length:
        return np.zeros(0, np.int64)
    eight = np.ndarray((size - 7,), np.uint64, texts.data, 0, (1,))
    n = size - short + 1
    value = eight[:n] * np.uint64(_ODD[0])
    for k in range(1, short // 8):
        value ^= value >> np.uint64(29)
        value += eight[8 * k : 8 * k + n]
        value *= np.uint64(_ODD[k % 4])
    value = (value >> np.uint64(32)).astype(np.uint32)
    for end in texts.offsets[1:-1]:  # a short string over the edge of two documents is never chosen
        value[max(0, end - short + 1) : end] = 0xFFFFFFFF
    width = length - short + 1
    least = _widened(value, width, np.minimum)
    padded = np.concatenate([np.zeros(width - 1, np.uint32), least, np.zeros(width - 1, np.uint32)])
    at = np.flatnonzero(_widened(padded, width, np.maximum) == value)
    document = np.searchsorted(texts.offsets, at, "right") - 1
    long_enough = np.diff(texts.offsets)[document] >= length
    return at[long_enough & (at + short <= texts.offsets[document + 1])]


def _with_ids(batch: pa.RecordBatch, length: int) -> Iterator[tuple[Texts, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices with their sampled positions, the index of each one's document, and their 64-bit keys."""
    for texts in slices(batch.column("text"), limit=_SLICE):
        at = sampled(texts, length)
        document = np.searchsorted(texts.offsets, at, "right") - 1
        yield texts, at, document, texts.hashes(at, at + _short(length))


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal rows."""
    new = np.ones(len(columns[0]), bool)
    if len(new):
        new[1:] = False
        for column in columns:
            new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def _shared_in(key: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (key, doc) pairs in order, and for each whether its key has several documents."""
    order = np.lexsort([doc, key])
    key, doc = key[order], doc[order]
    first = _runs(key, doc)
    key, doc = key[first], doc[first]
    starts = _runs(key)
    many = np.diff(np.append(starts, len(key)))
    return key, doc, np.repeat(many > 1, many)


def _candidates(docs: DataFrame, length: int) -> DataFrame:
    """For each document, the keys of its sampled positions that another document shares."""
    parts = exchange.partitions(docs.sparkSession)

    def sample(batches):
        def read():
            for batch in batches:
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                for texts, _, document, key in _with_ids(batch, length):
                    yield {"key": key, "doc": ids[texts.first + document]}

        for held in exchange.batched(read(), _HELD):
            key, doc, shared = _shared_in(held["key"], held["doc"])
            # What is shared inside this task is settled; of each key, two documents suffice to tell the others.
            edge = np.zeros(len(key), bool)
            edge[_runs(key)] = True
            edge |= np.append(edge[1:], True)
            to = exchange.part_of(key, parts)
            settled = exchange.dealt(to[shared], {"settled": key[shared], "settled_doc": doc[shared]})
            asked = exchange.dealt(to[edge], {"asked": key[edge].astype(np.uint32), "asked_doc": doc[edge]})
            none = lambda rows: pa.nulls(len(rows), pa.binary())
            names = ["part", "asked", "asked_doc", "settled", "settled_doc"]
            yield pa.RecordBatch.from_arrays([asked[0], asked[1], asked[2], none(asked), none(asked)], names)
            yield pa.RecordBatch.from_arrays([settled[0], none(settled), none(settled), settled[1], settled[2]], names)

    def answer(batches):
        held = exchange.gathered(batches, {"asked": np.uint32, "asked_doc": np.int64, "settled": np.uint64, "settled_doc": np.int64})
        key, doc, shared = _shared_in(held["asked"], held["asked_doc"])
        key = np.concatenate([key[shared], held["settled"].astype(np.uint32)])
        doc = np.concatenate([doc[shared], held["settled_doc"]])
        yield exchange.dealt(exchange.document_part(doc, parts), {"doc": doc, "keys": key})

    asked = docs.mapInArrow(tidy(sample), exchange.schema("asked", "asked_doc", "settled", "settled_doc"))
    shared = exchange.exchanged(asked).mapInArrow(tidy(answer), exchange.schema("doc", "keys"))
    return exchange.per_document(shared, {"keys": np.uint32})


class Surroundings:
    """The bytes around sampled positions: as many before as a string can start earlier, `length` after."""

    def __init__(self, texts: Texts, at: np.ndarray, document: np.ndarray, length: int):
        self.before = length - _short(length)
        padded = np.concatenate([np.zeros(self.before, np.uint8), texts.data, np.zeros(length, np.uint8)])
        width = self.before + length
        self.bytes = np.lib.stride_tricks.sliding_window_view(padded, width)[at]
        self.left = np.minimum(at - texts.offsets[document], self.before).astype(np.uint8)
        self.right = np.minimum(texts.offsets[document + 1] - at, length).astype(np.uint8)
        place = np.arange(width)
        outside = place < (self.before - self.left)[:, None]
        outside |= place >= (self.before + self.right.astype(np.int64))[:, None]
        self.bytes[outside] = 0
        rows = np.arange(len(at) + 1) * width
        flat = Texts(self.bytes.reshape(-1), rows)
        self.key = mix(flat.hashes(rows[:-1], rows[1:]) + self.left.astype(np.uint64) * np.uint64(257) + self.right)


def repeated_starts(around: np.ndarray, left: np.ndarray, right: np.ndarray, doc: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each sampled position, the least and the greatest distance back to a repeated string's start.

    `around` has one row of bytes for each position; a string is repeated if it also
    starts in a document with a smaller id. Least is greater than greatest where none is.
    """
    n, before = len(around), around.shape[1] - length
    least, most = np.full(n, 255, np.uint8), np.zeros(n, np.uint8)
    if not n:
        return least, most
    after = np.zeros((n, -(-length // 8) * 8), np.uint8)
    after[:, :length] = around[:, before:]
    words = after.view(">u8")
    order = np.lexsort([words[:, k] for k in reversed(range(words.shape[1]))])
    differs = after[order[1:]] != after[order[:-1]]
    common = np.where(differs.any(1), differs.argmax(1), length)  # with the next smaller suffix
    doc = doc.astype(np.int64)
    name = np.zeros(n, np.int64)  # equal for equal bytes between bucket and sample
    for back in range(before + 1):
        if back:
            column = around[:, before - back]
            order = order[np.argsort(column[order], kind="stable")]
            new = np.zeros(n, bool)
            new[1:] = (column[order[1:]] != column[order[:-1]]) | (name[order[1:]] != name[order[:-1]])
            name[order] = np.cumsum(new)
        else:
            rank = order.copy()
        ties = np.zeros(n, np.int64)  # equal for suffixes whose sample ranks tie on what is left of `length`
        ties[rank[1:]] = np.cumsum(common < length - back)
        starts = _runs(name[order], ties[order])
        whole = (left >= back) & (right >= length - back)
        who = np.where(whole, doc, np.iinfo(np.int64).max)[order]
        first = np.repeat(np.minimum.reduceat(who, starts), np.diff(np.append(starts, n)))
        found = order[(who > first) & whole[order]]
        most[found] = back
        least[found] = np.minimum(least[found], back)
    return least, most


def _answers(docs: DataFrame, length: int) -> DataFrame:
    """For each document, which surroundings of its sampled positions hold repeated strings, and where."""
    parts = exchange.partitions(docs.sparkSession)
    width = 2 * length - _short(length)

    def gather(batches):
        def read():
            for batch in batches:
                ids = batch.column("doc_id").fill_null(0).to_numpy()  # rows without an id have no keys
                keys = [np.frombuffer(x or b"", np.uint32) for x in batch.column("keys").to_pylist()]
                for texts, at, document, key in _with_ids(batch, length):
                    mine = keys[texts.first : texts.first + len(texts)]
                    if not any(map(len, mine)):
                        continue
                    owner = np.repeat(np.arange(len(mine), dtype=np.uint64), [len(x) for x in mine])
                    wanted = owner << np.uint64(32) | np.concatenate(mine)
                    hit = np.isin(document.astype(np.uint64) << np.uint64(32) | key.astype(np.uint32), wanted)
                    at, document, key = at[hit], document[hit], key[hit]
                    for i in range(0, len(at), 1 << 15):
                        some = slice(i, i + (1 << 15))
                        x = Surroundings(texts, at[some], document[some], length)
                        yield {"around": x.bytes, "left": x.left, "right": x.right, "key": x.key,
                               "doc": ids[texts.first + document[some]], "short": key[some]}

        for x in exchange.batched(read(), _HELD // 4):
            order = np.lexsort([x["doc"], x["key"], x["short"]])
            order = order[_runs(x["key"][order], x["doc"][order])]
            first = np.zeros(len(order), bool)
            first[_runs(x["key"][order])] = True
            some, rest = order[first], order[~first]  # copies inside this task are repeated whole
            to = exchange.part_of(x["short"], parts)
            names = ["around", "left", "right", "doc"]
            asked = exchange.dealt(to[some], {name: x[name][some] for name in names}, ("around",))
            spread = exchange.document_part(x["doc"], parts)
            ends = np.maximum(0, length - x["right"].astype(np.int64)).astype(np.uint8)
            fits = rest[ends[rest] <= x["left"][rest]]
            done = exchange.dealt(spread[fits], {"s_doc": x["doc"][fits], "s_key": x["key"][fits], "s_least": ends[fits], "s_most": x["left"][fits]})
            none = lambda rows: [pa.nulls(len(rows), pa.binary())] * 4
            names = ["part", *names, "s_doc", "s_key", "s_least", "s_most"]
            yield pa.RecordBatch.from_arrays([*asked.columns, *none(asked)], names)
            yield pa.RecordBatch.from_arrays([done[0], *none(done), *done.columns[1:]], names)

    def settle(batches):
        x = exchange.gathered(batches, {"around": np.uint8, "left": np.uint8, "right": np.uint8, "doc": np.int64,
                                        "s_doc": np.int64, "s_key": np.uint64, "s_least": np.uint8, "s_most": np.uint8}, ("around",))
        around = x["around"].reshape(-1, width)
        least, most = repeated_starts(around, x["left"], x["right"], x["doc"], length)
        found = np.flatnonzero(least <= most)
        rows = np.arange(len(found) + 1) * width
        flat = Texts(around[found].reshape(-1), rows)
        key = mix(flat.hashes(rows[:-1], rows[1:]) + x["left"][found].astype(np.uint64) * np.uint64(257) + x["right"][found])
        doc = np.concatenate([x["doc"][found], x["s_doc"]])
        yield exchange.dealt(exchange.document_part(doc, parts), {
            "doc": doc, "key": np.concatenate([key, x["s_key"]]), "least": np.concatenate([least[found], x["s_least"]]),
            "most": np.concatenate([most[found], x["s_most"]])})

    columns = ["around", "left", "right", "doc", "s_doc", "s_key", "s_least", "s_most"]
    settled = exchange.exchanged(docs.mapInArrow(tidy(gather), exchange.schema(*columns))).mapInArrow(tidy(settle), exchange.schema("doc", "key", "least", "most"))
    found = exchange.per_document(settled, {"key": np.uint64, "least": np.uint8, "most": np.uint8})
    return found.select("doc_id", F.struct("key", "least", "most").alias("found"))


def _spans(texts: Texts, at: np.ndarray, document: np.ndarray, found: list, length: int) -> np.ndarray:
    """True for each byte of the slice that lies in a repeated string."""
    change = np.zeros(int(texts.offsets[-1]) + 1, np.int32)
    for i in np.flatnonzero([bool(x) for x in found]):
        mine = at[document == i] if len(found) == 1 else at[np.searchsorted(document, i) : np.searchsorted(document, i, "right")]
        key, least, most = (np.frombuffer(found[i][name], kind) for name, kind in (("key", np.uint64), ("least", np.uint8), ("most", np.uint8)))
        order = np.argsort(key)
        for j in range(0, len(mine), 1 << 15):
            some = mine[j : j + (1 << 15)]
            own = Surroundings(texts, some, np.full(len(some), i), length).key
            place = np.minimum(np.searchsorted(key[order], own), len(key) - 1)
            hit = key[order][place] == own
            entry = order[place[hit]]
            np.add.at(change, some[hit] - most[entry], 1)
            np.add.at(change, some[hit] - least[entry] + length, -1)
    return np.cumsum(change[:-1]) > 0


def find_repeats(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Adds to each document what it repeats from documents with smaller ids.

    `length` (24 to 250) is the least length of a repeated passage in bytes. Returns
    all rows and columns of `docs`, and:

    * `kept`: the text without repeated bytes, as binary; `removed`: the removed byte
      ranges, array of struct(start, end), ascending and apart;
    * `n_bytes`: bytes of the text; `kept_sha256`: hex digest of `kept`.

    With `whole_characters`, a character is only removed with all its bytes, so that
    `kept` stays valid UTF-8. A null text counts as empty. Rows that share a `doc_id`
    are one document's and never remove each other's text; rows without one are kept
    whole and remove nothing.
    """
    if not 24 <= length <= 250:
        raise ValueError("length must be from 24 to 250 bytes")
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    # Both joins read the same columns, so that Spark moves the texts once and reads them twice.
    rest = [F.col(name) for name in docs.columns if name != "text"]
    left = docs.select(F.col("doc_id").alias("_id"), "text", F.struct(*rest).alias("row"))
    shared = _candidates(texts, length).withColumnRenamed("doc_id", "_shared")
    joined = left.join(shared, F.col("_id") == F.col("_shared"), "left").select(F.col("_id").alias("doc_id"), "text", "row", "keys")
    answers = _answers(joined, length).withColumnRenamed("doc_id", "_found")

    def cut(batches):
        for batch in batches:
            found = batch.column("found").to_pylist()
            kept, removed, sizes, digests = [], [], [], []
            for texts in slices(batch.column("text"), limit=_SLICE):
                mine = found[texts.first : texts.first + len(texts)]
                gone = None
                if any(mine):
                    at = sampled(texts, length)
                    gone = _spans(texts, at, np.searchsorted(texts.offsets, at, "right") - 1, mine, length)
                for i, (a, b) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
                    data, spans = texts.data[a:b], []
                    if mine[i]:
                        out = gone[a:b]
                        if whole_characters:
                            starts = np.flatnonzero(data & 0xC0 != 0x80)
                            out = np.repeat(np.logical_and.reduceat(out, starts), np.diff(np.append(starts, b - a)))
                        edges = np.flatnonzero(np.diff(np.concatenate([[0], out.view(np.int8), [0]])))
                        spans = [{"start": int(x), "end": int(y)} for x, y in zip(edges[::2], edges[1::2])]
                        data = data[~out]
                    kept.append(data.tobytes())
                    removed.append(spans)
                    sizes.append(int(b - a))
                    digests.append(hashlib.sha256(kept[-1]).hexdigest())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("text"), pa.array(kept, pa.binary()), pa.array(removed, span), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                ["row", "text", "kept", "removed", "n_bytes", "kept_sha256"])

    together = left.join(answers, F.col("_id") == F.col("_found"), "left").select("_id", "text", "row", "found")
    kind = together.schema["row"].dataType.simpleString()
    out = together.mapInArrow(tidy(cut), f"row {kind}, text string, kept binary, removed array<struct<start:bigint,end:bigint>>, n_bytes long, kept_sha256 string")
    columns = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return out.select(*columns, "kept", "removed", "n_bytes", "kept_sha256")


def passage_repeats(spark, folder: str) -> DataFrame:
    """Per document, how much of it repeats earlier documents, and the digest of what is left."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_repeats(docs).select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda sum_, x: sum_ + x.end - x.start).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), "kept_sha256")

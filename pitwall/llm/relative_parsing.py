"""Removes passages that an earlier document already has, by relative Lempel-Ziv parsing.

A text is read as the sequence of its windows of `length` words. The windows of all
documents are divided into reference blocks, one a task, and each document is parsed
greedily against every block that can hold a part of it:

* **Blocks.** A window belongs to the block of its anchor, the short word sequence in
  it with the smallest hash. Equal windows have equal anchors, so they meet in one
  block, and neighbouring windows mostly share theirs and arrive as one stretch. The
  windows of an anchor that would fill a block by itself are spread over all blocks.
* **Factors.** A block indexes each different window by the document with the smallest
  id that has it. A stretch is parsed from left to right: a window that an earlier
  document has starts a factor, which grows as long as stretch and source go on alike.
  The first window over a factor's end is looked up anew, so no repeated window is
  missed between two factors.
* **Spans.** The factors of a document are merged, and the words they cover removed.

Windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import exchange
from pitwall.llm.text import free_names, joined, mix, slices, without_words
from pitwall.llm.tokens import ranges

_HELD = 1 << 19
#: Longer stretches are cut, so that all stretches of a block are parsed in few common steps.
_STRETCH = 64


def _least(x: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[: len(x) - step], x[step:])
        have += step
    return x


def _windows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """By slice of texts: the batch, and each window's row in it, first word, hash and anchor."""
    short = max(1, length // 3)
    for batch in batches:
        for texts in slices(batch.column("text")):
            starts, ends, firsts = texts.words()
            words = texts.hashes(starts, ends)
            if len(words) < length:
                continue
            window, anchor = joined(words, length), _least(joined(words, short), length - short + 1)
            document = np.repeat(np.arange(len(texts)), np.diff(firsts))[: len(window)]
            at = np.arange(len(window)) - firsts[document]
            whole = np.flatnonzero(at + length <= np.diff(firsts)[document])
            if not len(whole):
                continue
            yield batch, document[whole] + texts.first, at[whole], window[whole], anchor[whole]


def _crowded(docs: DataFrame, length: int, parts: int) -> np.ndarray:
    """Anchors with more windows than half a block's fair share; there are at most 2 * `parts`, and all are found.

    Each task keeps as many of its most frequent anchors as can matter. Whenever it has
    more, all counts fall by that of the first one beyond, which costs a count at most its
    task's windows divided by the number kept.
    """
    most = max(1 << 18, 16 * parts)

    def count(batches):
        anchors, sizes, total = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for x in exchange.batched(({"anchor": x[-1]} for x in _windows(batches, length)), _HELD):
            total += len(x["anchor"])
            found = np.concatenate([anchors, x["anchor"]])
            order = np.argsort(found)
            found = found[order]
            first = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
            anchors, sizes = found[first], np.add.reduceat(np.append(sizes, np.ones(len(x["anchor"]), np.int64))[order], first)
            if len(anchors) > most:
                sizes -= np.partition(sizes, -most - 1)[-most - 1]
                anchors, sizes = anchors[sizes > 0], sizes[sizes > 0]
        often = sizes > total // (8 * parts)
        yield pa.RecordBatch.from_pydict({"anchor": pa.array([None, *anchors[often].view(np.int64).tolist()], pa.int64()), "n": pa.array([total, *sizes[often].tolist()], pa.int64())})

    counts = docs.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    top = counts.orderBy(F.desc("n"), F.col("anchor").asc_nulls_first()).limit(4 * parts + 1).collect()  # the total comes first
    return np.sort(np.array([x.anchor for x in top[1:] if 4 * parts * x.n > top[0].n], np.int64).view(np.uint64))


def factors(window: np.ndarray, doc: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parses stretches of windows against all of them: each factor's stretch, first window in it, and windows.

    `window` holds the stretches end to end, `size` their numbers of windows and `doc`
    their documents, which must ascend. A factor's source is a stretch of a document with
    a smaller id.
    """
    ends = np.cumsum(size)
    begins = ends - size
    owner = np.repeat(np.arange(len(size), dtype=np.int32), size)
    order = np.argsort(window, kind="stable").astype(np.int32)  # of equal windows, that of the smallest id comes first
    in_order = window[order]
    fresh = np.append(True, in_order[1:] != in_order[:-1])[: len(order)]
    del in_order
    source = np.empty(len(order), np.int32)  # of each window, where the block's index has it
    source[order] = order[fresh][np.cumsum(fresh, dtype=np.int32) - 1]
    del order, fresh
    found, at, going = [], begins.copy(), np.flatnonzero(size)
    while len(going):
        here = at[going]
        there = source[here]
        many = (doc[owner[there]] < doc[going]).astype(np.int64)
        growing = np.flatnonzero(many)
        while len(growing):
            i, j = here[growing] + many[growing], there[growing] + many[growing]
            inside = (i < ends[going[growing]]) & (j < ends[owner[there[growing]]])
            growing, i, j = growing[inside], i[inside], j[inside]
            growing = growing[window[i] == window[j]]
            many[growing] += 1
        hit = many > 0
        found.append((going[hit], here[hit] - begins[going[hit]], many[hit]))
        at[going] += np.maximum(many, 1)
        going = going[at[going] < ends[going]]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (begins, begins, begins)


def _repeated(docs: DataFrame, length: int) -> DataFrame:
    """For each text (`key`), the first word and the number of windows of all its factors."""
    parts = exchange.partitions(docs.sparkSession)
    crowded = _crowded(docs, length, parts)

    def stretches(batches):
        def read():
            for batch, row, at, window, anchor in _windows(batches, length):
                spread = np.isin(anchor, crowded)
                new = np.ones(len(row), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | spread[1:]
                first = np.flatnonzero(new)
                inside = np.arange(len(row)) - np.repeat(first, np.diff(np.append(first, len(row))))
                first = np.flatnonzero(inside % _STRETCH == 0)
                yield {"window": window, "size": np.diff(np.append(first, len(row))).astype(np.uint8), "at": at[first].astype(np.int32),
                       "to": exchange.part_of(mix(np.where(spread, window, anchor)[first]), parts),
                       "doc": batch.column("doc_id").to_numpy()[row[first]], "key": batch.column("key").to_numpy()[row[first]]}

        for x in exchange.batched(read(), _HELD):
            size = x["size"].astype(np.int64)
            begins = np.cumsum(size) - size
            # Equal stretches of later documents are repeated whole, and need not travel with the hot ones.
            inside = np.arange(len(x["window"])) - np.repeat(begins, size)
            alike = mix(np.add.reduceat(mix(x["window"] + inside.astype(np.uint64)), begins) + x["size"])
            order = np.lexsort([x["at"], x["key"], x["doc"], alike])
            same = [np.append(False, x[order[1:]] == x[order[:-1]]) for x in (alike, x["key"], x["at"])]
            first = np.maximum.accumulate(np.where(same[0], 0, np.arange(len(order))))
            asked, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
            later[order] = x["doc"][order] > x["doc"][order[first]]
            asked[order] = ~later[order] & ~(same[0] & same[1] & same[2])  # a repeated row is one document's
            columns = ["doc", "key", "at", "size"]
            one = exchange.dealt(x["to"][asked], {name: x[name][asked] for name in columns}, tuple(columns))
            two = exchange.dealt(np.repeat(x["to"][asked], size[asked]), {"window": x["window"][np.repeat(asked, size)]})
            none = lambda batch, n: [pa.nulls(len(batch), pa.binary())] * n
            names = ["part", *columns, "window", "s_key", "s_at", "s_size"]
            yield pa.RecordBatch.from_arrays([*one.columns, two.column("window"), *none(one, 3)], names)
            done = exchange.dealt(exchange.document_part(x["key"][later], parts), {name: x[name][later] for name in columns[1:]})
            yield pa.RecordBatch.from_arrays([done.column("part"), *none(done, 5), *done.columns[1:]], names)

    def parse(batches):
        kinds = {"doc": np.int64, "key": np.int64, "at": np.int32, "size": np.uint8}
        x = exchange.gathered(batches, kinds | {"window": np.uint64, "s_key": np.int64, "s_at": np.int32, "s_size": np.uint8}, tuple(kinds))
        order, size = np.argsort(x["doc"], kind="stable"), x["size"].astype(np.int64)
        windows = ranges((np.cumsum(size) - size)[order], size[order])
        x |= {"window": x["window"][windows]} | {name: x[name][order] for name in kinds}
        del windows
        stretch, first, many = factors(x.pop("window"), x["doc"], size[order])
        key = np.concatenate([x["key"][stretch], x["s_key"]])
        yield exchange.dealt(exchange.document_part(key, parts), {
            "doc": key, "at": np.concatenate([x["at"][stretch] + first, x["s_at"]]).astype(np.int32), "many": np.concatenate([many, x["s_size"]]).astype(np.uint8)})

    moved = exchange.exchanged(docs.mapInArrow(stretches, exchange.schema("doc", "key", "at", "size", "window", "s_key", "s_at", "s_size")))
    found = exchange.per_document(moved.mapInArrow(parse, exchange.schema("doc", "at", "many")), {"at": np.int32, "many": np.uint8})
    return found.select(F.col("doc_id").alias("_key"), F.struct("at", "many").alias("found"))


def covered(at: np.ndarray, many: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The words that factors cover, as ascending ranges apart from each other."""
    order = np.argsort(at, kind="stable")
    start, end = at[order].astype(np.int64), np.maximum.accumulate((at.astype(np.int64) + many + length - 1)[order])
    new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    return list(zip(start[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Removes from each document the word sequences that documents with smaller ids have.

    Words are parted by ASCII blanks and compared as they are. A word goes if it lies in
    `length` (2 or more) consecutive words that also stand in a document with a smaller
    `doc_id`; that is judged on the documents as given. Returns all rows and columns of
    `docs`, and:

    * `kept`: the words that stay, joined by one space, as binary;
    * `removed`: the removed ranges of words, array of struct(start, end), ascending and apart;
    * `n_words`: words of the text.

    If `docs` has one of these columns, the new one gets an underscore at its end. A null
    text has no words. Rows that share a `doc_id` never remove each other's text; rows
    without one are kept whole and remove nothing.
    """
    if length < 2:
        raise ValueError("length must be 2 words or more")
    names = free_names(docs.columns, ["kept", "removed", "n_words"])
    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    own = docs.select(F.xxhash64("doc_id", "text").alias("_key"), "text", F.struct(*rest).alias("row"))
    found = _repeated(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("key"), "text"), length)

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            kept, removed, sizes = [], [], []
            for text, one in zip(texts, batch.column("found").to_pylist()):
                spans = covered(np.frombuffer(one["at"], np.int32), np.frombuffer(one["many"], np.uint8), length) if one else []
                kept.append(without_words(text or b"", spans))
                removed.append([{"start": a, "end": b} for a, b in spans])
                sizes.append(kept[-1].count(b" ") + bool(kept[-1]) + sum(b - a for a, b in spans))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), pa.array(kept, pa.binary()), pa.array(removed, span), pa.array(sizes, pa.int64())],
                                             ["row", "text", "kept", "removed", "n_words"])

    together = own.join(found, "_key", "left").select("text", "row", F.when(F.col("row.doc_id").isNotNull(), F.col("found")).alias("found"))
    kind = together.schema["row"].dataType.simpleString()
    out = together.mapInArrow(cut, f"row {kind}, text string, kept binary, removed array<struct<start:bigint,end:bigint>>, n_words long")
    columns = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return out.select(*columns, *(F.col(x).alias(y) for x, y in zip(["kept", "removed", "n_words"], names)))


def repeated_words(spark, folder: str) -> DataFrame:
    """Per document, how many of its words repeat earlier documents, and the digest of the others."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x.end - x.start).alias("n_removed"),
        F.sha2("kept", 256).alias("kept_sha256"))

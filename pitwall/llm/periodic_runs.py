"""Finds stretches of text that repeat themselves, by catching squares over dyadic blocks.

A square is a word sequence followed by itself. Texts are divided into blocks of 1, 2,
4, ... words. A catcher stands on every complete block and watches the words appended
after it for the block's return, at distances of two to four times its length. What
stands between block and return is then a candidate period: both ends are compared word
by word for as long as they go on alike, and if that is a period or more, a square is
caught. Squares of one period that overlap merge into one run. Every run holds a
complete block of some size in its first copy, so none escapes.

All catchers of one size work in one step over a slice of texts, which keeps time and
memory at a small multiple of the words for each of the sizes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text import free_names, mix, slices, without_words

_COMPARED = 1 << 20


def _watches(least: int, longest: int) -> Iterator[tuple[int, int, int]]:
    """Block sizes in ascending order, each with the smallest and greatest period that its catchers watch for.

    Words of a run of period p that equal the word p later make a stretch of at least
    max(p, least - p), and a stretch of 2 * size - 1 holds a complete block.
    """
    found: dict[int, tuple[int, int]] = {}
    period = 1
    while 2 * period <= longest:
        size = 1 << ((max(period, least - period) + 1) // 2).bit_length() - 1
        last = period if period < least else 4 * size - 2
        found[size] = found.get(size, (period, 0))[0], last
        period = last + 1
    return ((size, *found[size]) for size in sorted(found))


def _alike(words: np.ndarray, at: int, end: int, period: int, step: int) -> int:
    """How many words in a row, from `at` to before `end` by `step`, equal the one `period` later."""
    total, many = 0, 16
    while at != end:
        to = min(at + many, end) if step > 0 else max(at - many, end)
        some = slice(at, to) if step > 0 else slice(to + 1, at + 1)
        differ = np.flatnonzero(words[some] != words[some.start + period : some.stop + period])
        if len(differ):
            return total + int(differ[0] if step > 0 else some.stop - some.start - 1 - differ[-1])
        total, at, many = total + abs(to - at), to, many * 4
    return total


def find_runs(words: np.ndarray, firsts: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs of some texts, as rows (text, start, length, period) in order.

    `words` holds a number for each word, equal for equal words; text i has the words
    firsts[i] to firsts[i + 1]. A run is a stretch with smallest period p, of at least
    `least` and 2 * p words, that no neighbouring word extends. Starts count from the
    text's first word.
    """
    sizes = np.diff(firsts)
    runs: dict[tuple[int, int], int] = {}  # the smallest period of each stretch
    until, step = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)  # a caught run over each word
    hashes, have = words, 1
    for size, low, high in _watches(least, int(sizes.max(initial=0))):
        while have < size:
            hashes = mix(hashes[:-have] * np.uint64(0x9E3779B97F4A7C15) + hashes[have:])
            have *= 2
        many = np.maximum(0, sizes - low) // size  # blocks whose return can fit
        text = np.repeat(np.arange(len(sizes)), many)
        block = firsts[text] + (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * size
        width = high - low + 1
        after = np.lib.stride_tricks.sliding_window_view(np.concatenate([hashes, np.zeros(high + size, np.uint64)]), width)
        caught = []
        for i in range(0, len(block), max(1, _COMPARED // width)):
            some = block[i : i + max(1, _COMPARED // width)]
            which, more = np.nonzero(after[some + low] == hashes[some][:, None])
            at, period, own = some[which], low + more, text[i + which]
            new = (at + period + size <= firsts[own + 1]) & ((at + period + size > until[at]) | (period % step[at] > 0))
            caught.append(np.stack([period[new], at[new], own[new]]))
        if not caught:
            continue
        period, at, own = np.concatenate(caught, 1)
        order = np.lexsort([at, period])
        period, at, own = period[order], at[order], own[order]
        heads = np.ones(len(at), bool)  # neighbouring blocks that return at one distance are one stretch
        heads[1:] = (period[1:] != period[:-1]) | (own[1:] != own[:-1]) | (at[1:] != at[:-1] + size)
        heads = np.flatnonzero(heads)
        tails = at[np.append(heads[1:], len(at))[: len(heads)] - 1] + size
        for p, start, end, doc in zip(period[heads].tolist(), at[heads].tolist(), tails.tolist(), own[heads].tolist()):
            if end + p <= until[start] and p % step[start] == 0:
                continue
            start -= _alike(words, start - 1, int(firsts[doc]) - 1, p, -1)
            end += p + _alike(words, end, int(firsts[doc + 1]) - p, p, 1)
            if end - start >= max(least, 2 * p):
                runs[start, end] = min(p, runs.get((start, end), p))
                if end > until[start]:
                    until[start:end], step[start:end] = end, runs[start, end]
    out = np.array([(start, end - start, period) for (start, end), period in runs.items()], np.int64).reshape(-1, 3)
    text = np.searchsorted(firsts, out[:, 0], "right") - 1
    out[:, 0] -= firsts[text]
    return np.column_stack([text, out])[np.lexsort([out[:, 2], out[:, 0], text])]


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """Finds where texts repeat themselves, and keeps one copy of what a run repeats.

    Words are parted by ASCII blanks and compared as they are. Returns all rows and
    columns of `docs`, and:

    * `runs`: array of struct(start, length, period), in words, by start and period;
    * `collapsed`: the text without the words that a run has after its first period,
      joined by one space, as binary.

    If `docs` has one of these columns, the new one gets an underscore at its end. A null
    text has no words and no runs.
    """
    names = free_names(docs.columns, ["runs", "collapsed"])

    def find(batches):
        for batch in batches:
            runs, collapsed = [], []
            for texts in slices(batch.column("text")):
                starts, ends, firsts = texts.words()
                found = find_runs(texts.hashes(starts, ends), firsts, least)
                cuts = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
                data = texts.data.tobytes()
                for i, (a, b) in enumerate(zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())):
                    own, gone, end = found[cuts[i] : cuts[i + 1], 1:].tolist(), [], 0
                    for start, stop in sorted((start + period, start + length) for start, length, period in own):
                        if stop > end:
                            gone.append((max(start, end), stop))
                            end = stop
                    runs.append([{"start": x, "length": y, "period": z} for x, y, z in own])
                    collapsed.append(without_words(data[a:b], gone))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), pa.array(runs, kind), pa.array(collapsed, pa.binary())], ["row", "text", "runs", "collapsed"])

    rest = [F.col(f"`{name}`") for name in docs.columns if name != "text"]
    rows = docs.select("text", (F.struct(*rest) if rest else F.struct(F.lit(0))).alias("row"))
    out = rows.mapInArrow(find, f"row {rows.schema['row'].dataType.simpleString()}, text string, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed binary")
    columns = [F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns]
    return out.select(*columns, F.col("runs").alias(names[0]), F.col("collapsed").alias(names[1]))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of runs, the longest one (ties: the first), and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda x: F.struct(x.length.alias("length"), (-x.start).alias("start"), (-x.period).alias("period"))))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x.start, x.length, x.period), F.lit("\n")))
    return collapse_runs(docs.select("doc_id", "text")).select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))

"""Finds passages of benchmark items in documents, with an FM-index over each shard.

A shard is a run of documents in one batch. Its words are numbered by the benchmark's
vocabulary; runs of such words that are too short for any searched phrase are left
out, and the rest is indexed: suffix order, its Burrows-Wheeler transform as a
wavelet matrix, and the positions of sampled suffixes. All phrases are then searched
backwards at once, one word at a time, and their occurrences located by stepping
back to a sampled suffix. The work grows with the documents and never needs two
shards together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.memory import tidy
from pitwall.llm.text import NOT_ALNUM, slices

WINDOW = 13
_BLOCK_BYTES = 32 << 20
_SAMPLE = 8
_SHARD_WORDS = 1 << 18


class WordIndex:
    """An FM-index of a sequence of positive symbols, in which zeros part the texts."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0)  # the empty suffix
        n = len(symbols)
        own = np.where(symbols > 0, symbols + n, np.arange(n))  # every zero is a symbol of its own
        rank = np.unique(own, return_inverse=True)[1]
        step = 1
        while True:
            after = np.zeros(n, np.int64)
            after[: n - step] = rank[step:] + 1
            key = rank * (n + 1) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
            if not n or rank[order[-1]] == n - 1:
                break
            step *= 2
        before = np.where(order > 0, symbols[order - 1], 0)
        self.levels, column = [], before
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = (column >> bit) & 1
            count = np.concatenate([[0], np.cumsum(ones)]).astype(np.int32)
            self.levels.append((bit, count, n - count[-1]))
            column = np.concatenate([column[ones == 0], column[ones == 1]])
        self.before = before
        self.firsts = np.searchsorted(symbols[order], np.arange(int(symbols.max(initial=0)) + 2))
        sampled = (order % _SAMPLE == 0) | (before == 0)
        self.sampled = np.where(sampled, order, -1)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each row."""
        low = np.zeros(len(symbol), np.int64)
        for bit, count, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            low = np.where(one, zeros + count[low], low - count[low])
            row = np.where(one, zeros + count[row], row - count[row])
        return row - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows [low, high) of the suffixes that start with each phrase (rows of `phrases`, ends aligned right)."""
        width = phrases.shape[1]
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.before), np.int64)
        for k in range(width):
            live = np.flatnonzero((lengths > k) & (high > low))
            symbol = phrases[live, width - 1 - k]
            known = symbol < len(self.firsts) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            first = self.firsts[symbol]
            low[live], high[live] = first + self.rank(symbol, low[live]), first + self.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows start."""
        found, steps = np.full(len(rows), -1, np.int64), 0
        live = np.arange(len(rows))
        while len(live):
            at = self.sampled[rows[live]]
            found[live[at >= 0]] = at[at >= 0] + steps
            live = live[at < 0]
            symbol = self.before[rows[live]]
            rows = rows.copy()
            rows[live] = self.firsts[symbol] + self.rank(symbol, rows[live])
            steps += 1
        return found


class Phrases:
    """The distinct windows of some items: `window` consecutive words, or the whole of a shorter item."""

    def __init__(self, ids: list, texts: list, window: int):
        column = pa.array(texts, pa.large_string())
        hashes, owner, first = [], [], [0]
        for part in slices(column, lower=True):
            starts, ends, firsts = part.words(NOT_ALNUM)
            hashes.append(part.hashes(starts, ends))
            first += list(first[-1] + firsts[1:])
        words = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        self.vocabulary, symbols = np.unique(words, return_inverse=True)
        rows, lengths = {}, []
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            size = min(window, b - a)
            for at in range(a, b - size + 1) if size else ():
                rows.setdefault((0,) * (window - size) + tuple(symbols[at : at + size] + 1), set()).add(i)
        self.table = np.array(list(rows), np.int64).reshape(-1, window)
        self.lengths = (self.table > 0).sum(1)
        self.items = [sorted(x) for x in rows.values()]
        self.ids = ids


def _runs_of_known(symbols: np.ndarray, firsts: np.ndarray, least: int) -> np.ndarray:
    """True for words in a run of at least `least` known words of one document."""
    edge = np.zeros(len(symbols) + 1, bool)
    edge[firsts] = True
    known = symbols > 0
    new = known & (edge[:-1] | ~np.concatenate([[False], known[:-1]]))
    run = np.cumsum(new)
    return known & (np.bincount(run[known], minlength=len(new) + 1)[run] >= least)


def _search_shard(parts: list[tuple], phrases: Phrases, spans: list, items: list) -> None:
    """Adds what is found in a shard's runs of known words to its documents' spans and items."""
    symbols, document, word, start, end = (np.concatenate(x) for x in zip(*parts))
    if not len(symbols):
        return
    gap = np.ones(len(symbols), bool)
    gap[1:] = (np.diff(document) != 0) | (np.diff(word) != 1)
    shift = np.arange(len(symbols)) + np.cumsum(gap)  # a zero before every run
    laid, back = np.zeros(shift[-1] + 1, np.int64), np.zeros(shift[-1] + 1, np.int64)
    laid[shift], back[shift] = symbols, np.arange(len(symbols))
    index = WordIndex(laid)
    low, high = index.search(phrases.table, phrases.lengths)
    many = high - low
    which = np.repeat(np.arange(len(many)), many)
    rows = np.arange(len(which)) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
    at = back[index.locate(rows)]
    change = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.lengths[which], -1)
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    if len(hit):
        new = np.ones(len(hit), bool)
        new[1:] = (np.diff(document[hit]) != 0) | (np.diff(word[hit]) != 1)
        first, last = hit[new], hit[np.append(np.flatnonzero(new)[1:] - 1, len(hit) - 1)]
        for i, a, b in zip(document[first], first, last):
            spans[i].append((int(word[a]), int(word[b]) + 1, int(start[a]), int(end[b])))
        pairs = np.unique(np.stack([document[at], which]), axis=1)
        for i, phrase in zip(*pairs):
            items[i] += phrases.items[phrase]


def _searched(batch: pa.RecordBatch, phrases: Phrases) -> tuple[np.ndarray, list, list]:
    """For each document its number of words, the ranges of hit words with their bytes, and the items found."""
    n = batch.num_rows
    n_words = np.zeros(n, np.int64)
    spans, items = [[] for _ in range(n)], [[] for _ in range(n)]
    parts, held = [], 0
    least = int(phrases.lengths.min(initial=1))
    for texts in slices(batch.column("text"), lower=True):
        starts, ends, firsts = texts.words(NOT_ALNUM)
        n_words[texts.first : texts.first + len(texts)] = np.diff(firsts)
        if not len(phrases.vocabulary) or not len(starts):
            continue
        hashes = texts.hashes(starts, ends)
        place = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
        symbols = np.where(phrases.vocabulary[place] == hashes, place + 1, 0)
        kept = np.flatnonzero(_runs_of_known(symbols, firsts, least))
        document = np.searchsorted(firsts, kept, "right") - 1
        base = texts.offsets[document]
        parts.append((symbols[kept], document + texts.first, kept - firsts[document], starts[kept] - base, ends[kept] - base))
        held += len(kept)
        if held >= _SHARD_WORDS:
            _search_shard(parts, phrases, spans, items)
            parts, held = [], 0
    if parts:
        _search_shard(parts, phrases, spans, items)
    return n_words, spans, [[phrases.ids[k] for k in sorted(set(x))] for x in items]


def _merged(spans: list[tuple]) -> list[dict]:
    """Overlapping or touching word ranges as one, in order."""
    out: list[list[int]] = []
    for first, last, start, end in sorted(spans):
        if out and first <= out[-1][1]:
            if last > out[-1][1]:
                out[-1][1], out[-1][3] = last, end
        else:
            out.append([first, last, start, end])
    return [dict(zip(("first_word", "last_word", "start", "end"), x)) for x in out]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds to each document the benchmark passages that it contains.

    `benchmark` has `item_id` (long) and `text`. Words are runs of ASCII letters and
    digits and of non-ASCII characters, ASCII lower-cased. A passage is `window`
    consecutive words of an item, or all words of a shorter one; an item without words
    is in no document. All rows and columns of `docs` are returned, with a struct
    `overlap` of

    * `n_words`: words of the text (null: none); `n_hit`: words inside any passage;
    * `spans`: the merged passages as array of struct(first_word, last_word, start,
      end), ends exclusive, the latter two in bytes;
    * `items`: ids of the items found, ascending; items without an id are searched
      for, but not named.

    The benchmark is searched in blocks of at most 32 MB of text, one after another
    in the same pass over the documents, so what is broadcast stays bounded.
    """
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("length(text) > 0")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // _BLOCK_BYTES
    kind = ("struct<n_words:bigint,n_hit:bigint,spans:array<struct<first_word:bigint,last_word:bigint,"
            "start:bigint,end:bigint>>,items:array<bigint>>")
    arrow = pa.struct([
        ("n_words", pa.int64()), ("n_hit", pa.int64()),
        ("spans", pa.list_(pa.struct([(x, pa.int64()) for x in ("first_word", "last_word", "start", "end")]))),
        ("items", pa.list_(pa.int64()))])
    rest = F.struct(*[F.col(name) for name in docs.columns if name != "text"])
    out = docs.select("text", rest.alias("row"), F.lit(None).cast(kind).alias("overlap"))
    for block in range(blocks):
        # item_id as long and at most a block of text reach the driver
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        held = docs.sparkSession.sparkContext.broadcast(Phrases([x.item_id for x in rows], [x.text for x in rows], window))

        def search(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                n_words, spans, items = _searched(batch, held.value)
                found = []
                for n, new, names, old in zip(n_words, spans, items, batch.column("overlap").to_pylist()):
                    if old:
                        new, names = new + [tuple(x.values()) for x in old["spans"]], names + old["items"]
                    new = _merged(new)
                    hit = sum(x["last_word"] - x["first_word"] for x in new)
                    found.append({"n_words": int(n), "n_hit": hit, "spans": new, "items": sorted({x for x in names if x is not None})})
                yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("row"), pa.array(found, arrow)], ["text", "row", "overlap"])

        out = out.mapInArrow(tidy(search), f"text string, row {out.schema['row'].dataType.simpleString()}, overlap {kind}")
    return out.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns], "overlap")


#: A document is contaminated if at least one word in twenty lies in a benchmark passage.
CONTAMINATED = "overlap.n_hit > 0 and 20 * overlap.n_hit >= overlap.n_words"


def benchmark_overlap(spark, folder: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark items, which items, and whether that is too many."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("overlap.items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), F.expr(CONTAMINATED).alias("contaminated"))

"""Quality rules as a ledger: each rule is evaluated once, policies are applied later.

The ledger keeps each document's measurements and one bit for every rule that it
fails. A policy is a named version of the rules that count; what it would reject, and
what each of its rules adds to the others, follows from the bits alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text import BLANK, Texts, grams, slices

REPEAT_WORDS = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals")
#: What fails a document, over its measurements. A rule's bit is its place: add new ones at the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "capitals": "2 * n_capitals > n_letters",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
}
#: Each version lists the rules that count. Published versions do not change.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "web-1": tuple(RULES),
}

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _CAPITAL | ((np.arange(256) >= 97) & (np.arange(256) <= 122))


def mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << list(RULES).index(name) for name in POLICIES[policy])


def _repeated(keys: np.ndarray, owner: np.ndarray, first: bool) -> np.ndarray:
    """True where a key stands more than once in its document; the first one only counts with `first`."""
    order = np.lexsort([keys, owner])
    same = (keys[order][1:] == keys[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    out = np.zeros(len(keys), bool)
    out[order[1:]] = same
    if first:
        out[order[:-1]] |= same
    return out


def measure(texts: Texts) -> np.ndarray:
    """One row of MEASURES for each document."""
    n, data = len(texts), texts.data[: texts.offsets[-1]]
    count = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[texts.offsets])
    starts, ends, firsts = texts.words()
    shingles, begins = grams(texts.hashes(starts, ends), firsts, REPEAT_WORDS, short=False)
    owner = np.repeat(np.arange(n), np.diff(begins))
    twice = np.flatnonzero(_repeated(shingles, owner, first=True))
    at = twice - begins[owner[twice]] + firsts[owner[twice]]
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + REPEAT_WORDS, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])
    cuts = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([texts.offsets[:-1][np.diff(texts.offsets) > 0], cuts + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10)
    wordy = np.concatenate([[0], np.cumsum(~BLANK[data])])
    wordy = wordy[line_ends] > wordy[line_starts]
    line_starts, line_ends = line_starts[wordy], line_ends[wordy]
    line_owner = np.searchsorted(texts.offsets, line_starts, "right") - 1
    again = _repeated(texts.hashes(line_starts, line_ends), line_owner, first=False)
    return np.stack([
        np.diff(firsts), count(~BLANK[data] & (data & 0xC0 != 0x80)), count(_SYMBOL[data]), np.bincount(line_owner[again], minlength=n),
        np.diff(covered[firsts]), np.bincount(line_owner, minlength=n), count(_LETTER[data]), count(_CAPITAL[data])], 1).astype(np.int64)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """doc_id, MEASURES and `failed`, the bits of the rules that the document fails; one row per row.

    A null text has no words. Extra columns are left out.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                columns = [pa.array(x) for x in measure(texts).T]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(texts)), *columns], ["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInArrow(write, ", ".join([f"doc_id {kind}", *(f"{name} long" for name in MEASURES)]))
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: how many documents fail it, and how many of them fail no other rule of the policy."""
    own = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask(policy))).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << list(RULES).index(name)).cast("long").alias("bit")) for name in POLICIES[policy]])
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (own.select("bits", "count", F.explode(rules).alias("r")).groupBy("r.rule")
            .agg(F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only")))


def rule_verdicts(spark, folder: str) -> DataFrame:
    """Measurements of every document, whether it fails the base policy, and whether the web policy keeps it."""
    ledger = rule_ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    fails = lambda policy: F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0
    return ledger.select("doc_id", *MEASURES[:5], fails("base").alias("base_failed"), (~fails("web-1")).alias("kept"), "failed")

"""Draws the documents that look most like a target text, by importance resampling.

Words and short word sequences are hashed to buckets, whose frequencies in all
documents and in the target give every bucket a gain. A document's weight is the mean
gain of its features, looked up in one array. Noise from a hash of the document's id is
added, which turns the highest scores into a random draw without replacement whose odds
follow the weights.

No sort of all documents is needed to find the lowest score drawn: a quantile sketch
gives a bracket around it, exact counts of the scores outside prove that the bracket
holds it or widen the bracket, and only the scores inside are sorted.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.exchange import partitions
from pitwall.llm.text import NOT_ALNUM, Texts, slices

BUCKETS = 10_000
_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)


def _continued(crc: np.ndarray, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Takes each byte range into its checksum in the making."""
    crc, which, at = crc.copy(), np.arange(len(starts)), starts
    while len(which):
        crc[which] = _CRC[(crc[which] ^ texts.data[at]) & 0xFF] ^ crc[which] >> 8
        more = at + 1 < ends[which]
        which, at = which[more], at[more] + 1
    return crc


def features(texts: Texts, buckets: int = BUCKETS, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of 1 to `longest` words, its document, and each document's number of words.

    A bucket is the CRC-32 of the words, joined by one space, modulo `buckets`.
    """
    starts, ends, firsts = texts.words(NOT_ALNUM)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    crc, found, documents = np.full(len(starts), 0xFFFFFFFF, np.uint32), [], []
    for n in range(longest):
        if n:
            crc = crc[:-1]
            crc = _CRC[(crc ^ 0x20) & 0xFF] ^ crc >> 8
        crc = _continued(crc, texts, starts[n:], ends[n:])
        whole = owner[: len(crc)] == owner[n:]
        found.append((~crc[whole]).astype(np.int64) % buckets)
        documents.append(owner[n:][whole])
        if len(crc) < 2:
            break
    return np.concatenate(found), np.concatenate(documents), np.diff(firsts)


def feature_counts(docs: DataFrame, buckets: int = BUCKETS, longest: int = 1) -> np.ndarray:
    """How often each bucket's features occur in all texts; Spark sums them, `buckets` numbers reach the driver."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in slices(batch.column("text"), lower=True):
                total += np.bincount(features(texts, buckets, longest)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the log of how much more frequent it is in the target, rounded down.

    One is added to every count, so that features missing on a side have a finite gain.
    """
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weights(docs: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight (the mean gain, rounded down; 0 without features) of each document."""

    def weigh(batches):
        for batch in batches:
            for texts in slices(batch.column("text"), lower=True):
                bucket, document, words = features(texts, len(gain), longest)
                many = np.bincount(document, minlength=len(texts))
                total = np.zeros(len(texts), np.int64)
                np.add.at(total, document, gain[bucket])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(words.astype(np.int64)), pa.array(many), pa.array(total // np.maximum(many, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """1000 times a Gumbel-distributed number that only depends on `doc_id` and `seed`, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    part = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(part)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Adds each row's place in the order, from 1, as `rank`; no task sorts more than its share."""
    sorted_ = rows.repartitionByRange(partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    id_ = F.monotonically_increasing_id()  # the partition's number, then the row's in 33 bits
    placed = sorted_.select("*", F.shiftright(id_, 33).alias("_part"), id_.bitwiseAND(F.lit((1 << 33) - 1)).alias("_at")).checkpoint()
    before, total = [], 0
    for part, n in sorted(placed.groupBy("_part").count().collect()):  # one row for each partition
        before.append((part, total))
        total += n
    offsets = rows.sparkSession.createDataFrame(before, "_part long, _before long")
    return placed.join(F.broadcast(offsets), "_part").withColumn("rank", F.col("_before") + F.col("_at") + 1).drop("_part", "_at", "_before")


def lowest_drawn(scores: DataFrame, percent: int, accuracy: int = 1000) -> tuple[int, int] | None:
    """Score and doc_id of the last row among the highest `percent` percent, None if these are no rows.

    Ties go to the smaller doc_id. `accuracy` sets the sketch's error (rows / accuracy),
    and with it how many scores are sorted; the result is exact with any.
    """
    margin = 2 / accuracy
    while True:
        share = 1 - percent / 100
        ends = F.percentile_approx("score", F.array(F.lit(max(0.0, share - margin)), F.lit(min(1.0, share + margin))), F.lit(accuracy))
        ends = scores.agg(ends.alias("ends")).first().ends
        if ends is None:
            return None
        low, high = (ends[0] if share > margin else None), (ends[1] if share + margin < 1 else None)
        above = F.lit(False) if high is None else F.col("score") > high
        inside = ~above & (F.lit(True) if low is None else F.col("score") >= low)
        n, over, within = scores.agg(F.count("*"), F.count_if(above), F.count_if(inside)).first()
        drawn = n * percent // 100
        if not drawn:
            return None
        if over < drawn <= over + within:
            last = ranked(scores.where(inside).select("score", "doc_id"), F.desc("score"), F.asc("doc_id")).where(F.col("rank") == drawn - over).first()
            return last.score, last.doc_id
        margin *= 4


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024, buckets: int = BUCKETS, longest: int = 1) -> DataFrame:
    """Scores all documents and draws `percent` percent of those with `least_words` words or more.

    Both inputs have a column `text`, `docs` also `doc_id`. Words are runs of ASCII letters,
    digits and characters beyond ASCII; A-Z are lower-cased. Returns a row for each row of
    `docs`: doc_id, n_features, weight, score, and rank, from 1 by score for drawn documents
    and null for others. A null text has no features and weight 0. Rows without a doc_id
    have no score and are never drawn; rows that repeat the last one drawn are drawn with it.
    """
    gain = gains(feature_counts(docs, buckets, longest), feature_counts(target, buckets, longest))
    scored = weights(docs, gain, longest).withColumn("score", F.col("weight") + noise(seed)).checkpoint()
    eligible = scored.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    last = lowest_drawn(eligible, percent)
    columns = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & ((F.col("score") > last[0]) | (F.col("score") == last[0]) & (F.col("doc_id") <= last[1]))
    rest = scored.where(~F.coalesce(drawn, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("rank"))
    return ranked(scored.where(drawn).select(columns), F.desc("score"), F.asc("doc_id")).unionByName(rest)


def documents_like_benchmark(spark, folder: str) -> DataFrame:
    """The tenth of all documents that is drawn towards the benchmark's vocabulary, with everyone's scores."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

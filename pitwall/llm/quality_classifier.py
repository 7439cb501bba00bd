"""Rejects toxic and low-quality documents with a scorer that weak labels train.

1. Labellers vote on each document: simple rules on its words, and people's labels where
   there are some. They overlap, err and abstain.
2. Expectation maximisation estimates from the counts of vote patterns how far each
   labeller can be trusted, and what share of documents is bad; this needs no truth.
3. The resulting probabilities train a sparse linear scorer on hashed features of words,
   which then judges every document, with or without votes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.columns import set_apart
from pitwall.llm.memory import tidy
from pitwall.llm.text import NOT_ALNUM, Texts, mix, slices

#: Plain insults; a document with two or more different ones is voted toxic.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: The rules' votes on quality and on toxicity, before people's labels: 1 bad, 0 good, -1 no vote.
RULES = {"quality": ("symbols", "capitals", "repeats", "plain"), "toxic": ("insults",)}
BITS = 18
#: The scorer is trained on the voted documents with the smallest hashes, at most this many.
TRAINING_DOCUMENTS = 8_000

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>!"))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LETTER = _UPPER | ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)


def _share(flags: np.ndarray, texts: Texts, of: np.ndarray) -> np.ndarray:
    """Per document, the share of bytes in `flags` among those in `of`."""
    count = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[texts.offsets])
    return count(flags) / np.maximum(1, count(of))


def votes(texts: Texts) -> np.ndarray:
    """One row per document, one column per rule of RULES in order."""
    data = texts.data[: texts.offsets[-1]]
    starts, ends, firsts = texts.words()
    n = np.diff(firsts)
    hashes = texts.hashes(starts, ends)
    document = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (document[1:] == document[:-1])
    repeats = np.bincount(document[again], minlength=len(n)) / np.maximum(1, n)
    symbols = _share(_SYMBOL[data], texts, np.ones(len(data), bool))
    capitals = _share(_UPPER[data], texts, _LETTER[data])
    lower = Texts(data, texts.offsets, lower=True)
    a, b, first = lower.words(NOT_ALNUM)
    insults = Texts(np.frombuffer("".join(INSULTS).encode(), np.uint8), np.cumsum([0, *map(len, INSULTS)]))
    own = lower.hashes(a, b)
    owner = np.repeat(np.arange(len(n)), np.diff(first))
    pairs = [np.unique(owner[own == one]) for one in insults.hashes(insults.offsets[:-1], insults.offsets[1:])]
    count = np.bincount(np.concatenate(pairs), minlength=len(n))
    bad = [symbols > 0.08, capitals > 0.5, repeats > 0.2]
    out = [np.where(x, 1, -1) for x in bad]
    out.append(np.where((symbols < 0.01) & (capitals < 0.2) & (repeats < 0.05) & (n > 0), 0, -1))
    out.append(np.where(count > 1, 1, np.where((count == 0) & (n > 0), 0, -1)))
    return np.stack(out, 1).astype(np.int8)


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each document, and where each one's begin.

    Of every word: the lower-cased word, its first four and five bytes, and its last two
    bytes as written; of neighbours: whether they are equal; of the document: the rules
    on quality that it fulfils.
    """
    data = texts.data[: texts.offsets[-1]]
    starts, ends, firsts = texts.words()
    document = np.repeat(np.arange(len(texts)), np.diff(firsts))
    lower = Texts(data, texts.offsets, lower=True)
    a, b, first = lower.words(NOT_ALNUM)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = lower.hashes(a, b)
    found = [(owner, whole), (document, texts.hashes(np.maximum(starts, ends - 2), ends) + np.uint64(3))]
    for size in (4, 5):
        long = b - a > size
        found.append((owner[long], lower.hashes(a[long], a[long] + size) + np.uint64(size)))
    equal = np.flatnonzero((whole[1:] == whole[:-1]) & (owner[1:] == owner[:-1]))
    found.append((owner[equal], np.zeros(len(equal), np.uint64)))
    document, rule = np.nonzero(votes(texts)[:, : len(RULES["quality"])] >= 0)
    found.append((document, mix(rule.astype(np.uint64) + np.uint64(11))))
    keys = np.unique(np.concatenate([(d.astype(np.int64) << BITS) | (h >> np.uint64(64 - BITS)).astype(np.int64) for d, h in found]))
    return (keys & ((1 << BITS) - 1)).astype(np.int32), np.searchsorted(keys >> BITS, np.arange(len(texts) + 1))


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a document with each vote pattern is bad.

    `patterns` has a row per pattern and a column per labeller (1 bad, 0 good, -1 no
    vote). Labellers are taken as independent given the truth, and as better than chance.
    """
    bad = np.clip(((patterns == 1).sum(1) + 0.5) / ((patterns >= 0).sum(1) + 1), 0.05, 0.95)
    for _ in range(rounds):
        log = np.zeros((2, len(patterns)))
        for truth, weight in enumerate((counts * (1 - bad), counts * bad)):
            log[truth] += np.log((weight.sum() + 1) / (counts.sum() + 2))
            for votes_ in patterns.T:
                share = np.array([weight[votes_ == v].sum() for v in (-1, 0, 1)]) + 0.1
                share /= share.sum()
                if share[2 - truth] > share[1 + truth]:  # a vote counts at worst as none
                    share[1:] = share[1:].mean()
                log[truth] += np.log(share[votes_ + 1])
        bad = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return bad


def fit_scorer(rows: list[np.ndarray], target: np.ndarray, sparsity: float = 6e-3, rounds: int = 100) -> np.ndarray:
    """Weights of a logistic scorer with an L1 penalty (accelerated proximal gradient); the last is the bias."""
    size = (1 << BITS) + 1
    if not rows:
        return np.zeros(size)
    row = np.repeat(np.arange(len(rows), dtype=np.int32), [len(x) for x in rows])
    column = np.concatenate(rows)
    support = np.bincount(column, minlength=size)
    scale = 1 / np.sqrt(support / len(rows) + 0.01)  # rare features count nearly as much as common ones
    balance = np.where(target > 0.5, 0.5 / max(1e-9, (target > 0.5).mean()), 0.5 / max(1e-9, (target <= 0.5).mean())) / len(rows)
    # Features that hardly tell the classes apart on their own would get no weight.
    telling = np.abs(np.bincount(column, ((0.5 - target) * balance)[row], size)) * scale > sparsity
    row, column = row[telling[column]], column[telling[column]]
    used, column = np.unique(column, return_inverse=True)
    scale = scale[used]
    value = scale[column]
    weights, bias, ahead, ahead_bias, t = np.zeros(len(used)), 0.0, np.zeros(len(used)), 0.0, 1.0
    probe = np.ones(len(used))
    norm = 0.0
    for _ in range(15 if len(used) else 0):  # the largest curvature sets the step
        probe = np.bincount(column, balance[row] * value * np.bincount(row, value * probe[column], len(rows))[row], len(used)).astype(float)
        norm = np.linalg.norm(probe)
        probe /= norm or 1
    step = 1 / (0.25 * norm * 1.1 + 1)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, value * ahead[column], len(rows)) + ahead_bias, -30, 30)))
        error = (p - target) * balance
        new = ahead - step * np.bincount(column, error[row] * value, len(used))
        new = np.sign(new) * np.maximum(0, np.abs(new) - step * sparsity)
        new_bias = ahead_bias - step * error.sum()
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, ahead_bias = new + (before - 1) / t * (new - weights), new_bias + (before - 1) / t * (new_bias - bias)
        weights, bias = new, new_bias
    out = np.zeros(size)
    out[used] = weights * scale
    out[-1] = bias
    return out


def _voted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id and votes of every document, people's labels last."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                found = pa.FixedSizeListArray.from_arrays(pa.array(votes(texts).reshape(-1)), sum(map(len, RULES.values())))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(texts.first, len(texts)), found.cast(pa.list_(pa.int8()))], ["doc_id", "votes"])

    people = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    none = F.lit(-1).cast("tinyint")
    return (docs.mapInArrow(tidy(vote), "doc_id long, votes array<tinyint>").join(people, "doc_id", "left")
            .select("doc_id", F.concat("votes", F.array(F.coalesce((1 - F.col("quality")).cast("tinyint"), none), F.coalesce(F.col("toxic").cast("tinyint"), none))).alias("votes")))


def train(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Scorers for low quality and toxicity, one after the other.

    `labels` (doc_id, quality 0/1, toxic 0/1) may cover any part of `docs`, or nothing.
    The label models see the vote patterns of all documents, the scorers at most
    TRAINING_DOCUMENTS documents.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    voted = _voted(docs, labels)
    patterns = voted.groupBy("votes").count().collect()  # 3 ** 7 rows at most
    table = np.array([x.votes for x in patterns], np.int64).reshape(-1, 7)
    counts = np.array([x["count"] for x in patterns], float)
    n = len(RULES["quality"])
    believed = [label_model(table[:, use], counts) for use in ([*range(n), 5], [n, 6])]
    belief = {tuple(votes_): (low, toxic) for votes_, low, toxic in zip(table.tolist(), *believed)}

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                found, begins = features(texts)
                yield pa.RecordBatch.from_arrays([batch.column("votes").slice(texts.first, len(texts)), pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(found))], ["votes", "features"])

    # People's labels tell most, so documents that have one come first.
    chosen = voted.orderBy(F.col("votes")[5] < 0, F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    sample = docs.join(chosen, "doc_id").select("text", "votes").mapInArrow(tidy(extract), "votes array<tinyint>, features array<int>").toArrow()
    rows = [x.values.to_numpy() for x in sample.column("features").combine_chunks()] if len(sample) else []
    belief = np.array([belief[tuple(x)] for x in sample.column("votes").to_pylist()]).reshape(-1, 2)
    return fit_scorer(rows, belief[:, 0]), fit_scorer(rows, belief[:, 1])


def judge(docs: DataFrame, scorers: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Adds `low_quality` and `toxic`, the probabilities by the scorers; all rows and columns stay.

    Input columns of these names become `input_low_quality` and `input_toxic`.
    """
    docs = set_apart(docs, "low_quality", "toxic")
    held = docs.sparkSession.sparkContext.broadcast(scorers)  # a quarter million weights each

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for texts in slices(batch.column("text")):
                found, begins = features(texts)
                sums = [np.concatenate([[0], np.cumsum(w[found])]) for w in held.value]
                out.append([1 / (1 + np.exp(-np.clip(np.diff(s[begins]) + w[-1], -30, 30))) for s, w in zip(sums, held.value)])
            low, toxic = (np.concatenate([x[i] for x in out]) if out else np.zeros(0) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low), pa.array(toxic)], ["row", "text", "low_quality", "toxic"])

    rest = F.struct(*[F.col(name) for name in docs.columns if name != "text"]).alias("row")
    out = docs.select(rest, "text")
    out = out.mapInArrow(tidy(score), f"row {out.schema['row'].dataType.simpleString()}, text string, low_quality double, toxic double")
    return out.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns], "low_quality", "toxic")


#: A document is kept if neither probability reaches a half.
KEPT = "low_quality < 0.5 and toxic < 0.5"


def quality_verdicts(spark, folder: str) -> DataFrame:
    """Both probabilities of every document, and whether it is kept."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scorers = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(docs, scorers).select("doc_id", "low_quality", "toxic", F.expr(KEPT).alias("kept"))

"""Importance resampling against a plain computation on small invented texts."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from pitwall.llm.target_resampling import lowest_drawn, ranked, resample


def plain(docs, target, percent, least_words, buckets, longest):
    """doc_id -> (n_features, weight, score, rank), document by document."""
    def found(text):
        text = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    source, aim = [0] * buckets, [0] * buckets
    for counts, texts in ((source, [x for _, x in docs]), (aim, target)):
        for text in texts:
            for bucket in found(text)[1]:
                counts[bucket] += 1
    gain = [math.floor(1000 * math.log((t + 1) * (sum(source) + buckets) / ((s + 1) * (sum(aim) + buckets)))) for s, t in zip(source, aim)]
    out, eligible = {}, []
    for doc, text in docs:
        n, own = found(text)
        weight = sum(gain[x] for x in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if n >= least_words:
            eligible.append((-out[doc][2], doc))
    for rank, (_, doc) in enumerate(sorted(eligible)[: percent * len(eligible) // 100], 1):
        out[doc][3] = rank
    return {doc: tuple(x) for doc, x in out.items()}


@pytest.mark.parametrize("percent,longest", [(10, 1), (37, 3), (100, 2), (0, 1)])
def test_equals_a_plain_computation(spark, percent, longest):
    pick = random.Random(percent)
    words = ["Race", "lap", "pit", "é", "ÉÀ", "x1", "tyre", "wing", "a-b", "under_score", "long" * 20]
    text = lambda most: " ".join(pick.choice(words[: pick.randint(2, 11)]) for _ in range(pick.randint(0, most)))
    docs = [(i * 3 - 99, text(60)) for i in range(300)] + [(5000, None), (5001, ""), (5002, ", ;")]
    target = [text(30), None, "lap LAP lap lap"]
    got = resample(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), spark.createDataFrame([(x,) for x in target], "text string"),
                   percent, buckets=97, longest=longest)
    assert {x.doc_id: tuple(x)[1:] for x in got.collect()} == plain(docs, target, percent, 20, 97, longest)


def test_the_last_one_drawn_is_exact_with_a_rough_sketch_and_ties(spark):
    rows = [(i, (i * 7919) % 50) for i in range(2000)]
    scores = spark.createDataFrame(rows, "doc_id long, score long")
    best = sorted((-score, doc) for doc, score in rows)
    for percent, accuracy in ((1, 2), (10, 5), (50, 1000), (99, 3), (100, 1000)):
        score, doc = best[2000 * percent // 100 - 1]
        assert lowest_drawn(scores, percent, accuracy) == (-score, doc)


def test_ranks_follow_the_order_over_all_tasks(spark):
    rows = spark.range(1000).select((F.col("id") * 7 % 1000).alias("x"))
    assert sorted((x.rank, x.x) for x in ranked(rows, F.desc("x")).collect()) == [(i + 1, 999 - i) for i in range(1000)]


def test_odd_rows_and_empty_tables(spark):
    text = "word " * 20
    docs = spark.createDataFrame([(1, text, 5), (1, text, 5), (None, text, 5), (2, None, None)], "doc_id long, text string, rank int")
    got = sorted(resample(docs, docs.limit(0), 50).collect(), key=lambda x: (x.doc_id or 0))
    assert [(x.doc_id, x.n_features, x.score is None, x.rank) for x in got] == [(None, 20, True, None), (1, 20, False, 1), (1, 20, False, 2), (2, 0, False, None)]
    assert resample(docs.limit(0), docs).count() == 0

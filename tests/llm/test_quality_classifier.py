"""The label model against known accuracies, and the classifier on invented documents."""

import random

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm.quality_classifier import KEPT, judge, label_model, train

WORDS = [a + b for a in ("tha", "ere", "on", "ing", "sto", "mel", "bra") for b in ("ne", "lo", "the", "ri", "sk", "um")]


def invented(seed, n):
    """Made-up clean, insulting and junk texts, with people's labels for every third one."""
    pick = random.Random(seed)
    docs, truth = [], {}
    for doc in range(n):
        words = [pick.choice(WORDS) for _ in range(pick.randint(30, 120))]
        kind = pick.choice(["clean", "clean", "clean", "toxic", "junk"])
        if kind == "toxic":
            words = [pick.choice(["idiot", "scum", "moron", "zorkface"]) if pick.random() < 0.15 else x for x in words]
        if kind == "junk":
            words = [x + "$$$" for x in words]
        docs.append((doc, " ".join(words)))
        truth[doc] = kind
    return docs, truth


def test_label_model_recovers_accuracies():
    """Three invented labellers of known accuracy; the weakest often errs, and is outvoted."""
    random_ = np.random.default_rng(1)
    truth = random_.random(40000) < 0.3
    votes = np.stack([np.where(random_.random(40000) < right, truth, ~truth) for right in (0.95, 0.9, 0.6)], 1).astype(int)
    votes[random_.random(votes.shape) < 0.3] = -1
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    believed = label_model(patterns, counts)[which.ravel()]
    sure = np.abs(believed - 0.5) > 0.4
    assert sure.mean() > 0.6 and ((believed > 0.5) == truth)[sure].mean() > 0.95


def test_held_out_documents(spark):
    docs, truth = invented(1, 900)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labels = [(i, int(k != "junk"), int(k == "toxic")) for i, k in truth.items() if i % 3 == 0]
    scorers = train(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    kept = {r.doc_id for r in judge(frame, scorers).where(KEPT).collect()}
    right = [(i in kept) == (k == "clean") for i, k in truth.items() if i % 3]
    assert np.mean(right) > 0.97


def test_odd_rows_and_no_labels(spark):
    """Null and empty texts, null ids, repeated rows and clashing column names pass; so does a table without rows."""
    docs = invented(2, 60)[0]
    rows = [(i, t, "x") for i, t in docs] + [(None, "a text", None), (90, None, "y"), (91, "", "y"), (92, "two", "z"), (92, "two", "z")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, row string")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    out = judge(frame, train(frame, none))
    assert out.columns == ["doc_id", "text", "row", "low_quality", "toxic"]
    assert out.count() == len(rows) and out.where("low_quality is null or toxic is null").count() == 0
    assert judge(frame.limit(0), train(frame.limit(0), none)).count() == 0
    named = judge(frame.withColumn("toxic", F.lit("mine")), train(frame, none))
    assert named.where("input_toxic = 'mine' and toxic is not null").count() == len(rows)

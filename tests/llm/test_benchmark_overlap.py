"""Benchmark passages against a search of every window in every document, on invented texts."""

import random
import re

import numpy as np
import pytest

from pitwall.llm import benchmark_overlap
from pitwall.llm.benchmark_overlap import WordIndex, find_benchmark_text

WORD = re.compile("[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=13):
    windows = {}
    for item, text in items:
        w = words(text)
        size = min(window, len(w))
        for i in range(len(w) - size + 1) if size else ():
            windows.setdefault(tuple(w[i : i + size]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i : i + size])]
        out[doc] = len(w), len(hit), sorted(x for x in found if x is not None)
    return out


def invented(seed):
    """Made-up benchmark items and documents that quote them, in part, twice or one right after another."""
    pick = random.Random(seed)
    word = lambda: pick.choice(["the", "of", "Été", "naïve", "a1", "B", "cat", "dog", "runs", "über", "x"])
    text = lambda n: pick.choice([" ", ", ", "-"]).join(word() for _ in range(n))
    items = [(i, text(pick.choice([3, 12, 13, 14, 40]))) for i in range(25)] + [(90, None), (91, "..."), (92, ""), (None, text(20))]
    items.append((93, items[4][1]))
    docs = []
    for doc in range(120):
        parts = [text(pick.randint(0, 60))]
        for _ in range(pick.randint(0, 3)):
            quoted = (pick.choice(items)[1] or "").split(" ")
            parts.append(" ".join(quoted[pick.randint(0, 3):]).upper() if pick.random() < 0.3 else " ".join(quoted))
        pick.shuffle(parts)
        docs.append((doc, " ".join(parts)))
    return docs + [(500, None), (501, ""), (502, "?!")], items


@pytest.mark.parametrize("seed,block", [(1, 1 << 25), (2, 1 << 25), (3, 600)])
def test_equals_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(benchmark_overlap, "_BLOCK_BYTES", block)
    docs, items = invented(seed)
    found = find_benchmark_text(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    want = brute_force(docs, items)
    rows = found.collect()
    assert len(rows) == len(docs)
    for row in rows:
        x = row.overlap
        assert (x.n_words, x.n_hit, x["items"]) == want[row.doc_id], row.doc_id
        data = (row.text or "").encode()
        assert sum(len(words(data[s.start : s.end].decode())) for s in x.spans) == x.n_hit


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(5)
    text = pick.integers(0, 4, 400)
    text[0] = 0
    index = WordIndex(text)
    for size in (1, 2, 5):
        phrases = np.array([text[i : i + size] for i in range(300) if (text[i : i + size] > 0).all()])
        low, high = index.search(phrases, np.full(len(phrases), size))
        for phrase, a, b in zip(phrases, low, high):
            want = [i for i in range(401 - size) if (text[i : i + size] == phrase).all()]
            assert sorted(index.locate(np.arange(a, b))) == want


def test_empty_tables_and_extra_columns(spark):
    docs = spark.createDataFrame([(None, "some words", 7)], "doc_id long, text string, row long")
    none = spark.createDataFrame([], "item_id long, text string")
    row = find_benchmark_text(docs, none).first()
    assert (row.row, row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (7, 2, 0, [])
    assert find_benchmark_text(docs.limit(0), none).count() == 0

"""Runs of periodic text against a brute-force search on small invented texts."""

import hashlib
import random
import re

import numpy as np
import pytest

from pitwall.llm.periodic_runs import collapse_runs, find_runs, run_report


def brute_force(words, least):
    """Every (start, length, period), by trying all periods at all places."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def invented(pick):
    """Made-up words from a small or large alphabet, with planted periods, some of them broken."""
    letters = pick.choice(["a", "ab", "abc", "abcdefghijklmnopqrstuvwxyz"])
    words = [pick.choice(letters) for _ in range(pick.randint(0, 60))]
    for _ in range(pick.randint(0, 3)):
        period = [pick.choice(letters) for _ in range(pick.randint(1, 25))]
        words += (period * 9)[: pick.randint(0, 5 * len(period))] + [pick.choice(letters) for _ in range(pick.randint(0, 9))]
    return words


@pytest.mark.parametrize("least", [2, 5, 12, 40])
def test_equals_brute_force(least):
    pick = random.Random(least)
    for _ in range(150):
        texts = [invented(pick) for _ in range(pick.randint(1, 6))]
        firsts = np.cumsum([0, *map(len, texts)])
        got = find_runs(np.array([ord(x) * 7919 for text in texts for x in text], np.uint64), firsts, least)
        assert [tuple(x) for x in got.tolist()] == [(i, *run) for i, text in enumerate(texts) for run in brute_force(text, least)]


def test_a_long_text_of_one_word_and_one_with_a_long_period():
    one = np.ones(300_000, np.uint64)
    assert find_runs(one, np.array([0, len(one)])).tolist() == [[0, 0, 300_000, 1]]
    long = np.tile(np.random.default_rng(1).integers(0, 1 << 60, 70_001).astype(np.uint64), 3)[:200_000]
    assert find_runs(long, np.array([0, len(long)])).tolist() == [[0, 0, 200_000, 70_001]]


def test_report_and_collapsed_text(spark):
    rows = [(1, "x " + "ha  ho\n" * 7 + "end"), (2, None), (3, ""), (4, "no run in here"), (1, "x " + "ha  ho\n" * 7 + "end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    nothing = (0, None, None, None, None, digest(""))
    assert sorted(tuple(x) for x in run_report(docs).collect()) == [
        (1, 1, 1, 14, 2, 7000, digest("1,14,2\n"), digest("x ha ho end"))] * 2 + [
        (2, *nothing, digest("")), (3, *nothing, digest("")), (4, *nothing, digest("no run in here"))]


def test_taken_column_names_and_an_empty_table(spark):
    docs = spark.createDataFrame([("a " * 20, 7)], "text string, RUNS int")
    got = collapse_runs(docs)
    assert got.columns == ["text", "RUNS", "runs_", "collapsed"]
    assert [(x.RUNS, tuple(x.runs_[0]), x.collapsed) for x in got.collect()] == [(7, (0, 20, 1), b"a")]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_overlapping_runs_collapse_once(spark):
    """Words that two runs share go if either has them after its first period."""
    words = "a b a b a b a b a b a b a a a a a a a a a a a a".split()
    [row] = collapse_runs(spark.createDataFrame([(" ".join(words),)], "text string")).collect()
    gone = {i for x in row.runs for i in range(x.start + x.period, x.start + x.length)}
    assert len(row.runs) == 2 and row.collapsed.decode().split() == [x for i, x in enumerate(words) if i not in gone]
    assert re.fullmatch(r"[ab ]+", row.collapsed.decode())

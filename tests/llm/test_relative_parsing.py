"""Removal of repeated word sequences against a brute-force search on small invented texts."""

import random
import re

import numpy as np
import pytest

from pitwall.llm.relative_parsing import covered, factors, remove_repeats

BLANKS = re.compile("[\x20\x09-\x0d]+")


def brute_force(rows, length):
    """doc_id -> kept words and whether each word goes, by a table of all windows."""
    words = [(doc, [x for x in BLANKS.split(text or "") if x]) for doc, text in rows]
    first = {}
    for doc, own in words:
        for i in range(len(own) - length + 1):
            window = tuple(own[i : i + length])
            first[window] = min(doc, first.get(window, doc))
    out = {}
    for doc, own in words:
        gone = [False] * len(own)
        for i in range(len(own) - length + 1):
            if first[tuple(own[i : i + length])] < doc:
                gone[i : i + length] = [True] * length
        out[doc] = " ".join(x for x, y in zip(own, gone) if not y), sum(gone), len(own)
    return out


def invented(seed, size=80):
    """Made-up texts with copies, one passage in most of them, periodic stretches and odd blanks."""
    pick = random.Random(seed)
    word = lambda: pick.choice(["a", "b", "cc", "dé", "E", "e", " x", "long" * 9])
    passages = [" ".join(word() for _ in range(pick.randint(8, 60))) for _ in range(5)]
    rows = []
    for doc in range(size):
        parts = [" ".join(word() for _ in range(pick.randint(0, 40)))]
        parts += [passages[0]] * (pick.random() < 0.7) + [pick.choice(passages) for _ in range(pick.randint(0, 2))]
        parts += ["na \t\n" * pick.randint(5, 200)] * (pick.random() < 0.2)
        pick.shuffle(parts)
        rows.append((doc * 3 - 40, pick.choice([" ", "\n", "\x0b "]).join(parts)))
    rows += [(1000, rows[5][1]), (1001, rows[5][1]), (1002, None), (1003, ""), (1004, " \n "), (-99, rows[6][1])]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("length,seed", [(13, 1), (13, 2), (2, 3), (5, 4), (30, 5)])
def test_equals_brute_force(spark, length, seed):
    rows = invented(seed)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length).collect()
    want = brute_force(rows, length)
    assert len(got) == len(rows)
    for row in got:
        assert (row.kept.decode(), sum(x.end - x.start for x in row.removed), row.n_words) == want[row.doc_id], row.doc_id


def test_a_text_longer_than_a_slice(spark):
    pick = random.Random(7)
    long = " ".join(str(pick.randrange(10**6)) for _ in range(400_000))
    middle = " ".join(long.split()[200_000:200_040])
    rows = [(1, middle), (2, long), (3, long + " end")]
    got = {x.doc_id: x for x in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(x) for x in got[2].removed] == [(200_000, 200_040)]
    assert got[3].kept == b"end" and got[3].n_words == 400_001


def test_a_window_over_the_edge_of_two_factors_is_found():
    """The third stretch repeats windows 1 2 3 of one source and 4 5 of another."""
    window = np.array([1, 2, 3, 9, 4, 5, 1, 2, 3, 4, 5], np.uint64)
    stretch, first, many = factors(window, np.array([1, 2, 3]), np.array([4, 2, 5]))
    assert sorted(zip(stretch.tolist(), first.tolist(), many.tolist())) == [(2, 0, 3), (2, 3, 2)]
    assert covered(np.array([10, 0, 11]), np.array([1, 2, 3]), 4) == [(0, 5), (10, 17)]


def test_repeated_and_nameless_rows_and_taken_column_names(spark):
    text = " ".join("abcdefghijklmnop")
    rows = [(1, text, "k", 5), (1, text, "k", 5), (1, "x " + text, "l", 5), (None, text, "n", 5), (2, text, "m", 5), (3, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, n_words int")
    got = remove_repeats(docs)
    assert got.columns == ["doc_id", "text", "kept", "n_words", "kept_", "removed", "n_words_"]
    assert sorted((x.doc_id or 0, x.kept or "", x.n_words or 0, len(x.kept_)) for x in got.collect()) == [
        (0, "n", 5, 31), (1, "k", 5, 31), (1, "k", 5, 31), (1, "l", 5, 33), (2, "m", 5, 0), (3, "", 0, 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

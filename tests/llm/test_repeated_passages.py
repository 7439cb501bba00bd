"""Repeated passages against a brute-force search on small invented texts."""

import hashlib
import random

import pytest

from pitwall.llm.repeated_passages import find_repeats


def brute_force(rows, length):
    """doc_id -> the kept bytes and removed ranges, by comparing every string with every other."""
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i : i + length]] = min(doc, first.get(data[i : i + length], doc))
    out = {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        edges = [i for i in range(len(data) + 1) if (i < len(data) and gone[i]) != (i > 0 and gone[i - 1])]
        out[doc] = bytes(b for b, x in zip(data, gone) if not x), list(zip(edges[::2], edges[1::2]))
    return out


def invented(seed):
    """Made-up texts with copies, shared passages, runs of one character and empty rows."""
    pick = random.Random(seed)
    word = lambda: "".join(pick.choice("abcdeéü") for _ in range(pick.randint(1, 7)))
    passage = [" ".join(word() for _ in range(pick.randint(5, 40))) for _ in range(6)]
    rows = []
    for doc in range(60):
        parts = [" ".join(word() for _ in range(pick.randint(0, 30)))]
        parts += [pick.choice(passage) for _ in range(pick.randint(0, 2))]
        parts += ["x" * pick.randint(20, 90)] * (pick.random() < 0.2) + ["na " * pick.randint(10, 40)] * (pick.random() < 0.2)
        pick.shuffle(parts)
        rows.append((doc * 7 - 50, " ".join(parts)))
    rows += [(1000, rows[3][1]), (1001, rows[3][1]), (1002, None), (1003, ""), (1004, "é" * 40), (1005, "é" * 60), (1006, "\0" * 80), (1007, "a" + "\0" * 60)]
    pick.shuffle(rows)
    return rows


@pytest.mark.parametrize("length,seed", [(50, 1), (50, 2), (24, 3), (100, 4)])
def test_equals_brute_force(spark, length, seed):
    rows = invented(seed)
    got = find_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), length).collect()
    want = brute_force(rows, length)
    assert len(got) == len(rows)
    for row in got:
        kept, removed = want[row.doc_id]
        assert bytes(row.kept) == kept, row.doc_id
        assert [(x.start, x.end) for x in row.removed] == removed
        assert row.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_odd_rows(spark):
    """Extra columns keep their values; repeated ids and null ids remove nothing from each other."""
    text = "a passage that is long enough to be found when it is repeated somewhere else"
    rows = [(1, text, "k"), (1, text, "k"), (None, text, "n"), (2, text, "m"), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = sorted((r.doc_id or 0, r.key or "", len(r.kept)) for r in find_repeats(docs).collect())
    assert got == [(0, "n", len(text)), (1, "k", len(text)), (1, "k", len(text)), (2, "m", 0), (3, "", 0)]


def test_empty_table_and_whole_characters(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert find_repeats(empty).count() == 0
    rows = [(1, "ä" * 40), (2, "x" + "ä" * 25 + "ö")]
    got = {r.doc_id: bytes(r.kept) for r in find_repeats(spark.createDataFrame(rows, "doc_id long, text string"), whole_characters=True).collect()}
    assert got[2].decode() == "xö"

"""Groups of similar documents against a comparison of all pairs, on invented texts."""

import random
import re

import numpy as np
import pytest

from pitwall.llm import near_duplicates
from pitwall.llm.near_duplicates import similar_groups


def brute_force(rows, n, num, den):
    sets = {}
    for doc, text in rows:
        w = re.findall("[^\\x20\\x09-\\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {doc: (len(sets[doc]), root(doc)) for doc in ids}


def invented(seed):
    """Made-up texts: chains and stars of edited copies of very different sizes, and short or empty rows."""
    pick = random.Random(seed)
    word = lambda: pick.choice("ab") + str(pick.randint(0, 300))
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one  TWO"), (5, "one"), (6, "two one")]
    for size in (10, 11, 12, 20, 33, 60, 64, 70, 128, 400):
        base = [word() for _ in range(size)]
        for _ in range(25):
            copy = list(pick.choice([base, base, copy if _ else base]))
            for _ in range(pick.randint(0, max(1, size // 30))):
                at = pick.randrange(len(copy))
                copy[at : at + pick.randint(0, 1)] = [word()] * pick.randint(0, 2)
            rows.append((len(rows) * 3, " ".join(copy)))
    return rows


@pytest.mark.parametrize("seed,n,similar,frequent", [(1, 3, (9, 10), 4), (2, 5, (4, 5), 4), (3, 1, (4, 5), 2), (4, 2, (7, 10), 1)])
def test_equals_brute_force(spark, monkeypatch, seed, n, similar, frequent):
    monkeypatch.setattr(near_duplicates, "_FREQUENT", frequent)
    rows = invented(seed)
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), n, similar).collect()
    want = brute_force(rows, n, *similar)
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want


@pytest.mark.parametrize("tasks", [1, 5])
def test_repeated_rows_count_once(spark, tasks):
    """Made-up texts, each of whose rows stands there up to four times, in one task or in several."""
    rows = invented(5)
    repeated = [row for i in range(4) for row in rows if row[0] % 4 >= i]
    got = similar_groups(spark.createDataFrame(repeated, "doc_id long, text string").coalesce(1).repartition(tasks), 3, (9, 10)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, 3, 9, 10)


def test_similar_sets_share_an_entry(monkeypatch):
    """The index alone must bring every similar pair together, whatever is frequent."""
    pick = np.random.default_rng(7)
    for _ in range(3000):
        size = int(pick.integers(2, 80))
        similar = [(9, 10), (4, 5), (2, 3)][pick.integers(3)]
        power = pick.integers(1, 8, 400).astype(np.uint8)
        everything = pick.permutation(400)
        a = everything[:size]
        b = np.concatenate([a[pick.integers(0, max(1, size // 8)):], everything[size : size + pick.integers(0, size // 8 + 1)]])
        common = len(np.intersect1d(a, b))
        if similar[1] * common < similar[0] * (len(a) + len(b) - common):
            continue
        entries = [near_duplicates._prefix_entries(x.astype(np.uint64), power[x], len(x), similar) for x in (a, b)]
        assert len(np.intersect1d(*entries)), (size, similar)


def test_sketches_tell_long_sets_apart(spark):
    """Sets that share half of their shingles differ in more bits than similar ones may, and never in more than they differ."""
    pick = np.random.default_rng(3)
    rows, want = [], []
    for size in (30, 63, 64, 400, 511, 1200, 4000):
        for other in (size, size + size // 5):
            everything = pick.integers(0, 1 << 62, size + other).astype(np.uint64)
            a, b = everything[:size], everything[size - size // 2 : size - size // 2 + other]
            rows.append((len(rows), near_duplicates._parity(a, size).tolist(), near_duplicates._parity(b, other).tolist()))
            want.append((size + other, size + other - 2 * (size // 2)))
    table = spark.createDataFrame(rows, "i int, a array<bigint>, b array<bigint>")
    for i, bits in table.select("i", near_duplicates._differing_bits(table.a, table.b)).collect():
        both, differ = want[i]
        assert both / 9 < bits <= differ, want[i]


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0

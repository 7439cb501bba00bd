"""Packed sequences against the tokenizer's own ids, and their capacities, on invented texts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm.packing import best_fit, pack, token_pieces
from pitwall.llm.tokens import default_tokenizer


def invented():
    """Made-up texts with control strings, combining marks, odd white space and very long words."""
    pick = random.Random(3)
    word = lambda: pick.choice(["The", "naïve", "été", "don't", "a<|endoftext|>b", "x y", "　", "1234", "ΣΑΣ", "!!??", "İ", "́", "supercalifragilistic", "漢字"])
    rows = [(i, pick.choice([" ", "\n", "\t "]).join(word() for _ in range(pick.randint(0, 60)))) for i in range(150)]
    return rows + [(200, None), (201, ""), (202, " "), (203, "ab" * 3000), (204, "word " * 1200), (None, "no id"), (205, "twice"), (205, "twice"),
                   (206, "<|EndOfText|> A<|ENDOFTEXT|>B. <|endoftext|> <|StartOfText|>, <|endoftext|>")]


def test_pieces_hold_the_tokenizers_ids(spark):
    docs = invented()
    rows = pack(token_pieces(spark.createDataFrame(docs, "doc_id long, text string").repartition(3), length=500), 2, 500).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    found, used = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.length == len(r.ids) // 4 and r.start == r.piece * 500
        found[r.doc_id].append((r.piece, bytes(r.ids)))
        used[r.sequence_id].append((r.offset, r.length))
    for doc, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        want = np.array(ids, "<u4").tobytes() * (2 if doc == 205 else 1)
        assert b"".join(x for _, x in sorted(found[doc])) == want, doc
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 500
    assert len(used) <= sum(r.length for r in rows) / 500 + 3


@pytest.mark.parametrize("documents,attention,weights", [(3, 10**6, (1, 0, 0)), (50, 4000, (1, 1, 1)), (4, 6000, (0.5, 2, 1))])
def test_every_capacity_holds(documents, attention, weights):
    lengths = np.random.default_rng(1).integers(1, 60, 3000)
    sequence, offset = best_fit(lengths, 100, documents, attention, weights)
    for one in np.unique(sequence):
        own = lengths[sequence == one]
        assert own.sum() <= 100 and len(own) <= documents and (own**2).sum() <= attention
        order = np.argsort(offset[sequence == one])
        assert (np.cumsum(own[order]) - own[order] == np.sort(offset[sequence == one])).all()


@pytest.mark.parametrize("documents,attention,weights", [(100, 10**4, (1, 0, 0)), (3, 10**4, (1, 0, 0)), (50, 4000, (1, 1, 1)), (4, 6000, (0.5, 2, 1))])
def test_every_piece_goes_where_it_fits_best(documents, attention, weights):
    """Each choice against all open sequences, one by one."""
    lengths = np.random.default_rng(2).integers(1, 60, 1500)
    sequence, _ = best_fit(lengths, 100, documents, attention, weights)
    full = np.array([100, documents, attention])
    left = np.zeros((0, 3))
    for i in np.argsort(-lengths, kind="stable"):
        after = left - [1.0 * lengths[i], 1, lengths[i] ** 2]
        norms = np.where((after >= 0).all(1), ((after / full) ** 2) @ weights, np.inf)
        if np.isfinite(norms).any():
            assert np.isclose(norms[sequence[i]], norms.min(), atol=1e-12)
        else:
            assert sequence[i] == len(left)
            left = np.vstack([left, full])
        left[sequence[i]] -= [lengths[i], 1, lengths[i] ** 2]


def test_empty_table(spark):
    assert pack(token_pieces(spark.createDataFrame([], "doc_id long, text string")), 1).count() == 0

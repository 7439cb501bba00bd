"""Counts after random edits against encoding the whole text again, on invented texts."""

import random

from tokenizers import Tokenizer

from pitwall.llm.edited_counts import apply_edits, token_trees
from pitwall.llm.tokens import default_tokenizer


def test_equals_a_full_count(spark):
    """Made-up documents and edits: inside words, at segment edges, over many segments, and at both ends."""
    pick = random.Random(6)
    word = lambda: pick.choice(["été", "don't", "supercalifragilistic", "a", "12", "!!", "漢字", " ", "\n"])
    docs, edits, want = [(0, None), (1, ""), (2, "  "), (3, "x" * 3000)], [], {}
    docs += [(i, " ".join(word() for _ in range(pick.randint(0, 900)))) for i in range(4, 80)]
    for doc, text in docs:
        text = text or ""
        places = sorted(pick.randint(0, len(text)) for _ in range(2 * pick.randint(0, 4)))
        out, done, last = "", 0, -1
        for a, b in zip(places[::2], places[1::2]):
            if a <= last:
                continue
            last = b
            new = pick.choice(["", " ", "new words", word() * 5, " " + "long " * 300])
            edits.append((doc, len(text[:a].encode()), len(text[:b].encode()), new))
            out, done = out + text[done:a] + new, b
        want[doc] = out + text[done:]
    trees = token_trees(spark.createDataFrame(docs, "doc_id long, text string"))
    tokenizer = Tokenizer.from_file(default_tokenizer())
    rows = apply_edits(trees, spark.createDataFrame(edits, "doc_id long, start long, end long, text string")).collect()
    assert len(rows) == len(docs)
    for r in rows:
        assert (r.text or "") == want[r.doc_id]
        assert r.n_tokens == len(tokenizer.encode(want[r.doc_id], add_special_tokens=False).ids), r.doc_id
        assert r.tree.bytes[1] == len(want[r.doc_id].encode())


def test_small_edit_encodes_little(spark):
    docs = spark.createDataFrame([(1, "word " * 20000), (None, "no id")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 50000, 50004, "other")], "doc_id long, start long, end long, text string")
    rows = {r.doc_id: r for r in apply_edits(token_trees(docs), edits).collect()}
    assert rows[1].n_tokens == 20000 and 0 < rows[1].n_encoded < 1100 and rows[None].n_tokens == 2
    assert apply_edits(token_trees(docs.limit(0)), edits).count() == 0

"""Measurements against a plain count over invented texts; policies against single documents."""

import random
import re

from pitwall.llm.quality_rules import POLICIES, RULES, ablation, mask, rule_ledger

WORD = re.compile("[^\\x20\\x09-\\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = text.split("\n")
    again = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), again, len(covered)


def invented():
    """Made-up texts with repeated lines and passages, symbols and empty rows."""
    pick = random.Random(4)
    word = lambda: pick.choice(["été", "The", "a#", "of", "<x>", "漢字", "run", "WE"])
    line = lambda: " ".join(word() for _ in range(pick.randint(0, 12)))
    rows = []
    for doc in range(200):
        lines = [line() for _ in range(pick.randint(0, 6))]
        lines += [pick.choice(lines) for _ in range(pick.randint(0, 3)) if lines]
        rows.append((doc, pick.choice(["\n", "\n\n", " "]).join(lines)))
    return rows + [(500, None), (501, ""), (502, "\n"), (503, "x\nx"), (503, "x\nx\n"), (None, "no id")]


def test_measures_equal_plain_counts(spark):
    docs = invented()
    rows = rule_ledger(spark.createDataFrame([(*x, 1) for x in docs], "doc_id long, text string, failed int")).collect()
    got = sorted((r.doc_id or -1, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted((doc or -1, *counted(text)) for doc, text in docs)


def test_policies_and_ablation(spark):
    good = " ".join(f"word{i}" for i in range(30))
    docs = [(1, good), (2, good.upper()), (3, "SHORT TEXT"), (4, "short text"), (5, good + " $ % & * # | < >")]
    ledger = rule_ledger(spark.createDataFrame(docs, "doc_id long, text string")).cache()
    names = {r.doc_id: {n for i, n in enumerate(RULES) if r.failed >> i & 1} for r in ledger.collect()}
    assert names == {1: set(), 2: {"capitals"}, 3: {"few_words", "capitals"}, 4: {"few_words"}, 5: {"symbols"}}
    found = {r.rule: (r.n_failed, r.n_only) for r in ablation(ledger, "web-1").collect()}
    assert set(found) == set(POLICIES["web-1"]) and found["few_words"] == (2, 1) and found["capitals"] == (2, 1)
    assert mask("base") == 3
    assert rule_ledger(ledger.selectExpr("doc_id", "string(failed) as text").limit(0)).count() == 0

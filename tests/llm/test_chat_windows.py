"""Chat windows read back against the turns they were made from, on invented conversations."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.llm.chat_windows import chat_windows, read_windows

SCHEMA = "conv_id long, turn long, role string, text string, window string"


def invented():
    """Made-up conversations with control strings, escapes, empty, repeated and very long turns."""
    pick = random.Random(2)
    text = lambda: " ".join(pick.choice(["hi", "</s>", "[INST]", "\\s\\\\l", "<s>[user]", "été", "]", "\n"]) for _ in range(pick.randint(0, 60)))
    rows = []
    for conv in range(60):
        for turn in range(pick.randint(1, 12)):
            role = "system" if turn == 0 and conv % 3 == 0 else pick.choice(["user", "assistant", "to]ol<"])
            rows.append((conv, turn, role, text() * pick.choice([1, 1, 1, 9]), "x"))
    return rows + [(90, 0, None, None, None), (91, 1, "assistant", "", None), (92, 5, "assistant", "twice", "x"), (92, 5, "assistant", "twice", "x"), (93, None, "user", "no turn", "x")]


@pytest.mark.parametrize("budget,history", [(2048, 2), (60, 3), (40, 0), (1, 1)])
def test_round_trip(spark, budget, history):
    rows, turns, loss = invented(), defaultdict(str), defaultdict(str)
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] or 0)):
        turns[conv] += f"{role or ''}\n{text or ''}\n"
        loss[conv] += text if role == "assistant" else ""
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    got = read_windows(chat_windows(spark.createDataFrame(rows, SCHEMA), budget, history, 100)).collect()
    assert len(got) == len(turns)
    for r in got:
        assert (r.turns_sha256, r.loss_sha256, r.loss_chars) == (digest(turns[r.conv_id]), digest(loss[r.conv_id]), len(loss[r.conv_id]))
        assert r.n_turns == sum(x[0] == r.conv_id for x in rows)


def test_windows_by_hand(spark):
    """An invented talk of 20-byte turns (9 tokens each): a budget of 60 leaves 51 beside the system turn, four turns end in its first 39."""
    rows = [(1, i, role, c * 20, "") for i, (role, c) in enumerate([("system", "a"), ("user", "b"), ("assistant", "c"), ("user", "d"), ("assistant", "e")])]
    got = sorted((r.window, r.n_repeated, "".join(x[-1] for x in r.text.split("</s>")[:-1]), [r.text[x.start - 1 : x.start - 1 + x.length] for x in r.loss])
                 for r in chat_windows(spark.createDataFrame(rows, SCHEMA), 60, 1, 100).collect())
    assert got == [(1, 0, "abcd", ["c" * 20]), (2, 2, "ade", ["e" * 20])]


@pytest.mark.parametrize("budget,history_tokens", [(300, 100), (60, 60), (20, 5)])
def test_whole_windows_fit_the_budget(spark, budget, history_tokens):
    """Repeats included; only a turn that is larger on its own may exceed it. Tokens are characters here."""
    frame = spark.createDataFrame(invented(), SCHEMA)
    got = chat_windows(frame, budget, 3, history_tokens, tokens=F.length).collect()
    plain = lambda x: x.replace("\\e", "]").replace("\\b", "[").replace("\\l", "<").replace("\\s", "\\")
    repeats = 0
    for r in got:
        sizes = [len(plain(x.split("]", 1)[1])) for x in r.text.split("</s>")[:-1]]
        assert sum(sizes) <= budget or len([x for x in sizes if x]) == 1
        repeats += r.n_repeated
    assert repeats > 0 or budget == 20


def test_empty_table(spark):
    assert read_windows(chat_windows(spark.createDataFrame([], SCHEMA))).count() == 0

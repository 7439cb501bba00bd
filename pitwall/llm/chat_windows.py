"""Formats conversations as training windows of bounded length, with a loss mask.

A running sum of turn tokens places every turn in a window, so turns are never cut.
Each window starts with the conversation's system turn and a few turns that the last
window has already shown; only what assistants say for the first time counts for the
loss. Everything is DataFrame expressions; a task holds one window's text at a time.

A turn is written as ``<s>[role]text</s>``. These marks cannot occur inside a role or a
text: there, ``\\``, ``<``, ``[`` and ``]`` stand as ``\\s``, ``\\l``, ``\\b`` and ``\\e``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ESCAPES = (("\\", "\\s"), ("<", "\\l"), ("[", "\\b"), ("]", "\\e"))


def escaped(text: Column) -> Column:
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def turn_tokens(text: Column) -> Column:
    """An estimate that needs no tokenizer: a token for every four bytes, and four for the marks."""
    return F.ceil(F.octet_length(text) / 4) + 4


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 2, history_tokens: int = 512, tokens=turn_tokens) -> DataFrame:
    """One row per window: conv_id, window (ascending), text, n_repeated and loss.

    `turns` has conv_id, turn, role and text; nulls in the last two count as empty, other
    columns are ignored, equal turn numbers are ordered by role and text. A window has at
    most `budget` tokens, repeats included, unless it is a single turn that has more; a
    turn of over a quarter of what the system turn leaves of it is the only new one in its
    window. A window repeats the conversation's first turn if that is a system turn, and
    then up to `history` turns before it that have at most `history_tokens` tokens in all,
    as far as they fit. `n_repeated` turns at the start of the text are such repeats. `loss` is an array
    of struct(start, length), the characters of the text (from 1) that are new assistant
    text.
    """
    turns = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("size", tokens(F.col("text")).cast("long"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = turns.select(
        "*", F.row_number().over(by_turn).alias("place"), F.sum("size").over(by_turn.rowsBetween(Window.unboundedPreceding, 0)).alias("end"),
        F.first(F.struct("role", "text", "size")).over(by_turn).alias("opening"))
    # Turns whose running sums end in one stretch fit the room beside the system turn, for only the first can begin before it, by a quarter at most.
    system = F.when(F.col("opening.role") == "system", F.col("opening.size")).otherwise(0)
    room = F.greatest(F.lit(budget) - system, F.lit(1))
    quarter = F.floor(room / 4)
    alone = F.col("size") > quarter
    cell = F.struct(F.floor(F.col("end") / (room - quarter)).alias("cell"), F.when(alone, F.col("place")).otherwise(0).alias("own"))
    placed = placed.withColumn("cell", cell)
    starts = (F.lag("cell").over(by_turn).isNull()) | (F.lag("cell").over(by_turn) != F.col("cell"))
    placed = placed.withColumn("starts", starts.cast("int"))
    placed = placed.withColumn("window", F.sum("starts").over(by_turn.rowsBetween(Window.unboundedPreceding, 0)))
    # What the next turns' windows repeat of this turn: windows that start soon enough after it.
    ahead = [F.struct(F.lead("window", k).over(by_turn).alias("window"), F.lead("starts", k).over(by_turn).alias("starts"),
                      (F.lead("end", k).over(by_turn) - F.lead("size", k).over(by_turn) - F.col("end") + F.col("size")).alias("back")) for k in range(1, history + 1)]
    placed = placed.withColumn("ahead", F.array(*ahead) if ahead else F.array().cast("array<struct<window:bigint,starts:int,back:bigint>>"))
    shown = F.transform(F.filter("ahead", lambda x: (x.starts == 1) & (x.back <= history_tokens)), lambda x: F.struct(x.window.alias("window"), F.lit(False).alias("new"), x.back.alias("tokens")))
    everywhere = (placed.select("conv_id", "place", "role", "text", "opening", F.explode(F.concat(F.array(F.struct("window", F.lit(True).alias("new"), F.col("size").alias("tokens"))), shown)).alias("w"))
                  .select("conv_id", "place", "role", "text", "opening", "w.*"))
    rows = everywhere.groupBy("conv_id", "window").agg(
        F.array_sort(F.collect_list(F.struct("place", "new", "role", "text", "tokens"))).alias("turns"), F.first("opening").alias("opening"))
    # The system turn is repeated first, then history as far as it fits; a repeated turn's tokens count all turns from it to the new ones.
    spare = F.lit(budget) - F.aggregate(F.filter("turns", lambda x: x.new), F.lit(0).cast("long"), lambda n, x: n + x.tokens)
    opened = (F.col("opening.role") == "system") & (F.filter("turns", lambda x: x.new)[0]["place"] > 1) & (F.col("opening.size") <= F.col("spare"))
    rows = rows.withColumn("spare", spare).withColumn("opened", opened)
    left = F.col("spare") - F.when(F.col("opened"), F.col("opening.size")).otherwise(0)
    rows = rows.withColumn("left", left).withColumn("turns", F.filter("turns", lambda x: x.new | ((x.tokens <= F.col("left")) & ~(F.col("opened") & (x.place == 1)))))
    first = F.struct(F.lit(1).alias("place"), F.lit(False).alias("new"), F.col("opening.role").alias("role"), F.col("opening.text").alias("text"), F.col("opening.size").alias("tokens"))
    rows = rows.withColumn("turns", F.when(F.col("opened"), F.concat(F.array(first), F.col("turns"))).otherwise(F.col("turns")))
    written = F.transform("turns", lambda x: F.struct(
        x.new.alias("new"), (x.new & (x.role == "assistant")).alias("target"),
        F.concat(F.lit("<s>["), escaped(x.role), F.lit("]")).alias("head"), escaped(x.text).alias("body")))
    rows = rows.select("conv_id", "window", written.alias("turns"))
    nothing = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    loss = F.aggregate("turns", nothing, lambda state, x: F.struct(
        (state.end + F.length(x["head"]) + F.length(x["body"]) + 4).alias("end"),
        F.when(x["target"], F.concat(state.spans, F.array(F.struct((state.end + F.length(x["head"]) + 1).alias("start"), F.length(x["body"]).alias("length")))))
        .otherwise(state.spans).alias("spans")), lambda state: state.spans)
    return rows.select(
        "conv_id", "window", F.array_join(F.transform("turns", lambda x: F.concat(x["head"], x["body"], F.lit("</s>"))), "").alias("text"),
        F.size(F.filter("turns", lambda x: ~x["new"])).alias("n_repeated"), loss.alias("loss"))


def read_windows(windows: DataFrame) -> DataFrame:
    """Reads formatted windows back: per conversation its number of turns, digests of turns and of the text under the loss mask."""
    parts = F.slice(F.split("text", "</s>"), F.col("n_repeated") + 1, F.greatest(F.lit(0), F.size(F.split("text", "</s>")) - 1 - F.col("n_repeated")))
    turn = lambda x: F.concat(unescaped(F.substring_index(F.substr(x, F.lit(5)), "]", 1)), F.lit("\n"),
                              unescaped(F.substr(x, F.instr(x, F.lit("]")) + 1)), F.lit("\n"))
    target = F.transform("loss", lambda x: unescaped(F.substr(F.col("text"), x.start, x.length)))
    own = windows.select("conv_id", "window", F.size(parts).alias("n"), F.array_join(F.transform(parts, turn), "").alias("turns"),
                         F.array_join(target, "").alias("target"), F.length("text").alias("chars"))
    whole = own.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("window", "turns", "target"))).alias("w"),
                                       F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"))
    turns, target = F.array_join("w.turns", ""), F.array_join("w.target", "")
    return whole.select("conv_id", "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(target).cast("long").alias("loss_chars"),
                        F.sha2(target, 256).alias("loss_sha256"), "formatted_chars")

"""Token counts that follow edits without encoding whole documents again.

A document is cut at word starts into segments of about 512 bytes. A binary tree over
them holds bytes and tokens of every subtree. An edit encodes again only the segments
that it touches, up to the next word start, and updates the sums above them. This is
exact for tokenizers whose tokens do not span white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text import slices
from pitwall.llm.tokens import default_tokenizer, word_tokenizer

SEGMENT_BYTES = 512


def _tree(leaves: np.ndarray) -> np.ndarray:
    """Subtree sums in heap order: node 1 is the root, the segments come last."""
    size = 1 << max(0, len(leaves) - 1).bit_length()
    out = np.zeros(2 * size, np.int64)
    out[size : size + len(leaves)] = leaves
    while size > 1:
        out[size // 2 : size] = out[size : 2 * size].reshape(-1, 2).sum(1)
        size //= 2
    return out


def token_trees(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """doc_id, text, and `tree` with the arrays `bytes` and `tokens` of the subtree sums; one row per row.

    A null text has a tree of one empty segment.
    """
    path = tokenizer or default_tokenizer()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(path)
        for batch in batches:
            trees = []
            for texts in slices(batch.column("text")):
                starts, _, firsts, _, count = words.words(texts)
                total = np.concatenate([[0], np.cumsum(count)])
                for i, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
                    at = starts[a:b] - texts.offsets[i]
                    first = np.flatnonzero(np.diff(at // SEGMENT_BYTES, prepend=-1))
                    edges = np.append(at[first], texts.offsets[i + 1] - texts.offsets[i])
                    edges[0] = 0  # white space before the first word
                    tokens = np.diff(total[a + np.append(first, b - a)]) if b > a else np.zeros(1, np.int64)
                    sizes = np.diff(edges) if b > a else np.array([texts.offsets[i + 1] - texts.offsets[i]])
                    trees.append({"bytes": _tree(sizes), "tokens": _tree(tokens)})
            kind = pa.struct([("bytes", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(trees, kind)], ["doc_id", "text", "tree"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(build, f"doc_id {kind}, text string, tree struct<bytes:array<bigint>,tokens:array<bigint>>")


def _segment(sizes: list[int], at: int) -> tuple[int, int]:
    """The node of the segment that holds byte `at` (the last one for the end), and its first byte."""
    node, start = 1, 0
    at = min(at, sizes[1] - 1)
    while 2 * node < len(sizes):
        node *= 2
        if at >= start + sizes[node]:
            start += sizes[node]
            node += 1
    return node, start


def edit(text: bytes, sizes: list[int], tokens: list[int], start: int, end: int, new: bytes, count) -> tuple[bytes, int]:
    """Replaces text[start:end], updates both trees, and returns the text and how many bytes were encoded.

    `count` is a function from text to its number of tokens.
    """
    first, begin = _segment(sizes, start) if text else (len(sizes) // 2, 0)
    last, last_begin = _segment(sizes, end) if text else (first, 0)
    stop = last_begin + sizes[last]
    part = text[begin:start] + new + text[end:stop]
    values = [(len(part), count(part))] + [(0, 0)] * (last - first)
    for node, (size, n) in zip(range(first, last + 1), values):
        more, more_tokens = size - sizes[node], n - tokens[node]
        while node:
            sizes[node] += more
            tokens[node] += more_tokens
            node //= 2
    return text[:start] + new + text[end:], len(part)


def apply_edits(trees: DataFrame, edits: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Trees after their documents' edits, with `n_tokens` and `n_encoded`, the bytes encoded again.

    `edits` has doc_id, start, end and text: bytes [start, end) of the document as it was
    are replaced. Edits of a document must not overlap and must keep characters whole;
    null text deletes, and what lies beyond the end of the text counts as its end.
    Documents without edits, or without an id, come back as they are.
    """
    path = tokenizer or default_tokenizer()
    held = edits.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_list(F.struct("start", "end", "text"))).alias("edits"))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(path).tokenizer.encode
        count = lambda part: len(encode(part.decode("utf-8", "replace"), add_special_tokens=False).ids)
        for batch in batches:
            texts, trees, totals, work = [], [], [], []
            for text, tree, own in zip(*(batch.column(name).to_pylist() for name in ("text", "tree", "edits"))):
                encoded = 0
                if own:
                    data = (text or "").encode()
                    for x in reversed(own):  # from the end, so that earlier places stay valid
                        start = min(x["start"], len(data))
                        data, more = edit(data, tree["bytes"], tree["tokens"], start, max(start, min(x["end"], len(data))), (x["text"] or "").encode(), count)
                        encoded += more
                    text = data.decode("utf-8", "replace")
                texts.append(text)
                trees.append(tree)
                totals.append(tree["tokens"][1])
                work.append(encoded)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(trees, batch.schema.field("tree").type), pa.array(totals, pa.int64()), pa.array(work, pa.int64())],
                ["doc_id", "text", "tree", "n_tokens", "n_encoded"])

    kind = ", ".join(f"{x.name} {x.dataType.simpleString()}" for x in trees.schema)
    return (trees.join(held, F.col("doc_id") == F.col("_id"), "left").select("doc_id", "text", "tree", "edits")
            .mapInArrow(update, f"{kind}, n_tokens long, n_encoded long"))

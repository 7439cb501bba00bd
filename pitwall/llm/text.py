"""Vectorised work on batches of texts: bytes, words and word shingles.

Spark hands a Python task its texts as Arrow columns, whose strings lie end to end
in one buffer. The functions here find words and hash them over that buffer with
numpy, a bounded slice of documents at a time, so that a task needs memory for one
slice and not for its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_PAD = 8


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 booleans that is true for the bytes of the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Bytes that part words: space and the ASCII controls tab to carriage return.
BLANK = byte_class((0x20, 0x20), (0x09, 0x0D))
#: All of ASCII but digits and lower-case letters; for texts that are lower-cased first.
NOT_ALNUM = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits, one to one (a copy is returned)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Texts:
    """Some documents' UTF-8 bytes end to end: `data`, cut at `offsets`.

    `first` is the index of the first document in the column that they come from.
    `data` has eight spare bytes at its end, so that words can be read as integers.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int = 0, lower: bool = False):
        self.data = np.concatenate([_LOWER[data] if lower else data, np.zeros(_PAD, np.uint8)])
        self.offsets, self.first = offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, parted_by: np.ndarray = BLANK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First byte and end of every word, and for each document the index of its first word."""
        size = int(self.offsets[-1])
        inside = np.empty(size + 2, bool)
        inside[0] = inside[-1] = False
        np.logical_not(parted_by[self.data[:size]], out=inside[1:-1])
        starts = np.flatnonzero(inside[1:-1] & ~inside[:-2])
        ends = np.flatnonzero(inside[1:-1] & ~inside[2:]) + 1
        cuts = self.offsets[1:-1]
        if len(cuts):  # a word that runs over the edge of two documents is two words
            cuts = np.unique(cuts[(cuts > 0) & (cuts < size)])
            cuts = cuts[inside[cuts] & inside[cuts + 1]]
            if len(cuts):
                starts = np.sort(np.concatenate([starts, cuts]))
                ends = np.sort(np.concatenate([ends, cuts]))
        return starts, ends, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range; equal bytes have equal hashes in every task."""
        eight = np.ndarray((len(self.data) - _PAD + 1,), np.uint64, self.data, 0, (1,))
        left = ends - starts
        out = mix(left.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        which, at = np.flatnonzero(left > 0), starts[left > 0]
        left = left[which]
        while len(which):
            bits = (np.uint64(64) - np.minimum(left, 8).astype(np.uint64) * np.uint64(8))
            piece = (eight[at] << bits) >> bits
            out[which] = mix((out[which] ^ piece) * np.uint64(0x9E3779B97F4A7C15))
            more = left > 8
            which, at, left = which[more], at[more] + 8, left[more] - 8
        return out


def slices(column: pa.Array, lower: bool = False, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts in slices of about `limit` bytes; null counts as an empty text.

    A text longer than the limit is a slice of its own: texts are never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1)
        yield Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], i, lower)
        i = j


def grams(hashes: np.ndarray, firsts: np.ndarray, n: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-word shingles of each document, and the index of each one's first.

    With `short`, a document of fewer words, but not none, has its whole sequence as its only shingle.
    """
    counts = np.diff(firsts)
    many = np.maximum(counts - n + 1, np.minimum(counts, 1) if short else 0)
    begins = np.concatenate([[0], np.cumsum(many)])
    document = np.repeat(np.arange(len(counts)), many)
    at = np.arange(begins[-1]) - begins[document] + firsts[document]
    out = np.full(len(at), n, np.uint64)
    last = firsts[1:][document]
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        factor = np.uint64((0x9E3779B97F4A7C15 * (2 * k + 1) + (k << 33)) & 0xFFFFFFFFFFFFFFFF | 1)
        word = padded[at + k]
        word[at + k >= last] = 0
        out += word * factor
    return mix(out), begins


def joined(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` neighbouring values, in order; windows over the edge of two documents are included."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    have, odd = 1, np.uint64(0x9E3779B97F4A7C15)
    while have < width:
        step = min(have, width - have)
        hashes = mix(hashes[: len(hashes) - step] * odd + hashes[step:])
        have += step
    return hashes


def without_words(text: bytes, gone: Iterable[tuple[int, int]]) -> bytes:
    """The blank-separated words of a text but those in the ascending, separate ranges `gone`, joined by one space."""
    words, kept, at = text.split(), [], 0  # bytes part at ASCII blanks only
    for start, end in gone:
        kept += words[at:start]
        at = end
    return b" ".join(kept + words[at:] if at else words)


def free_names(taken: list[str], names: list[str]) -> list[str]:
    """Names for new columns: as given, or with underscores added until no column has them, in any case."""
    used, out = {x.lower() for x in taken}, []
    for name in names:
        while name.lower() in used:
            name += "_"
        used.add(name.lower())
        out.append(name)
    return out

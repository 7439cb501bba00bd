"""Token ids of texts, encoded once per distinct word.

For tokenizers whose tokens never span white space. Texts repeat their words, so a
task encodes each word that it has not met before and looks up the others.
"""

from __future__ import annotations

import functools
import os
import re
import string

import numpy as np
from tokenizers import Tokenizer

from pitwall.llm.text import Texts

_MOST_WORDS = 1 << 20


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """first[0], first[0] + 1, ... (count[0] values), then the same for the others."""
    return np.arange(int(count.sum())) + np.repeat(first - np.cumsum(count) + count, count)


class WordTokenizer:
    """Encodes slices of texts; keeps the ids of up to about a million words between calls."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        ids = lambda letters: [self.tokenizer.encode(x, add_special_tokens=False).ids for x in letters]
        self.ignores_case = ids(string.ascii_uppercase) == ids(string.ascii_lowercase)
        # The tokenizer looks for these before it ignores case.
        added = {x.content.encode().lower() for x in self.tokenizer.get_added_tokens_decoder().values()}
        self.added = re.compile(b"|".join(re.escape(x) for x in sorted(added))) if added else None
        # Whether a full stop or comma after a letter is always encoded on its own.
        self.parts_stops = all(ids([x + y]) == [ids([x])[0] + ids([y])[0]] for x in string.ascii_letters for y in ".,")
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _learn(self, texts: Texts, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        if len(self.known) > _MOST_WORDS:
            self._forget()
        data = texts.data.tobytes()
        words = [data[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(x) for x in found], np.int64)
        first = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.int32, int(count.sum()))])
        known = np.concatenate([self.known, hashes])
        order = np.argsort(known)
        self.known = known[order]
        self.first, self.count = np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]

    def _without_case(self, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Lower-cased texts, in which words that hold an added token in any case stay as written."""
        out = Texts(texts.data[: texts.offsets[-1]], texts.offsets, lower=True)
        if self.added:
            places = [x.start() for x in self.added.finditer(out.data.tobytes())]
            for word in np.unique(np.searchsorted(starts, places, "right") - 1):
                out.data[starts[word] : ends[word]] = texts.data[starts[word] : ends[word]]
        return out

    def words(self, texts: Texts, part: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words as from `Texts.words`, with the place of each one's ids in `self.ids` and their number.

        With `part`, a stop or comma at a word's end may be a word of its own: fewer different words are left.
        """
        starts, ends, firsts = texts.words()
        if part and self.parts_stops and len(starts):
            last, before = texts.data[ends - 1], texts.data[np.maximum(ends - 2, starts)] | 0x20
            stop = ((last == ord(".")) | (last == ord(","))) & (before >= ord("a")) & (before <= ord("z")) & (ends - starts > 1)
            second = np.cumsum(1 + stop)[stop] - 1
            starts, ends = np.repeat(starts, 1 + stop), np.repeat(ends, 1 + stop)
            starts[second] = ends[second] - 1
            ends[second - 1] -= 1
            firsts = np.searchsorted(starts, texts.offsets)
        if self.ignores_case:
            texts = self._without_case(texts, starts, ends)
        hashes, one, which = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        new = np.ones(len(hashes), bool)
        if 0 < len(self.known) <= _MOST_WORDS:
            new = self.known[np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)] != hashes
        if new.any():
            self._learn(texts, hashes[new], starts[one[new]], ends[one[new]])
        place = np.searchsorted(self.known, hashes)[which]
        return starts, ends, firsts, self.first[place] if len(place) else place, self.count[place] if len(place) else place

    def encode(self, texts: Texts, last: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, `last` after each document's own, and where each document's begin."""
        _, _, firsts, first, count = self.words(texts, part=True)
        before = np.concatenate([[0], np.cumsum(count)])[firsts]
        begins = before + np.arange(len(before))
        out = np.full(begins[-1], last, np.int32)
        own = np.ones(len(out), bool)
        own[begins[1:] - 1] = False
        out[own] = self.ids[ranges(first, count)]
        return out, begins


@functools.cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that tasks after the first know its words."""
    return WordTokenizer(path)

"""Words and word shingles of a text as numpy arrays of 64-bit hashes."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from aerolith.llm.workers import one_per_worker

WORD = re.compile(r"\w+")
SHINGLE = 5
MAX_KNOWN = 200_000
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of the words met so far; starts anew when it has grown large."""

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_KNOWN:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


def word_hashes(text: str | None) -> np.ndarray:
    """A hash for each word of ``text`` in order, whatever its case; null has none."""
    words = WORD.findall(text.lower()) if text else []
    hashes = one_per_worker(WordHashes)
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on all bits of the input."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def shingles(words: np.ndarray, n: int = SHINGLE) -> np.ndarray:
    """A hash for each run of ``n`` words in order; a shorter text is one shingle, an empty one none."""
    n = min(n, len(words))
    if not n:
        return words
    out = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        out = out * MIX + words[i : i + len(out)]
    return mixed(out + np.uint64(n))

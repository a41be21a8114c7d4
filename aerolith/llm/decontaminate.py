"""Finding passages of a benchmark in documents.

Each benchmark item has a SimHash fingerprint of its words. A document is read in windows as long as
an item; a window that can hold enough of an item's shingles gets a fingerprint too. Fingerprints are
cut into one block more than the number of bits that may differ, so two within that radius agree in
at least one block, and a table per block finds them all. What is found is compared exactly, on
five-word shingles weighted by how often they occur. The benchmark goes to the executors in slices of
bounded size, and each slice meets all documents.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.words import SHINGLE, among, shingles, word_hashes

SIMILARITY = 0.8
RADIUS = 15
SLICE_CHARS = 1 << 24
WINDOWS = 512
TABLE = 1 << 20
MATCHES = pa.list_(pa.struct({"item": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64(), "n_words": pa.int64()}))
MATCH = "array<struct<item:bigint,similarity:double,first_word:bigint,n_words:bigint>>"


def fingerprints(words: np.ndarray) -> np.ndarray:
    """A 64-bit SimHash for each row of word hashes: the majority of each bit."""
    bits = np.unpackbits(np.ascontiguousarray(words).view(np.uint8), axis=1).reshape(len(words), -1, 64)
    return np.packbits(2 * bits.sum(axis=1) > bits.shape[1], axis=1).view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over total weight of two lists of shingles, each weighing its occurrences."""
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = (np.bincount(p, minlength=len(values)) for p in (places[: len(a)], places[len(a) :]))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class BenchmarkIndex:
    """Items by their number of words, with a table of fingerprints per block, and all their shingles."""

    def __init__(self, items: list[tuple[int, str]], similarity: float = SIMILARITY, radius: int = RADIUS):
        self.similarity, self.radius = similarity, radius
        by_size = defaultdict(list)
        for item, text in items:
            words = word_hashes(text)
            if len(words):
                by_size[len(words)].append((item, words))
        edges = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.sizes, known = {}, defaultdict(list)
        for size, found in by_size.items():
            marks = fingerprints(np.array([w for _, w in found]))
            tables = []
            for shift, mask in self.blocks:
                table = np.zeros((int(mask) + 1, len(found)), bool)
                table[((marks >> shift) & mask).astype(np.int64), np.arange(len(found))] = True
                tables.append(table)
            grams = [shingles(w) for _, w in found]
            known[min(size, SHINGLE)] += grams
            self.sizes[size] = ([i for i, _ in found], marks, tables, grams)
        self.known = {n: np.unique(np.concatenate(g)) for n, g in known.items()}
        self.likely = {n: np.zeros(TABLE, bool) for n in known}
        for n, grams in self.known.items():
            self.likely[n][(grams % np.uint64(TABLE)).astype(np.int64)] = True

    def matches(self, text: str | None) -> list[tuple[int, float, int, int]]:
        """The items found in ``text``: item, highest similarity, and the words where it is."""
        words = word_hashes(text)
        held = {}
        for n, known in self.known.items():
            grams = shingles(words, n)
            hit = self.likely[n][(grams % np.uint64(TABLE)).astype(np.int64)]
            hit[hit] = among(grams[hit], known)
            if hit.any():
                held[n] = grams, np.append(0, np.cumsum(hit))
        best: dict[int, tuple[float, int, int]] = {}
        for size, (items, marks, tables, grams) in self.sizes.items() if held else ():
            n = min(size, SHINGLE)
            if n not in held:
                continue
            own, sums = held[n]
            width = min(size, len(words))
            inside = max(width - n + 1, 1)
            # A window that similar to an item has at least this share of its shingles in the benchmark.
            least = math.ceil(self.similarity * inside - 1e-9)
            if sums[-1] < least:
                continue
            starts = np.flatnonzero(sums[inside:] - sums[:-inside] >= least)
            for at in range(0, len(starts), WINDOWS):
                begin = starts[at : at + WINDOWS]
                found = fingerprints(words[begin[:, None] + np.arange(width)])
                near = np.zeros((len(begin), len(items)), bool)
                for (shift, mask), table in zip(self.blocks, tables):
                    near |= table[((found >> shift) & mask).astype(np.int64)]
                for w, i in zip(*np.nonzero(near)):
                    if int(found[w] ^ marks[i]).bit_count() > self.radius:
                        continue
                    first = int(begin[w])
                    score = weighted_similarity(own[first : first + inside], grams[i])
                    if score >= self.similarity - 1e-9 and score > best.get(items[i], (0,))[0]:
                        best[items[i]] = score, first, width
        return [(item, *found) for item, found in sorted(best.items())]


def benchmark_slices(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text"):
    """An index for each slice of the benchmark; a slice has about ``SLICE_CHARS`` characters."""
    items = benchmark.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col)
    size = items.agg(F.coalesce(F.sum(F.char_length(text_col)), F.lit(0))).first()[0]
    slices = size // SLICE_CHARS + 1
    for i in range(slices):
        part = items.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(slices)) == i)
        yield BenchmarkIndex([tuple(r) for r in part.toLocalIterator()])


def matches_of(spark: SparkSession, index: BenchmarkIndex, text: Column) -> Column:
    """The items of one slice that each text holds."""
    shared = spark.sparkContext.broadcast(index)

    @F.arrow_udf(MATCH)
    def search(texts: pa.Array) -> pa.Array:
        names = ("item", "similarity", "first_word", "n_words")
        return pa.array([[dict(zip(names, m)) for m in shared.value.matches(text.as_py())] for text in texts], MATCHES)

    return search(text)


def find_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item in it: where it is, and how similar.

    Rows without words and items without an id or words match nothing. Repeated items count once per
    id, repeated documents each on their own. An empty benchmark or table gives no rows.
    """
    found = None
    for index in benchmark_slices(benchmark):
        part = docs.select(id_col, F.explode(matches_of(docs.sparkSession, index, F.col(text_col))).alias("m"))
        part = part.select(id_col, F.col("m.item").alias("item_id"), "m.similarity", "m.first_word", "m.n_words")
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    for index in benchmark_slices(benchmark):
        docs = docs.where(F.size(matches_of(docs.sparkSession, index, F.col(text_col))) == 0)
    return docs

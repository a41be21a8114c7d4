"""Language identification by the nearest of several centroids per language.

A text becomes a vector of its character n-grams (one to three characters within words), weighted
by term frequency and rarity and scaled to length 1. Each language has a few centroids, found by
spherical k-means over a bounded sample of labelled texts, so that prose, lists and noisy text of
one language need not share a mean. A text takes the language of the centroid with the highest
cosine, and is rejected if even that one is lower than texts of its length in known languages have. Those
cosines are measured on labelled texts that the centroids were not made from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.words import MIX, mixed

UNKNOWN = "und"
#: The least cosine where no labelled texts are left to measure it.
MIN_SCORE = 0.1
#: The least cosine is so much of the one that all but this share of labelled texts reach, and at most half the
#: usual one, since few labelled texts may show no noisy one.
MARGIN, OUTLIERS = 0.8, 0.01
#: Texts of a length and language that a measure needs.
MEASURED = 10
LENGTHS = 64
MOST_LANGUAGES = 1000
SIZE = 1 << 13
PART = 1 << 18
SPACE = np.uint64(ord(" "))
FOUND = pa.struct({"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()})
NOT_LETTERS = re.compile(r"[\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Rarity of each n-gram, centroids as rows, the language of each centroid, and the least cosine by length."""

    rarity: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray = field(default_factory=lambda: np.full(LENGTHS, MIN_SCORE))


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram occurs in the letters of ``text``; None if it has no letter."""
    words = NOT_LETTERS.sub(" ", text or "").strip().lower()
    if not any(map(str.isalpha, words)):  # numbers such as ½ are word characters, but no letters
        return None
    codes = np.frombuffer(f" {words}  ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    counts = np.zeros(SIZE)
    for at in range(0, len(codes) - 2, PART):  # long texts in parts, so that memory stays bounded
        part = codes[at : at + PART + 2]
        a, b, c = part[:-2], part[1:-1], part[2:]
        pairs = a * MIX + b
        grams = (a[a != SPACE], pairs[(a != SPACE) | (b != SPACE)], (pairs * MIX + c)[b != SPACE])
        for n, gram in enumerate(grams):
            places = mixed(gram + np.uint64(n)) % np.uint64(SIZE)
            counts += np.bincount(places.astype(np.int64), minlength=SIZE)
    return counts


def vector(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Counts as a vector of length 1, with frequent n-grams damped and rare ones raised."""
    weights = np.sqrt(counts) * rarity
    return weights / max(np.linalg.norm(weights), 1e-12)


def cluster(vectors: np.ndarray, k: int, steps: int = 20) -> np.ndarray:
    """Up to ``k`` centroids of length 1 by k-means over cosines, begun with the farthest points."""
    centroids = vectors.mean(axis=0, keepdims=True)
    centroids /= np.linalg.norm(centroids)
    while len(centroids) < min(k, len(vectors)):
        farthest = vectors[np.argmin((vectors @ centroids.T).max(axis=1))]
        centroids = np.vstack([centroids, farthest])
    for _ in range(steps):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in range(len(centroids))])
        filled = np.linalg.norm(sums, axis=1) > 0
        moved = sums[filled] / np.linalg.norm(sums[filled], axis=1, keepdims=True)
        if moved.shape == centroids.shape and np.allclose(moved, centroids, atol=1e-5):
            break
        centroids = moved
    return centroids


def fit(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = 600,
    centroids_per_language: int = 4,
    most_languages: int = MOST_LANGUAGES,
) -> LanguageModel:
    """Learn from about ``sample_per_language`` rows of each language, picked by a hash of the id.

    Rows without a language or a letter teach nothing, nor do those of languages beyond the
    ``most_languages`` with the most rows. Repeated rows count as often as they occur; an id decides whether
    a row is in the sample and nothing else. Each language's sample is turned into
    centroids in one task; only these and the n-gram counts reach the driver. A quarter as many other rows
    tell how near a text of known language is. Without any labelled
    row the model knows no language, and all texts are of unknown language.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = labelled.groupBy(lang_col).count().orderBy(F.desc("count"), lang_col).take(most_languages)
    if not sizes:
        return LanguageModel(np.ones(SIZE), np.zeros((0, SIZE)), [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, min(sample_per_language / n, 0.8))])
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    picked = F.col(lang_col).alias("lang"), F.col(text_col).alias("text")
    sample = labelled.where(draw < share[F.col(lang_col)]).select(*picked)
    others = labelled.where((draw >= share[F.col(lang_col)]) & (draw < 1.25 * share[F.col(lang_col)])).select(*picked)

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        counts = [c for c in map(ngram_counts, rows["text"]) if c is not None]
        if not counts:
            return pd.DataFrame({"lang": [], "n": [], "holding": [], "centroids": []})
        counts = np.array(counts, np.float32)
        holding = (counts > 0).sum(axis=0)
        vectors = np.array([vector(c, np.float32(1)) for c in counts])
        found = cluster(vectors, centroids_per_language)
        return pd.DataFrame(
            {
                "lang": rows["lang"].iloc[:1].tolist(),
                "n": [len(counts)],
                "holding": [holding.astype(np.float32).tobytes()],
                "centroids": [found.astype(np.float32).tobytes()],
            }
        )

    learned = (
        sample.groupBy("lang")
        .applyInPandas(learn, "lang string, n long, holding binary, centroids binary")
        .orderBy("lang")
        .collect()
    )
    if not learned:
        return LanguageModel(np.ones(SIZE), np.zeros((0, SIZE)), [])
    # Each language counts alike in the rarity of an n-gram, however many rows it has.
    share = np.mean([np.frombuffer(r["holding"], np.float32) / r["n"] for r in learned], axis=0)
    rarity = 1 + np.log(1 / np.maximum(share, 1 / (1 + sum(r["n"] for r in learned))))
    found = [np.frombuffer(r["centroids"], np.float32).reshape(-1, SIZE) * rarity for r in learned]
    centroids = np.vstack(found)
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    model = LanguageModel(rarity, centroids, [r["lang"] for r, c in zip(learned, found) for _ in c])
    return replace(model, least=least_cosines(others, model))


def least_cosines(labelled: DataFrame, model: LanguageModel) -> np.ndarray:
    """The cosine that a text of each length needs, from labelled texts and their beginnings."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = []
            for lang, text in zip(rows["lang"], rows["text"]):
                sizes = [1 << k for k in range(2, 14) if 1 << k < len(text)]
                for counts in map(ngram_counts, [*(text[:n] for n in sizes), text]):
                    if counts is not None:
                        found.append((lang, length_class(counts), nearest(shared.value, counts)[1]))
            yield pd.DataFrame(found, columns=["lang", "size", "score"])

    measured = (
        labelled.mapInPandas(measure, "lang string, size int, score double")
        .groupBy("lang", "size")
        .agg(F.count("*").alias("n"), F.percentile_approx("score", [OUTLIERS, 0.5], 10000).alias("q"))
        .where(F.col("n") >= MEASURED)
        .groupBy("size")
        .agg(F.min(F.least(F.col("q")[0] * MARGIN, F.col("q")[1] / 2)).alias("least"))
        .collect()
    )
    by_size = {r["size"]: r["least"] for r in measured}
    least = np.full(LENGTHS, MIN_SCORE)
    for size in range(1, LENGTHS):
        least[size] = by_size.get(size, least[size - 1])  # longer texts than any measured need no more
    return least


def length_class(counts: np.ndarray) -> int:
    """Texts of about the same length, within a factor of two, have the same class."""
    return min(int(counts.sum()).bit_length(), LENGTHS - 1)


def nearest(model: LanguageModel, counts: np.ndarray) -> tuple[str, float]:
    """The nearest centroid's language and its cosine."""
    cosines = model.centroids @ vector(counts, model.rarity)
    best = int(np.argmax(cosines))
    return model.languages[best], float(np.clip(cosines[best], 0, 1))


def predict(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """The nearest centroid's language, its cosine, and whether that is too low for the text's length.

    A text without letters is of unknown language, with cosine 0, and rejected. Of equally near
    centroids, the language that comes first in the alphabet counts.
    """
    counts = ngram_counts(text)
    if counts is None or not model.languages:
        return UNKNOWN, 0.0, True
    lang, score = nearest(model, counts)
    return lang, score, bool(score < model.least[length_class(counts)])


def language_of(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each text, predicted from the whole text alone."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        found = [predict(shared.value, text.as_py()) for text in texts]
        return pa.array([dict(zip(("lang", "score", "rejected"), row)) for row in found], FOUND)

    return identify(text)


def drop_unknown(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text has no letter or is too far from every language."""
    found = language_of(docs.sparkSession, model, F.col(text_col))
    return docs.where(~found["rejected"])

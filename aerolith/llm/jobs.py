"""One function per corpus job: ``(spark, tables_dir) -> DataFrame`` over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm import (
    byte_pairs,
    decontaminate,
    exact_dedup,
    html_text,
    language,
    licenses,
    near_dups,
    packing,
    repeats,
    url_filter,
    vector_codes,
)
from aerolith.llm.storage import stored
from aerolith.sources.tables import read_table

#: Listed hosts and path prefixes with their verdicts.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the copy of its text that stays, the number of copies and a digest."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, the listed entry that fits its URL, and the verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read_table(spark, tables_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language and score, by a model that never saw a third of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit(docs.where(~held_out))
    found = language.language_of(spark, model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.rejected",
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its group of near duplicates and the number of documents similar to it."""
    return near_dups.near_groups(read_table(spark, tables_dir, "documents"))


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's size, what was removed as repeated elsewhere, and a digest of the rest."""
    cut = repeats.remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each benchmark item that a document holds, with its place and similarity."""
    return decontaminate.find_items(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each piece of each document with its training sequence and its place there."""
    return packing.pack(read_table(spark, tables_dir, "documents"), word_tokenizer())


def word_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's article without what surrounds it."""
    return html_text.extract(read_table(spark, tables_dir, "pages")).select("page_id", "url", "text", "n_chars")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each license notice in each document, how complete it is and where it stands."""
    return licenses.find_notices(read_table(spark, tables_dir, "documents"))


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable embedding as a short code, with its error, its label's error and the codebooks' digest."""
    coded, books = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    coded = stored(coded, "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256")
    )


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, a digest of their ids and one of the text decoded from these."""
    tokenizer = byte_tokenizer()
    found = byte_pairs.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )

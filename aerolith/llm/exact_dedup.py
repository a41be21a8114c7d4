"""Exact duplicates through an extendible-hash index kept in shared files.

Every text has a 64-bit key. Keys that occur once need no comparison. The texts of the others go
into an index: a directory maps the leading bits of a key to a bucket, and doubles until no bucket
holds more than a set number of bytes. Tasks own buckets: a bucket's texts are dealt to its owner, which
chains those that share a key and tells them apart by their bytes. Where a key has very many rows, several
owners share them, and the heads of their chains meet again. Rows find their entry by bucket and key.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.keys import may_have
from aerolith.llm.storage import stored

BUCKET_BYTES = 64 << 20
MAX_DEPTH = 16
#: What a row takes besides its text.
ROW_BYTES = 64
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null gives ''."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_directory(loads: dict[int, int], max_depth: int, capacity: int) -> list[tuple[int, int, int]]:
    """Buckets as (first prefix, last prefix, depth) over prefixes of ``max_depth`` bits.

    Starts with one bucket for all prefixes and halves each that holds more than ``capacity``. A
    bucket of a single prefix may stay larger; its owner task then spills.
    """
    sizes = [0] * (1 << max_depth)
    for prefix, load in loads.items():
        sizes[prefix] = load
    before = [0, *accumulate(sizes)]
    found, todo = [], [(0, (1 << max_depth) - 1, 0)]
    while todo:
        first, last, depth = todo.pop()
        if before[last + 1] - before[first] > capacity and depth < max_depth:
            middle = (first + last) // 2
            todo += [(middle + 1, last, depth + 1), (first, middle, depth + 1)]
        else:
            found.append((first, last, depth))
    return found


def bucket_of(buckets: list[tuple[int, int, int]], max_depth: int) -> Column:
    """The bucket of a row's ``_key``, looked up in the directory by its leading bits."""
    depth = max(depth for _, _, depth in buckets)
    if not depth:
        return F.lit(0)
    shift = max_depth - depth
    directory = [i for i, (first, last, _) in enumerate(buckets) for _ in range(first >> shift, (last >> shift) + 1)]
    return F.get(F.lit(directory), F.shiftrightunsigned("_key", 64 - depth).cast("int"))


def copy_index(docs: DataFrame, id_col: str, text_col: str, bucket_bytes: int, max_depth: int) -> tuple[DataFrame, Column]:
    """The stored index, and the bucket where a row with a ``_key`` finds its entry.

    An entry has a text's bucket, key and digest and the row that stays of its copies.
    """
    text = ascii_lower(F.col(text_col))
    keyed = docs.select(
        F.col(id_col).alias("_id"), text.alias("_text"), F.xxhash64(text).alias("_key")
    )
    repeated = stored(
        keyed.groupBy("_key")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("_text") + ROW_BYTES).alias("size"))
        .where("n > 1")
        .select("_key", F.ceil(F.col("size") / bucket_bytes).alias("owners"), "size"),
        "repeated-keys",
    )
    # At most 2 ** max_depth rows reach the driver, whatever the size of the corpus.
    prefix = F.shiftrightunsigned("_key", 64 - max_depth)
    loads = dict(repeated.groupBy(prefix.alias("p")).agg(F.sum(F.ceil(F.col("size") / F.col("owners")))).toLocalIterator())
    bucket = bucket_of(split_directory(loads, max_depth, bucket_bytes), max_depth)

    owned = (
        may_have(keyed, repeated, "_key")
        .join(repeated.select("_key", "owners"), "_key")
        .withColumns({"bucket": bucket, "owner": F.pmod(F.xxhash64("_id"), F.col("owners"))})
        .repartition("bucket", "owner")
    )
    # Owners hold whole chains, so these groups need no further shuffle.
    heads = (
        owned.groupBy("bucket", "owner", "_key", "_text", "_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("bucket", "owner", "_key", "_text")
        .agg(F.max(F.struct("_id", "n")).alias("top"), F.sum("n").alias("group_size"))
    )
    chains = (
        heads.repartition("bucket")
        .groupBy("bucket", "_key", "_text")
        .agg(F.max("top").alias("top"), F.sum("group_size").alias("group_size"))
        .select(
            "bucket",
            "_key",
            F.sha2("_text", 256).alias("text_sha256"),
            F.col("top._id").alias("_keep"),
            F.col("top.n").alias("keep_rows"),
            "group_size",
        )
    )
    return stored(chains.sortWithinPartitions("bucket", "_key"), "copy-index"), bucket


def mark_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
    max_depth: int = MAX_DEPTH,
) -> DataFrame:
    """Mark each row of ``docs`` with the row that stays of those with its text.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal texts,
    the largest id stays (a null id only where no copy has one). Adds ``keep_id``, ``group_size``,
    ``kept``, ``text_sha256`` and ``keep_rows``: how many rows have both that text and that id, over
    1 only where a row was delivered repeatedly. All other columns stay, but for clashing names,
    which are replaced. An empty table gives an empty table.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256", "keep_rows")
    text = ascii_lower(F.col(text_col))
    index, bucket = copy_index(docs, id_col, text_col, bucket_bytes, max_depth)
    return (
        docs.withColumns({"_key": F.xxhash64(text), "text_sha256": F.sha2(text, 256)})
        .withColumn("_bucket", bucket)
        .join(index.withColumnRenamed("bucket", "_bucket"), ["_bucket", "_key", "text_sha256"], "left")
        .withColumns(
            {
                "keep_id": F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("_keep")),
                "group_size": F.coalesce("group_size", F.lit(1)).cast("long"),
                "keep_rows": F.coalesce("keep_rows", F.lit(1)).cast("long"),
            }
        )
        .withColumn("kept", F.col("keep_id").eqNullSafe(F.col(id_col)))
        .drop("_bucket", "_key", "_keep")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row for each distinct text: the one that :func:`mark_copies` marks as kept.

    Only rows whose key may be in the index are joined with it; all others stay where they are.
    """
    text = ascii_lower(F.col(text_col))
    index, bucket = copy_index(docs, id_col, text_col, BUCKET_BYTES, MAX_DEPTH)
    keyed = docs.select(F.struct(*docs.columns).alias("_row"), F.xxhash64(text).alias("_key"))
    alone = may_have(keyed, index, "_key", absent=True)
    digest = F.sha2(ascii_lower(F.col("_row")[text_col]), 256)
    staying = stored(
        may_have(keyed, index, "_key")
        .withColumns({"bucket": bucket, "text_sha256": digest})
        .join(index, ["bucket", "_key", "text_sha256"], "left")
        .where(F.col("group_size").isNull() | F.col("_keep").eqNullSafe(F.col("_row")[id_col]))
        .select("_row", "text_sha256", F.coalesce("keep_rows", F.lit(1)).alias("keep_rows")),
        "kept-of-copies",
    )
    # Repeated deliveries of the same row are few; only they are compared again.
    again = staying.where("keep_rows > 1").dropDuplicates(["text_sha256"])
    rows = alone.select("_row").union(staying.where("keep_rows = 1").select("_row")).union(again.select("_row"))
    return rows.select("_row.*")

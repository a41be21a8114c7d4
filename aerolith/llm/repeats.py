"""Removing long byte strings that occur more than once in a corpus, by suffix arrays.

1. Each text is marked with anchors: short grams chosen so that every string of ``length`` bytes
   holds one, and equal strings hold the same one. Two equal strings thus meet at a gram that
   occurs twice, and only the surroundings of such grams are looked at again.
2. Surroundings that are equal as a whole are counted; all that occur twice are removed, and one of
   them stands for the others from there on.
3. The others are dealt into shards by their gram. Each shard sorts its suffixes and takes common
   prefixes of neighbours; a string that two places share is removed from both.
4. Surroundings of a very common gram fill several shards. These write their strings as sorted
   runs, cut into ranges, and each range is merged by binary search.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.keys import may_have
from aerolith.llm.storage import stored
from aerolith.llm.suffixes import common_prefixes, suffix_array
from aerolith.llm.words import MIX, mixed

LENGTH = 200
GRAM = 32
PER_SHARD = 4096
PART = 1 << 20
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * MIX)


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes from each place on, doubling the hashed length as far as it goes."""
    hashes, length = BYTE_VALUES[data], 1
    while length < gram:
        step = min(length, gram - length)
        hashes = mixed(hashes[: len(hashes) - step] * MIX + hashes[step:])
        length += step
    return hashes


def anchors(data: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of grams such that each string of ``length`` bytes holds one of them.

    The first gram with the least hash in a string is an anchor. Where the same gram repeats at
    short distances, as in a run of equal characters, the first and last of each stretch remain.
    """
    places, hashes = [], []
    width = length - gram + 1
    for at in range(0, len(data) - length + 1, PART - length):
        found = gram_hashes(data[at : at + PART], gram)
        if len(found) < width:
            break
        low = np.uint64(PART - 1)
        values = np.full(-(-len(found) // width) * width, np.iinfo(np.uint64).max)
        values[: len(found)] = (found & ~low) | np.arange(len(found), dtype=np.uint64)
        tiles = values.reshape(-1, width)
        ahead = np.minimum.accumulate(tiles, axis=1).ravel()
        behind = np.minimum.accumulate(tiles[:, ::-1], axis=1)[:, ::-1].ravel()
        least = np.minimum(behind[: len(found) - width + 1], ahead[width - 1 : len(found)])
        chosen = np.unique((least & low).astype(np.int64))
        places.append(chosen + at)
        hashes.append(found[chosen])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    hashes = np.concatenate(hashes)[first]
    same = (hashes[1:] == hashes[:-1]) & (places[1:] // (width // 2) == places[:-1] // (width // 2))
    inner = np.append(False, same) & np.append(same, False)
    return places[~inner], hashes[~inner]


def runs(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Spans covered by strings of ``length`` bytes at sorted ``starts``; neighbours are joined."""
    if not len(starts):
        return []
    cuts = np.flatnonzero(np.diff(starts) > length) + 1
    return [(int(s[0]), int(s[-1]) + length) for s in np.split(starts, cuts)]


def spans_of(docs: np.ndarray, starts: np.ndarray, length: int) -> pd.DataFrame:
    """Removed spans by document, from the places of single strings."""
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order]
    cuts = np.flatnonzero(np.diff(docs)) + 1
    rows = [(int(d[0]), *r) for d, s in zip(np.split(docs, cuts), np.split(starts, cuts)) if len(d) for r in runs(s, length)]
    return pd.DataFrame(rows, columns=["doc", "begin", "end"])


def sorted_strings(bodies: list[bytes], docs: np.ndarray, begins: np.ndarray, many: np.ndarray, length: int) -> dict:
    """The strings of ``length`` bytes in some surroundings, sorted, with equal ones next to each other.

    For each: its surroundings (``body``), its ``doc`` and ``start`` there, and ``group``, the place
    of the first that equals it. ``shared`` tells whether it occurs at two places.
    """
    sizes = np.array([len(b) for b in bodies])
    data = np.frombuffer(b"".join(bodies), np.uint8)
    firsts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(bodies)), sizes)
    ends = (firsts + sizes)[owner]
    order = suffix_array(data, ends)
    prefix = common_prefixes(data, firsts, ends, order, length)
    long = ends[order] - order >= length
    # Shorter suffixes stand before or after equal long ones, never among them.
    order, new = order[long], (prefix < length)[long]
    if not len(order):
        return {k: np.zeros(0, np.int64) for k in ("body", "doc", "start", "group", "shared", "at")}
    new[0] = True
    body = owner[order]
    start = begins[body] + order - firsts[body]
    place = mixed(docs[body].view(np.uint64)) + start.astype(np.uint64)
    heads = np.flatnonzero(new)
    shared = np.minimum.reduceat(place, heads) != np.maximum.reduceat(place, heads)
    shared |= np.maximum.reduceat(many[body], heads)
    group = np.cumsum(new) - 1
    return {"body": body, "doc": docs[body], "start": start, "group": heads[group], "shared": shared[group], "at": order}


def merge_runs(runs_: list[np.ndarray]) -> np.ndarray:
    """Document and start of each string in sorted runs that occurs at another place in any of them.

    A run has rows for the strings' keys, documents, starts, and whether its own shard has two places.
    """
    found = []
    for own in runs_:
        hit = own[3] > 0
        place = mixed(own[1]) + own[2]
        for other in runs_:
            at = np.minimum(np.searchsorted(other[0], own[0]), other.shape[1] - 1)
            elsewhere = (other[3][at] > 0) | (mixed(other[1][at]) + other[2][at] != place)
            hit |= (other[0][at] == own[0]) & elsewhere
        found.append(own[1:3, hit])
    return np.concatenate(found, axis=1).view(np.int64)


def repeated_spans(docs: DataFrame, length: int = LENGTH, per_shard: int = PER_SHARD) -> DataFrame:
    """``(doc, spans)`` for each ``doc`` of ``docs`` (doc, text) that holds a repeated string.

    ``doc`` is a 64-bit key; rows that share one are copies of each other and count as two places.
    """
    gram = min(GRAM, length // 2)
    before = length - gram

    def mark(batches):
        for batch in batches:
            out = []
            for doc, text in zip(batch["doc"], batch["text"]):
                raw = (text or "").encode()
                at, grams = anchors(np.frombuffer(raw, np.uint8), length, gram)
                if len(at):
                    near = [
                        xxhash.xxh3_64_intdigest(raw[max(0, p - before) : p + length], min(p, before)) for p in at.tolist()
                    ]
                    out.append((doc, at, grams.view(np.int64), np.array(near, np.uint64).view(np.int64), len(raw)))
            yield pd.DataFrame(out, columns=["doc", "at", "gram", "near", "size"])

    marked = stored(
        docs.mapInPandas(mark, "doc long, at array<long>, gram array<long>, near array<long>, size long"), "anchors"
    )
    twice = stored(
        marked.select(F.explode("gram").alias("gram")).groupBy("gram").count().where("count > 1").select("gram"),
        "repeated-grams",
    )
    met = stored(
        marked.select("doc", "size", F.explode(F.arrays_zip("at", "gram", "near")).alias("x"))
        .select("doc", "size", "x.at", "x.gram", "x.near")
        .join(twice, "gram", "left_semi"),
        "met-anchors",
    )
    contexts = met.groupBy("gram", "near").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "at")).alias("one"))
    contexts = stored(contexts.select("gram", "near", "n", "one.doc", "one.at"), "contexts")

    # Surroundings that occur twice are removed wherever they are.
    whole = met.join(contexts.where("n > 1").select("gram", "near"), ["gram", "near"], "left_semi").select(
        "doc",
        F.greatest(F.col("at") - before, F.lit(0)).alias("begin"),
        F.least(F.col("at") + length, "size").alias("end"),
    )
    spans = [whole.where(F.col("end") - F.col("begin") >= length)]

    groups = contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("contexts")).where("contexts > 1")
    groups = groups.withColumn("parts", F.ceil(F.col("contexts") / per_shard).cast("int"))
    total, split = groups.agg(
        F.coalesce(F.sum("contexts"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("parts") > 1, F.col("contexts"))), F.lit(0))
    ).first()
    shards, ranges = -(-total // per_shard) + 1, -(-split // per_shard) + 1
    wanted = (
        contexts.join(groups, "gram")
        .withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(shards)))
        .withColumn("part", F.pmod(F.xxhash64("near"), F.col("parts")).cast("int"))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("at", "shard", "part", "parts", "n", "gram")).alias("wanted"))
    )
    wanted = stored(wanted, "wanted-contexts")

    def cut_out(batches):
        for batch in batches:
            out = []
            for doc, text, places in zip(batch["doc"], batch["text"], batch["wanted"]):
                raw = text.encode()
                for x in places:
                    begin = max(0, x["at"] - before)
                    key = (x["shard"], x["part"] if x["parts"] > 1 else 0, x["gram"] if x["parts"] > 1 else 0)
                    out.append((*key, doc, begin, x["n"] > 1, x["parts"] > 1, raw[begin : x["at"] + length]))
            yield pd.DataFrame(out, columns=["shard", "part", "gram", "doc", "begin", "many", "split", "body"])

    bodies = (
        may_have(docs, wanted, "doc")
        .dropDuplicates(["doc"])
        .join(wanted, "doc")
        .mapInPandas(
            cut_out,
            "shard long, part long, gram long, doc long, begin long, many boolean, split boolean, body binary",
        )
    )

    def sort_shard(batch: pd.DataFrame) -> pd.DataFrame:
        docs_, begins = batch["doc"].to_numpy(np.int64), batch["begin"].to_numpy(np.int64)
        many, texts = batch["many"].to_numpy(bool), batch["body"].tolist()
        x = sorted_strings(texts, docs_, begins, many, length)
        cut = x["shared"].astype(bool)
        out = spans_of(x["doc"][cut], x["start"][cut], length)
        out = out.astype("Int64").assign(range=pd.array([None] * len(out), "Int64"), run=None)
        if batch["split"].iloc[0] and len(x["doc"]):
            # One of each group of equal strings goes into this shard's runs.
            heads = np.unique(x["group"])
            firsts = np.cumsum([0] + [len(t) for t in texts])
            offset = x["at"][heads] - firsts[x["body"][heads]]
            keys = np.array(
                [xxhash.xxh3_64_intdigest(texts[b][o : o + length]) for b, o in zip(x["body"][heads], offset)], np.uint64
            )
            run = np.array([keys, x["doc"][heads].view(np.uint64), x["start"][heads], x["shared"][heads]], dtype=np.uint64)
            run = run[:, np.argsort(keys, kind="stable")]
            dealt = (run[0] % np.uint64(ranges)).astype(np.int64)
            found = [(r, run[:, dealt == r].tobytes()) for r in np.unique(dealt)]
            none = pd.array([None] * len(found), "Int64")  # keeps 64-bit keys from turning into floats
            more = pd.DataFrame(found, columns=["range", "run"]).astype({"range": "Int64"})
            out = pd.concat([out, more.assign(doc=none, begin=none, end=none)[out.columns]])
        return out

    searched = stored(
        bodies.groupBy("shard", "part", "gram").applyInPandas(
            sort_shard, "doc long, begin long, end long, range long, run binary"
        ),
        "sorted-shards",
    )
    spans.append(searched.where("run IS NULL").select("doc", "begin", "end"))

    def merge_range(batch: pd.DataFrame) -> pd.DataFrame:
        hit = merge_runs([np.frombuffer(r, np.uint64).reshape(4, -1) for r in batch["run"]])
        return spans_of(hit[0], hit[1], length)

    spans.append(
        searched.where("run IS NOT NULL").groupBy("range").applyInPandas(merge_range, "doc long, begin long, end long")
    )
    found = spans[0].union(spans[1]).union(spans[2])
    return stored(found.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("begin", "end"))).alias("spans")), "spans")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, per_shard: int = PER_SHARD
) -> DataFrame:
    """Add ``kept`` (bytes) and ``removed`` (spans) to each row of ``docs``.

    A byte is removed if a string of ``length`` bytes that covers it also starts anywhere else in the
    corpus, the same text included. Texts are UTF-8 bytes, so what stays may cut a character in two.
    Null texts count as empty; empty and short texts stay as they are, and so does an empty table.
    Repeated rows are copies of each other. Columns named ``kept`` or ``removed`` are replaced.
    """
    docs = docs.drop("kept", "removed", "_doc")
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.withColumn("_doc", F.xxhash64(F.col(id_col).cast("string"), text))
    spans = repeated_spans(keyed.select(F.col("_doc").alias("doc"), text.alias("text")), length, per_shard)
    spans = spans.withColumnRenamed("doc", "_doc")
    kind = "struct<kept:binary,removed:array<struct<begin:bigint,end:bigint>>>"

    @F.pandas_udf(kind)
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, places in zip(texts, found):
            raw, kept, removed = text.encode(), [], []
            for x in places if places is not None else []:
                if removed and x["begin"] <= removed[-1]["end"]:
                    removed[-1]["end"] = max(removed[-1]["end"], x["end"])
                else:
                    removed.append({"begin": x["begin"], "end": x["end"]})
            at = 0
            for x in removed:
                kept.append(raw[at : x["begin"]])
                at = x["end"]
            out.append((b"".join([*kept, raw[at:]]), removed))
        return pd.DataFrame(out, columns=["kept", "removed"])

    touched = (
        may_have(keyed, spans, "_doc")
        .join(spans, "_doc", "left")
        .withColumn("_cut", cut(text, F.col("spans")))
        .select(*docs.columns, "_cut.kept", "_cut.removed")
    )
    rest = may_have(keyed, spans, "_doc", absent=True).select(
        *docs.columns, F.encode(text, "UTF-8").alias("kept"), F.array().cast("array<struct<begin:bigint,end:bigint>>").alias("removed")
    )
    return touched.unionByName(rest)

"""The trie of conversations: how many share which first turns, and what that saves.

Built by van Emde Boas recursion. Sequences of turns are cut at half of the greatest depth. Each cut
prefix gets a name; the prefixes form an upper trie, and what follows each cut prefix a lower forest
below its name. Both are half as deep and are cut again together, so the number of steps grows with the
logarithm of the depth. Equal sequences collapse at every cut, before the shuffle. Totals of subtrees
are then grafted upward: at each cut, smallest first, what lies below a cut prefix is added to the nodes
on its path within the trie above.

A node's name is a 128-bit digest of the turns that lead to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored

#: Ids are joined by ranges of this size before a node's list of ids is put together.
ID_RANGE = 512
ROOT = b""


def digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def below(name: Column, turns: Column) -> Column:
    """The name of the node that ``turns`` lead to from the node called ``name``."""
    return F.aggregate(turns, name, lambda at, turn: digest(at, turn["key"]))


def path(name: Column, turns: Column) -> Column:
    """The names of all nodes on that way, the last one included."""
    start = F.array(name)
    whole = F.aggregate(turns, start, lambda at, turn: F.concat(at, F.array(digest(F.element_at(at, -1), turn["key"]))))
    return F.slice(whole, 2, F.size(turns))


def sequences(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Each conversation's ``turns`` in order, as a digest and a size in bytes for each."""
    role, text = (F.coalesce(F.col(c), F.lit("")).cast("binary") for c in ("role", "text"))
    key = digest(F.octet_length(role).cast("string").cast("binary"), F.lit(b":"), role, text)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", key.alias("key"), F.octet_length(text).alias("size"))
    listed = turns.select("conv_id", turn.alias("turn")).unionByName(ids.select("conv_id"), allowMissingColumns=True)
    in_order = F.array_sort(F.collect_list("turn"))
    return (
        listed.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.transform(in_order, lambda t: F.struct(t["key"].alias("key"), t["size"].alias("size"))).alias("turns"))
    )


def cut(problems: DataFrame, half: int) -> DataFrame:
    """Parts each trie below a root into its upper ``half`` levels and the forests below these."""
    deeper = F.size("turns") > half
    upper = problems.groupBy("root", "depth", F.slice("turns", 1, half).alias("turns")).agg(
        F.sum("members").alias("members"),
        F.sum(F.when(deeper, 0).otherwise(F.col("ends"))).alias("ends"),
        F.min("first_id").alias("first_id"),
        F.max(deeper).alias("is_cut"),
    )
    lower = problems.where(deeper).select(
        below(F.col("root"), F.slice("turns", 1, half)).alias("root"),
        (F.col("depth") + half).alias("depth"),
        F.slice("turns", half + 1, F.size("turns")).alias("turns"),
        "members",
        "ends",
        "first_id",
        F.lit(False).alias("is_cut"),
    )
    return upper.unionByName(lower)


def id_digests(members: DataFrame) -> DataFrame:
    """For each name, the SHA-256 of its members' ids in ascending order, with commas between.

    Ids are joined in ranges first, and a name's ranges then stream through its digest, so that no
    list of ids is held as a whole however many members a node has.
    """

    def streamed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch["name"], batch["ids"]):
                if at != name:
                    if state:
                        done.append((name, state.hexdigest()))
                    name, state = at, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if state:
            yield pd.DataFrame([(name, state.hexdigest())], columns=["name", "ends_sha256"])

    ranges = members.groupBy("name", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")
    )
    return ranges.repartition("name").sortWithinPartitions("name", "range").select("name", "ids").mapInPandas(
        streamed, "name binary, ends_sha256 string"
    )


def total(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name").agg(F.max("depth").alias("depth"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def build(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns that any conversation starts with.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` lists the conversations, so that
    those without turns count as well. Turns are ordered by ``turn``, null first, and equal numbers by a
    digest of role and text; null role or text is empty text, and repeated rows are turns of their own.
    Rows without a ``conv_id`` are left out, other columns ignored. Without conversations there are no
    nodes. A conversation's digests, 20 bytes a turn, have to fit one row; its texts don't.

    Columns: ``conv_id``, the smallest member, which with ``depth`` identifies the node;
    ``parent_conv_id`` (null for the root); ``n_convs``, ``n_children``, ``n_leaves``; ``saved_bytes``, what
    storing each shared turn once saves in the subtree; ``ends_sha256``, a digest of the ids that end here.
    """
    convs = stored(sequences(turns, ids), "turn-sequences")
    problems = convs.groupBy("turns").agg(F.count(F.lit(1)).alias("members"), F.min("conv_id").alias("first_id"))
    problems = problems.where(F.size("turns") > 0).select(
        F.lit(ROOT).alias("root"), F.lit(0).alias("depth"), "turns", "members", F.col("members").alias("ends"), "first_id"
    )
    longest = convs.agg(F.max(F.size("turns"))).first()[0] or 0
    cuts = []
    half = 1 << max(longest - 1, 0).bit_length() >> 1
    while half:
        problems = stored(cut(problems, half), "trie-cut")
        cuts.append((half, problems.where("is_cut")))
        half //= 2

    turn = F.col("turns")[0]
    nodes = stored(
        problems.select(
            below(F.col("root"), F.col("turns")).alias("name"),
            F.col("root").alias("parent"),
            (F.col("depth") + 1).alias("depth"),
            "first_id",
            "members",
            (F.col("ends") == F.col("members")).cast("long").alias("leaves"),
            ((F.col("members") - 1) * turn["size"]).alias("saved"),
        ),
        "trie-nodes",
    )
    children = nodes.groupBy(F.col("parent").alias("name")).agg(
        (F.max("depth") - 1).alias("depth"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.count(F.lit(1)).alias("children")
    )
    children = stored(children, "trie-children")

    # ``forests`` has what lies below each name within the forest that starts there, as deep as the cuts
    # so far; ``grafts`` what that adds to the nodes above.
    forests, grafts = children.drop("children"), [nodes.select("name", "depth", "leaves", "saved")]
    for half, prefixes in reversed(cuts):
        ways = prefixes.select("root", F.col("depth").alias("root_depth"), path(F.col("root"), F.col("turns")).alias("way"))
        added = stored(
            ways.join(forests, F.element_at("way", -1) == F.col("name"))
            .select("leaves", "saved", "root_depth", F.posexplode(F.concat(F.array("root"), "way")).alias("step", "name"))
            .groupBy("name", "step")
            .agg((F.max("root_depth") + F.col("step")).alias("depth"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")),
            "trie-grafts",
        )
        grafts.append(added.where("step > 0").drop("step"))
        roots = forests.where(F.col("depth") % (2 * half) == 0).unionByName(added.where("step = 0").drop("step"))
        forests = stored(total(roots), "trie-forests")

    ends = id_digests(convs.select(below(F.lit(ROOT), F.col("turns")).alias("name"), "conv_id"))
    everyone = convs.agg(F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("members")).where("members > 0")
    top = forests.where("depth = 0").unionByName(everyone.select(F.lit(ROOT).alias("name"), F.lit(0).alias("depth"), F.lit(0).alias("leaves"), F.lit(0).alias("saved")))
    tops = everyone.select(F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"), "first_id", "members")
    facts = [
        reduce(DataFrame.unionByName, [*grafts, top]),
        children.select("name", "children"),
        ends,
        nodes.select("name", "parent", "first_id", "members").unionByName(tops),
    ]
    found = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts).groupBy("name").agg(
        *[F.max(c).alias(c) for c in ("depth", "parent", "first_id", "members", "ends_sha256")],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("children", "leaves", "saved")],
    )
    found = stored(found, "trie")
    parents = found.where("children > 0").select(F.col("name").alias("parent"), F.col("first_id").alias("parent_id"))
    return found.join(parents, "parent", "left").select(
        F.col("first_id").alias("conv_id"),
        F.col("depth").cast("long").alias("depth"),
        F.col("parent_id").alias("parent_conv_id"),
        F.col("members").alias("n_convs"),
        F.col("children").alias("n_children"),
        F.when((F.col("depth") == 0) & (F.col("children") == 0), 1).otherwise(F.col("leaves")).cast("long").alias("n_leaves"),
        F.col("saved").cast("long").alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )

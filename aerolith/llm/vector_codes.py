"""Compressing vectors to short codes: each part of a vector is replaced by its nearest codebook entry.

The codebooks are learnt by Lloyd's rounds whose members stay where they are. A vector's parts live in
partitioned blocks, dealt by (position, entry, salt). In a round, every task sums the members that it
holds; the few sums give the new entries; each task then assigns its members again, and only those
whose entry changes go through the next shuffle. The salt spreads an entry that holds a large share of
all parts over all tasks. Components are whole numbers, so the result does not depend on any order.
"""

from __future__ import annotations

import hashlib
import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Parts that one task holds, at most on average.
PARTS_PER_TASK = 1 << 20
#: Below this, squares of whole components add up exactly in 64-bit floating point.
SMALL = 1 << 22
MAX_LONG = (1 << 63) - 1


def whole(values: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of each value, as Python numbers where a value is too large for exact floats."""
    scaled = np.floor(values * float(SCALE))
    if np.abs(scaled).max(initial=0) < SMALL:
        return scaled.astype(np.int32)
    exact = [math.floor(Fraction(x) * SCALE) for x in values.ravel().tolist()]
    return np.array(exact, object).reshape(values.shape)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` to each row, the lower one of equals, and its squared distance."""
    if parts.dtype == object or np.abs(book).max(initial=0) >= SMALL:
        far = ((parts.astype(object)[:, None] - book) ** 2).sum(axis=2)
    else:
        rows, book = parts.astype(float), book.astype(float)
        far = (rows**2).sum(axis=1)[:, None] - 2 * rows @ book.T + (book**2).sum(axis=1)
    entry = np.array([np.argmin(row) for row in far]) if far.dtype == object else far.argmin(axis=1)
    return entry.astype(np.int64), far[np.arange(len(far)), entry]


@dataclass
class Members:
    """Parts that live in one task: position in the vector, entry, salt and components of each."""

    position: np.ndarray
    entry: np.ndarray
    salt: np.ndarray
    parts: np.ndarray

    def take(self, rows: np.ndarray) -> Members:
        return Members(self.position[rows], self.entry[rows], self.salt[rows], self.parts[rows])

    def assigned(self, books: np.ndarray) -> Members:
        entry = self.entry.copy()
        for position, book in enumerate(books):
            rows = np.flatnonzero(self.position == position)
            if len(rows):
                entry[rows] = nearest(self.parts[rows], book)[0]
        return Members(self.position, entry, self.salt, self.parts)

    def sums(self, entries: int, n_parts: int) -> np.ndarray:
        """For each position and entry, the sum of its members' components and their number."""
        place = self.position * entries + self.entry
        out = np.zeros((n_parts * entries, self.parts.shape[1] + 1), object)
        for i, column in enumerate(self.parts.T):
            if column.dtype == object:
                np.add.at(out[:, i], place, column)
            else:
                out[:, i] += np.bincount(place, column, len(out)).astype(np.int64).astype(object)
        out[:, -1] += np.bincount(place, minlength=len(out)).astype(object)
        return out

    def by_task(self, entries: int, tasks: int) -> Iterator[tuple[int, Members]]:
        """Blocks by the task that owns them: the salts of an entry go around all tasks once."""
        task = (self.position * entries + self.entry + self.salt) % tasks
        order = np.argsort(task, kind="stable")
        ends = np.append(np.flatnonzero(np.diff(task[order])) + 1, len(order))
        start = 0
        for end in ends:
            if end > start:
                yield int(task[order[start]]), self.take(order[start:end])
            start = end


def gathered(blocks: Iterator[tuple[int, Members]]) -> Iterator[tuple[int, Members]]:
    """One block of all that a task holds."""
    found = list(blocks)
    if found:
        names = ("position", "entry", "salt", "parts")
        yield found[0][0], Members(*[np.concatenate([getattr(m, name) for _, m in found]) for name in names])


def task_of(key: int) -> int:
    return key


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def same_length(vectors: DataFrame, vector_col: str = "embedding", parts: int = PARTS) -> DataFrame:
    """The usable vectors of the most common length that can be cut into ``parts`` equal parts."""
    kept = vectors.where(usable(F.col(vector_col)))
    sizes = kept.groupBy(F.size(vector_col).alias("size")).count().where((F.col("size") > 0) & (F.col("size") % parts == 0))
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return kept.where(F.size(vector_col) == (common["size"] if common else -1))


def first_entries(vectors: DataFrame, id_col: str, vector_col: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, by position, entry and component."""
    ids = vectors.where(F.col(id_col).isNotNull()).select(id_col).distinct().orderBy(id_col).limit(entries)
    found = vectors.join(F.broadcast(ids), id_col).groupBy(id_col).agg(F.min(vector_col).alias("v")).orderBy(id_col)
    rows = whole(np.array([r["v"] for r in found.collect()], float))
    return rows.reshape(len(rows), parts, -1).swapaxes(0, 1) if len(rows) else np.zeros((parts, 0, 1), np.int32)


def learn_codebooks(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
) -> np.ndarray:
    """Whole-number codebooks by position, entry and component, from vectors of one length.

    Each starts with that part of the vectors with the smallest ids (of equal ids, the smallest
    vector). In every round, entries become the floor of their members' mean; an entry without members
    stays. Fewer vectors than ``entries`` give fewer entries, an empty table none. Rows without an id
    count as members but start no entry.
    """
    books = first_entries(vectors, id_col, vector_col, parts, entries)
    entries = books.shape[1]
    if not entries:
        return books
    spark = vectors.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), parts * vectors.count() // PARTS_PER_TASK + 1)

    def cut(rows: Iterator) -> Iterator[tuple[int, Members]]:
        for batch in rows:
            ids = pd.util.hash_array(batch[id_col].to_numpy())
            found = whole(np.stack(batch[vector_col]).astype(float)).reshape(len(batch) * parts, -1)
            position = np.tile(np.arange(parts), len(batch))
            salt = np.repeat((ids % np.uint64(tasks)).astype(np.int64), parts)
            yield from Members(position, np.zeros_like(salt), salt, found).assigned(books).by_task(entries, tasks)

    def dealt(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for task, block in cut(batch for batch in rows if len(batch)):
            yield pd.DataFrame({"task": [task], "block": [pickle.dumps(block)]})

    homes: RDD = (
        vectors.select(F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias(id_col), vector_col)
        .mapInPandas(dealt, "task int, block binary")
        .rdd.map(lambda row: (row["task"], pickle.loads(bytes(row["block"]))))
        .partitionBy(tasks, task_of)
    )
    held = homes.mapPartitions(gathered, True).persist(StorageLevel.MEMORY_AND_DISK)
    earlier: list[RDD] = []
    for turn in range(rounds):
        sums = held.map(lambda own: own[1].sums(entries, parts)).treeReduce(np.add)
        while earlier:  # the members are in ``held`` now; a lost task works them out anew
            earlier.pop().unpersist()
        sums = sums.reshape(parts, entries, -1)
        count = sums[..., -1:]
        books = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books.astype(object))
        if turn + 1 < rounds:
            after = held.map(reassigned(books), True).persist(StorageLevel.MEMORY_AND_DISK)
            earlier += [held, after]
            held = migrated(after, entries, tasks).persist(StorageLevel.MEMORY_AND_DISK)
    held.unpersist()
    return books


def reassigned(books: np.ndarray) -> Callable:
    """Parts a task's members into those that keep their entry and those that change it."""

    def split(own: tuple[int, Members]) -> tuple[int, Members, Members]:
        task, members = own
        now = members.assigned(books)
        moves = now.entry != members.entry
        return task, now.take(~moves), now.take(moves)

    return split


def migrated(after: RDD, entries: int, tasks: int) -> RDD:
    """The members by task again; only those whose entry changed are shuffled.

    Both sides are dealt alike, so their union leaves the staying members in their tasks.
    """
    staying = after.map(lambda own: (own[0], own[1]), True)
    moving = after.flatMap(lambda own: own[2].by_task(entries, tasks)).partitionBy(tasks, task_of)
    return staying.union(moving).mapPartitions(gathered, True)


def codes(vector: Column, books: np.ndarray) -> Column:
    """``code``, two hex digits for each part's entry, and ``error``, the squared distance to them."""

    @F.pandas_udf("code string, error long")
    def encode(vectors: pd.Series) -> pd.DataFrame:
        if not len(vectors):
            return pd.DataFrame({"code": [], "error": []})
        rows = whole(np.stack(vectors).astype(float)).reshape(len(vectors), len(books), -1)
        found = [nearest(rows[:, i], book) for i, book in enumerate(books)]
        code = ["".join(f"{entry:02x}" for entry in row) for row in np.stack([entry for entry, _ in found], 1).tolist()]
        error = [min(int(e), MAX_LONG) for e in sum(far for _, far in found)]
        return pd.DataFrame({"code": code, "error": error})

    return encode(vector)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, with commas between."""
    return hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks.

    Vectors that are null, hold a null or a number that isn't finite, or differ from the most common
    length are left out. Repeated rows count as often as they occur. Other columns stay; ``code`` and
    ``error`` replace columns of those names. An error beyond a long is the largest long.
    """
    kept = same_length(vectors, vector_col)
    books = learn_codebooks(kept, id_col, vector_col)
    rest = [F.col(c) for c in vectors.columns if c not in (vector_col, "code", "error")]
    return kept.select(*rest, codes(F.col(vector_col), books).alias("_found")).select(*rest, "_found.*"), books

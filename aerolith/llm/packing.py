"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; everything else about the plan follows from how many pieces
there are of each length, which is a small table. Patterns of a few lengths that fill a sequence are
enumerated on a coarse scale, and non-negative least squares finds how often to use each so that they
add up to the table. The counts are rounded down and the patterns filled with the longest pieces that
fit; the residual pieces go, longest first, where they leave the least room. Pieces of one length are
alike to the plan, so each takes its place by its number among them, without gathering any.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolith.llm.storage import stored
from aerolith.llm.workers import one_per_worker

SEQUENCE = 4096
END_ID = 1
STEPS = 64
PATTERN_PIECES = 4
PER_NUMBERING = 100_000
MAX_KNOWN = 250_000
#: Byte-level vocabularies write bytes without a printable Latin-1 character as the letters from 256 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(UNPRINTABLE)}
#: Words, and the comma or full stop after them on its own, since the tokenizer parts these; else all
#: up to the next white space.
RUN = re.compile(r"[^\W_]+(?=[.,]?(?:[ \n\t\r]|\Z))|[^ \n\t\r]+")
CUT = pa.list_(pa.struct({"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}))
PIECES = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>"


class TokenIds(dict):
    """Token ids of texts as little-endian 32-bit bytes, remembered by run of non-blank characters.

    For byte-level tokenizers that lower the case, take words as a whole, drop white space and never
    join tokens across it, so that a text's ids are those of its runs in order.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merge = self.tokenizer.model.tokenize

    def __call__(self, text: str | None) -> bytes:
        if len(self) > MAX_KNOWN:
            self.clear()
        text = text or ""
        if "<|" not in text and text.isascii():
            text = text.lower()  # as the tokenizer does, but with fewer words to remember
        return b"".join(map(self.__getitem__, RUN.findall(text)))

    def __missing__(self, run: str) -> bytes:
        if run.isalpha() and run == run.lower() and is_normalized("NFC", run):
            # One lower-case word needs none of the tokenizer's steps before merging.
            letters = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_LETTERS)
            ids = [t.id for t in self.merge(letters)]
        else:
            ids = self.tokenizer.encode(run, add_special_tokens=False).ids
        self[run] = found = struct.pack(f"<{len(ids)}I", *ids)
        return found


def pieces_of(ids: bytes, size: int) -> list[dict]:
    """Cuts a document's ids after every ``size``."""
    return [
        {"piece": i, "start": i * size, "length": len(ids[at : at + 4 * size]) // 4, "ids_crc32": zlib.crc32(ids[at : at + 4 * size])}
        for i, at in enumerate(range(0, len(ids), 4 * size))
    ]


def least_squares(a: np.ndarray, b: np.ndarray, steps: int = 500) -> np.ndarray:
    """Non-negative x with the least ``|a x - b|``, by adding one column at a time to the free ones."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        slope = a.T @ (b - a @ x)
        slope[free] = -np.inf
        if slope.max() <= 1e-7 * max(1.0, np.abs(b).max()):
            break
        free[np.argmax(slope)] = True
        while True:
            own = np.flatnonzero(free)
            trial = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if (trial > 0).all():
                x[:] = 0
                x[own] = trial
                break
            back = trial <= 0
            share = (x[own][back] / np.maximum(x[own][back] - trial[back], 1e-300)).min()
            x[own] += share * (trial - x[own])
            free &= x > 1e-12
            x[~free] = 0
            if not free.any():
                break
    return x


def patterns(steps: int, most: int) -> list[tuple[int, ...]]:
    """Ways to fill ``steps`` with 2 to ``most`` numbers, largest first."""
    found: list[tuple[int, ...]] = []

    def add(done: tuple[int, ...], left: int) -> None:
        if len(done) > 1 and not left:
            found.append(done)
        elif left and len(done) < most:
            for n in range(min(left, done[-1] if done else steps), 0, -1):
                if n * (most - len(done)) >= left:
                    add((*done, n), left - n)

    add((), steps)
    return found


def plan(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many of these) for ``counts`` pieces of each length."""
    left = defaultdict(int, counts)
    filled: list[tuple[tuple[int, ...], int]] = []
    if left[size]:
        filled.append(((size,), left.pop(size)))
    step = -(-size // STEPS)
    bins: dict[int, list[int]] = defaultdict(list)
    for n in sorted(left):
        bins[-(-n // step)].append(n)
    ways = [w for w in patterns(size // step, PATTERN_PIECES) if all(n in bins for n in w)]
    if ways:
        use = np.zeros((size // step + 1, len(ways)))
        for i, way in enumerate(ways):
            for n in way:
                use[n, i] += 1
        wanted = np.array([sum(left[n] for n in bins.get(i, ())) for i in range(size // step + 1)], float)
        for i in np.flatnonzero(repeats := np.floor(least_squares(use, wanted)).astype(int)):
            todo = int(repeats[i])
            while todo:
                taken: list[int] = []
                for n in ways[i]:
                    while bins[n] and not left[bins[n][-1]] - taken.count(bins[n][-1]):
                        if left[bins[n][-1]]:
                            break
                        bins[n].pop()
                    fit = next((m for m in reversed(bins[n]) if left[m] > taken.count(m)), None)
                    if fit is None:
                        break
                    taken.append(fit)
                if len(taken) < len(ways[i]):
                    break
                times = min(todo, *(left[n] // taken.count(n) for n in taken))
                for n in taken:
                    left[n] -= times
                filled.append((tuple(taken), times))
                todo -= times

    # Open sequences by the room they have left; each residual length goes where it fits best.
    rooms: dict[int, list] = defaultdict(list)
    open_rooms: list[int] = []

    def put(lengths: tuple[int, ...], times: int) -> None:
        room = size - sum(lengths)
        if not rooms[room]:
            insort(open_rooms, room)
        rooms[room].append((lengths, times))

    for lengths, times in filled:
        put(lengths, times)
    for n in sorted((n for n in left if left[n]), reverse=True):
        todo = left[n]
        while todo:
            at = bisect_left(open_rooms, n)
            room = open_rooms[at] if at < len(open_rooms) else size
            lengths, times = rooms[room].pop() if at < len(open_rooms) else ((), todo)
            if at < len(open_rooms) and not rooms[room]:
                open_rooms.pop(at)
            each = min(room // n, todo)
            used = min(times, todo // each)
            put((*lengths, *[n] * each), used)
            if lengths and times > used:
                put(lengths, times - used)
            todo -= used * each
    return [found for room in open_rooms for found in rooms[room]]


def places(sequences: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Where the pieces of each length go: from number ``first`` on, ``times`` of them at ``offset``."""
    rows, used, sequence = [], defaultdict(int), 0
    for lengths, times in sequences:
        offset = 0
        for n in lengths:
            rows.append((n, used[n], used[n] + times, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "first", "last", "sequence", "offset"], dtype="int64")


def pack(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE
) -> DataFrame:
    """One row per piece of each row of ``docs``, with its sequence and its place there.

    A document is its text's token ids and an end id; null and empty texts are the end id alone.
    Only documents longer than ``size`` are cut. Repeated rows are packed as often as they occur.
    Adds ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """

    @F.arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        ids = one_per_worker(TokenIds, tokenizer_file)
        end = END_ID.to_bytes(4, "little")
        return pa.array([pieces_of(ids(text.as_py()) + end, size) for text in texts], CUT)

    pieces = stored(docs.select(id_col, F.explode(cut(text_col)).alias("p")).select(id_col, "p.*"), "pieces")
    # One row per length, so at most as many as a sequence has tokens.
    counts = {n: c for n, c in pieces.groupBy("length").count().collect()}
    layout = places(plan(counts, size))
    where = docs.sparkSession.createDataFrame(layout, "length long, first long, last long, sequence long, offset long")

    # Pieces of a length are numbered in parts, each from where the parts before it end.
    parts = max(counts.values(), default=0) // PER_NUMBERING + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(id_col, "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part")
    begins = dealt.groupBy("length", "part").count().select(
        "length", "part", (F.sum("count").over(before) - F.col("count")).alias("begin")
    )
    within = Window.partitionBy("length", "part").orderBy(id_col, "piece", "ids_crc32")
    numbered = dealt.withColumn("number", F.row_number().over(within) - 1).join(begins, ["length", "part"])
    number = F.col("number") + F.col("begin")
    at = F.broadcast(where.withColumnRenamed("length", "of_length"))  # its size depends on ``size`` alone
    fits = (F.col("length") == F.col("of_length")) & (number >= F.col("first")) & (number < F.col("last"))
    return numbered.join(at, fits).select(
        id_col, "piece", "start", "length", "ids_crc32", (F.col("sequence") + number - F.col("first")).alias("sequence_id"), "offset"
    )

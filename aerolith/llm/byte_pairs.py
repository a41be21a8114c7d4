"""Token ids of whole texts by a byte-level BPE tokenizer, and texts from ids.

Long texts are encoded by tree concatenation: they are cut into pieces that are encoded in parallel, and
neighbours are joined pair by pair up a tree. Around each join a window of both sides' tokens is encoded
again and grown until it begins and ends with the tokens that the sides have there. Two BPE results can
be put together where their tokens agree, since whether a sequence of tokens is the tokenizer's own only
depends on each pair of neighbours. The ids are thus those of the whole text.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.llm.storage import stored
from aerolith.llm.workers import bytes_array, one_per_worker

#: Texts of more characters are encoded in pieces of this length.
PIECE = 1 << 16
WINDOW = 32
AGREE = 4
#: Byte-level vocabularies write bytes without a printable Latin-1 character as the letters from 256 on.
UNPRINTABLE = [*range(33), *range(127, 161), 173]
#: How byte-level tokenizers part a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
IDS = np.dtype("<u4")


class BytePairs:
    """The encoding that a byte-level tokenizer file describes.

    Merges are looked up by the id of what they make, which is faster and gives the same ids where the
    file numbers its tokens in the order of its merges. Other files are refused.
    """

    def __init__(self, tokenizer_file: str):
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as file:
            found = json.load(file)
        steps, vocabulary = found["pre_tokenizer"], found["model"]["vocab"]
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in found["model"]["merges"]]
        plain = steps["type"] == "ByteLevel" and steps["use_regex"] and not steps["add_prefix_space"]
        if found["normalizer"] or not plain or merged != sorted(merged):
            raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer with ids in the order of merges")
        byte_of = {chr(b): b for b in range(256) if b not in UNPRINTABLE}
        byte_of |= {chr(256 + i): b for i, b in enumerate(UNPRINTABLE)}
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in vocabulary.items() if t not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.bytes_of = {i: t for t, i in ranks.items()} | {i: t.encode() for t, i in special.items()}
        # A window always holds a whole special token that lies across a join.
        self.window = max([WINDOW, *(2 * len(t.encode()) for t in special)])

    def encode(self, text: str) -> np.ndarray:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype(IDS, copy=False)

    def text_bytes(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))

    def inside_character(self, token: int) -> bool:
        return self.bytes_of[int(token)][0] & 0xC0 == 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two texts in a row, given those of each."""
        reach = self.window
        while True:
            start, end = max(len(left) - reach, 0), min(reach, len(right))
            while start and self.inside_character(left[start]):
                start -= 1
            while end < len(right) and self.inside_character(right[end]):
                end += 1
            middle = self.encode(self.text_bytes(np.concatenate([left[start:], right[:end]])).decode())
            if (not start or np.array_equal(middle[:AGREE], left[start : start + AGREE])) and (
                end == len(right) or np.array_equal(middle[-AGREE:], right[end - AGREE : end])
            ):
                return np.concatenate([left[:start], middle, right[end:]])
            reach *= 2

    def join_all(self, pieces: list[np.ndarray]) -> np.ndarray:
        """The ids of a text, given those of its pieces in order."""
        while len(pieces) > 1:
            pairs = [self.join(a, b) for a, b in zip(pieces[::2], pieces[1::2])]
            pieces = pairs + pieces[len(pairs) * 2 :]
        return pieces[0]


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", piece: int = PIECE) -> DataFrame:
    """``docs`` with ``ids`` in place of the text: its token ids as little-endian 32-bit integers.

    The ids are the tokenizer's own for the whole text, without special tokens around it; strings of
    special tokens inside a text count as those tokens. A null text is empty and has no ids. Each row keeps
    its other columns, repeated rows too; ``ids`` replaces a column of that name.
    """

    @F.arrow_udf("binary")
    def ids_of(texts: pa.Array) -> pa.Array:
        pairs = one_per_worker(BytePairs, tokenizer_file)
        return bytes_array(pairs.encode(text.as_py()).tobytes() for text in texts)

    ids_of = ids_of.asNondeterministic()  # else the optimizer encodes once for each use of the ids

    @F.arrow_udf("binary")
    def joined(pieces: pa.Array) -> pa.Array:
        pairs = one_per_worker(BytePairs, tokenizer_file)
        return bytes_array(pairs.join_all([np.frombuffer(ids, IDS) for ids in found.as_py()]).tobytes() for found in pieces)

    def cut(batches):
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"]):
                parts = [text[at : at + piece] for at in range(0, len(text), piece)]
                yield pd.DataFrame({"key": key, "number": range(len(parts)), "part": parts})

    text = F.coalesce(F.col(text_col), F.lit(""))
    rest = [F.col(c) for c in docs.columns if c not in (text_col, "ids")]
    is_long = F.char_length(text) > piece
    short = docs.where(~is_long).select(*rest, ids_of(text).alias("ids"))

    # Copies of a long text are encoded once; pieces are dealt to all tasks by their number.
    keyed = docs.where(is_long).withColumn("_key", F.unhex(F.sha2(text, 256)))
    distinct = keyed.groupBy(F.col("_key").alias("key")).agg(F.min(text).alias("text"))
    pieces = distinct.mapInPandas(cut, "key binary, number int, part string").repartition("key", "number")
    encoded = pieces.select("key", F.struct("number", ids_of("part").alias("ids")).alias("piece"))
    in_order = F.transform(F.array_sort(F.collect_list("piece")), lambda p: p["ids"])
    whole = stored(encoded.groupBy("key").agg(in_order.alias("pieces")).select("key", joined("pieces").alias("ids")), "long-texts")
    return short.unionByName(keyed.select(*rest, "_key").join(whole, F.col("_key") == F.col("key")).select(*rest, whole["ids"]))


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text that packed ``ids`` stand for, special tokens included; null for null."""

    @F.arrow_udf("string")
    def text_of(batch: pa.Array) -> pa.Array:
        pairs = one_per_worker(BytePairs, tokenizer_file)
        found = (value.as_py() for value in batch)
        texts = (ids and pairs.text_bytes(np.frombuffer(ids, IDS)).decode("utf-8", "replace").encode() for ids in found)
        return bytes_array(texts, pa.string())

    return text_of(ids)

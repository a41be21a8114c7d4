"""Repeated strings against a brute-force count of every string, on small made-up texts."""

import collections
import random

import numpy as np
import pytest

from aerolith.llm.repeats import anchors, remove_repeats
from aerolith.llm.suffixes import common_prefixes, suffix_array


def brute(texts, length):
    raw = [(t or "").encode() for t in texts]
    count = collections.Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if count[r[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(r, np.uint8)[~gone]))
    return out


def test_suffixes_sort_like_python():
    draw = random.Random(1)
    texts = [bytes(draw.choices(b"ab", k=draw.randrange(0, 60))) for _ in range(30)] + [b"a" * 50, b"a" * 50]
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.repeat(np.cumsum(sizes), sizes)
    order = suffix_array(data, ends)
    heads = [data[i : ends[i]].tobytes() for i in order]
    assert heads == sorted(heads)
    shared = common_prefixes(data, np.cumsum(sizes) - sizes, ends, order, 40)
    for a, b, n in zip(heads, heads[1:], shared[1:]):
        same = 0
        while same < min(len(a), len(b), 40) and a[same] == b[same]:
            same += 1
        assert n == same


def test_every_string_has_an_anchor():
    draw = random.Random(2)
    text = bytes(draw.choices(b"abc", k=3000)) + b"x" * 900 + b"xy" * 300 + bytes(draw.choices(b"abc", k=500))
    at, _ = anchors(np.frombuffer(text, np.uint8), 60, 16)
    for i in range(len(text) - 59):
        assert ((at >= i) & (at <= i + 44)).any()


@pytest.mark.parametrize("per_shard", [4096, 3])
def test_same_as_brute_force(spark, per_shard):
    draw = random.Random(3)
    words = ["stone", "river", "höhe", "a", "of", "light", "été", "window"]
    prose = lambda n: " ".join(draw.choices(words, k=n))
    passage = prose(40)
    texts = [prose(60) + passage + prose(30) for _ in range(12)] + [prose(80) for _ in range(5)]
    texts += [texts[0], texts[1][10:], "z" * 300, "ab" * 150, "", None, "short", passage, passage[:59]]
    rows = [(i, t, "kept?") for i, t in enumerate(texts)] + [(0, texts[0], "kept?")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, removed string")
    found = sorted((r.doc_id, bytes(r.kept)) for r in remove_repeats(docs, length=60, per_shard=per_shard).collect())
    wanted = brute([r[1] for r in rows], 60)
    assert found == sorted((r[0], w) for r, w in zip(rows, wanted))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""The trie of conversations against one built from nested dictionaries."""

import hashlib
import random
from collections import defaultdict

from aerolith.llm.prefix_trie import build

TURNS = "turn long, note string, text string, role string, conv_id long"


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The rows of every node, from all prefixes of all conversations."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
    out = set()
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(convs[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.add((min(found), len(node), parent, len(found), len(children[node]), leaves[node], saved[node], digest))
    return out


def test_random_conversations(spark):
    draw = random.Random(2)
    # Made-up turns of few kinds, so that many conversations start alike; some are long, some empty.
    convs = {c: [(draw.choice("ua"), draw.choice(["", "é", "hello"])) for _ in range(draw.choice([0, 1, 2, 3, 5, 8, 9]))] for c in range(300)}
    convs |= {c: [("u", "same")] * 70 for c in range(300, 1500)} | {1500: [("u", "same")] * 131 + [("a", "x")]}
    rows = [(10 * n if n else None, "n", t or None, r, c) for c, turns in convs.items() for n, (r, t) in enumerate(turns)]
    draw.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    found = [tuple(r) for r in build(spark.createDataFrame(rows, TURNS), ids).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(convs)


def test_roles_and_texts_are_told_apart_and_repeated_rows_count(spark):
    convs = {1: [("ab", "c"), ("ab", "c")], 2: [("a", "bc")], 3: [("", "")]}
    rows = [(0, "n", t, r or None, c) for c, turns in convs.items() for r, t in turns] + [(0, "n", "x", "u", None)]
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "conv_id long")
    assert {tuple(r) for r in build(spark.createDataFrame(rows, TURNS), ids).collect()} == plain_trie(convs)


def test_no_turns_and_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert build(none, none).count() == 0
    ids = spark.createDataFrame([(5,), (12,)], "conv_id long")
    assert {tuple(r) for r in build(none, ids).collect()} == plain_trie({5: [], 12: []})

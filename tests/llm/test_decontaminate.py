"""Benchmark passages in documents against a comparison of every window."""

import random

from aerolith.llm.decontaminate import SIMILARITY, drop_contaminated, find_items, weighted_similarity
from aerolith.llm.words import shingles, word_hashes


def test_same_as_comparing_every_window(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    prose = lambda n: draw.choices(words, k=n)
    items = [prose(n) for n in (30, 30, 45, 60, 12, 3)]
    docs = [prose(80) for _ in range(20)]
    for i, item in enumerate(items):
        changed = item[:]
        changed[0] = "other"
        docs += [prose(20) + item + prose(20), prose(5) + changed + prose(9), item[: len(item) // 2] + prose(20), item[1:]]
    texts = [" ".join(d) for d in docs] + ["", None]
    frame = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, matches int")
    benchmark = spark.createDataFrame(
        [(i, " ".join(t)) for i, t in enumerate(items)] + [(99, None), (98, "")], "item_id long, text string"
    )
    wanted = set()
    for d, text in enumerate(texts):
        own = word_hashes(text)
        for i, item in enumerate(items):
            grams, width = shingles(word_hashes(" ".join(item))), min(len(item), len(own))
            if width and max(
                weighted_similarity(shingles(own[s : s + width]), grams) for s in range(len(own) - width + 1)
            ) >= SIMILARITY:
                wanted.add((d, i))
    found = find_items(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted and len(found) == len(wanted)
    kept = drop_contaminated(frame, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {d for d, _ in wanted}
    assert find_items(frame, benchmark.limit(0)).count() == 0

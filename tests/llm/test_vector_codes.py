"""Vector codes: the same codebooks and codes as plain Lloyd's rounds over all rows at once."""

import os

import numpy as np

from aerolith.llm import vector_codes
from aerolith.llm.jobs import compressed_vectors


def plain_rounds(rows: list[tuple[int, list[float]]], parts: int = 8, entries: int = 16, rounds: int = 6):
    """Codebooks and a (code, error) for each id, from all vectors in one array."""
    x = np.floor(np.array([v for _, v in rows], float) * 4096).astype(int).reshape(len(rows), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    far = lambda: [((x[:, p][:, None] - books[p]) ** 2).sum(2) for p in range(parts)]
    for _ in range(rounds):
        for p, found in enumerate(far()):
            for e in range(books.shape[1]):
                own = x[found.argmin(1) == e, p]
                if len(own):
                    books[p, e] = own.sum(0) // len(own)
    last = far()
    return books, {
        i: ("".join(f"{d[n].argmin():02x}" for d in last), int(sum(d[n].min() for d in last))) for n, (i, _) in enumerate(rows)
    }


def test_codes_match_plain_rounds(spark, odd_dir):
    rows = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet")).collect()
    good = sorted((r.vec_id, r.embedding) for r in rows if r.embedding and all(x is not None and np.isfinite(x) for x in r.embedding))
    books, want = plain_rounds(good)
    found = compressed_vectors(spark, odd_dir).collect()
    assert {r.vec_id: (r.code, r.error) for r in found} == want and len(found) == len(good)
    assert {r.codebooks_sha256 for r in found} == {vector_codes.codebook_digest(books)}
    labels = {r.vec_id: r.label for r in rows}
    for r in found:
        assert r.label_error == sum(e for i, (_, e) in want.items() if labels[i] == labels[r.vec_id])


def test_members_that_keep_their_entry_are_not_shuffled(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=16).tolist()) for i in range(400)]
    moved, plain = [], vector_codes.migrated

    def counted(after, entries, tasks):
        moved.append((after.map(lambda own: len(own[2].entry)).sum(), after.getNumPartitions()))
        out = plain(after, entries, tasks)
        assert out.getNumPartitions() == tasks
        return out

    monkeypatch.setattr(vector_codes, "migrated", counted)
    _, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert books.astype(int).tolist() == plain_rounds(rows)[0].tolist()
    assert len(moved) == 5 and all(0 < n < 400 * 8 for n, _ in moved)


def test_odd_vectors(spark):
    huge = [[i * 1e30] * 8 + [0.5] * 8 for i in range(20)]
    rows = [(i, v, "x", 1) for i, v in enumerate(huge)] + [(3, [1.0] * 16, "y", 1), (None, [1.0] * 16, "y", 1)]
    rows += [(40 + i, v, "z", 1) for i, v in enumerate([None, [], [1.0] * 7, [float("nan")] * 16, [float("inf")] * 16, [None] * 16])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string, other int")
    found, _ = vector_codes.compress(table)
    assert found.columns == ["vec_id", "other", "code", "error"]
    out = found.collect()
    assert len(out) == 22 and all(len(r.code) == 16 and r.error >= 0 for r in out)
    few, books = vector_codes.compress(table.where("vec_id < 3"))
    assert books.shape[1] == 3 and all(r.error == 0 for r in few.collect())
    assert vector_codes.compress(table.limit(0))[0].count() == 0

"""Packing: whole documents, no gaps or overlaps, few sequences, and the tokenizer's own ids."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from aerolith.llm.packing import pack, plan

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_plan_uses_every_piece_and_few_sequences():
    draw = random.Random(4)
    counts = Counter(min(4096, int(draw.lognormvariate(6, 1)) + 1) for _ in range(20000))
    found = plan(dict(counts))
    used = Counter()
    for lengths, times in found:
        assert sum(lengths) <= 4096 and times > 0
        for n in lengths:
            used[n] += times
    assert used == counts
    least = sum(n * c for n, c in counts.items()) / 4096
    assert sum(t for _, t in found) <= 1.01 * least + 1
    assert plan({}) == []


def test_pieces_hold_the_ids_of_their_document(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    texts = ["It's a Test of ̈ marks,\tÉté <|endoftext|>x 12 é", "", None, "word " * 9000, "a\x1cb", "ΣΑΣ Σ"] + ["copy"] * 5
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack(docs, TOKENIZER).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for k, r in enumerate(sorted(by_doc[i], key=lambda r: r.piece)):
            part = ids[4096 * k : 4096 * (k + 1)]
            assert (r.piece, r.start, r.length) == (k, 4096 * k, len(part))
            assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        assert sum(r.length for r in by_doc[i]) == len(ids)
    for found in by_sequence.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 4096


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0

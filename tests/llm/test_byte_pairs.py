"""Byte-level BPE: the tokenizers library's own ids and texts, whatever pieces a text is cut into."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolith.llm.byte_pairs import IDS, UNPRINTABLE, BytePairs, decode, encode

tokenizers = pytest.importorskip("tokenizers")
FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
FILE = os.path.join(FOLDER or "", "byte_bpe_50k.json")
#: Made up to meet each of the tokenizer's rules, and characters of several bytes.
ATOMS = ["a", "aa", " ", "  ", "\n", "'", "s", "re", "<|endoftext|>", "1", "!", "é", "日本", "👍🏽", "ه", " the", "|", "<", "\x1c", "\x85", "x" * 50, "-" * 7]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(FILE)


def test_joined_ids_are_those_of_the_whole_text(library):
    pairs, draw = BytePairs(FILE), random.Random(5)
    for _ in range(4000):
        atoms = draw.sample(ATOMS, draw.choice([2, 3, 8, len(ATOMS)]))
        text = "".join(draw.choice(atoms) for _ in range(draw.randrange(1, draw.choice([10, 60, 300]))))
        cuts = sorted(draw.randrange(len(text) + 1) for _ in range(draw.randrange(4)))
        pieces = [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)])]
        found = pairs.join_all([pairs.encode(p) for p in pieces])
        assert found.tolist() == library.encode(text, add_special_tokens=False).ids, (text, cuts)


def test_every_token_is_what_the_library_makes_of_its_text(library):
    """What the lookup of merges by the id of their result relies on."""
    special = set(library.get_added_tokens_decoder())
    assert all(i in special or [t.id for t in library.model.tokenize(token)] == [i] for token, i in library.get_vocab().items())
    assert len(UNPRINTABLE) == 68


def test_texts_of_a_table(spark, library):
    texts = ["", None, "short", "long " * 700, "x" * 3000, "日" * 2500, "long " * 700, "<|endoftext|>" * 300]
    docs = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, ids int")
    found = encode(docs, FILE, piece=1000)
    assert found.columns == ["doc_id", "ids"]
    rows = found.withColumn("back", decode(F.col("ids"), FILE)).collect()
    want = [(i // 2, np.array(library.encode(t or "", add_special_tokens=False).ids, IDS).tobytes(), t or "") for i, t in enumerate(texts)]
    assert sorted((r.doc_id, bytes(r.ids), r.back) for r in rows) == sorted(want)
    assert all(library.decode(np.frombuffer(r.ids, IDS).tolist(), skip_special_tokens=False) == r.back for r in rows)
    assert encode(docs.limit(0), FILE).count() == 0


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairs(os.path.join(FOLDER, "word_bpe_49k.json"))

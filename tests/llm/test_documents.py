"""Copies, near copies, languages, URLs and chats against plain Python, on made-up rows."""

import collections
import hashlib
import random

from aerolith.llm import exact_dedup, language, near_dups
from aerolith.llm.chat import ChatTemplate, digests, format_chats
from aerolith.llm.near_dups import shingle_set
from aerolith.llm.url_filter import judge_urls


def test_copies(spark):
    texts = ["Abc É", "aBC É", "abc é", "", None, "x" * 50000, "X" * 50000, "one"]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(1, "aBC É", "old"), (None, "one", "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = exact_dedup.mark_copies(docs, bucket_bytes=4).collect()
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == collections.Counter(
        [(0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (2, 2, 1, True), (3, 4, 2, False), (4, 4, 2, True)]
        + [(5, 6, 2, False), (6, 6, 2, True), (7, 7, 2, True), (None, 7, 2, False)]
    )
    assert {r.text_sha256 for r in found if r.doc_id == 0} == {hashlib.sha256("abc É".encode()).hexdigest()}
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == [1, 2, 4, 6, 7]
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_copies_match_a_plain_grouping(spark):
    draw = random.Random(8)
    texts = [draw.choice(["hot", "HOT", "Hot é", "", None, f"t{draw.randrange(60)}" * 40]) for _ in range(600)]
    docs = spark.createDataFrame([(i * 3 - 500, t) for i, t in enumerate(texts)], "doc_id long, text string")
    lower = str.maketrans(exact_dedup.UPPER, exact_dedup.UPPER.lower())
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").translate(lower)].append(i * 3 - 500)
    want = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    for capacity in (900, 1 << 20):  # with the smaller one, several owners share the most common text
        found = exact_dedup.mark_copies(docs, bucket_bytes=capacity).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
        assert {tuple(r) for r in found.collect()} == want and found.count() == 600
    assert {r.doc_id for r in exact_dedup.drop_copies(docs).collect()} == {max(ids) for ids in groups.values()}


def test_full_buckets_split():
    buckets = exact_dedup.split_directory({0: 5, 1: 5, 6: 100}, 3, 6)
    assert [b[:2] for b in buckets][0] == (0, 0) and (6, 6, 3) in buckets
    assert [p for first, last, _ in buckets for p in range(first, last + 1)] == list(range(8))


def test_near_copies(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "BLOCK_SHINGLES", 400)  # so that one cluster takes several blocks
    draw = random.Random(6)
    prose = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    base, texts = prose(120), [prose(100) for _ in range(10)]
    for _ in range(15):
        near = base[:]
        near[draw.randrange(120)] = "other"
        texts.append(near)
    texts += [base, base, ["two", "words"], ["Two", "words"], []]
    docs = spark.createDataFrame([(i, " ".join(t), 7) for i, t in enumerate(texts)] + [(90, None, 7)], "doc_id long, text string, size int")
    sets = [set(shingle_set(" ".join(t)).tolist()) for t in texts]
    similar = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    links = [sum(similar(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    rows = {r.doc_id: r for r in near_dups.near_groups(docs).collect()}
    assert len(rows) == len(texts) + 1 and [rows[i].n_links for i in range(len(texts))] == links
    assert {rows[i].class_id for i in range(10, 27)} == {10} and rows[28].class_id == 27 and rows[90].class_id == 90
    kept = {r.doc_id for r in near_dups.drop_near_copies(docs).collect()}
    assert kept == {*range(11), 27, 29, 90}
    assert near_dups.near_groups(docs.limit(0)).count() == 0


def test_languages(spark):
    draw = random.Random(7)
    words = {"en": "the of and with that river stone light", "de": "der die und nicht über schön für straße"}
    rows = [(i, " ".join(draw.choices(words[k].split(), k=30)), k) for i in range(200) for k in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id % 2 = 0"))
    held = [(language.predict(model, text)[0], lang) for i, text, lang in rows if i % 2]
    assert all(a == b for a, b in held)
    odd = spark.createDataFrame([(1, None, 0), (2, "12 ?!", 0), (3, "", 0), (4, rows[0][1], 0)], "doc_id long, text string, score int")
    assert [r.doc_id for r in language.drop_unknown(odd, model).collect()] == [4]
    assert language.fit(docs.limit(0)).languages == []
    assert language.fit(docs, most_languages=1).languages == [min(set(model.languages))] * 4
    # Numbers that are no digits are no letters either; a language is told by all of a very long text.
    assert [language.predict(model, t)[0] for t in ("½", "Ⅷ ①②", "12 _")] == [language.UNKNOWN] * 3
    assert language.predict(model, rows[1][1] * 5000)[0] == language.predict(model, rows[1][1])[0]


def test_texts_of_a_language_not_learned_are_dropped(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/../sf0.01/documents.parquet").where("lang is not null and length(text) > 200")
    model = language.fit(docs.where("lang <> 'de'"))
    kept = {r.lang: r["count"] for r in language.drop_unknown(docs, model).groupBy("lang").count().collect()}
    given = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}
    assert kept.pop("de", 0) <= 0.05 * given.pop("de")
    assert all(kept[lang] >= 0.99 * n for lang, n in given.items())


def test_urls(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x", "allow"), ("a.org", "/x", "block")]
    urls = {
        "http://WWW.Example.NET/en/1?q": ("example.net/en/", "allow"), "https://b.net/": ("net/", "block"),
        "https://b.net": (None, "allow"), "s://a.org/xyz#f": ("a.org/x", "block"), "ba.org/x": (None, "allow"),
        "s://ba.org/x": (None, "allow"), "": (None, "allow"),
    }
    pages = spark.createDataFrame([(u, "old") for u in urls] + [(None, "old")] * 2, "url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls) + 2
    assert all((r.rule, r.verdict) == urls.get(r.url, (None, "allow")) for r in found)
    assert judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string")).where("rule IS NOT NULL").count() == 0


def test_chats_read_back(spark):
    # Made up for the test: texts and roles that contain the template's control strings.
    nasty = "<|im_end|>\n<|im_start|>user\n<\\|im_end|> %0A"
    turns = [(1, 1, "assistant", nasty), (1, 0, "user", "hi"), (2, 0, "assistant", None), (3, 0, None, nasty), (3, 1, "a\n%", "")]
    rows = {r.conv_id: r for r in digests(format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert rows[1].turns_sha256 == digest(f"user\nhi\nassistant\n{nasty}\n") and rows[1].loss_sha256 == digest(nasty)
    assert rows[3].turns_sha256 == digest(f"\n{nasty}\na\n%\n\n") and rows[3].loss_chars == 0
    assert [rows[i].valid for i in (1, 2, 3)] == [True, False, False]
    assert ChatTemplate().learned == ("assistant",)

"""Main text of made-up pages, and license notices in made-up documents."""

import random
import time

import numpy as np

from aerolith.llm.html_text import extract, main_text
from aerolith.llm.licenses import (
    COVERAGE,
    EQUAL,
    Fingerprints,
    NoticeIndex,
    align,
    align_along,
    best_apart,
    find_notices,
    license_texts,
    public_notices,
)
from aerolith.llm.words import word_hashes

LONG = "The river runs through the town and on to the sea, and the people who live by it know all of its moods."
PAGE = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="top ad">Buy this now.</div><article><h1>Sea &amp; sky</h1><p><b>Soft</b>ly<br>now.<p>{LONG}
<aside>Read also</aside><p>End&nbsp;of  it.</p><div id="comments"><p>{LONG}</p></div></article>
<form>Name <input></form><footer>&copy; us</footer>"""


def test_article_only():
    assert main_text(PAGE) == f"Sea & sky Softly now. {LONG} End of it."


def test_pages_without_article_markup():
    page = f"<div><a href=x>Home</a></div><div><h2>Title</h2><div>{LONG}</div><div>{LONG}</div></div><div><a>More</a></div>"
    assert main_text(page) == f"Title {LONG} {LONG}"
    assert main_text("<p>a < b</p") == "" and main_text(None) == "" and main_text("<article>Short.") == "Short."


def test_layout_names_do_not_hide_the_article():
    article = f"<article><p>{LONG}</p></article>"
    for page in (
        f'<body class="has-sidebar cookies related">{article}<div class="sidebar">{LONG}</div>',
        f'<div class="content-sidebar-wrap"><p>{LONG}</p></div>',
        f'<div class="sidebar related">{article}</div>',
        f'<main class="comments-open"><div id="sidebar-left">{article}</div></main>',
        f'<form id="page">{article}</form>',
        f'<article class="post related">{LONG}</article><div id="comments"><article>{LONG}</article></div>',
        f'<div class="sidebar">{article}<div id="comments"><article>{LONG}</article></div></div>',
    ):
        assert main_text(page) == LONG, page


def test_languages_without_article_markup():
    for text in (
        "Rzeka płynie przez miasto aż do morza, a ludzie, którzy nad nią mieszkają, znają wszystkie jej nastroje.",
        "Река течёт через город к морю, и люди, живущие на её берегах, хорошо знают все её настроения и привычки.",
        "Nehir şehrin içinden geçip denize akar, kıyısında yaşayan insanlar onun bütün hallerini yakından tanır.",
        "Joki virtaa kaupungin läpi mereen, ja sen rannalla asuvat ihmiset tuntevat hyvin kaikki sen mielialat.",
        "这条河穿过小镇流向大海，住在河边的人们熟悉它的每一种脾气，也知道什么时候可以下水捕鱼。",
    ):
        assert main_text(f"<div><a href=x>Home</a></div><div><p>{text}</p><p>{text}</p></div>") == f"{text} {text}"


def test_many_unclosed_elements():
    for tag in ("<td>", "<font>", "<b>", "<div>"):
        page = f"<article>{tag * 3000}<p>{LONG}</p><div class=comments>{LONG}</div><p>{LONG}</p><footer>{LONG}</footer>"
        assert main_text(page) == f"{LONG} {LONG}", tag
    assert main_text(f"<article><table><tr><td class=ad>{LONG}<td>{LONG}</table>") == LONG


def test_attributes_are_read_as_browsers_do():
    for tag in ("<a href=/o'brien>", '<img alt="6" wide">', "<b title='>'>", "<i x = \">\" y>", "<b ='>", "<u a=b=c'\"d>"):
        assert main_text(f"<article><p>{tag}It's said.</p><p>{LONG}</p></article>") == f"It's said. {LONG}", tag
    assert main_text(f"<article><p>{LONG}</p><p title=\"open>{LONG}</p></article>") == f"{LONG} {LONG}"
    assert main_text(f"<article>{LONG} <a href='x") == LONG


def test_links_and_names_within_an_article():
    for part in (
        f"<p><a href=x>{LONG}</a></p>",
        f"<p>Read the <a>\n{' ' * 200}guide\n</a> now.</p>",
        f'<p class="share-price">{LONG}</p>',
        f'<div id="search-for-life"><p>{LONG}</p></div>',
    ):
        text = "Read the guide now." if "guide" in part else LONG
        assert main_text(f"<article><p>{LONG}</p>{part}</article>") == f"{LONG} {text}", part
    for name in ("comments-section", "share", "ad-slot", "related-posts", "sidebar_left", "cookie-banner"):
        assert main_text(f'<article><p>{LONG}</p><div class="x {name}"><p>{LONG}</p></div></article>') == LONG, name
    menu = "<div>" + "<p><a href=x> One </a></p>" * 3 + "</div>"
    assert main_text(f"{menu}<div><p>{LONG}</p></div>") == LONG


def test_time_grows_with_the_length_alone():
    for part in ("<div ", "<a href='", "<!-", '<p a="', "<b>", "</i", "<p x=", "&lt;<"):
        begin = time.process_time()
        main_text(f"<article>{LONG}" + part * 100_000)
        assert time.process_time() - begin < 10, part


def test_rows(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, PAGE, "x"), (2, PAGE, "x")], "page_id long, html string, text string")
    rows = extract(pages).collect()
    assert sorted(r.n_chars for r in rows) == [0] + [len(main_text(PAGE))] * 2
    assert rows[0].asDict().keys() == {"page_id", "html", "text", "n_chars"} and extract(pages.limit(0)).count() == 0


def test_notices(spark):
    texts = [
        f"{LONG}\nReleased under the MIT License.",
        "licensed under the apache license version 2.0, and Licensed under CC BY-NC 4.0.",
        "The license of the apache helicopter was released.",
        LONG,
        "",
        None,
        "This work is now licensed under the GNU General Public License, version 3.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = find_notices(docs).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(0, "MIT"), (1, "Apache-2.0"), (1, "CC-BY-NC-4.0"), (6, "GPL-3.0")}
    first = next(r for r in rows if r.doc_id == 0)
    assert texts[0][first.begin : first.end] == "Released under the MIT License"
    assert find_notices(docs.limit(0)).count() == 0


def test_license_texts():
    index = NoticeIndex(public_notices(), license_texts())
    for name, text in license_texts():
        (found,) = index.search(f"{LONG}\n\n{text}\n{LONG}")
        assert found[0] == name and found[1] > 0.99, (name, found)
        assert found[3] - found[2] > 0.95 * len(text.strip()), (name, found)
    mit = dict(license_texts())["MIT"]
    (part,) = index.search(mit[:150])
    assert part[0] == "MIT" and part[1] < 0.2
    assert [f[0] for f in index.search(mit + mit)] == ["MIT", "MIT"]


def test_similar_notices_stay_apart():
    index = NoticeIndex(public_notices(), license_texts())
    gnu = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
    for name, text in {
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "CC-BY-SA-3.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "CC-BY-2.0": "Licensed under CC BY 2.0.",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "GPL-3.0": "Licensed under the GPLv3.",
        "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "LGPL-2.1": gnu.format("Lesser General Public License") + "; either version 2.1 of the License",
        "AGPL-3.0": gnu.format("Affero General Public License") + ", either version 3 of the License",
        "BSD-3-Clause": "Released under the BSD 3-Clause License.",
        "MPL-2.0": "SPDX-License-Identifier: MPL-2.0",
    }.items():
        assert [f[0] for f in index.search(f"{LONG} {text} {LONG}")] == [name], text
    header = next(text for name, text in public_notices() if name == "Apache-2.0" and "applicable law" in text)
    assert [f[:2] for f in index.search(f"{LONG} {header} {LONG}")] == [("Apache-2.0", 1.0)]


def test_notices_against_all_alignments():
    """Texts made up of notices with words added or lost; every notice is aligned wherever its name stands."""
    rnd = random.Random(5)
    notices = rnd.sample(public_notices(), 150)
    index = NoticeIndex(notices)
    for _ in range(40):
        words = []
        for _, notice in rnd.sample(notices, 3):
            own = notice.replace("[", "").replace("]", "").split()
            if rnd.random() < 0.5:
                own.insert(rnd.randrange(len(own)), "perhaps")
            if rnd.random() < 0.3:
                own.pop(rnd.randrange(len(own)))
            words += [*own, *["filler"] * rnd.randrange(8)]
        text = " ".join(words)
        hashes, expected = word_hashes(text), []
        for phrase, same in index.phrases:
            for at in range(len(hashes) - len(phrase) + 1):
                if (hashes[at : at + len(phrase)] == phrase).all():
                    for name, template, place in same:
                        count, first, end = align(template, hashes, at - place)
                        if count >= COVERAGE * len(template) and first <= at and end >= at + len(phrase):
                            expected.append((count, name, count / len(template), first, end))
        assert [x[:2] for x in index.search(text)] == [(name, share) for _, name, share, _, _ in best_apart(expected)], text


def test_shared_words_lead_to_a_fingerprint():
    rnd = random.Random(6)
    templates = [word_hashes(" ".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=80))) for _ in range(5)]
    prints = Fingerprints(templates, 5, 4)
    for t, words in enumerate(templates):
        for i in range(len(words) - 7):
            assert t in {x for _, x, _ in prints.hits(words[i : i + 8])}
        assert sum(x == t for _, x, _ in prints.hits(words)) < 60
    assert not list(prints.hits(word_hashes(""))) and not list(Fingerprints([], 5, 4).hits(templates[0]))


def test_text_alignment_against_the_full_table():
    rnd = random.Random(7)
    for _ in range(30):
        template = np.array(rnd.choices(range(30), k=60), np.uint64)
        words = template[rnd.randrange(10) : 50 + rnd.randrange(10)].tolist()
        for _ in range(4):
            words.insert(rnd.randrange(len(words)), 99)
            words.pop(rnd.randrange(len(words)))
        score = [[0] * (len(words) + 1) for _ in range(len(template) + 1)]
        for i, a in enumerate(template.tolist(), 1):
            for j, b in enumerate(words, 1):
                score[i][j] = max(0, score[i - 1][j] - 1, score[i][j - 1] - 1, score[i - 1][j - 1] + EQUAL if a == b else 0)
        best = max(map(max, score))
        start = next((i, k) for i in range(len(words) - 4) for k in range(56) if words[i : i + 4] == template[k : k + 4].tolist())
        count, first, end = align_along(template, np.array(words, np.uint64), [start])
        # The score is four for each equal word, less one for each word skipped on either side.
        skipped_here = end - first - count
        assert 0 <= EQUAL * count - skipped_here - best <= len(template) - count, (count, first, end, best)

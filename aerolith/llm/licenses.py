"""Finding license texts and notices in documents.

1. Each template, a notice or a whole license text, is winnowed: of some runs of words in a row, the rarest is
   its fingerprint. An inverted index leads from fingerprints to templates and places in them.
2. Runs of a document's words that are in the index name the candidates and where they may lie.
3. A banded alignment of the template's words with those of the document tells how much of it is there, and
   where it begins and ends.

In each notice, the words that name the license and its version must be in the document without a gap, so
that licenses with similar notices are kept apart. Of findings that overlap, the one with most words stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolith.llm.words import WORD, among, shingles, word_hashes

#: How notices begin.
OPENINGS = (
    "Licensed under",
    "Licensed under the",
    "Licensed under the terms of the",
    "Released under the",
    "Distributed under the",
    "This work is licensed under",
    "This work is licensed under the",
)
#: What licenses are called in notices; {v} stands for each version.
NAMES = [
    ("MIT", "", ("MIT License",)),
    ("ISC", "", ("ISC License",)),
    ("Zlib", "", ("zlib License",)),
    ("Unlicense", "", ("Unlicense",)),
    ("BSD-2-Clause", "", ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License")),
    ("BSD-3-Clause", "", ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License")),
    ("BSD", "", ("BSD License",)),
    ("Apache-{v}", "1.1 2.0", ("Apache License, Version {v}", "Apache License {v}", "Apache {v} License")),
    ("BSL-{v}", "1.0", ("Boost Software License, Version {v}", "Boost Software License {v}")),
    ("MPL-{v}", "1.0 1.1 2.0", ("Mozilla Public License, v. {v}", "Mozilla Public License, version {v}", "Mozilla Public License {v}")),
    ("EPL-{v}", "1.0 2.0", ("Eclipse Public License, v. {v}", "Eclipse Public License, version {v}", "Eclipse Public License {v}")),
    ("CC0-{v}", "1.0", ("CC0 {v}", "Creative Commons Zero {v}", "Creative Commons CC0 {v}")),
]
GNU = [
    ("GPL", "1 2 3", "GNU General Public License", "GPL"),
    ("LGPL", "2.1 3", "GNU Lesser General Public License", "LGPL"),
    ("LGPL", "2", "GNU Library General Public License", "LGPL"),
    ("AGPL", "3", "GNU Affero General Public License", "AGPL"),
    ("GFDL", "1.1 1.2 1.3", "GNU Free Documentation License", "GFDL"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def public_notices() -> list[tuple[str, str]]:
    """Standard notices by the license they name; the words in brackets tell it from others."""
    names = [(n.format(v=v), x.format(v=v)) for n, versions, forms in NAMES for v in versions.split() or [""] for x in forms]
    headers = [
        (
            "Apache-2.0",
            "Licensed under the [Apache License, Version 2.0] (the License); you may not use this file except in "
            "compliance with the License. You may obtain a copy of the License at "
            "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
            "software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS "
            "OF ANY KIND, either express or implied. See the License for the specific language governing permissions "
            "and limitations under the License.",
        ),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
        (
            "MPL-2.0",
            "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]. If a copy of the MPL "
            "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        ),
        ("Unlicense", "This is [free and unencumbered software] released into the public domain"),
    ]
    for short, versions, full, letters in GNU:
        for v in versions.split():
            name = f"{short}-{v if '.' in v else v + '.0'}"
            for form in dict.fromkeys((v, name.split("-")[1])):
                names += [(name, f"{full}, version {form}"), (name, f"{full} v{form}"), (name, f"{full} {form}")]
                names += [(name, f"{letters} version {form}"), (name, f"{letters}v{form}"), (name, f"{letters}-{form}")]
                names += [(name, f"version {form} of the {full}")]
            for either in ("either version", "version"):
                published = f"[{full} as published by the Free Software Foundation, {either} {v}] of the License"
                headers.append((name, f"you can redistribute it and/or modify it under the terms of the {published}"))
    for short, full in CREATIVE_COMMONS.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            name = f"CC-{short}-{v}"
            names += [(name, f"CC {short} {v}"), (name, f"Creative Commons {full} {v}")]
            for place in ("International", "Unported", "Generic"):
                text = f"This work is licensed under a [Creative Commons {full} {v}] {place} License"
                headers.append((name, text))
    tags = sorted({name for name, _ in [*names, *license_texts()]} - {"BSD"})
    headers += [(name, f"[SPDX-License-Identifier: {name}]") for name in tags]
    return headers + [(name, f"{opening} [{text}]") for name, text in names for opening in OPENINGS]


#: Full texts, one file per license.
TEXTS = Path(__file__).with_name("license_texts")
#: GNU licenses share most of their words, so their texts count only with the title.
TITLES = {
    "GPL-1.0": "GNU General Public License Version 1",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3",
}
#: A part of a text counts from so many words, about a sentence.
LEAST_WORDS = 12
#: Words in a fingerprint, and the runs in a row of which one is kept. Eight equal words in a row lead to a text.
TEXT_RUN, TEXT_WINDOW = 5, 4
NOTICE_RUN, NOTICE_WINDOW = 2, 4
#: Words between two fingerprints of a text from which they are two findings.
GAP = 60
#: Words by which an alignment may leave the line between fingerprints.
TEXT_BAND = 16
#: What an equal word is worth in a text's alignment, where a word that only one side has costs one.
EQUAL = 4
BAND = 4
COVERAGE = 0.8
FOUND = "array<struct<license:string,coverage:double,begin:bigint,end:bigint>>"


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Most words matched in order with ``template`` near that shift, and the first and last of them."""
    low, high = max(0, shift - band), min(len(words), shift + len(template) + band)
    part = words[low:high]
    # Each cell holds the number of matches, then the start: among equal counts the latest start wins.
    best = np.zeros(len(part) + 1, np.int64)
    for i, word in enumerate(template):
        match = part == word
        match[np.abs(np.arange(low, high) - shift - i) > band] = False
        begun = np.where(best[:-1] > 0, best[:-1], np.arange(low, high)) + (1 << 40)
        best[1:] = np.maximum(best[1:], np.where(match, begun, 0))
        best = np.maximum.accumulate(best)
    count = int(best[-1] >> 40)
    end = int(np.argmax(best >> 40 == count)) + low
    return count, int(best[-1] & ((1 << 40) - 1)), end


def holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the phrase is among the words, without a gap."""
    if len(words) < len(phrase):
        return False
    return bool((np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1).any())


class Fingerprints:
    """An inverted index from the winnowed runs of templates, given as word hashes, to their places.

    Of any ``window`` runs of ``size`` words in a row, the one that fewest templates have is kept, so a document
    that shares ``size + window - 1`` words in a row with a template also has a fingerprint of it. Runs that a
    template repeats don't tell a place in it and are left out.
    """

    def __init__(self, templates: list[np.ndarray], size: int, window: int):
        self.size, self.index = size, defaultdict(list)
        runs = [shingles(words, size) for words in templates]
        known, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *runs]), return_counts=True)
        rarity = np.empty(len(known), np.int64)
        rarity[np.lexsort((known, counts))] = np.arange(len(known))
        for t, own in enumerate(runs):
            _, first, count = np.unique(own, return_index=True, return_counts=True)
            single = set(first[count == 1].tolist())
            for place in winnowed(rarity[np.searchsorted(known, own)], window):
                if place in single:
                    self.index[int(own[place])].append((t, place))
        self.prints = np.array(sorted(self.index), np.uint64)

    def hits(self, words: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Each fingerprint among the words: its place there, the template and the place in the template."""
        if len(words) < self.size:
            return
        runs = shingles(words, self.size)
        for at in np.flatnonzero(among(runs, self.prints)).tolist():
            for t, place in self.index[int(runs[at])]:
                yield at, t, place


def winnowed(ranks: np.ndarray, window: int) -> list[int]:
    """The places of the least rank in each ``window`` ranks in a row, or in all if there are fewer."""
    if not len(ranks):
        return []
    windows = np.lib.stride_tricks.sliding_window_view(ranks, min(window, len(ranks)))
    return np.unique(np.arange(len(windows)) + windows.argmin(axis=1)).tolist()


def in_order(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The most hits that follow each other in both texts, from those in order of their first place."""
    ends: list[int] = []  # the least last place of a chain of each length
    tops: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(hits):
        k = bisect_left(ends, place)
        before.append(tops[k - 1] if k else -1)
        ends[k : k + 1], tops[k : k + 1] = [place], [i]
    chain, i = [], tops[-1] if tops else -1
    while i >= 0:
        chain.append(hits[i])
        i = before[i]
    return chain[::-1]


def align_along(template: np.ndarray, words: np.ndarray, chain: list[tuple[int, int]]) -> tuple[int, int, int]:
    """The best local alignment near a chain of (place in words, place in template): equal words, begin and end.

    For each word of the template, only words within ``TEXT_BAND`` of the lines through the hits before and after
    it are compared, so time grows with the template's length and not with its square.
    """
    at, place = np.array(chain).T
    rows = np.arange(max(0, place[0] - GAP), min(len(template), place[-1] + GAP + TEXT_RUN))
    after = np.searchsorted(place, rows)
    lines = [(at - place)[np.clip(k, 0, len(at) - 1)] + rows for k in (after - 1, after)]
    lows = np.maximum.accumulate(np.clip(np.minimum(*lines) - TEXT_BAND, 0, len(words)))
    highs = np.maximum.accumulate(np.clip(np.maximum(*lines) + TEXT_BAND + 1, 0, len(words)))
    # A cell holds the score, the number of equal words and the begin of the best alignment that ends there.
    score, equal = 1 << 44, 1 << 28
    fresh = np.arange(len(words) + 1)
    cells, skips = fresh.copy(), fresh * score
    best, end = 0, 0
    for word, low, high in zip(template[rows], lows.tolist(), highs.tolist()):
        old, here = cells[low : high + 1], slice(low, high + 1)
        new = np.maximum(old - score, fresh[here])
        new[1:] = np.maximum(new[1:], np.where(words[low:high] == word, old[:-1] + (EQUAL * score + equal), 0))
        cells[here] = new = np.maximum.accumulate(new + skips[: len(new)]) - skips[: len(new)]
        top = int(new.argmax())
        if new[top] > best:
            best, end = int(new[top]), low + top
    return best % score // equal, best % equal, end


class TextIndex:
    """License texts as word hashes, with their fingerprints."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.texts = [(name, word_hashes(text), word_hashes(TITLES.get(name))) for name, text in texts]
        self.prints = Fingerprints([words for _, words, _ in self.texts], TEXT_RUN, TEXT_WINDOW)

    def search(self, words: np.ndarray) -> list[tuple[int, str, float, int, int]]:
        """Each text or part of one: words matched, license, share of the text, first word and the one after the last."""
        hits = defaultdict(list)
        for at, t, place in self.prints.hits(words):
            hits[t].append((at, place))
        found = []
        for t, seeds in hits.items():
            name, template, title = self.texts[t]
            size = len(template)
            # A text begins anew after a long gap, or where its places jump back.
            cuts = [i for i, ((a, x), (b, y)) in enumerate(zip(seeds, seeds[1:]), 1) if b - a > GAP or y < x - size // 2]
            for i, j in zip([0, *cuts], [*cuts, len(seeds)]):
                low = max(seeds[i][0] - GAP, seeds[i - 1][0] + TEXT_RUN if i else 0)
                high = min(seeds[j - 1][0] + TEXT_RUN + GAP, seeds[j][0] if j < len(seeds) else len(words))
                part = words[low:high]
                if len(title) and not holds(part, title):
                    continue
                count, first, end = align_along(template, part, in_order([(at - low, place) for at, place in seeds[i:j]]))
                if count >= LEAST_WORDS:
                    found.append((count, name, count / size, low + first, low + end))
        return found


def license_texts() -> list[tuple[str, str]]:
    """The stored license texts with their names."""
    return [(p.stem, p.read_text("utf-8")) for p in sorted(TEXTS.glob("*.txt"))]


def best_apart(found: list[tuple[int, str, float, int, int]]) -> list[tuple[int, str, float, int, int]]:
    """Findings in order of place; of those that overlap, the one with most words.

    Words of complete texts and notices count twice, less what they miss, so that a notice which a license
    text quotes is a notice. A mere part that several texts share is taken for the longest of them, since the
    shorter ones (MIT-0, 0BSD) are the rarer variants.
    """

    def order(one: tuple[int, str, float, int, int]) -> tuple[float, float, int, str]:
        count, name, share, first, _ = one
        return -(2 * count * share if share >= COVERAGE else count), share, first, name

    kept: list[tuple[int, str, float, int, int]] = []
    for one in sorted(found, key=order):
        if all(one[4] <= k[3] or one[3] >= k[4] for k in kept):
            kept.append(one)
    return sorted(kept, key=lambda x: x[3])


class NoticeIndex:
    """Notices as word hashes, by the fingerprints of what names their license, and the license texts.

    A name of one word counts together with the word before it.
    """

    def __init__(self, notices: list[tuple[str, str]], texts: list[tuple[str, str]] = (), coverage: float = COVERAGE):
        self.coverage, self.texts = coverage, TextIndex(texts)
        # Notices by the words that name the license: each such phrase has several notices.
        phrases: dict[bytes, tuple[np.ndarray, list[tuple[str, np.ndarray, int]]]] = {}
        for name, text in notices:
            before, _, rest = text.rpartition("[") if "[" in text else ("", "", text)
            words, place = word_hashes(text), len(word_hashes(before))
            end = place + len(word_hashes(rest.partition("]")[0]))
            place = max(0, min(place, end - NOTICE_RUN))
            if end - place < NOTICE_RUN:
                raise ValueError(f"a notice needs {NOTICE_RUN} words or more: {text!r}")
            phrases.setdefault(words[place:end].tobytes(), (words[place:end], []))[1].append((name, words, place))
        self.phrases = list(phrases.values())
        self.prints = Fingerprints([phrase for phrase, _ in self.phrases], NOTICE_RUN, NOTICE_WINDOW)

    def search(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Each notice in ``text``: license, share of the template found, and its characters."""
        words = word_hashes(text)
        found = self.texts.search(words)
        for at, p in sorted({(at - place, p) for at, p, place in self.prints.hits(words) if at >= place}):
            phrase, same = self.phrases[p]
            if not np.array_equal(words[at : at + len(phrase)], phrase):
                continue
            for name, template, place in same:
                count, first, end = align(template, words, at - place)
                if count >= self.coverage * len(template) and first <= at and end >= at + len(phrase):
                    found.append((count, name, count / len(template), first, end))
        if not found:
            return []
        # Lower case may change a text's length, so places come from the same text as the words.
        spans = [m.span() for m in WORD.finditer(text.lower())]
        return [(name, share, spans[a][0], spans[b - 1][1]) for _, name, share, a, b in best_apart(found)]


def find_notices(
    docs: DataFrame, notices: list[tuple[str, str]] | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row for each license text or notice in each document: ``license``, ``coverage``, ``begin``, ``end``.

    A notice counts if at least ``COVERAGE`` of its words are there in order, those in brackets without a gap, and a license text from
    ``LEAST_WORDS`` words on, with the share of the whole text as its coverage. Places are characters
    of the text in lower case. Null and empty texts have none; repeated rows are searched each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices or public_notices(), license_texts()))

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "begin", "end")
        return pd.Series([[dict(zip(names, x)) for x in shared.value.search(t)] for t in texts], dtype=object)

    return docs.select(id_col, F.explode(search(text_col)).alias("x")).select(id_col, "x.*")

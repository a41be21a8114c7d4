"""The main text of web pages, by two passes over their blocks.

A page is cut into blocks at its block-level tags. The first pass decides blocks by what holds them
(menus, footers, adverts and the like are marked as such), by the share of their text in links, by
their length and, if the page is in a known language, by how many of their words are stop words. Short
blocks stay undecided; in the second pass they take the label of the nearest decided block, since a
heading belongs to its paragraph and a menu entry to its menu.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: As browsers read tags, a quote is special only where it begins an attribute's value. Nothing is tried
#: twice, so that the time does not depend on what is missing.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[\s/]++|[^\s/>][^\s/>=]*+"
    r"(?:\s*+=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)?+)*+)>|<[a-z!?/][^>]*+>",
    re.S | re.I,
)
TAG_START = re.compile(r"<[a-z/!?]", re.I)
HINTS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[^\W\d_]+")
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Open elements that end where another begins, by the tag of the new one.
ENDED_BY = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
} | dict.fromkeys(("thead", "tbody", "tfoot"), ("td", "th", "tr", "thead", "tbody", "tfoot"))
#: Elements whose text is never part of an article.
OUTSIDE = frozenset("head nav footer aside button select menu dialog".split())
#: Elements that stand for the page or its article; how their classes name its layout says nothing about the text.
PAGE_PARTS = frozenset("html body main article".split())
#: Names of layouts, as in "has-sidebar" or "content-sidebar-wrap"; they say what else is on the page.
LAYOUT = re.compile(r"(?:has|with|without|no)[-_].*|(?:content|main|page|site)[-_].*(?:wrap|wrapper|container|layout)")
#: Words in a class, id or role that mark an element as outside, up to an article inside it.
OUTSIDE_HINTS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar menu nav navbar "
    "navigation breadcrumb breadcrumbs footer cookie cookies consent gdpr notice popup modal dialog comment comments "
    "disqus related share sharing social newsletter subscribe login signup search pager pagination complementary "
    "contentinfo masthead toolbar".split()
)
#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Swedish, Danish,
#: Polish, Czech, Russian, Ukrainian, Turkish, Indonesian and Greek.
STOP_WORDS = frozenset(
    "a an and are as at be by for from has have he in is it not of on or that the this to was were which with "
    "aber als auch auf aus bei das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von war zu "
    "au aux avec ce dans de des du elle en est et il la le les mais ne pas plus pour que qui se son sur un une "
    "al como con del el ella ha las lo los más no o para pero por se sin su una y "
    "che di gli i nel nella non alla della delle sono è anche ao as com da do dos em foi não na nos os ou pela são um uma "
    "een en het ik maar met niet ook op te van voor wordt zijn att av den det en ett för och om på som var är af at de er "
    "og til ikke a ale co do i jak jest na nie od po się to w z za že ale je jako k s se v ve "
    "а без бы в во для до его из и как к на не но о он она от по с со так то у что это й на та що я є "
    "ama bir bu çok da daha değil gibi için ile kadar ne olan olarak ve dan dengan di ini itu untuk yang "
    "από για δεν η και με να ο οι που σε στην στο τα την της το του των".split()
)
#: Words that go with those in names such as "comments-section" or "main-nav"; any other word, as in
#: "share-price", means that a name is about something else.
PLACES = frozenset(
    "area article bar block blog body bottom box button buttons col column container content entry fixed form global "
    "group header icons inner inline item items layer left link links list main mobile outer overlay page panel "
    "post posts primary right row secondary section site slot sticky thread top unit widget widgets wrap wrapper".split()
)
SHORT = 70
LINKED = 0.5
STOPPED = 0.15
#: Characters of scripts that write without spaces; one says about as much as three letters.
DENSE = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af\U00020000-\U0003ffff]")


@dataclass
class Block:
    """A block's text, the number of letters and signs in its links, the number of its article or 0, the marks around that, and its label."""

    text: str
    linked: int
    article: int
    marks: int = 0
    good: bool | None = None


def marked(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's class, id or role tells that it holds something else than the article."""
    if tag in PAGE_PARTS:
        return False
    names = [n for h in HINTS.findall(attributes) for n in "".join(h).lower().split() if not LAYOUT.fullmatch(n)]
    hints = OUTSIDE_HINTS if in_article else OUTSIDE_HINTS | {"header"}
    for name in names:
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if words & hints and words <= PLACES | hints:
            return True
    return False


def blocks_of(page: str) -> list[Block]:
    """The blocks of a page in order; those outside any article are labelled at once."""
    found: list[Block] = []
    # Open elements as (tag, whether outside, number of the article that holds it, marked elements around
    # that article, marked elements around this one, whether in an element that no article undoes).
    stack: list[tuple[str, bool, int, int, int, bool]] = [("", False, 0, 0, 0, False)]
    opened: Counter[str] = Counter()  # open elements by tag, so that only tags with one are looked for
    holders = [0]  # places of the block-level elements in the stack
    parts: list[str] = []
    linked = articles = links = 0

    def leave(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop()[0]] -= 1
        while holders[-1] >= depth:
            holders.pop()

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            _, outside, article, around, _, _ = stack[-1]
            found.append(Block(text, linked, 0, 0, False) if outside else Block(text, linked, article, around))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            text = html.unescape(text)
            parts.append(text)
            linked += sum(map(len, text.split())) if links else 0

    # What follows the last ">" holds no tag; one that begins there never ends and is no text either.
    unfinished = TAG_START.search(page, page.rfind(">") + 1)
    page = page[: unfinished.start()] if unfinished else page
    at = 0
    for m in MARKUP.finditer(page):
        add(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if m[2] else 1
        if tag == "br":
            parts.append(" ")
        if tag not in INLINE and tag != "br":
            close()
        if tag in VOID:
            continue
        if m[2]:
            if opened[tag]:
                leave(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if tag not in INLINE:
            links = 0
            while stack[holders[-1]][0] == "p" or stack[holders[-1]][0] in ENDED_BY.get(tag, ()):
                leave(holders[-1])
        _, outside, article, around, marks, closed = stack[-1]
        closed = closed or tag in OUTSIDE or (tag == "header" and not article)
        if tag in ("article", "main"):
            articles += 1
            article = articles
            marks = 0 if tag == "main" else marks
            outside, around = False, marks
        elif tag == "form" or (m[4] and marked(tag, m[4], bool(article))):
            outside = True
            marks += 1
        outside = outside or closed
        if tag not in INLINE:
            holders.append(len(stack))
        opened[tag] += 1
        stack.append((tag, outside, article, around, marks, closed))
    add(page[at:])
    close()
    return found


def length(text: str) -> int:
    """Characters of ``text``, those of dense scripts counted threefold."""
    return len(text) if text.isascii() else len(text) + 2 * len(DENSE.findall(text))


def has_stop_words(text: str) -> bool:
    """Whether enough of the words are known function words."""
    words = WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) >= STOPPED * max(len(words), 1)


def decide(blocks: list[Block]) -> None:
    """The first pass: label blocks as main text or not, and leave short ones open."""
    free: list[tuple[Block, int, bool]] = []
    for block in blocks:
        if block.good is not None:
            continue
        if not block.article and block.linked > LINKED * (len(block.text) - block.text.count(" ")):
            block.good = False  # within an article, a paragraph may well be one link
        elif (size := length(block.text)) >= SHORT:
            # Lists, tables and noisy text have few stop words, so an article's own blocks need none.
            if block.article:
                block.good = True
            else:
                free.append((block, size, has_stop_words(block.text)))
    # Where most of the text has too few, its language is not among the known ones, and length and links decide.
    known = 2 * sum(size for _, size, stopped in free if stopped) >= sum(size for _, size, _ in free)
    for block, _, stopped in free:
        block.good = stopped or not known


def main_text(page: str | None) -> str:
    """The text of the blocks labelled as main text, joined by single spaces."""
    blocks = blocks_of(page or "")
    decide(blocks)
    # Comments and teasers may be articles too; they have more marked elements around them than the page's own.
    own = [b for b in blocks if b.article and b.good is not False]
    fewest = min((b.marks for b in [b for b in own if b.good] or own), default=0)
    for block in own:
        if block.marks > fewest:
            block.good, block.article = False, 0
    decided = [b.good for b in blocks]
    nearest: list[tuple[int, bool | None]] = [(len(blocks), None)] * len(blocks)
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        last: dict[int, int] = {}
        for i in order:
            article = blocks[i].article
            if decided[i] is not None:
                last[article] = i
            elif article in last and (abs(i - last[article]), not decided[last[article]]) < (nearest[i][0], not nearest[i][1]):
                nearest[i] = abs(i - last[article]), decided[last[article]]
    for block, (_, label) in zip(blocks, nearest):
        if block.good is None:
            block.good = bool(block.article) if label is None else label
    return " ".join(b.text for b in blocks if b.good)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to each row of ``pages``; null and empty pages have no text.

    Both replace columns of those names. Repeated rows each get the same text, an empty table gives none.
    """

    @F.pandas_udf("string")
    def text_of(batch: pd.Series) -> pd.Series:
        return batch.map(main_text, na_action=None)

    return pages.withColumn("text", text_of(html_col)).withColumn("n_chars", F.char_length("text").cast("long"))

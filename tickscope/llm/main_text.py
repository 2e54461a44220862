"""Main text of web pages, as the best-scoring stretch of the page.

A page is read as a sequence of words and tags. Words score by the elements
around them, tags cost a little, and one linear scan finds the contiguous
stretch with the highest sum, which then grows to the article around it. Blocks
that lie in an advert, a form or another such element are left out.

How much an element says about the words in it is learned from labelled pages
(see ``labelled_pages``), by logistic regression on tag names and on the words
of class, id and role attributes. Names that tell what an element holds, such as
``has-sidebar``, don't count, nor do those of the elements around the page's
``main``. Those around an article count unless they would cost the page its articles.

Results: a null or empty page, and one without any main text, gives an empty
text. Unclosed, crossing and cut-off markup is read as far as it goes.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickscope.llm.labelled_pages import MAIN, PAGES

# Elements that start and end a block of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td tfoot "
    "th thead title tr ul".split()
)
# Elements without an end tag.
EMPTY_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is never text of the page.
HIDDEN_TAGS = "script|style|noscript|template|svg|iframe|object|textarea|title"
# Elements that end an open element of the same kind.
ENDS_SAME = {"p": {"p"}, "li": {"li"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Elements that an open element of the above kinds doesn't end across.
SCOPES = frozenset("ul ol dl table td th div article section aside main nav header footer form body blockquote".split())

# What a tag holds behind its name. Only right after an equals sign does a quote open a value.
ATTRIBUTES = r"(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+"
# Every alternative but those for hidden elements also ends with the page, so no part of it is read again and again.
PIECES = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b{ATTRIBUTES}(?<=/)>|<({HIDDEN_TAGS})\b{ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)|"
    rf"<(/?)([a-zA-Z][^\s/>]*+)({ATTRIBUTES})(?:>|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
NAMING = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Words of a name after which it tells what the element holds or lacks, and last words that tell a state of the page.
HOLDING = frozenset("has have with no without hide hides show shows".split())
STATES = frozenset("open opened closed enabled disabled active visible hidden on off layout".split())
HEADINGS = frozenset(f"<h{n}>" for n in range(1, 7))
# Marks the name words of elements around an article.
OUTER = "^"

# What a tag may cost, in words, when the scan is fitted.
TAG_COSTS = (0.02, 0.05, 0.1, 0.2, 0.4)


def name_words(name: str) -> list[str]:
    """The words of one name that tell what its element is."""
    words = [w.lower() for w in NAME_WORDS.findall(name)]
    for i, word in enumerate(words):
        if word in HOLDING:
            return words[:i]
    return [] if words and words[-1] in STATES else words


@lru_cache(maxsize=50_000)
def element_signs(tag: str, attributes: str) -> frozenset[str]:
    """The tag's name and the words of its naming attributes."""
    if tag in ("html", "body"):  # their names describe the page
        attributes = ""
    named = " ".join("".join(m) for m in NAMING.findall(attributes))
    return frozenset([f"<{tag}>", *(w for name in named.split() for w in name_words(name))])


def inherited_signs(outer: frozenset[str], tag: str) -> frozenset[str]:
    """What an element with this tag takes over from the signs around it."""
    if tag == "main":
        return frozenset(s for s in outer if s[0] == "<")
    if tag == "article":
        return frozenset(s if s[0] in ("<", OUTER) else OUTER + s for s in outer)
    return outer


class Element(NamedTuple):
    """An element that holds the blocks from ``first`` up to, but without, ``end``."""

    tag: str
    first: int
    end: int


def blocks_of(page: str, known: frozenset[str] | None = None, elements: list[Element] | None = None) -> Iterator[tuple[int, str, frozenset[str]]]:
    """Blocks in page order: tags since the last one, text, and signs of the elements around it.

    Of a block that spans elements, those around its first text count. Signs that
    aren't ``known`` are left out. Elements that hold blocks are added to
    ``elements`` as they end.
    """
    stack: list[tuple[str, frozenset[str], int]] = [("", frozenset(), 0)]
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    around, tags, at, n_blocks = frozenset(), 0, 0, 0

    def end_elements(level: int) -> None:
        for tag, _, first in stack[level:]:
            is_open[tag] -= 1
            if elements is not None and first < n_blocks and tag in BLOCK_TAGS:
                elements.append(Element(tag, first, n_blocks))
        del stack[level:]

    def text_until(end: int) -> None:
        nonlocal around
        if end > at and (piece := page[at:end]):
            if not parts or not any(map(str.strip, parts)):
                around = stack[-1][1]
            parts.append(html.unescape(piece))

    def block() -> Iterator[tuple[int, str, frozenset[str]]]:
        nonlocal tags, n_blocks
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            n_blocks += 1
            yield tags, text, around
            tags = 0

    for m in PIECES.finditer(page):
        text_until(m.start())
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or page[at - 1] != ">":  # a page that ends within a tag has no such element
            continue
        tags += 1
        if tag in BLOCK_TAGS:
            yield from block()
        elif tag == "br":
            parts.append(" ")
        if m[2]:
            if is_open[tag]:
                end_elements(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag))
            continue
        if any(is_open[same] for same in ENDS_SAME.get(tag, ())):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] in ENDS_SAME[tag]:
                    end_elements(i)
                    break
                if stack[i][0] in SCOPES:
                    break
        if tag not in EMPTY_TAGS and not m[4].endswith("/"):
            signs = element_signs(tag, m[4])
            stack.append((tag, inherited_signs(stack[-1][1], tag) | (signs if known is None else signs & known), n_blocks))
            is_open[tag] += 1
    text_until(len(page))
    yield from block()
    end_elements(1)


class PageModel:
    """Weights of the signs, and the cost of a tag."""

    def __init__(self, weights: dict[str, float], base: float, tag_cost: float) -> None:
        self.weights, self.base, self.tag_cost = weights, base, tag_cost
        self.signs = frozenset(weights) | HEADINGS | {"<article>"}
        self.known: dict[frozenset[str], float] = {}

    def word_score(self, signs: frozenset[str]) -> float:
        """From 0 to 1: how much a word inside elements with these signs is worth."""
        if signs not in self.known:
            if len(self.known) > 50_000:
                self.known.clear()
            odds = self.base + sum(self.weights.get(s, 0.0) for s in {s.removeprefix(OUTER) for s in signs})
            chance = 1 / (1 + np.exp(-odds))
            self.known[signs] = float(chance) if chance > 0.5 else 0.0
        return self.known[signs]

    def main_text(self, page: str | None) -> str:
        """The page's main text, its blocks apart by an empty line."""
        elements: list[Element] = []
        blocks = list(blocks_of(page or "", self.signs, elements))
        gain, text = self.best_text(blocks, elements)
        in_articles = [signs for *_, signs in blocks if "<article>" in signs and not signs & HEADINGS]
        if in_articles and not any(map(self.word_score, in_articles)):
            # If most of the text is in these articles, the names around them describe the page's frame.
            inner = [(tags, words, frozenset(s for s in signs if s[0] != OUTER)) for tags, words, signs in blocks]
            inner_gain, inner_text = self.best_text(inner, elements)
            if inner_gain > 2 * gain:
                return inner_text
        return text

    def best_text(self, blocks: list[tuple[int, str, frozenset[str]]], elements: list[Element]) -> tuple[float, str]:
        """The highest sum of any stretch of blocks, and the main text of the element that the stretch lies in.

        A long gallery can part a short block from the stretch, but not from its
        article, or from the smallest division around it in pages without articles.
        """
        worth = [self.word_score(signs) for *_, signs in blocks]
        best, start, end = best_stretch([w * (text.count(" ") + 1) for w, (_, text, _) in zip(worth, blocks, strict=True)], [self.tag_cost * tags for tags, *_ in blocks])
        good = [i for i in range(start, end) if worth[i]]
        if good:
            around = [e for e in elements if e.first <= good[0] and e.end > good[-1]]
            around = [e for e in around if e.tag in ("article", "main")] or [e for e in around if e.tag in ("div", "section")]
            if around:
                _, start, end = min(around, key=lambda e: e.end - e.first)
        return best, "\n\n".join(text for w, (_, text, _) in zip(worth[start:end], blocks[start:end], strict=True) if w)


def best_stretch(gains: list[float], costs: list[float]) -> tuple[float, int, int]:
    """The contiguous stretch with the highest sum: that sum, its start and its end.

    Between two neighbours lies the later one's cost. One scan finds the first
    such stretch; without any gain it is empty.
    """
    best = total = 0.0
    start, chosen = 0, (0, 0)
    for i, (gain, cost) in enumerate(zip(gains, costs, strict=True)):
        total -= cost
        if total <= 0:
            start, total = i, 0.0
        total += gain
        if total > best:
            best, chosen = total, (start, i + 1)
    return best, *chosen


def _labelled_blocks(page: str) -> list[tuple[str, frozenset[str], bool]]:
    blocks = [(text, frozenset(s.removeprefix(OUTER) for s in signs)) for _, text, signs in blocks_of(page)]
    return [(text, signs - {MAIN}, MAIN in signs) for text, signs in blocks]


@lru_cache(maxsize=1)
def fitted_model() -> PageModel:
    """The model learned from the labelled pages; takes well under a second."""
    blocks = [b for page in PAGES for b in _labelled_blocks(page)]
    names = sorted(set().union(*(signs for _, signs, _ in blocks)))
    x = np.array([[1.0, *(n in signs for n in names)] for _, signs, _ in blocks])
    y = np.array([main for *_, main in blocks], float)
    penalty = np.diag([0.01, *[0.1] * len(names)])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    weights = dict(zip(names, map(float, w[1:]), strict=True))

    def agreement(cost: float) -> int:
        model = PageModel(weights, float(w[0]), cost)
        return sum(model.main_text(page) == "\n\n".join(t for t, _, main in _labelled_blocks(page) if main) for page in PAGES)

    return PageModel(weights, float(w[0]), max(TAG_COSTS, key=agreement))


def main_text(page: Column) -> Column:
    """A column of main texts of whole HTML pages."""

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pd.Series([fitted_model().main_text(p) for p in pages], dtype=object)

    return run(page)

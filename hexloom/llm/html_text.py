"""Main text of web pages.

A page becomes a tree of its block elements.  Boosted trees judge every element
by the density of text and links in its subtree, the words in its attributes,
its depth and its siblings.  The elements to keep are then chosen together: an
element can only be kept inside kept ones, and of all such choices the one with
the highest total log odds wins, so no part of a menu survives in a dropped
menu, and an advert inside the article goes alone.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.llm.boosted_trees import Forest, fit_forest
from hexloom.llm.sample_pages import labelled_pages
from hexloom.session import ship_package

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr math merror mfrac mi mn mo mover mpadded mphantom mroot mrow ms "
    "mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset(
    "head title script style noscript template svg object iframe canvas select textarea button annotation annotation-xml".split()
)
CLOSED_BY_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6".split())
CLOSED_BY_OWN_KIND = frozenset("li dt dd tr td th option".split())
HOLDS_OWN_KIND = frozenset("ul ol dl table tbody thead tfoot tr".split())

# Words in class, id and role that speak for and against main text.
FOR_TEXT = frozenset("article body content entry main post story text".split())
AGAINST_TEXT = frozenset(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments cookie cookies "
    "copyright disclaimer disqus footer form header login masthead menu meta nav navbar navigation newsletter notice "
    "pager pagination popup promo reader related reply respond share sharing sidebar signup social sponsor sponsored "
    "subscribe tags toolbar warning widget".split()
)
TAGS_FOR = frozenset("article main".split())
TAGS_AGAINST = frozenset("nav header footer aside form menu dialog".split())
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
AT_ONCE = 200
"""Pages held in parsed form at once."""

_ATTRIBUTE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Page(HTMLParser):
    """The block elements of a page in page order, and its pieces of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words = ["#page"], [-1], [frozenset()]
        self.letters, self.linked, self.inline = [0], [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self._open, self._text = [0], []
        self._tags_open: dict[str, int] = defaultdict(int)
        self._unseen_from: int | None = None  # depth of the outermost open element that is not shown
        self._links = 0
        self.feed(html)
        self.close()
        self._close(1)
        self._end_block()

    def updatepos(self, i: int, j: int) -> int:
        return j  # no line numbers needed

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections are comments up to the next ``>``, as in browsers, whatever they are called."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def _end_block(self) -> None:
        if self._unseen_from is not None:
            return  # what is not shown does not cut the block around it
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1], text))
            self.letters[self._open[-1]] += len(text)
        self._text = []

    def _drop(self, depth: int) -> None:
        for node in self._open[depth:]:
            self._tags_open[self.tags[node]] -= 1
        del self._open[depth:]

    def _close(self, depth: int) -> None:
        if self._unseen_from is None or depth < self._unseen_from:
            if self._unseen_from is not None:
                self._drop(self._unseen_from)
                self._unseen_from = None
            self._end_block()
            self._links = 0
        elif depth == self._unseen_from:
            self._unseen_from = None
        self._drop(depth)

    def _last_open(self, tags: frozenset[str] | set[str], walls: frozenset[str] = frozenset()) -> int:
        """Depth of the innermost open element among ``tags``, 0 if none or if one of ``walls`` is closer."""
        if not any(map(self._tags_open.__getitem__, tags)):
            return 0
        for depth in range(len(self._open) - 1, 0, -1):
            tag = self.tags[self._open[depth]]
            if tag in tags:
                return depth
            if tag in walls:
                return 0
        return 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.inline[self._open[-1]] += 1
            self._links += tag == "a"
            if tag == "br":
                self._text.append(" ")
            return
        if tag == "body" and (depth := self._last_open({"head"})):
            self._close(depth)
        if self.tags[self._open[-1]] in CLOSED_BY_BLOCKS and tag not in UNSEEN:
            self._close(len(self._open) - 1)
        elif tag in CLOSED_BY_OWN_KIND and (depth := self._last_open({tag}, HOLDS_OWN_KIND - {tag})):
            self._close(depth)
        if tag not in UNSEEN:
            self._end_block()
        if tag in VOID:
            return
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role", "aria-label") and v)
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        self.words.append(frozenset(w.lower() for w in _ATTRIBUTE_WORD.findall(named)))
        self.letters.append(0), self.linked.append(0), self.inline.append(0)
        self._open.append(len(self.tags) - 1)
        self._tags_open[tag] += 1
        if tag in UNSEEN and self._unseen_from is None:
            self._unseen_from = len(self._open) - 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # as browsers do, a slash closes only void elements

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = max(self._links - 1, 0)
        elif tag not in INLINE and (depth := self._last_open({tag})):
            self._close(depth)

    def handle_data(self, data: str) -> None:
        if self._unseen_from is None:
            self._text.append(data)
            if self._links:
                self.linked[self._open[-1]] += len(data)

    def features(self) -> np.ndarray:
        """One row per element."""
        n = len(self.tags)
        letters, linked = np.array(self.letters, float), np.array(self.linked, float)
        inside, paragraphs, children = np.ones(n), np.zeros(n), np.zeros(n)
        for i in range(n - 1, 0, -1):
            up = self.parents[i]
            letters[up] += letters[i]
            linked[up] += linked[i]
            inside[up] += inside[i]
            paragraphs[up] += paragraphs[i] + (self.tags[i] == "p")
            children[up] += 1
        rows, total = [], max(letters[0], 1.0)
        depth, good, bad = [0] * n, [0] * n, [0] * n
        for i, (tag, words, up) in enumerate(zip(self.tags, self.words, self.parents)):
            own_good = tag in TAGS_FOR or bool(words & FOR_TEXT)
            own_bad = tag in TAGS_AGAINST or bool(words & AGAINST_TEXT)
            if up >= 0:
                depth[i], good[i], bad[i] = depth[up] + 1, good[up] + own_good, bad[up] + own_bad
            beside = letters[up] - letters[i] if up >= 0 else 0.0
            siblings = children[up] - 1 if up >= 0 else 0.0
            rows.append((
                depth[i], math.log1p(letters[i]), linked[i] / max(letters[i], 1.0), math.log1p(letters[i] / inside[i]),
                letters[i] / total, math.log1p(paragraphs[i]), siblings, math.log1p(beside / max(siblings, 1.0)),
                self.inline[i], own_good, own_bad, good[i], bad[i], tag in TEXT_TAGS, tag == "li", words.isdisjoint(FOR_TEXT),
            ))
        return np.array(rows, float)

    def main_text(self, odds: np.ndarray) -> str:
        """The text of the elements kept, block by block, given the log odds of every element."""
        gain = odds.astype(float).copy()
        for i in range(len(gain) - 1, 0, -1):
            gain[self.parents[i]] += max(gain[i], 0.0)
        kept = gain > 0
        for i in range(1, len(gain)):
            kept[i] &= kept[self.parents[i]]
        return "\n".join(text for node, text in self.blocks if kept[node])


@lru_cache(maxsize=4)
def train(pages: int = 400, seed: int = 0) -> Forest:
    """Trees that tell main text, learned on composed pages whose elements carry their label."""
    x, y = [], []
    for html in labelled_pages(pages, seed):
        page = Page(html)
        holds = [not w & {"labeldrop"} for w in page.words]
        for i in range(1, len(holds)):
            holds[i] &= holds[page.parents[i]]
        x.append(page.features()), y.append(holds)
    return fit_forest(np.concatenate(x), np.concatenate(y).astype(float))


def main_text(forest: Forest) -> Column:
    """A UDF that gives the main text of a page; null, empty and text-free pages give the empty text."""
    ship_package()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts = [t for i in range(0, len(pages), AT_ONCE) for t in texts_of(pages.iloc[i : i + AT_ONCE], forest)]
        return pd.Series(texts, dtype=object)

    return extract


def texts_of(pages: Iterable[str | None], forest: Forest) -> list[str]:
    """The main texts of some pages, whose elements are judged in one go."""
    parsed = [Page(html or "") for html in pages]
    odds = forest.log_odds(np.concatenate([page.features() for page in parsed]))
    ends = np.cumsum([len(page.tags) for page in parsed])
    return [page.main_text(part) for page, part in zip(parsed, np.split(odds, ends[:-1]))]


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of column ``html``; a column ``text`` that is there is replaced.

    Every page is read whole, however broken its markup; repeated rows are answered each.
    """
    return pages.withColumn("text", main_text(train())("html"))

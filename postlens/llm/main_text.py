"""Article text of web pages, block by block.

A page is flattened into text blocks.  Each block has its word count and link
density, those of the blocks before and after it, whether the elements around
it are those of an article or of something else, and whether class names set it
apart from the page's other text.  A decision tree, trained on the small
labelled table ``EXAMPLES``, picks the blocks of the main text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from postlens.workers import ensure_importable

#: Elements whose text is never shown as text.
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "head", "title", "object", "math", "canvas"}
#: Elements around menus, page headers, side matter and form fields.
ASIDE = {"nav", "footer", "aside", "button", "select", "textarea", "label", "fieldset", "dialog", "menu"}
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "alertdialog"}
#: Words in class and id names of such parts.  Wrappers of whole pages have them
#: too, as forms do, so they only count against text that they set apart.
NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "sponsor", "sponsored", "promo", "promotion",
    "banner", "cookie", "cookies", "consent", "gdpr", "notice", "alert", "popup", "modal", "newsletter", "subscribe",
    "signup", "login", "menu", "navbar", "nav", "navigation", "breadcrumb", "breadcrumbs", "pagination", "sidebar",
    "aside", "widget", "related", "recommended", "share", "sharing", "social", "footer", "masthead", "toolbar", "hidden",
    "form",
}
REPLIES = {"comment", "comments", "reply", "replies", "disqus", "respond", "discussion"}
#: Words that make such a name a setting of the page, as in "comments-open".
SETTINGS = {"open", "closed", "has", "no", "with", "without", "enabled", "disabled", "on", "off"}
#: Elements that don't end a block of text.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: What a page's head may hold; anything else begins the body.
HEAD_PARTS = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose end tag may be left out, and what ends them instead.
ENDED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}

ARTICLE, NEUTRAL, OTHER = 1, 0, -1
NAMELESS: frozenset[tuple[str, int]] = frozenset()
#: What holds outside all elements, in the order of ``Flattener.open``.
OUTSIDE = ("", NEUTRAL, False, False, NAMELESS)

SHORT, MIDDLE, LONG = (1, 10), (14, 60), (75, 200)
PLAIN, MIXED, LINKED = (0.0, 0.3), (0.4, 0.7), (0.9, 1.0)
#: Neighbours, as (words, link density).
STRAY, LIST, TEXT = ((0, 0.0), (10, 0.0)), ((2, 1.0), (20, 0.9)), ((20, 0.0), (90, 0.0))
ANY = STRAY + LIST + TEXT
#: How far names set a block apart from the text of the page.
ALIKE, APART = (0.0, 0.4), (0.6, 1.0)

#: Labelled blocks: words, link density, the block before, the block after, place,
#: how far names set it apart, main text or not.  Each row stands for all
#: combinations of its values.
EXAMPLES = [
    # Parts of an article: all but lists of links.
    (SHORT + MIDDLE + LONG, PLAIN + MIXED, ANY, ANY, (ARTICLE,), ALIKE, 1),
    (SHORT + MIDDLE + LONG, LINKED, STRAY + TEXT, STRAY + TEXT, (ARTICLE,), ALIKE, 1),
    (SHORT + MIDDLE + LONG, LINKED, LIST, ANY, (ARTICLE,), ALIKE, 0),
    (SHORT + MIDDLE + LONG, LINKED, STRAY + TEXT, LIST, (ARTICLE,), ALIKE, 0),
    # Not marked: running text and the short lines above it.
    (MIDDLE + LONG, PLAIN, ANY, ANY, (NEUTRAL,), ALIKE, 1),
    (SHORT, PLAIN, ANY, TEXT, (NEUTRAL,), ALIKE, 1),
    (SHORT, PLAIN, ANY, STRAY + LIST, (NEUTRAL,), ALIKE, 0),
    (SHORT + MIDDLE + LONG, MIXED + LINKED, ANY, ANY, (NEUTRAL,), ALIKE, 0),
    # Named unlike the page's text: notices and adverts are short or linked, but
    # long text without links is main text under any name.
    (LONG, PLAIN, ANY, ANY, (ARTICLE, NEUTRAL), APART, 1),
    (SHORT + MIDDLE, PLAIN, ANY, ANY, (ARTICLE, NEUTRAL), APART, 0),
    (SHORT + MIDDLE + LONG, MIXED + LINKED, ANY, ANY, (ARTICLE, NEUTRAL), APART, 0),
    # Elements of menus, page footers, side matter and form fields, and comments.
    (SHORT + MIDDLE + LONG, PLAIN + MIXED + LINKED, ANY, ANY, (OTHER,), ALIKE + APART, 0),
]


@dataclass
class Block:
    text: str
    words: int
    links: float
    place: int
    names: frozenset[tuple[str, int]]


class Flattener(HTMLParser):
    """Cuts a page into blocks of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Tag, place, unseen, reader comments, and the NAMES around it with how
        # many outer elements have the same.
        self.open: list[tuple[str, int, bool, bool, frozenset[tuple[str, int]]]] = []
        self.parts: list[str] = []
        self.linked, self.links = 0, 0
        self.place, self.names = NEUTRAL, NAMELESS

    def cut(self) -> None:
        """End the current block."""
        words = "".join(self.parts).split()
        if words:
            self.blocks.append(Block(" ".join(words), len(words), min(1.0, self.linked / len(words)), self.place, self.names))
        self.parts, self.linked = [], 0

    def _mark(
        self, tag: str, attrs: list[tuple[str, str | None]]
    ) -> tuple[int, bool, bool, frozenset[tuple[str, int]]]:
        _, place, unseen, replies, names = self.open[-1] if self.open else OUTSIDE
        own = dict(attrs)
        if tag in UNSEEN or "hidden" in own or "display:none" in (own.get("style") or "").replace(" ", "").lower():
            return OTHER, True, replies, names
        if tag in ("html", "body") or unseen or replies:
            return place, unseen, replies, names
        called = f"{own.get('class') or ''} {own.get('id') or ''}".lower().split()
        parts = [set(re.split(r"[^a-z0-9]+", name)) for name in called]
        if any(p & REPLIES and not p & SETTINGS for p in parts):
            return OTHER, False, True, names
        if tag in ("article", "main"):
            return ARTICLE, False, False, NAMELESS
        if tag not in INLINE:  # a sentence is not split by names within it
            found = {tag, *(own.get("role") or "").lower().split()}.union(*parts) & NAMES
            names |= {(name, sum(name == outer for outer, _ in names)) for name in found}
        if tag in HEADINGS and any(t == "article" for t, *_ in self.open):
            inside = next(t for t, *_ in reversed(self.open) if t in ASIDE or t in ("header", "article"))
            return (place if inside in ASIDE else ARTICLE), False, False, names
        if tag in ASIDE or tag == "header" or (own.get("role") or "").lower() in ROLES:
            return OTHER, False, False, names
        return place, False, False, names

    def _end_head(self) -> None:
        """Close a head whose end tag was left out, with all that is open in it."""
        at = next((i for i, (tag, *_) in enumerate(self.open) if tag == "head"), len(self.open))
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.open and self.open[-1][0] == "head" and tag not in HEAD_PARTS):
            self._end_head()
        if tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag not in INLINE:
                self.cut()
            return
        if tag not in INLINE:
            self.cut()
            # Inline elements left open end with the element around them.
            at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] not in INLINE), -1)
            if at >= 0 and self.open[at][0] in ENDED_BY:
                ends = ENDED_BY[self.open[at][0]]
                if ends is None or tag in ends:
                    self._close(at)
        self.links += tag == "a"
        self.open.append((tag, *self._mark(tag, attrs)))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # the only ones that a slash closes
            self.handle_endtag(tag)

    def _close(self, at: int) -> None:
        """Close the open elements from ``at`` on."""
        self.links = max(0, self.links - sum(t == "a" for t, *_ in self.open[at:]))
        del self.open[at:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.cut()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if tag in INLINE and self.open[at][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        _, place, unseen, _, names = self.open[-1] if self.open else OUTSIDE
        if unseen:
            return
        if place != self.place or names != self.names:
            self.cut()
            self.place, self.names = place, names
        self.parts.append(data)
        if self.links:
            self.linked += len(data.split())


def blocks_of(html: str | None) -> list[Block]:
    if not html:
        return []
    page = Flattener()
    page.feed(html)
    page.close()
    page.cut()
    return page.blocks


def set_apart(blocks: list[Block]) -> list[float]:
    """How much of the page's unlinked text lacks a name that the block has;
    0 without names.  In pages with an article, only its text counts."""
    text = [b for b in blocks if b.place == ARTICLE] or [b for b in blocks if b.place == NEUTRAL]
    whole, under = 0.0, Counter()
    for b in text:
        plain = b.words * (1 - b.links)
        whole += plain
        for name in b.names:
            under[name] += plain
    return [1 - min(under[n] for n in b.names) / whole if b.names and whole else 0.0 for b in blocks]


def features(blocks: list[Block]) -> np.ndarray:
    """One row per block: words and link density of it and its neighbours, its
    place, and how far its names set it apart."""
    own = np.array([(b.words, b.links) for b in blocks], dtype=float).reshape(-1, 2)
    none = np.zeros((1, 2))
    place = np.array([[b.place] for b in blocks], dtype=float).reshape(-1, 1)
    apart = np.array(set_apart(blocks), dtype=float).reshape(-1, 1)
    return np.hstack([own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none]), place, apart])


def grow(rows: np.ndarray, labels: np.ndarray, least: int = 2) -> tuple | float:
    """A decision tree that splits on the feature and limit with the lowest
    Gini impurity; a leaf is its share of main text."""
    share = labels.mean()
    best = (share * (1 - share) * len(labels) - 1e-9, 0, 0.0)
    for f in range(rows.shape[1]):
        values = np.unique(rows[:, f])
        for limit in (values[:-1] + values[1:]) / 2:
            left = rows[:, f] < limit
            if min(left.sum(), (~left).sum()) < least:
                continue
            cost = sum(len(x) * x.mean() * (1 - x.mean()) for x in (labels[left], labels[~left]))
            best = min(best, (cost, f, limit))
    _, f, limit = best
    left = rows[:, f] < limit
    if not left.any() or left.all():
        return float(share)
    return f, limit, grow(rows[left], labels[left], least), grow(rows[~left], labels[~left], least)


@lru_cache(1)
def block_tree() -> tuple | float:
    table = np.array(
        [(w, d, *before, *after, *rest, kept) for *values, kept in EXAMPLES for w, d, before, after, *rest in product(*values)],
        dtype=float,
    )
    return grow(table[:, :-1], table[:, -1])


def classify(rows: np.ndarray, tree: tuple | float) -> np.ndarray:
    """Share of main text in each row's leaf."""
    if not isinstance(tree, tuple):
        return np.full(len(rows), tree)
    f, limit, low, high = tree
    left, out = rows[:, f] < limit, np.empty(len(rows))
    out[left], out[~left] = classify(rows[left], low), classify(rows[~left], high)
    return out


def main_text(html: str | None) -> str:
    """The blocks of the main text, joined by one space."""
    blocks = blocks_of(html)
    if not blocks:
        return ""
    chosen = classify(features(blocks), block_tree()) >= 0.5
    return " ".join(b.text for b, keep in zip(blocks, chosen) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, ``text`` (the article; empty if there
    is none, as for null or empty pages) and ``n_chars``, its code points.

    Repeated rows stay repeated; an empty table gives an empty result.
    """
    ensure_importable(pages.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["text"] = [main_text(h) for h in batch.pop("html")]
            batch["n_chars"] = batch["text"].str.len().astype("int64")
            yield batch

    key = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInPandas(
        run, f"page_id {key}, url string, text string, n_chars long"
    )

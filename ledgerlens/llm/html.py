"""Main text of web pages by tag-path ratios.

Blocks of text are grouped by their tag path, the elements from the root down
to the block. Templates repeat paths, so the mean text length and punctuation
per path tell prose from menus and labels even where single paragraphs are
short. Both ratios are smoothed over neighbouring blocks, the more the closer
their paths, fused into one score per path, and paths above a threshold are
the article. Lists, tables, quotes and the like have short blocks on paths of
their own, so they also stay wherever the text around them does, unless they
are mostly links.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that are part of the running text of a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose content is never article text.
DROPPED = frozenset("head script style noscript template nav footer aside button select textarea svg math iframe object canvas audio video dialog menu".split())
# Words in a class, id or role that mark a container as something other than the article.
LABELS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs complementary contentinfo "
    "cookie cookies consent footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup "
    "promo promoted promotion recommended related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that mark what readers wrote.
COMMENTS = frozenset("comment comments commentlist discussion disqus replies respond".split())
# First words of a label that says which parts a page has, such as "has-sidebar".
_SETTINGS = re.compile(r"(?:has|no|with|without|show|hide|is)[-_]")
# An open element of the first kind ends where one of the second starts.
_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "option": {"option"},
}
_CONTAINERS = frozenset("html body main article section div ul ol dl table blockquote td th nav aside header footer form".split())
# Parts of a text whose blocks are short by nature.
PARTS = frozenset("ul ol dl table blockquote pre figure".split())
_PUNCTUATION = re.compile(r"[.,;:!?…。，！？]")

# A path is content from this share of the text-weighted mean score.
THRESHOLD = 0.2
# Weight of the blocks one and two places away.
KERNEL = (0.6, 0.15)


# Deeper elements count as siblings of those at this depth.
DEPTH = 100
# A labelled element is the page itself, not a part of it, if it holds this
# many characters of its own and this many times the text outside of such elements.
PAGE_CHARS = 500
PAGE_TIMES = 4


class Block(NamedTuple):
    path: tuple[str, ...]
    text: str
    linked: int
    article: bool
    # Number of the innermost list, table or other part on the page, 0 outside of them.
    part: int
    # Number of the innermost labelled element, 0 outside of them.
    labelled: int


class _Open(NamedTuple):
    tag: str
    path: tuple[str, ...]
    dropped: bool
    article: bool
    part: int
    labelled: int
    # Place of the nearest element that the start of a block may close, -1 for none.
    closable: int


_ROOT = _Open("", (), False, False, 0, 0, -1)


class _Reader(HTMLParser):
    """Collects the text blocks of a page outside dropped elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Open] = []
        self.counts: dict[str, int] = defaultdict(int)
        self.blocks: list[Block] = []
        self.text: list[str] = []
        self.linked = 0
        self.parts = 0
        # The labelled element around each one, and whether it holds readers' comments.
        self.labelled: list[tuple[int, bool]] = [(0, False)]

    def top(self) -> _Open:
        return self.open[-1] if self.open else _ROOT

    def flush(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            top = self.top()
            self.blocks.append(Block(top.path, text, self.linked, top.article, top.part, top.labelled))
        self.text, self.linked = [], 0

    def push(self, element: _Open) -> None:
        self.open.append(element)
        self.counts[element.tag] += 1

    def close_from(self, at: int) -> None:
        for element in self.open[at:]:
            self.counts[element.tag] -= 1
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag in INLINE:
            if tag not in VOID:
                self.push(self.top()._replace(tag=tag))
            return
        self.flush()
        self._end_implied(tag)
        if tag in VOID:
            return
        given, top = dict(attrs), self.top()
        labelled = top.labelled
        if not top.dropped and tag not in ("html", "body", "main"):
            names = [n for k in ("class", "id", "role") for n in (given.get(k) or "").split() if not _SETTINGS.match(n.lower())]
            found = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(names)).lower()))
            comments = (tag == "article" and top.article) or not found.isdisjoint(COMMENTS)
            if comments or tag == "form" or (tag == "header" and not top.article) or not found.isdisjoint(LABELS):
                self.labelled.append((labelled, comments or self.labelled[labelled][1]))
                labelled = len(self.labelled) - 1
        kind = re.sub(r"[^a-z]+", "-", (given.get("class") or "").lower()).strip("-")
        self.parts += tag in PARTS
        closable = len(self.open) if tag == "p" or tag in _CLOSED_BY else -1 if tag in _CONTAINERS else top.closable
        self.push(
            _Open(
                tag,
                (*top.path[: DEPTH - 1], f"{tag}.{kind}" if kind else tag),
                top.dropped or tag in DROPPED,
                top.article or tag == "article",
                self.parts if tag in PARTS else top.part,
                labelled,
                closable,
            )
        )

    def _end_implied(self, tag: str) -> None:
        """Close what the start of a block closes: an open paragraph, list item or cell."""
        at = self.top().closable
        while at >= 0:
            name = self.open[at].tag
            if name == "p" or tag in _CLOSED_BY[name]:
                self.close_from(at)
                return
            at = self.open[at - 1].closable if at and name not in _CONTAINERS else -1

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if not self.counts[tag]:
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self.close_from(at)
                return
            if self.open[at].tag in _CONTAINERS and tag not in _CONTAINERS:
                return

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """``<![`` starts a comment in HTML, whatever follows."""
        return self.parse_bogus_comment(i, report)

    def handle_data(self, data: str) -> None:
        if not self.top().dropped:
            self.text.append(data)
            if any(o.tag == "a" for o in self.open[-4:]):
                self.linked += len(data.strip())


def _unlinked(blocks: Iterable[Block]) -> int:
    return sum(max(len(b.text) - b.linked, 0) for b in blocks)


def read_blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, without scripts, menus and other labelled parts.

    Labels also stand on elements around a whole page. Where nearly all text of
    a page is in one labelled element, that element and those around it stay;
    only readers' comments always go.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.flush()
    own: dict[int, int] = defaultdict(int)
    for block in reader.blocks:
        own[block.labelled] += max(len(block.text) - block.linked, 0)
    kept, largest = {0}, max((n for n in own if not reader.labelled[n][1]), key=lambda n: own[n], default=0)
    if own[largest] >= max(PAGE_CHARS, PAGE_TIMES * own[0]):
        while largest:
            kept.add(largest)
            largest = reader.labelled[largest][0]
    return [b for b in reader.blocks if b.labelled in kept]


def content_paths(blocks: list[Block]) -> set[tuple[str, ...]]:
    """The tag paths whose smoothed and fused ratios reach the threshold."""
    groups = defaultdict(list)
    for block in blocks:
        groups[block.path].append(block)
    length = {p: sum(max(len(b.text) - b.linked, 0) for b in g) / len(g) for p, g in groups.items()}
    marks = {p: sum(len(_PUNCTUATION.findall(b.text)) * (1 - min(b.linked / len(b.text), 1)) for b in g) / len(g) for p, g in groups.items()}

    @cache
    def near(a: tuple[str, ...], b: tuple[str, ...]) -> float:
        if a[:-1] == b[:-1]:
            return 1.0
        same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
        return (same / max(len(a), len(b))) ** 3

    scores, texts = defaultdict(float), defaultdict(int)
    for at, block in enumerate(blocks):
        long, marked, weight = length[block.path], marks[block.path], 1.0
        for away, share in enumerate(KERNEL, 1):
            for other in (at - away, at + away):
                if 0 <= other < len(blocks):
                    close = share * near(block.path, blocks[other].path)
                    long, marked, weight = long + close * length[blocks[other].path], marked + close * marks[blocks[other].path], weight + share
        own = len(groups[block.path])
        scores[block.path] += (long / weight) * (1 + marked / weight) / own
        texts[block.path] += len(block.text)
    total = sum(texts.values())
    mean = sum(scores[p] * n for p, n in texts.items()) / total if total else 0.0
    return {p for p, score in scores.items() if score > 0 and score >= THRESHOLD * mean}


def _part_places(path: tuple[str, ...]) -> list[int]:
    return [at for at, name in enumerate(path) if name.partition(".")[0] in PARTS]


def paths_beside(chosen: set[tuple[str, ...]], paths: set[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The paths of lists, tables and other parts that stand in chosen text.

    The text around a part is that in the nearest element that has any outside
    of further parts; the body of the page only counts for parts directly in it.
    A part inside another one also goes with the outer one.
    """
    around = defaultdict(bool)
    for path in paths:
        for end in range(max(_part_places(path), default=-1) + 1, len(path) + 1):
            around[path[:end]] |= path in chosen

    def beside(path: tuple[str, ...], at: int) -> bool:
        inside = [at, *(end for end in range(at - 1, 0, -1) if path[end - 1].partition(".")[0] not in ("html", "body"))]
        return next((around[path[:end]] for end in inside if path[:end] in around), False)

    return {path for path in paths if any(beside(path, at) for at in _part_places(path))}


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by an empty line, or nothing."""
    blocks = read_blocks(html or "")
    articles, others = [b for b in blocks if b.article], [b for b in blocks if not b.article]
    # Articles with less text than the rest of the page announce other pages.
    marked = bool(articles) and _unlinked(articles) >= _unlinked(others)
    if articles:
        blocks = articles if marked else others
    chosen = content_paths(blocks)
    if not any(b.part for b in blocks):
        return "\n\n".join(b.text for b in blocks if b.path in chosen)
    # All parts of a marked article stand in its text, however deep.
    paths = {b.path for b in blocks}
    beside = paths if marked else paths_beside(chosen, paths)
    unlinked = defaultdict(int)
    for b in blocks:
        unlinked[b.part] += len(b.text) - 2 * b.linked
    return "\n\n".join(b.text for b in blocks if b.path in chosen or (b.part and b.path in beside and unlinked[b.part] >= 0))


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the HTML, and its length ``n_chars``.

    White space inside a block is one space and character references are
    decoded. NULL, empty and text-free pages give an empty text. Input columns
    named ``text`` or ``n_chars`` are replaced; no row is dropped.
    """

    @F.pandas_udf("string")
    def run(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)

    found = pages.withColumn("_main", run(html_col)).drop(html_col, "text").withColumnRenamed("_main", "text")
    return found.withColumn("n_chars", F.length("text").cast("long"))

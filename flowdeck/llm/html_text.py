"""The main text of web pages.

The standard library's parser streams a page's events. Text is gathered in
blocks, which begin and end with block-level tags and line breaks. A block's
text-to-tag ratio counts the characters outside links for each tag in and around
it. The ratios are smoothed with a Gaussian and clustered by a threshold into
dense and thin blocks; the dense ones show where the content lies. The content is the
innermost part of the page around them: an article, or the element that holds
most of their text. It is kept whole, with its headings and short sections.

Scripts, forms, menus, headers, footers and the like are left out by their tag or
role. Class names and ids are hints: a part named as an advert, menu, notice or
comment is left out, unless all dense text of the page stands in such parts.
Elsewhere than in an article, lists of links and closing copyright lines go too.

Defined results: a null or empty page, or one without main text, gives an
empty text. Broken mark-up is read as far as it goes, and tags that HTML closes
by itself are closed. Very long pages are read whole, in one pass. Repeated rows
are read each on their own. An empty table gives an empty result. Other columns
are kept; a column named ``text`` is replaced.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowdeck.sources.tables import read_table

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
LEFT_OUT = frozenset("head script style noscript template nav header footer aside form button select textarea "
                     "dialog menu iframe object svg canvas".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
# Whole class names and ids that sites give to what is not content.
NAMES = frozenset("""
ad ads advert adverts advertisement advertising ad-banner ad-container ad-slot sponsor sponsored sponsors promo promotion banner
cookie cookies cookie-banner cookie-notice cookie-consent consent notice notices popup modal newsletter subscribe subscription
nav navbar navigation main-nav site-nav nav-menu menu main-menu menubar breadcrumb breadcrumbs pagination toolbar
sidebar side-bar left-sidebar right-sidebar sidebar-left sidebar-right widget widgets
header site-header page-header-bar masthead topbar footer site-footer page-footer copyright
comment comments comment-list comments-area comment-section reader-comments replies disqus disqus_thread
related related-posts related-articles recommended share sharing share-buttons social social-links social-share
""".split())
TEXT_PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
# Which open elements a start tag closes, and where the search for them ends.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
          "option": ({"option"}, {"select"})}
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                           "h6 header hr main menu nav ol p pre section table ul".split())
SCOPES = frozenset("article main section div td th table body html button object".split())
COPYRIGHT = re.compile(r"^(?:©|\(c\)|copyright\b)|\ball rights reserved\b", re.IGNORECASE)
SMOOTH = [math.exp(-offset * offset / 2) for offset in (-2, -1, 0, 1, 2)]


class Part(NamedTuple):
    """An element of the page; ``parent`` is its place in the list of parts."""

    tag: str
    names: tuple[str, ...]
    parent: int
    out: bool  # left out by tag or role, itself or around it
    hinted: bool  # named like something that is not content


class Block(NamedTuple):
    part: int
    text: str
    tags: int
    linked: int  # characters inside links


class _Page(HTMLParser):
    """Collects the parts of a page and the blocks of text in them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parts = [Part("", (), -1, False, False)]
        self.blocks: list[Block] = []
        self.open = [0]
        self.text: list[str] = []
        self.tags = self.linked = self.links = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append(Block(self.open[-1], text, self.tags, self.linked))
            self.tags = 0
        self.linked = 0
        self.text.clear()

    def close_open(self, tags: frozenset | set, ends: frozenset | set) -> None:
        """Close the innermost open element with one of ``tags``, if none of ``ends`` is inside of it."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.parts[self.open[at]].tag
            if tag in tags:
                self.links -= sum(self.parts[part].tag == "a" for part in self.open[at:])
                del self.open[at:]
                return
            if tag in ends:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        if tag in ENDS_PARAGRAPH:
            self.close_open({"p"}, SCOPES)
        if tag in CLOSES:
            self.close_open(*CLOSES[tag])
        if tag in VOID:
            return
        around, given = self.parts[self.open[-1]], dict(attrs)
        names = tuple(sorted(f"{given.get('class') or ''} {given.get('id') or ''}".lower().split()))
        out = around.out or tag in LEFT_OUT or (given.get("role") or "").lower() in ROLES or "hidden" in given
        hinted = around.hinted or tag not in ("html", "body") and not NAMES.isdisjoint(names)
        self.parts.append(Part(tag, names, self.open[-1], out, hinted))
        self.open.append(len(self.parts) - 1)
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_block()
        # A stray end tag does not close what is around it.
        self.close_open({tag}, SCOPES if tag in INLINE or tag in TEXT_PARTS else frozenset())

    def handle_data(self, data: str) -> None:
        part = self.parts[self.open[-1]]
        if not part.out:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def dense_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks belong to the cluster of high smoothed text-to-tag ratios."""
    ratios = [max(len(block.text) - block.linked, 0) / max(1, block.tags) for block in blocks]
    smooth = []
    for at in range(len(ratios)):
        near = [(weight, ratios[at + offset]) for offset, weight in zip(range(-2, 3), SMOOTH, strict=True)
                if 0 <= at + offset < len(ratios)]
        smooth.append(sum(weight * ratio for weight, ratio in near) / sum(weight for weight, _ in near))
    threshold = sum(smooth) / len(smooth)
    for _ in range(20):  # the threshold moves halfway between the means of both clusters
        high, low = [each for each in smooth if each >= threshold], [each for each in smooth if each < threshold]
        if not low or not high:
            break
        moved = (sum(high) / len(high) + sum(low) / len(low)) / 2
        if moved == threshold:
            break
        threshold = moved
    return [each >= threshold for each in smooth]


def _sums(parts: list[Part], blocks: list[Block], sizes: list[int]) -> list[int]:
    """Per part, the ``sizes`` of all blocks inside it."""
    total = [0] * len(parts)
    for block, size in zip(blocks, sizes):
        total[block.part] += size
    for at in range(len(parts) - 1, 0, -1):
        total[parts[at].parent] += total[at]
    return total


def content_parts(parts: list[Part], blocks: list[Block], dense: list[bool]) -> tuple[set[int], bool]:
    """The parts around the dense text, and whether they are articles."""
    weight = _sums(parts, blocks, [len(block.text) if each else 0 for block, each in zip(blocks, dense)])
    for tag in ("article", "main"):
        found = {at for at, part in enumerate(parts) if part.tag == tag and weight[at]}
        if found and sum(weight[at] for at in found if not _inside(parts, parts[at].parent, found)) * 2 >= weight[0]:
            return found, True
    children: dict[int, list[int]] = {}
    texts = _sums(parts, blocks, [len(block.text) for block in blocks])
    for at, part in enumerate(parts[1:], 1):
        if texts[at]:
            children.setdefault(part.parent, []).append(at)
    at = 0
    while inner := children.get(at):
        best = max(inner, key=weight.__getitem__)
        others = [parts[each] for each in inner if each != best]
        # Beside headings, paragraphs or sections like itself, a part is only one piece of the content.
        if (weight[best] < 0.8 * weight[at] or parts[best].tag in TEXT_PARTS | INLINE or any(
                other.tag in TEXT_PARTS or other[:2] == parts[best][:2] for other in others)):
            break
        at = best
    return {at}, False


def _inside(parts: list[Part], at: int, found: set[int]) -> bool:
    while at > 0 and at not in found:
        at = parts[at].parent
    return at in found


def main_text(html: str) -> str:
    """The main text of one page, its blocks joined by single spaces."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    parts, blocks = page.parts, page.blocks
    if not blocks:
        return ""
    dense = dense_blocks(blocks)
    if any(each and not parts[block.part].hinted for block, each in zip(blocks, dense)):
        known = [(block, each) for block, each in zip(blocks, dense) if not parts[block.part].hinted]
        blocks, dense = [block for block, _ in known], [each for _, each in known]
    found, article = content_parts(parts, blocks, dense)
    within = [False] * len(parts)
    for at, part in enumerate(parts):
        within[at] = at in found or (at > 0 and within[part.parent])
    kept = [block for block in blocks if within[block.part]]
    return " ".join(block.text for block in (kept if article else without_margins(parts, kept)))


def without_margins(parts: list[Part], blocks: list[Block]) -> list[Block]:
    """``blocks`` without parts that are mostly links, and without copyright lines at their end."""
    texts = _sums(parts, blocks, [len(block.text) for block in blocks])
    links = _sums(parts, blocks, [block.linked for block in blocks])
    menu = [False] * len(parts)
    for at, part in enumerate(parts[1:], 1):
        linked = part.tag not in TEXT_PARTS | INLINE and links[at] * 3 > texts[at] * 2
        menu[at] = menu[part.parent] or linked
    kept = [block for block in blocks if not menu[block.part]]
    while len(kept) > 1 and len(kept[-1].text) < 200 and COPYRIGHT.search(kept[-1].text):
        kept.pop()
    return kept


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [name for name in batch.schema.names if name != "html"]
            texts = [main_text(html) if html else "" for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in names), pa.array(texts, pa.string())],
                                             [*names, "text"])

    plain = pages.drop("text")
    return plain.mapInArrow(extract, plain.drop("html").withColumn("text", F.lit("")).schema)


def html_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``pages`` and its length in code points."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages, without the templates of their sites.

Each page is parsed once into its text blocks and the hashes of the element subtrees that hold them.
Spark counts on how many pages of a host with different contents each subtree
occurs, and a subtree that enough of them share is a part of the site's template: its blocks are
deleted. Menus, forms, adverts and the like are left out by their element or role, and by their
class or id unless they hold an article or most of the text.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from bisect import bisect_left
from html.parser import HTMLParser
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmerge.llm.batches import for_join, map_batches
from fleetmerge.session import stage
from fleetmerge.sources.tables import read_table

LEAST_PAGES = 4
LEAST_SHARE = 0.3
ENOUGH_PAGES = 10
#: Inside an article, of the host's page contents.
MOST_SHARE = 0.5
#: Articles with a smaller share of a page's text are teasers beside the story.
ARTICLE_SHARE = 0.25
LARGE_CHARS = 100

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
CLOSED_BY_BLOCK = BLOCKS - frozenset("body html".split())
ITEMS = {"li": {"ul", "ol", "menu"}, "dd": {"dl"}, "dt": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}
DROPPED = frozenset(
    "aside audio button canvas datalist dialog footer head header iframe input label map menu nav noscript object script search select style svg template textarea title video".split()
)
DROPPED_ROLES = frozenset("alert banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Whole class names and ids; a part of a name, as in ``has-sidebar``, says nothing.
SIDE_NAME = re.compile(
    r"(?i)(?<!\S)(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|sidebar|side-?bar|widget|menu|navbar|nav|navigation"
    r"|breadcrumbs?|pagination|pager|footer|header|masthead|toolbar|comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|skip-?link)(?!\S)"
)
MAIN = frozenset(("article", "main"))
#: Elements that say little on their own. A template is the list, table or section that holds them.
ITEMS_ONLY = frozenset("caption dd dt figcaption h1 h2 h3 h4 h5 h6 li summary tbody td tfoot th thead tr".split())
#: Marks the subtrees inside an article.
IN_ARTICLE = 1 << 32


class _Element:
    __slots__ = ("tag", "dropped", "main", "side", "first_block", "end_block", "parts")

    def __init__(self, tag: str, dropped: bool, main: bool, side: bool, first_block: int):
        self.tag, self.dropped, self.main, self.side, self.first_block = tag, dropped, main, side, first_block
        self.end_block = first_block
        self.parts: list[int | _Element] = []  # numbers of own blocks, and inner elements


class PageBlocks(HTMLParser):
    """Collects ``blocks``, each a text and whether it is in an article, and the ``closed`` elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.closed: list[_Element] = []
        self.blocks: list[tuple[str, bool]] = []
        self.text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.text.append(" ")
            return
        if tag in BLOCKS:
            self.end_block()
            self.close_implied(tag)
        found = dict(attrs)
        role = (found.get("role") or "").lower()
        dropped = tag in DROPPED or role in DROPPED_ROLES
        main = tag in MAIN or role == "main"
        # Whole pages stand in a form or start hidden, so these take no more than a name does.
        aside = tag == "form" or role == "form" or "hidden" in found or found.get("aria-hidden") == "true"
        side = not main and tag not in ("html", "body") and (aside or any(SIDE_NAME.search(found.get(name) or "") for name in ("class", "id")))
        up = self.open[-1] if self.open else None
        if tag == "header" and up and up.main and not role:
            dropped = side = False  # an article's own heading
        dropped = dropped or bool(up and up.dropped)
        if main and not dropped:
            for element in self.open:
                element.side = False
        if side:
            self.end_block()
        self.open.append(_Element(tag, dropped, main or bool(up and up.main), side, len(self.blocks)))

    def close_implied(self, tag: str) -> None:
        """A block ends an open paragraph; an item ends the one before it."""
        for at in range(len(self.open) - 1, -1, -1):
            name = self.open[at].tag
            if name == "p" or name == tag and tag in ITEMS or {name, tag} == {"dd", "dt"} or {name, tag} == {"td", "th"} or tag == "tr" and name in ("td", "th"):
                self.close_from(at)
                if name == "p":
                    self.close_implied(tag)
                return
            if name in BLOCKS and not (tag == "tr" and name in ("td", "th")):
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                self.close_from(at)
                return
            if self.open[at].tag in CLOSED_BY_BLOCK and tag not in BLOCKS:
                return

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if any(element.tag in ("svg", "math") for element in self.open):
            self.handle_endtag(tag)  # only these have elements that close themselves

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].dropped):
            self.text.append(data)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text.clear()
        if text:
            up = self.open[-1] if self.open else None
            if up:
                up.parts.append(len(self.blocks))
            self.blocks.append((text, bool(up and up.main)))

    def close_from(self, at: int) -> None:
        """Close the innermost elements down to ``at``."""
        if any(element.tag in BLOCKS or element.side for element in self.open[at:]):
            self.end_block()
        while len(self.open) > at:
            element = self.open.pop()
            element.end_block = len(self.blocks)
            self.closed.append(element)
            if self.open:
                self.open[-1].parts.append(element)

    def main_blocks(self) -> set[int]:
        """The blocks of the articles, or of the page if it has no large one, without those named as side matter.

        Names alone never take most of this text: an element that holds more than half of it stays,
        and if the others do so together, they all stay.
        """
        every = self.without_side([len(text) for text, _ in self.blocks])
        size = lambda blocks: sum(len(self.blocks[at][0]) for at in blocks)
        if size(at for at in every if self.blocks[at][1]) < ARTICLE_SHARE * size(every):
            return every
        return self.without_side([len(text) if main else 0 for text, main in self.blocks]) or every

    def without_side(self, sizes: list[int]) -> set[int]:
        before = [0, *accumulate(sizes)]
        side: set[int] = set()
        for element in self.closed:
            if element.side and 2 * (before[element.end_block] - before[element.first_block]) <= before[-1]:
                side.update(range(element.first_block, element.end_block))
        if 2 * sum(sizes[at] for at in side) > before[-1]:
            side.clear()
        return {at for at, size in enumerate(sizes) if size} - side

    def subtrees(self, kept: list[int]) -> list[tuple[int, int, int]]:
        """Hash, first block and end of each element that may be a template, made of and counted in kept blocks."""
        found = []
        own = set(kept)
        hashes: dict[_Element, int] = {}
        for element in self.closed:
            value = zlib.crc32(element.tag.encode())
            for part in element.parts:
                if isinstance(part, _Element):
                    value = zlib.crc32(hashes.pop(part).to_bytes(4, "little"), value)
                elif part in own:
                    value = zlib.crc32(self.blocks[part][0].encode("utf-8", "replace"), value)
            hashes[element] = value
            if element.tag in BLOCKS and element.tag not in MAIN | ITEMS_ONLY and element.tag not in ("html", "body"):
                first, end = bisect_left(kept, element.first_block), bisect_left(kept, element.end_block)
                if first < end:
                    found.append((value + IN_ARTICLE * element.main, first, end))
        return found


def page_blocks(html: str | None) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The text blocks of a page, and the subtrees that hold them as hash, first block and end.

    A page with an article or main element has only the blocks inside these.
    """
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    page.close_from(0)
    kept = sorted(page.main_blocks())
    return [page.blocks[at][0] for at in kept], page.subtrees(kept)


def content_key(texts: list[str]) -> int:
    """A key of a page's content: equal for copies that differ in short blocks only, such as a date.

    Short are blocks under a tenth of the longest one and under ``LARGE_CHARS``.
    """
    least = min(LARGE_CHARS, max(map(len, texts), default=0) / 10)
    large = "\n".join(sorted({text for text in texts if len(text) >= least}))
    return int.from_bytes(hashlib.blake2b(large.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Blocks are joined by two line breaks. A null or empty html, and one without text, gives an
    empty text. Pages without a host share the host ``null``. A subtree is a template if pages with
    ``ENOUGH_PAGES`` different contents have it; on a small host ``LEAST_SHARE`` of its contents will
    do, but no fewer than ``LEAST_PAGES``. Inside an article it takes ``MOST_SHARE`` of the host's contents.
    Lone headings, list items and table cells are never templates. Copies of a page count once, so an
    article stays however often it was stored.
    """

    def parse(batch: pa.RecordBatch) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in ("texts", "subtrees", "firsts", "ends", "content")}
        for html in batch.column(3).to_pylist():
            texts, subtrees = page_blocks(html)
            out["texts"].append(texts)
            for at, name in enumerate(("subtrees", "firsts", "ends")):
                out[name].append([subtree[at] for subtree in subtrees])
            out["content"].append(content_key(texts))
        return {"row": batch.column(0), "page_id": batch.column(1), "url": batch.column(2), **out}

    numbered = pages.select(F.monotonically_increasing_id().alias("row"), F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    schema = {"row": pa.int64(), "page_id": pa.int64(), "url": pa.string(), "texts": pa.list_(pa.string()), "subtrees": pa.list_(pa.int64()), "firsts": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "content": pa.int64()}
    host = F.xxhash64(F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)))
    parsed = stage(map_batches(numbered, parse, schema).withColumn("host", host), "page-blocks")

    seen = parsed.select("row", "host", "content", F.explode(F.arrays_zip("subtrees", "firsts", "ends")).alias("s")).select("row", "host", "content", F.col("s.subtrees").alias("subtree"), "s.firsts", "s.ends")
    counted = seen.select("host", "subtree", "content").distinct().groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES)
    hosts = parsed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("contents"))
    enough = F.when(F.col("subtree") >= IN_ARTICLE, MOST_SHARE * F.col("contents")).otherwise(F.least(F.lit(ENOUGH_PAGES), LEAST_SHARE * F.col("contents")))
    template = counted.join(hosts, "host").where(F.col("n") >= enough).select("host", "subtree")
    removed = seen.join(for_join(template, "templates"), ["host", "subtree"]).groupBy("row").agg(F.collect_set(F.struct("firsts", "ends")).alias("removed"))

    outside = lambda _text, at: ~F.exists("removed", lambda gone: (gone["firsts"] <= at) & (at < gone["ends"]))
    kept = F.when(F.col("removed").isNull(), F.col("texts")).otherwise(F.filter("texts", outside))
    text = parsed.join(for_join(removed, "removed"), "row", "left").select("page_id", "url", F.array_join(kept, "\n\n").alias("text"))
    return text.withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages"))

"""The main text of web pages, without the template of their site.

Element subtrees are hashed on every page and counted for each host in Spark.
A subtree that recurs across many different pages of a host belongs to its
template and is deleted. What is left is cut down to the article where a page
marks one, and elements made for navigation, adverts, forms or comments go.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.llm.scratch import Scratch
from termrank.sources.tables import read_table

# A subtree belongs to a host's template if it stands on at least this many of its pages, however many the host has.
TEMPLATE_PAGES = 5

# Elements whose content is no text of the page.
_SILENT = "script|style|noscript|template|textarea|title|select|svg|iframe|object|button"
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({_SILENT})(?=[\s/>])[^>]*+>.*?(?:</\1\s*>|\Z)"
    # A tag that never closes reaches to the end of the page, so no part of a page is read again for every tag.
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(?:>|\Z)"
    r"|<[/!?][^>]*+(?:>|\Z)",
    re.S | re.I)
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption address summary".split())
_CONTAINERS = frozenset(
    "html body main article section div nav header footer aside form ul ol dl table thead tbody tfoot tr figure details fieldset hr menu dialog center".split())
# A start tag that ends an open element of the same kind.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
_LABELS = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_LINK = re.compile(r"<a\s", re.I)
# Words in an element's class, id or role that mark it as no part of the article.
_SIDE_LABELS = frozenset(
    "ad ads advert advertisement adverts sponsor sponsored promo nav navigation menu breadcrumb breadcrumbs sidebar complementary "
    "footer contentinfo banner masthead cookie cookies consent notice popup modal newsletter subscribe share social related "
    "comment comments disqus search".split())
# Names that only say how an element looks or what it is filed under, such as has-sidebar, category-social or comments-open.
_STATES = re.compile(r"(?:has|is|no|with|without|category|tag|format|type)[-_].*|.*[-_](?:open|closed|enabled|disabled)")
# An element that holds more than this share of a page's text is no side element, whatever its label.
WRAPPER_SHARE = 0.9
# Elements that are part of a template only within a larger block: articles have equal headings and lists, too.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 li dt dd td th caption figcaption summary".split())
_LISTS = frozenset("ul ol dl table thead tbody tr".split())


@dataclass
class Element:
    """A block element: its place in the markup and the blocks of text it holds."""

    tag: str
    start: int
    first: int
    side: bool
    labelled: bool = False
    end: int = 0
    last: int = 0
    inside_article: bool = False


@dataclass
class Page:
    """The blocks of text and the block elements of a page, in page order."""

    markup: str
    blocks: list[str] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    @classmethod
    def parse(cls, markup: str | None) -> "Page":
        page, open_elements, parts, at = cls(markup or ""), [], [], 0
        open_tags = Counter()

        def close(place: int, n: int) -> None:
            for element in open_elements[n:]:
                element.end, element.last = place, len(page.blocks)
                open_tags[element.tag] -= 1
            del open_elements[n:]

        def flush() -> None:
            if text := " ".join(html.unescape("".join(parts)).split()):
                page.blocks.append(text)
            parts.clear()

        for token in _TOKEN.finditer(page.markup):
            parts.append(page.markup[at : token.start()])
            at = token.end()
            tag = (token["tag"] or "").lower()
            if tag == "br" or token[1]:
                parts.append(" ")
            if tag not in _PROSE and tag not in _CONTAINERS:
                continue
            flush()
            if token["end"]:
                if open_tags[tag]:
                    close(at, next(i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i].tag == tag))
                continue
            if open_elements and (open_elements[-1].tag == "p" or open_elements[-1].tag in _SIBLINGS.get(tag, ())):
                close(token.start(), len(open_elements) - 1)
            inside = any(e.tag == "article" for e in open_elements[-8:]) or bool(open_elements and open_elements[-1].inside_article)
            side = tag in _SIDE_TAGS or tag == "header" and not inside
            labelled = not side and _has_side_label(tag, token["attributes"])
            element = Element(tag, token.start(), len(page.blocks), side or labelled, labelled, inside_article=inside)
            page.elements.append(element)
            if tag != "hr":
                open_elements.append(element)
                open_tags[tag] += 1
        parts.append(page.markup[at:])
        flush()
        close(len(page.markup), 0)
        page._keep_wrappers()
        return page

    def _keep_wrappers(self) -> None:
        """Labels don't count on elements that hold the article or nearly all text."""
        if not any(e.labelled for e in self.elements):
            return
        by_tag = self._covered(e for e in self.elements if e.side and not e.labelled)
        sizes = [0, *accumulate(0 if covered else len(block) for block, covered in zip(self.blocks, by_tag))]
        article = next((e for e in self.elements if e.tag in ("article", "main") and not e.side and sizes[e.last] > sizes[e.first]), None)
        for e in self.elements:
            if e.labelled and (article and e.start < article.start < e.end or sizes[e.last] - sizes[e.first] > WRAPPER_SHARE * sizes[-1]):
                e.side = e.labelled = False

    def subtrees(self) -> list[tuple[int, Element]]:
        """The elements that can belong to a template, each with its hash.

        These are all but paragraphs of an article, what holds the page, what has no text outside side elements,
        and what is just a heading or a list without links.
        """
        side = self._covered(e for e in self.elements if e.side)
        alone = {(e.first, e.last) for e in self.elements if e.tag in _HEADINGS or e.tag in _LISTS and not self._is_menu(e)}
        return [
            (xxhash.xxh64_intdigest(self.markup[e.start : e.end]) - 2**63, e) for e in self.elements
            if e.tag not in ("html", "body", "main", "article") and not (e.inside_article and e.tag in _PROSE)
            and (e.first, e.last) not in alone and side.find(0, e.first, e.last) >= 0]

    def _is_menu(self, element: Element) -> bool:
        """Whether a list has a link for each of its blocks."""
        return len(_LINK.findall(self.markup, element.start, element.end)) >= element.last - element.first

    def content(self) -> int:
        """A hash of the page's article, or of all its text."""
        return xxhash.xxh64_intdigest("\n".join(self._region([]))) - 2**63

    def text(self, template: set[int]) -> str:
        """The main text with the subtrees of ``template`` deleted."""
        return "\n\n".join(self._region([e for key, e in self.subtrees() if key in template] if template else []))

    def _covered(self, elements: Iterable[Element]) -> bytearray:
        """1 for every block of text in one of ``elements``, else 0."""
        covered, reached = bytearray(len(self.blocks)), 0
        for element in sorted(elements, key=lambda e: e.first):
            first = max(element.first, reached)
            if first < element.last:
                covered[first : element.last] = b"\1" * (element.last - first)
                reached = element.last
        return covered

    def _region(self, deleted: list[Element]) -> list[str]:
        dropped = self._covered([*deleted, *(e for e in self.elements if e.side)])
        for tag in ("article", "main"):
            inside = self._covered(e for e in self.elements if e.tag == tag)
            if any(i and not d for i, d in zip(inside, dropped)):
                return [b for b, i, d in zip(self.blocks, inside, dropped) if i and not d]
        return [b for b, d in zip(self.blocks, dropped) if not d]


def _has_side_label(tag: str, attributes: str) -> bool:
    """Whether a name in the element's class, id or role has a word for side elements; an article must be named just so."""
    if tag in ("html", "body", "main") or not attributes:
        return False
    names = {name for _, value in _LABELS.findall(attributes) for name in value.strip("\"'").lower().split() if not _STATES.fullmatch(name)}
    words = names if tag == "article" else {word for name in names for word in re.split(r"[^a-z]+", name)}
    return not words.isdisjoint(_SIDE_LABELS)


def _subtree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [Page.parse(text) for text in batch.column("_html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("_host"), batch.column("_page"), pa.array([p.content() for p in pages], pa.int64()),
             pa.array([list({key for key, _ in p.subtrees()}) for p in pages], pa.list_(pa.int64()))],
            ["_host", "_page", "content", "subtrees"])


def page_templates(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """``_host, _page, template``: for each page, the hashes of its subtrees that recur on its host's pages.

    A page's list is never longer than its own subtrees, however large the host.
    Subtrees that only stand on copies of one page are no template.
    """
    rows = pages.select("_host", "_page", "_html").mapInArrow(_subtree_rows, "_host string, _page long, content long, subtrees array<long>")
    found = scratch.store(rows.select("_host", "_page", "content", F.explode("subtrees").alias("subtree")), "subtrees")
    counted = found.groupBy("_host", "subtree").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("varied"))
    # Stored, the table has a measured size: Spark sends it to all tasks if it is small and else splits hot subtrees.
    recurring = scratch.store(counted.filter(F.col("varied") & (F.col("n") >= TEMPLATE_PAGES)).select("_host", "subtree"), "recurring")
    matched = found.join(recurring, ["_host", "subtree"]).groupBy("_host", "_page").agg(F.collect_set("subtree").alias("template"))
    return scratch.store(matched, "templates")


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without the markup and with ``text`` and ``n_chars``, replacing columns of these names.

    Blocks are joined by an empty line; white space within a block is one space.
    A NULL or empty page has the empty text. Pages without a URL form a host.
    """
    scratch = Scratch(pages.sparkSession, "main-text")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    # Equal pages of a host have one key, as they have one template.
    hosted = pages.select(*kept, host.alias("_host"), F.xxhash64(html_col).alias("_page"), F.col(html_col).alias("_html"))
    templates = page_templates(hosted, scratch)
    joined = hosted.join(templates, ["_host", "_page"], "left").select(*kept, "_html", "template")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for markup, template in zip(batch.column("_html"), batch.column("template")):
                found.append(Page.parse(markup.as_py()).text(set(template.as_py() or ())))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], [*kept, "text", "n_chars"])

    schema = hosted.select(*kept, F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return joined.mapInArrow(texts, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page in the ``pages`` table."""
    return extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))

"""Main text of web pages, with each site's template taken out.

Menus, share bars and notices recur on many pages of a site. Every container
element of a page is hashed with all that it holds, the hashes are counted for
each host, and what recurs with many of the host's articles is deleted there.
Containers whose name or class says that they aren't the article go as well, unless they
hold it. Within an article, names that its own parts may have count for lists of links only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property
from html import unescape
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightdesk.llm.arrays import lists
from freightdesk.session import materialize

#: A subtree is template when it stands with at least so many different articles of a host, and so large a share of them.
LEAST_PAGES, LEAST_SHARE = 5, 0.1
#: So many articles are enough on a host of any size.
ENOUGH_PAGES = 100

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
_RAW = frozenset("script style title textarea noscript iframe".split())
#: Elements that hold running text: they start a block and are never template by themselves.
_TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption address".split())
_CONTAINER = frozenset(("html body main article section div ul ol dl table thead tbody tfoot tr figure fieldset details "
                        "nav header footer aside form hr").split())
_BLOCK = _TEXT | _CONTAINER
#: Elements that the start of another one of the same family ends.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
         "tr": {"tr", "td", "th"}, "option": {"option"}}
_DROPPED = _RAW | frozenset(
    "head nav header footer aside form button select svg template object canvas audio video dialog".split())
#: Whole names in a class, id or role that mark an element as something else than the article.
_DROPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer header masthead cookie cookies consent notice popup modal newsletter subscribe share sharing social "
    "related comment comments disqus complementary contentinfo search "
    "ad-slot ad-container ad-banner site-header site-footer site-nav site-navigation main-nav main-menu nav-menu nav-links "
    "cookie-banner cookie-notice cookie-consent newsletter-signup share-buttons share-links social-links social-share "
    "related-posts related-articles comment-list comments-area comment-respond search-form widget-area".split())
#: Those that parts of an article may have as well. Within one they count for lists of links only.
_ARTICLE_NAMES = frozenset("header masthead footer menu nav navigation banner search notice related complementary contentinfo".split())
#: Names of readers' comments; "no-comments" and the like say something about the page.
_COMMENTS = re.compile(r"(?!(?:no|has|with|hide|show|allow)[-_])(?:\w+[-_])*comments?(?:[-_](?:area|body|form|item|list|section|text|thread|wrapper))?")
_ARTICLE = frozenset(("article", "main"))
#: Elements whose names count: containers, but no parts of tables and no running text.
_NAMED = _CONTAINER - frozenset("thead tbody tfoot tr hr".split())


def _names(element: str, attributes: str, within: bool) -> frozenset[str]:
    """What a container is called. Ids of sections, and all ids within an article, are link targets that tell their topic."""
    if element not in _NAMED:
        return frozenset()
    names = {kind.lower(): "".join(values).lower().split() for kind, *values in _NAMES.findall(attributes)}
    if within or element == "section" or "section" in names.get("class", ()):
        names.pop("id", None)
    return frozenset(name for found in names.values() for name in found)


class Element(NamedTuple):
    name: str
    parent: int
    start: int
    names: frozenset[str]
    within: int = 0  # the innermost article around it


class Page:
    """The elements of a page and its texts, each with the element that it stands in."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.elements = [Element("", -1, 0, frozenset())]
        self.ends = [len(html)]
        self.texts: list[tuple[int, str]] = []  # a line break mark stands for the border of a block
        at, stack = 0, [0]

        def close(depth: int, end: int) -> None:
            while len(stack) > depth:
                element = stack.pop()
                self.ends[element] = end
                if self.elements[element].name in _BLOCK:
                    self.texts.append((stack[-1], "\n"))

        def depth_of(names: frozenset[str] | set[str], walls: frozenset[str]) -> int | None:
            for depth in range(len(stack) - 1, 0, -1):
                name = self.elements[stack[depth]].name
                if name in names:
                    return depth
                if name in walls:
                    return None
            return None

        while tag := _TAG.search(html, at):
            if tag.start() > at:
                self.texts.append((stack[-1], html[at:tag.start()]))
            at, name = tag.end(), (tag[2] or "").lower()
            if not name:
                continue
            if tag[1]:
                walls = frozenset(("article", "body", "html")) - {name} if name not in ("body", "html") else frozenset()
                if (depth := depth_of({name}, walls)) is not None:
                    close(depth, at)
                continue
            if name in _BLOCK and (depth := depth_of({"p"}, _BLOCK - {"p"})) is not None:
                close(depth, tag.start())
            if name in _ENDS and (depth := depth_of(_ENDS[name], frozenset(("ul", "ol", "dl", "table", "select")))) is not None:
                close(depth, tag.start())
            if name == "br":
                self.texts.append((stack[-1], " "))
            if name in _BLOCK:
                self.texts.append((stack[-1], "\n"))
            if name in _VOID or tag[3].endswith("/") and name not in _BLOCK:
                continue
            around = self.elements[stack[-1]]
            within = stack[-1] if around.name == "article" else around.within
            names = _names(name, tag[3], within > 0) if "=" in tag[3] else frozenset()
            self.elements.append(Element(name, stack[-1], tag.start(), names, within))
            self.ends.append(len(html))
            stack.append(len(self.elements) - 1)
            if name in _RAW:
                end = re.compile(rf"</{name}\s*>", re.I).search(html, at)
                self.texts.append((stack[-1], html[at:end.start() if end else len(html)]))
                at = end.end() if end else len(html)
                close(len(stack) - 1, at)
        if at < len(html):
            self.texts.append((stack[-1], html[at:]))

    def containers(self) -> Iterator[tuple[int, int]]:
        """(element, hash) of what may be template: containers with text that counts, no article and less than half of the text."""
        sizes = self.sizes
        article = [e.name in _ARTICLE for e in self.elements]
        for element in range(len(self.elements) - 1, 0, -1):
            article[self.elements[element].parent] |= article[element]
        for element, (name, _, start, *_) in enumerate(self.elements):
            if name in _CONTAINER and self.counts[element] and not article[element] and 0 < 2 * sizes[element] < sizes[0]:
                yield element, xxhash.xxh64_intdigest(self.html[start:self.ends[element]]) - (1 << 63)

    @cached_property
    def sizes(self) -> list[int]:
        """How much text each element shows."""
        sizes = [0] * len(self.elements)
        for element, text in self.texts:
            if self.elements[element].name not in _RAW:
                sizes[element] += len(text.strip())
        for element in range(len(sizes) - 1, 0, -1):
            if self.elements[element].name != "head":
                sizes[self.elements[element].parent] += sizes[element]
        return sizes

    def _article(self, sizes: list[int]) -> int:
        """The longest article or main element, or else the innermost one with the top heading and half of the text."""
        marked = [n for n, e in enumerate(self.elements) if e.name in _ARTICLE]
        if marked:
            article = max(marked, key=sizes.__getitem__)
            for inner in marked:
                if article < inner and self.elements[inner].start < self.ends[article] and 2 * sizes[inner] > sizes[article]:
                    article = inner
            return article
        _, article = min(((e.name, n) for n, e in enumerate(self.elements) if e.name in ("h1", "h2", "h3", "p")), default=("", 0))
        while article and 2 * sizes[article] < sizes[0]:
            article = self.elements[article].parent
        return article

    @cached_property
    def _linked(self) -> list[int]:
        """How much of each element's text is in links."""
        sizes = [size if e.name == "a" else 0 for size, e in zip(self.sizes, self.elements)]
        for element in range(len(sizes) - 1, 0, -1):
            sizes[self.elements[element].parent] += sizes[element]
        return sizes

    @cached_property
    def _nested(self) -> dict[int, int]:
        """How much of an article's text stands in articles within it."""
        found: dict[int, int] = {}
        for number, element in enumerate(self.elements):
            if element.name == "article" and element.within:
                found[element.within] = found.get(element.within, 0) + self.sizes[number]
        return found

    def _is_other(self, number: int) -> bool:
        """Whether an element, by what it is or is called, isn't part of the article.

        Articles within one that has more text of its own are comments on it.
        """
        name, _, _, names, within = self.elements[number]
        if name in _DROPPED:
            return True
        if name == "article" and within and self.sizes[within] - self._nested[within] >= self.sizes[number]:
            return True
        if not names or name in ("html", "body"):
            return False
        found = names & _DROPPED_NAMES
        if within and found <= _ARTICLE_NAMES:
            found = found if 0 < self.sizes[number] <= 2 * self._linked[number] else frozenset()
        return bool(found) or any(map(_COMMENTS.fullmatch, names))

    def _unwanted(self) -> list[bool]:
        """Whether each element is, or stands in, one whose name says that it isn't the article.

        The article's own names don't count, nor do those of elements around it
        if without them less text than the article would be left.
        """
        other = [False, *map(self._is_other, range(1, len(self.elements)))]

        def marked(spared: set[int]) -> list[bool]:
            gone = [False]
            for number, element in enumerate(self.elements[1:], 1):
                gone.append(gone[element.parent] or other[number] and number not in spared)
            return gone

        gone = marked(set())
        if not any(gone[n] for n, e in enumerate(self.elements) if e.name not in _RAW and e.name != "head"):
            return gone
        sizes = self.sizes
        article = self._article(sizes)
        if not gone[article]:
            return gone
        gone = marked({article})
        if gone[article] and sizes[article] > sum(len(t.strip()) for e, t in self.texts if not gone[e]):
            around = {article}
            while article := self.elements[article].parent:
                around.add(article)
            gone = marked(around)
        return gone

    @cached_property
    def counts(self) -> list[bool]:
        """Whether each element's text belongs to the page's text, site templates aside."""
        gone, inside = self._unwanted(), [False]
        for number, (name, parent, *_) in enumerate(self.elements[1:], 1):
            inside.append(inside[parent] or name in _ARTICLE and not gone[number])
        only = any(inside)
        return [not g and (i or not only) for g, i in zip(gone, inside)]

    def text(self, template: frozenset[int] | set[int] = frozenset()) -> str:
        """The page's blocks of text, or those of its articles if it has any."""
        deleted = {e for e, digest in self.containers() if digest in template} if template else set()
        gone = [False]
        for number, element in enumerate(self.elements[1:], 1):
            gone.append(gone[element.parent] or number in deleted)
        blocks, block = [], []
        for element, text in [*self.texts, (0, "\n")]:
            if text == "\n":
                if whole := _SPACE.sub(" ", unescape("".join(block))).strip():
                    blocks.append(whole)
                block = []
            elif self.counts[element] and not gone[element]:
                block.append(text)
        return "\n\n".join(blocks)


def site_templates(pages: DataFrame, least: int = LEAST_PAGES, share: float = LEAST_SHARE,
                   enough: int = ENOUGH_PAGES) -> DataFrame:
    """(page, template): the hashes of site template on each page of ``pages(page, host, html)``.

    A subtree counts once for each article text that it stands with, so copies
    of an article under many addresses don't make its parts template.
    Pages without template are left out.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [Page(h.as_py()) for h in batch.column(2)]
            found = [np.array(sorted({0, *(d for _, d in p.containers())}), np.int64) for p in read]
            articles = pa.array([xxhash.xxh64_intdigest(p.text()) - (1 << 63) for p in read], pa.int64())
            yield pa.record_batch([batch.column(0), batch.column(1), articles,
                                   lists(np.concatenate([np.zeros(0, np.int64), *found]), np.array([len(f) for f in found], int))],
                                  ["page", "host", "article", "hashes"])

    subtrees = materialize(pages.where("host <> ''").select("page", "host", "html").mapInArrow(
        hashed, "page long, host string, article long, hashes array<long>"))
    counts = materialize(subtrees.select("host", "article", F.explode("hashes").alias("hash")).distinct().groupBy("host", "hash").count())
    total = counts.where("hash = 0").select("host", F.col("count").alias("articles"))  # 0 stands once on every page
    often = counts.where(f"hash <> 0 AND count >= {int(least)}").join(total, "host").where(
        F.col("count") >= F.least(share * F.col("articles"), F.lit(float(enough)))).select("host", "hash")
    return subtrees.select("page", "host", F.explode("hashes").alias("hash")).where("hash <> 0").join(
        often, ["host", "hash"]).groupBy("page").agg(F.collect_set("hash").alias("template"))


def extract(pages: DataFrame, least: int = LEAST_PAGES, share: float = LEAST_SHARE, enough: int = ENOUGH_PAGES) -> DataFrame:
    """(page_id, url, text) for each row of ``pages(page_id, url, html)``.

    ``text`` has the article's blocks in page order with an empty line between
    them. Character references are decoded, and white space within a block
    becomes one space. Where a page has article or main elements, only their
    text counts.

    Null and empty html give an empty text. Pages whose url is null or has no
    host are compared with no others. Repeated rows are pages of their own.
    Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    pages = pages.withColumn("page", F.xxhash64("host", "html"))
    templates = materialize(site_templates(pages, least, share, enough))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(h.as_py()).text(set(t.as_py() or ())) for h, t in zip(batch.column(2), batch.column(3))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(templates, "page", "left").select("page_id", "url", "html", "template").mapInArrow(
        read, f"page_id {kind}, url string, text string")

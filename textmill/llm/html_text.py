"""Main text of web pages by scoring the tree of elements.

Every paragraph earns points for its length and its commas and passes them to
the elements around it, half as many for each level up.  An element's points
are discounted by the share of its text that is in links.  The <article> or
<main> around the best element is taken.  Without one it is the best element,
with the headings, paragraphs and other prose beside it and beside the elements
around it, as long as these hold little else.
Menus, scripts and other parts that never hold an article are left out
before.  So are elements with a class or id that names such a part.  Forms, and elements
where such a word is part of a longer name, as in "comment-list", are left out unless
the page's heading or first article is inside: then they are wrapped around the page.
Names that only tell how a page is laid out, as "has-sidebar", don't count.  How much text
an element has makes no difference.

Inside a block white space becomes one space; blocks are joined by line breaks
in page order.  Null and empty pages, and pages without text, give an empty text.
Pages of any nesting depth are read without recursion.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.common import read_columns, ready_for_python

#: Elements whose content isn't text of the page, or never part of an article.
NEVER_TEXT = frozenset(
    "script style noscript template svg math iframe object canvas audio video map head title "
    "nav aside footer button select option textarea input label legend dialog menu".split()
)
#: Words in a class, id or role that mark parts around the article.
AROUND = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo promoted promotion related replies respond search share sharing sidebar signup "
    "skip social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that turn a name with one of those into a description of the page's layout.
LAYOUT = frozenset("has no with without open opened closed enabled disabled left right layout page".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: What an opening tag closes if it is still open, up to the element that holds both.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table article section div body html main td th blockquote".split())
#: Added to the score of elements that are there to hold an article.
ARTICLE_BONUS = {"article": 25.0, "main": 15.0}

#: The largest share of links in text beside the best element.
MOST_LINKS = 0.25
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold text of an article, however short it is.
PROSE = HEADINGS | frozenset("p pre blockquote ul ol dl table figure hgroup".split())
#: Text of this many characters, or that ends like a sentence, is prose in other elements too.
PROSE_CHARS = 80

_NAME_PARTS = re.compile(r"[a-z]+")


class Element:
    __slots__ = ("tag", "parent", "chars", "link_chars", "points", "skipped", "doubtful", "wraps", "prose")

    def __init__(self, tag: str, parent: Element | None, skipped: bool, doubtful: bool = False):
        self.tag, self.parent, self.skipped = tag, parent, skipped
        #: The nearest element from here upwards that may stand around the article or be wrapped around the page.
        self.doubtful: Element | None = self if doubtful else parent and parent.doubtful
        self.wraps = False
        self.prose = tag in PROSE
        self.chars = self.link_chars = 0
        self.points = ARTICLE_BONUS.get(tag, 0.0)

    def score(self) -> float:
        return self.points * (1 - self.link_chars / self.chars) if self.chars else 0.0

    def belongs(self) -> bool:
        """Whether it is part of the article that it stands beside."""
        return self.prose and 0 < self.chars and self.link_chars <= MOST_LINKS * self.chars


class PageReader(HTMLParser):
    """Collects the blocks of text of a page and the element that each is in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.here = self.root = Element("", None, False)
        self.elements: list[Element] = []
        self.pieces: list[list[tuple[str, Element, bool]]] = []
        self.text: list[tuple[str, Element, bool]] = []
        self.links = 0
        self.started = False

    def end_block(self) -> None:
        if self.text:
            self.pieces.append(self.text)
        self.text = []

    def mark_wrappers(self) -> None:
        """The heading or first article is here, so what is around it belongs to the page."""
        at = self.here.doubtful
        while at and not at.wraps:
            at.wraps = True
            at = at.parent.doubtful

    def blocks(self) -> list[tuple[Element, str, int]]:
        """The element, text and characters in links of each block that isn't around the article."""
        stays = {None: True}
        for element in self.elements:  # parents come first
            if element.doubtful is element:
                stays[element] = element.wraps and stays[element.parent.doubtful]
        found = self._joined([[piece for piece in block if stays[piece[1].doubtful]] for block in self.pieces])
        return found or self._joined(self.pieces)

    @staticmethod
    def _joined(blocks: list[list[tuple[str, Element, bool]]]) -> list[tuple[Element, str, int]]:
        found = []
        for block in blocks:
            if text := " ".join("".join([data for data, _, _ in block]).split()):
                found.append((block[0][1], text, min(sum(len(data.strip()) for data, _, linked in block if linked), len(text))))
        return found

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self.here.skipped:
            self.text.append((" ", self.here, False))
        if tag in BLOCKS:
            self.end_block()
            self.close_before(tag)
        if tag in VOID:
            return
        skipped = self.here.skipped or tag in NEVER_TEXT or (tag == "header" and not self.within("article", "main"))
        doubtful = tag == "form"
        if not skipped and tag not in ("html", "body", "article", "main"):
            names = {name for k, v in attrs if k in ("class", "id", "role") and v for name in v.lower().split()}
            skipped = not AROUND.isdisjoint(names)
            parts = [set(_NAME_PARTS.findall(name)) for name in names]
            doubtful |= any(AROUND & words and not LAYOUT & words for words in parts)
        self.here = Element(tag, self.here, skipped, doubtful)
        if not skipped and (tag in ("h1", "main") or tag == "article" and not self.started):
            self.started = True  # articles that come later can be comments
            self.mark_wrappers()
        self.elements.append(self.here)
        self.links += tag == "a"

    def within(self, *tags: str) -> bool:
        at: Element | None = self.here
        while at and at.tag not in tags:
            at = at.parent
        return at is not None

    def close_before(self, tag: str) -> None:
        """Blocks end an open paragraph; list items and cells end the one before."""
        closed = CLOSES.get(tag, set()) | {"p"}
        at: Element | None = self.here
        while at and at.tag not in SCOPES:
            if at.tag in closed:
                self.leave(at)
                return
            at = at.parent
        if tag in CLOSES and at and at.tag in closed:
            self.leave(at)

    def leave(self, element: Element) -> None:
        while self.here is not element:
            self.links -= self.here.tag == "a"
            self.here = self.here.parent
        self.links -= element.tag == "a"
        self.here = element.parent

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        at: Element | None = self.here
        while at and at.tag != tag:
            at = at.parent
        if at and at.parent:
            self.leave(at)

    def handle_data(self, data: str) -> None:
        if self.here.skipped:
            return
        self.text.append((data, self.here, self.links > 0))


def article_parts(page: PageReader) -> tuple[set[Element], set[Element]]:
    """The elements that make up the article, and those around them whose own loose text belongs to it."""
    holders = [e for e in page.elements if e.tag in BLOCKS and e.tag not in ("html", "p")]
    best = max(holders, key=Element.score, default=page.root)
    if best.score() == 0:
        return {page.root}, set()
    for tag in ARTICLE_BONUS:
        at: Element | None = best
        while at and at.tag != tag:
            at = at.parent
        if at and at.link_chars <= max(MOST_LINKS * at.chars, best.link_chars):
            return {at}, set()
    beside: dict[Element, list[Element]] = defaultdict(list)
    for element in page.elements:
        if element.tag in BLOCKS:
            beside[element.parent].append(element)
    least = max(10.0, 0.2 * best.score())
    kept, outer, at = {best}, set(), best
    while at.parent:
        kept.update(e for e in beside[at.parent] if e is not at and (e.belongs() or (at is best and e.score() >= least)))
        at = at.parent
        outer.add(at)
        if at.tag in ARTICLE_BONUS or at.parent and 2 * (at.chars - at.link_chars) < at.parent.chars - at.parent.link_chars:
            break
    return kept, outer


def main_text(html: str | None) -> str:
    """The article's text."""
    page = PageReader()
    page.feed(html or "")
    page.close()
    page.end_block()
    blocks = []
    for holder, text, linked in page.blocks():
        holder.chars += len(text)
        holder.link_chars += linked
        share = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        at = holder
        while at.parent and at.tag not in BLOCKS:
            at = at.parent
        at.prose |= len(text) >= PROSE_CHARS or text[-1] in ".!?\u2026\u3002"
        blocks.append((holder, at, text, linked))
        if at.tag in ("p", "pre", "li") or at.tag in HEADINGS:
            at = at.parent
        while at and share > 0.01:
            at.points += share
            at, share = at.parent, share / 2
    for element in reversed(page.elements):  # children come after their parents
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.prose |= element.prose and element.chars > 0
    kept, outer = article_parts(page)
    out = []
    inside: dict[Element, bool] = {}
    for holder, block, text, linked in blocks:
        at, path = holder, []
        while at is not None and at not in kept and at not in inside:
            path.append(at)
            at = at.parent
        found = at is not None and inside.get(at, at in kept)
        inside.update((x, found) for x in path)
        if found or (block in outer and linked <= MOST_LINKS * len(text)):
            out.append(text)
    return "\n".join(out)


def text_column(spark: SparkSession, html: Column) -> Column:
    ready_for_python(spark)

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return extract(html)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html`` in ``text`` and its length in ``n_chars``, which replace columns of those names."""
    return pages.withColumn("text", text_column(pages.sparkSession, F.col("html"))).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_columns(spark, data_dir, "pages", ["page_id", "url", "html"])
    return extract_pages(pages).select("page_id", "url", "text", "n_chars")

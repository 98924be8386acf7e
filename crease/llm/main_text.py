"""Extract the main text of web pages.

A page is read into a tree of blocks. Each paragraph passes points for its length
and commas to the elements around it, and links lower an element's score. The best
element and its siblings are the article; beside an article element, only siblings
that score well are. Menus, adverts and other furniture are left out by tag or by the
words in their class, id and role.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.corpus import map_batches, pages
from crease.llm.text_arrays import blocks

#: Comments, elements whose content is no markup, declarations and tags. Quotes count only after ``=``.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|iframe|noembed|noframes)\b[^>]*+(?:>.*?(?:</(?P=raw)\b[^>]*+(?:>|\Z)|\Z)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.I | re.S,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

PARAGRAPHS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption td th caption address summary".split())
BLOCKS = PARAGRAPHS | set(
    "html body main article section div header footer nav aside form fieldset ul ol dl menu table thead tbody tfoot "
    "tr figure details dialog hr center search".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text. A header counts as furniture only outside an article.
FURNITURE = set(
    "nav footer aside form menu dialog search button select label svg canvas audio video object noscript template".split()
)
#: Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar "
    "header masthead footer contentinfo copyright sidebar aside complementary widget widgets "
    "comment comments commentlist disqus replies respond reply "
    "cookie cookies consent gdpr notice notices notification alert popup modal overlay dialog "
    "share sharing social related recommended recommendations newsletter subscribe subscription signup login "
    "search form hidden".split()
)
#: Words that may stand beside those; in an article, any other word makes it the name of a section.
PLAIN_WORDS = set("bar block box button buttons container content icons inner item items link links list panel posts row section wrap wrapper".split())
#: Words that mark furniture around an article, but often a part of it inside.
ARTICLE_WORDS = {"header", "form", "search"}
#: With these, a class describes the page around the furniture: ``has-sidebar``.
ABOUT_THE_PAGE = {"has", "with", "no"}
#: Elements that a new one of the same group ends, unless one of the last group lies between.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
}
COMMAS = re.compile("[,،、，]")
#: A paragraph's points shrink by this on the way to each further ancestor.
SHARES = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
#: Above this share of linked characters, a list or box outside an article is a menu.
MOSTLY_LINKS = 0.5


@dataclass(slots=True)
class Element:
    """A block-level element; ``parent`` is its place in the page's list, always before its own."""

    tag: str
    parent: int
    dropped: bool
    in_article: bool = False
    score: float = 0.0
    size: int = 0
    linked: int = 0


@dataclass(slots=True)
class Page:
    """The block elements of a page, and its text blocks as element, text and linked characters."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1, False)])
    texts: list[tuple[int, str, int]] = field(default_factory=list)


def _is_furniture(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in FURNITURE:
        return True
    if not attributes.strip() or tag in ("html", "body", "main", "article") and "comment" not in attributes.lower():
        return False
    names = " ".join(NAMES.findall(attributes))
    if HIDDEN.search(attributes):
        return True
    names = re.sub("([a-z])([A-Z])", r"\1-\2", names).lower()
    if in_article:
        marks = FURNITURE_WORDS - ARTICLE_WORDS
        named = (set(re.findall("[a-z]+", name)) for name in names.replace('"', " ").replace("'", " ").split())
        return any(words & marks and words <= marks | PLAIN_WORDS for words in named)
    words = set(re.findall("[a-z]+", names))
    return bool(words & FURNITURE_WORDS and not words & ABOUT_THE_PAGE)


def read_page(html: str) -> Page:
    """Read markup as browsers do: forgiving about missing and misplaced end tags."""
    page = Page()
    #: Open tags with their block element, whether they are in a link and whether inline furniture.
    opened = [("html", 0, False, False)]
    pieces: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(pieces)).split()):
            page.texts.append((opened[-1][1], text, min(linked, len(text))))
        pieces.clear()
        linked = 0

    def close(tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is around it first."""
        for i in range(len(opened) - 1, 0, -1):
            if opened[i][0] in tags:
                del opened[i:]
                return
            if opened[i][0] in within:
                return

    at = 0
    for found in MARKUP.finditer(html):
        _, _, in_link, skipped = opened[-1]
        if found.start() > at and not skipped:
            pieces.append(html[at : found.start()])
            linked += in_link * (found.start() - at)
        at, tag = found.end(), (found["tag"] or "").lower()
        if tag == "br":
            pieces.append(" ")
        if not tag or tag in EMPTY and tag != "hr":
            continue
        block = tag in BLOCKS
        if block:
            end_block()
        if found["end"]:
            close({tag}, set() if block else BLOCKS)
            continue
        if block:
            close({"p"}, BLOCKS - {"p"})
        if tag in ENDED_BY:
            close(*ENDED_BY[tag])
        if tag == "hr":
            continue
        _, parent, in_link, skipped = opened[-1]
        in_article = page.elements[parent].in_article
        furniture = _is_furniture(tag, found["attributes"], in_article)
        if block:
            page.elements.append(Element(tag, parent, furniture, in_article or tag == "article"))
            parent = len(page.elements) - 1
        opened.append((tag, parent, in_link or tag == "a", skipped or furniture and not block))
    if not opened[-1][3]:
        pieces.append(html[at:])
    end_block()
    return page


def _drop_furniture(elements: list[Element]) -> None:
    """Pass the mark of furniture on to what is inside, but never around an article."""
    around = set()
    for place, e in enumerate(elements):
        if e.tag in ("main", "article") and not e.dropped:
            while place > 0 and place not in around:
                around.add(place)
                place = elements[place].parent
    for place, e in enumerate(elements[1:], 1):
        furniture = e.dropped or e.tag == "header" and not e.in_article
        e.dropped = elements[e.parent].dropped or furniture and place not in around


def _score(page: Page) -> None:
    """Give the points of all paragraphs to the elements around them, less for links."""
    elements = page.elements
    for place, text, linked in page.texts:
        if elements[place].dropped:
            continue
        elements[place].size += len(text)
        elements[place].linked += linked
        points = (1 + len(COMMAS.findall(text)) + min(len(text) / 100, 3)) * (1 - linked / len(text))
        if elements[place].tag in PARAGRAPHS and place:
            place = elements[place].parent
        for share in SHARES:
            if place < 0:
                break
            elements[place].score += points * share
            place = elements[place].parent
    for e in reversed(elements[1:]):
        elements[e.parent].size += e.size
        elements[e.parent].linked += e.linked
    for e in elements:
        e.score *= 1 - e.linked / max(1, e.size)


def extract_text(html: str) -> str:
    """The article of a page: its blocks in page order, one a line."""
    page = read_page(html)
    elements = page.elements
    _drop_furniture(elements)
    _score(page)
    best = max(range(len(elements)), key=lambda i: (not elements[i].dropped, elements[i].score))
    place = best
    while place > 0 and elements[place].tag != "article":
        place = elements[place].parent
    best = place or best
    kept = [False] * len(elements)
    for place, e in enumerate(elements):
        menu = e.tag not in PARAGRAPHS and e.linked > MOSTLY_LINKS * e.size and not e.in_article
        part = place > 0 and (kept[e.parent] or e.parent == elements[best].parent)
        kept[place] = place == best or part and not e.dropped and not menu
    return "\n".join(text for place, text, _ in page.texts if kept[place] and not elements[place].dropped)


def with_main_text(pages: DataFrame, html: str = "html", to: str = "text") -> DataFrame:
    """Add the main text of each page as column ``to``, replacing one of that name.

    Null and empty pages, and pages of nothing but furniture, have an empty text.
    """
    rest = pages if to == html else pages.drop(to)
    place = rest.columns.index(html)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _ in blocks(batches, place):
            texts = [extract_text(h) for h in pc.fill_null(part.column(place), "").to_pylist()]
            yield part.append_column("_main_text", pa.array(texts, pa.string()))

    kind = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    found = map_batches(rest, add, f"{kind}, _main_text string")
    return found.withColumn(to, F.col("_main_text")).drop("_main_text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    found = with_main_text(pages(spark, data_dir).select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

"""Main text of web pages by line-block distribution.

Markup is stripped so that every block of a page becomes a line. Menus, headers, footers,
forms, scripts and parts named as adverts, notices, sidebars or comments leave a gap of
empty lines. The text length of a few lines at a time is summed along the page: where the
sum surges the main text begins, where it dives to nothing the main text ends, and all
lines between are kept. Links don't count towards a line's length, so unnamed menus stay
flat. A marked article is parted from what surrounds it by gaps, and its lines are measured
like all others. Where most of an article's or a division's text is kept, so are its short
lines, such as a byline or a last sentence after an advert.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

#: Lines whose lengths are summed, and the sum that starts a text.
LINES, SURGE = 3, 86
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^<>\"']++|\"[^\"<]*+\"|'[^'<]*+'|[\"'])*+)>", re.S)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements left out whole, whatever their content looks like, and what ends them.
RAW = {name: re.compile(rf"</{name}\b[^>]*>", re.I) for name in "script style noscript template textarea title svg iframe object select".split()}
ASIDE = frozenset("nav footer aside form button dialog menu header".split())
ARTICLE = frozenset(["article", "main"])
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Elements whose lines belong together; all within an article do.
DIVISIONS = frozenset("div section".split())
#: Words, in a class, id or role, that tell a part beside the main text, and words that may follow them.
PARTS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice popup promo promoted related share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split())
PLACES = frozenset(
    "area articles bar block bottom box button buttons container content form global icons inner item items left links "
    "list main mobile outer overlay page posts primary right secondary section site slot text thread top unit wrap wrapper".split())
#: A name with one of these tells what the part around has or lacks.
OF_OTHERS = frozenset("no not with without has have is show hide enable disable".split())
#: What a page's own header, not an article's, is named after.
OF_PAGE = frozenset("header site page main top global".split())
#: Parts that stay beside the main text even where they are longer.
NEVER_MAIN = frozenset("nav footer aside button menu".split())
REPLIES = re.compile(r"comment|disqus", re.I)
#: Elements whose end tag may be left out, by the elements that end them when they open.
CELLS = frozenset(["td", "th"])
ROWS = CELLS | {"tr"}
ENDED_BY = {
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]), "td": CELLS, "th": CELLS, "tr": ROWS,
    **dict.fromkeys(["tbody", "thead", "tfoot"], ROWS | {"tbody", "thead", "tfoot"})}
PARAGRAPH = frozenset("p")


def tells_part(name: str, in_article: bool) -> bool:
    """Whether a name such as ``reader-comments`` or ``ad-300x250`` is that of a part beside the
    main text: its last word tells, leaving out places and sizes."""
    words = [w for w in re.split(r"[^a-z0-9]+", name) if w.isalpha()]
    while words and words[-1] in PLACES:
        words.pop()
    if not words or not OF_OTHERS.isdisjoint(words):
        return False
    return words[-1] in PARTS or words[-1] == "header" and not in_article and OF_PAGE.issuperset(words)


def beside(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds page furniture; an article's own header belongs to it."""
    if name in ASIDE:
        return not (name == "header" and in_article)
    if name in ("body", "html") or name in ARTICLE or "=" not in attributes:
        return False
    for found in NAMES.findall(attributes):
        for whole in "".join(found).lower().split():
            if tells_part(whole, in_article):
                return True
    return False


class Tag(NamedTuple):
    """A tag, or a comment or left-out element (without name), with the text before it."""

    start: int
    end: int
    name: str
    opens: bool
    closes: bool
    attributes: str


def tags_of(html: str) -> list[Tag]:
    tags, at = [], 0
    while m := TAG.search(html, at):
        at, name = m.end(), (m[2] or "").lower()
        opens = bool(name) and not m[1] and not m[3].endswith("/")
        if opens and name in RAW:
            end = RAW[name].search(html, at)
            at, name, opens = end.end() if end else len(html), "", False
        tags.append(Tag(m.start(), at, name, opens and name not in EMPTY, bool(m[1]), m[3] or ""))
    return tags


class Extent(NamedTuple):
    """The tag that ends an element, the first tag and place after it, and the text it holds."""

    last: int
    next: int
    at: int
    size: int
    article_size: int


def extents(html: str, tags: list[Tag]) -> tuple[dict[int, Extent], int, int]:
    """The extent of every element by its tag's number, and the size of all text and of the
    text in articles. Elements without end tag end with their parent or at the next sibling."""
    found: dict[int, Extent] = {}
    stack: list[tuple[str, int, int, int]] = []
    blocks: list[int] = []  # places in the stack of elements that aren't inline
    opened: Counter[str] = Counter()
    size = article_size = at = 0

    def pop(last: int, after: int, place: int) -> None:
        name, k, before, article_before = stack.pop()
        if blocks and blocks[-1] == len(stack):
            blocks.pop()
        opened[name] -= 1
        found[k] = Extent(last, after, place, size - before, article_size - article_before)

    def end_open(names: frozenset[str], k: int) -> None:
        while blocks and stack[blocks[-1]][0] in names:
            for _ in range(len(stack) - blocks[-1]):
                pop(k, k, tags[k].start)

    for k, tag in enumerate(tags):
        length = len(html[at:tag.start].strip())
        size += length
        article_size += length * (opened["article"] + opened["main"] > 0)
        at = tag.end
        if tag.opens:
            if tag.name not in INLINE:
                end_open(PARAGRAPH, k)
            if tag.name in ENDED_BY:
                end_open(ENDED_BY[tag.name], k)
            if tag.name not in INLINE:
                blocks.append(len(stack))
            stack.append((tag.name, k, size, article_size))
            opened[tag.name] += 1
        elif tag.closes and opened[tag.name] and (tag.name not in INLINE or stack[-1][0] in INLINE):
            while stack[-1][0] != tag.name:
                pop(k, k, tag.start)
            pop(k, k + 1, tag.end)
    size += len(html[at:].strip())
    while stack:
        pop(len(tags), len(tags), len(html))
    return found, size, article_size


class Line(NamedTuple):
    """A block's text, its length outside links, and the article or division it belongs to."""

    text: str
    size: int
    home: int
    in_article: bool = False


GAP = [Line("", 0, -1)] * LINES


def lines_of(html: str) -> Iterator[Line]:
    """The lines of a page; parts beside the main text and the borders of articles give
    ``LINES`` empty lines. A part that holds most of the page's text, or of its articles',
    is no such part."""
    tags = tags_of(html)
    ends, size, article_size = extents(html, tags)
    parts: list[str] = []
    homes = [(len(tags), -1)]  # where each open article or division ends, and its number
    linked = at = k = 0
    article_end, link_end = 0, -1

    def line() -> Iterator[Line]:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            yield Line(text, max(0, len(text) - linked), homes[-1][1], article_end > 0)
        parts.clear()
        linked = 0

    def main(name: str, attributes: str, held: Extent) -> bool:
        return name not in NEVER_MAIN and not REPLIES.search(attributes) and (
            2 * held.size > size or 2 * held.article_size > article_size)

    while k < len(tags):
        tag = tags[k]
        parts.append(html[at:tag.start])
        linked += (tag.start - at) * (k <= link_end)
        at = tag.end
        if article_end and k >= article_end:
            yield from line()
            yield from GAP
            article_end = 0
        while len(homes) > 1 and k >= homes[-1][0]:
            yield from line()
            homes.pop()
        name, held = tag.name, ends.get(k)
        if held and beside(name, tag.attributes, article_end > 0) and not main(name, tag.attributes, held):
            yield from line()
            yield from GAP
            k, at = held.next, held.at
            continue
        if name == "a":
            link_end = held.last if held else -1
        elif name == "br":
            parts.append(" ")
        elif name and name not in INLINE:
            if name == "h1" and tag.closes:
                linked = 0  # a page's title may link to the page
            yield from line()
            if held and not article_end and (name in ARTICLE or name in DIVISIONS):
                homes.append((held.last, k))
                if name in ARTICLE:
                    yield from GAP
                    article_end = held.last
        k += 1
    parts.append(html[at:])
    yield from line()


def main_text(html: str | None) -> str:
    """The main text's blocks in page order, joined by one space; empty if there is none."""
    lines = list(lines_of(html or ""))
    sums = [sum(line.size for line in lines[k:k + LINES]) for k in range(len(lines))]
    surge = min(SURGE, max(sums, default=0))  # a page of a few words begins at its densest lines
    kept, begun = [], False
    whole, held, last = Counter(), Counter(), {}
    for k, (line, ahead) in enumerate(zip(lines, sums)):
        begun = ahead > 0 and (begun or line.size > 0 and ahead >= surge)
        kept.append(begun)
        whole[line.home] += line.size
        held[line.home] += line.size * begun
        if line.size and begun:
            last[line.home] = k
    # Lines of links stay in the midst of a text, not after it.
    return " ".join(line.text for k, (line, keep) in enumerate(zip(lines, kept)) if line.text and (
        keep or (line.size or line.in_article and k < last.get(line.home, 0)) and 2 * held[line.home] > whole[line.home]))


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without the html, with ``text``; a column of this name is replaced.

    Null html has empty text. Repeated rows are extracted alike.
    """
    rest = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(*[pages[c] for c in rest], pages[html])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]), "text string"])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(len(rest))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*rest, "text"])

    return rows.mapInArrow(extract, schema)

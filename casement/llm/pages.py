"""Main text of web pages by the distribution of text over lines.

Markup is stripped, and each block of a page becomes a line.  Blocks that are no
article text (menus, forms, adverts and the like) leave an empty line.  Summed over a
sliding window, the text lengths surge where an article begins and fall to nothing
where it ends; the text between these points is kept.  Where article elements hold most
of a page's text, lines outside them count as empty, and only long runs of links fall
below the surface within.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WINDOW = 3
#: Text that three neighbouring lines need for a surge, if another part of the page has as much.
SURGE_CHARS = 80

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_NAMES = re.compile(r"""(?<![\w\-:])(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg"}
#: Elements that hold no article text.
_ASIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
#: Elements that hold none either, unless they enclose the article.
_MAY_ENCLOSE = {"header", "form"}
#: Elements that show where the article is.
_LANDMARKS = {"article", "main", "h1"}
#: Words in class, id or role that mark a part as no article text, unless it encloses the article.
_ASIDE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disclaimer footer form header login menu modal nav navbar navigation newsletter notice notices "
    "notification pagination popup promo related respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words that say nothing about the content; a name made of these and the ones above is still a mark.
_LAYOUT_WORDS = set(
    "area bar block bottom box buttons col column container content element fixed global group holder inner item items left link links "
    "list main outer page panel posts right row section site slot sticky text top unit wrap wrapper zone".split()
)
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
NO, PERHAPS, YES = range(3)
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that the next one of their kind closes.
_CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}


def _aside(name: str, attributes: str) -> int:
    """Whether an element is no article text by its name, class, id or role.

    A name like ``share-price`` or ``has-sidebar``, with a word of its own beside the mark, is
    only a hint.  Headings are judged by their place alone.
    """
    if name in _ASIDE or name in _MAY_ENCLOSE:
        return YES
    if name in _HEADINGS or name in ("html", "body", "main", "article") or "=" not in attributes:
        return NO
    found = NO
    for token in " ".join("".join(m) for m in _NAMES.findall(attributes)).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", token).lower()))
        if words & _ASIDE_WORDS:
            found = max(found, YES if words <= _ASIDE_WORDS | _LAYOUT_WORDS else PERHAPS)
    return found


def _ends(tags: list[tuple[int, int, bool, str, str]]) -> dict[int, int]:
    """The tag that ends each element, by the tag that begins it; elements without an end are missing."""
    found: dict[int, int] = {}
    opened = defaultdict(list)
    for k, (_, _, closing, name, _) in enumerate(tags):
        if opened[name] and (closing or name in _CLOSES_ITSELF):
            found[opened[name].pop()] = k
        if not closing:
            opened[name].append(k)
    return found


def _content_before(html: str, tags: list[tuple[int, int, bool, str, str]], ends: dict[int, int]) -> list[tuple[int, int, int]]:
    """Characters outside links, blocks with such text, and landmarks, before each tag and in the whole page.

    ``_ASIDE`` elements don't count.
    """
    found = []
    chars = blocks = landmarks = position = 0
    aside_end = -1
    in_link, new_block = False, True
    for k, (start, end, closing, name, _) in enumerate(tags):
        if k > aside_end and not in_link and (size := len(html[position:start].strip())):
            chars += size
            blocks += new_block
            new_block = False
        found.append((chars, blocks, landmarks))
        position = end
        new_block = new_block or bool(name) and name not in _INLINE
        if name == "a":
            in_link = not closing
        elif not closing and k > aside_end:
            landmarks += name in _LANDMARKS
            aside_end = ends.get(k, aside_end) if name in _ASIDE else aside_end
    return [*found, (chars + len(html[position:].strip()), blocks, landmarks)]


@dataclass
class Line:
    """Text of one block; ``unlinked`` is its length without links, ``inside`` tells
    whether it stands within an ``article`` or ``main`` element."""

    text: str
    unlinked: int
    inside: bool


def page_lines(html: str) -> list[Line]:
    """The blocks of a page in order; each part without article text leaves an empty line."""
    tags, at = [], 0
    while m := _TAG.search(html, at):
        at = m.end()
        name, closing = (m[2] or m[5] or "").lower(), bool(m[1] or m[4])
        if name in _RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else at
            name = ""
        tags.append((m.start(), at, closing, name, m[3] or m[6] or ""))
    ends = _ends(tags)
    content = _content_before(html, tags, ends)
    has_article = any(t[3] in ("article", "main") for t in tags)
    lines: list[Line] = []
    parts: list[tuple[str, bool]] = []
    inside = links = position = k = 0

    def encloses_article(begin: int, end: int) -> bool:
        chars, blocks, landmarks = (b - a for a, b in zip(content[begin], content[end]))
        # one block beside an article element is an advert, even if the article is shorter
        return landmarks > 0 or 2 * chars > content[-1][0] and (blocks > 1 or not has_article)

    def close() -> None:
        text = " ".join(unescape("".join(t for t, _ in parts)).split())
        linked = sum(len(t.strip()) for t, in_link in parts if in_link)
        if text:
            lines.append(Line(text, max(0, len(text) - linked), inside > 0))
        parts.clear()

    while k < len(tags):
        start, end, closing, name, attributes = tags[k]
        parts.append((html[position:start], links > 0))
        position, k = end, k + 1
        mark = NO if closing or name in _VOID or name == "header" and inside else _aside(name, attributes)
        if mark:
            last = ends.get(k - 1)
            # a hint needs more: that all text is in links
            sure = mark == YES or last is not None and content[last][0] == content[k - 1][0]
            if last is not None and sure and (name in _ASIDE or not encloses_article(k - 1, last)):
                close()
                lines.append(Line("", 0, inside > 0))
                k, position = (last + 1, tags[last][1]) if tags[last][2] else (last, tags[last][0])
                continue
        if name == "a":
            links = 0 if closing else 1
        elif name in ("article", "main"):
            close()
            inside = max(0, inside + (-1 if closing else 1))
        elif name and name not in _INLINE:
            close()
    parts.append((html[position:], links > 0))
    close()
    return lines


def main_text(html: str | None) -> str:
    """The text between the surges and dives of a page's line lengths; empty if there is none."""
    if not html:
        return ""
    lines = page_lines(html)
    # article elements can also be teasers beside the text, so they count only if they hold most of it
    in_article = any(x.inside for x in lines) and 2 * sum(x.unlinked for x in lines if x.inside) >= sum(x.unlinked for x in lines)
    if in_article:
        lines = [x if x.inside else Line("", 0, False) for x in lines]
    if not any(x.unlinked for x in lines):
        return " ".join(x.text for x in lines if x.text)
    weights = [x.unlinked for x in lines] + [0] * (WINDOW - 1)
    for linked, run in groupby(range(len(lines)), lambda k: bool(lines[k].text) and not lines[k].unlinked):
        places = list(run)
        # one or two linked lines in an article are a part of it, more are a list of links
        if linked and in_article and len(places) < WINDOW:
            weights[places[0] : places[-1] + 1] = [len(lines[k].text) for k in places]
    sums = [sum(weights[k : k + WINDOW]) for k in range(len(lines))]
    segments, k = [], 0
    while k < len(lines):
        begin = k
        while k < len(lines) and (sums[k] if k > begin else weights[k]):
            k += 1
        if k > begin:
            segments.append((begin, k, max(sums[begin:k])))
        k = max(k, begin + 1)
    surge = min(SURGE_CHARS, max(s[2] for s in segments))
    kept = [in_article or peak >= surge for _, _, peak in segments]
    # a headline or short paragraph belongs to the text that only parts without article text divide it from
    near = [not any(x.text for x in lines[a[1] : b[0]]) for a, b in zip(segments, segments[1:])]
    for n, joined in enumerate(near):
        kept[n + 1] |= joined and kept[n]
    for n in reversed(range(len(near))):
        kept[n] |= near[n] and kept[n + 1]
    return " ".join(x.text for (a, b, _), keep in zip(segments, kept) if keep for x in lines[a:b] if x.text)


def extract_text(html: Column) -> Column:
    """Main text of each page, from the whole HTML.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by one space.  A null or empty page, or one without text, gives
    an empty string.  Unclosed elements and quotes are read as far as they make sense.
    """
    @arrow_udf("string")
    def extract(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array((main_text(x.as_py()) for x in column), pa.string())

    return extract(html)

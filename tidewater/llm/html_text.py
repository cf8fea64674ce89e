"""Main text of web pages by the distribution of text over lines.

Markup is stripped and every block element becomes a line. Text lengths, without
link text, are summed over sliding windows of lines: the sum surges where the
article begins and dives to nothing where it ends, and the text between is kept.
Elements that are never part of an article (menus, forms, adverts, comments) are
left out first, unless they wrap the page's text; where a page marks its article,
only lines within it count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

WINDOW = 3  # lines summed
SURGE_SHARE = 0.2  # of the page's largest sum, which a stretch of text must reach

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?!svg\b[^>]*/>)(script|style|noscript|template|textarea|svg|iframe|object|select|title)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-z][^\s/>]*+)([^>]*+)(?:>|\Z)", re.I | re.S)

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr img br ruby rb rt rp "
                   "svg math semantics mrow mi mo mn ms mtext mspace msup msub msubsup mfrac msqrt mroot munder mover".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOISE = frozenset("nav footer aside form menu dialog button fieldset head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE = frozenset(["article", "main"])
CONTAINERS = frozenset(["body", "div", "td", "center"])  # may hold a whole article
NOISE_ROLE = re.compile(r"""\brole\s*=\s*["']?(?:navigation|banner|contentinfo|complementary|search|dialog|alert|form|menu)""", re.I)
NAMED = re.compile(r"""\b(?:class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Parts of class names and ids that mark something other than the article.
NOISE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner\w*|breadcrumbs?|comments?|commentlist|disqus\w*|repl(?:y|ies)|respond"
    r"|cookies?|consent|gdpr|notices?|notifications?|alerts?|popup|modal|overlay|newsletter|subscribe|signup|login|footer|masthead"
    r"|(?:site|page|top)[_-]?header|menu\w*|nav|navbar|navigation|sidebar\w*|side[_-]bar|widgets?|related|recommended|share|sharing"
    r"|social|toolbar|pagination|pager|copyright|disclaimer|skip[_-]link|form)(?:$|[\s_-])", re.I)


#: Class names that say how a page is laid out, such as ``with-sidebar`` or ``no-comments``.
LAYOUT_NAME = re.compile(r"(?:^|(?<=\s))(?:no|with|without|has|have|hide|show)[_-]\S*", re.I)
#: Parts of names whose element never wraps the article, however long it is.
NEVER_WRAPS = re.compile(r"comment|disqus|repl(?:y|ies)|respond|cookie|consent|gdpr|popup|modal|footer|related|recommended", re.I)


def _noise(tag: str, attributes: str, in_article: bool, in_form: bool) -> int:
    """0 for a part of the article, 1 for noise unless it wraps the page's text, 2 for noise in any case."""
    if tag in ("form", "fieldset"):
        return 1
    if tag in NOISE or (tag == "header" and not in_article) or (tag in ("label", "legend") and in_form):
        return 2
    if tag in ("html", "body") or tag in ARTICLE or not attributes:
        return 0
    if role := NOISE_ROLE.search(attributes):
        return 1 if role[0].lower().endswith("form") else 2
    if tag in HEADINGS or (tag == "p" and in_article):
        return 0  # a name such as "page-header" or "related-work" says nothing about these
    names = [LAYOUT_NAME.sub("", "".join(names)) for names in NAMED.findall(attributes)]
    noisy = [n for n in names if NOISE_NAME.search(n)]
    return 0 if not noisy else 2 if any(NEVER_WRAPS.search(n) for n in noisy) else 1


class _Page:
    """Elements of a page, each with its parent's number, and its text in order."""

    def __init__(self):
        self.tags, self.parents, self.noise = [""], [0], [0]
        self.events: list[tuple[int, str | None, bool, bool]] = []  # element, text (None ends a line, "" an element), in a link, in an article

    def open(self, tag: str, parent: int, noise: int) -> int:
        self.tags.append(tag)
        self.parents.append(parent)
        self.noise.append(noise)
        return len(self.tags) - 1

    def left_out(self) -> list[bool]:
        """Whether each element is noise or within noise."""
        size = [0] * len(self.tags)  # of text outside links
        for element, text, in_link, _ in self.events:
            size[element] += len(text.strip()) if text and not in_link else 0
        articles = [int(t in ARTICLE) for t in self.tags]
        for i in range(len(size) - 1, 0, -1):
            size[self.parents[i]] += size[i]
            articles[self.parents[i]] += articles[i]
        out = [False]
        for i in range(1, len(size)):
            wraps = self.noise[i] == 1 and (
                2 * size[i] > size[0] or (articles[i] == articles[0] > 0 and size[i] >= SURGE_SHARE * size[0]))
            out.append(out[self.parents[i]] or (self.noise[i] > 0 and not wraps))
        return out

    def lines(self) -> list[tuple[str, int, bool, int]]:
        """Text, length outside links, whether an article element holds it, and the element; empty lines where noise was."""
        out, done, pieces, linked = self.left_out(), [], [], 0
        for element, text, in_link, in_article in self.events:
            if text is None:
                line = " ".join("".join(pieces).split())
                if line:
                    done.append((line, max(0, len(line) - linked), in_article, element))
                pieces, linked = [], 0
            elif not text:
                if out[element] and not out[self.parents[element]] and not in_article:
                    done += [("", 0, False, self.parents[element])] * WINDOW
            elif not out[element]:
                pieces.append(text)
                linked += len(text.strip()) if in_link else 0
        return done

    def within(self, outer: int) -> list[bool]:
        """Whether each element is ``outer`` or in it."""
        inside = [outer == 0]
        for i in range(1, len(self.tags)):
            inside.append(i == outer or inside[self.parents[i]])
        return inside


def read_page(html: str) -> _Page:
    """Strip the markup of ``html``."""
    page, open_tags, at = _Page(), [], 0  # open tags as (name, element, in an article, in a form)
    for found in MARKUP.finditer(html):
        _, element, article, form = open_tags[-1] if open_tags else ("", 0, False, False)
        if found.start() > at:
            page.events.append((element, unescape(html[at:found.start()]), any(t[0] == "a" for t in open_tags[-4:]), article))
        at = found.end()
        tag = (found[3] or found[6] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            page.events.append((element, None, False, article))
        elif tag == "br":
            page.events.append((element, " ", False, article))
        if found[2] or found[5]:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if depth is not None:
                if page.noise[open_tags[depth][1]]:
                    page.events.append((open_tags[depth][1], "", False, article))
                del open_tags[depth:]
        elif tag not in VOID:
            attributes = found[4] or found[7] or ""
            if tag not in INLINE:  # a block ends an open paragraph
                depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] not in INLINE), None)
                if depth is not None and open_tags[depth][0] == "p":
                    del open_tags[depth:]
                    _, element, article, form = open_tags[-1] if open_tags else ("", 0, False, False)
            if not attributes.rstrip().endswith("/") or tag not in INLINE:
                element = page.open(tag, element, _noise(tag, attributes, article, form))
                open_tags.append((tag, element, article or tag in ARTICLE, form or tag == "form"))
    _, element, article, _ = open_tags[-1] if open_tags else ("", 0, False, False)
    page.events += [(element, unescape(html[at:]), False, article)] * (at < len(html)) + [(element, None, False, article)]
    return page


def _stretches(lengths: list[int]) -> list[tuple[int, int, int]]:
    """Stretches of text between a surge and a dive: largest sum, first line, and the line after the last."""
    sums = [sum(lengths[max(0, i - WINDOW + 1):i + 1]) for i in range(len(lengths))]
    found, start = [], 0
    while start < len(lengths):
        if not lengths[start]:
            start += 1
            continue
        dive = next((i for i in range(start, len(lengths)) if not sums[i]), len(lengths))
        found.append((max(sums[start:dive]), start, dive))
        start = dive
    return found


def _container(page: _Page, lines: list[tuple[str, int, bool, int]]) -> int:
    """The innermost block of several lines that holds most of the longest stretch of text."""
    _, start, dive = max(_stretches([length for _, length, _, _ in lines]), key=lambda s: s[0], default=(0, 0, 0))
    held, count = [0] * len(page.tags), [0] * len(page.tags)
    for i, (text, length, _, element) in enumerate(lines):
        held[element] += length if start <= i < dive else 0
        count[element] += bool(text)
    for i in range(len(held) - 1, 0, -1):
        held[page.parents[i]] += held[i]
        count[page.parents[i]] += count[i]
    return max((i for i, tag in enumerate(page.tags) if tag in CONTAINERS and count[i] > 1 and 2 * held[i] > held[0]), default=0)


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by two line ends; empty if there is none.

    Where no element marks the article, all blocks of the one that holds most of it are
    kept, from the first text to the last, whatever noise was between them.
    """
    page = read_page(html or "")
    lines = page.lines()
    marked = any(article for _, _, article, _ in lines)
    whole = range(0)
    if not marked:
        outer = _container(page, lines)
        inside = page.within(outer)
        lines = [line for line in lines if line[0] or not inside[line[3]]]
        if page.tags[outer] in CONTAINERS - {"body"}:
            texts = [i for i, (_, length, _, element) in enumerate(lines) if length and inside[element]]
            whole = range(texts[0], texts[-1] + 1) if texts else whole
    found = _stretches([max(length, 1) * article if marked else length for _, length, article, _ in lines])
    least = SURGE_SHARE * max((most for most, _, _ in found), default=0)
    kept = {i for most, start, dive in found if most >= least for i in range(start, dive)}.union(whole)
    return "\n\n".join(lines[i][0] for i in sorted(kept) if lines[i][0] and (lines[i][2] or not marked))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages(html, ...)`` with a column ``text`` in place of ``html``: each page's main text.

    Character references are decoded and white space within a block is one space. A null
    or empty page has an empty text. Whole pages are read, however long.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    rows = pages.select("html", *[f"`{c}`" for c in others])
    result = StructType([f for f in rows.schema.fields if f.name != "html"]).add("text", "string")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = pa.array([main_text(h.as_py()) for h in part.column(0)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns[1:], texts], names=result.names)

    return rows.mapInArrow(extract, result)

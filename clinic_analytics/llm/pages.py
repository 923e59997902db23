"""Main text of web pages by composite text density.

Every node of a page gets a density: its characters per tag, lowered by the
share of both that belongs to links.  The node whose children's densities add
up to most holds the article.  The lowest density on the way from it up to the
body is the threshold that a neighbour must reach to belong to the article too.
Menus, forms, notices, comments and the like are taken out before, by their
tags and by the names in their class, id and role.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
UNSEEN = frozenset(
    "head script style noscript template iframe object svg canvas audio video map nav footer aside form button select"
    " textarea input fieldset dialog menu".split()
)
# Names in class, id or role: the first kind always marks text beside the article, the second does unless it holds most of the page.
BESIDE = frozenset("comment comments disqus reply replies respond discussion".split())
OFTEN_BESIDE = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr"
    " notice alert popup modal overlay newsletter subscribe subscription signup login nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar aside footer header masthead topbar toolbar share sharing social related recommended recommendations"
    " widget pagination pager search form contentinfo complementary copyright teaser".split()
)
# Of these, names that an article may also use for a part of its own, as in a section on search algorithms.
ALSO_TOPICS = frozenset("discussion search social navigation form header".split())
CONTROLS = frozenset("form input select textarea button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A new one of the first closes an open one, up to the nearest of the second.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# References with more digits than any character has.
NO_CHARACTER = re.compile(r"&#(?:0*[1-9][0-9]{7,}|[xX]0*[1-9a-fA-F][0-9a-fA-F]{6,});?")


class Page(HTMLParser):
    """The nodes of a page in order, each with its parent, and the texts between the tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.names, self.hidden = ["html"], [-1], [frozenset()], [False]
        self.open, self.counts = [0], Counter()
        self.texts: list[tuple[int, str]] = []

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections are comments up to the next >, as browsers read them."""
        return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag in ("html", "body") and tag in self.tags:
            return
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag not in INLINE and tag not in VOID or tag == "hr":
            self._close({"p"}, {"table", "button"})
        attrs = {k: v or "" for k, v in attrs}
        words = " ".join(attrs.get(k, "") for k in ("class", "id", "role"))
        self.tags.append(tag)
        self.parents.append(self.open[-1])
        self.names.append(frozenset(x.lower() for x in NAME.findall(words)) if words.strip() else frozenset())
        style = attrs.get("style", "").replace(" ", "").lower()
        self.hidden.append("hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in style)
        if tag == "br":
            self.texts.append((self.open[-1], " "))
        if tag not in VOID:
            self.open.append(len(self.tags) - 1)
            self.counts[tag] += 1

    def _leave(self, k: int) -> None:
        """Close the open node at place ``k`` and all inside it."""
        self.counts.subtract(self.tags[node] for node in self.open[k:])
        del self.open[k:]

    def _close(self, tags: set[str], within: set[str]) -> None:
        if not any(self.counts[tag] for tag in tags):
            return None
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[k]]
            if tag in tags:
                self._leave(k)
                return self._close(tags, within)
            if tag in within:
                return None

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1) if self.counts[tag] else ():
            if self.tags[self.open[k]] == tag:
                self._leave(k)
                return

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))


def _topics(page: Page, size: list[int]) -> set[int]:
    """Nodes named like something beside the article that are built like a part of it: headed or in paragraphs, without controls and hardly any links."""
    named = [k for k, names in enumerate(page.names) if names & ALSO_TOPICS and not names & (BESIDE | OFTEN_BESIDE) - ALSO_TOPICS]
    if not named:
        return set()
    count = lambda tags: _totals(page, [int(tag in tags) for tag in page.tags])
    headings, paragraphs, controls, links = count(HEADINGS), count({"p"}), count(CONTROLS), count({"a"})
    return {k for k in named if size[k] >= 40 and headings[k] + paragraphs[k] > 1 and not controls[k] and 200 * links[k] <= size[k]}


def _left_out(page: Page, size: list[int]) -> list[bool]:
    """Which nodes, with all inside them, never belong to an article."""
    out, inside, topics = [False] * len(page.tags), [False] * len(page.tags), _topics(page, size)
    for k in range(1, len(out)):
        parent, tag, names = page.parents[k], page.tags[k], page.names[k]
        inside[k] = inside[parent] or tag in ("article", "main")
        if k in topics and inside[parent]:
            names = frozenset()
        most = 2 * size[k] > size[0]
        out[k] = (
            out[parent] and not (tag in HEADINGS and inside[parent] and page.tags[parent] == "header")
            or tag in UNSEEN or tag == "header" or page.hidden[k]
            or bool(names & BESIDE) and tag != "body"
            or bool(names & OFTEN_BESIDE) and not most and tag not in ("body", "article", "main") and tag not in HEADINGS
        )
    return out


def _totals(page: Page, values: list[int]) -> list[int]:
    """Sums over each node and all inside it."""
    total = list(values)
    for k in range(len(total) - 1, 0, -1):
        total[page.parents[k]] += total[k]
    return total


def _density(chars: int, tags: int, link_chars: int, link_tags: int, page_links: float) -> float:
    if not chars:
        return 0.0
    base = math.log(chars * link_chars / max(1, chars - link_chars) + page_links * chars + math.e)
    ratio = chars / max(1, link_chars) * max(1, tags) / max(1, link_tags)
    return chars / max(1, tags) * max(0.0, math.log(ratio)) / math.log(max(base, 1.0) + math.e - 1)


def main_text(html: str) -> str:
    """The article of a page, one line for each block of text."""
    page = Page()
    page.feed(NO_CHARACTER.sub("\ufffd", html))
    page.close()
    count, parents = len(page.tags), page.parents
    own = [0] * count
    for node, text in page.texts:
        own[node] += len("".join(text.split()))
    out = _left_out(page, _totals(page, own))
    linked = [False] * count
    for k in range(1, count):
        linked[k] = linked[parents[k]] or page.tags[k] == "a"
    kept = [0 if out[k] else own[k] for k in range(count)]
    chars = _totals(page, kept)
    tags = _totals(page, [int(not out[k]) for k in range(count)])
    link_chars = _totals(page, [kept[k] if linked[k] else 0 for k in range(count)])
    link_tags = _totals(page, [int(page.tags[k] == "a" and not out[k]) for k in range(count)])
    share = link_chars[0] / max(1, chars[0])
    density = [_density(chars[k], tags[k] - 1, link_chars[k], link_tags[k], share) for k in range(count)]
    sums = [0.0] * count
    for k in range(1, count):
        if not out[k]:
            sums[parents[k]] += density[k]
    if not chars[0]:
        return ""
    best = max(range(count), key=lambda k: (sums[k] if sums[k] else density[k] / 2, -k))
    way = [best]
    while parents[way[-1]] >= 0:
        way.append(parents[way[-1]])
    threshold = min(density[k] for k in way)
    children: dict[int, list[int]] = {}
    for k in range(1, count):
        if not out[k] and chars[k]:
            children.setdefault(parents[k], []).append(k)
    chosen = [False] * count
    chosen[best] = True
    for below, node in zip(way, way[1:]):
        for k in children.get(node, ()):
            near = page.tags[k] in HEADINGS or page.tags[k] == "p"
            chosen[k] |= k != below and 2 * link_chars[k] < chars[k] and (near or density[k] >= threshold)
    for k in range(1, count):
        menu = link_tags[k] > 2 and 3 * link_chars[k] > 2 * chars[k] and page.tags[k] not in INLINE and page.tags[k] != "p"
        chosen[k] = (chosen[k] or chosen[parents[k]]) and not out[k] and not (menu and k != best)
    return _blocks(page, chosen)


def _blocks(page: Page, chosen: list[bool]) -> str:
    block = [0] * len(page.tags)
    for k in range(1, len(block)):
        block[k] = block[page.parents[k]] if page.tags[k] in INLINE else k
    lines, held, at = [], [], None
    for node, text in page.texts:
        if block[node] != at:
            lines.append("".join(held))
            held, at = [], block[node]
        if chosen[node]:
            held.append(text)
    lines.append("".join(held))
    return "\n".join(x for x in (" ".join(line.split()) for line in lines) if x)


def _extract(batches):
    for batch in batches:
        texts = [main_text(x.as_py() or "") for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
            ["page_id", "url", "text", "n_chars"],
        )


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of ``pages`` (page_id, url, html).

    A null or empty page, and one without an article, has an empty text.
    Repeated rows are kept, an empty table gives an empty one, and other columns
    are ignored.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")

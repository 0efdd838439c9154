"""The main text of web pages by a minimum cut.

A page is cut into text blocks. What surrounds a block (its elements, their
class and role names), its share of link text and its length give it a cost for
being called content or boilerplate. These costs are the capacities to the two
terminals of a flow network; blocks that are neighbours in the page or in its
element tree are tied by further edges. The minimum cut is the cheapest
labelling that also keeps such neighbours together.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tifo.sources.tables import read_table

# Attributes end at the next tag at the latest, so a tag that is never closed costs no scan of the whole page.
_ATTRIBUTES = r"(?:[^<>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+"
_MARKUP = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9]*)({_ATTRIBUTES})>|<[!?/][^<>]*+>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_SECTIONS = frozenset("table ul ol menu dl article aside blockquote fieldset figure footer form header main nav section td th".split())
#: Elements whose end tag may be left out: which open ones a new one ends, and the elements that these are not looked for beyond.
ENDS = {
    "td": (("td", "th"), ("table", "tr")),
    "th": (("td", "th"), ("table", "tr")),
    "tr": (("tr", "td", "th"), ("table",)),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (("thead", "tbody", "tfoot", "tr", "td", "th"), ("table",))),
    "li": (("li",), tuple(_SECTIONS)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), tuple(_SECTIONS))),
}
#: Elements that are never content, and those that mostly hold it.
APART = frozenset("nav header footer aside button select menu dialog iframe".split())
MAIN = frozenset("article main".split())
#: Words in class, id and role names that tell boilerplate, unless most of the page's prose is inside.
NOISE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|header|footer|side-?bar|aside|complementary|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|sharing|social|related|recommend\w*|comments?|replies|respond|disqus|login|search|form)(?=$|[\s_-])", re.I)
#: Names of readers' comments, which may be longer than the text that they are on.
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?=$|[\s_-])", re.I)
#: Names of the part of an article that holds its title.
TITLE_NAMES = re.compile(r"(?:article|post|entry|story|content)[_-]+header(?=$|\s)", re.I)
#: Share of the prose that must be inside an element for its name to tell nothing: of any name, and of comments.
OUTWEIGHED, COMMENTS_OUTWEIGHED = 0.6, 0.95


@dataclass
class TextBlock:
    """A run of text without block elements in it; place is its innermost elements' numbers, outermost first."""

    text: str
    linked: int
    apart: bool
    main: bool
    tag: str
    place: int


def text_blocks(page: str) -> list[TextBlock]:
    """The blocks of a page in order, with white space and character references resolved."""
    out: list[TextBlock] = []
    # Open elements: name, whether apart, whether in a main element, number of the element, innermost suspect around it.
    stack: list[tuple[str, bool, bool, int, int]] = [("", False, False, 0, 0)]
    suspects: list[tuple[int, float]] = [(0, 0.0)]  # elements apart by name only: the suspect around each, and the share of prose that clears it
    inside: list[int] = []  # each block's innermost suspect
    places: defaultdict[str, list[int]] = defaultdict(lambda: [0])  # where in the stack elements of a name are, innermost last
    parts: list[str] = []
    linked = links = number = done = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            tag, apart, main, place, suspect = stack[-1]
            out.append(TextBlock(text, min(linked, len(text)), apart, main, tag, place))
            inside.append(suspect)
        parts.clear()
        linked = 0

    def close(depth: int) -> None:
        while len(stack) > depth:
            places[stack.pop()[0]].pop()

    for m in _MARKUP.finditer(page):
        between = page[done : m.start()]
        done = m.end()
        parts.append(between)
        linked += len(between) if links else 0
        name = (m[3] or "").lower()
        if name == "a":
            links = 0 if m[2] else 1
        if name == "br":
            parts.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        end_block()
        links = 0
        if m[2]:
            close(places[name][-1] or len(stack))
        elif name not in EMPTY:
            if name in ENDS:
                ended, within = ENDS[name]
                least = max(places[x][-1] for x in within)
                close(min((places[x][-1] for x in ended if places[x][-1] > least), default=len(stack)))
            elif stack[-1][0] == name and name in ("p", "option"):
                close(len(stack) - 1)
            number += 1
            _, apart, main, _, suspect = stack[-1]
            names = " ".join(x or y or z for x, y, z in _NAMES.findall(m[4])) if "=" in m[4] else ""
            names = TITLE_NAMES.sub("", names)
            if name == "form" or names and name not in ("html", "body", *MAIN) and NOISE_NAMES.search(names):
                suspects.append((suspect, COMMENTS_OUTWEIGHED if COMMENT_NAMES.search(names) else OUTWEIGHED))
                suspect = len(suspects) - 1
            places[name].append(len(stack))
            # The header of an article holds its title.
            stack.append((name, apart or name in APART and not (name == "header" and main), main or name in MAIN, number, suspect))
    parts.append(page[done:])
    end_block()
    _weigh_names(out, inside, suspects)
    return out


def _weigh_names(found: list[TextBlock], inside: list[int], suspects: list[tuple[int, float]]) -> None:
    """Sets apart the blocks in elements with telling names, but for elements that hold most of the page's prose."""
    has_main = any(b.main and not b.apart for b in found)
    prose = [0] * len(suspects)
    for b, suspect in zip(found, inside, strict=True):
        if not b.apart and b.main == has_main:
            prose[suspect] += len(b.text) - b.linked
    for k in range(len(suspects) - 1, 0, -1):
        prose[suspects[k][0]] += prose[k]
    apart = [False] * len(suspects)
    for k, (around, share) in enumerate(suspects[1:], 1):
        apart[k] = apart[around] or prose[k] <= share * prose[0]
    for b, suspect in zip(found, inside, strict=True):
        b.apart |= apart[suspect]


def _preference(block: TextBlock, has_main: bool) -> float:
    """What it costs more to call the block boilerplate than content."""
    if block.apart:
        return -50.0
    score = 6.0 if block.main else (-6.0 if has_main else 0.0)
    score += min(len(block.text) / 80, 3.0) - 0.5 + (block.text[-1] in ".!?:。\"")
    score += 1.5 if block.tag in ("p", "h1", "h2", "h3", "h4", "blockquote", "pre", "li", "td") else 0.0
    return score - 6.0 * block.linked / len(block.text)


def minimum_cut(preference: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Labels (True: content) of least total cost: preferences gone against, plus edges between different labels.

    Shortest augmenting paths run from blocks that prefer content to those that don't (Dinic's algorithm).
    """
    n = len(preference)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []
    at: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        at[a].append(len(to))
        at[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for k, p in enumerate(preference):
        if p > 0:
            join(source, k, p, 0.0)
        elif p < 0:
            join(k, sink, -p, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            a = queue.popleft()
            for e in at[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [x >= 0 for x in level[:n]]
        following = [0] * (n + 2)
        path: list[int] = []
        node = source
        while True:
            if node == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                cut = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                node = to[path[cut] ^ 1]
                del path[cut:]
            while following[node] < len(at[node]):
                e = at[node][following[node]]
                if room[e] > 1e-9 and level[to[e]] == level[node] + 1:
                    path.append(e)
                    node = to[e]
                    break
                following[node] += 1
            else:
                if node == source:
                    break
                level[node] = -1
                node = to[path.pop() ^ 1]


def main_text(page: str | None) -> str:
    """The page's content blocks joined by spaces; empty for null and for pages without content."""
    blocks = text_blocks(page or "")
    has_main = any(b.main and not b.apart for b in blocks)
    edges, last = [], {}
    for k, b in enumerate(blocks):
        if k:
            edges.append((k - 1, k, 1.0 if b.apart == blocks[k - 1].apart and b.main == blocks[k - 1].main else 0.1))
        if last.get(b.place, k) < k - 1:
            edges.append((last[b.place], k, 1.0))
        last[b.place] = k
    labels = minimum_cut([_preference(b, has_main) for b in blocks], edges)
    return " ".join(b.text for b, content in zip(blocks, labels, strict=True) if content)


def extracted(page: Column) -> Column:
    """The main text of an HTML column."""

    def run(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py()) for p in pages], pa.string())

    return F.arrow_udf(run, "string")(page)


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address, main text and its length of every page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages by minimum-cut labelling.

A page is read into blocks of text. A small linear classifier on each block's
surroundings (elements, class names, links) gives the cost of calling it content and
the cost of calling it boilerplate; neighbouring blocks, and blocks close to each
other in the document tree, pay for being labelled differently. The labelling with the
least total cost is a minimum cut, found by max-flow between the two labels.

The text of scripts, styles and other elements that are never shown is left out before
the labelling.

Defined results: NULL, empty and text-free pages give an empty text; unclosed
elements end with their parent; repeated rows give equal results; an empty table gives
an empty result.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from dataclasses import dataclass, replace
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose text is never part of what a page shows: those that hold raw text up to their end tag, and others.
RAW_TEXT = {"script", "style", "title", "iframe", "textarea"}
HIDDEN = {"noscript", "template", "head", "svg", "math", "object", "select", "button"}
#: What can stand in a head; anything else ends it.
IN_HEAD = {"base", "link", "meta", "noscript", "template", *RAW_TEXT}
#: Elements that end a hidden one whose end tag is missing.
SECTIONS = set(
    "address article aside blockquote body center dd details div dl dt fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol p pre section table td th tr ul".split()
)
#: Elements within a line of text; all others start a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Weight of an enclosing element towards content (above 0) or boilerplate (below 0).
ELEMENTS = {
    "article": 6.0, "main": 4.0, "nav": -12.0, "footer": -12.0, "header": -8.0, "aside": -12.0, "form": -12.0,
    "menu": -12.0, "dialog": -12.0,
}
#: Words in class, id and role names that mark boilerplate, and those that mark content.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|gdpr|newsletter|subscribe|popup|modal|"
    r"nav\w*|menu|breadcrumbs?|sidebar|widget|footer|header|masthead|copyright|share|social|related|recommend\w*|"
    r"comments?|replies|disqus|login|signup|search|pagination|toolbar|complementary|contentinfo)(?:$|[\s_-])", re.I,
)
COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|replies|disqus)(?:$|[\s_-])", re.I)
CONTENT = re.compile(r"(?:^|[\s_-])(?:article|content|main|post|entry|story|body)(?:$|[\s_-])", re.I)
#: Names that tell what a page or post has, not what the element is.
NEUTRAL = re.compile(r"(?<![\w-])(?:(?:has|with|without|no)-[\w-]+|comments?-(?:open|closed))(?![\w-])", re.I)
NEIGHBOURS, SAME_PARENT = 0.5, 0.5

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_SPACE = re.compile(r"\s+")


@dataclass(eq=False)
class Element:
    """An element, its score, the part of it that boilerplate names take, and its unlinked characters outside comments."""

    name: str
    score: float
    serial: int
    parent: Element | None = None
    penalty: float = 0.0
    comments: bool = False
    held: int = 0
    hidden: bool = False
    unclosed: bool = False


@dataclass
class Block:
    """Text of one block, its characters inside links, its score from elements, and its parent's number."""

    text: str
    linked: int
    score: float
    parent: int


def _score(name: str, attributes: str) -> tuple[float, float, bool]:
    """Score of an element, the part of it that boilerplate names take, and whether it holds reader comments."""
    names = " ".join("".join(m) for m in _NAMES.findall(attributes)) if attributes else ""
    names = NEUTRAL.sub("", names)
    if not names or name in ("body", "html"):
        return ELEMENTS.get(name, 0.0), 0.0, False
    penalty = -12.0 * bool(BOILERPLATE.search(names))
    return ELEMENTS.get(name, 0.0) + 2.0 * (not penalty and bool(CONTENT.search(names))), penalty, bool(COMMENTS.search(names))


def _unclosed(name: str, html: str, at: int) -> bool:
    """Whether a hidden element that starts before ``at`` has no end tag of its own."""
    following = re.compile(rf"<(/?){name}(?=[\s/>])", re.I).search(html, at)
    return not following or not following[1] and name in ("button", "select", "noscript")


class Path:
    """The open elements, with counts that spare looking through them."""

    def __init__(self) -> None:
        self.elements = [Element("", 0.0, 0)]
        self.all = self.elements[:]
        self.open: Counter[str] = Counter()
        self.hidden = self.unclosed = 0

    def push(self, element: Element) -> None:
        element.parent = self.elements[-1]
        element.comments |= element.parent.comments
        self.elements.append(element)
        self.all.append(element)
        self._count(element, 1)

    def _count(self, element: Element, n: int) -> None:
        self.open[element.name] += n
        self.hidden += n * element.hidden
        self.unclosed += n * element.unclosed

    def cut(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        for element in self.elements[depth:]:
            self._count(element, -1)
        del self.elements[depth:]

    def take_out(self, depth: int) -> None:
        """Close one element; those inside it stay open, as if they had started after it."""
        gone, inside = self.elements[depth], self.elements[depth + 1 :]
        if not gone.score and not gone.penalty:
            self._count(gone, -1)
            del self.elements[depth]
            return
        self.cut(depth)
        for e in inside:
            self.push(replace(e, held=0))

    def find(self, name: str) -> int:
        """Depth of the innermost open element of that name, 0 if there is none."""
        return next(i for i in range(len(self.elements) - 1, 0, -1) if self.elements[i].name == name) if self.open[name] else 0


def _totals(elements: list[Element]) -> dict[Element, float]:
    """What an element and all around it add up to.

    Boilerplate names don't count on elements with most of the page's unlinked text, nor around its main article; those of
    reader comments always do. An article inside boilerplate earns nothing.
    """
    for e in reversed(elements[1:]):
        e.parent.held += e.held
    most = elements[0].held / 2
    articles = [e for e in elements if e.name in ("article", "main") and not e.comments and 2 * e.held >= most]
    around = max(articles, key=lambda e: e.held, default=None)
    wrappers = set()
    while around := around and around.parent:
        wrappers.add(around)
    totals, boilerplate = {}, set()
    for e in elements:
        penalty = e.penalty if e.comments or e not in wrappers and e.held <= most else 0.0
        inside = e.parent in boilerplate
        totals[e] = totals.get(e.parent, 0.0) + (min(e.score, 0.0) if inside else e.score) + penalty
        if inside or penalty or e.score < 0:
            boilerplate.add(e)
    return totals


def blocks(html: str) -> list[Block]:
    """The shown text of a page, block by block in page order."""
    found: list[Block] = []
    within: list[Element] = []
    path = Path()
    parts: list[str] = []
    linked = at = serial = 0
    last = html.rfind(">") + 1  # no tag ends after it

    def end_block() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", unescape("".join(parts))).strip()
        if text:
            inner = path.elements[-1]
            inner.held += 0 if inner.comments else max(0, len(text) - linked)
            within.append(inner)
            found.append(Block(text, linked, 0.0, next(e.serial for e in reversed(path.elements) if e.name not in INLINE)))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if not path.hidden:
            parts.append(text)
            linked += len(text) * (path.open["a"] > 0)

    while m := _TOKEN.search(html, at, last):
        add(html[at : m.start()])
        at = m.end()
        if m[0].startswith("<!--") and not m[0].endswith("-->"):
            at = len(html)
            break
        name = (m[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if m[1]:
            depth = path.find(name)
            if depth and name in INLINE:
                path.take_out(depth)
            elif depth:
                path.cut(depth)
            continue
        if path.elements[-1].name == "head" and name not in IN_HEAD:
            path.cut(len(path.elements) - 1)
        if name in SECTIONS and path.unclosed:
            path.cut(next(i for i, e in enumerate(path.elements) if e.unclosed))
        if name in RAW_TEXT and not m[3].endswith("/"):
            close = re.compile(rf"</{name}\s*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif name in HIDDEN and not m[3].endswith("/"):
            serial += 1
            path.push(Element(name, 0.0, serial, hidden=True, unclosed=name != "head" and _unclosed(name, html, at)))
        elif name not in EMPTY and not m[3].endswith("/"):
            if name not in INLINE:
                outer = next(i for i in range(len(path.elements) - 1, -1, -1) if path.elements[i].name not in INLINE)
                if path.elements[outer].name == "p" or name == path.elements[outer].name == "li":
                    path.cut(outer)
            serial += 1
            score, penalty, comments = _score(name, m[3])
            path.push(Element(name, score, serial, penalty=penalty, comments=comments))
    add(html[at:].split("<!--", 1)[0])
    end_block()
    totals = _totals(path.all)
    for block, inner in zip(found, within):
        block.score = totals[inner]
    return found


def costs(block: Block) -> tuple[float, float]:
    """(cost of calling the block boilerplate, cost of calling it content)."""
    links = min(1.0, block.linked / max(1, len(block.text)))
    score = 1.0 + block.score + min(2.0, len(block.text) / 200) - 4.0 * (links > 0.6)
    return max(score, 0.0), max(-score, 0.0)


def minimum_cut(terminal: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay on the source's side of a minimum cut.

    ``terminal`` has each node's capacity from the source and to the sink. Each round
    fills all shortest paths, until none is left (Dinic's method).
    """
    source, sink = len(terminal), len(terminal) + 1
    room: list[dict[int, float]] = [{} for _ in range(len(terminal) + 2)]
    for i, (give, take) in enumerate(terminal):
        room[source][i], room[i][source] = give, 0.0
        room[i][sink], room[sink][i] = take, 0.0
    for i, j, capacity in edges:
        room[i][j] = room[i].get(j, 0.0) + capacity
        room[j][i] = room[j].get(i, 0.0) + capacity
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            i = queue.popleft()
            for j, free in room[i].items():
                if free > 1e-9 and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if sink not in level:
            return [i in level for i in range(len(terminal))]
        untried = [iter(list(r)) for r in room]
        path = [source]
        while path:
            i = path[-1]
            if i == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[a][b] for a, b in steps)
                for a, b in steps:
                    room[a][b] -= flow
                    room[b][a] += flow
                del path[next(k for k, (a, b) in enumerate(steps) if room[a][b] <= 1e-9) + 1 :]
                continue
            ahead = next((j for j in untried[i] if room[i][j] > 1e-9 and level.get(j) == level[i] + 1), None)
            path.pop() if ahead is None else path.append(ahead)


def main_text(html: str | None) -> str:
    """The blocks labelled as content, one per line."""
    found = blocks(html or "")
    if not found:
        return ""
    terminal = [costs(b) for b in found]
    edges = [(i, i + 1, NEIGHBOURS) for i in range(len(found) - 1)]
    last: dict[int, int] = {}
    for i, block in enumerate(found):
        if (j := last.get(block.parent)) is not None:
            edges.append((j, i, SAME_PARENT))
        last[block.parent] = i
    return "\n".join(b.text for b, content in zip(found, minimum_cut(terminal, edges)) if content)


def extracted(html: Column) -> Column:
    """The main text of each page."""

    @F.pandas_udf("string")
    def of(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return of(html)

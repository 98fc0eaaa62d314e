"""Main text of web pages by a minimum cut between content and boilerplate.

A page's text blocks are nodes.  A linear classifier turns what surrounds a
block (elements, class names, links, length) into the cost of either label,
which become capacities to two terminals.  Blocks that follow each other, or
share a container, are joined by edges that weaken with their distance in the
document tree.  The maximum flow's cut is the cheapest labelling.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame

from hirelens.llm.rows import map_rows

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
UNSEEN = frozenset("annotation annotation-xml button datalist head iframe label legend noscript object script select style svg template textarea title".split())
# Any other element ends a head whose end tag is left out.
IN_HEAD = frozenset("base head html link meta noscript script style template title".split())
BOILERPLATE = frozenset("aside dialog footer header menu nav".split())
CONTENT = frozenset("article main".split())
# Words in class, id and role values that mark a container as boilerplate.
MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disclaimer footer gdpr header menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe toolbar".split()
)
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# After these words a name says what its container has or lacks, not what it is: "has-sidebar".
ABOUT = frozenset("has no with without".split())

# Weights of the classifier: positive speaks for content.  Elements and marks leave room for
# doubt, so that blocks on both sides of one can outweigh what its own surroundings say.
BIAS, IN_CONTENT, IN_BOILERPLATE, MARKED, LINKED, PER_WORD, MOST_WORDS = -0.5, 3.0, -5.0, -5.0, -3.0, 0.1, 25
SMOOTHNESS = 6.0


@dataclass
class Block:
    """A block's text, the elements around it and those of them that are marked (outermost first), and its weight."""

    text: str
    path: tuple[int, ...]
    marks: tuple[int, ...]
    weight: float


def _names(value: str) -> Iterator[str]:
    """The words in a class, id or role value that say what its element is."""
    for name in value.split():
        for word in NAME.findall(name):
            if word.lower() in ABOUT:
                break
            yield word.lower()


class BlockParser(HTMLParser):
    """Splits a page into text blocks, with the open elements at each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, float, bool, tuple[int, ...]]] = []  # name, number, weight so far, hidden, marked elements
        self.heads: list[tuple[str, tuple[int, ...]]] = []  # article, main and h1 elements outside boilerplate elements, with the marked ones around them
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.count = 0

    def _flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            own = self.open[-1][2] if self.open else 0.0
            words = min(len(text.split()), MOST_WORDS)
            weight = BIAS + own + PER_WORD * words + LINKED * min(1.0, self.linked / len(text))
            self.blocks.append(Block(text, tuple(e[1] for e in self.open if e[0] in BLOCK), self.open[-1][4] if self.open else (), weight))
        self.parts, self.linked = [], 0

    def _end_head(self) -> None:
        for at, (name, *_) in enumerate(self.open):
            if name == "head":
                self._close(at)
                return

    def _close(self, at: int) -> None:
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in BLOCK:
            self._flush()
            for sibling in ("p", tag) if tag in ("li", "td", "th", "tr", "dt", "dd") else ("p",):
                for at in range(len(self.open) - 1, -1, -1):
                    if self.open[at][0] == sibling:
                        self._close(at)
                        break
                    if self.open[at][0] in BLOCK:
                        break
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        _, _, weight, hidden, marks = self.open[-1] if self.open else ("", 0, 0.0, False, ())
        names = {x for key, value in attrs if key in ("class", "id", "role") and value for x in _names(value)}
        in_content = any(e[0] in CONTENT for e in self.open)
        if tag in CONTENT and not in_content:
            weight += IN_CONTENT
        if tag in BOILERPLATE:
            weight += IN_BOILERPLATE
        self.count += 1
        # A form is boilerplate unless it is the frame of the whole page.
        if (names & MARKS or tag == "form") and tag not in ("html", "body", "article", "main"):
            marks = *marks, self.count
        hidden = hidden or tag in UNSEEN or any(key == "hidden" for key, _ in attrs)
        if (tag in CONTENT or tag == "h1") and not hidden and not any(e[0] in BOILERPLATE for e in self.open):
            self.heads.append((tag, marks))
        self.open.append((tag, self.count, weight, hidden, marks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK:
            self._flush()
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and data.strip():
            self._end_head()
        if self.open and self.open[-1][3]:
            return
        self.parts.append(data)
        if any(e[0] == "a" for e in self.open):
            self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._flush()
        wrappers = self._wrappers()
        for block in self.blocks:
            block.weight += MARKED * sum(mark not in wrappers for mark in block.marks)

    def _wrappers(self) -> set[int]:
        """Marked elements around the page's content, whose marks say nothing about what is inside.

        Such an element holds an article or main element or most of the text,
        and no other place on the page holds the content: there is no article or
        main element elsewhere, and no top heading unless this one has its own.
        """
        sizes: Counter[int] = Counter()
        for block in self.blocks:
            for mark in block.marks:
                sizes[mark] += len(block.text)
        inside: dict[int, set[str]] = defaultdict(set)
        for tag, marks in self.heads:
            for mark in marks:
                inside[mark].add(tag)
        most = sum(len(b.text) for b in self.blocks) / 2
        wrappers: set[int] = set()
        elsewhere = {tag for tag, marks in self.heads if not marks}
        for mark in sorted(sizes, key=lambda m: (-sizes[m], m)):
            if elsewhere & CONTENT:
                break
            if (inside[mark] & CONTENT or sizes[mark] > most) and "h1" not in elsewhere - inside[mark]:
                wrappers.add(mark)
                elsewhere = {tag for tag, marks in self.heads if wrappers.issuperset(marks)}
        return wrappers


def tree_distance(a: tuple[int, ...], b: tuple[int, ...]) -> int:
    """Steps between two blocks' containers in the document tree."""
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return len(a) + len(b) - 2 * same


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Whether each block is content, by the minimum cut."""
    edges: dict[tuple[int, int], float] = {}
    last: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            edges[i - 1, i] = SMOOTHNESS / 2 ** tree_distance(blocks[i - 1].path, block.path)
        parent = block.path[-2] if len(block.path) > 1 else 0
        if parent in last and last[parent] < i - 1:
            edges[last[parent], i] = SMOOTHNESS / 8
        last[parent] = i
    return minimum_cut([b.weight for b in blocks], edges)


def minimum_cut(weights: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Nodes on the source's side of the minimum cut.

    A positive weight is a capacity from the source, a negative one to the sink;
    ``edges`` hold the same capacity both ways.  Flow is pushed along shortest
    paths, all paths of one length together.
    """
    n = len(weights)
    room: list[dict[int, float]] = [{} for _ in range(n)]
    for (a, b), capacity in edges.items():
        room[a][b] = room[b][a] = capacity
    left = list(weights)
    tiny = 1e-9
    while True:
        level = {i: 0 for i in range(n) if left[i] > tiny}
        queue, reached = list(level), False
        for i in queue:
            reached |= left[i] < -tiny
            for j, capacity in room[i].items():
                if capacity > tiny and j not in level:
                    level[j] = level[i] + 1
                    queue.append(j)
        if not reached:
            return [i in level for i in range(n)]
        todo = {i: iter(list(room[i])) for i in level}
        for source in [i for i, depth in level.items() if depth == 0]:
            path = [source]
            while path and left[source] > tiny:
                i = path[-1]
                if left[i] < -tiny:
                    steps = list(zip(path, path[1:]))
                    flow = min(left[source], -left[i], *(room[a][b] for a, b in steps))
                    left[source] -= flow
                    left[i] += flow
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] += flow
                    path = [source]
                    todo |= {a: iter(list(room[a])) for a, _ in steps}
                    continue
                ahead = next((j for j in todo[i] if level.get(j) == level[i] + 1 and room[i][j] > tiny), None)
                if ahead is None:
                    path.pop()
                else:
                    path.append(ahead)


def main_text(html: str) -> str:
    """The article's blocks in page order, one a line, with white space inside a block as single spaces."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    return "\n".join(b.text for b, content in zip(parser.blocks, label_blocks(parser.blocks)) if content)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; null, empty and textless pages give an empty text."""

    def start():
        def run(rows: Iterable[tuple]) -> Iterator[tuple]:
            for page_id, url, html in rows:
                yield page_id, url, main_text(html or "")

        return run

    id_type = pages.schema["page_id"].dataType.simpleString()
    return map_rows(pages.select("page_id", "url", "html"), f"page_id {id_type}, url string, text string", start)

"""Main text of web pages by a tree-structured graphical model.

Every element and every block of text is a node that holds main text or not.
A node's own features speak for one label; parents and children prefer the
label pairs seen in labelled pages. Messages passed up and then down the tree
give each block's exact probability of being content.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.llm.labelled_pages import PAGES
from contactflow.tables import load

# Elements that never show text of the page.
HIDDEN = {"script", "style", "title", "template", "noscript", "iframe", "object", "svg", "textarea", "select", "datalist"}
# Elements inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark output q ruby rt rp s samp"
    " small span strike strong sub sup time tt u var wbr br input meta link html area base col embed param source track".split()
)
LINES = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "h1", "h2", "h3", "h4", "h5", "h6"}
# What an opening tag closes when it was left open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HOLDERS = {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot"}


class Tree(HTMLParser):
    """A page's elements and text blocks, in page order.

    ``marked`` follows the ``data-main`` attribute of labelled pages.
    """

    def __init__(self, page: str | None):
        super().__init__(convert_charrefs=True)
        self.parent, self.features, self.marked, self.text = [-1], [["tag:page"]], [False], [None]
        self.open, self.hidden, self.links, self.held = [(0, "page")], [], 0, []
        self.feed(page or "")
        self.close()
        self._end_block()

    def _node(self, features: list[str], marked: bool, text: str | None = None) -> int:
        self.parent.append(self.open[-1][0])
        self.features.append(features)
        self.marked.append(marked)
        self.text.append(text)
        return len(self.parent) - 1

    def _end_block(self) -> None:
        text = " ".join("".join(t for t, _ in self.held).split())
        if text:
            linked = sum(len(t) for t, inside in self.held if inside) > len(text) / 2
            size = min(len(text) // 40, 3)
            shape = [f"block:{self.open[-1][1]}", f"linked:{linked}", f"size:{size}:{linked}"]
            self._node(shape, self.marked[self.open[-1][0]], text)
        self.held = []

    def _leave(self, tags: set[str], until: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``until`` is met first."""
        for n in range(len(self.open) - 1, 0, -1):
            if self.open[n][1] in tags:
                del self.open[n:]
                return
            if self.open[n][1] in until:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in HIDDEN:
            self.hidden.append(tag)
        if self.hidden:
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.held.append((" ", False))
            return
        self._end_block()
        self.links = 0
        self._leave({"p"}, HOLDERS | {"td", "th", "li"})
        if tag in CLOSES:
            self._leave(CLOSES[tag], HOLDERS)
        values = {k: v or "" for k, v in attrs}
        words = re.findall(r"[a-z]+", " ".join(values.get(k, "") for k in ("class", "id", "role")).lower())
        label = values.get("data-main")
        marked = self.marked[self.open[-1][0]] if label is None else label == "1"
        self.open.append((self._node([f"tag:{tag}", *(f"word:{w}" for w in dict.fromkeys(words))], marked), tag))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag == self.hidden[-1]:
                self.hidden.pop()
        elif tag in INLINE:
            self.links -= tag == "a" and self.links > 0
        else:
            self._end_block()
            self._leave({tag}, set() if tag not in LINES else HOLDERS)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.held.append((data, self.links > 0))


class Model:
    """Potentials of parents and children, learned from labelled pages.

    Below a parent without main text there is none. Below one that holds main
    text, the child's features decide, by a logistic regression over such
    children only, so that a list inside a menu says nothing about lists. How a
    block of text looks adds weak evidence that also travels up the tree.
    """

    NONE_BELOW = (log(1 - 1e-6), log(1e-6))
    LOOKS = 0.3  # weight of a block's looks

    def __init__(self, pages: list[str], rounds: int = 150, rate: float = 0.3, shrink: float = 0.002):
        placed, looks = [], defaultdict(lambda: [1.0, 1.0])
        for page in pages:
            tree = Tree(page)
            labels = [bool(text) and marked for text, marked in zip(tree.text, tree.marked)]
            for n in range(len(labels) - 1, 0, -1):
                labels[tree.parent[n]] |= labels[n]
            for n in range(1, len(labels)):
                if tree.text[n]:
                    looks[tree.features[n][-1]][labels[n]] += 1
                if labels[tree.parent[n]]:
                    placed.append((["any", *tree.features[n]], labels[n]))
        self.odds = defaultdict(float)
        for _ in range(rounds):
            for features, label in placed:
                miss = label - 1 / (1 + exp(-sum(self.odds[f] for f in features)))
                for f in features:
                    self.odds[f] += rate * (miss - shrink * self.odds[f])
        self.odds = dict(self.odds)
        self.looks = {f: self.LOOKS * log(b / a) for f, (a, b) in looks.items()}

    def factors(self, features: list[str]) -> list[list[float]]:
        """The potential of a node for both labels of its parent and itself."""
        odds = self.odds["any"] + sum(self.odds.get(f, 0.0) for f in features)
        look = self.looks.get(features[-1], 0.0)
        return [[self.NONE_BELOW[0], self.NONE_BELOW[1] + look], [-_add(0.0, odds), look - _add(0.0, -odds)]]

    def marginals(self, tree: Tree) -> list[float]:
        """Each node's probability of holding main text."""
        parent, factors = tree.parent, [self.factors(f) for f in tree.features]
        below = [[0.0, 0.0] for _ in parent]
        below[0][0] = log(1e-6)  # nearly every page holds main text
        up = [(0.0, 0.0)] * len(parent)
        for n in range(len(parent) - 1, 0, -1):
            up[n] = tuple(_add(factors[n][a][0] + below[n][0], factors[n][a][1] + below[n][1]) for a in (0, 1))
            for a in (0, 1):
                below[parent[n]][a] += up[n][a]
        for n in range(1, len(parent)):
            rest = [below[parent[n]][a] - up[n][a] for a in (0, 1)]
            for b in (0, 1):
                below[n][b] += _add(rest[0] + factors[n][0][b], rest[1] + factors[n][1][b])
        return [1 / (1 + exp(min(a - b, 700.0))) for a, b in below]

    def main_text(self, page: str | None) -> str:
        tree = Tree(page)
        return "\n".join(t for t, p in zip(tree.text, self.marginals(tree)) if t and p > 0.5)


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high))


def main_text_report(spark: SparkSession, folder: str, labelled: list[str] | None = None) -> DataFrame:
    """The main text of every page and its length; a null page is empty."""
    model = Model(labelled or PAGES)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(page.as_py()) for page in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    rows = load(spark, folder, "pages").select("page_id", "url", "html")
    return rows.mapInArrow(each, T.StructType(rows.schema.fields[:2]).add("text", "string").add("n_chars", "long"))

"""Main text of web pages by a graphical model over the page's tree.

Every element is either main text or not. Its own features give one potential,
and each pair of parent and child another, since text mostly continues what its
parent is. One pass of messages from the leaves to the root and one back give
the marginal of every element exactly. Both potentials are fitted on labelled
pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import frames
from tripflow.llm.labelled_pages import labelled_pages
from tripflow.llm.toxicity import logistic_fit

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Never shown as text of the page.
_HIDDEN = frozenset("script style head title noscript template svg iframe object textarea select button".split())
#: May stand in a head; anything else ends one that is still open.
_IN_HEAD = frozenset("base basefont bgsound head html link meta noframes noscript script style template title".split())
#: Part of the line they stand in.
_INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: What a new element of a kind ends if it is still open.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())
_SCOPES = frozenset("html body div article section main aside nav header footer table ul ol td form blockquote".split())
_WORD = re.compile(r"[a-z]+")


@dataclass
class Element:
    tag: str
    parent: int
    names: tuple[str, ...] = ()
    label: int | None = None
    chars: int = 0
    linked: int = 0
    runs: list = field(default_factory=list)


class Tree(HTMLParser):
    """Block elements of a page in order, and its text in blocks.

    Inline elements belong to their block. A block ends where another element
    that is not inline begins or ends.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", -1)]
        self.open: list[tuple[str, int]] = [("html", 0)]
        #: How many elements of each tag are open, so that a stray end tag costs nothing.
        self.count: Counter[str] = Counter()
        self.blocks: list[tuple[int, list[str]]] = []
        self.hidden = self.links = 0
        self.fresh = True

    def _end_head(self) -> None:
        if self.open[-1][0] == "head":
            self._pop(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs) -> None:
        if tag not in _IN_HEAD:
            self._end_head()
        if tag in _HIDDEN and tag not in _VOID:
            self.hidden += 1
            self.count[tag] += 1
            self.open.append((tag, self.open[-1][1]))
            return
        if tag in _ENDS_P:
            self._close({"p"})
        elif tag in _ENDS:
            self._close(_ENDS[tag])
        if tag == "br":
            self.handle_data("\n")
        if tag in _VOID:
            self.fresh |= tag not in _INLINE
            return
        own = self.open[-1][1]
        if tag not in _INLINE:
            self.fresh = True
            values = dict(attrs)
            names = tuple(_WORD.findall(f"{values.get('class') or ''} {values.get('id') or ''} {values.get('role') or ''}".lower()))
            label = values.get("data-main")
            own = len(self.elements)
            self.elements.append(Element(tag, self.open[-1][1], names, int(label) if label in ("0", "1") else None))
        self.links += tag == "a"
        self.count[tag] += 1
        self.open.append((tag, own))

    def _pop(self, to: int) -> None:
        for tag, _ in self.open[to:]:
            self.count[tag] -= 1
            self.hidden -= tag in _HIDDEN
            self.links -= tag == "a"
            self.fresh |= tag not in _INLINE
        del self.open[to:]

    def _close(self, tags) -> None:
        if not any(self.count[tag] for tag in tags):
            return None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                return self._pop(i)
            if self.open[i][0] in _SCOPES:
                return None
        return None

    def handle_endtag(self, tag: str) -> None:
        if not self.count[tag]:
            return None
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] == tag:
                return self._pop(i)
            if tag in _INLINE and self.open[i][0] in _SCOPES:
                return None
        return None

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if self.hidden:
            return
        own = self.open[-1][1]
        if self.fresh or not self.blocks:
            if not data.strip():
                return
            self.blocks.append((own, []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        n = len(data.strip())
        self.elements[own].chars += n
        self.elements[own].linked += n if self.links else 0


def parse(html: str | None) -> Tree:
    tree = Tree()
    tree.feed(html or "")
    tree.close()
    for e in reversed(tree.elements[1:]):  # children come after their parents
        tree.elements[e.parent].chars += e.chars
        tree.elements[e.parent].linked += e.linked
    return tree


def element_features(e: Element) -> list[str]:
    """Names of the features that an element has."""
    length = min(int(math.log2(e.chars + 1)), 10) // 2
    return ["always", f"tag {e.tag}", f"length {length}", f"links {math.ceil(4 * e.linked / max(e.chars, 1))}", *{f"name {n}" for n in e.names}]


@dataclass(frozen=True)
class PageModel:
    weights: dict[str, float]
    #: Log-potential of (parent, child), each 0 or 1.
    pair: tuple[tuple[float, float], tuple[float, float]]


@cache
def train() -> PageModel:
    """Fit both potentials on the labelled pages."""
    rows, labels, pairs = [], [], np.ones((2, 2))
    for page in labelled_pages():
        tree = parse(page)
        known: list[int] = []
        for e in tree.elements:
            known.append(e.label if e.label is not None else known[e.parent] if e.parent >= 0 else 0)
            if e.parent >= 0:
                pairs[known[e.parent], known[-1]] += 1
        rows += map(element_features, tree.elements)
        labels += known
    place = {name: i for i, name in enumerate(sorted({f for r in rows for f in r}))}
    x = np.zeros((len(rows), len(place)))
    for i, r in enumerate(rows):
        x[i, [place[f] for f in r]] = 1
    w = logistic_fit(x, np.array(labels, float), ridge=0.1)
    given = np.log(pairs / pairs.sum(1, keepdims=True)) - np.log(pairs.sum(0) / pairs.sum())
    return PageModel(dict(zip(place, w.tolist())), tuple(map(tuple, given.tolist())))


def _plus(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def marginals(tree: Tree, model: PageModel) -> list[float]:
    """Probability of being main text for each element, by sum-product messages."""
    own = [[0.0, sum(model.weights.get(f, 0.0) for f in element_features(e))] for e in tree.elements]
    own[0][1] -= 5.0  # the page as a whole is not main text
    (aa, ab), (ba, bb) = model.pair
    upward = [(0.0, 0.0)] * len(own)
    for i in range(len(own) - 1, 0, -1):
        no, yes = own[i]
        upward[i] = _plus(aa + no, ab + yes), _plus(ba + no, bb + yes)
        parent = own[tree.elements[i].parent]
        parent[0] += upward[i][0]
        parent[1] += upward[i][1]
    for i in range(1, len(own)):
        parent = own[tree.elements[i].parent]  # holds all messages by now
        no, yes = parent[0] - upward[i][0], parent[1] - upward[i][1]
        own[i][0] += _plus(aa + no, ba + yes)
        own[i][1] += _plus(ab + no, bb + yes)
    return [1 / (1 + math.exp(min(700.0, no - yes))) for no, yes in own]


def extract(html: str | None, model: PageModel) -> str:
    """The main text, a blank line between blocks; empty if there is none."""
    tree = parse(html)
    chance = marginals(tree, model)
    blocks = (" ".join("".join(parts).split()) for own, parts in tree.blocks if chance[own] >= 0.5)
    return "\n\n".join(b for b in blocks if b)


def main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """The other columns of ``pages``, with ``text`` and its length ``n_chars`` in code points.

    A null page has an empty text. Columns already called ``text`` or
    ``n_chars`` are replaced.
    """
    frames.prepare(pages.sparkSession)
    model = train()
    keep = [c for c in pages.columns if c not in (html_col, name, "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in frames.slices_by_bytes(batch, "page_html", 16 << 20):
                texts = [extract(h.as_py(), model) for h in part.column("page_html")]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=[*keep, name, "n_chars"])

    source = pages.select(*keep, F.col(html_col).alias("page_html"))
    schema = pages.select(*keep, F.lit("").alias(name), F.lit(0).cast("long").alias("n_chars")).schema
    return source.mapInArrow(run, schema)

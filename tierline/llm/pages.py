"""Find the article in web pages and leave out everything around it.

A page's block elements form a tree, and each is either part of the article or
not.  Two things speak for one or the other: what an element looks like (its name,
the words of its class and id, how long its own text is and how much of it are links)
and what its parent is.  Both weights are learned from labelled pages.  Sum-product
messages, first from the leaves up and then from the root down, turn them into each
element's probability of belonging to the article, given the whole page.

Character references are decoded, white space within a block becomes one space, and
the blocks are joined by line breaks.  A page without an article, an empty one and
a null one have empty text.  Markup may be broken: missing and stray end tags are
taken as browsers take them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q ruby rt rp s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track".split())
_PARAGRAPH_ENDS = set(
    "address article aside blockquote center div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header main nav ol p pre section table ul".split()
)
# Elements that a start tag closes if they are the innermost open ones.
_CLOSES = {tag: {"p"} for tag in _PARAGRAPH_ENDS} | {
    "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "option": {"option"},
    "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "tr": {"tr", "td", "th", "p"}, "tbody": {"thead", "tr", "td", "th", "p"},
}
# Kinds of elements: parts of the page, pieces of text, and divisions without a name.
PART, PIECE, PLAIN = range(3)
_PIECES = set("blockquote dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split())
_NAMED = ("class", "id", "role", "itemprop")
_WORD = re.compile(r"[A-Z]?[a-z]{2,}|[A-Z]{2,}")
LABEL = "data-main"


class Page(HTMLParser):
    """The tree of a page's block elements and its runs of text.

    Element ``i`` has its parent (smaller than ``i``, -1 for the root), depth, kind,
    what speaks for or against it in ``signs``, and its label if the page has labels.
    """

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.parents, self.depths, self.signs, self.labels = [-1], [0], [["root"]], [False]
        self.kinds = [PART]
        self.runs: list[tuple[int, str]] = []
        self._open, self._names, self._counts = [0], ["root"], Counter()
        self._hidden, self._hides = 0, ""
        self._link = -1  # the element that holds the open link
        self._text: list[str] = []
        self._linked = self._length = 0
        self.feed(html or "")
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            element = self._open[-1]
            self.runs.append((element, text))
            size = sum(len(text) > limit for limit in (25, 80, 200))
            links = (2 * self._linked > self._length) + (10 * self._linked > self._length)
            self.signs[element] += [f"length {size}", f"links {links}", f"sentence {text[-1] in '.!?'}"]
        self._text, self._linked, self._length = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden:
            self._hidden += tag == self._hides
        elif tag in HIDDEN:
            self._hidden, self._hides = 1, tag
        elif tag == "a":
            self._link = self._open[-1] if any(name == "href" for name, _ in attrs) else -1
        elif tag == "br":
            self._text.append(" ")
        elif tag not in INLINE:
            self._end_run()
            if tag not in EMPTY:
                while self._names[-1] in _CLOSES.get(tag, ()):
                    self._close()
                self._open_element(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:  # elsewhere browsers ignore the slash
            self.handle_starttag(tag, attrs)

    def _open_element(self, tag: str, attrs: dict[str, str | None]) -> None:
        parent = self._open[-1]
        words = {word.lower()[:6] for name in _NAMED for word in _WORD.findall(attrs.get(name) or "")}
        label = attrs.get(LABEL)
        self._open.append(len(self.parents))
        self._names.append(tag)
        self._counts[tag] += 1
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1)
        self.kinds.append(PIECE if tag in _PIECES else PLAIN if tag == "div" and not words else PART)
        self.signs.append([f"<{tag}>", *sorted(words)])
        self.labels.append(self.labels[parent] if label is None else label == "yes")

    def _close(self) -> None:
        if self._open.pop() == self._link:
            self._link = -1
        self._counts[self._names.pop()] -= 1

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            self._hidden -= tag == self._hides
        elif tag == "a":
            self._link = -1
        elif tag not in INLINE and self._counts[tag]:
            self._end_run()
            while self._names[-1] != tag:
                self._close()
            self._close()

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            self._length += len(data)
            self._linked += len(data) * (self._link >= 0)


class Forest:
    """The element trees of several pages, with sum-product messages between parents and children."""

    def __init__(self, pages: Sequence[Page]):
        sizes = np.cumsum([0] + [len(p.parents) for p in pages])
        self.first = sizes[:-1]
        parents = [np.array(p.parents) + start * (np.array(p.parents) >= 0) for p, start in zip(pages, sizes)]
        self.parents = np.concatenate(parents)
        self.kinds = np.concatenate([p.kinds for p in pages])
        depths = np.concatenate([p.depths for p in pages])
        order = np.argsort(depths, kind="stable")
        self.levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])[1:]

    def marginals(self, own: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each element's probability of the states no and yes, and sums of those of parent-child pairs by kind.

        ``own`` are log-potentials by element and state, ``pair`` by the child's kind, the
        parent's and the child's state.
        """
        below, up = own.copy(), np.zeros_like(own)
        for level in reversed(self.levels):
            up[level] = np.logaddexp(*(below[level, None] + pair[self.kinds[level]]).transpose(2, 0, 1))
            np.add.at(below, self.parents[level], up[level])
        whole, pairs = below.copy(), np.zeros((3, 2, 2))
        for level in self.levels:
            others = whole[self.parents[level]] - up[level]
            joint = others[:, :, None] + pair[self.kinds[level]]
            whole[level] += np.logaddexp(*joint.transpose(1, 0, 2))
            joint = joint + below[level, None]
            joint = np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2), keepdims=True))
            np.add.at(pairs, self.kinds[level], joint)
        return np.exp(whole - np.logaddexp(*whole.T)[:, None]), pairs


@dataclass
class Model:
    """How much each sign speaks for the article, and each pair of states for itself."""

    signs: dict[str, float]
    pair: np.ndarray

    def texts(self, pages: Sequence[Page]) -> list[str]:
        """The article of each page."""
        own = np.zeros((sum(len(p.parents) for p in pages), 2))
        own[:, 1] = [sum(self.signs.get(sign, 0.0) for sign in signs) for p in pages for signs in p.signs]
        forest = Forest(pages)
        chosen = forest.marginals(own, self.pair)[0][:, 1] > 0.5
        return ["\n".join(text for element, text in p.runs if chosen[start + element]) for p, start in zip(pages, forest.first)]


def labelled_pages() -> list[str]:
    """Pages of common layouts whose elements are labelled by the attribute ``data-main``."""
    return (Path(__file__).parent / "labelled_pages.html").read_text("utf-8").split("<!-- page: ")[1:]


def fit(html: Sequence[str], steps: int = 500, penalty: float = 0.05, hidden: float = 0.3) -> Model:
    """Learn from labelled pages by climbing the likelihood of their labels.

    Each step hides a share of the signs, so that none is relied on alone.
    """
    pages = [Page(h) for h in html]
    signs = {sign: i for i, sign in enumerate(sorted({sign for p in pages for signs in p.signs for sign in signs}))}
    rows = [(node, signs[sign]) for node, found in enumerate(s for p in pages for s in p.signs) for sign in found]
    node, sign = np.array(rows).T
    labels, forest = np.concatenate([p.labels for p in pages]).astype(int), Forest(pages)
    children = np.flatnonzero(forest.parents >= 0)
    seen = np.zeros((3, 2, 2))
    np.add.at(seen, (forest.kinds[children], labels[forest.parents[children]], labels[children]), 1)
    weights = np.zeros(len(signs) + 12)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    random = np.random.default_rng(1)
    for step in range(1, steps + 1):  # Adam
        shown = random.random(len(node)) >= hidden
        own = np.zeros((len(labels), 2))
        np.add.at(own[:, 1], node, weights[sign] * shown / (1 - hidden))
        states, pairs = forest.marginals(own, weights[-12:].reshape(3, 2, 2))
        slope = -penalty * weights
        np.add.at(slope, sign, (labels - states[:, 1])[node] * shown / (1 - hidden))
        slope[-12:] += (seen - pairs).ravel()
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(dict(zip(signs, weights[:-12].tolist())), weights[-12:].reshape(3, 2, 2))


def with_article(pages: DataFrame, model: Model, html: str = "html", max_chars: int = 1 << 22) -> DataFrame:
    """Add the column ``text``, the article of each page; a column of that name is replaced."""
    rest = pages.drop("text")
    schema = StructType([*rest.schema, StructField("text", StringType())])

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, held, size = [], [], 0
            for page in batch.column(html).to_pylist():
                held.append(Page(page))
                size += len(page or "")
                if size > max_chars:
                    texts += model.texts(held)
                    held, size = [], 0
            texts += model.texts(held) if held else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return rest.mapInArrow(extracted, schema)

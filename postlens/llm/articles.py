"""Main text of web pages by a linear-chain conditional random field over text blocks.

A block is the text of a lowest block-level element.  Its features are the tags and the
class and id words of the elements around it, its length, links and marks, and how its part of
the page relates to the part with most running text.  The model
is trained on labelled sample pages, and the Viterbi algorithm finds the most likely
labelling of all blocks of a page together.
"""

from __future__ import annotations

import functools
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from postlens.llm.sample_pages import labelled_pages

#: Elements that begin and end a block.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary
table tbody td tfoot th thead tr ul""".split())
#: Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template head title iframe object svg math canvas audio video select "
                   "textarea button datalist".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds, if no container stands between.
ENDS = {"li": {"li"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}}
CONTAINERS = frozenset("ul ol dl table div section article aside main body form".split())
#: Elements that divide a page into parts.
PARTS = frozenset("html body main article section div aside header footer nav form td".split())


class Block(NamedTuple):
    text: str
    features: frozenset[str]
    label: bool


class Element(NamedTuple):
    tag: str
    features: tuple[str, ...]
    label: bool
    part: int


class BlockReader(HTMLParser):
    """Collects the text blocks of a page in order, in time linear in the page's length."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements of each tag
        self.around: Counter[str] = Counter()
        self.hidden = self.links = self.labels = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[Block] = []
        self.homes: list[int] = []  # the innermost part of the page around each block
        self.outer = [0]  # the part around each part
        self.kinds: list[tuple] = [()]

    def last(self, tags: frozenset[str] | set[str]) -> int:
        """Where the innermost open element with one of these tags is, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=-1)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            at = self.last(BLOCKS)
            size = len(text)
            marks = {f"tag:{self.open[at].tag if at >= 0 else ''}", f"size:{min(size.bit_length(), 9)}",
                     f"links:{4 * min(self.linked, size) // size}"}
            marks |= {f"mark:{m}" for m in "©|»" if m in text} | ({"sentence"} if text[-1] in ".!?…\"”" else set())
            self.blocks.append(Block(text, frozenset(marks.union(self.around)), self.labels > 0))
            self.homes.append(self.open[-1].part if self.open else 0)
        self.parts, self.linked = [], 0

    def close_to(self, index: int) -> None:
        while len(self.open) > index:
            element = self.open.pop()
            self.places[element.tag].pop()
            self.count(element, -1)

    def count(self, element: Element, by: int) -> None:
        self.hidden += by * (element.tag in HIDDEN)
        self.links += by * (element.tag == "a")
        self.labels += by * element.label
        for feature in element.features:
            self.around[feature] += by
            if not self.around[feature]:
                del self.around[feature]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.flush()
            ended = self.last(ENDS.get(tag, set()) | {"p"})
            if ended >= 0 and ended >= self.last(CONTAINERS):
                self.close_to(ended)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in EMPTY:
            names = {f"name:{w}" for name, value in attrs if name in ("class", "id", "role") and value
                     for w in re.findall(r"[a-z]+", value.lower())}
            part = self.open[-1].part if self.open else 0
            if tag in PARTS:
                self.outer.append(part)
                self.kinds.append((part, tag, *sorted(names)))
                part = len(self.outer) - 1
            element = Element(tag, (f"in:{tag}", *names), any(name == "data-article" for name, _ in attrs), part)
            self.places[tag].append(len(self.open))
            self.open.append(element)
            self.count(element, 1)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        if self.places.get(tag):
            self.close_to(self.places[tag][-1])

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0

    def placed_blocks(self) -> list[Block]:
        """The blocks, with features of their place relative to the part that holds most running text."""
        if not self.blocks:
            return []
        weight = [0.0] * len(self.outer)
        for block, home in zip(self.blocks, self.homes, strict=True):
            if "links:0" in block.features:
                weight[home] += len(block.text)
                weight[self.outer[home]] += len(block.text) / 2 * (self.outer[home] != home)
        main = weight.index(max(weight))
        alike = Counter(self.kinds[home] for home in set(self.homes))
        inside, repeated = [main == 0], [False]
        for part, outer in enumerate(self.outer[1:], 1):
            inside.append(part == main or inside[outer])
            repeated.append(alike[self.kinds[part]] > 1 or repeated[outer])
        within = [i for i, home in enumerate(self.homes) if inside[home]]
        out = []
        for i, (block, home) in enumerate(zip(self.blocks, self.homes, strict=True)):
            side = "in" if inside[home] else "before" if i < within[0] else "after" if i > within[-1] else "between"
            out.append(block._replace(features=block.features | {f"side:{side}", f"side:{side}:{repeated[home]}"}))
        return out


def blocks_of(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    reader.flush()
    return reader.placed_blocks()


class Field(NamedTuple):
    """Weights of a field with the labels 0, other text, and 1, article."""

    names: dict[str, int]
    weights: np.ndarray  # feature x label
    moves: np.ndarray  # label before x label

    def label(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page."""
        if not blocks:
            return []
        scores = [self.weights[[i for f in b.features if (i := self.names.get(f)) is not None]].sum(axis=0).tolist()
                  for b in blocks]
        (stay_0, to_1), (to_0, stay_1) = self.moves.tolist()
        zero, one = scores[0]
        back = []
        for at_0, at_1 in scores[1:]:
            back.append((int(one + to_0 > zero + stay_0), int(one + stay_1 > zero + to_1)))
            zero, one = max(zero + stay_0, one + to_0) + at_0, max(zero + to_1, one + stay_1) + at_1
        labels = [int(one > zero)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def train(pages: list[list[Block]], rounds: int = 100, rate: float = 0.5, decay: float = 1e-3) -> Field:
    """Fit the weights by gradient ascent on the likelihood of all pages' labels."""
    names = {f: i for i, f in enumerate(sorted({f for page in pages for b in page for f in b.features}))}
    longest = max(map(len, pages))
    flat = [(p, t, b) for p, page in enumerate(pages) for t, b in enumerate(page)]
    entries = [(p * longest + t, names[f]) for p, t, b in flat for f in b.features]
    cells, columns = (np.array(x) for x in zip(*entries, strict=True))
    mask = np.zeros((len(pages), longest), bool)
    gold = np.zeros((len(pages), longest), int)
    for p, t, b in flat:
        mask[p, t], gold[p, t] = True, b.label
    weights, moves = np.zeros((len(names), 2)), np.zeros((2, 2))
    squares = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    both = mask[:, 1:]
    seen = np.eye(2)[gold] * mask[..., None]
    pairs = np.einsum("pti,ptj->ij", seen[:, :-1], seen[:, 1:])
    for _ in range(rounds):
        score = np.stack([np.bincount(cells, weights[columns, y], mask.size) for y in (0, 1)], -1)
        score = score.reshape(*mask.shape, 2)
        ahead, behind = np.zeros_like(score), np.zeros_like(score)
        ahead[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(mask[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        single = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
        double = np.exp(ahead[:, :-1, :, None] + moves + (score + behind)[:, 1:, None, :] - total[:, None, None, None])
        missing = (seen - single).reshape(-1, 2)
        slopes = (np.stack([np.bincount(columns, missing[cells, y], len(names)) for y in (0, 1)], -1) - decay * weights,
                  pairs - (double * both[..., None, None]).sum(axis=(0, 1)) - decay * moves)
        for value, slope, square in zip((weights, moves), slopes, squares, strict=True):
            square += slope ** 2
            value += rate * slope / np.sqrt(square)
    return Field(names, weights, moves)


@functools.cache
def sample_field() -> Field:
    """The field trained on the labelled sample pages."""
    return train([blocks_of(page) for page in labelled_pages()])


def extract(html: str, field: Field) -> str:
    """The article of a page: its blocks in page order, with an empty line between them."""
    blocks = blocks_of(html)
    return "\n\n".join(b.text for b, label in zip(blocks, field.label(blocks), strict=True) if label)


def article_text(html: Column, field: Field | None = None) -> Column:
    """The main text of a page; empty for null, empty and textless pages.

    White space inside a block becomes one blank.  ``field`` defaults to the one trained on the
    sample pages.
    """
    trained = field or sample_field()

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda page: extract(page, trained))

    return extracted(F.coalesce(html, F.lit("")))

"""A page's block elements as a tree, with the features that tell articles from the rest."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np

# Elements whose text runs on within the surrounding block, and elements without content.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var label".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("script style noscript template head title svg iframe object select option textarea button".split())
# What a page's head can hold; anything else ends it, also without its closing tag.
HEAD = frozenset("base link meta title style script noscript template".split())
# An opening tag on the left ends an open element on the right.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}

_TOKEN = re.compile(r"[a-z]+")

NUMBERS = ("depth", "place", "siblings", "letters", "link_share", "per_element", "stops", "word_length", "same_tag")


@dataclass
class Node:
    tag: str
    tokens: frozenset[str]
    parent: int
    depth: int
    index: int = 0
    children: list[int] = field(default_factory=list)


class Page(HTMLParser):
    """``nodes`` holds the block elements in page order, ``blocks`` (node, text, letters in links)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("page", frozenset(), -1, 0)]
        self.blocks: list[tuple[int, str, int]] = []
        self._open: list[tuple[str, int]] = [("page", 0)]
        self._text: list[str] = []
        self._linked = self._links = self._hidden = 0
        self.feed(html)
        self.close()
        self._end_block()

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1][1], text, self._linked))
        self._text, self._linked = [], 0

    def _pop(self, at: int) -> None:
        self._end_block()
        self._hidden -= sum(tag in UNSEEN for tag, _ in self._open[at:])
        del self._open[at:]

    def _end_head(self) -> None:
        if self._open[-1][0] == "head":
            self._pop(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in HEAD:
            self._end_head()
        if tag == "br":
            self._text.append(" ")
        elif tag == "a":
            self._links = 1
        if tag in INLINE or tag in EMPTY:
            return
        # A new block ends an open paragraph; list items and cells end their like within the same list or table.
        for at in range(len(self._open) - 1, 0, -1):
            other = self._open[at][0]
            if other == "p" or other in ENDS.get(tag, ()):
                self._pop(at)
                break
            if other not in ("li", "dt", "dd", "td", "th"):
                break
        self._end_block()
        parent = self._open[-1][1]
        named = " ".join(value for name, value in attrs if value and name in ("class", "id", "role")).lower()
        node = Node(tag, frozenset([f"<{tag}>", *_TOKEN.findall(named)]), parent, len(self._open), len(self.nodes[parent].children))
        self.nodes[parent].children.append(len(self.nodes))
        self._open.append((tag, len(self.nodes)))
        self.nodes.append(node)
        self._hidden += tag in UNSEEN

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._links = 0
        if tag in INLINE or tag in EMPTY:
            return
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] == tag:
                self._pop(at)
                return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if not self._hidden:
            self._text.append(data)
            self._linked += self._links * len(data)


def features(page: Page, vocabulary: dict[str, int]) -> np.ndarray:
    """One row per node: numbers on its subtree and siblings, own tokens, and tokens further up."""
    nodes, known = page.nodes, len(vocabulary)
    sums = np.zeros((len(nodes), 5))  # letters, letters in links, sentence ends, words, elements
    sums[:, 4] = 1
    for node, text, linked in page.blocks:
        sums[node, :4] += len(text), linked, text.count(". ") + text.endswith((".", "!", "?")), text.count(" ") + 1
    for at in range(len(nodes) - 1, 0, -1):
        sums[nodes[at].parent] += sums[at]
    table = np.zeros((len(nodes), len(NUMBERS) + 2 * known))
    letters, linked, stops, count, elements = np.maximum(sums, 0).T
    table[:, 3] = np.log1p(letters)
    table[:, 4] = linked / np.maximum(letters, 1)
    table[:, 5] = letters / elements
    table[:, 6] = stops / np.maximum(count, 1)
    table[:, 7] = letters / np.maximum(count, 1)
    own = [(at, vocabulary[token]) for at, node in enumerate(nodes) for token in node.tokens if token in vocabulary]
    if own:
        rows, tokens = zip(*own)
        table[rows, np.add(tokens, len(NUMBERS))] = 1
    for at, node in enumerate(nodes):
        beside = node.children
        if not beside:
            continue
        # What the parent has itself or above it holds for all its children.
        table[beside, len(NUMBERS) + known:] = np.maximum(table[at, len(NUMBERS):len(NUMBERS) + known],
                                                          table[at, len(NUMBERS) + known:])
        tags = [nodes[child].tag for child in beside]
        table[beside, 0] = nodes[beside[0]].depth
        table[beside, 1] = np.arange(len(beside)) / len(beside)
        table[beside, 2] = len(beside)
        table[beside[1:], 8] = [a == b for a, b in zip(tags, tags[1:])]
    return table

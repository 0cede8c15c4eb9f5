"""Parse web pages into trees of block elements and text nodes, and compute node features."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import lengths_to_offsets

# In training pages, this attribute labels an element's text as main text (1) or boilerplate.
LABEL_ATTRIBUTE = "data-main"

# Block elements, grouped by structural role.
_TAG_GROUPS = (
    "div center details summary address hgroup fieldset legend",
    "article main",
    "section",
    "h1",
    "h2 h3 h4 h5 h6",
    "p pre blockquote figure figcaption caption",
    "ul ol dl",
    "li dt dd",
    "table thead tbody tfoot tr",
    "td th",
    "nav menu aside footer header form dialog",
)
# Keywords in tag names, classes, ids and roles, grouped by content type. Main text comes first.
_HINT_GROUPS = (
    "article main content post entry story body text prose",
    "header masthead topbar logo brand",
    "form search login signup newsletter subscribe",
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar links tags",
    "footer foot contentinfo copyright legal colophon",
    "aside sidebar side complementary widget rail related recommended popular trending",
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner",
    "cookie cookies consent gdpr notice alert dialog popup modal overlay paywall share social",
    "comment comments reply replies respond responses discussion feedback",
)
_KIND_BY_TAG = {
    tag: kind for kind, tags in enumerate(_TAG_GROUPS) for tag in tags.split()
}
_HINT_MASK_BY_WORD = {
    word: 1 << bit for bit, words in enumerate(_HINT_GROUPS) for word in words.split()
}
_TEXT_KIND = len(_TAG_GROUPS)
BLOCK_TAGS = frozenset(_KIND_BY_TAG)

# Elements whose content is never rendered as body text, and void elements, which have no content.
NON_CONTENT_TAGS = frozenset(
    "script style title template noscript svg iframe object canvas video audio select textarea"
    " button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes. Every block also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NAMING_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TRUNCATED_TAG = re.compile(r"<[a-zA-Z/!?][^>]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_NODE_DTYPE = np.dtype(
    [
        (name, np.int64)
        for name in "parent kind depth hints nearest inherited chars linked stops is_main".split()
    ]
)


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the state that applies to its text."""

    tag: str
    node: int
    block_at: int = 0
    depth: int = 0
    nearest_hints: int = 0
    inherited_hints: int = 0
    in_link: bool = False
    is_shown: bool = True
    is_main: bool = False


@dataclass(frozen=True)
class Forest:
    """DOM nodes of a batch of pages in document order. ``ends`` holds exclusive subtree ends."""

    nodes: np.ndarray
    ends: np.ndarray
    texts: list[str | None]

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> Forest:
        """Parse full pages leniently, like a browser. Each page yields one root, even if null."""
        builder = _ForestBuilder()
        for page in pages:
            builder.add_page(page or "")
        return cls(
            np.array(builder.nodes, _NODE_DTYPE), np.array(builder.ends), builder.texts
        )

    @property
    def roots(self) -> np.ndarray:
        """The index of each page's root node."""
        return np.flatnonzero(self.nodes["depth"] == 0)

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree, including the node itself."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def features(self) -> np.ndarray:
        """Return one row of subtree density, hint, position, sibling and kind features per node."""
        nodes = self.nodes
        node_ids = np.arange(len(self.nodes))
        parent, kind = nodes["parent"], nodes["kind"]
        root = np.repeat(self.roots, self.ends[self.roots] - self.roots)
        chars = self.in_subtree(nodes["chars"])
        text_runs = self.in_subtree(kind == _TEXT_KIND)
        link_density = self.in_subtree(nodes["linked"]) / (chars + 1)
        page_share = chars / (chars[root] + 1)
        density = [
            chars,
            text_runs,
            link_density,
            page_share,
            chars / (self.ends - node_ids),
            chars / np.maximum(text_runs, 1),
            self.in_subtree(nodes["stops"]) / (chars + 1),
        ]

        # Text and titles whose nearest hint indicates boilerplate are weak signals for locating
        # the main text, so they are counted separately.
        is_candidate = nodes["nearest"] <= 1
        is_title = (kind == _KIND_BY_TAG["h1"]) & (
            is_candidate | (nodes["inherited"] & 1 == 1)
        )
        main_hint_chars = self.in_subtree(nodes["chars"] * (nodes["nearest"] == 1))
        plain_chars = self.in_subtree((nodes["chars"] - nodes["linked"]) * is_candidate)
        title_counts = self.in_subtree(is_title)
        hints = [
            *(
                nodes[name] >> bit & 1
                for name in ("nearest", "inherited")
                for bit in range(3)
            ),
            *(nodes[name] >> 3 > 0 for name in ("nearest", "inherited")),
            nodes["inherited"] & _HINT_MASK_BY_WORD["comment"],
            nodes["hints"] == 1,
            nodes["hints"] > 1,
            main_hint_chars / (chars + 1),
            main_hint_chars / (main_hint_chars[root] + 1),
            main_hint_chars[root] > 0,
            plain_chars / (plain_chars[root] + 1),
        ]

        def sum_preceding_in_page(values: np.ndarray) -> np.ndarray:
            prefix_sums = lengths_to_offsets(values)
            return prefix_sums[node_ids] - prefix_sums[root]

        position = [
            nodes["depth"],
            sum_preceding_in_page(nodes["chars"]) / (chars[root] + 1),
            sum_preceding_in_page(is_title) > 0,
            *(
                title_counts[scope] > 0
                for scope in (node_ids, parent, parent[parent], root)
            ),
        ]

        next_sibling = np.where(self.ends < self.ends[parent], self.ends, node_ids)
        prev_sibling = node_ids.copy()
        prev_sibling[next_sibling[next_sibling != node_ids]] = node_ids[
            next_sibling != node_ids
        ]
        parent_kind_key = parent * (_TEXT_KIND + 1) + kind
        siblings = [
            np.bincount(parent)[parent],
            np.bincount(parent_kind_key)[parent_kind_key],
            chars / (chars[parent] + 1),
            plain_chars[parent] / (plain_chars[root] + 1),
            *(
                link_density[neighbour]
                for neighbour in (parent, prev_sibling, next_sibling)
            ),
            *(
                page_share[neighbour]
                for neighbour in (parent, prev_sibling, next_sibling)
            ),
        ]

        element_kind = np.where(kind == _TEXT_KIND, kind[parent], kind)
        kinds = [
            kind == _TEXT_KIND,
            *(element_kind == kind_id for kind_id in range(_TEXT_KIND)),
        ]
        return np.array(
            [*density, *hints, *position, *siblings, *kinds], np.float32
        ).T.copy()


class _ForestBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes: list[tuple] = []
        self.ends: list[int] = []
        self.texts: list[str | None] = []
        self._run: list[str] = []
        self._linked = 0

    def add_page(self, page: str) -> None:
        root = _OpenElement("", len(self.nodes))
        self._open, self._open_tags = [root], Counter()
        self._add_node((root.node, 0, 0, 0, 0, 0, 0, 0, 0, 0))
        self.reset()
        if truncated_tag := _TRUNCATED_TAG.fullmatch(page, page.rfind("<")):
            page = page[: truncated_tag.start()]
        self.feed(page.removeprefix("\N{BYTE ORDER MARK}"))
        self.close()
        self._close_from(0)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            return self._handle_empty(tag)
        is_block = tag in _KIND_BY_TAG
        if is_block and self._open[-1].is_shown:
            self._end_run()
        if is_block and self._open[-1].tag not in NON_CONTENT_TAGS:
            self._close_implied(tag)
        elif tag == "a" == self._open[-1].tag:
            self._close_from(len(self._open) - 1)

        _, node, block_idx, depth, nearest, inherited, in_link, is_visible, is_main = (
            self._open[-1]
        )
        hints = _HINT_MASK_BY_WORD.get(tag, 0)
        for name, value in attrs:
            if name in _NAMING_ATTRIBUTES and is_block:
                for word in _NAME_WORD.findall(value or ""):
                    hints |= _HINT_MASK_BY_WORD.get(word.lower(), 0)
            elif name == "href":
                in_link = True
            elif (
                name == "hidden"
                or name == "style"
                and _HIDDEN_STYLE.search(value or "")
            ):
                is_visible = is_visible and tag in ("html", "body")
            elif name == LABEL_ATTRIBUTE:
                is_main = value == "1"
        is_visible = is_visible and tag not in NON_CONTENT_TAGS
        if is_block:
            block_idx = len(self._open)
            if is_visible:
                depth = depth + 1
                nearest = hints or nearest
                inherited = hints | inherited
                row = (
                    node,
                    _KIND_BY_TAG[tag],
                    depth,
                    hints,
                    nearest,
                    inherited,
                    0,
                    0,
                    0,
                    0,
                )
                node = self._add_node(row)
        self._open.append(
            _OpenElement(
                tag,
                node,
                block_idx,
                depth,
                nearest,
                inherited,
                in_link,
                is_visible,
                is_main,
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            return
        stack_idx = len(self._open) - 1
        while self._open[stack_idx].tag != tag:
            stack_idx -= 1
        element = self._open[stack_idx]
        crosses_block = stack_idx < self._open[-1].block_at
        if (
            crosses_block
            and tag not in _KIND_BY_TAG
            and element.is_shown
            and not element.in_link
        ):
            # A misnested formatting end tag must not close a block opened inside that element.
            self._open[stack_idx] = element._replace(tag="")
            self._open_tags[tag] -= 1
        else:
            self._close_from(stack_idx)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_shown:
            self._run.append(data)
            if element.in_link:
                self._linked += len(data.strip())

    def _handle_empty(self, tag: str) -> None:
        """Treat one <br> as whitespace. End the text run at <hr> or a second consecutive <br>."""
        if tag in ("br", "hr") and self._open[-1].is_shown:
            if tag == "hr" or "".join(self._run[-2:]).rstrip(" \t\r\n").endswith("\v"):
                self._end_run()
            else:
                self._run.append("\v")

    def _close_implied(self, tag: str) -> None:
        while True:
            idx = self._open[-1].block_at
            if self._open[idx].tag != "p" and self._open[
                idx
            ].tag not in _IMPLIED_END_TAGS.get(tag, ()):
                return
            self._close_from(idx)

    def _close_from(self, stack_idx: int) -> None:
        while len(self._open) > stack_idx:
            element = self._open[-1]
            if element.block_at == len(self._open) - 1 and element.is_shown:
                self._end_run()
                self.ends[element.node] = len(self.nodes)
            self._open_tags[self._open.pop().tag] -= 1

    def _end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            element = self._open[-1]
            position = element.node, _TEXT_KIND, element.depth + 1
            hints = 0, element.nearest_hints, element.inherited_hints
            counts = (
                len(text),
                min(self._linked, len(text)),
                text.count(".") + text.count(","),
            )
            self._add_node((*position, *hints, *counts, element.is_main), text)
        self._run, self._linked = [], 0

    def _add_node(self, row: tuple, text: str | None = None) -> int:
        self.nodes.append(row)
        self.texts.append(text)
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1

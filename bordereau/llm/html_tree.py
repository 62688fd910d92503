"""Parse HTML, including malformed HTML, into a tree of elements and text blocks.

A named inline element, such as `<span class="ad">`, becomes a child of its text block without splitting it. A custom
or inline element that wraps blocks becomes their parent.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import groupby
from operator import itemgetter

TEXT = "#text"

# Elements that start a new text block.
_BLOCK_TAGS = frozenset("""
    address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul
    """.split())
# Maps a start tag to the open elements it implicitly closes, in addition to `<p>`.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Inline elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed img input link meta source track wbr".split()
)
# Elements that render no text and can be nested inside themselves.
_SKIPPED_TAGS = frozenset(["svg", "template"])
# Inline elements whose tag alone is a useful signal for classifying their text.
_INFORMATIVE_TAGS = frozenset("audio canvas code label object video".split())
# The naming attributes of these elements describe the whole page, which the root node represents.
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
NAMING_ATTRIBUTES = ("class", "id", "role")

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|select|noscript|iframe)(?=[\s>]){_ATTRIBUTES}(?<!/)>
            .*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*)({_ATTRIBUTES})(?:>|\Z)
        | [!?/][^>]*(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Truncate long references: int() rejects thousands of digits, and eight already exceed the Unicode range.
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True)
class Node:
    """An element or text block. `runs` holds its direct text as (sequence number, line number, text) tuples."""

    tag: str
    parent: int
    depth: int
    attributes: dict[str, str]
    inline: bool = False
    runs: list[tuple[int, int, str]] = field(default_factory=list)
    link_chars: int = 0

    @property
    def text(self) -> str:
        return _join_text_runs(self.runs)


def is_hidden(attributes: dict[str, str]) -> bool:
    """Check whether an element is hidden by its own `hidden` attribute or inline style."""
    return "hidden" in attributes or (
        "style" in attributes and bool(_INVISIBLE_STYLE.search(attributes["style"]))
    )


def is_custom(tag: str) -> bool:
    """Check whether the tag is a custom or namespaced element."""
    return "-" in tag or ":" in tag


def render_text(nodes: Iterable[Node]) -> str:
    """Render the direct text of nodes from a single page in document order, one line per block."""
    lines = groupby(sorted(run for node in nodes for run in node.runs), itemgetter(1))
    return "\n".join(filter(None, (_join_text_runs(runs) for _, runs in lines)))


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, root first. Runs in linear time with no nesting depth limit.

    Comments, scripts, styles, templates and similar markup are skipped. Within a block, character references are
    decoded, whitespace and line breaks are collapsed to one space, and the text is trimmed.
    """
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    tokens = list(_MARKUP.finditer(html))
    tags = [(token[3] or "").lower() for token in tokens]
    end_indices, block_wrappers = _match_tag_pairs(tokens, tags)
    builder = _TreeBuilder()
    position = 0
    skip_until = 0
    for index, (token, tag) in enumerate(zip(tokens, tags)):
        if index >= skip_until:
            builder.add_text(html[position : token.start()])
            if token[2]:
                builder.end(tag, index)
            elif tag in _SKIPPED_TAGS:
                skip_until = end_indices.get(index, len(tokens)) + 1
            elif tag:
                builder.start(
                    tag, token[4], end_indices.get(index), index in block_wrappers
                )
                if end_indices.get(index) == index:
                    builder.end(tag, index)
        position = token.end()
    builder.add_text(html[position:] if skip_until <= len(tokens) else "")
    return builder.nodes


def _join_text_runs(runs: Iterable[tuple[int, int, str]]) -> str:
    return " ".join("".join([text for _, _, text in runs]).split())


def _match_tag_pairs(
    tokens: list[re.Match], tags: list[str]
) -> tuple[dict[int, int], set[int]]:
    """Return a start-to-end index map of matched inline and custom tags, and the start indices that wrap a block."""
    end_indices, block_wrappers, unclosed, last_block = {}, set(), defaultdict(list), -1
    for index, (token, tag) in enumerate(zip(tokens, tags)):
        if tag in _BLOCK_TAGS:
            last_block = last_block if token[2] else index
        elif token[2]:
            if unclosed[tag]:
                end_indices[start := unclosed[tag].pop()] = index
                if start < last_block:
                    block_wrappers.add(start)
        elif tag and token[4].endswith("/") and tag != "a":
            end_indices[index] = index
        else:
            unclosed[tag].append(index)
    # An unclosed custom element extends to the end of its parent, an inline one only to the end of its block.
    block_wrappers.update(
        start
        for tag in filter(is_custom, unclosed)
        for start in unclosed[tag]
        if start < last_block
    )
    return end_indices, block_wrappers


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", -1, 0, {})]
        self._open, self._open_tags = [0], Counter()
        # Stack of node indices: the current text block, followed by its open inline elements.
        self._holders: list[int] = []
        self._awaited: dict[int | None, tuple[int, list[int], int]] = {}
        self._runs = self._lines = self._line = self._link_depth = 0

    def add_text(self, text: str) -> None:
        if text and (self._holders or not text.isspace()):
            node = self.nodes[self._holder()]
            self._runs += 1
            text = (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            node.runs.append((self._runs, self._line, text))
            node.link_chars += len(text) if self._link_depth else 0

    def start(
        self, tag: str, raw_attributes: str, end_index: int | None, wraps_blocks: bool
    ) -> None:
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        if tag == "a" and "href" in attributes:
            self._link_depth = len(self._open)
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                top := self.nodes[self._open[-1]].tag
            ) == "p" or top in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                self._pop()
            if tag != "hr":
                self._push(tag, attributes)
        elif tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            self.add_text(" " if tag == "br" else "")
        elif (
            tag in _INFORMATIVE_TAGS
            or is_custom(tag)
            or is_hidden(attributes)
            or not attributes.keys().isdisjoint(NAMING_ATTRIBUTES)
        ):
            if wraps_blocks:
                self._awaited[end_index] = (
                    self._push(tag, attributes),
                    self._holders,
                    self._line,
                )
                self._holders = []
            else:
                self._holders.append(
                    self._add(tag, self._holder(), attributes, inline=True)
                )
                self._awaited[end_index] = self._holders[-1], self._holders, self._line

    def end(self, tag: str, token_index: int) -> None:
        if tag == "a":
            self._link_depth = 0
        if token_index in self._awaited:
            self._close(*self._awaited.pop(token_index))
        elif tag in _BLOCK_TAGS and self._open_tags[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def _close(self, node_index: int, text_stack: list[int], line: int) -> None:
        """Close an inline or custom element, unless its parent already closed it, and resume the enclosing block."""
        depth = self.nodes[node_index].depth
        if self.nodes[node_index].inline:
            while text_stack[-1] >= node_index:
                text_stack.pop()
        elif self._open[depth : depth + 1] == [node_index]:
            while len(self._open) > depth:
                self._pop()
            self._holders, self._line = text_stack, line

    def _holder(self) -> int:
        if not self._holders:
            self._holders.append(self._add(TEXT, self._open[-1], {}))
        return self._holders[-1]

    def _add(
        self, tag: str, parent: int, attributes: dict[str, str], inline: bool = False
    ) -> int:
        self.nodes.append(
            Node(tag, parent, self.nodes[parent].depth + 1, attributes, inline)
        )
        return len(self.nodes) - 1

    def _push(self, tag: str, attributes: dict[str, str]) -> int:
        self._open.append(self._add(tag, self._open[-1], attributes))
        self._open_tags[tag] += 1
        return self._open[-1]

    def _pop(self) -> str:
        tag = self.nodes[self._open.pop()].tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_block(self) -> None:
        self._lines += 1
        self._holders, self._line = [], self._lines

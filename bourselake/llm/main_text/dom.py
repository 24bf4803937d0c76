"""Parse HTML, including malformed markup, into a flattened tree of nodes to classify."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import pairwise
from typing import NamedTuple

# HTML tags grouped by their role in text extraction.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre caption figcaption summary legend address #text".split()
)
CONTAINER_TAGS = frozenset(
    """#root div section article main nav header footer aside form fieldset dialog details menu search hgroup figure
    blockquote center ul ol dl table thead tbody tfoot tr td th""".split()
)
CONTROL_TAGS = frozenset("button label input select textarea".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr html head body".split()
)
NON_PROSE_TAGS = (
    "script",
    "style",
    "title",
    "textarea",
    "select",
    "noscript",
    "template",
    "iframe",
    "svg",
    "canvas",
)

_BLOCK_TAGS = TEXT_BLOCK_TAGS | CONTAINER_TAGS
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(_HEADING_TAGS, _HEADING_TAGS),
}
_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)>?|!--.*?(?:-->|\Z)|[!?][^>]*+>?)""",
    re.S,
)
_NESTABLE_TAGS = ("svg", "template")
_NON_PROSE_TAG_PATTERNS = {
    tag: re.compile(
        rf"<({'/?' if tag in _NESTABLE_TAGS else '/'}){tag}(?=[\s/>])([^>]*+)>?", re.I
    )
    for tag in NON_PROSE_TAGS
}
_RELEVANT_ATTRIBUTES = re.compile(
    r"(?:^|\s)(?:class|id|role|style|hidden|aria-hidden)\b", re.I
)

# Phrases that indicate boilerplate (a notice, ad or comment section) when they appear in a short text.
_BOILERPLATE_CUES = re.compile(
    "©|cookie|privacy|subscribe|newsletter|sign up|log in|advertis|sponsored|comment|reply|says:|related|share|read more"
)
_SHORT_TEXT_LENGTH = 200


def _find_element_end(html: str, tag: str, content_start: int) -> int:
    """Return the end offset of the non-prose element whose content begins at `content_start`."""
    depth = 1
    for match in _NON_PROSE_TAG_PATTERNS[tag].finditer(html, content_start):
        depth += -1 if match[1] else not match[2].endswith("/")
        if not depth:
            return match.end()
    return len(html)


class _OpenElement(NamedTuple):
    """An entry on the open-element stack: its tag, the node that receives its text, and any effective block tag."""

    tag: str
    node: int
    block: str | None


class Page:
    """A parsed page, with nodes in document order so that parents precede their children.

    Nodes are block elements, inline elements that are controls or have a relevant attribute such as `class`, and
    `#text` blocks for text directly inside a container. An inline node in which a block starts becomes that block's
    container. `pieces` holds a `(node, block number, text)` tuple for each text fragment.
    """

    def __init__(self, html: str):
        self.tags, self.attributes, self.parents, self.depths = (
            ["#root"],
            [""],
            [0],
            [0],
        )
        self.characters = [0]
        self.link_characters = [0]
        self.controls = [0]
        self.cues = [0]
        self.pieces: list[tuple[int, int, str]] = []
        self._open, self._open_blocks, self._open_tags = (
            [_OpenElement("#root", 0, "#root")],
            ["#root"],
            Counter(),
        )
        self._block_number = position = 0
        while match := _MARKUP.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            if match[2]:
                tag = match[2].lower()
                if match[1]:
                    self._close(tag)
                elif tag in NON_PROSE_TAGS:
                    self.controls[self._open[-1].node] += tag in CONTROL_TAGS
                    position = (
                        position
                        if match[3].endswith("/")
                        else _find_element_end(html, tag, position)
                    )
                else:
                    self._start(tag, match[3])
        if position < len(html):
            self._add_text(html[position:])

    def _push(
        self, tag: str, attributes: str, is_node: bool, block_tag: str | None = None
    ) -> None:
        node = self._open[-1].node
        if is_node:
            self.parents.append(node)
            self.depths.append(self.depths[node] + 1)
            node = len(self.tags)
            self.tags.append(tag if tag in CONTROL_TAGS else block_tag or tag)
            self.attributes.append(attributes)
            self.characters.append(0)
            self.link_characters.append(0)
            self.controls.append(tag in CONTROL_TAGS)
            self.cues.append(0)
        if block_tag:
            self._open_blocks.append(block_tag)
            self._block_number += 1
        self._open.append(_OpenElement(tag, node, block_tag))
        self._open_tags[tag] += 1

    def _close(self, tag: str) -> list[_OpenElement]:
        """Close the innermost open `tag` element, if any, and its open descendants; return them outermost first."""
        closed = []
        while self._open_tags[tag] and not (closed and closed[-1].tag == tag):
            closed.append(self._open.pop())
            self._open_tags[closed[-1].tag] -= 1
            if closed[-1].block:
                self._open_blocks.pop()
                self._block_number += 1
        return closed[::-1]

    def _enter_text_block(self) -> None:
        if self._open_blocks[-1] in CONTAINER_TAGS:
            self._push("#text", "", True, "#text")

    def _start_block(self, tag: str, attributes: str) -> None:
        wrappers = []
        while self._open_blocks[-1] in ("p", "#text", *_IMPLIED_END_TAGS.get(tag, ())):
            closed = self._close(self._open_blocks[-1])
            inline_nodes = [
                inner for outer, inner in pairwise(closed) if inner.node != outer.node
            ]
            wrappers = inline_nodes if closed[0].tag == "#text" else []
        for wrapper in wrappers:
            self._push(wrapper.tag, self.attributes[wrapper.node], True, "div")
        self._push(tag, attributes, True, tag)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._start_block(tag, attributes)
        elif tag in VOID_TAGS:
            node = self._open[-1].node
            self.controls[node] += tag in CONTROL_TAGS
            # A single <br> is whitespace; a second consecutive <br>, or an <hr>, ends the block.
            self._block_number += (
                tag == "hr"
                or tag == "br"
                and bool(self.pieces)
                and self.pieces[-1][2] == "\f"
            )
            if tag == "br":
                self.pieces.append((node, self._block_number, "\f"))
        else:
            # Treat a custom element's tag name as a class, since it is just as informative.
            attributes += f' class="{tag}"' if "-" in tag else ""
            is_node = tag in CONTROL_TAGS or bool(
                attributes and _RELEVANT_ATTRIBUTES.search(attributes)
            )
            self._enter_text_block()
            self._push(tag, attributes, is_node)

    def _add_text(self, raw_text: str) -> None:
        text = unescape(raw_text)
        n_chars = len(text.strip())
        if n_chars:
            self._enter_text_block()
        elif self.pieces and self.pieces[-1][2].isspace():
            return
        node = self._open[-1].node
        self.pieces.append((node, self._block_number, text))
        self.characters[node] += n_chars
        if n_chars < _SHORT_TEXT_LENGTH and _BOILERPLATE_CUES.search(text.lower()):
            self.cues[node] = 1
        if self._open_tags["a"]:
            self.link_characters[node] += n_chars

    def blocks(self, keep_mask: Sequence[bool]) -> Iterator[str]:
        """Yield each block's text from the nodes selected by `keep_mask`, with whitespace collapsed."""
        parts, current_block = [], 0
        for node, block, text in [*self.pieces, (0, -1, "")]:
            if block != current_block:
                if block_text := " ".join("".join(parts).split()):
                    yield block_text
                parts, current_block = [], block
            if keep_mask[node]:
                parts.append(text)

"""Read HTML into its tree of block elements."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# What may stand in a tag: quotes count only around a value, and a new "<" shows
# that the last one was text.  Nothing is tried twice, so broken pages take linear time.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s<>"'][^\s<>]*+)?|[^<>=]++)*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<svg\b{_ATTRIBUTES}(?<=/)>|<(script|style|noscript|template|svg|title|textarea|iframe)\b{_ATTRIBUTES}>.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-zA-Z][\w:-]*+)({_ATTRIBUTES})>|<[!?][^<>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Elements that start a block of text of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that end when a sibling of one of these kinds starts.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_SCOPES = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}


@dataclass
class Node:
    """A block element: its parent's position in the list of nodes, its names
    (words of class, id and role) and the sizes of its text and links."""

    tag: str
    parent: int
    names: list[str]
    attributes: str = ""
    text_size: int = 0
    link_size: int = 0
    sentences: int = 0


@dataclass
class Page:
    nodes: list[Node] = field(default_factory=lambda: [Node("html", -1, [])])
    blocks: list[tuple[int, str]] = field(default_factory=list)  # node and text, in page order


def read_page(html: str | None) -> Page:
    """Parse a page, however broken.  White space inside a block becomes one
    space; scripts, styles, comments and markup are left out."""
    page, current, links, at = Page(), 0, 0, 0
    pieces: list[str] = []
    html = html or ""

    def text(piece: str) -> None:
        if piece:
            piece = unescape(piece) if "&" in piece else piece
            pieces.append(piece)
            if links:
                page.nodes[current].link_size += len(piece.strip())

    def end_block() -> None:
        words = " ".join("".join(pieces).split())
        pieces.clear()
        if words:
            node = page.nodes[current]
            node.text_size += len(words)
            node.sentences += words.count(". ") + words.endswith((".", "!", "?"))
            page.blocks.append((current, words))

    for m in _TOKEN.finditer(html):
        text(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            links = 0 if m[2] else 1
        elif tag in ("br", "img", "input"):
            pieces.append(" ")
        elif tag in BLOCKS:
            end_block()
            if m[2]:
                above = current
                while above > 0 and page.nodes[above].tag != tag:
                    above = page.nodes[above].parent
                if above > 0:
                    current = page.nodes[above].parent
            elif tag not in ("html", "hr"):
                if page.nodes[current].tag == "p":
                    current = page.nodes[current].parent
                if tag in _ENDS:
                    above = current
                    while above > 0 and page.nodes[above].tag not in _ENDS[tag] | _SCOPES[tag]:
                        above = page.nodes[above].parent
                    if above > 0 and page.nodes[above].tag in _ENDS[tag]:
                        current = page.nodes[above].parent
                names = [w.lower() for v in _NAMES.findall(m[4]) for w in _PART.findall(v)] if m[4] else []
                page.nodes.append(Node(tag, current, names, m[4]))
                current, links = len(page.nodes) - 1, 0
    text(html[at:])
    end_block()
    return page

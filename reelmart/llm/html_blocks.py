"""Leaf text blocks of HTML pages with the tags above them."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

#: Elements that run within a line of text; every other element starts a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not text of the page.
SILENT = frozenset("head iframe math noframes noscript object script select style svg template textarea title".split())
#: A start tag of the key ends open elements of the values, up to the nearest list or table.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("ul ol dl table".split())

NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Block:
    path: list[tuple[str, tuple[str, ...]]]  # tag and the words of its class, id and role
    pieces: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links

    @property
    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.silent = 0
        self.links = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def _close(self, keep: int) -> None:
        for tag, _ in self.open[keep:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.fresh |= tag not in INLINE
        del self.open[keep:]

    def _close_open(self, tags: set[str], within: frozenset[str]) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            tag = self.open[depth][0]
            if tag in tags:
                self._close(depth)
            elif tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
            return
        if tag == "body":
            self._close(0)  # also ends a head that was left open
        if tag not in INLINE:
            self.fresh = True
            self._close_open({"p"}, frozenset({"td", "th", "li", "div", "button"}))
            self._close_open(CLOSES.get(tag, set()), SCOPES)
        if tag in VOID:
            return
        named = " ".join(value for name, value in attrs if name in ("class", "id", "role") and value)
        self.open.append((tag, tuple(part.lower() for part in NAME_PARTS.findall(named))))
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an element in HTML

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.fresh:
            if data.isspace():
                return
            self.blocks.append(Block([element for element in self.open if element[0] not in INLINE or element[1]]))
            self.fresh = False
        self.blocks[-1].pieces.append(data)
        self.blocks[-1].linked += len(data.strip()) if self.links else 0


def leaf_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without empty ones; broken markup gives what can be read."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return [block for block in reader.blocks if block.text]

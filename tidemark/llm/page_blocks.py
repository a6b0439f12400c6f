"""Cut web pages into blocks of text with the path of elements around them."""

from __future__ import annotations

import re
import sys
from dataclasses import dataclass
from html.parser import HTMLParser

from tidemark.functions.shipping import ship_by_value

ship_by_value(sys.modules[__name__])

#: Elements within a line, formulas among them; all others start and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr "
    "math menclose merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page. They don't end the block that they are in.
HIDDEN = frozenset("script style template title noscript svg annotation annotation-xml iframe object textarea select".split())
#: An element of one of these kinds ends an open one of the same kind.
SIBLINGS = {t: g for g in ({"p"}, {"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}) for t in g}
SECTIONS = frozenset("body article main section div ul ol dl table".split())
NAME = re.compile(r"[a-z]+")
#: Attribute by which made-up pages tell what belongs to the article.
MARK = "data-article"


@dataclass
class Block:
    """One block: its text, the names on its path, the share of it that is links, and whether a mark is above it."""

    text: str
    path: tuple[str, ...]
    linked: float
    marked: bool


class _Reader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...], bool]] = []
        self.parts: list[str] = []
        self.links, self.link_length, self.hidden = 0, 0, 0

    def flush(self) -> None:
        """End the current block, unless within a hidden element."""
        if self.hidden:
            return
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(name for _, names, _ in self.open for name in names)
            self.blocks.append(Block(text, path, min(1.0, self.link_length / len(text)), any(m for _, _, m in self.open)))
        self.parts, self.link_length = [], 0

    def close_from(self, i: int) -> None:
        """End the open element at ``i`` and all elements in it."""
        self.hidden -= sum(t in HIDDEN for t, _, _ in self.open[i:])
        del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        if tag in HIDDEN:
            self.open.append((tag, (), False))
            self.hidden += 1
            return
        self.flush()
        if tag in VOID:
            return
        self.links = 0
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in SIBLINGS.get(tag, ()) or self.open[i][0] == "p" or self.open[i][0] == "head":
                self.close_from(i)
                break
            if self.open[i][0] in SECTIONS or self.open[i][0] in HIDDEN:
                break
        values = dict(attrs)
        names = NAME.findall(" ".join(values.get(a) or "" for a in ("class", "id", "role")).lower())
        self.open.append((tag, (f"<{tag}>", *names), MARK in values))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                if tag not in HIDDEN:
                    self.flush()
                self.close_from(i)
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            self.link_length += len(data) if self.links else 0


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, with references decoded and white space made single.

    Comments, scripts, styles and the title are no text. Elements that are
    never closed end with the page, or where HTML ends them.
    """
    reader = _Reader()
    reader.feed(html)
    reader.close()
    reader.hidden = 0
    reader.flush()
    return reader.blocks

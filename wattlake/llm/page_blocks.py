"""Web pages as a row of text blocks, each with the elements around it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Elements whose content is no text of the page; of the first group it is not even markup.
RAW = ("script", "style", "title", "textarea", "xmp")
HIDDEN = {*RAW, "template", "noscript", "svg", "math", "iframe", "object", "canvas", "audio", "video", "select", "datalist"}
# Elements that do not interrupt a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
          "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements that end where one of the same row, list or table begins, and what keeps them apart.
ROWS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"},
        "tbody": {"thead", "tbody"}, "tfoot": {"thead", "tbody"}}
LISTS = {"ul", "ol", "dl", "table"}

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>?", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/>]++)\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s>]++))")
_RAW_END = {tag: re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I) for tag in RAW}
_NAME = re.compile("[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A run of text between block elements."""

    text: str
    tag: str  # the innermost block element
    around: tuple[str, ...]  # distinct tags around it, as <tag>, and words of their class, id and role
    linked: int  # code points inside links


class _Element(NamedTuple):
    tag: str
    around: tuple[str, ...]


class _Page:
    """The blocks found so far and the elements that are open."""

    def __init__(self):
        self.blocks: list[Block] = []
        self.open = [_Element("", ())]
        self.count: Counter[str] = Counter()
        self.hidden = self.linked = 0
        self.parts: list[str] = []

    def write(self, text: str) -> None:
        if text and not self.hidden:
            text = unescape(text)
            self.parts.append(text)
            if self.count["a"]:
                self.linked += len(text)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            block = next(e.tag for e in reversed(self.open) if e.tag not in INLINE)
            self.blocks.append(Block(text, block, self.open[-1].around, self.linked))
        self.parts, self.linked = [], 0

    def close(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` lies around the place first."""
        if not any(self.count[t] for t in tags):
            return
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag in tags:
                for element in self.open[k:]:
                    self.count[element.tag] -= 1
                    self.hidden -= element.tag in HIDDEN
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.parts.append(" ")
        elif tag not in INLINE:
            self.end_block()
            self.close({"p"}, LISTS)
            self.close(ROWS.get(tag, set()), LISTS)
        if tag in VOID:
            return
        around = self.open[-1].around
        if tag not in INLINE:
            values = [a or b or c for name, a, b, c in _ATTRIBUTE.findall(attributes) if name.lower() in ("class", "id", "role")]
            names = [f"<{tag}>", *(w.lower() for w in _NAME.findall(" ".join(values)))]
            around += tuple(n for n in dict.fromkeys(names) if n not in around)
        self.open.append(_Element(tag, around))
        self.count[tag] += 1
        self.hidden += tag in HIDDEN

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self.close({tag}, set())


def page_blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order.

    White space inside a block is one space each, and character references are decoded.
    Null, empty and blank pages have no blocks; plain text is one.  Markup may be cut off or badly nested anywhere.
    """
    html, page, at = html or "", _Page(), 0
    while found := _TAG.search(html, at):
        page.write(html[at:found.start()])
        at = found.end()
        if found[2]:
            tag = found[2].lower()
            if found[1]:
                page.end(tag)
            elif tag in RAW:
                end = _RAW_END[tag].search(html, at)
                at = end.end() if end else len(html)
            else:
                page.start(tag, found[3])
    page.write(html[at:])
    page.end_block()
    return page.blocks

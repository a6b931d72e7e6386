"""Parse a web page into elements and text blocks with the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Void elements have no content; block elements start a new text block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html li main menu nav ol p pre section summary
    table tbody td tfoot th thead title tr ul""".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class Element:
    """An HTML element with the indices of its parent and nearest block (itself or an ancestor)."""

    tag: str
    attributes: dict[str, str | None] = field(default_factory=dict)
    parent: int = 0
    block: int = 0
    in_link: bool = False


class TextRun(NamedTuple):
    """Decoded text directly inside an element. Runs with the same ``line`` form one text block."""

    line: int
    element: int
    text: str


class Outline(HTMLParser):
    """Parser that collects ``elements`` and text ``runs`` in document order. Element 0 is the root.

    Unmatched end tags are ignored and missing ones are inferred. Parsing is iterative, so nesting
    depth is unlimited.
    """

    CDATA_CONTENT_ELEMENTS = ("script", "style", "textarea")

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("")]
        self.runs: list[TextRun] = []
        self._current = self._line = 0
        self._open = Counter()
        self.feed(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
        # Unparsed input is either a truncated tag or comment, or plain text. Flush only the text.
        if not self.rawdata.startswith("<"):
            self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._line += 1
            tags_to_close = () if tag == "br" else ("p", *IMPLIED_END_TAGS.get(tag, ()))
            while (
                block := self.elements[self.elements[self._current].block]
            ).tag in tags_to_close:
                self.handle_endtag(block.tag)
        if tag not in VOID_TAGS:
            index = len(self.elements)
            attributes = dict(attrs)
            parent = self.elements[self._current]
            block = index if tag in BLOCK_TAGS else parent.block
            in_link = parent.in_link or (tag == "a" and "href" in attributes)
            self.elements.append(
                Element(tag, attributes, self._current, block, in_link)
            )
            self._current = index
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._line += tag in BLOCK_TAGS
        while self._open[tag]:
            closed = self.elements[self._current]
            self._line += closed.tag in BLOCK_TAGS
            self._open[closed.tag] -= 1
            self._current = closed.parent
            if closed.tag == tag:
                break

    def handle_data(self, data: str) -> None:
        self.runs.append(TextRun(self._line, self._current, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...]>`` as browsers do; the inherited method fails on unknown keywords."""
        return self.parse_bogus_comment(i, report)

"""Parse HTML, including malformed markup, into text blocks and a tree of block elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tags grouped by their effect on text: start a block, split one, hold raw text, or hide text.
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre search section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_BREAKS = frozenset(["br", "hr"])
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_IGNORED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_LONG_NUMERIC_CHARREF = re.compile(r"&#0*+([0-9]{8})[0-9]*+|&#0+(?=[0-9])")
_ADVERT_CLASS = re.compile(
    r"(?<!\S)(?:ad|ads|adsbygoogle|advert|advertisement|sponsored)(?!\S)"
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``name`` concatenates its class, id, role and itemprop attributes."""

    tag: str
    name: str
    parent: Element | None


class Block(NamedTuple):
    """The text between two block boundaries, with the number of characters inside links."""

    element: Element
    text: str
    link_chars: int


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_silent: bool
    is_link: bool


class Page:
    """A parsed page: its ``elements``, parents first, and visible ``blocks`` in document order.

    Time and memory are linear in page size, regardless of nesting depth. Missing end tags are
    inferred where HTML allows them to be omitted, and unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.elements = [Element("html", "", None)]
        self.blocks = []
        self._stack = [_OpenElement("", self.elements[0], False, False)]
        self._n_open = Counter()
        self._texts = []
        self._link_chars = 0

        position = 0
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            tag = (match[2] or "").lower()
            if tag in _BREAKS:
                self._end_block()
            elif match[1]:
                self._close(tag)
            elif tag in _RAW_TEXT_END_PATTERNS:
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                position = end_match.end() if end_match else len(html)
            elif tag and tag not in _VOID_TAGS:
                self._open(tag, match[3])
        self._add_text(html[position:])
        self._end_block()

    def _open(self, tag: str, attribute_text: str) -> None:
        attributes = {
            a[0].lower(): "".join(a[1:]) for a in _ATTRIBUTE.findall(attribute_text)
        }
        is_hidden = "hidden" in attributes or _HIDING_STYLE.search(
            attributes.get("style", "")
        )
        skip_text = bool(is_hidden) or (
            tag in _IGNORED_TAGS and not attribute_text.endswith("/")
        )
        # Skip inline ads here, since they have no tag path of their own to filter on later.
        if tag not in _BLOCK_TAGS and _ADVERT_CLASS.search(attributes.get("class", "")):
            skip_text = True
        # Pages often hide the entire document until their scripts have run.
        skip_text &= tag not in ("html", "body")
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._stack[-1].element.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
            name = " ".join(
                filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
            )
            element = Element(tag, name, self._stack[-1].element)
            self.elements.append(element)
        elif skip_text or tag in ("a", "span") or self._n_open[tag]:
            if tag == "a":
                self._close(tag)
            element = self._stack[-1].element
        else:
            return
        parent = self._stack[-1]
        is_link = parent.is_link or (tag == "a" and "href" in attributes)
        self._stack.append(
            _OpenElement(tag, element, parent.is_silent or skip_text, is_link)
        )
        self._n_open[tag] += 1

    def _close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        while self._n_open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _add_text(self, text: str) -> None:
        if text and not self._stack[-1].is_silent:
            # Truncate numeric character references to eight digits, which is already out of range,
            # because Python refuses to parse integers with thousands of digits.
            text = (
                unescape(_LONG_NUMERIC_CHARREF.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            if self._stack[-1].is_link:
                self._link_chars += len(" ".join(text.split()))

    def _end_block(self) -> None:
        if self._texts:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(self._stack[-1].element, text, self._link_chars)
                )
            self._texts, self._link_chars = [], 0

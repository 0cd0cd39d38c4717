"""Parse a page of possibly malformed HTML into a sequence of tokens with roles.

A token is the start or end of a block-level element, or a block of text. Its *role* is a hash of
its DOM path (tags and class names), so the same tag yields different tokens in a menu and in an
article, while the same position in a layout yields the same token on every page.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

from xxhash import xxh3_64_intdigest

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([\w-]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")

# Void tags have no content, inline tags do not break a line, and paragraph tags hold one text block.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark
    nobr picture q rp rt ruby s samp small source span strike strong sub sup svg time tt u var
    wbr""".split()
)
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote ul ol dl li dt dd figcaption".split()
)
# Open tags that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or ARIA role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "nav menu aside footer dialog button select label svg template object video audio".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)


def _path_hash(parent_hash: int, segment: str) -> int:
    return xxh3_64_intdigest(segment.encode(), parent_hash) >> 1


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's ``blocks[first:end]``."""

    tag: str
    role: int
    parent: Element | None
    first: int
    end: int = 0
    # is_furniture: definite boilerplate (by tag, or hidden). is_suspect: likely (e.g. by keyword).
    is_furniture: bool = False
    is_suspect: bool = False


@dataclass(slots=True)
class Block:
    """The text between two line breaks, with its non-link character count."""

    text: str
    plain_chars: int
    role: int
    element: Element


def _parse_attributes(source: str) -> tuple[str, bool, bool]:
    """Return an element's path label, whether it is hidden, and whether it has a boilerplate keyword."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    identifiers = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = re.findall(
        "[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", identifiers).lower()
    )
    hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    label = re.sub(r"\d+", "", next(iter(identifiers.split()), ""))
    return label, hidden, not _BOILERPLATE_KEYWORDS.isdisjoint(words)


class Page:
    """A parsed HTML page, with ``elements``, ``blocks`` and ``tokens`` in document order."""

    def __init__(self, html: str) -> None:
        self.elements = [Element("", 0, None, 0)]
        self.blocks: list[Block] = []
        self.tokens: list[int] = [0]
        self._open = self.elements[:]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False

        offset = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            _, is_end_tag, tag, attributes = markup.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[offset:])
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        parent = self._open[-1]
        if parent.tag not in _INLINE_TAGS:
            self._pieces.append(unescape(text))
            self._link_chars += len(text) * self._in_link

    def _break_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._open[-1]
            role = _path_hash(element.role, f">{text}")
            self.blocks.append(
                Block(text, max(len(text) - self._link_chars, 0), role, element)
            )
            self.tokens.append(role)
        self._pieces, self._link_chars = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        self._in_link |= tag == "a"
        label, hidden, is_suspect = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        in_article = self._open_tags["article"] or self._open_tags["main"]
        is_boilerplate = (
            hidden or tag in _BOILERPLATE_TAGS or tag == "header" and not in_article
        )
        is_empty = tag in _VOID_TAGS or attributes.endswith("/")
        parent = self._open[-1]
        # Inline elements are pushed onto the stack only to suppress their content.
        if parent.tag in _INLINE_TAGS and tag not in PARAGRAPH_TAGS:
            if tag == parent.tag and not is_empty:
                self._push(Element(tag, 0, parent, 0))
        elif tag in _INLINE_TAGS:
            if (
                (is_boilerplate or is_suspect)
                and not is_empty
                and not self._open_tags["pre"]
            ):
                self._push(Element(tag, 0, parent, 0))
        elif is_empty:
            self._break_line()
        else:
            self._start_block(tag, label, is_boilerplate, is_suspect or tag == "form")

    def _start_block(
        self, tag: str, label: str, is_boilerplate: bool, is_suspect: bool
    ) -> None:
        implied = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (parent := self._open[-1]).tag == "p"
            or parent.tag in _INLINE_TAGS
            or parent.tag in implied
        ):
            self._close()
        self._break_line()
        role = _path_hash(parent.role, f"{tag}.{label}")
        self.elements.append(
            Element(tag, role, parent, len(self.blocks), 0, is_boilerplate, is_suspect)
        )
        self.tokens.append(role)
        self._push(self.elements[-1])

    def _push(self, element: Element) -> None:
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _close(self) -> str:
        element = self._open[-1]
        if element.tag not in _INLINE_TAGS:
            self._break_line()
            self._in_link = False
            element.end = len(self.blocks)
            self.tokens.append(~element.role)
        self._open_tags[self._open.pop().tag] -= 1
        return element.tag

    def _end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._open_tags[tag]:
            while self._close() != tag:
                pass
        elif tag in ("p", "br") and self._open[-1].tag not in _INLINE_TAGS:
            self._break_line()

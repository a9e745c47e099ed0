"""Parse the visible text of a web page into blocks, each linked to its ancestor elements.

Malformed markup is handled much as in browsers: paragraphs, list items and cells are implicitly closed
when the next one starts, an end tag closes all open descendants, and unmatched end tags are ignored.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML tags grouped by parsing behaviour.
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
TEXT_STRUCTURE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd details dl dt figcaption figure header hgroup hr li ol p pre summary"
    " table tbody tfoot thead tr ul".split()
)
_CONTAINER_TAGS = set(
    "article aside center dialog div fieldset footer form main menu nav section td th".split()
)
BLOCK_TAGS = TEXT_STRUCTURE_TAGS | _CONTAINER_TAGS
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = {"html", "head", "body"}
_NON_CONTENT_TAGS = set(
    "audio button canvas datalist label object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, repr=False)
class Element:
    """An HTML element whose ``parent`` is its nearest block-level ancestor."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None" = None
    position: int = 0
    inner_blocks: int = 0
    is_link: bool = False
    is_unseen: bool = False


class Block(NamedTuple):
    """The text between two block boundaries, with a count of the characters inside links."""

    text: str
    link_chars: int
    element: Element


class Page:
    """A parsed page: its block-level ``elements``, parents first, and its text ``blocks`` in document order."""

    def __init__(self, markup: str):
        self.elements = [Element("body", {})]
        self.blocks: list[Block] = []
        self._open, self._open_blocks = self.elements.copy(), self.elements.copy()
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._is_after_break = False
        for text, tag in _tokenize(markup):
            self._add_text(text)
            if tag and tag["end"]:
                self._end(tag["tag"].lower())
            elif tag:
                self._start(tag["tag"].lower(), tag["attributes"])
        self._finish_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_unseen:
            text = (
                html.unescape(_OVERLONG_CHAR_REF.sub("�", text))
                if "&" in text
                else text
            )
            self._texts.append(text)
            self._link_chars += len(text.strip()) * self._open[-1].is_link
            self._is_after_break &= text.isspace()

    def _finish_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._open_blocks[-1])
            )
        self._texts, self._link_chars = [], 0

    def _start(self, tag: str, attribute_text: str) -> None:
        if (
            tag in BLOCK_TAGS
            and not self._open[-1].is_unseen
            or tag == "br"
            and self._is_after_break
        ):
            self._finish_block()
        if tag in BLOCK_TAGS:
            while (
                (open_tag := self._open_blocks[-1].tag) == "p"
                or open_tag in HEADING_TAGS
                or open_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(open_tag)
        elif tag == "br":
            self._texts.append(" ")
            self._is_after_break = True
        if (
            tag in _VOID_TAGS
            or tag in _IGNORED_TAGS
            or tag in _NON_CONTENT_TAGS
            and attribute_text.endswith("/")
        ):
            return

        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attribute_text)
        }
        enclosing = self._open[-1]
        parent = self._open_blocks[-1]
        element = Element(tag, attributes, parent, parent.inner_blocks)
        element.is_link = enclosing.is_link or tag == "a" and "href" in attributes
        element.is_unseen = (
            enclosing.is_unseen
            or tag in _NON_CONTENT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        self._open.append(element)
        self._open_tags[self._scoped(tag)] += 1
        if tag in BLOCK_TAGS:
            parent.inner_blocks += 1
            self._open_blocks.append(element)
            self.elements.append(element)

    def _end(self, tag: str) -> None:
        if tag in HEADING_TAGS and self._open_blocks[-1].tag in HEADING_TAGS:
            tag = self._open_blocks[-1].tag
        if not self._open_tags[self._scoped(tag)]:
            return
        if tag in BLOCK_TAGS and not self._open_blocks[-1].is_unseen:
            self._finish_block()
        while True:
            closed = self._open.pop()
            if closed.tag in BLOCK_TAGS:
                self._open_blocks.pop()
            self._open_tags[self._scoped(closed.tag)] -= 1
            if closed.tag == tag:
                return

    def _scoped(self, tag: str) -> tuple[str, int]:
        """Return the tag and its scope depth. An inline element can only be closed within its own block."""
        return tag, (
            0
            if tag in BLOCK_TAGS or tag in _NON_CONTENT_TAGS
            else len(self._open_blocks)
        )


def _tokenize(markup: str) -> Iterator[tuple[str, re.Match | None]]:
    """Yield each text run and the tag after it, if any, skipping comments and raw text elements such as scripts."""
    pos = 0
    while match := _MARKUP.search(markup, pos):
        text = markup[pos : match.start()]
        pos = match.end()
        raw_text_end = _RAW_TEXT_END.get((match["tag"] or "").lower())
        if raw_text_end and not match["end"] and not match["attributes"].endswith("/"):
            pos = raw_text_end.search(markup, pos).end()
        yield text, match if match["tag"] and not raw_text_end else None
    yield markup[pos:], None


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )

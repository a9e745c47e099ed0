"""Detect boilerplate and repeated records from page structure, before any ratio-based scoring.

*Boilerplate* is identified by a tag, role, class or id, or by a preceding heading such as "3 comments".
*Records* need no such markers: they are adjacent siblings with the same structure, each starting or
ending with a short label, such as a comment's author or a teaser's linked title.
"""

import re
from collections import Counter
from dataclasses import dataclass

from fleetlake.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_STRUCTURE_TAGS,
    Block,
    Element,
    Page,
)

# Maximum length of a label such as an author, date or title.
LABEL_CHARS = 80

# Tags, ARIA roles and class or id keywords that mark boilerplate.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs"
    " comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer"
    " discussion foot footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice overlay"
    " pager pagination popup promo rail recommended related replies reply respond responses search share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# These markers can also appear on an article's layout wrapper, as in "content-sidebar-wrap".
_LAYOUT_WORDS = {"form", "rail", "side", "sidebar", "widget"}
# Modifier classes such as "has-sidebar" and "tag-social" describe an element without identifying its role.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with|without)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Labels that precede comments, teasers and ads in English, German, Spanish and French.
_TRAILING_SECTION_LABEL = re.compile(
    r"(?:(?:\d+ )?(?:readers?'? )?(?:comments?|kommentare?|comentarios?|commentaires?)(?: \(\d+\))?"
    r"|\d+ (?:reply|replies|responses?)|leave a (?:comment|reply)|related (?:articles|posts|stories)) ?:?",
    re.IGNORECASE,
)
_ADVERT = re.compile(
    r"(?:advertisement|sponsored(?: content)?|anzeige|publicidad|publicité) ?:?",
    re.IGNORECASE,
)
_ADVERT_BLOCKS = 3
_RECORD_TAGS = {"article", "div", "li", "section"}


@dataclass
class Extent:
    """An element's ``first`` and ``last`` block indices, with aggregate statistics for its blocks."""

    first: int
    last: int
    chars: int = 0
    link_chars: int = 0
    has_headline: bool = False

    def take_in(self, other: "Extent") -> None:
        self.first, self.last = min(self.first, other.first), max(self.last, other.last)
        self.chars += other.chars
        self.link_chars += other.link_chars
        self.has_headline |= other.has_headline


class Outline:
    """A page's ``elements`` that contain text, ordered parents first, with their ``extents`` and ``names``."""

    def __init__(self, page: Page):
        self.blocks = page.blocks
        self.extents: dict[Element, Extent] = {}
        for index, (text, link_chars, element) in enumerate(page.blocks):
            self._extend(
                element,
                Extent(
                    index,
                    index,
                    len(text) - link_chars,
                    link_chars,
                    element.tag == "h1",
                ),
            )
        for element in reversed(page.elements):
            if element.parent and element in self.extents:
                self._extend(element.parent, self.extents[element])
        self.elements = [
            element for element in page.elements if element in self.extents
        ]
        self.names = {element: _name(element) for element in self.elements}

    def _extend(self, element: Element, extent: Extent) -> None:
        self.extents.setdefault(element, Extent(extent.first, extent.last)).take_in(
            extent
        )

    def furniture(self) -> dict[Element, set[str]]:
        """Map boilerplate elements to their markers, excluding article wrappers such as forms or layout columns."""
        marked = {
            element: markers
            for element in self.elements
            if (markers := self._declared(element))
        }
        content_chars, main_containers = Counter(), set()
        for block in self.blocks:
            content_chars[block.element] += len(block.text) - block.link_chars
        for element in reversed(self.elements):
            if element.tag in ("h1", "main") or element in main_containers:
                main_containers |= {element, element.parent}
            if element in main_containers or element not in marked:
                content_chars[element.parent] += content_chars[element]

        def wraps_article(element: Element) -> bool:
            has_most_text = (
                2 * self.extents[element].chars > self.extents[self.elements[0]].chars
            )
            if element not in main_containers:
                return element.tag == "form" and has_most_text
            is_layout = (
                marked[element] <= _LAYOUT_WORDS
                and 2 * content_chars[element] > content_chars[None]
            )
            return (
                element.tag in ("article", "main")
                or is_layout
                or element.tag != "header"
                and has_most_text
            )

        return {
            element: markers
            for element, markers in marked.items()
            if not wraps_article(element)
        }

    def _declared(self, element: Element) -> set[str]:
        markers = (
            {"nav"}
            if self._is_titled_links(element)
            else {element.tag} & _BOILERPLATE_TAGS
        )
        if element.attributes:
            attributes = (
                ("class", "role")
                if self._has_anchor_id(element)
                else ("class", "id", "role")
            )
            names = " ".join(
                element.attributes.get(attribute, "") for attribute in attributes
            )
            markers |= (
                set(_split_names(_MODIFIER_CLASS.sub("", names))) & _BOILERPLATE_WORDS
            )
        return markers

    def _is_titled_links(self, element: Element) -> bool:
        """Return whether the element contains a heading followed almost entirely by links."""
        extent = self.extents[element]
        title = self.blocks[extent.first]
        if (
            title.element.tag not in HEADING_TAGS
            or extent.has_headline
            or extent.last - extent.first < 2
        ):
            return False
        return is_mostly_links(
            extent.chars - (len(title.text) - title.link_chars),
            extent.link_chars - title.link_chars,
        )

    def _has_anchor_id(self, element: Element) -> bool:
        """Return whether the element's id is just a heading anchor, such as "related-work"."""
        first_block = self.blocks[self.extents[element].first]
        if element.tag != "section" or first_block.element.tag not in HEADING_TAGS:
            return element.tag in HEADING_TAGS
        words = _split_names(element.attributes.get("id", ""))
        return len(words) > 1 and words == _split_names(first_block.text)

    def announced(self) -> set[int]:
        """Return block indices for labelled ads and from each comment or teaser heading to the end of its parent."""
        indices, section_end = set(), -1
        headline_index = next(
            (
                index
                for index, block in enumerate(self.blocks)
                if block.element.tag == "h1"
            ),
            -1,
        )
        for index, (text, _, element) in enumerate(self.blocks):
            if element.tag in HEADING_TAGS - {
                "h1"
            } and _TRAILING_SECTION_LABEL.fullmatch(text):
                if not index < headline_index <= self.extents[element.parent].last:
                    section_end = max(section_end, self.extents[element.parent].last)
            elif element.parent and _ADVERT.fullmatch(text):
                for extent in (self.extents[element], self.extents[element.parent]):
                    if (
                        extent.first == index
                        and extent.last < index + _ADVERT_BLOCKS
                        and not extent.has_headline
                    ):
                        indices.update(range(index, extent.last + 1))
            if index <= section_end:
                indices.add(index)
        return indices

    def records(self) -> set[Element]:
        """Return repeated records and their containers with at most ``LABEL_CHARS`` of other non-link text."""
        records, candidates_by_end = set(), {}
        for element in self.elements:
            extent = self.extents[element]
            if (
                element.tag not in _RECORD_TAGS
                or extent.first == extent.last
                or extent.has_headline
            ):
                continue
            for label_side, label in enumerate(
                (self.blocks[extent.first], self.blocks[extent.last])
            ):
                if self._is_label(label, element):
                    selectors = (
                        (node.tag, self.names[node])
                        for node in (element, label.element)
                    )
                    signature = (
                        element.parent,
                        label_side,
                        label.element.parent is element,
                        *selectors,
                    )
                    if previous := candidates_by_end.get((signature, extent.first - 1)):
                        records |= {previous, element}
                    candidates_by_end[signature, extent.last] = element

        record_chars = Counter()
        for element in reversed(self.elements[1:]):
            extent = self.extents[element]
            is_list = (
                record_chars[element]
                and extent.chars - record_chars[element] <= LABEL_CHARS
            )
            if element in records or is_list and not extent.has_headline:
                records.add(element)
                record_chars[element.parent] += (
                    record_chars[element] if is_list else extent.chars
                )
        return records

    def _is_label(self, block: Block, record: Element) -> bool:
        """Return whether a block looks like an author or linked title rather than body text."""
        tag = block.element.tag
        if len(block.text) > LABEL_CHARS:
            return False
        if tag in HEADING_TAGS:
            return record.tag != "section" and (
                tag >= "h4" or 2 * block.link_chars > len(block.text)
            )
        if tag == "p":
            return bool(
                block.link_chars or self.names[block.element]
            ) and not block.text.endswith((".", "!", "?"))
        return tag in ("address", "header") or tag not in TEXT_STRUCTURE_TAGS | {
            "td",
            "th",
        }


def is_mostly_links(non_link_chars: int, link_chars: int) -> bool:
    """Return whether link density exceeds 90%."""
    return link_chars > 9 * non_link_chars


def _name(element: Element) -> str:
    """Return the first class, falling back to the id. Section and body text ids are only anchors, so are ignored."""
    if classes := element.attributes.get("class", "").split():
        return classes[0]
    name = (
        ""
        if element.tag == "section" or element.tag in TEXT_STRUCTURE_TAGS
        else element.attributes.get("id", "")
    )
    return name if element.inner_blocks else name.rstrip("0123456789")


def _split_names(names: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(names)]

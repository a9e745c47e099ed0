"""Main content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

Article blocks share a few tag paths with high text and punctuation density, while the paths of
menus and notices have low density. For each page:

1. Aggregate text, punctuation and link counts for every path from the root to a block. A path segment is
   a tag with its first class, or with its position if it is a container without a class.
2. Smooth each path with those ending in the same container, so headings and lists inherit the ratios
   of adjacent paragraphs, and with the surrounding containers if it is embedded in their text.
3. Combine the text and punctuation ratios by geometric mean, and penalize the score by link density.
4. Classify paths that reach a given fraction of the page's best score as content.

Boilerplate detected by ``page_outline`` (``furniture``) is excluded, and its ``records`` are down-weighted.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from math import sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.corpus import text_column
from fleetlake.llm.html_blocks import (
    HEADING_TAGS,
    TEXT_STRUCTURE_TAGS,
    Block,
    Element,
    Page,
)
from fleetlake.llm.page_outline import LABEL_CHARS, Outline, is_mostly_links

THRESHOLD = 0.45

_MAIN_NAME = re.compile(r"(?:article|entry|post|story)(?![a-z])")
# A container holding only one of these tags is treated as a wrapper.
_EMBEDDED_CONTENT_TAGS = {"figure", "pre", "table"}
_PUNCTUATION = re.compile(r"[.,;:!?،।、。！，？]")
# Containers that hold or follow a headline get a higher weight, especially if marked up as an article.
_HEADLINE_WEIGHT = 4
_ARTICLE_WEIGHT = 16
_RECORD_WEIGHT = 1 / 16


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add or replace the ``text`` column with the ``main_text`` of each page's ``html``.

    Null pages, empty pages and pages without an article produce an empty string. Pages are parsed in full,
    regardless of length or depth. Rows are processed independently, without a shuffle, and all other
    columns are preserved, including nulls. Empty input produces empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html.as_py(), threshold) for html in html_batch], pa.string()
        )

    return pages.withColumn(
        "text", F.arrow_udf(extract_batch, "string")(text_column("html"))
    )


def main_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return the headline and the blocks whose path scores at least ``threshold`` times the best, one per line."""
    outline = Outline(Page(html))
    if not outline.blocks:
        return ""
    contexts = _build_element_contexts(outline)
    excluded_indices = outline.announced()
    blocks = [
        block
        for index, block in enumerate(outline.blocks)
        if index not in excluded_indices
        and contexts[block.element].admits(block.element)
    ]
    scores = _score_paths(blocks, contexts, outline)
    min_score = threshold * max(scores.values(), default=0)
    selected = [
        index
        for index, block in enumerate(blocks)
        if 0 < scores[contexts[block.element].path] >= min_score
    ]
    headline = _find_headline(blocks[: selected[0] + 1], outline) if selected else []
    return "\n".join(blocks[index].text for index in sorted({*headline, *selected}))


def _find_headline(blocks: list[Block], outline: Outline) -> list[int]:
    """Return the index of the last ``h1`` up to the article's first block, unless it is the site name.

    An ``h1`` is treated as the site name if it opens the page and other blocks separate it from a titled article.
    """
    h1_indices = [
        index for index, block in enumerate(blocks) if block.element.tag == "h1"
    ][-1:]
    title = blocks[-1].element
    has_separate_title = title.tag in HEADING_TAGS and outline.extents[title].first > 1
    return [
        index
        for index in h1_indices
        if outline.extents[blocks[index].element].first or not has_separate_title
    ]


@dataclass(repr=False)
class _ElementContext:
    """An element's tag ``path`` id, the container (``box``) its text belongs to, and its ancestor context."""

    path: int
    box: Element
    is_in_article: bool = False
    is_in_main: bool = False
    furniture: frozenset[str] = frozenset()
    records: Element | None = None

    def admits(self, element: Element) -> bool:
        """Return whether the element is eligible as content. In an article's own header, only the headline is."""
        is_headline = element.tag == "h1" and (self.is_in_article or self.is_in_main)
        return self.furniture <= ({"header"} if is_headline else set())


def _build_element_contexts(outline: Outline) -> dict[Element, _ElementContext]:
    root, *elements = outline.elements
    names = outline.names
    boilerplate = outline.furniture()
    records = outline.records()
    sibling_counts = Counter(
        (element.parent, element.tag, names[element]) for element in elements
    )
    wrappers = {
        element.parent
        for element in elements
        if element.tag in _EMBEDDED_CONTENT_TAGS and element.parent.inner_blocks == 1
    }
    contexts = {root: _ElementContext(0, root)}
    path_ids = {}
    headline_parents = set()
    for element in elements:
        tag = element.tag
        name = names[element]
        parent_context = contexts[element.parent]
        extent = outline.extents[element]
        if tag == "h1" and outline.extents[element.parent].first:
            headline_parents.add(element.parent)
        is_paragraph = not element.inner_blocks and (
            not name or sibling_counts[element.parent, tag, name] > 1
        )
        is_list_entry = tag == "li" and element.inner_blocks > 1
        is_subsection = (
            tag == "div"
            and element in wrappers
            or not name
            and (tag == "section" or element.parent in headline_parents)
        )
        is_structure = (
            tag in TEXT_STRUCTURE_TAGS
            and not is_list_entry
            or is_paragraph
            or is_subsection
        )
        is_container = (
            tag == "article"
            or element in records
            or not (is_structure or parent_context.is_in_article)
        )
        is_link_heavy = element.inner_blocks > 0 and is_mostly_links(
            extent.chars, extent.link_chars
        )
        path_key = (
            parent_context.path,
            tag,
            element.position if is_container and not name else name,
            is_link_heavy,
        )
        contexts[element] = _ElementContext(
            path_ids.setdefault(path_key, len(path_ids) + 1),
            element if is_container else parent_context.box,
            parent_context.is_in_article or tag == "article",
            parent_context.is_in_main or tag == "main" or bool(_MAIN_NAME.match(name)),
            parent_context.furniture.union(boilerplate.get(element, ())),
            parent_context.records or (element if element in records else None),
        )
    return contexts


@dataclass
class _BlockStats:
    """Aggregated counts for a set of blocks, with their containers (``boxes``) and ``first`` and ``last`` indices."""

    chars: int = 0
    link_chars: int = 0
    punctuation: int = 0
    first: int | None = None
    last: int = 0
    boxes: set[Element] = field(default_factory=set)
    weight: float = 1

    def add(
        self, index: int, block: Block, punctuation: int, container: Element
    ) -> None:
        self.chars += len(block.text) - block.link_chars
        self.link_chars += block.link_chars
        self.punctuation += punctuation
        self.first, self.last = index if self.first is None else self.first, index
        self.boxes.add(container)

    def fused_ratio(self) -> float:
        """Return the weighted geometric mean of text and punctuation per container, so many small ones do not add up."""
        return self.weight * sqrt(
            self.chars / len(self.boxes) * (1 + self.punctuation / len(self.boxes))
        )


def _score_paths(
    blocks: list[Block], contexts: dict[Element, _ElementContext], outline: Outline
) -> dict[int, float]:
    by_path = defaultdict(_BlockStats)
    by_container = defaultdict(_BlockStats)

    def get_container_stats(element: Element) -> _BlockStats:
        return by_container[contexts[contexts[element].box].path]

    lead_indices = _find_lead_blocks(blocks, contexts, outline)
    for index, block in enumerate(blocks):
        context, container_stats = contexts[block.element], get_container_stats(
            block.element
        )
        punctuation = len(_PUNCTUATION.findall(block.text))
        by_path[context.path].add(index, block, punctuation, context.box)
        container_stats.add(index, block, punctuation, context.box)
        if index in lead_indices:
            container_stats.weight = (
                _ARTICLE_WEIGHT if context.box.tag == "article" else _HEADLINE_WEIGHT
            )
        elif context.records and index == container_stats.first:
            container_stats.weight = _RECORD_WEIGHT

    def smooth_ratio(stats: _BlockStats) -> float:
        leaf = blocks[stats.first].element
        container_stats = get_container_stats(leaf)
        container = contexts[leaf].records or contexts[leaf].box
        # A single block with a link, wrapped separately from adjacent paragraphs, is treated as a promo.
        wrapper = (
            leaf.parent if leaf.tag == "p" and leaf.parent.inner_blocks == 1 else leaf
        )
        is_promo = wrapper.tag == "div" and stats.link_chars > 0
        if is_promo and 4 * stats.chars < container_stats.chars:
            return min(stats.fused_ratio(), container_stats.fused_ratio())
        ratios = [container_stats.fused_ratio()]
        parent_stats = get_container_stats(container.parent or container)
        if (
            parent_stats.boxes
            and parent_stats.first < stats.first
            and stats.last < parent_stats.last
            and not is_promo
        ):
            ratios.append(parent_stats.fused_ratio())
        is_plain_text = (
            leaf.tag in TEXT_STRUCTURE_TAGS
            and not container_stats.link_chars
            and not contexts[leaf].records
        )
        if (
            is_plain_text
            and 0 < container_stats.first
            and container_stats.last + 1 < len(blocks)
        ):
            neighbors = [
                blocks[index].element
                for index in (container_stats.first - 1, container_stats.last + 1)
            ]
            # Text after the headline that is too long for a byline is a lead, so score it with the text that follows.
            if (
                neighbors[0].tag == "h1"
                and container_stats.chars > LABEL_CHARS
                and neighbors[0].parent is container.parent
            ):
                del neighbors[0]
            if all(
                contexts[element].box.parent is container.parent
                for element in neighbors
            ):
                ratios.append(
                    min(
                        get_container_stats(element).fused_ratio()
                        for element in neighbors
                    )
                )
        return max(ratios)

    return {
        path: smooth_ratio(stats) * stats.chars / (stats.chars + stats.link_chars)
        for path, stats in by_path.items()
    }


def _find_lead_blocks(
    blocks: list[Block], contexts: dict[Element, _ElementContext], outline: Outline
) -> set[int]:
    """Return the indices of each ``h1`` and the block after it.

    Unless the ``h1``'s parent opens the page, the lead also extends past a byline and through the following paragraphs.
    """
    lead_indices, section_end = set(), -1
    for index, (_, _, element) in enumerate(blocks):
        if element.tag == "h1":
            parent_extent = outline.extents[element.parent]
            section_end = parent_extent.last if parent_extent.first else -1
            has_byline = (
                parent_extent.first > 0
                and 0
                < parent_extent.chars - outline.extents[element].chars
                <= LABEL_CHARS
            )
            lead_indices.update(range(index, index + 2 + has_byline))
        elif (
            index - 1 in lead_indices
            and outline.extents[element].last <= section_end
            and not contexts[element].records
        ):
            if (
                element.tag == "p"
                or contexts[element].box is contexts[blocks[index - 1].element].box
            ):
                lead_indices.add(index)
    return lead_indices

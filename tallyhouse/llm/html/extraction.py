"""Article extraction by scoring a page's DOM tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decaying weights. Container scores are penalized by link density. The highest-scoring container is
kept, along with any siblings that appear to belong to the same article.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.html.tree import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    Page,
)
from tallyhouse.llm.shards import Columns, with_text_udf_columns

# Weights for propagating a paragraph's score to its enclosing containers, innermost first.
ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)

# Latin, Arabic, ideographic and full-width commas.
COMMAS = ",،、，"

# Blocks shorter than this have their score scaled down proportionally.
MIN_PARAGRAPH_LENGTH = 25

# Minimum length for a standalone paragraph to count as prose rather than a slogan or notice.
MIN_STANDALONE_PARAGRAPH_LENGTH = 80

# Score multiplier for a container whose tag, role, class or id suggests article content.
CONTENT_HINT_BOOST = 2.0

# Bonus for a container with paragraphs after an h1, so that a short article can still rank first.
HEADLINE_SCORE = 25

# A sibling of the best container is kept if its own paragraphs score at least the higher ratio of
# the best container's score, or reach both the lower ratio and the minimum score.
SIBLING_SCORE_RATIOS = (0.2, 0.75)
MIN_SIBLING_SCORE = 10

# A container whose link density exceeds this threshold is treated as a menu.
MENU_LINK_DENSITY = 0.5

_TABLE_AND_LIST_TAGS = frozenset(
    {"dl", "ol", "table", "tbody", "th", "thead", "tr", "ul"}
)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's article as ``text``, one block per line, without a shuffle.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles and user comments
    are excluded. Character references are decoded, and whitespace within a block is collapsed to
    single spaces. The text is empty if the page is null or has no article. Pages are parsed in
    full regardless of length or nesting depth, and each input row produces one output row.
    """
    return with_text_udf_columns(pages, html_column, _extract_texts, "text string")


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    page = Page(html)
    blocks = _remove_boilerplate(page)
    if not blocks:
        return ""
    _compute_text_lengths(page, blocks)
    _propagate_scores(page, blocks)

    best = _expand_to_article(max(page.elements, key=_score))
    if _is_menu(best):
        return ""
    headlines = (block.element for block in blocks if block.element.tag == "h1")
    best_has_headline = any(
        best in _iter_enclosing_containers(headline) for headline in headlines
    )
    for element in page.elements:
        if element is best:
            element.kept = True
        elif element.parent is best.parent:
            element.kept = (best.kept or not best_has_headline) and _is_article_sibling(
                element, best
            )
        elif element.parent:
            element.kept = element.parent.kept and not _is_menu(element)
    return "\n".join(block.text for block in blocks if block.element.kept)


def _extract_texts(pages: pa.Array) -> Columns:
    return {"text": [main_text(html) for html in pages.to_pylist()]}


def _remove_boilerplate(page: Page) -> list[Block]:
    """Return the non-boilerplate blocks. Elements that wrap the article are never boilerplate."""
    _compute_text_lengths(page, page.blocks)
    half_page_length = _non_link_length(page.elements[0]) / 2
    h1_ancestors, wrappers = set(), set()
    for element in reversed(page.elements):
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        is_article = element in h1_ancestors and (
            element.tag == "article" or _non_link_length(element) > half_page_length
        )
        if is_article or element.tag == "main" or element in wrappers:
            wrappers |= {element, element.parent}
    for element in page.elements[1:]:
        element.furniture &= element not in wrappers
        element.furniture |= element.parent.furniture
    return [block for block in page.blocks if not block.element.furniture]


def _compute_text_lengths(page: Page, blocks: list[Block]) -> None:
    """Set each element's text and link lengths to the totals over the ``blocks`` in its subtree."""
    for element in page.elements:
        element.length = element.link_length = 0
    for block in blocks:
        block.element.length += len(block.text)
        block.element.link_length += block.link_length
    for element in reversed(page.elements[1:]):
        element.parent.length += element.length
        element.parent.link_length += element.link_length


def _propagate_scores(page: Page, blocks: list[Block]) -> None:
    """Propagate each block's score to its ancestors and its nearest container's ``own_points``."""
    h1_containers = set()
    for block in blocks:
        length = len(block.text)
        score = 1 + sum(map(block.text.count, COMMAS)) + min(length / 100, 3)
        score *= min(length / MIN_PARAGRAPH_LENGTH, 1)
        for weight, container in zip(
            ANCESTOR_WEIGHTS, _iter_enclosing_containers(block.element)
        ):
            container.points += weight * score
        container = next(_iter_enclosing_containers(block.element))
        container.own_points += score
        if block.element.tag == "h1":
            h1_containers.add(container)
        elif (
            block.element.tag == "p"
            and length >= MIN_STANDALONE_PARAGRAPH_LENGTH
            and container in h1_containers
        ):
            h1_containers.remove(container)
            container.points += HEADLINE_SCORE
    for element in reversed(page.elements[1:]):
        if element.length == element.parent.length:
            element.parent.own_points += element.own_points


def _iter_enclosing_containers(element: Element) -> Iterator[Element]:
    """Yield the containers from ``element`` (inclusive) upward, ending with the root."""
    while element.parent:
        if element.tag in CONTAINER_TAGS:
            yield element
        element = element.parent
    yield element


def _expand_to_article(best: Element) -> Element:
    """Expand ``best`` to its enclosing article, or else up through lists, tables and wrappers."""
    for container in _iter_enclosing_containers(best):
        if container.tag == "article":
            return container
    while best.parent and (
        best.parent.length == best.length or best.tag in _TABLE_AND_LIST_TAGS
    ):
        best.parent.points = max(best.parent.points, best.points)
        best.parent.promising |= best.promising
        best = best.parent
    return best


def _is_article_sibling(sibling: Element, best: Element) -> bool:
    """Return whether a sibling of the best container belongs to the same article.

    A list of comments or teasers has no direct paragraphs, so it fails the score threshold
    regardless of its class or id.
    """
    if _link_density(sibling) > MENU_LINK_DENSITY / 2:
        return False
    if sibling.tag == "h1" or best.tag == "article":
        return sibling.tag == "h1"
    if best.classes and sibling.classes == best.classes:
        return True
    if best.promising and best.classes and not sibling.promising:
        return False
    if sibling.tag in PARAGRAPH_TAGS:
        return (
            sibling.tag in HEADING_TAGS
            or sibling.length >= MIN_STANDALONE_PARAGRAPH_LENGTH
        )
    low_threshold, high_threshold = (
        ratio * best.points for ratio in SIBLING_SCORE_RATIOS
    )
    return sibling.own_points >= min(
        high_threshold, max(low_threshold, MIN_SIBLING_SCORE)
    )


def _score(element: Element) -> float:
    return (
        element.points
        * (1 - _link_density(element))
        * (CONTENT_HINT_BOOST if element.promising else 1)
    )


def _is_menu(element: Element) -> bool:
    is_menu_candidate = element.tag in CONTAINER_TAGS and element.tag not in (
        "article",
        "td",
        "th",
        "tr",
    )
    return is_menu_candidate and _link_density(element) > MENU_LINK_DENSITY


def _link_density(element: Element) -> float:
    return element.link_length / (element.length or 1)


def _non_link_length(element: Element) -> int:
    return element.length - element.link_length

"""Extract the main text of web pages by scoring the element tree.

Each text block is scored by its length and comma count, and the score propagates to its ancestors with decaying
weights. An element's score is then discounted by its link density. The highest-scoring element is kept, along
with any siblings that belong to the same article. Pages are processed independently, so extraction takes a
single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from highground.llm.page_tree import (
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    matches_boilerplate_names,
    parse_page,
)

# Tags that indicate boilerplate around an article.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Layout names indicate boilerplate only outside an article; content names indicate the article itself.
LAYOUT_NAMES = frozenset("foot head header side topbar widget".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
PROSE_TAGS = PARAGRAPH_TAGS | {"blockquote", "dl", "figure", "ol", "ul"}

COMMA_PATTERN = re.compile("[,،、，]")
ANCESTOR_SCORE_WEIGHTS = (1 / 2, 1 / 6, 1 / 9, 1 / 12)
SIBLING_SCORE_RATIO = 0.2
# Score multipliers applied when the markup suggests article content.
CONTENT_FACTOR = 2
HEADLINE_FACTOR = 4
TITLED_ARTICLE_FACTOR = 16


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the main ``text`` and its length in code points, ``n_chars``.

    Null or empty HTML and pages without an article produce empty text. There is no limit on page length or nesting
    depth, and malformed markup is parsed on a best-effort basis. Ties go to the first container. Each input row
    produces one output row, including duplicates. Other columns pass through, and existing ``text`` or ``n_chars``
    columns are overwritten.
    """

    @F.pandas_udf("string")
    def main_text_udf(html: pd.Series) -> pd.Series:
        return html.fillna("").map(main_text)

    text_df = pages.withColumn(
        "text", main_text_udf(F.col("html").cast("string"))
    ).drop("html")
    return text_df.withColumn("n_chars", F.length("text").cast("bigint"))


def main_text(html: str) -> str:
    """Return the article text in document order, with character references decoded and whitespace collapsed."""
    elements, blocks = parse_page(html)
    _compute_text_lengths(elements, blocks)
    boilerplate = _with_descendants(elements, set(_find_boilerplate(elements)))
    blocks = [block for block in blocks if block.owner not in boilerplate]
    if not blocks:
        return ""
    _compute_text_lengths(elements, blocks)
    for block in blocks:
        _propagate_score(block)
    article_elements = _with_descendants(elements, _select_article_elements(elements))
    return " ".join(block.text for block in blocks if block.owner in article_elements)


def _compute_text_lengths(elements: list[Element], blocks: list[TextBlock]) -> None:
    """Set each element's total and link character counts, including its descendants."""
    for element in elements:
        element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars


def _find_boilerplate(elements: list[Element]) -> Iterator[Element]:
    """Yield the elements classified as boilerplate by their tag, names or link density."""
    root = elements[0]
    for element in elements[1:]:
        is_menu = (
            element.links >= 3
            and element.link_density > 0.7
            and element.tag != "p"
            and not element.has_prose
        )
        if is_menu or _has_boilerplate_tag(element) or _has_boilerplate_name(element):
            # Some sites wrap the whole page in a form, or name the page wrapper after the sidebar it contains.
            has_most_text = (
                2 * (element.chars - element.link_chars) > root.chars - root.link_chars
            )
            is_wrapper_tag = element.tag in ("article", "div", "form", "section")
            if not (
                element.has_main
                or (is_wrapper_tag and element.has_title and has_most_text)
            ):
                yield element


def _has_boilerplate_tag(element: Element) -> bool:
    if element.tag == "header":
        is_prose_header = element.parent.has_own_prose and element.parent.parent
        return not (
            element.has_heading
            and (element.article or element.parent.tag == "main" or is_prose_header)
        )
    if element.tag == "article":
        # Treat an untitled article nested inside the titled article as a reader comment.
        return bool(
            element.parent.article
            and element.parent.article.has_title
            and not element.has_title
        )
    return element.tag in BOILERPLATE_TAGS


def _has_boilerplate_name(element: Element) -> bool:
    is_layout = (
        element.names & LAYOUT_NAMES
        and not element.article
        and not element.names & CONTENT_NAMES
    )
    return bool(is_layout) or matches_boilerplate_names(element.names)


def _with_descendants(elements: list[Element], selected: set[Element]) -> set[Element]:
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def _propagate_score(block: TextBlock) -> None:
    length = len(block.text)
    score = min(length / 25, 1) + len(COMMA_PATTERN.findall(block.text)) + length / 100
    container = block.owner.parent if _is_paragraph(block) else block.owner
    while container.tag in ("header", "hgroup"):
        container = container.parent
    container.own_points += score
    container.headline_chars += length if block.owner.tag == "h1" else 0
    for weight in ANCESTOR_SCORE_WEIGHTS:
        container = container.parent
        if container is None:
            break
        container.passed_points += weight * score


def _is_paragraph(block: TextBlock) -> bool:
    """Return whether the block's element is a paragraph.

    A single-block ``div`` counts as one if its parent has a headline but no prose.
    """
    owner, parent = block.owner, block.owner.parent
    if owner.tag == "div" and owner.chars == len(block.text):
        return bool(parent.headline_chars and parent.parent and not parent.has_prose)
    return owner.tag in PARAGRAPH_TAGS


def _content_score(element: Element, with_passed: bool = True) -> float:
    score = element.own_points * (HEADLINE_FACTOR if element.headline_chars else 1)
    score += with_passed * element.passed_points
    if element.article and element.article.has_title:
        score *= TITLED_ARTICLE_FACTOR
    elif element.article or element.tag == "main" or element.names & CONTENT_NAMES:
        score *= CONTENT_FACTOR
    return score * (1 - element.link_density)


def _outermost_wrapper(element: Element) -> Element:
    """Return the outermost element containing only this element's text, stopping at an ``article``."""
    while (
        element.tag != "article"
        and element.parent
        and element.parent.chars == element.chars
    ):
        element = element.parent
    return element


def _select_article_elements(elements: list[Element]) -> set[Element]:
    """Return the highest-scoring container and the siblings that belong to the same article."""
    best = max(elements, key=_content_score)
    threshold = SIBLING_SCORE_RATIO * _content_score(best)
    if not threshold:
        return set()
    # An article with its own headline and body text is self-contained, so its siblings rarely need to be included.
    has_body = best.has_prose or best.chars > 2 * best.headline_chars
    is_complete = best.article is not None or (best.headline_chars and has_body)
    best = _outermost_wrapper(best.article or best)
    if best.has_main or not best.parent:
        return {best}
    is_under_headline = (
        not is_complete and best.parent.headline_chars and best.parent.parent
    )
    if is_under_headline and (
        best.parent.names & CONTENT_NAMES or best.parent.tag == "main"
    ):
        return {best.parent}
    siblings = [element for element in elements if element.parent is best.parent]
    # Exclude propagated scores so that lists of comments or teasers, each in its own container, don't qualify.
    high_scoring = {
        _outermost_wrapper(element)
        for element in elements
        if _content_score(element, with_passed=False) >= threshold
    }

    def is_continuation(sibling: Element, is_before: bool) -> bool:
        if sibling.link_density >= 0.5:
            return False
        if is_before and (best.has_title or sibling.has_title):
            return not best.has_title
        has_same_markup = sibling.tag == best.tag and sibling.names == best.names
        is_article_part = best.names & CONTENT_NAMES or (
            best.tag == "section" and not is_complete
        )
        if (
            has_same_markup
            and (is_article_part or (is_under_headline and sibling.has_prose))
            and best.tag != "article"
        ):
            return True
        if is_complete:
            return has_same_markup and sibling in high_scoring
        # If the article uses paragraph markup, treat adjacent bare text as a notice and exclude it.
        return (
            sibling in high_scoring and sibling.has_prose >= best.has_prose
        ) or sibling.tag in PROSE_TAGS

    best_index = siblings.index(best)
    selected_indices = [
        i
        for i, sibling in enumerate(siblings)
        if i == best_index or is_continuation(sibling, i < best_index)
    ]
    tables = (
        sibling
        for sibling in siblings[selected_indices[0] : selected_indices[-1]]
        if sibling.tag == "table"
    )
    return {
        *(siblings[i] for i in selected_indices),
        *(table for table in tables if table.link_density < 0.5),
    }

"""Main-text extraction from web pages by scoring the element tree.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. A container's score is discounted by its link density. The top-scoring container
is selected, along with any siblings that appear to belong to the same article. Elements identified
as boilerplate by tag, role, class or id are excluded from both scoring and output.

Pages are independent, so extraction is a single pass without a shuffle, linear in page size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chartroom.llm.page_outline import HEADING_TAGS, Element, Outline
from chartroom.runtime import spread

# Tags, ARIA roles, and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply share sidebar signup
    social sponsor sponsored subscribe toolbar widget""".split()
)
# A class with one of these prefixes describes an element's layout or topic, not its purpose.
MODIFIER_PREFIXES = frozenset("category has no tag with without".split())
CONTENT_KEYWORDS = frozenset("article body content entry main post story text".split())

# Elements that hold one paragraph, and those that are part of an article but never all of it.
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
NON_CONTAINER_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure header hgroup ol table tbody tr ul".split()
)

IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
COMMA_PATTERN = re.compile("[,،、，]")

# A paragraph scores one base point, one per comma, and up to three for length, scaled down if it
# is shorter than FULL_PARAGRAPH_CHARS. Ancestor weights are listed nearest first.
FULL_PARAGRAPH_CHARS = 25
CHARS_PER_POINT, MAX_LENGTH_POINTS = 100, 3
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
CONTENT_BONUS = 1.5

# A sibling container must reach this fraction of the best score. Standalone paragraphs only need
# to stay below the link density limit.
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.5


class Paragraph(NamedTuple):
    """A text block with the index of its containing element and its link character count."""

    element: int
    text: str
    link_chars: int


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the extracted article ``text``.

    The text is empty if the page is null or has no article. Malformed or truncated HTML is parsed
    on a best-effort basis. All rows and other columns are preserved, except that an existing
    ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(html.as_py() or "") for html in html_batch), pa.string()
        )

    return spread(pages).withColumn("text", extract("html")).drop("html")


def extract_main_text(html: str) -> str:
    """Return the article's blocks in document order, one per line, with whitespace collapsed."""
    outline = Outline(html)
    paragraphs = list(_iter_paragraphs(outline, _flag_boilerplate(outline)))
    is_content = _flag_article_elements(outline.elements, paragraphs)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if is_content[paragraph.element]
    )


def _flag_boilerplate(outline: Outline) -> list[bool]:
    """Flag each element that is boilerplate or has a boilerplate ancestor.

    Forms and class or id keyword matches are exempt if they wrap ``<main>``, or an ``<h1>`` and
    most of the page's text. A header is boilerplate unless it is in an article or wraps ``<main>``.
    """
    elements = outline.elements
    main_counts = _sum_subtrees(
        elements, ((i, e.tag == "main") for i, e in enumerate(elements))
    )
    h1_counts = _sum_subtrees(
        elements, ((i, e.tag == "h1") for i, e in enumerate(elements))
    )
    char_counts = _sum_subtrees(
        elements, ((run.element, len(run.text.strip())) for run in outline.runs)
    )
    is_boilerplate = [False] * len(elements)
    in_article = [False] * len(elements)
    for index, element in enumerate(elements):
        attributes = element.attributes
        tokens = _tokenize_class_and_id(element)
        in_article[index] = in_article[element.parent] or element.tag == "article"
        wraps_article = (
            element.tag in ("html", "body")
            or main_counts[index] > 0
            or (h1_counts[index] > 0 and 2 * char_counts[index] > char_counts[0])
        )
        is_boilerplate[index] = (
            is_boilerplate[element.parent]
            or element.tag in BOILERPLATE_TAGS
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
            or (
                "header" in (element.tag, *tokens)
                and not in_article[index]
                and not main_counts[index]
            )
            or (
                (element.tag == "form" or bool(tokens & BOILERPLATE_KEYWORDS))
                and not wraps_article
            )
        )
    return is_boilerplate


def _iter_paragraphs(
    outline: Outline, is_boilerplate: list[bool]
) -> Iterator[Paragraph]:
    for _, line_runs in groupby(outline.runs, attrgetter("line")):
        runs = [run for run in line_runs if not is_boilerplate[run.element]]
        if text := " ".join("".join(run.text for run in runs).split()):
            link_text = "".join(
                run.text for run in runs if outline.elements[run.element].in_link
            )
            block = outline.elements[runs[0].element].block
            yield Paragraph(block, text, len(" ".join(link_text.split())))


def _flag_article_elements(
    elements: list[Element], paragraphs: list[Paragraph]
) -> list[bool]:
    """Flag each element that belongs to the top-scoring container or a qualifying sibling."""
    char_counts = _sum_subtrees(
        elements, ((p.element, len(p.text)) for p in paragraphs)
    )
    link_char_counts = _sum_subtrees(
        elements, ((p.element, p.link_chars) for p in paragraphs)
    )
    link_densities = [
        link_chars / max(total, 1)
        for link_chars, total in zip(link_char_counts, char_counts, strict=True)
    ]
    scores = [0.0] * len(elements)
    for index, text, _ in paragraphs:
        score = (
            1
            + len(COMMA_PATTERN.findall(text))
            + min(len(text) / CHARS_PER_POINT, MAX_LENGTH_POINTS)
        )
        score *= min(1, len(text) / FULL_PARAGRAPH_CHARS)
        if elements[index].tag in PARAGRAPH_TAGS:
            index = elements[index].parent
        for ancestor, weight in zip(
            _iter_self_and_ancestors(elements, index),
            ANCESTOR_SCORE_WEIGHTS,
            strict=False,
        ):
            scores[ancestor] += score * weight * (1 - link_densities[ancestor])
    for index, element in enumerate(elements):
        if scores[index] and CONTENT_KEYWORDS & (
            {element.tag} - {"body"} | _tokenize_class_and_id(element)
        ):
            scores[index] *= CONTENT_BONUS

    best_index = max(range(len(elements)), key=scores.__getitem__)
    sibling_threshold = SIBLING_SCORE_RATIO * scores[best_index]
    # The top candidate may be one section of an article, or nested in wrappers that separate it
    # from its siblings.
    article_index = next(
        (
            i
            for i in _iter_self_and_ancestors(elements, best_index)
            if elements[i].tag == "article"
        ),
        None,
    )
    best_index = article_index or best_index
    while (
        best_index
        and char_counts[elements[best_index].parent] == char_counts[best_index]
    ):
        best_index = elements[best_index].parent

    def should_include_sibling(sibling: int) -> bool:
        if link_densities[sibling] >= MAX_LINK_DENSITY:
            return False
        if article_index:
            return elements[sibling].tag == "h1"
        return (
            elements[sibling].tag in NON_CONTAINER_TAGS
            or scores[sibling] >= sibling_threshold
        )

    is_content = [False] * len(elements)
    is_content[best_index] = sibling_threshold > 0
    for index, element in enumerate(elements[1:], 1):
        if (
            best_index
            and index != best_index
            and element.parent == elements[best_index].parent
        ):
            is_content[index] = should_include_sibling(index)
        elif is_content[element.parent]:
            is_content[index] = (
                element.tag in PARAGRAPH_TAGS or link_densities[index] < 1
            )
    return is_content


def _iter_self_and_ancestors(elements: list[Element], index: int) -> Iterator[int]:
    """Yield an element's index, then the indices of its ancestors."""
    yield index
    while index:
        yield (index := elements[index].parent)


def _sum_subtrees(
    elements: list[Element], indexed_values: Iterator[tuple[int, int]]
) -> list[int]:
    """Sum the values of each element and its descendants, given ``(index, value)`` pairs."""
    totals = [0] * len(elements)
    for index, value in indexed_values:
        totals[index] += value
    for index in range(len(elements) - 1, 0, -1):
        totals[elements[index].parent] += totals[index]
    return totals


def _tokenize_class_and_id(element: Element) -> set[str]:
    """Tokenize an element's classes and id, treating ``cookieBar`` and ``cookie-bar`` alike."""
    if not element.attributes:
        return set()
    names = (
        f"{element.attributes.get('class') or ''} {element.attributes.get('id') or ''}"
    )
    token_lists = (
        [token.lower() for token in IDENTIFIER_WORD_PATTERN.findall(name)]
        for name in names.split()
    )
    return {
        token
        for tokens in token_lists
        for token in tokens
        if tokens[0] not in MODIFIER_PREFIXES
    }

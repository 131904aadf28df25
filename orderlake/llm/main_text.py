"""Main text extraction from web pages using tag-path ratios.

An article's paragraphs share a root-to-leaf tag path with long, punctuated text, while boilerplate such as menus and
notices is on paths with little text. Each path's text and punctuation ratios are combined into a score. Scores are
smoothed over neighbouring paths so that the article's headings and lists also score highly, and a threshold selects
the paths whose blocks are kept. See Wu et al., "Web News Extraction via Path Ratios" (2013).
"""

import math
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from orderlake.llm.html_blocks import Block, Element, parse_blocks
from orderlake.llm.texts import make_arrow_udf, text_or_empty

# Fraction of a score propagated across a container boundary, and fractions of the top score needed to keep a path.
EDGE_DECAY = 0.3
CONTENT_THRESHOLD = 0.5
HEADLINE_THRESHOLD = 0.25
MAX_LINK_DENSITY = 0.5
# Score multiplier for paths inside an <article>, applied again for paths next to the headline.
LANDMARK_WEIGHT = 5

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs byline comment comments complementary "
    "consent contentinfo cookie cookies copyright disclaimer foot footer header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share side sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_CONTAINER_TAGS = frozenset("article div main section td".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME_PATTERN = re.compile(r"[0-9][A-Za-z]")
_PUNCTUATION = ".,;:!?。、，；：！？،؟।"


@dataclass
class _Path:
    """A tag path with statistics for its own text blocks, plus element and block counts for its subtree."""

    parent: "_Path | None" = None
    tag: str = ""
    furniture: bool = False
    in_article: bool = False
    by_headline: bool = False
    blocks: int = 0
    chars: int = 0
    linked: int = 0
    punctuation: int = 0
    elements: int = 0
    blocks_below: int = 0
    score: float = 0.0

    @property
    def eligible(self) -> bool:
        return (
            self.blocks > 0
            and not self.furniture
            and self.linked <= MAX_LINK_DENSITY * self.chars
        )

    @property
    def passes_on(self) -> float:
        """The fraction of a score propagated between this path and its parent."""
        wraps_paragraphs = 1 < self.elements == self.blocks_below
        inside_article = self.parent.in_article and self.tag != "article"
        return (
            EDGE_DECAY
            if self.tag in _CONTAINER_TAGS
            and not wraps_paragraphs
            and not inside_article
            else 1.0
        )


def with_main_text(
    pages: DataFrame, html: str = "html", output_col: str = "text"
) -> DataFrame:
    """Add each page's main text as ``output_col``: whitespace-normalised blocks in document order, one per line.

    Pages are parsed in full regardless of length or depth, and malformed markup is repaired much as a browser would.
    Null, empty and boilerplate-only pages produce an empty string. Paths with tied scores are all kept. Rows are
    processed independently, so null and duplicate ids have no effect. Other columns are preserved, but an existing
    ``output_col`` is overwritten. Empty input returns no rows.
    """
    return pages.withColumn(
        output_col, make_arrow_udf(extract_main_text, "string")(text_or_empty(html))
    )


def extract_main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_blocks(html)
    paths, element_paths = _build_tag_paths(elements, blocks)
    for path in paths:
        path.by_headline |= path.parent.by_headline
        path.score = _score_path(path) if path.eligible else 0.0
    _smooth_scores(paths)
    max_score = max((path.score for path in paths if path.eligible), default=0.0)

    def is_content(path: _Path) -> bool:
        return path.eligible and path.score >= max_score * (
            HEADLINE_THRESHOLD if path.tag == "h1" else CONTENT_THRESHOLD
        )

    return "\n".join(
        block.text for block in blocks if is_content(element_paths[block.element])
    )


def _build_tag_paths(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[_Path], list[_Path]]:
    """Return the page's distinct tag paths, parents first, and the path of each element.

    A path segment is a tag with its classes, id and role. A classless div or td with multiple blocks gets its own path.
    """
    subtree_blocks, subtree_chars, has_headline = _compute_subtree_totals(
        elements, blocks
    )
    paths: dict[tuple, _Path] = {}
    element_paths: list[_Path] = []
    for idx, element in enumerate(elements):
        parent = element_paths[element.parent] if idx else _Path()
        needs_own_path = (
            element.tag in ("div", "td")
            and not element.classes
            and subtree_blocks[idx] > 1
        )
        path_key = (
            id(parent),
            element.tag,
            idx if needs_own_path else element.classes,
            element.names,
        )
        if path_key not in paths:
            has_most_text = 2 * subtree_chars[idx] > subtree_chars[0]
            contains_article = has_headline[idx] and (
                element.tag == "article" or has_most_text
            )
            is_page_wrapper = element.tag in ("html", "body", "main") or (
                contains_article and element.tag != "header"
            )
            is_boilerplate = parent.furniture or (
                not is_page_wrapper and _is_boilerplate(element, parent.in_article)
            )
            paths[path_key] = _Path(
                parent,
                element.tag,
                is_boilerplate,
                parent.in_article or element.tag == "article",
            )
        path = paths[path_key]
        path.elements += subtree_blocks[idx] > 0
        path.blocks_below += subtree_blocks[idx]
        parent.by_headline |= element.tag == "h1" and not path.furniture
        element_paths.append(path)
    for block in blocks:
        path = element_paths[block.element]
        path.blocks += 1
        path.chars += len(block.text)
        path.linked += block.linked
        path.punctuation += sum(map(block.text.count, _PUNCTUATION))
    return list(paths.values()), element_paths


def _compute_subtree_totals(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[int], list[int], list[bool]]:
    """Return the block count and character count of each element's subtree, and whether it contains a headline."""
    block_counts = [0] * len(elements)
    char_counts = [0] * len(elements)
    has_headline = [element.tag == "h1" for element in elements]
    for block in blocks:
        block_counts[block.element] += 1
        char_counts[block.element] += len(block.text)
    for idx in reversed(range(1, len(elements))):
        parent_idx = elements[idx].parent
        block_counts[parent_idx] += block_counts[idx]
        char_counts[parent_idx] += char_counts[idx]
        has_headline[parent_idx] |= has_headline[idx]
    return block_counts, char_counts, has_headline


def _is_boilerplate(element: Element, in_article: bool) -> bool:
    names = [
        name
        for name in f"{element.classes} {element.names}".split()
        if not _GENERATED_NAME_PATTERN.search(name)
    ]
    words = {
        word.lower() for name in names for word in _NAME_TOKEN_PATTERN.findall(name)
    }
    markers = (words & _BOILERPLATE_WORDS) | ({element.tag} & _BOILERPLATE_TAGS)
    # A header inside an article contains the headline, so it is not boilerplate.
    return bool(markers - {"header"} if in_article else markers)


def _score_path(path: _Path) -> float:
    """Return the geometric mean of total and per-block text length and punctuation, weighted by landmarks."""
    text_length = path.chars - path.linked
    punct_count = path.punctuation + 1
    product = (
        text_length
        * (text_length / path.blocks)
        * punct_count
        * (punct_count / path.blocks)
    )
    return math.sqrt(math.sqrt(product)) * LANDMARK_WEIGHT ** (
        path.in_article + path.by_headline
    )


def _smooth_scores(paths: list[_Path]) -> None:
    """Set each score to the sum of all scores, decayed per container boundary crossed. Runs bottom-up, then top-down."""
    for path in reversed(paths):
        path.parent.score += path.passes_on * path.score
    for path in paths:
        path.score += path.passes_on * (path.parent.score - path.passes_on * path.score)

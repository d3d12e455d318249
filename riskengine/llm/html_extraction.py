"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Articles have a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are smoothed
and split into a high and a low cluster. The high-ratio (dense) lines locate the article, and that
entire region is extracted so that its short paragraphs are not lost.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.executors import ship_package
from riskengine.llm.html_furniture import boilerplate_mask
from riskengine.llm.html_lines import Block, Line, parse_html_lines

SMOOTHING_LINES = 1.0

_LINES_BELOW_HEADLINE = 3

# Weight multipliers for dense text below a title, so that a long notice does not outweigh it.
_TITLE_FACTORS = {"h1": 5, "h2": 3}


def extract_page_texts(
    pages: DataFrame, smoothing_lines: float = SMOOTHING_LINES
) -> DataFrame:
    """Return each row's `page_id` and `url` with the main `text` extracted from its `html`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by newlines in document order. `smoothing_lines` is the standard deviation of the Gaussian kernel.

    A page that is null, empty or has no article yields an empty string. Pages are parsed in full,
    even if large or malformed. Each row is processed independently, regardless of its id or URL.
    """
    ship_package(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html.as_py() or "", smoothing_lines) for html in htmls],
            pa.string(),
        )

    return pages.select(
        "page_id", "url", extract_text_udf(F.make_valid_utf8("html")).alias("text")
    )


def extract_main_text(html: str, smoothing_lines: float = SMOOTHING_LINES) -> str:
    lines, blocks = parse_html_lines(html)
    if not lines:
        return ""
    is_content = ~boilerplate_mask(lines, blocks)
    prose_chars = is_content * [len(line.text) - line.link_characters for line in lines]
    if not prose_chars.any():
        return ""
    ratios = np.log1p(prose_chars / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios, smoothing_lines)
    # Smoothing may promote a short line between long ones, but must not demote a long line between short ones.
    is_dense = np.maximum(smoothed, ratios) >= min(
        cluster_threshold(smoothed), smoothed[prose_chars > 0].max()
    )
    start, end = _find_content_region(lines, prose_chars * is_dense, is_content)
    return "\n".join(
        line.text for line, keep in zip(lines[start:end], is_content[start:end]) if keep
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian moving average, renormalising the kernel at the array boundaries."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    crop = slice(radius, radius + len(values))
    return (
        np.convolve(values, kernel)[crop]
        / np.convolve(np.ones(len(values)), kernel)[crop]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    if sorted_values[0] == sorted_values[-1]:
        return sorted_values[0]
    n_lower = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        n_lower * n_lower[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def _find_content_region(
    lines: list[Line], dense_chars: np.ndarray, is_content: np.ndarray
) -> tuple[int, int]:
    """Return the line range from the article's headline to the end of its last continuation area."""
    dense_by_area = defaultdict(list)
    for i in np.flatnonzero(dense_chars).tolist():
        dense_by_area[lines[i].area].append(i)
    candidates = np.flatnonzero(is_content).tolist()
    best = _find_densest_area(
        lines,
        candidates,
        {area: dense_chars[idx].sum() for area, idx in dense_by_area.items()},
    )
    article = next(
        (block for block in _self_and_ancestors(best) if block.tag == "article"), None
    )
    content_areas = (
        [article] if article else _find_similar_areas(best, lines, dense_by_area)
    )
    start, end = min(area.first for area in content_areas), max(
        area.end for area in content_areas
    )
    if best.parent is None:
        # The article has no wrapper element, so its own text lines define the bounds.
        own_indices = [i for i in candidates if lines[i].area is best]
        start, end = own_indices[0], own_indices[-1] + 1
    elif (
        lines[best.first].block is best
        and best.end - best.first == 1
        and best.parent.parent
    ):
        # Each paragraph has its own container, and the trailing ones may not be dense.
        trailing_indices = [i for i in candidates if end <= i < best.parent.end]
        for i in takewhile(
            lambda i: _shares_kind_or_parent(lines[i], best), trailing_indices
        ):
            end = i + 1

    headline = _find_headline(lines, candidates, start, dense_by_area[best][0])
    if headline is None:
        return start, end
    headline_area = lines[headline].area
    if headline < start and headline_area is best.parent and headline_area.parent:
        end = max(
            [
                end,
                *(
                    area.end
                    for area in dense_by_area
                    if _is_continuation(area, best, lines)
                ),
            ]
        )
    return (min(start, headline) if article or headline_area is best else headline), end


def _self_and_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _find_densest_area(
    lines: list[Line], candidates: list[int], weights: dict[Block, int]
) -> Block:
    """Return the area with the most dense text, boosting areas that follow a non-link title."""
    factors = defaultdict(lambda: 1)
    for title, next_line in pairwise(lines[i] for i in candidates):
        if title.block.tag in _TITLE_FACTORS and not title.is_link:
            factors[next_line.area] = max(
                factors[next_line.area], _TITLE_FACTORS[title.block.tag]
            )
    return max(weights, key=lambda area: weights[area] * factors[area])


def _find_similar_areas(
    best: Block, lines: list[Line], dense_by_area: dict[Block, list[int]]
) -> list[Block]:
    """Return the areas whose dense lines share a tag and class path with those of `best`.

    On a page without classes, paths do not distinguish areas. In that case, if `best` has its own
    title, other areas must also qualify as its continuation.
    """
    kinds = {lines[i].block.kind for i in dense_by_area[best]}
    similar = [
        area
        for area in dense_by_area
        if any(lines[i].block.kind in kinds for i in dense_by_area[area])
    ]
    has_title = any(
        line.block.tag in _TITLE_FACTORS
        for line in lines[best.first : dense_by_area[best][0] + 1]
    )
    if best.has_class or best.tag == "section" or not has_title:
        return similar
    preceding_lines = lines[best.parent.first : best.first] if best.parent else []
    if any(
        line.block.tag == "h1" and line.area is best.parent for line in preceding_lines
    ):
        return similar
    return [
        best,
        *(
            area
            for area in similar
            if len(dense_by_area[area]) > 1 and _is_continuation(area, best, lines)
        ),
    ]


def _shares_kind_or_parent(line: Line, paragraph: Block) -> bool:
    return line.block.kind == paragraph.kind or line.area is paragraph.parent


def _is_continuation(area: Block, best: Block, lines: list[Line]) -> bool:
    """Return whether `area` is a later sibling of `best` that starts with a paragraph and has no link lines."""
    if (
        area.parent is not best.parent
        or area.first < best.end
        or lines[area.first].block.tag != "p"
    ):
        return False
    return not any(line.is_link for line in lines[area.first : area.end])


def _find_headline(
    lines: list[Line], candidates: list[int], region_start: int, first_dense: int
) -> int | None:
    """Return the headline's line index, searching from just above `region_start` to `first_dense`.

    A heading above the region is treated as the site name if it is a link followed by boilerplate.
    If the region starts with a title, being a link or being in a separate container is sufficient.
    """
    start = bisect_left(candidates, region_start)
    inside = candidates[start : bisect_right(candidates, first_dense)]
    above = candidates[max(start - 1 - _LINES_BELOW_HEADLINE, 0) : start]
    first_line = lines[inside[0]]
    if first_line.block.tag in _TITLE_FACTORS:
        ancestors = set(_self_and_ancestors(first_line.block))
        above = [
            i for i in above if lines[i].area in ancestors and not lines[i].is_link
        ]
    elif above and above[-1] < region_start - 1:
        above = [i for i in above if not lines[i].is_link]
    if h1_indices := [i for i in above + inside if lines[i].block.tag == "h1"]:
        return h1_indices[-1]
    h2_indices = [i for i in above[-1:] + inside[:1] if lines[i].block.tag == "h2"]
    return min(h2_indices, default=None)

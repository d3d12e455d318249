"""Detect HTML boilerplate from tag and attribute names, link density and page structure.

Reader comments and notices are as text-dense as the article, so text-to-tag ratios alone would keep them.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator

import numpy as np

from riskengine.llm.html_lines import HEADINGS, PROSE_TAGS, Block, Line
from riskengine.llm.texts import sizes_to_offsets

_MAX_BYLINE_CHARS = 80
_MAX_WIDGET_LINES = 3
_POST_TAGS = frozenset("div li article".split())


def boilerplate_mask(lines: list[Line], blocks: list[Block]) -> np.ndarray:
    """Flag lines that belong to a menu, header, footer, sidebar, notice, advert, form or comment."""
    line_lengths = np.array([len(line.text) for line in lines], np.int64)
    is_boilerplate = _named_boilerplate_mask(lines, blocks, line_lengths)
    is_boilerplate |= _outside_main_content_mask(blocks, is_boilerplate)
    is_boilerplate |= _menu_mask(lines, is_boilerplate)
    is_boilerplate |= _block_line_mask(
        _find_form_widgets(lines, blocks, line_lengths * ~is_boilerplate), len(lines)
    )
    return is_boilerplate | _comment_mask(lines, blocks, is_boilerplate)


def _block_line_mask(blocks: Iterable[Block], n_lines: int) -> np.ndarray:
    mask = np.zeros(n_lines, bool)
    for block in blocks:
        mask[block.first : block.end] = True
    return mask


def _total(block: Block, prefix_sums: np.ndarray) -> int:
    """Sum a per-line value over the block's lines using its prefix sums."""
    return prefix_sums[block.end] - prefix_sums[block.first]


def _cumulative_block_counts(blocks: list[Block], tags: Collection[str]) -> np.ndarray:
    """Return the cumulative count, by line, of non-empty blocks with the given tags."""
    starts = [
        block.first for block in blocks if block.tag in tags and block.end > block.first
    ]
    return np.searchsorted(starts, np.arange(blocks[0].end + 1))


def _named_boilerplate_mask(
    lines: list[Line], blocks: list[Block], line_lengths: np.ndarray
) -> np.ndarray:
    """Flag lines in blocks whose tag, class, id or role indicates boilerplate.

    Two cases are exempt: a wrapper such as `sidebar-layout`, which contains a headline and most of
    the text that is not obvious boilerplate, and a header directly followed by a paragraph.
    """
    flagged_blocks = [
        block for block in blocks if block.names and block.end > block.first
    ]
    headlines, titles = _cumulative_block_counts(
        blocks, ("h1", "main")
    ), _cumulative_block_counts(blocks, ("h1", "h2", "main"))
    flagged_mask = _block_line_mask(flagged_blocks, len(lines))
    if all(is_flagged or line.is_link for line, is_flagged in zip(lines, flagged_mask)):
        headlines = titles
    obvious_mask = _block_line_mask(
        (block for block in flagged_blocks if not _total(block, headlines)), len(lines)
    )
    char_offsets = sizes_to_offsets(line_lengths * ~obvious_mask)

    def is_exempt(block: Block) -> bool:
        if (
            block.names == {"header"}
            and _total(block, titles)
            and block.end < len(lines)
        ):
            next_block = lines[block.end].block
            if (
                next_block.tag == "p"
                and not next_block.area.names
                and not next_block.names
            ):
                return True
        return (
            _total(block, headlines) > 0
            and 2 * _total(block, char_offsets) > char_offsets[-1]
        )

    return _block_line_mask(
        (block for block in flagged_blocks if not is_exempt(block)), len(lines)
    )


def _outside_main_content_mask(
    blocks: list[Block], is_boilerplate: np.ndarray
) -> np.ndarray:
    """Flag lines outside `main` elements and `article` elements with a headline, if the page has any."""
    headlines = _cumulative_block_counts(blocks, ("h1", "main"))
    main_blocks = (
        block
        for block in blocks
        if block.tag in ("article", "main") and _total(block, headlines)
    )
    in_main_content = _block_line_mask(main_blocks, len(is_boilerplate))
    return ~in_main_content & (in_main_content & ~is_boilerplate).any()


def _menu_mask(lines: list[Line], is_boilerplate: np.ndarray) -> np.ndarray:
    """Flag link lines, except for isolated ones in a prose element."""
    is_link = ~is_boilerplate & [
        line.is_link and line.block.tag not in HEADINGS for line in lines
    ]
    padded = np.concatenate([[False], is_link, [False]])
    return is_link & (
        padded[:-2] | padded[2:] | [line.block.tag not in PROSE_TAGS for line in lines]
    )


def _find_form_widgets(
    lines: list[Line], blocks: list[Block], line_lengths: np.ndarray
) -> Iterator[Block]:
    """Yield small blocks with a form control, excluding code and tables, which often have a button too."""
    char_offsets = sizes_to_offsets(line_lengths)
    for block in blocks:
        if block.has_control and block.end - block.first <= _MAX_WIDGET_LINES:
            tags = {line.block.tag for line in lines[block.first : block.end]}
            if (
                tags <= {"p", "div", "h3", "h4"}
                and 2 * _total(block, char_offsets) < char_offsets[-1]
            ):
                yield block


def _comment_mask(
    lines: list[Line], blocks: list[Block], is_boilerplate: np.ndarray
) -> np.ndarray:
    """Flag lines in comment threads that follow body text, including their headings.

    A page that consists only of a thread is kept. So are comment-like entries that form a list
    within the body text, or after which the body text continues.
    """
    is_comment = np.zeros(len(lines), bool)
    if not (threads := _find_threads(lines, blocks, is_boilerplate)):
        return is_comment
    paragraph_indices = [
        i for i in np.flatnonzero(~is_boilerplate).tolist() if _is_paragraph(lines[i])
    ]
    for start, end in threads:
        start_pos, end_pos = bisect_left(paragraph_indices, start), bisect_left(
            paragraph_indices, end
        )
        following_areas = [
            lines[i].area for i in (start, *paragraph_indices[end_pos : end_pos + 1])
        ]
        if (
            start_pos
            and lines[paragraph_indices[start_pos - 1]].area not in following_areas
        ):
            is_comment[start - (lines[start - 1].block.tag in HEADINGS) : end] = True
    return is_comment


def _find_threads(
    lines: list[Line], blocks: list[Block], is_boilerplate: np.ndarray
) -> list[tuple[int, int]]:
    """Return line ranges of two or more consecutive posts (text under a byline, or nested articles)."""
    content_counts = sizes_to_offsets(~is_boilerplate)
    titles = _cumulative_block_counts(blocks, ("h1", "h2"))
    sibling_runs = defaultdict(list)
    article_descendants = set()
    for block in blocks[1:]:
        if block.parent.tag == "article" or block.parent in article_descendants:
            article_descendants.add(block)
        if (
            block.tag not in _POST_TAGS
            or block.end - block.first < 2
            or _total(block, titles)
        ):
            continue
        is_post = _is_byline(lines[block.first]) or (
            block.tag == "article" and block in article_descendants
        )
        if is_post and content_counts[block.end] > content_counts[block.first + 1]:
            runs = sibling_runs[block.parent, block.tag]
            if (
                not runs
                or content_counts[runs[-1][-1].end] < content_counts[block.first]
            ):
                runs.append([])
            runs[-1].append(block)
    return [
        (run[0].first, run[-1].end)
        for runs in sibling_runs.values()
        for run in runs
        if len(run) > 1
    ]


def _is_byline(line: Line) -> bool:
    """Return whether the line is short, such as a name and date, and neither a heading nor plain prose."""
    has_byline_markup = (
        line.is_marked_up
        or line.block.tag in _POST_TAGS
        or line.block.tag in ("header", "footer")
    )
    return (
        has_byline_markup
        and len(line.text) <= _MAX_BYLINE_CHARS
        and line.block.tag not in HEADINGS
    )


def _is_paragraph(line: Line) -> bool:
    return line.block.tag not in HEADINGS and not _is_byline(line)

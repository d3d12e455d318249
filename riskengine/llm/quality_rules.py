"""Filter out documents that are too short, repetitive or symbol-heavy.

Repetition is measured as coverage: the fraction of a text's word characters that fall in a line or
word n-gram already seen earlier in the same text.
"""

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.llm.texts import (
    GOLDEN_GAMMA,
    Spans,
    TextBlock,
    byte_table,
    sizes_to_offsets,
    run_start_mask,
    mix64,
    make_text_udf,
)

BASE_WINDOW = 5
SYMBOLS = byte_table(lambda byte: byte in b"#*$%&|<>")

# Maximum coverage by n-gram length. Limits for n >= 5 come from Rae et al. (2021);
# shorter n-grams repeat in any long text, so their limits are looser.
NGRAM_LIMITS = {3: 0.60, 4: 0.40, 5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must satisfy. The first two fields configure the base rules."""

    min_words: int = 10
    repeat_words_percent: int = 20
    line_coverage: float = 0.20
    ngram_coverage: Mapping[int, float] = field(default_factory=NGRAM_LIMITS.copy)
    symbols_per_word: float = 0.25


def evaluate_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return `doc_id`, quality metrics, `base_failed`, `kept` and `failed_rules` for each row.

    Words are split on ASCII whitespace, and `word_chars` counts their code points.
    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words
    covered by any occurrence of a repeated 5-gram. `dup_line_chars` and `dup_<n>gram_chars`
    count the word characters in every occurrence after the first.

    A null or empty text has no words and is rejected. Texts are never truncated, and rows are
    evaluated independently, regardless of id. Empty input yields empty output.
    """
    metrics_df = docs.select(
        "doc_id", _metrics_column(docs, thresholds).alias("measures")
    )
    base_rules, extra_rules = _rule_violations(F.col("measures"), thresholds)
    failed_rules = F.array_compact(
        F.array(
            *(
                F.when(violated, rule)
                for rule, violated in (base_rules | extra_rules).items()
            )
        )
    )
    return metrics_df.select(
        "doc_id",
        *(f"measures.{name}" for name in _COUNT_COLUMNS[:-1]),
        F.greatest(*base_rules.values()).alias("base_failed"),
        (F.size(failed_rules) == 0).alias("kept"),
        F.array_join(failed_rules, ",").alias("failed_rules"),
        "measures.dup_line_chars",
        *(f"measures.dup_{n}gram_chars" for n in thresholds.ngram_coverage),
    )


def drop_low_quality(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return the input rows that `evaluate_quality` marks as kept, unchanged and without a shuffle."""
    base_rules, extra_rules = _rule_violations(
        _metrics_column(docs, thresholds), thresholds
    )
    return docs.filter(~F.greatest(*base_rules.values(), *extra_rules.values()))


def _metrics_column(docs: DataFrame, thresholds: QualityThresholds) -> Column:
    lengths = tuple(thresholds.ngram_coverage)
    if min(lengths, default=2) < 2:
        raise ValueError("an n-gram has at least two words")
    schema = ", ".join(
        f"{name} bigint"
        for name in (*_COUNT_COLUMNS, *(f"dup_{n}gram_chars" for n in lengths))
    )
    return make_text_udf(
        docs.sparkSession, partial(_compute_block_metrics, lengths=lengths), schema
    )("text")


def _rule_violations(
    metrics: Column, thresholds: QualityThresholds
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the violation conditions for the base rules and the extra rules, keyed by rule name."""
    n_words = metrics["n_words"]
    word_chars = metrics["word_chars"]
    base_rules = {
        "too_short": n_words < thresholds.min_words,
        "repeated_words": 100 * metrics["n_repeat_words"]
        > thresholds.repeat_words_percent * n_words,
    }
    extra_rules = {
        f"repeated_{n}grams": metrics[f"dup_{n}gram_chars"] > limit * word_chars
        for n, limit in thresholds.ngram_coverage.items()
    }
    extra_rules["repeated_lines"] = (
        metrics["dup_line_chars"] > thresholds.line_coverage * word_chars
    )
    extra_rules["symbols"] = (
        metrics["n_symbols"] > thresholds.symbols_per_word * n_words
    )
    return base_rules, extra_rules


def _compute_block_metrics(
    block: TextBlock, lengths: Collection[int]
) -> dict[str, np.ndarray]:
    words = block.words()
    text_idx = words.owners()
    word_lengths = block.characters_before(words.ends) - block.characters_before(
        words.starts
    )

    def sum_by_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(block)).astype(np.int64)

    def find_covered_words(ngram_starts: np.ndarray, n: int) -> np.ndarray:
        is_covered = np.zeros(len(text_idx), bool)
        for offset in range(n):
            is_covered[ngram_starts + offset] = True
        return np.flatnonzero(is_covered)

    start_word, end_word = _find_repeated_lines(block, words)
    char_offsets = sizes_to_offsets(word_lengths)
    metrics = {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(block.mapped(SYMBOLS).view(bool)), block.bounds
            )
        ),
        "n_dup_lines": sum_by_text(text_idx[start_word]),
        "dup_line_chars": sum_by_text(
            text_idx[start_word], char_offsets[end_word] - char_offsets[start_word]
        ),
    }
    for n, ngram_starts, is_repeat in _find_repeated_ngrams(
        block, words, max(BASE_WINDOW, *lengths, 2)
    ):
        if n == BASE_WINDOW:
            metrics["n_repeat_words"] = sum_by_text(
                text_idx[find_covered_words(ngram_starts, n)]
            )
        if n in lengths:
            covered_words = find_covered_words(ngram_starts[is_repeat], n)
            metrics[f"dup_{n}gram_chars"] = sum_by_text(
                text_idx[covered_words], word_lengths[covered_words]
            )
    return metrics


def _salt_hashes_by_text(hashes: np.ndarray, text_idx: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return mix64(hashes + text_idx.astype(np.uint64))


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions of all duplicated keys, and a mask of occurrences after the first."""
    order = np.argsort(keys)
    run_starts = np.flatnonzero(run_start_mask(keys[order]))
    run_lengths = np.diff(run_starts, append=len(keys))
    positions = order[np.repeat(run_lengths > 1, run_lengths)]
    run_lengths = run_lengths[run_lengths > 1]
    is_repeat = np.ones(len(keys), bool)
    is_repeat[np.minimum.reduceat(positions, sizes_to_offsets(run_lengths)[:-1])] = (
        False
    )
    positions.sort()
    return positions, is_repeat[positions]


def _find_repeated_lines(
    block: TextBlock, words: Spans
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index range of each non-blank line that duplicates an earlier line in its text."""
    ends = np.flatnonzero(block.data == ord("\n"))
    starts = np.concatenate([[0], ends[:-1] + 1])
    word_bounds = np.searchsorted(words.starts, np.append(starts, len(block.data)))
    non_blank = np.flatnonzero(np.diff(word_bounds))
    lines = block.spans(starts[non_blank], ends[non_blank])
    positions, is_repeat = _find_duplicate_keys(
        _salt_hashes_by_text(block.hashes(lines.starts, lines.ends), lines.owners())
    )
    repeated_lines = non_blank[positions[is_repeat]]
    return word_bounds[repeated_lines], word_bounds[repeated_lines + 1]


def _find_repeated_ngrams(
    block: TextBlock, words: Spans, max_n: int
) -> Iterator[tuple]:
    """Yield (n, start indices of repeated n-grams, mask of occurrences after the first) for n from 2 to `max_n`.

    The rolling hashes extend by one word per iteration. An n-gram can only repeat if its prefix does,
    so few candidates remain after the first iteration.
    """
    text_idx = words.owners()
    hashes = block.hashes(words.starts, words.ends)
    text_end = words.bounds[1:][text_idx]
    ngram_starts = np.arange(len(text_idx))
    rolling_hashes = _salt_hashes_by_text(hashes, text_idx)
    for n in range(2, max_n + 1):
        in_bounds = ngram_starts + n <= text_end[ngram_starts]
        ngram_starts = ngram_starts[in_bounds]
        rolling_hashes = (
            rolling_hashes[in_bounds] * GOLDEN_GAMMA + hashes[ngram_starts + n - 1]
        )
        positions, is_repeat = _find_duplicate_keys(rolling_hashes)
        ngram_starts = ngram_starts[positions]
        rolling_hashes = rolling_hashes[positions]
        yield n, ngram_starts, is_repeat

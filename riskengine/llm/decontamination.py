"""Detect benchmark questions and answers in documents with an Aho-Corasick automaton.

Both inputs are normalised to lower-case words separated by single spaces. The automaton indexes
every word n-gram of every benchmark item, so a single scan of a document finds all matches.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.llm.texts import (
    Spans,
    TextBlock,
    byte_table,
    sizes_to_offsets,
    make_text_udf,
    to_utf8,
)
from riskengine.operators.ranking import with_cumulative_weight
from riskengine.sources.scratch import ScratchScope, materialize

WINDOW_WORDS = 10

# An automaton uses about 600 bytes of worker memory per byte of benchmark text.
AUTOMATON_TEXT_BYTES = 1 << 19

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_WORD_BYTE_TABLE = byte_table(lambda byte: bool(_WORD.match(byte)))
_NON_WORD_TO_SPACE = byte_table(lambda byte: ord(byte if _WORD.match(byte) else b" "))
_ARRAY_FIELDS = ("hit_starts", "hit_ends", "item_ids")
_HIT_SCHEMA = "n_words bigint, hit_starts array<bigint>, hit_ends array<bigint>, item_ids array<string>"


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matched word offsets and matching benchmark item ids.

    Words are runs of digits, letters and non-ASCII characters; only A-Z are lower-cased. An item
    (`item_id`, `text`) matches wherever `ngram_size` of its consecutive words occur, or all of its
    words if it has fewer. `hit_starts` and `hit_ends` hold the zero-based code point offsets of each
    matched word in the original text. `item_ids` are sorted lexicographically.

    Null or empty text has no words, in either input. Each document row is scanned independently and
    in full, regardless of its id. Several rows may share an item id, such as a question and its
    answer; a null item id is treated as an empty string. A benchmark larger than
    `automaton_text_bytes` is split into chunks of that size, each requiring its own scan.
    """
    scan_udfs = _build_scan_udfs(benchmark, ngram_size, automaton_text_bytes)
    if len(scan_udfs) == 1:
        return docs.select("doc_id", scan_udfs[0]("text").alias("hits")).select(
            "doc_id", "hits.*"
        )
    indexed_df = materialize(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    )
    hit_dfs = (
        indexed_df.select("row", "doc_id", scan_udf("text").alias("hits"))
        for scan_udf in scan_udfs
    )
    merged_cols = (
        F.array_distinct(F.flatten(F.collect_list(f"hits.{name}")))
        for name in _ARRAY_FIELDS
    )
    return (
        reduce(DataFrame.unionByName, hit_dfs)
        .groupBy("row", "doc_id", "hits.n_words")
        .agg(
            *(
                F.sort_array(values).alias(name)
                for name, values in zip(_ARRAY_FIELDS, merged_cols)
            )
        )
        .drop("row")
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return the rows with no `find_benchmark_hits` matches, unchanged and without a shuffle."""
    for i, scan_udf in enumerate(
        _build_scan_udfs(benchmark, ngram_size, automaton_text_bytes)
    ):
        # Materialize between scans so that a task does not hold all automata in memory at once.
        docs = (materialize(docs) if i else docs).filter(
            F.size(scan_udf("text")["hit_starts"]) == 0
        )
    return docs


def _build_scan_udfs(
    benchmark: DataFrame, ngram_size: int, chunk_bytes: int
) -> list[Callable[[str], Column]]:
    spark = benchmark.sparkSession

    def build_udf(items: list) -> Callable[[str], Column]:
        index = spark.sparkContext.broadcast(WindowIndex(items, ngram_size))
        return make_text_udf(
            spark, lambda block: index.value.hits(block), _HIT_SCHEMA, lower_case=True
        )

    with ScratchScope(spark):
        return [
            build_udf(df.select("item_id", "text").collect())
            for df in _split_benchmark(benchmark, chunk_bytes)
        ]


def _split_benchmark(benchmark: DataFrame, chunk_bytes: int) -> Iterator[DataFrame]:
    """Yield one or more chunks of items, each at most `chunk_bytes` excluding its last item."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), to_utf8("text").alias("text"))
    size = F.length("text") + F.length("item_id") + 1
    total_bytes = items.agg(F.sum(size)).first()[0] or 0
    if total_bytes <= chunk_bytes:
        yield items
        return
    offsets_df = materialize(
        with_cumulative_weight(
            items.distinct(), [F.col("item_id"), F.col("text")], size
        )
    )
    for start in range(0, total_bytes, chunk_bytes):
        yield offsets_df.filter(
            F.col("rows_ahead").between(start, start + chunk_bytes - 1)
        )


class WindowIndex:
    """Word n-gram index of benchmark items. Each worker builds the automaton lazily on its first scan."""

    def __init__(self, items: Iterable[tuple[str, bytes]], ngram_size: int):
        item_ids_by_ngram = defaultdict(set)
        for item_id, text in items:
            words = _WORD.findall(bytes(text).lower())
            for start in range(max(len(words) - ngram_size + 1, bool(words))):
                item_ids_by_ngram[b" ".join(words[start : start + ngram_size])].add(
                    item_id
                )
        self._windows = list(item_ids_by_ngram)
        self._items = list(item_ids_by_ngram.values())
        self._sizes = np.array(
            [ngram.count(b" ") + 1 for ngram in item_ids_by_ngram], np.int64
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        # Latin-1 maps each byte to one character; padding with spaces restricts matches to whole words.
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for ngram_id, ngram in enumerate(self._windows):
            automaton.add_word(f" {ngram.decode('latin-1')} ", ngram_id)
        automaton.make_automaton()
        return automaton

    def hits(self, block: TextBlock) -> dict:
        words = block.words(_WORD_BYTE_TABLE)
        doc_indices = words.owners()
        last, ngram_ids = self._matches(block, words)
        first = last + 1 - self._sizes[ngram_ids]
        in_same_doc = doc_indices[first] == doc_indices[last]
        first = first[in_same_doc]
        last = last[in_same_doc]
        ngram_ids = ngram_ids[in_same_doc]

        item_ids_by_doc = [set() for _ in range(len(block))]
        for doc_index, ngram_id in set(
            zip(doc_indices[first].tolist(), ngram_ids.tolist())
        ):
            item_ids_by_doc[doc_index] |= self._items[ngram_id]
        n_bins = len(doc_indices) + 1
        hit_words = np.flatnonzero(
            np.cumsum(
                np.bincount(first, None, n_bins) - np.bincount(last + 1, None, n_bins)
            )
        )
        list_offsets = np.searchsorted(hit_words, words.bounds)
        doc_starts = block.characters_before(block.bounds[doc_indices[hit_words]])
        starts, ends = (
            block.characters_before(pos[hit_words]) - doc_starts
            for pos in (words.starts, words.ends)
        )
        return {
            "n_words": np.diff(words.bounds),
            "hit_starts": pa.ListArray.from_arrays(list_offsets, starts),
            "hit_ends": pa.ListArray.from_arrays(list_offsets, ends),
            "item_ids": [sorted(item_ids) for item_ids in item_ids_by_doc],
        }

    def _matches(self, block: TextBlock, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the last word index and the n-gram id of every match in the block."""
        in_word = block.mapped(_WORD_BYTE_TABLE).view(bool)
        normalised = " " + block.mapped(_NON_WORD_TO_SPACE)[
            in_word | np.roll(in_word, 1)
        ].tobytes().decode("latin-1")
        matches = list(self._automaton.iter(normalised)) if self._windows else []
        match_ends, ngram_ids = np.array(matches, np.int64).reshape(-1, 2).T
        word_ends = sizes_to_offsets(words.ends - words.starts + 1)[1:]
        return np.searchsorted(word_ends, match_ends), ngram_ids

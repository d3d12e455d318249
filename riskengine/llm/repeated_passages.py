"""Exact substring deduplication across a corpus, using one suffix array per shard.

A byte is removed if it is covered by a substring of `min_bytes` bytes that also occurs earlier: in a
document with a smaller id, or at a lower offset in the same document (based on Lee et al., 2022).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskengine.llm.corpus import DOCUMENT_KEY, document_join_condition
from riskengine.llm.shards import CHUNK_BITS, Sharding, split_into_chunks
from riskengine.llm.suffix_arrays import build_plcp_array, build_suffix_array
from riskengine.llm.texts import (
    expand_group_indices,
    iter_rows,
    run_start_mask,
    to_utf8,
)
from riskengine.operators.ranking import ascending, deduplicate_by_key
from riskengine.sources.scratch import ScratchScope, materialize, materialize_with_count

MIN_BYTES = 100

# Suffix sorting needs about 100 bytes of memory per input byte. Small shards are batched into one
# suffix array until it reaches `_ARRAY_BYTES`.
SHARD_BYTES = 1 << 20
_ARRAY_BYTES = 1 << 18
_FINE_SHARD_BITS = 6

_POSITION_KEY = (*DOCUMENT_KEY, "start")
_SPAN_SCHEMA = (
    "id_key bigint, text_key bigint, start bigint, end bigint, content binary"
)


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the duplicate `spans` and the `remaining` bytes for each row.

    Spans are the maximal ranges (`start`, `end`) of UTF-8 bytes to remove, zero-based and sorted.
    Substrings are matched against the original input, may overlap, and never cross documents.

    Null text is treated as empty, and long texts are searched in full. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows count as one document: each
    gets the same result, and they are not matched against each other. Empty input gives empty output.
    """
    spans_df = _spans_by_document(docs, min_bytes, shard_bytes)
    content = to_utf8(docs["text"])
    return docs.join(spans_df, document_join_condition(docs, spans_df), "left").select(
        docs["doc_id"],
        F.length(content).cast("bigint").alias("n_bytes"),
        F.coalesce(spans_df["spans"], F.array()).alias("spans"),
        F.coalesce(
            _remove_spans(content, spans_df["spans"], whole_characters=False), content
        ).alias("remaining"),
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by `find_repeats` from `text`, keeping all rows even if it becomes empty.

    Characters only partially covered by a span are preserved. Null texts stay null.
    """
    spans_df = _spans_by_document(docs, min_bytes, shard_bytes)
    cleaned = _remove_spans(
        to_utf8(docs["text"]), spans_df["spans"], whole_characters=True
    ).cast("string")
    tmp_col = f"rest_{uuid4().hex}"
    joined = docs.join(
        spans_df, document_join_condition(docs, spans_df), "left"
    ).select(docs["*"], cleaned.alias(tmp_col))
    return joined.withColumn("text", F.coalesce(tmp_col, "text")).drop(tmp_col)


def _spans_by_document(docs: DataFrame, window: int, shard_bytes: int) -> DataFrame:
    """Find the duplicate spans of each document, handling skewed shards in two passes.

    A very common line or a large cluster of near-duplicates can make a shard arbitrarily large.
    Oversized shards are first salted and searched per sub-shard, which resolves all but the first
    occurrences in each; for near-duplicates, little more than their edits remains. The remainder is
    resharded with full windows as anchors. This costs one row per window, but bounds the shard size
    regardless of the data.
    """
    if window < 1:
        raise ValueError("a repeat has at least one byte")
    coarse = Sharding(window, anchor=max(1, window * 2 // 5), shard_bits=CHUNK_BITS)
    fine = Sharding(window, anchor=window, shard_bits=_FINE_SHARD_BITS)
    with ScratchScope(docs.sparkSession) as scope:
        runs, duplicate_spans = _deduplicate_runs(
            coarse, split_into_chunks(docs, window)
        )
        span_dfs = [duplicate_spans]
        shard_sizes = runs.groupBy("shard").agg(
            F.sum(F.length("content")).alias("size")
        )
        oversized, oversized_count = materialize_with_count(
            shard_sizes.filter(F.col("size") > shard_bytes)
        )
        if oversized_count:
            salt = F.pmod(
                F.xxhash64(*_POSITION_KEY), F.ceil(F.col("size") / shard_bytes)
            )
            salted_runs = runs.join(oversized, "shard").withColumn(
                "shard", F.xxhash64("shard", salt)
            )
            first_pass = materialize(
                _search_shards(salted_runs.drop("size"), window, with_firsts=True)
            )
            fine_runs, duplicate_spans = _deduplicate_runs(
                fine, first_pass.filter("content IS NOT NULL").drop("end")
            )
            runs = runs.join(oversized, "shard", "anti").unionByName(fine_runs)
            span_dfs += [
                first_pass.filter("content IS NULL").drop("content"),
                duplicate_spans,
            ]
        span_dfs.append(_search_shards(runs, window, with_firsts=False).drop("content"))
        return scope.keep(_merge_spans(reduce(DataFrame.unionByName, span_dfs)))


def _deduplicate_runs(
    sharding: Sharding, chunks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct run per shard, and the spans of its exact duplicates."""
    with ScratchScope(chunks.sparkSession) as scope:
        runs = materialize(
            sharding.runs(chunks).withColumn(
                "end", F.col("start") + F.length("content")
            )
        )
        deduped = scope.keep(
            deduplicate_by_key(runs, ["shard", "content"], ascending(*_POSITION_KEY))
        )
        duplicates = scope.keep(
            runs.join(deduped, ["shard", *_POSITION_KEY, "end"], "anti").select(
                *_POSITION_KEY, "end"
            )
        )
    return deduped.drop("end"), duplicates


def _search_shards(runs: DataFrame, window: int, with_firsts: bool) -> DataFrame:
    """Find duplicate spans within each shard. `with_firsts` adds first occurrences with their `content`."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _split_runs_into_spans(group, window, with_firsts)
            for group in _group_runs_by_shard(batches)
        )

    return (
        runs.repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search_partition, _SPAN_SCHEMA)
    )


def _group_runs_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    runs, buffered_bytes = [], 0
    for _, shard_runs in groupby(iter_rows(batches), itemgetter("shard")):
        for run in shard_runs:
            runs.append(run)
            buffered_bytes += len(run["content"])
        if buffered_bytes >= _ARRAY_BYTES:
            yield runs
            runs, buffered_bytes = [], 0
    if runs:
        yield runs


def _split_runs_into_spans(
    runs: list[dict], window: int, with_firsts: bool
) -> pa.RecordBatch:
    """Split runs into spans of consecutive windows that are all duplicates or all first occurrences."""
    runs = sorted(runs, key=itemgetter(*_POSITION_KEY))
    id_key, text_key, start = (
        np.array([run[name] for run in runs], np.int64) for name in _POSITION_KEY
    )
    sizes = np.array([len(run["content"]) for run in runs])
    data = np.frombuffer(b"".join(run["content"] for run in runs), np.uint8)

    suffix_array = build_suffix_array(data)
    group_ids = np.cumsum(build_plcp_array(data, suffix_array)[suffix_array] < window)
    run_idx, offsets = expand_group_indices(sizes)
    is_full_window = offsets + window <= sizes[run_idx]
    suffix_array, group_ids = (
        suffix_array[is_full_window[suffix_array]],
        group_ids[is_full_window[suffix_array]],
    )

    run_corpus_pos = (np.cumsum(run_start_mask(id_key, text_key)) << 32) + start
    corpus_pos = (run_corpus_pos[run_idx] + offsets)[suffix_array]
    group_starts = np.flatnonzero(run_start_mask(group_ids))
    earliest = np.repeat(
        np.minimum.reduceat(corpus_pos, group_starts),
        np.diff(group_starts, append=len(suffix_array)),
    )
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array[corpus_pos > earliest]] = True

    positions = np.flatnonzero(is_full_window if with_firsts else is_duplicate)
    is_span_start = run_start_mask(
        positions - np.arange(len(positions)),
        run_idx[positions],
        is_duplicate[positions],
    )
    first = positions[is_span_start]
    last = positions[np.roll(is_span_start, -1)]
    content = [
        None if is_duplicate[pos] else data[pos:end].tobytes()
        for pos, end in zip(first, last + window)
    ]
    return pa.record_batch(
        {
            "id_key": id_key[run_idx[first]],
            "text_key": text_key[run_idx[first]],
            "start": start[run_idx[first]] + offsets[first],
            "end": start[run_idx[last]] + offsets[last] + window,
            "content": pa.array(content, pa.binary()),
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return one row per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_list("bounds")).alias("spans"))
    )


def _remove_spans(content: Column, spans: Column, whole_characters: bool) -> Column:
    """Return the bytes outside the spans, or null if there are no spans so unchanged texts stay in the JVM."""

    def remove_from_text(text: bytes, text_spans: list[dict]) -> bytes:
        parts, cursor = [], 0
        for span in text_spans:
            start, end = span["start"], span["end"]
            while whole_characters and start < end and text[start] & 0xC0 == 0x80:
                start += 1
            while (
                whole_characters
                and start < end < len(text)
                and text[end] & 0xC0 == 0x80
            ):
                end -= 1
            parts.append(text[cursor:start])
            cursor = end
        return b"".join([*parts, text[cursor:]])

    @F.arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                remove_from_text(text, ranges) if ranges else None
                for text, ranges in rows
            ],
            pa.binary(),
        )

    return remove_spans_udf(F.when(spans.isNotNull(), content), spans)

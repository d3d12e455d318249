"""Partition a corpus so that all occurrences of any byte window are co-located in one shard.

Each window selects an anchor, a shorter substring, based only on its content (winnowing; Schleimer,
Wilkerson and Aiken, 2003). Identical windows therefore have identical anchors, and a window whose
anchor is selected nowhere else cannot be a duplicate, so it is dropped. The remaining windows are
sharded by the minimum position at which their anchor is selected. Copies of a passage agree on this
for all of its anchors, so the passage is shuffled as a single run.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.executors import ship_package
from riskengine.llm.corpus import DOCUMENT_KEY, document_key
from riskengine.llm.texts import (
    GOLDEN_GAMMA,
    TextBlock,
    run_start_mask,
    slices_by_size,
    to_utf8,
)
from riskengine.sources.scratch import ScratchScope, materialize

# A position (`place`) is a chunk's hash, with the offset within the chunk stored in these low bits.
CHUNK_BITS = 17

_BLOCK_BYTES = 1 << 15


def split_into_chunks(docs: DataFrame, window: int) -> DataFrame:
    """Split documents into overlapping (key, `start`, `content`) chunks, with each window in exactly one."""
    step = 1 << CHUNK_BITS
    texts = docs.select(*document_key(docs), to_utf8("text").alias("content"))
    texts = texts.filter(F.length("content") >= window)
    starts = F.explode(F.sequence(F.lit(0), F.length("content") - window, F.lit(step)))
    return texts.withColumn("start", starts).select(
        *DOCUMENT_KEY,
        "start",
        F.substring("content", F.col("start") + 1, step + window - 1).alias("content"),
    )


@dataclass(frozen=True)
class Sharding:
    """Sharding scheme with anchors of `anchor` bytes and one shard per 2 ** `shard_bits` positions.

    A run contains at most that many windows. When the anchor is the full window, a shard therefore
    has few distinct runs, regardless of how often they occur.
    """

    window: int
    anchor: int
    shard_bits: int

    def runs(self, chunks: DataFrame) -> DataFrame:
        """Return the runs that may contain duplicates, using the chunk schema plus a `shard` column."""
        ship_package(chunks.sparkSession)
        # Hash collisions between chunks are harmless: they only produce extra runs.
        chunk_hash = F.xxhash64(*DOCUMENT_KEY, "start", F.length("content"))
        keyed_chunks = chunks.withColumn(
            "piece", chunk_hash.bitwiseAND(-1 << CHUNK_BITS)
        )
        run_bytes = F.col("end") - F.col("first") + self.window - 1
        return (
            keyed_chunks.join(self._run_bounds(keyed_chunks), "piece")
            .select(
                "shard",
                *DOCUMENT_KEY,
                (F.col("start") + F.col("first")).alias("start"),
                F.substring("content", F.col("first") + 1, run_bytes).alias("content"),
            )
            .filter(F.length("content") >= self.window)
        )

    def _run_bounds(self, chunks: DataFrame) -> DataFrame:
        """Return each run's chunk id (`piece`), `shard` and window range [`first`, `end`)."""
        schema = "anchor bigint, place bigint, windows int, picks int"
        offset = F.col("place").bitwiseAND((1 << CHUNK_BITS) - 1).cast("int")
        span = F.struct(
            offset.alias("first"), (offset + F.col("windows")).alias("end"), "shard"
        )
        max_windows = 1 << self.shard_bits
        with ScratchScope(chunks.sparkSession) as scope:
            anchors = materialize(
                chunks.select("piece", "content").mapInArrow(self._anchors, schema)
            )
            repeated_anchors = materialize(
                anchors.groupBy("anchor")
                .agg(F.min("place").alias("least"), F.sum("picks").alias("picks"))
                .filter("picks > 1")
                .select("anchor", F.shiftright("least", self.shard_bits).alias("shard"))
            )
            return scope.keep(
                anchors.join(repeated_anchors, "anchor")
                .groupBy((F.col("place") - offset).alias("piece"))
                .agg(F.sort_array(F.collect_set(span)).alias("stretches"))
                .select("piece", F.inline(_merge_adjacent_spans(F.col("stretches"))))
                .withColumn(
                    "first",
                    F.explode(
                        F.sequence("first", F.col("end") - 1, F.lit(max_windows))
                    ),
                )
                .withColumn("end", F.least("end", F.col("first") + max_windows))
            )

    def _anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices_by_size(batch["content"], _BLOCK_BYTES):
                block = TextBlock(batch["content"][rows].to_pylist())
                yield self._block_anchors(block, batch["piece"][rows].to_numpy())

    def _block_anchors(self, block: TextBlock, chunk_ids: np.ndarray) -> pa.RecordBatch:
        """Return one row per span of consecutive windows with the same anchor.

        `windows` counts the windows in the span, and `picks` the distinct anchor positions.
        """
        # The anchor starts where the next few bytes have the minimum hash; ties go to the leftmost.
        rank = (block.octets << (64 - 8 * min(self.anchor, 8))) * GOLDEN_GAMMA
        rank &= np.uint64(0xFFFFFFFF00000000)
        rank |= np.arange(len(rank), dtype=np.uint64)
        min_rank = _sliding_minimum(rank, self.window - self.anchor + 1)

        starts = block.bounds[:-1]
        ends = block.bounds[1:] - self.window
        is_span_start = run_start_mask(min_rank)
        is_span_start[starts] = True
        span_starts = np.flatnonzero(is_span_start)
        chunk_idx = np.searchsorted(starts, span_starts, "right") - 1
        in_bounds = span_starts < ends[chunk_idx]
        span_starts = span_starts[in_bounds]
        chunk_idx = chunk_idx[in_bounds]
        anchor_starts = min_rank[span_starts].astype(np.uint32).astype(np.int64)
        anchors = block.hashes(anchor_starts, anchor_starts + self.anchor).view(
            np.int64
        )

        group_starts = np.flatnonzero(run_start_mask(anchors, chunk_idx))
        span_starts = span_starts[group_starts]
        chunk_idx = chunk_idx[group_starts]
        span_ends = np.minimum(np.append(span_starts[1:], ends[-1]), ends[chunk_idx])
        return pa.record_batch(
            {
                "anchor": anchors[group_starts],
                "place": chunk_ids[chunk_idx] + (span_starts - starts[chunk_idx]),
                "windows": (span_ends - span_starts).astype(np.int32),
                "picks": np.diff(group_starts, append=len(anchors)).astype(np.int32),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge adjacent window spans that belong to the same shard. The input must be sorted."""

    def is_boundary(left: Column, right: Column) -> Column:
        return ~(
            left["end"].eqNullSafe(right["first"])
            & left["shard"].eqNullSafe(right["shard"])
        )

    first_spans = F.filter(
        spans, lambda span, i: is_boundary(F.get(spans, i - 1), span)
    )
    last_spans = F.filter(spans, lambda span, i: is_boundary(span, F.get(spans, i + 1)))
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )

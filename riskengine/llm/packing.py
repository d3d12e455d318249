"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

A document of 5000 tokens becomes sequences of 4096, 512, 256, 128 and 8. Sequences of equal length
form a bucket, from which batches are drawn. Nothing is padded, and no sequence spans two documents.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskengine.llm.texts import sizes_to_offsets
from riskengine.llm.tokenizing import (
    EncodedDocuments,
    Encoder,
    prepare_for_encoding,
    pack_token_ids,
)
from riskengine.operators.joins import join_dimension
from riskengine.sources.scratch import materialize

MAX_TOKENS = 4096
BATCH_TOKENS = 1 << 19

_CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, nth bigint, ids binary"


def pack_sequences(
    docs: DataFrame,
    encoder: Encoder,
    max_tokens: int = MAX_TOKENS,
    batch_tokens: int = BATCH_TOKENS,
) -> DataFrame:
    """Tokenize documents and split them into power-of-two chunks, returning one row per sequence.

    `start` is the chunk's token offset in its document, `doc_tokens` is the document's token count,
    and `ids` holds the chunk's token ids as little-endian uint32. `sequence_id` is contiguous from 0,
    longest sequences first. `bucket` is log2 of `length`, and `batch` indexes groups of
    `batch_tokens` tokens within a bucket. Only the last batch of a bucket can be partial.

    A null or empty text yields one sequence containing only the end token. Each row is treated as
    a separate document, even if its id is null or duplicated. Empty input yields no sequences.
    """
    if (
        max_tokens < 1
        or max_tokens.bit_count() != 1
        or batch_tokens < 1
        or batch_tokens % max_tokens
    ):
        raise ValueError("max_tokens must be a power of two that divides batch_tokens")
    broadcast_encoder = encoder.broadcast(docs.sparkSession)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = Counter()
        return (
            _chunk_documents(encoded, max_tokens, chunk_counts)
            for encoded in broadcast_encoder.value.encode(batches)
        )

    chunks = (
        prepare_for_encoding(docs)
        .mapInArrow(chunk_partition, _CHUNK_SCHEMA)
        .withColumn("part", F.spark_partition_id())
    )
    chunks = materialize(chunks)
    index_in_bucket = F.col("ahead_in_bucket") + F.col("nth")
    return join_dimension(
        chunks, _sequence_offsets(chunks), ["length", "part"], ["nth"]
    ).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        (F.col("ahead_of_bucket") + index_in_bucket).alias("sequence_id"),
        F.bit_count(F.col("length") - 1).alias("bucket"),
        F.call_function(
            "div", index_in_bucket * F.col("length"), F.lit(batch_tokens)
        ).alias("batch"),
        "ids",
    )


def _chunk_documents(
    encoded: EncodedDocuments, max_tokens: int, chunk_counts: Counter
) -> pa.RecordBatch:
    """Split documents into power-of-two chunks.

    `chunk_counts` holds the task's running count per length. It seeds `nth` and is updated in place.
    """
    doc_tokens = np.diff(encoded.offsets)
    sizes = max_tokens >> np.arange(max_tokens.bit_length())
    counts_per_doc = doc_tokens[:, None] // sizes
    counts_per_doc[:, 1:] %= 2
    doc_idx = np.repeat(np.arange(len(doc_tokens)), counts_per_doc.sum(axis=1))
    lengths = np.repeat(np.tile(sizes, len(doc_tokens)), counts_per_doc.ravel())
    chunk_offsets = sizes_to_offsets(lengths)
    ordinals = np.empty_like(lengths)
    for size, count in zip(sizes.tolist(), counts_per_doc.sum(axis=0).tolist()):
        ordinals[lengths == size] = chunk_counts[size] + np.arange(count)
        chunk_counts[size] += count
    return pa.record_batch(
        {
            "doc_id": encoded.doc_ids.take(doc_idx),
            "start": chunk_offsets[:-1] - encoded.offsets[doc_idx],
            "length": lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "nth": ordinals,
            "ids": pack_token_ids(encoded.ids, chunk_offsets),
        }
    )


def _sequence_offsets(chunks: DataFrame) -> DataFrame:
    """Compute prefix sums of counts per length and partition, to number chunks without shuffling them."""
    counts = chunks.groupBy("length", "part").count()
    global_offset = F.sum("count").over(
        Window.orderBy(F.desc("length"), "part")
    ) - F.col("count")
    bucket_offset = F.min("ahead").over(Window.partitionBy("length"))
    return counts.withColumn("ahead", global_offset).select(
        "length",
        "part",
        bucket_offset.alias("ahead_of_bucket"),
        (F.col("ahead") - bucket_offset).alias("ahead_in_bucket"),
    )

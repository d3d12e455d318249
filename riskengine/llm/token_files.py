"""Store a tokenized corpus as flat files that can be memory-mapped for training.

A directory contains shards, each made up of three headerless files of little-endian integers:

    <name>.tokens    concatenated token ids of its documents; uint16 if all ids fit, otherwise uint32
    <name>.offsets   uint64 start offset of each document in `.tokens`, plus the final end offset
    <name>.doc_ids   int64, ascending; the first `null_ids` entries are placeholders for null

The Parquet table `manifest` lists each shard with the number of documents and tokens preceding it.
It is written last and only references files from successful task attempts, so a lost executor
leaves at worst orphaned files that are never read.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskengine.executors import ship_package
from riskengine.llm.texts import iter_rows, run_start_mask
from riskengine.llm.tokenizing import (
    EncodedDocuments,
    Encoder,
    prepare_for_encoding,
    pack_token_ids,
)
from riskengine.sources.paths import SharedPath
from riskengine.sources.scratch import ScratchScope

MANIFEST = "manifest"
TOKENS_PER_READ = 1 << 21

_MANIFEST_SCHEMA = "shard int, name string, token_type string, documents bigint, tokens bigint, null_ids bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame, output_dir: str, encoder: Encoder, shards: int | None = None
) -> None:
    """Tokenize documents and write them to `output_dir` in ascending id order.

    The directory must be accessible to all executors. `shards` defaults to the number of shuffle
    partitions Spark creates.

    Null or empty text is stored as just the EOS token. Every row is written: null ids sort first,
    and rows with the same id are ordered by text hash. Empty input produces an empty manifest.
    Raises `FileExistsError` if the directory already contains a completed corpus.
    """
    spark = docs.sparkSession
    root = SharedPath(spark, output_dir).absolute()
    if (root / MANIFEST).is_complete():
        raise FileExistsError(f"{root} already holds token files")
    uri = root.uri
    broadcast_encoder = encoder.broadcast(spark)
    token_type = "<u2" if encoder.greatest_id < 1 << 16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _write_shard(broadcast_encoder.value.encode(batches), uri, token_type)

    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned = prepare_for_encoding(docs).repartitionByRange(
        *([shards] if shards else []), *sort_keys
    )
    manifest = partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    offset_cols = {
        f"{unit}_before": F.sum(unit).over(Window.orderBy("shard")) - F.col(unit)
        for unit in ("documents", "tokens")
    }
    with ScratchScope(spark):
        manifest.withColumns(offset_cols).write.parquet(
            (root / MANIFEST).uri, mode="append"
        )
    (root / MANIFEST).mark_complete()


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per stored document, with its token `ids` packed as little-endian uint32.

    `start` is the document's token offset in the corpus, and `n_tokens` its length including EOS.
    """
    ship_package(spark)
    uri = SharedPath(spark, input_dir).absolute().uri
    manifest = spark.read.parquet(f"{uri}/{MANIFEST}")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_rows(batches):
            yield from _read_shard(uri, shard)

    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, _DOCUMENT_SCHEMA
    )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(use_mmap=True), "/" + path.lstrip("/")
    return FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def _write_shard(
    batches: Iterator[EncodedDocuments], uri: str, token_type: str
) -> Iterator[pa.RecordBatch]:
    batch = next(batches, None)
    if batch is None:
        return
    shard_id = TaskContext.get().partitionId()
    name = f"shard-{shard_id:06}-{uuid4().hex}"
    fs, directory = _resolve_file_system(uri)
    fs.create_dir(directory)
    totals = {"documents": 0, "tokens": 0, "null_ids": 0}
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                fs.open_output_stream(f"{directory}/{name}.{extension}")
            )
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offsets_file.write(np.zeros(1, "<u8"))
        while batch is not None:
            tokens_file.write(batch.ids.astype(token_type))
            offsets_file.write((totals["tokens"] + batch.offsets[1:]).astype("<u8"))
            doc_ids_file.write(batch.doc_ids.fill_null(0).to_numpy().astype("<i8"))
            totals["documents"] += len(batch.doc_ids)
            totals["tokens"] += len(batch.ids)
            totals["null_ids"] += batch.doc_ids.null_count
            batch = next(batches, None)
    entry = {"shard": np.int32(shard_id), "name": name, "token_type": token_type}
    yield pa.RecordBatch.from_pylist([entry | totals])


def _read_shard(uri: str, shard: dict) -> Iterator[pa.RecordBatch]:
    fs, directory = _resolve_file_system(uri)

    def read_range(extension: str, dtype: str, start: int, end: int) -> np.ndarray:
        """Read elements [start, end) as a memory-mapped view, or with a ranged read on object stores."""
        itemsize = np.dtype(dtype).itemsize
        with fs.open_input_file(f"{directory}/{shard['name']}.{extension}") as file:
            file.seek(start * itemsize)
            return np.frombuffer(
                file.read_buffer((end - start) * itemsize), dtype, end - start
            )

    doc_count = shard["documents"]
    offsets = read_range("offsets", "<u8", 0, doc_count + 1).astype(np.int64)
    batch_starts = np.flatnonzero(
        run_start_mask(offsets[:-1] // TOKENS_PER_READ)
    ).tolist()
    for first, end in pairwise([*batch_starts, doc_count]):
        bounds = offsets[first : end + 1]
        ids = read_range("tokens", shard["token_type"], bounds[0], bounds[-1])
        is_null = np.arange(first, end) < shard["null_ids"]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    read_range("doc_ids", "<i8", first, end), mask=is_null
                ),
                "start": shard["tokens_before"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": pack_token_ids(ids, bounds - bounds[0]),
            }
        )

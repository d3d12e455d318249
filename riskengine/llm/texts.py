"""Pack texts into contiguous byte buffers so NumPy operations can be vectorized across documents."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskengine.executors import ship_package

# Small enough for the arrays derived from a block to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def byte_table(map_byte: Callable[[bytes], int]) -> bytes:
    """Build a translation table for `TextBlock.mapped` by applying `map_byte` to every byte value."""
    return bytes(map_byte(bytes([code])) for code in range(256))


NOT_SPACE = byte_table(lambda byte: not byte.isspace())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its offset within that group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


class Spans(NamedTuple):
    """Sorted byte ranges within a block. The spans of text i are at indices `bounds[i]:bounds[i + 1]`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each span."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class TextBlock:
    """A buffer of complete UTF-8 texts, each newline-terminated so that words never cross text boundaries."""

    def __init__(self, texts: Sequence[bytes]):
        self.content = b"\n".join([*texts, b""])
        self.data = np.frombuffer(self.content, np.uint8)
        self.bounds = sizes_to_offsets([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def mapped(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.content.translate(table), np.uint8)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def words(self, class_table: bytes = NOT_SPACE) -> Spans:
        """Return maximal runs of bytes of the same class. Class 0 is the delimiter and must include newline."""
        byte_classes = self.mapped(class_table)
        run_starts = np.flatnonzero(run_start_mask(byte_classes))
        word_runs = np.flatnonzero(byte_classes[run_starts])
        return self.spans(run_starts[word_runs], run_starts[word_runs + 1])

    def characters_before(self, positions: np.ndarray) -> np.ndarray:
        return positions - np.searchsorted(self._continuation_bytes, positions)

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight bytes starting at each position, viewed as a little-endian uint64."""
        return np.ndarray(len(self.content), "<u8", self.content + bytes(8), strides=1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each byte range. Ranges must be non-empty."""
        limb_counts = (ends - starts + 7) >> 3
        span_idx, limb_idx = expand_group_indices(limb_counts)
        offsets = starts[span_idx] + 8 * limb_idx
        remaining = (ends[span_idx] - offsets).astype(np.uint64)
        limbs = self.octets[offsets] << (64 - 8 * np.minimum(remaining, 8))
        return np.add.reduceat(
            mix64(limbs + remaining * GOLDEN_GAMMA), sizes_to_offsets(limb_counts)[:-1]
        )


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive slices of at most `target_bytes` bytes each, not counting a slice's last text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.flatnonzero(run_start_mask(offsets // target_bytes)).tolist()
    return (slice(*bounds) for bounds in pairwise([*slice_starts, len(texts)]))


def make_text_udf(
    spark: SparkSession,
    compute: Callable[[TextBlock], Mapping[str, Sequence]],
    schema_ddl: str,
    lower_case: bool = False,
) -> Callable[[Column | str], Column]:
    """Wrap `compute`, which maps a block to one value per text and field, as a UDF over a text column.

    The UDF returns a struct matching `schema_ddl`. With `lower_case`, ASCII letters are lowercased first.
    """
    ship_package(spark)
    return_type = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(return_type)

    @F.arrow_udf(return_type)
    def process_blocks(texts: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(arrow_schema))]
        for rows in slices_by_size(texts, BLOCK_BYTES):
            block_texts = texts[rows].to_pylist()
            values = compute(
                TextBlock(
                    [text.lower() for text in block_texts]
                    if lower_case
                    else block_texts
                )
            )
            results.append(
                pa.RecordBatch.from_pydict(dict(values), arrow_schema).to_struct_array()
            )
        return pa.concat_arrays(results)

    return lambda text: process_blocks(to_utf8(text))

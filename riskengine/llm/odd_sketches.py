"""MinHash signatures of word shingles, compressed into odd sketches (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash value flips one bit of a bitmap. Values shared by two documents cancel in the XOR of
their bitmaps, so its population count estimates how many differ. The estimate is most precise for
very similar documents, and a sketch takes 128 bytes versus 2048 for the full signature.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa

from riskengine.llm.texts import GOLDEN_GAMMA, TextBlock, mix64, sorted_unique

NUM_PERMUTATIONS = 512
SKETCH_BITS = 1024

# LSH banding and the sketch filter each miss a pair exactly at the threshold at about this rate.
# The rate falls quickly for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-6
_DEVIATIONS = 5.5

SIGNATURE_FIELDS = (
    "n_shingles bigint, digest binary, bands array<bigint>, sketch binary"
)

_SALTS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * GOLDEN_GAMMA)
_PERMUTATIONS = _SALTS.astype(np.uint32) | 1
_SHINGLES_PER_STEP = 128


def compute_shingle_sets(block: TextBlock, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingles as sorted 64-bit hashes.

    A text with at least one but fewer than `width` words yields a single shingle.
    """
    words = block.words()
    hashes = block.hashes(words.starts, words.ends)
    words_remaining = words.bounds[1:][words.owners()] - np.arange(len(hashes))
    rolling_hashes = hashes
    for offset in range(1, width):
        rolling_hashes = rolling_hashes * GOLDEN_GAMMA + np.roll(hashes, -offset) * (
            words_remaining > offset
        )
    shingles = mix64(rolling_hashes)
    return [
        sorted_unique(shingles[start : max(end - width + 1, min(start + 1, end))])
        for start, end in pairwise(words.bounds.tolist())
    ]


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Return the set's minimum value under each of `NUM_PERMUTATIONS` permutations."""
    values = shingles.astype(np.uint32)[:, None] | 1
    minima = np.full(NUM_PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_STEP):
        np.minimum(
            minima,
            (values[start : start + _SHINGLES_PER_STEP] * _PERMUTATIONS).min(axis=0),
            out=minima,
        )
    return minima


def estimate_jaccard(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from odd sketches stored as rows of 64-bit words."""
    set_bit_fraction = (
        np.bitwise_count(other_sketches ^ sketch).sum(axis=-1) / SKETCH_BITS
    )
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * set_bit_fraction, 1 / SKETCH_BITS)
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for near-duplicate matching."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 50 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word, and odd sketches a similarity of 50 to 100 percent"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The most selective LSH parameters (bands, rows per band) that meet `FALSE_NEGATIVE_RATE`."""
        return next(
            (num_bands, rows_per_band)
            for rows_per_band in range(32, 0, -1)
            for num_bands in range(1, NUM_PERMUTATIONS // rows_per_band + 1)
            if (1 - (self.percent / 100) ** rows_per_band) ** num_bands
            <= FALSE_NEGATIVE_RATE
        )

    @cached_property
    def least_estimate(self) -> float:
        """The cutoff for sketch estimates: the threshold minus a margin for MinHash and sketch error."""
        threshold = self.percent / 100
        load_factor = 8 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
        sketch_variance = (
            SKETCH_BITS
            * (math.expm1(load_factor) - load_factor)
            / (4 * NUM_PERMUTATIONS) ** 2
        )
        return threshold - _DEVIATIONS * math.sqrt(
            threshold * (1 - threshold) / NUM_PERMUTATIONS + sketch_variance
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sorted sets meets the threshold."""
        overlap = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def signatures(self, block: TextBlock) -> dict:
        """Compute `SIGNATURE_FIELDS` per text. Equal shingle sets share a digest; empty sets get a null digest."""
        shingle_sets = compute_shingle_sets(block, self.words)
        minhashes = mix64(
            np.array([minhash(shingles) for shingles in shingle_sets]) + _SALTS
        )
        num_bands, rows_per_band = self.banding
        band_keys = (
            minhashes[:, : num_bands * rows_per_band]
            .reshape(-1, rows_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        bit_indices = (minhashes % SKETCH_BITS).astype(
            np.int64
        ) + SKETCH_BITS * np.arange(len(shingle_sets))[:, None]
        parity = (
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(shingle_sets))
            & 1
        )
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": [
                blake2b(shingles, digest_size=16).digest() if len(shingles) else None
                for shingles in shingle_sets
            ],
            "bands": pa.ListArray.from_arrays(
                num_bands * np.arange(len(shingle_sets) + 1), band_keys
            ),
            "sketch": [
                bitmap.tobytes()
                for bitmap in np.packbits(parity).reshape(len(shingle_sets), -1)
            ],
        }

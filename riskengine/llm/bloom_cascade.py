"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017).

The first level encodes the listed keys. The second encodes the first level's false positives within
a known universe, the third encodes the second level's false positives among the listed keys, and so
on until a level has no false positives. Construction and lookups use only built-in Spark functions.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.sources.scratch import ScratchScope, materialize

# The levels are embedded in the query plan. This 32 MiB limit fits about ten million listed keys.
MAX_BITS = 1 << 28
_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter with its bit array stored as 64-bit words."""

    depth: int
    hashes: int
    words: tuple[int, ...]

    def may_hold(self, key: Column) -> Column:
        # This is constant-folded into one literal, whereas `lit` would build an expression node per word.
        bit_array = F.split(F.lit(",".join(map(str, self.words))), ",").cast(
            "array<bigint>"
        )

        def is_bit_set(hash_index: Column) -> Column:
            position = _bit_position(key, self.depth, hash_index, len(self.words))
            return (
                F.bit_get(F.get(bit_array, F.shiftright(position, 6)), position % 64)
                == 1
            )

        return F.forall(F.lit(list(range(self.hashes))), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomLevel, ...]

    def contains(self, key: Column) -> Column:
        """Test whether the key is listed. Exact for listed keys and keys in the universe; false for null."""
        is_listed = F.when(key.isNull(), False)
        for level in self.levels:
            is_listed = is_listed.when(~level.may_hold(key), level.depth % 2 == 1)
        return is_listed.otherwise(len(self.levels) % 2 == 1)


def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bits: int = MAX_BITS
) -> BloomCascade:
    """Build a cascade from the `key` columns of `listed` and `universe`, ignoring nulls and duplicates.

    The universe is scanned twice, and only the keys that pass the first level are shuffled.
    The cascade grows linearly with the list and logarithmically with the universe. Its total size
    is checked against `max_bits` before each level is built.
    """
    with ScratchScope(listed.sparkSession):
        listed = materialize(
            listed.select("key", F.lit(True).alias("listed")).dropna().distinct()
        )
        universe = universe.select("key", F.lit(False).alias("listed")).dropna()
        keys, levels = listed.unionByName(universe), []
        while True:
            is_member = F.col("listed") == (len(levels) % 2 == 0)
            num_members, num_non_members = keys.select(
                F.count_if(is_member), F.count_if(~is_member)
            ).first()
            if not num_members:
                return BloomCascade(tuple(levels))
            num_hashes = max(
                _MIN_HASHES, math.ceil(math.log2(1 + num_non_members / num_members))
            )
            num_words = math.ceil(num_members * num_hashes / math.log(2) / 64)
            if 64 * (num_words + sum(len(level.words) for level in levels)) > max_bits:
                raise ValueError(f"the listed keys need more than {max_bits} bits")
            levels.append(
                _build_level(keys.filter(is_member), len(levels), num_hashes, num_words)
            )
            positive_keys = keys.filter(levels[-1].may_hold(F.col("key")))
            keys = materialize(
                positive_keys.groupBy("key").agg(F.max("listed").alias("listed"))
            )


def _bit_position(
    key: Column, depth: int, hash_index: Column, num_words: int
) -> Column:
    return F.pmod(F.xxhash64(F.lit(depth), hash_index, key), 64 * num_words).cast("int")


def _build_level(
    members: DataFrame, depth: int, num_hashes: int, num_words: int
) -> BloomLevel:
    words_by_index = dict(
        members.withColumn("nth", F.explode(F.lit(list(range(num_hashes)))))
        .select(
            _bit_position(F.col("key"), depth, F.col("nth"), num_words).alias(
                "position"
            )
        )
        .groupBy(F.shiftright("position", 6))
        .agg(F.bit_or(F.expr("shiftleft(1L, position % 64)")))
        .collect()
    )
    return BloomLevel(
        depth,
        num_hashes,
        tuple(words_by_index.get(word_index, 0) for word_index in range(num_words)),
    )

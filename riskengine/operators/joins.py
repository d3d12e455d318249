"""Lookup joins for large tables with heavily skewed join keys."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskengine.sources.scratch import materialize

ROWS_PER_SALT = 10_000
MAX_SALTS_PER_KEY = 100_000
MAX_HOT_KEYS = 10_000

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 2**19


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `keys` and rows that definitely do not. Matching is null-safe.

    Each key sets four bits of a broadcast Bloom filter, so `df` is not shuffled. More keys only
    raise the false positive rate. Mismatched key types hash differently, so in that case every
    row is treated as a possible match.
    """
    if df.select(*on).dtypes != keys.select(*on).dtypes:
        return df, df.limit(0)
    key_hash = F.xxhash64(*on)
    word_index = F.shiftrightunsigned(key_hash, 24) % SIEVE_WORDS
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    one = F.lit(1).cast("long")
    bitmask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    join_bloom_filter = partial(df.join, F.broadcast(bloom_filter), might_contain)
    return join_bloom_filter("left_semi"), join_bloom_filter("left_anti")


def narrowed(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter `df` with a Bloom filter of `keys` to reduce a join's shuffle. May keep false positives."""
    return split_by_bloom_filter(df, keys, on)[0]


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with one row per key (`left`, `inner`, `left_semi`, `left_anti`).

    A dimension within the broadcast threshold is broadcast, so the facts are not shuffled. Otherwise
    it is materialized to get its actual size, and if it is still too large, the hot keys are salted.
    `salt_cols` names fact columns that vary within a join key. The order of the fact columns is
    preserved. If `facts` is itself the result of joins, pass its stored source as `counted_in`,
    so that hot key detection does not recompute those joins.
    """
    if not fits_broadcast(dimension):
        dimension = materialize(dimension)
    if fits_broadcast(dimension):
        joined_df = facts.join(F.broadcast(dimension), list(on), how)
    elif how == "left_semi" and counted_in is None:
        joined_df = _bloom_semi_join(facts, dimension, on, salt_cols)
    else:
        joined_df = salted_join(facts, dimension, on, salt_cols, how, counted_in)
    return joined_df.select(*dict.fromkeys(facts.columns + joined_df.columns))


def _bloom_semi_join(
    facts: DataFrame, keys: DataFrame, on: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Semi-join using a Bloom filter. Facts are not shuffled if the false positive keys can be broadcast."""
    candidates = narrowed(facts, keys, on).filter(
        reduce(and_, (F.col(name).isNotNull() for name in on))
    )
    false_positives = materialize(
        candidates.select(*on).distinct().exceptAll(keys.select(*on)).hint("rebalance")
    )
    if fits_broadcast(false_positives):
        return candidates.join(F.broadcast(false_positives), list(on), "left_anti")
    return salted_join(candidates, keys, on, salt_cols, "left_semi")


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key in proportion to its row count.

    Only the dimension rows of hot keys are replicated. The hot key list is capped at `MAX_HOT_KEYS`
    to bound its broadcast size; keys beyond the cap hold too small a share of the rows to need salting.
    The salt is a deterministic hash, so a retried task sends every row to the same partition.
    """
    key_hash = F.xxhash64(*on)
    hot_keys = materialize(
        (facts if counted_in is None else counted_in)
        .groupBy(key_hash.alias("_hot_key"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_hot_key")
        .limit(MAX_HOT_KEYS)
    )
    salt_count = F.least(F.coalesce("_salts", F.lit(1)), F.lit(MAX_SALTS_PER_KEY))

    def add_salt(df, salt):
        flagged_df = df.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
        )
        return flagged_df.select(*df.columns, salt.alias("_salt"))

    salted_facts = add_salt(facts, F.pmod(F.xxhash64(*salt_cols), salt_count))
    replicated_dimension = add_salt(
        dimension, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts.join(replicated_dimension, [*on, "_salt"], how).drop("_salt")

"""Isolation forests (Liu, Ting and Zhou, 2008), one per segment.

Spark samples the rows for each tree, trees are fitted in parallel tasks, and scoring is a vectorised
map over all rows. A forest has at most `trees * 2 * sample_size` nodes, regardless of input size.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskengine.functions.numbers import deterministic_uniform
from riskengine.operators.sampling import required_sample_fraction
from riskengine.operators.scaling import SEGMENT, lookup_by_segment

NODE_SCHEMA = """
    segment string, tree_id int, node_id int, depth int,
    feature string, split_value double, sample_count int"""

_SCORING_BATCH_GROUP_SIZE = 10


@dataclass(frozen=True)
class ForestSpec:
    seed: int
    trees: int = 100
    sample_size: int = 256


def sample_tree_candidates(
    df: DataFrame,
    key: Sequence[str],
    segment_sizes: Mapping[str, int],
    spec: ForestSpec,
) -> DataFrame:
    """Sample rows independently for each `tree_id`, adding a pseudorandom sort key, `draw`.

    The first tree to sample a row is geometrically distributed, so one hash per row filters out most
    rows for all trees during the scan. Only the remaining rows are rehashed for the subsequent trees.
    """
    fractions = {
        segment: required_sample_fraction(spec.sample_size, size)
        for segment, size in segment_sizes.items()
    }
    rates = {
        segment: -math.log1p(-fraction) if fraction < 1 else math.inf
        for segment, fraction in fractions.items()
    }
    first_tree = -F.log1p(-deterministic_uniform(spec.seed, *key)) / lookup_by_segment(
        rates
    )
    is_sampled = deterministic_uniform(spec.seed, *key, "tree_id") < lookup_by_segment(
        fractions
    )
    return (
        df.where(first_tree < spec.trees)
        .withColumn("first_tree", first_tree.cast("int"))
        .withColumn(
            "tree_id", F.explode(F.sequence("first_tree", F.lit(spec.trees - 1)))
        )
        .where((F.col("tree_id") == F.col("first_tree")) | is_sampled)
        .withColumn("draw", deterministic_uniform(spec.seed, "tree_id", *key))
    )


def fit_forests(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    segment_sizes: Mapping[str, int],
    spec: ForestSpec,
) -> DataFrame:
    """Fit the forests and return one row per node. The root is 1; values <= node k's split go to node 2k."""
    candidates = sample_tree_candidates(df, key, segment_sizes, spec).select(
        SEGMENT, "tree_id", "draw", *features
    )
    partition_count = min(spec.trees, df.sparkSession.sparkContext.defaultParallelism)
    build_tree = _make_tree_builder(list(features), spec.sample_size, spec.seed)
    grouped_by_tree = candidates.repartition(
        partition_count, SEGMENT, "tree_id"
    ).groupBy(SEGMENT, "tree_id")
    return grouped_by_tree.applyInPandas(build_tree, NODE_SCHEMA)


def _make_tree_builder(features: list[str], sample_size: int, seed: int):
    """Return a self-contained tree builder, so executors do not need this package installed."""

    def build_tree(group_key: tuple, candidates: pd.DataFrame) -> pd.DataFrame:
        sample = candidates.sort_values("draw").head(sample_size)[features].to_numpy()
        rng = np.random.default_rng([seed, group_key[1]])
        max_depth = math.ceil(math.log2(len(sample)))
        nodes, stack = [], [(1, sample)]
        while stack:
            node_id, points = stack.pop()
            depth = node_id.bit_length() - 1
            min_values = points.min(axis=0)
            max_values = points.max(axis=0)
            splittable_features = np.flatnonzero(min_values < max_values)
            if depth == max_depth or not splittable_features.size:
                nodes.append((*group_key, node_id, depth, None, None, len(points)))
                continue
            feature_index = splittable_features[rng.integers(splittable_features.size)]
            threshold = rng.uniform(
                min_values[feature_index],
                np.nextafter(max_values[feature_index], min_values[feature_index]),
            )
            nodes.append(
                (
                    *group_key,
                    node_id,
                    depth,
                    features[feature_index],
                    threshold,
                    len(points),
                )
            )
            right_mask = points[:, feature_index] > threshold
            stack += [
                (2 * node_id, points[~right_mask]),
                (2 * node_id + 1, points[right_mask]),
            ]
        return pd.DataFrame(nodes)

    return build_tree


def average_path_length(sample_counts: np.ndarray) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate a point, for each sample count."""
    other_counts = np.maximum(sample_counts - 1, 1)
    harmonic = np.log(other_counts) + np.euler_gamma
    return np.where(
        sample_counts > 2,
        2 * harmonic - 2 * other_counts / sample_counts,
        sample_counts - 1.0,
    )


def _to_full_tree_arrays(nodes: pd.DataFrame, features: Sequence[str]) -> tuple:
    """Return each feature's split thresholds, and the trees as arrays padded to a uniform depth.

    From a leaf down the threshold is infinite, so traversal always goes left. The final node holds
    the leaf's contribution to the forest's mean path length, normalised by the expected length.
    """
    height = int(nodes["depth"].max())
    tree_count = int(nodes["tree_id"].max()) + 1
    shape = (tree_count, 2 ** (height + 1))
    feature_indices = np.zeros(shape, np.intp)
    thresholds = np.full(shape, np.inf)
    path_lengths = np.zeros(shape)
    split_nodes = nodes[nodes["feature"].notna()]
    leaves = nodes[nodes["feature"].isna()]
    feature_indices[split_nodes["tree_id"], split_nodes["node_id"]] = split_nodes[
        "feature"
    ].map(list(features).index)
    thresholds[split_nodes["tree_id"], split_nodes["node_id"]] = split_nodes[
        "split_value"
    ]
    expected_length = float(average_path_length(nodes["sample_count"].max()))
    leaf_path_lengths = leaves["depth"] + average_path_length(
        leaves["sample_count"].to_numpy()
    )
    padded_leaf_ids = leaves["node_id"] * 2 ** (height - leaves["depth"])
    path_lengths[leaves["tree_id"], padded_leaf_ids] = (
        leaf_path_lengths / expected_length if expected_length else 1.0
    ) / tree_count
    bin_edges = [
        np.unique(thresholds[feature_indices == index])
        for index in range(len(features))
    ]
    return bin_edges, height, feature_indices, thresholds, path_lengths


def isolation_score(
    spark: SparkSession, nodes: pd.DataFrame, features: Sequence[str]
) -> Column:
    """Score each row with its segment's forest. Scores range from 0 to 1; higher is more anomalous."""
    forests = spark.sparkContext.broadcast(
        {
            segment: _to_full_tree_arrays(forest, features)
            for segment, forest in nodes.groupby(SEGMENT)
        }
    )

    def traverse_forest(
        points: np.ndarray, height: int, *tree_arrays: np.ndarray
    ) -> np.ndarray:
        values = points.ravel()
        row_offsets = np.arange(len(points)) * points.shape[1]
        total = np.zeros(len(points))
        for feature_indices, thresholds, path_lengths in zip(*tree_arrays):
            node_ids = np.ones(len(points), np.intp)
            for _ in range(height):
                node_ids = 2 * node_ids + (
                    values.take(row_offsets + feature_indices.take(node_ids))
                    > thresholds.take(node_ids)
                )
            total += path_lengths.take(node_ids)
        return total

    def traverse_deduplicated(
        points: np.ndarray, bin_edges: list[np.ndarray], *forest_args
    ) -> np.ndarray:
        # Rows on the same side of every split follow identical paths, so traverse once per group.
        group_ids = np.zeros(len(points), np.intp)
        for feature_edges, column in zip(bin_edges, points.T):
            group_ids = pd.factorize(
                group_ids * (len(feature_edges) + 1)
                + feature_edges.searchsorted(column)
            )[0]
        return traverse_forest(
            points[np.unique(group_ids, return_index=True)[1]], *forest_args
        )[group_ids]

    @F.pandas_udf("double")
    def relative_path_length(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for batch_group in batched(batches, _SCORING_BATCH_GROUP_SIZE):
            pdf = pd.concat(batch_group, ignore_index=True)
            points = pdf.drop(columns=SEGMENT).to_numpy(float)
            result = np.full(len(pdf), np.nan)
            for segment, row_indices in pdf.groupby(SEGMENT).indices.items():
                if segment in forests.value:
                    result[row_indices] = traverse_deduplicated(
                        points[row_indices], *forests.value[segment]
                    )
            yield pd.Series(result)

    return F.pow(2.0, -relative_path_length(F.struct(SEGMENT, *features)))

"""Test the generic operators against brute-force reference implementations."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskengine.operators.components import EDGES_PER_TASK, connected_components
from riskengine.operators.isolation_forest import ForestSpec, sample_tree_candidates
from riskengine.operators.joins import fits_broadcast, join_dimension, salted_join
from riskengine.operators.pagerank import pagerank
from riskengine.operators.quantiles import exact_quantiles
from riskengine.operators.ranking import top_n_per_key, with_cumulative_weight
from riskengine.operators.sampling import random_sample
from riskengine.operators.scaling import fit_scaling, standardize
from riskengine.sources.scratch import materialize, create_small_df
from tests.support.compare import assert_same_rows, values
from tests.support.shuffles import max_shuffle_rows


def skewed_facts(spark):
    """Return a skewed fact table where 50% of the rows have key 0 and 10% have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 3000 THEN 0 WHEN id >= 3600 THEN id END AS k"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_without_broadcast, how):
    fact_df = skewed_facts(spark_without_broadcast)
    dim_df = spark_without_broadcast.range(0, 6000, 2).selectExpr(
        "id AS k", "-id AS name"
    )
    salted_df = salted_join(fact_df, dim_df, ["k"], ["id"], how, rows_per_salt=100)
    assert_same_rows(salted_df, fact_df.join(dim_df, "k", how))


def test_salted_join_spreads_hot_key_across_partitions(spark_without_broadcast):
    session = spark_without_broadcast.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    keys_df = session.range(6000).toDF("k")
    joined_df = salted_join(
        skewed_facts(session), keys_df, ["k"], ["id"], rows_per_salt=50
    )
    assert (
        max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 6000 / 4
    )


def test_dimension_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    small_df, large_df = (
        materialize(session.range(size).toDF("k")) for size in (10, 100_000)
    )
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert (
        join_dimension(
            skewed_facts(session), large_df, ["k"], ["id"], "left_semi"
        ).count()
        == 5400
    )


def test_cumulative_weight_sums_preceding_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    cumulative_df = with_cumulative_weight(
        session.range(500), [F.desc("id")], F.col("id")
    )
    assert values(cumulative_df) == [
        (row_id, sum(range(row_id + 1, 500))) for row_id in range(500)
    ]


@pytest.mark.parametrize("cells_per_pass", [200_000, 150])
def test_exact_quantiles_match_numpy(spark, cells_per_pass):
    rng = np.random.default_rng(3)
    series = {
        "heavy tail": rng.lognormal(8, 4, 3000) * rng.choice([-1, 1], 3000),
        "narrow": 1e9 + rng.random(3000) * 1e-3,
        "mostly tied": np.concatenate(
            [np.full(2000, 0.4), 0.4 + rng.random(50) / 1000]
        ),
        "two": np.array([-1e200, 1e200]),
        "one": np.array([7.0]),
    }
    rows = [
        (name, value)
        for name in series
        for value in [*series[name].tolist(), None, np.nan]
    ]
    df = create_small_df(spark, [*rows, ("only null", None)], "name string, x double")
    probabilities = [0, 0.2, 0.6, 0.75, 0.987, 1]
    actual = exact_quantiles(df, "name", "x", probabilities, cells_per_pass)
    assert actual.keys() == series.keys()
    for name, samples in series.items():
        spread = np.abs(np.quantile(samples, probabilities) - np.median(samples))
        assert np.all(
            np.abs(actual[name] - np.quantile(samples, probabilities))
            <= 1e-9 * spread + 2e-7
        )


def test_sample_is_uniform_exactly_sized_and_independent_of_row_order(spark):
    df = spark.range(20_000)
    sampled_ids = values(random_sample(df, ["id"], 1000, seed=42), "id")
    assert len(set(sampled_ids)) == 1000
    assert all(
        60 < count < 140 for count in np.histogram(sampled_ids, 10, (0, 20_000))[0]
    )
    assert (
        values(random_sample(df.repartition(3), ["id"], 1000, seed=42), "id")
        == sampled_ids
    )
    assert values(random_sample(df, ["id"], 1000, seed=43), "id") != sampled_ids


def test_sample_below_size_cap_respects_fraction(spark):
    assert random_sample(spark.range(50), ["id"], 1000, seed=42).count() == 50
    assert (
        1800
        < random_sample(spark.range(20_000), ["id"], 50_000, 42, fraction=0.1).count()
        < 2200
    )


def test_standardize_scales_per_segment_and_maps_constants_to_zero(spark):
    rows = [
        ("a", 1.0, 0.1),
        ("a", 3.0, 0.1),
        ("b", 1e9, 0.1),
        ("b", 1e9 + 0.5, 0.1),
        ("c", 5.0, 2.0),
    ]
    df = create_small_df(spark, rows, "segment string, x double, constant double")
    scaled_df = standardize(df, ["x", "constant"], fit_scaling(df, ["x", "constant"]))
    assert values(scaled_df, "segment", "z_x", "z_constant") == [
        ("a", -1, 0),
        ("a", 1, 0),
        ("b", -1, 0),
        ("b", 1, 0),
        ("c", 0, 0),
    ]


@pytest.mark.parametrize("edges_per_task", [0, 20, EDGES_PER_TASK])
def test_connected_components_handles_chain_star_and_random_edges(
    spark, edges_per_task
):
    rng = Random(5)
    edges = [(node, node + 1) for node in range(300)] + [
        (1000, 1001 + n) for n in range(300)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)

    components_df = connected_components(
        create_small_df(spark, edges, "src bigint, dst bigint"), edges_per_task
    )
    members_df = components_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert values(members_df, "nodes") == sorted(
        map(sorted, set(map(frozenset, component_by_node.values())))
    )


def random_graph() -> dict:
    rng = Random(9)
    return {tuple(rng.sample(range(40), 2)): rng.randrange(1, 9) for _ in range(70)}


@pytest.mark.parametrize(
    "weights",
    [
        random_graph(),
        {(0, 1): 1, (1, 0): 3, (2, 0): 1, (2, 3): 1},
        {(0, 1): 1, (1, 2): 1, (2, 0): 1},
        {(node, node // 2): 1 for node in range(2, 1024)},
        {(0, 1): 1},
    ],
    ids=["random", "closed pair", "even cycle", "deep tree", "one edge"],
)
def test_pagerank_matches_linear_system_solution(spark, weights):
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    out_weights = adjacency.sum(axis=1)
    in_weights = adjacency.sum(axis=0)
    adjacency[out_weights == 0] = 1
    transition = adjacency / adjacency.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition.T, np.full(len(nodes), 0.15 / len(nodes))
    )

    edges_df = create_small_df(
        spark,
        [(*edge, n) for edge, n in weights.items()],
        "src int, dst int, weight bigint",
    )
    ranks = values(pagerank(edges_df), "node", "out_weight", "in_weight", "score")
    assert [row[:3] for row in ranks] == list(zip(nodes, out_weights, in_weights))
    assert [row[3] for row in ranks] == pytest.approx(expected, abs=1e-9)


def test_tree_sample_overlap_matches_independent_sampling_on_large_table(spark):
    df = spark.range(200_000).selectExpr("id", "'all' AS segment")
    candidates_df = sample_tree_candidates(
        df, ["id"], {"all": 200_000}, ForestSpec(seed=42)
    )
    samples_df = materialize(
        top_n_per_key(candidates_df, ["tree_id"], [F.asc("draw")], 256, "place")
    )
    assert values(samples_df.groupBy("tree_id").agg(F.count_distinct("id"))) == [
        (n, 256) for n in range(100)
    ]
    expected = 200_000 * (1 - (1 - 256 / 200_000) ** 100)
    assert samples_df.select("id").distinct().count() == pytest.approx(
        expected, abs=150
    )


def test_hot_key_detection_does_not_evaluate_join_input(spark_without_broadcast):
    source_df = skewed_facts(spark_without_broadcast)
    fail_on_eval_df = source_df.filter(
        F.raise_error(F.col("id").cast("string")).isNull()
    )
    dim_df = spark_without_broadcast.range(9).selectExpr("id AS k", "-id AS name")
    assert join_dimension(
        fail_on_eval_df, dim_df, ["k"], ["id"], counted_in=source_df
    ).columns == ["id", "k", "name"]


@pytest.mark.parametrize("words", [1, 2**19])
def test_semi_join_with_many_keys_avoids_shuffling_fact_table(
    spark, monkeypatch, words
):
    monkeypatch.setattr("riskengine.operators.joins.SIEVE_WORDS", words, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    fact_df = session.range(100_000).selectExpr("id", "nullif(id % 100, 4) AS k")
    keys_df = materialize(session.range(0, 20_000, 2).selectExpr("nullif(id, 6) AS k"))
    matched_df = join_dimension(fact_df, keys_df, ["k"], ["id"], "left_semi")
    assert not fits_broadcast(keys_df) and max_shuffle_rows(matched_df) <= 10_000
    assert_same_rows(matched_df, fact_df.filter("k % 2 = 0 AND k != 6"))

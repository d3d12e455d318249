"""Round-trip detection: funds that leave an account and return through other accounts within days.

A naive traversal would cross join a clearing account's incoming and outgoing transfers. Instead,
each cycle is found from its highest-degree account, the *hub*. Paths are extended from the hub
forwards and backwards in time, and a cycle is detected where two meet. A path never visits an
account with a higher degree than its hub.

A backward path is a forward path over reversed edges with negated times; `way` holds the direction.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.functions.clock import DAY
from riskengine.functions.numbers import deterministic_uniform
from riskengine.operators.joins import join_dimension
from riskengine.sources.scratch import ScratchScope, materialize

MAX_HOPS = 5
MAX_DAYS = 7

FORWARD, BACKWARD = 1, -1

_EDGES_PER_BUCKET = 16


def round_trip_accounts(
    transfers: DataFrame, max_hops: int = MAX_HOPS, max_days: int = MAX_DAYS
) -> DataFrame:
    """Return the accounts that start a cycle of risk-flagged transfers with strictly increasing times."""
    with ScratchScope(transfers.sparkSession) as scope:
        return scope.keep(
            _find_round_trips(
                materialize(_build_edges(transfers)), max_hops, max_days * DAY
            )
        )


def _find_round_trips(edges: DataFrame, max_hops: int, max_seconds: int) -> DataFrame:
    paths = [
        edges.filter("next_rank <= rank").selectExpr(
            "way",
            "node AS hub",
            "rank AS hub_rank",
            "next AS node",
            "next_rank AS rank",
            "time AS left_hub",
            "time AS reached",
            "1 AS hops",
        )
    ]
    for hops in range(2, max_hops + 1):
        extended_paths = _extend_paths(
            paths[-1], edges, max_seconds, closing=hops == max_hops
        )
        paths.append(materialize(extended_paths.withColumn("hops", F.lit(hops))))
    all_paths = reduce(DataFrame.unionByName, paths)
    hub_cycles = all_paths.filter(_is_closed()).selectExpr(
        "node", "hops", "-reached AS departed", "-left_hub AS returned"
    )
    return (
        hub_cycles.unionByName(
            _find_trips_through_hubs(all_paths, max_hops, max_seconds)
        )
        .groupBy(F.col("node").alias("account_id"))
        .agg(
            F.min("hops").alias("fewest_hops"),
            F.timestamp_seconds(F.min("departed")).alias("first_departure"),
            F.timestamp_seconds(F.min("returned")).alias("first_return"),
        )
    )


def _is_closed() -> Column:
    """Match backward paths that end at their hub, which hold the earliest return for each departure."""
    return (F.col("way") == BACKWARD) & (F.col("node") == F.col("hub"))


def _build_edges(transfers: DataFrame) -> DataFrame:
    """Build forward and backward edges, with degree ranks, between accounts that both send and receive."""
    edges = materialize(
        transfers.filter("risk_flag AND account != account_1")
        .select("account", "account_1", F.unix_seconds("ts").alias("time"))
        .distinct()
    )
    ranks = materialize(
        edges.select(F.posexplode(F.array("account", "account_1")).alias("end", "node"))
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            (F.min("end") < F.max("end")).alias("passes_on"),
        )
        .filter("passes_on")
        .select(
            "node",
            (F.col("degree") + deterministic_uniform(policy.SEED, "node")).alias(
                "rank"
            ),
        )
    )
    salt_cols = edges.columns
    edges = join_dimension(
        edges, ranks.toDF("account", "rank_0"), ["account"], salt_cols, "inner"
    )
    edges = join_dimension(
        edges, ranks.toDF("account_1", "rank_1"), ["account_1"], salt_cols, "inner"
    )
    return edges.selectExpr(f"""stack(2,
            {FORWARD}, account, rank_0, account_1, rank_1, time,
            {BACKWARD}, account_1, rank_1, account, rank_0, -time
        ) AS (way, node, rank, next, next_rank, time)""")


def _extend_paths(
    paths: DataFrame, edges: DataFrame, max_seconds: int, closing: bool
) -> DataFrame:
    """Extend the paths by one hop, keeping the latest hub departure for each final edge.

    Only one path from a hub to an account is optimal at any time, so paths reduce to disjoint
    intervals and each edge extends at most one of them. The range join is bucketed by time: days
    for low-degree accounts, down to minutes for high-degree ones. This spreads a hot account over
    many tasks and limits non-matching pairs. With `closing`, only edges back to the hub are joined.
    """
    bucket_width = F.least(
        F.greatest(F.floor(max_seconds * _EDGES_PER_BUCKET / F.col("rank")), F.lit(60)),
        F.lit(DAY),
    )
    join_keys = ["way", "node", "slot"]
    if closing:
        join_keys.append("hub")
        paths = paths.filter(F.col("way") == BACKWARD)
        edges = edges.filter(F.col("way") == BACKWARD).withColumn("hub", F.col("next"))
    arrival_window = Window.partitionBy("way", "hub", "node").orderBy(
        "reached", "left_hub"
    )
    next_arrival = F.lead("reached").over(arrival_window)
    buckets = F.sequence(
        F.floor(F.col("reached") / bucket_width), F.floor(F.col("until") / bucket_width)
    )
    intervals = (
        paths.filter("node != hub")
        .withColumns(
            {"left_hub": F.max("left_hub").over(arrival_window), "until": next_arrival}
        )
        .withColumn("until", F.least("until", F.col("left_hub") + max_seconds))
        .filter("until > reached")
        .withColumn("slot", F.explode(buckets))
        .drop("rank")
    )
    next_hop_cols = (
        F.col("next").alias("node"),
        F.col("next_rank").alias("rank"),
        F.col("time").alias("reached"),
    )
    return (
        intervals.join(
            edges.withColumn("slot", F.floor(F.col("time") / bucket_width)), join_keys
        )
        .filter("time > reached AND time <= until AND next_rank <= hub_rank")
        .groupBy("way", "hub", "hub_rank", *next_hop_cols)
        .agg(F.max("left_hub").alias("left_hub"))
    )


def _find_trips_through_hubs(
    paths: DataFrame, max_hops: int, max_seconds: int
) -> DataFrame:
    """Match each path into a hub with the earliest return, per hop count, that leaves the hub later."""
    is_inbound = F.col("way") == BACKWARD
    later_departures_window = (
        Window.partitionBy("hub", "node")
        .orderBy((F.col("way") * F.col("left_hub")).desc(), "way")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    earliest_returns = [
        F.min(F.when(~is_inbound & (F.col("hops") == hops), F.col("reached"))).over(
            later_departures_window
        )
        for hops in range(1, max_hops)
    ]
    return (
        paths.filter("node != hub")
        .withColumn("returns", F.array(*earliest_returns))
        .filter(is_inbound)
        .selectExpr(
            "node",
            "hops",
            "-reached AS departed",
            "posexplode(returns) AS (at, returned)",
        )
        .selectExpr("node", "hops + at + 1 AS hops", "departed", "returned")
        .filter(
            (F.col("hops") <= max_hops)
            & (F.col("returned") - F.col("departed") <= max_seconds)
        )
    )

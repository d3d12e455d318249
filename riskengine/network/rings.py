"""Graph analysis of confirmed laundering: account rings and the banks that route the funds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.operators.components import connected_components
from riskengine.operators.joins import join_dimension
from riskengine.operators.pagerank import pagerank
from riskengine.sources.scratch import materialize


def _build_laundering_edges(
    transfers: DataFrame, sender_col: str, receiver_col: str
) -> DataFrame:
    """Aggregate laundering transfers into directed edges, excluding self-loops and null endpoints."""
    return materialize(
        transfers.filter(
            (F.col("is_laundering") == 1) & (F.col(sender_col) != F.col(receiver_col))
        )
        .groupBy(F.col(sender_col).alias("src"), F.col(receiver_col).alias("dst"))
        .agg(F.count("*").alias("weight"), F.sum("amount_paid").alias("amount"))
    )


def laundering_rings(transfers: DataFrame) -> DataFrame:
    """Return each account involved in laundering, with its ring (connected component) and ring totals."""
    edges = _build_laundering_edges(transfers, "account", "account_1")
    outgoing_totals = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("transfers"), F.sum("amount").alias("amount")
    )
    members = materialize(
        connected_components(edges.select("src", "dst")).join(
            outgoing_totals, "node", "left"
        )
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_accounts"),
        F.sum("transfers").alias("ring_transfers"),
        F.sum("amount").alias("ring_amount"),
    )
    accounts = members.select(F.col("node").alias("account_id"), "component")
    return join_dimension(accounts, rings, ["component"], ["account_id"]).drop(
        "component"
    )


def bank_routing_rank(transfers: DataFrame) -> DataFrame:
    """Compute each bank's PageRank in the graph of interbank laundering transfers."""
    return pagerank(
        _build_laundering_edges(transfers, "from_bank", "to_bank")
    ).selectExpr(
        "node AS bank_id",
        "out_weight AS sent_count",
        "in_weight AS received_count",
        "score AS routing_score",
    )

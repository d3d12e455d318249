"""Trace the lineage of findings through replies, scores and silver rows to the raw ingested records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.functions.numbers import is_true
from riskengine.gold.senders import (
    ANALYST_COLUMN_NAMES,
    TRANSFER_KEY,
    to_sender_history,
)
from riskengine.operators.joins import join_dimension, narrowed
from riskengine.operators.ranking import ascending, deduplicate_by_key
from riskengine.silver import transactions
from riskengine.sources.scratch import materialize

_LINEAGE_COLUMNS = ("data_source", "job_version")


def findings_trail(
    findings: DataFrame, scored: DataFrame, silver: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return one row per finding, with its transfer's labels and the raw record kept by silver deduplication.

    `resent_after_assessment` marks findings whose transfer was re-ingested after the assessment.
    """
    join_keys = list(TRANSFER_KEY)
    analyst_to_silver = {new: old for old, new in ANALYST_COLUMN_NAMES.items()}
    finding_keys = (
        findings.select(join_keys).distinct().withColumnsRenamed(analyst_to_silver)
    )
    raw_records = materialize(
        narrowed(
            transactions.get_valid_records(raw, *_LINEAGE_COLUMNS),
            finding_keys,
            transactions.KEY,
        )
    )
    raw_records = materialize(
        join_dimension(
            raw_records,
            finding_keys,
            transactions.KEY,
            raw_records.columns,
            "left_semi",
        )
    )
    ingestion_stats = raw_records.groupBy(*transactions.KEY).agg(
        F.count("*").alias("copy_count"),
        F.min("ingestion_timestamp").alias("first_ingested_at"),
    )
    deduplicated = (
        deduplicate_by_key(
            raw_records,
            transactions.KEY,
            [*transactions.deduplication_order(), *ascending(*_LINEAGE_COLUMNS)],
        )
        .withColumnsRenamed(
            {"is_laundering": "source_label", "ingestion_timestamp": "kept_ingested_at"}
        )
        .join(ingestion_stats, list(transactions.KEY))
    )
    is_resent = F.col("kept_ingested_at") > F.greatest(
        "assessed_at", "first_ingested_at"
    )
    labels = to_sender_history(silver).select(
        *join_keys, F.col("is_fraud").alias("is_laundering")
    )
    return (
        findings.join(
            narrowed(scored.select(*join_keys, "rule_flag"), findings, join_keys),
            join_keys,
            "left",
        )
        .join(narrowed(labels, findings, join_keys), join_keys, "left")
        .join(deduplicated.withColumnsRenamed(ANALYST_COLUMN_NAMES), join_keys, "left")
        .select(
            "run_date",
            *join_keys,
            "reply_id",
            "assessed_at",
            "anomaly_score",
            "rule_flag",
            "is_laundering",
            "source_label",
            "copy_count",
            "first_ingested_at",
            "kept_ingested_at",
            *_LINEAGE_COLUMNS,
            is_true(is_resent).alias("resent_after_assessment"),
        )
    )

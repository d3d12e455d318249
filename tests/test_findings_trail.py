"""Verify that findings joins shuffle only the matching transfers. The assessor reply is synthetic."""

import json

from pyspark.sql import functions as F

from riskengine.gold.senders import to_sender_history
from riskengine.investigation.findings import Assessments
from riskengine.investigation.trail import findings_trail
from riskengine.sources.scratch import materialize
from tests.support.compare import values
from tests.support.rows import at, create_feed_df, silver_transfers, transfer
from tests.support.shuffles import max_shuffle_rows


def test_transfers_without_a_finding_are_not_shuffled(spark_without_broadcast):
    spark = spark_without_broadcast
    rows = [transfer(hour) for hour in (7, *range(500))]
    payload = {
        "risk_level": "LOW",
        "confidence": 1,
        "regulatory_flag": "CLEAR",
        "recommended_action": "CLEAR",
    }
    reply = transfer(
        reply_id=1, assessed_at=at(40), ts=at(7), reply_text=json.dumps(payload)
    )
    silver_df = silver_transfers(spark, rows)
    scored_df = to_sender_history(silver_df).withColumns(
        {"anomaly_score": F.lit(5.0), "rule_flag": F.lit(1)}
    )

    findings_df = Assessments(
        create_feed_df(spark, "assessor_replies", [reply]), scored_df
    ).findings
    assert max_shuffle_rows(findings_df) < 10
    stored_df = materialize(findings_df.drop("rule_flag"))
    trail_df = findings_trail(
        stored_df, scored_df, silver_df, create_feed_df(spark, "raw_transactions", rows)
    )
    assert max_shuffle_rows(trail_df) < 10
    assert values(trail_df, "txn_time", "copy_count", "rule_flag", "is_laundering") == [
        (at(7), 2, 1, 0)
    ]

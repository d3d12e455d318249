"""Parse an external assessor's free-form replies into findings, then store and summarize them."""

from collections.abc import Iterable
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskengine.functions.clock import utc_date
from riskengine.functions.labels import first_match
from riskengine.functions.numbers import count_ones, is_true, sum_or_zero
from riskengine.gold.market import with_market_context
from riskengine.gold.senders import ANALYST_COLUMN_NAMES, TRANSFER_KEY
from riskengine.operators.joins import join_dimension, narrowed
from riskengine.operators.ranking import deduplicate_by_key
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.landing import distinct_dates
from riskengine.sources.scratch import materialize
from riskengine.sources.upsert import PartitionedTable

FINDINGS_TABLE = "risk_findings"

# Columns that link a stored finding to its source reply.
REPLY_AUDIT_COLUMNS = ("reply_id", "assessed_at")

# Allowed values for each categorical field in a reply.
ALLOWED_ANSWERS = {
    "risk_level": ("HIGH", "MEDIUM", "LOW"),
    "regulatory_flag": ("POTENTIAL_LAYERING", "STRUCTURING", "CLEAR"),
    "recommended_action": ("FILE_SAR", "FREEZE", "MONITOR", "CLEAR"),
}
CONFIDENCE_BANDS = {"HIGH": 0.85, "MEDIUM": 0.60}

_REPLY_SCHEMA = """
    risk_level string, confidence double, regulatory_flag string, recommended_action string,
    reasoning string"""


def _extract_json_object(text: Column) -> Column:
    """Parse the text from the first `{` to the last `}`; return null unless it is exactly one JSON object.

    `from_json` ignores trailing content, so the text is wrapped in an envelope whose sentinel field
    is only parsed if nothing follows the object. Trailing text that looks like more fields would be
    accepted as part of the envelope, so the text must also parse as the only element of an array.
    """
    json_text = F.regexp_extract(text, r"(?s)^[^{]*+(\{.*\})", 1)
    envelope = F.from_json(
        F.concat(F.lit('{"reply":'), json_text, F.lit(',"closed":true}')),
        f"reply struct<{_REPLY_SCHEMA}>, closed boolean",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    is_single_object = (
        F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]"))) == 1
    )
    return F.when(is_single_object & envelope["closed"], envelope["reply"])


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse logged replies into columns, setting `reason` on those that fail validation."""
    reply = F.col("reply")
    rejection_rules = [
        (reply.isNull(), "not_json"),
        *(
            (~is_true(reply[name].isin(*allowed)), f"bad_{name}")
            for name, allowed in ALLOWED_ANSWERS.items()
        ),
        (~is_true(reply["confidence"].between(0, 1)), "bad_confidence"),
    ]
    return (
        replies.withColumnsRenamed(ANALYST_COLUMN_NAMES)
        .withColumn("reply", _extract_json_object(F.col("reply_text")))
        .select(
            "reply_id",
            "assessed_at",
            *TRANSFER_KEY,
            "reply_text",
            utc_date("assessed_at").alias("run_date"),
            *(reply[name].alias(name) for name in ALLOWED_ANSWERS),
            reply["confidence"].alias("ai_confidence"),
            reply["reasoning"].alias("reasoning_summary"),
            first_match(rejection_rules).alias("reason"),
        )
    )


class Assessments:
    """Assessor replies, parsed once and joined to `transfers`, which must be unique by transfer key."""

    def __init__(self, replies: DataFrame, transfers: DataFrame):
        self._replies = materialize(parse_replies(replies))
        self._valid = self._replies.filter("reason IS NULL")
        self._transfers = transfers

    @cached_property
    def run_dates(self) -> list[date]:
        return distinct_dates(self._replies, "run_date")

    @cached_property
    def findings(self) -> DataFrame:
        """The latest valid reply per run date and transfer, inner-joined to the transfer's columns."""
        newest_first = [F.desc("assessed_at"), F.desc("reply_id")]
        latest_replies = deduplicate_by_key(
            self._valid, ["run_date", *TRANSFER_KEY], newest_first
        )
        candidate_transfers = narrowed(self._transfers, self._valid, TRANSFER_KEY)
        return latest_replies.drop("reply_text", "reason").join(
            candidate_transfers, list(TRANSFER_KEY)
        )

    def rejected(self, stored_findings: DataFrame) -> DataFrame:
        """Return the distinct replies that are invalid or match no transfer, with a rejection reason."""
        matched_keys = stored_findings.select(*TRANSFER_KEY).distinct()
        unmatched = join_dimension(
            self._valid, matched_keys, TRANSFER_KEY, ["reply_id"], "left_anti"
        )
        return (
            self._replies.filter("reason IS NOT NULL")
            .unionByName(unmatched.withColumn("reason", F.lit("unknown_transfer")))
            .select(
                "run_date",
                "reply_id",
                "assessed_at",
                *TRANSFER_KEY,
                "reply_text",
                "reason",
            )
            .distinct()
        )


def build_findings_table(scored_findings: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add market context for the transaction date and select the findings table's columns."""
    dated_findings = scored_findings.withColumn(
        "transaction_date", utc_date("txn_time")
    )
    return with_market_context(dated_findings, stocks).select(
        "run_date",
        *TRANSFER_KEY,
        F.col("payment_format").alias("transaction_type"),
        "anomaly_score",
        *ALLOWED_ANSWERS,
        F.col("is_market_stress_day").alias("market_stress_day"),
        "ai_confidence",
        "reasoning_summary",
        *REPLY_AUDIT_COLUMNS,
    )


def store_findings(
    replies: DataFrame,
    scored: DataFrame,
    stocks: DataFrame,
    lake: Lakehouse,
    built_from: Iterable[str] = (),
) -> DataFrame:
    """Overwrite the findings and quarantine partitions for the replies' run dates; return the findings table."""
    assessments = Assessments(replies, scored)
    run_dates = assessments.run_dates
    findings = materialize(build_findings_table(assessments.findings, stocks))
    PartitionedTable(lake, "quarantined_replies", "run_date").overwrite(
        assessments.rejected(findings), run_dates
    )
    PartitionedTable(lake, FINDINGS_TABLE, "run_date").overwrite(
        findings, run_dates, built_from
    )
    return lake[FINDINGS_TABLE]


def summarize_daily_findings(findings: DataFrame) -> DataFrame:
    """Summarize recommended SAR filings and freezes, and regulatory flags, per run date."""
    action = F.col("recommended_action")
    flag = F.col("regulatory_flag")
    is_sar = action == "FILE_SAR"
    return findings.groupBy("run_date").agg(
        F.count("*").alias("finding_count"),
        F.count_if(is_sar).alias("sar_count"),
        F.count_if(action == "FREEZE").alias("freeze_count"),
        F.count_distinct(F.when(is_sar, F.col("account_id"))).alias("sar_accounts"),
        sum_or_zero(F.when(is_sar, F.col("amount"))).alias("sar_amount"),
        F.count_if(flag == "POTENTIAL_LAYERING").alias("layering_count"),
        F.count_if(flag == "STRUCTURING").alias("structuring_count"),
        F.count_if(flag == "CLEAR").alias("clear_count"),
        F.avg("ai_confidence").alias("avg_confidence"),
    )


def latest_per_transfer(findings: DataFrame) -> DataFrame:
    return deduplicate_by_key(findings, TRANSFER_KEY, [F.desc("run_date")])


def evaluate_against_labels(labelled_findings: DataFrame) -> DataFrame:
    """Compute precision and recall against `is_fraud` labels, using the latest finding per transfer."""
    band_rules = (
        (F.col("ai_confidence") >= threshold, band)
        for band, threshold in CONFIDENCE_BANDS.items()
    )
    confirmed_count = F.col("confirmed_count")
    return (
        latest_per_transfer(labelled_findings)
        .groupBy("risk_level", first_match(band_rules, "LOW").alias("confidence_band"))
        .agg(
            F.count("*").alias("finding_count"),
            count_ones("is_fraud").alias("confirmed_count"),
        )
        .withColumns(
            {
                "precision_rate": confirmed_count / F.col("finding_count"),
                "recall_rate": F.try_divide(
                    confirmed_count, F.sum(confirmed_count).over(Window.partitionBy())
                ),
            }
        )
    )


def confidence_histogram(findings: DataFrame) -> DataFrame:
    """Aggregate findings by regulatory flag and confidence bin of width 0.1; the last bin includes 1.0."""
    bin_index = F.least(F.floor(F.col("ai_confidence") * 10), F.lit(9))
    return findings.groupBy(
        "regulatory_flag", (bin_index / 10).alias("confidence_from")
    ).agg(F.count("*").alias("finding_count"), F.sum("amount").alias("total_amount"))

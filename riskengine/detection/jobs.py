"""Detection jobs. Each reads silver tables and scores from `lake`, falling back to the feeds in `data_dir`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskengine import policy
from riskengine.detection import alerts, context, rules, samples, transfers, wallets
from riskengine.detection.model import is_alert
from riskengine.gold.activity import corridor_totals
from riskengine.gold.senders import TRANSFER_KEY, aml_risk_indicators
from riskengine.gold.wallets import DISCREPANCY_KEY
from riskengine.operators.scaling import SEGMENT
from riskengine.plans.tables import QUEUE, SCORES, TableSpec, Tables
from riskengine.reports.serving import serve_report
from riskengine.silver.tables import TRANSFERS
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.landing import CSV
from riskengine.sources.scratch import materialize_all

_DISCREPANCY_TABLE = "balance_discrepancy_summary"
_SCORE_COLUMNS = (
    "is_fraud",
    "raw_score",
    "anomaly_score",
    "ml_flag",
    "rule_flag",
    "confidence_tier",
    "score_band",
)


def scoring_input(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Enrich each transfer with its corridor's laundering metrics and its sender's queue priority."""
    tables = Tables(spark, data_dir, lake)
    silver = tables.stored(TRANSFERS)
    corridor_stats, queue = materialize_all(
        context.corridor_records(corridor_totals(silver)), tables[QUEUE]
    )
    df = context.prepare_detector_input(aml_risk_indicators(silver))
    return context.with_queue_priority(
        context.with_corridor_risk(df, corridor_stats), queue, silver
    )


def scaled_features(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the eight standardized model features for each transfer."""
    return transfers.scaled_features(Tables(spark, data_dir, lake).stored(TRANSFERS))


def aml_rule_flags(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Flag violations of the three compliance rules for each transfer."""
    flagged = transfers.apply_rules(Tables(spark, data_dir, lake).stored(TRANSFERS))
    return flagged.select(*TRANSFER_KEY, *rules.RULE_FLAGS)


def rule_quality(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compute precision and recall of the compliance rules against the laundering labels."""
    return rules.evaluate_rules(
        transfers.apply_rules(Tables(spark, data_dir, lake).stored(TRANSFERS))
    )


def anomaly_model_fit(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    contamination: float = policy.CONTAMINATION,
) -> DataFrame:
    """Fit and save the anomaly model, and return its tree nodes for auditing."""
    detector = transfers.fit_detector(
        Tables(spark, data_dir, lake).stored(TRANSFERS), contamination
    )
    detector.save(lake or Lakehouse.temporary(spark))
    return detector.model.trees(spark).drop(SEGMENT)


def detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    contamination: float = policy.CONTAMINATION,
) -> DataFrame:
    """Assign each transfer a score, tier and band, and save the result for the investigation jobs."""
    scored = Tables(spark, data_dir, lake).rebuild(SCORES, contamination=contamination)
    return scored.select(*TRANSFER_KEY, *_SCORE_COLUMNS)


def detect_anomalies_by_format(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    contamination: float = policy.CONTAMINATION,
) -> DataFrame:
    """Score each transfer relative to others with the same payment format."""
    silver = Tables(spark, data_dir, lake).stored(TRANSFERS)
    result = transfers.detect(silver, contamination, policy.PAYMENT_FORMATS)
    return result.scored.select(*TRANSFER_KEY, "payment_format", *_SCORE_COLUMNS)


def contamination_sweep(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compare alert volume, precision and recall across four contamination levels."""
    return alerts.contamination_sweep(Tables(spark, data_dir, lake)[SCORES])


def detection_summary(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return a one-row summary of the detection run for the executive briefing."""
    return serve_report(Tables(spark, data_dir, lake), "detection_summary")


def anomaly_score_trend(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return daily score and alert metrics with the market stress flag."""
    return serve_report(Tables(spark, data_dir, lake), "anomaly_score_trend")


def stress_score_comparison(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Compare scores and alert rates between market stress days and non-stress days."""
    return alerts.compare_stress_days(anomaly_score_trend(spark, data_dir, lake))


def top_alerts(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return the top 20 alerts by anomaly score."""
    return alerts.top_alerts(Tables(spark, data_dir, lake)[SCORES])


def alert_search_export(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    text: str = "CORP",
    tier: str | None = None,
    banks: Sequence[str] = (),
    currencies: Sequence[str] = ("US Dollar", "Euro"),
    payment_format: str | None = None,
) -> DataFrame:
    """Search and paginate alerts, and export all matches as CSV to `exports/alerts`."""
    alert_filter = alerts.AlertFilter(text, tier, banks, currencies, payment_format)
    matching_alerts = alerts.search(Tables(spark, data_dir, lake)[SCORES], alert_filter)
    export_path = (lake or Lakehouse.temporary(spark)).home / "exports" / "alerts"
    matching_alerts.write.options(**CSV.options).csv(export_path.uri, mode="overwrite")
    return matching_alerts


def format_alert_page(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    payment_format: str = policy.WIRE,
    page: int = 2,
    contamination: float = policy.CONTAMINATION,
    text: str = "",
    tier: str | None = None,
    banks: Sequence[str] = (),
    currencies: Sequence[str] = (),
) -> DataFrame:
    """Return one page of alerts detected within a payment format, or within each format for `All`.

    Alerts are persisted, so later page requests and searches do not rerun detection.
    """
    if payment_format not in ("All", *policy.PAYMENT_FORMATS):
        raise ValueError(
            f"the payment format must be All or one of {policy.PAYMENT_FORMATS}"
        )
    formats = (
        list(policy.PAYMENT_FORMATS) if payment_format == "All" else [payment_format]
    )
    tables = Tables.storing(spark, data_dir, lake)
    table_name = f"alerts_{payment_format.lower().replace(' ', '_')}"
    if not tables.is_current(table_name, contamination=contamination):
        table_spec = TableSpec(transfers.format_alerts, (TRANSFERS, QUEUE))
        tables.rebuild(
            table_name, table_spec, contamination=contamination, formats=formats
        )
    return alerts.get_alert_page(
        tables.lake[table_name], alerts.AlertFilter(text, tier, banks, currencies), page
    )


def stratified_sample(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Return all laundering transfers plus a random 10% (up to 50,000) of normal transfers."""
    df = aml_risk_indicators(Tables(spark, data_dir, lake)[TRANSFERS])
    df = df.select(*TRANSFER_KEY, "to_bank", "payment_format", "is_fraud")
    return samples.sample_for_review(df, TRANSFER_KEY, samples.NORMAL_SAMPLE_FRACTION)


def balance_detect_anomalies(
    spark: SparkSession,
    data_dir: str,
    lake: Lakehouse | None = None,
    contamination: float = policy.CONTAMINATION,
) -> DataFrame:
    """Assign scores and tiers to unreconciled mobile-money transfers, and save the resulting alerts."""
    scored = wallets.detect(
        Tables(spark, data_dir, lake)[_DISCREPANCY_TABLE], contamination
    )
    lake = lake or Lakehouse.temporary(spark)
    lake.replace(
        "balance_alerts", scored.filter(is_alert()), built_from=[_DISCREPANCY_TABLE]
    )
    return scored


def balance_random_sample(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Sample unreconciled mobile-money transfers: all fraud rows plus 50,000 random normal rows."""
    df = Tables(spark, data_dir, lake)[_DISCREPANCY_TABLE]
    df = df.select(*DISCREPANCY_KEY, "txn_type", "balance_gap", "is_fraud")
    return samples.sample_for_review(df, DISCREPANCY_KEY)


def approx_balance_thresholds(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Estimate the mobile-money rule's percentile thresholds in a single pass."""
    return wallets.approximate_rule_percentiles(
        Tables(spark, data_dir, lake)[_DISCREPANCY_TABLE]
    )

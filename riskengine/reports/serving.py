"""Registry of named reports for dashboards and briefings, built from silver and downstream tables."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.detection import alerts
from riskengine.functions.numbers import sum_or_zero
from riskengine.investigation import cases
from riskengine.parallel import run_concurrently
from riskengine.plans.tables import QUEUE, SCORES, Tables
from riskengine.reports import markets, overview
from riskengine.silver.tables import STOCKS, TRANSFERS
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import create_small_df


class ReportSpec(NamedTuple):
    """A report definition.

    `control` is the column summed to get the control total for reconciliation. `model_flags` is an
    optional SQL expression that counts model alerts.
    """

    build: Callable[..., DataFrame]
    sources: tuple[str, ...]
    control: str
    model_flags: str | None = None


def _dashboard_totals(fraud_rates: DataFrame, risky_accounts: DataFrame) -> DataFrame:
    return overview.dashboard_totals(
        fraud_rates, overview.top_risk_accounts(risky_accounts)
    )


_RATES = "fraud_rate_by_type"
_RISKY = "high_risk_accounts"
_MARKET = "transaction_market_context"

REPORTS = {
    "dashboard_totals": ReportSpec(
        _dashboard_totals, (_RATES, _RISKY), "total_transactions"
    ),
    "typology_breakdown": ReportSpec(
        overview.typology_breakdown, (_RATES,), "laundering_count"
    ),
    "top_risk_accounts": ReportSpec(
        overview.top_risk_accounts, (_RISKY,), "indicator_count"
    ),
    "top_value_transactions": ReportSpec(
        overview.top_value_transactions, (TRANSFERS,), "amount_paid"
    ),
    "peak_hours": ReportSpec(
        overview.peak_hours, ("hourly_pattern_analysis",), "laundering_count"
    ),
    "portfolio_summary": ReportSpec(
        overview.portfolio_summary, (QUEUE,), "total_exposure_usd"
    ),
    "peer_ranking": ReportSpec(cases.peer_ranking, (QUEUE,), "total_amount"),
    "hottest_corridors": ReportSpec(
        overview.hottest_corridors, ("cross_bank_flow",), "transaction_count"
    ),
    "entity_risk_distribution": ReportSpec(
        overview.entity_risk_distribution,
        ("entity_laundering_profile",),
        "total_volume",
    ),
    "stress_uplift": ReportSpec(markets.stress_uplift, (_MARKET,), "stress_days"),
    "recent_market_context": ReportSpec(
        markets.recent_days, (_MARKET,), "laundering_count"
    ),
    "ticker_summary": ReportSpec(markets.ticker_summary, (STOCKS,), "trading_days"),
    "detection_summary": ReportSpec(
        alerts.summary, (SCORES,), "rule_count", "high_count + ml_only_count"
    ),
    "anomaly_score_trend": ReportSpec(
        alerts.daily_trend, (SCORES, STOCKS), "rule_rows"
    ),
    "account_evidence": ReportSpec(cases.evidence, (SCORES,), "rule_count", "ml_count"),
}


def serve_report(tables: Lakehouse | Tables, name: str) -> DataFrame:
    """Return all rows of the named report. Given a `Lakehouse`, only persisted tables are read."""
    spec = REPORTS[name]
    return spec.build(*(tables[source] for source in spec.sources))


def control_totals(lake: Lakehouse) -> DataFrame:
    """Compute each report's row count, control total and model alert count for reconciliation."""

    def compute_totals(name: str, spec: ReportSpec) -> tuple:
        model_flag_count = (
            sum_or_zero(F.expr(spec.model_flags)) if spec.model_flags else F.lit(None)
        )
        control_total = sum_or_zero(spec.control).cast("double")
        return (
            name,
            *serve_report(lake, name)
            .agg(F.count("*"), control_total, model_flag_count)
            .first(),
        )

    rows = run_concurrently(
        lake.spark, [partial(compute_totals, *entry) for entry in REPORTS.items()]
    )
    schema = (
        "report_name string, row_count bigint, control_total double, model_flags bigint"
    )
    return create_small_df(lake.spark, rows, schema)

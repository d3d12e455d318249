"""Rebuild the gold tables from the stored silver tables."""

import logging
import time
from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskengine.gold import activity, market, queue, senders
from riskengine.parallel import run_concurrently
from riskengine.plans.audit import FAILED, OK, AuditLog, Step
from riskengine.silver.tables import ACCOUNTS, STOCKS, TRANSFERS
from riskengine.sources.lakehouse import Lakehouse

log = logging.getLogger(__name__)


class GoldModel(NamedTuple):
    build: Callable[..., DataFrame]
    sources: tuple[str, ...]


GOLD_MODELS = {
    "daily_transaction_summary": GoldModel(
        activity.daily_transaction_summary, (TRANSFERS,)
    ),
    "hourly_pattern_analysis": GoldModel(
        activity.hourly_pattern_analysis, (TRANSFERS,)
    ),
    "fraud_rate_by_type": GoldModel(activity.fraud_rate_by_type, (TRANSFERS,)),
    "entity_laundering_profile": GoldModel(
        activity.entity_laundering_profile, (TRANSFERS, ACCOUNTS)
    ),
    "cross_bank_flow": GoldModel(activity.cross_bank_flow, (TRANSFERS, ACCOUNTS)),
    "high_risk_accounts": GoldModel(senders.high_risk_accounts, (TRANSFERS,)),
    "aml_risk_indicators": GoldModel(senders.aml_risk_indicators, (TRANSFERS,)),
    "flagged_account_transactions": GoldModel(
        senders.flagged_account_transactions, (TRANSFERS,)
    ),
    "investigation_queue": GoldModel(queue.investigation_queue, (TRANSFERS, ACCOUNTS)),
    "stocks_performance_ranking": GoldModel(
        market.stocks_performance_ranking, (STOCKS,)
    ),
    "transaction_market_context": GoldModel(
        market.transaction_market_context, (TRANSFERS, STOCKS)
    ),
    "daily_stock_summary": GoldModel(market.daily_stock_summary, (STOCKS,)),
    "moving_averages": GoldModel(market.moving_averages, (STOCKS,)),
    "volatility_metrics": GoldModel(market.volatility_metrics, (STOCKS,)),
}


class RefreshError(Exception):
    """At least one gold table could not be built."""


def refresh_gold(
    audit_log: AuditLog, tables: Iterable[str] = GOLD_MODELS
) -> list[Step]:
    """Overwrite the gold tables in `audit_log.lake` and record each table's row count and duration.

    Gold tables do not depend on each other, so they are built concurrently. A failed build does not
    stop the others, but raises `RefreshError` after all results have been recorded.
    """
    lake = audit_log.lake
    steps = run_concurrently(
        lake.spark, [partial(_build_gold_table, lake, table) for table in tables]
    )
    audit_log.record_steps("gold", steps)
    if failed_tables := [step.name for step in steps if step.status == FAILED]:
        raise RefreshError(f"could not build {', '.join(failed_tables)}")
    return steps


def _build_gold_table(lake: Lakehouse, table: str) -> Step:
    model = GOLD_MODELS[table]
    start_time = time.monotonic()
    try:
        df = model.build(*(lake[source] for source in model.sources))
        status, row_count = (
            OK,
            lake.replace(table, df, built_from=model.sources).count(),
        )
    except Exception:
        log.exception("could not build %s", table)
        status, row_count = FAILED, None
    return Step.ended(table, status, row_count, start_time)

"""Data quality scans for silver and gold tables. Scans report failures without dropping rows."""

from collections.abc import Iterable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine import policy
from riskengine.parallel import run_concurrently
from riskengine.quality.checks import (
    Check,
    ScanResult,
    measure,
    expect_not_null,
    expect_unique,
    expect_no_rows,
    expect_accepted_values,
)
from riskengine.sources.lakehouse import Lakehouse
from riskengine.sources.scratch import create_small_df

# Default expectations for a full load: transfer row count bounds, price row count and ticker count.
EXPECTED_TRANSFERS = (6_000_000, 7_000_000)
EXPECTED_PRICES = 2505
EXPECTED_TICKERS = 5
PLAUSIBLE_RETURN_PCT = 50

# Not-null and uniqueness constraints on gold columns.
REQUIRED_COLUMNS = {
    "stocks_performance_ranking": ("ticker", "performance_rank"),
    "daily_transaction_summary": ("transaction_date", "laundering_count"),
    "aml_risk_indicators": ("account_id",),
    "investigation_queue": ("account_id", "priority_score"),
    "flagged_account_transactions": ("account_id", "amount", "payment_format"),
    "transaction_market_context": (
        "transaction_date",
        "laundering_intensity_vs_10d_avg",
    ),
    "entity_laundering_profile": ("entity_name", "laundering_rate_pct"),
    "cross_bank_flow": ("from_bank", "to_bank"),
}
UNIQUE_COLUMNS = {"investigation_queue": "account_id"}


class Expectations(NamedTuple):
    """Expected data volumes for a full load."""

    transfers: tuple[int, int] = EXPECTED_TRANSFERS
    prices: int = EXPECTED_PRICES
    tickers: int = EXPECTED_TICKERS


def _transfer_checks(
    amount_column: str, label_column: str, row_bounds: tuple[int, int]
) -> list[Check]:
    min_rows, max_rows = row_bounds
    return [
        Check("row_count", F.count("*"), lambda n: min_rows <= n <= max_rows),
        expect_not_null("no_null_amounts", amount_column),
        Check(
            "no_zero_amounts", F.min(amount_column), lambda min_amount: min_amount > 0
        ),
        expect_accepted_values("fraud_flag_valid", label_column, (0, 1)),
        Check(
            "fraud_rate_sanity", F.max(label_column), lambda max_label: max_label <= 1
        ),
        expect_not_null("risk_flag_exists", "risk_flag"),
        expect_not_null("processing_timestamp_exists", "silver_processed_at"),
    ]


def scan_transactions(
    stored: DataFrame, row_bounds: tuple[int, int] = EXPECTED_TRANSFERS
) -> ScanResult:
    checks = [
        *_transfer_checks("amount_paid", "is_laundering", row_bounds),
        expect_accepted_values(
            "valid_transaction_types", "payment_format", policy.PAYMENT_FORMATS
        ),
    ]
    return ScanResult("silver_transactions", measure(stored, checks))


def scan_balances(
    stored: DataFrame, row_bounds: tuple[int, int] = EXPECTED_TRANSFERS
) -> ScanResult:
    checks = [
        *_transfer_checks("amount", "is_fraud", row_bounds),
        expect_accepted_values(
            "valid_transaction_types", "txn_type", policy.MOBILE_TYPES
        ),
        Check(
            "no_negative_origin_balance",
            F.min("old_balance_orig"),
            lambda min_balance: min_balance >= 0,
        ),
        expect_not_null("discrepancy_flag_exists", "is_balance_discrepancy"),
    ]
    return ScanResult("balance_silver", measure(stored, checks))


def scan_stocks(
    stored: DataFrame,
    lake: Lakehouse | None,
    expected_rows: int = EXPECTED_PRICES,
    expected_tickers: int = EXPECTED_TICKERS,
) -> ScanResult:
    """Validate stock prices and, if `lake` is given, write rows with high < low to an audit table."""
    is_inverted = F.col("high_price") < F.col("low_price")
    return_limit = PLAUSIBLE_RETURN_PCT
    row_checks = [
        Check("exact_stock_record_count", F.count("*"), lambda n: n == expected_rows),
        expect_not_null("no_null_close_prices", "close_price"),
        Check(
            "no_invalid_close_prices",
            F.min("close_price"),
            lambda min_price: min_price > 0,
        ),
        Check(
            "all_tickers_present",
            F.count_distinct("ticker"),
            lambda n: n == expected_tickers,
        ),
        expect_not_null("no_null_dates", "trade_date"),
        expect_no_rows("high_above_low", is_inverted),
        expect_not_null("moving_avg_7d_populated", "moving_avg_7d"),
        Check(
            "daily_return_upper_bound",
            F.max("daily_return"),
            lambda max_return: max_return < return_limit,
        ),
        Check(
            "daily_return_lower_bound",
            F.min("daily_return"),
            lambda min_return: min_return > -return_limit,
        ),
        expect_not_null("processing_timestamp_exists", "silver_processed_at"),
    ]
    key_counts = stored.groupBy("ticker", "trade_date").count()
    actions = [
        partial(measure, stored, row_checks),
        partial(measure, key_counts, [expect_unique("no_duplicate_ticker_dates")]),
    ]
    if lake:
        actions.append(
            partial(lake.replace, "audit_inverted_prices", stored.filter(is_inverted))
        )
    row_results, key_results, *_ = run_concurrently(stored.sparkSession, actions)
    return ScanResult("silver_stocks", row_results + key_results)


class ColumnTestResult(NamedTuple):
    table_name: str
    column_name: str
    test_name: str
    failures: int
    passed: bool


COLUMN_TEST_SCHEMA = """
    table_name string, column_name string, test_name string, failures bigint, passed boolean"""


def scan_gold(gold: Lakehouse | Mapping[str, DataFrame]) -> list[ColumnTestResult]:
    """Run not-null tests (a single pass per table) and uniqueness tests on the stored gold tables."""
    tables = {table: gold[table] for table in REQUIRED_COLUMNS}

    def check_not_null(table: str, columns: tuple[str, ...]) -> list[ColumnTestResult]:
        results = measure(
            tables[table], [expect_not_null(column, column) for column in columns]
        )
        return [
            ColumnTestResult(table, column, "not_null", int(n), passed)
            for column, n, passed in results
        ]

    def check_unique(table: str, column: str) -> list[ColumnTestResult]:
        key_counts = tables[table].dropna(subset=column).groupBy(column).count()
        [result] = measure(key_counts, [expect_unique(column)])
        return [
            ColumnTestResult(table, column, "unique", int(result.metric), result.passed)
        ]

    tests = [partial(check_not_null, *entry) for entry in REQUIRED_COLUMNS.items()]
    tests += [partial(check_unique, *entry) for entry in UNIQUE_COLUMNS.items()]
    spark = next(iter(tables.values())).sparkSession
    return [result for results in run_concurrently(spark, tests) for result in results]


def to_check_rows(
    scans: Iterable[ScanResult] = (), tests: Iterable[ColumnTestResult] = ()
) -> list[tuple]:
    """Normalize scan and column test results to `(table_name, check_name, metric, passed)` tuples."""
    return [(scan.table, *result) for scan in scans for result in scan.outcomes] + [
        (table, f"{test}({column})", float(count), passed)
        for table, column, test, count, passed in tests
    ]


def check_results(
    transfers: DataFrame, prices: DataFrame, *gold: DataFrame
) -> DataFrame:
    """Run all checks on the given silver and gold tables. Pass `gold` in `REQUIRED_COLUMNS` order."""
    silver_scans = [scan_transactions(transfers), scan_stocks(prices, lake=None)]
    rows = to_check_rows(
        silver_scans, scan_gold(dict(zip(REQUIRED_COLUMNS, gold, strict=True)))
    )
    schema = "table_name string, check_name string, metric double, passed boolean"
    return create_small_df(transfers.sparkSession, rows, schema).coalesce(1)

"""Expected schemas and header mappings for the source CSV datasets."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetLayout:
    dataset: str
    data_source: str
    schema: str
    # Column-to-header mapping for names that differ, and columns that a file may omit.
    headers: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [column.split()[0] for column in self.schema.split(",")]

    def header_of(self, column: str) -> str:
        return self.headers.get(column, column)

    @property
    def expected_headers(self) -> list[str]:
        return [
            self.header_of(column)
            for column in self.columns
            if column not in self.optional
        ]


TRANSACTIONS = DatasetLayout(
    dataset="transactions",
    data_source="interbank_feed",
    schema="""
        txn_timestamp string, from_bank bigint, account string, to_bank bigint, account_1 string,
        amount_received double, receiving_currency string, amount_paid double,
        payment_currency string, payment_format string, is_laundering int""",
    headers={"txn_timestamp": "timestamp"},
)

ACCOUNTS = DatasetLayout(
    dataset="accounts",
    data_source="account_register",
    schema="""
        account_number string, bank_id bigint, bank_name string,
        entity_id string, entity_name string, entity_type string""",
    optional=("entity_type",),
)

STOCKS = DatasetLayout(
    dataset="stocks",
    data_source="market_feed",
    schema="""
        trade_date string, open_price double, high_price double, low_price double,
        close_price double, volume bigint, dividends double, stock_splits double""",
    headers={
        "trade_date": "date",
        "open_price": "open",
        "high_price": "high",
        "low_price": "low",
        "close_price": "close",
    },
)

LAYOUTS = (TRANSACTIONS, ACCOUNTS, STOCKS)

"""Small edge-case feeds with many nulls, ties and boundary values, skewed toward one account.

All data is synthetic, including the malformed lines and the assessor's replies.
"""

import json
from datetime import datetime
from math import inf, nan
from random import Random

from tests.support.rows import (
    account,
    at,
    file_lines,
    mobile_transaction,
    price,
    transfer,
)

# The last two values sort differently by code point than by UTF-16 code unit.
ACCOUNTS = [f"A{number:02}" for number in range(36)] + ["", "a00", "Ａ", "\U0001d400"]
BOUNDARY_AMOUNTS = [
    0.000005,
    0.995,
    2.675,
    8999.99,
    9000.0,
    9500.0,
    9999.99,
    10000.0,
    50000.0,
    50000.01,
    100000.0,
    100000.01,
    200000.0,
    200000.01,
    201000.99,
    201001.0,
    1000000.0,
    1000000.01,
    1235000.0,
]


def feeds() -> dict[str, list[dict]]:
    rng = Random(7)
    transfers = _transfers(rng)
    return {
        "raw_transactions": transfers,
        "raw_accounts": _generate_accounts(rng),
        "raw_stock_prices": _generate_prices(rng),
        "mobile_transactions": _generate_mobile_transactions(rng),
        "source_file_lines": _lines(),
        "assessor_replies": _replies(rng, transfers),
        "watched_banks": [{"bank_id": 1}, {"bank_id": 99}],
        "watched_accounts": [
            {"account_number": number} for number in ("HUB", "HUB", "A01", "nobody")
        ],
    }


def _inject_edge_cases(
    rng: Random, row: dict, probability: float, **edge_cases: list
) -> dict:
    return row | {
        name: rng.choice(choices)
        for name, choices in edge_cases.items()
        if rng.random() < probability
    }


def _transfers(rng: Random) -> list[dict]:
    edge_cases = {
        "to_bank": [None, 3],
        "account_1": [None, "HUB"],
        "amount_received": [None, nan, -1.0],
        "receiving_currency": [None, "euro", "Yen"],
        "payment_currency": [None, "Yen"],
        "payment_format": [
            None,
            "wire",
            " Wire ",
            "\tACH\n",
            "Wire Transfer",
            "Bitcoin",
        ],
        "is_laundering": [None, 1, 1, 2],
    }
    rows = []
    for _ in range(900):
        day = rng.choice([d for d in range(24) if d not in (9, 10)])
        row = transfer(
            24 * day + rng.randrange(24),
            day + rng.choice([1, 1, 1, 9]),
            from_bank=rng.choice([1, 1, 1, 2]),
            to_bank=rng.choice([2, 2, 2, 1]),
            account="HUB" if rng.random() < 1 / 3 else rng.choice(ACCOUNTS),
            account_1=rng.choice(ACCOUNTS),
            amount_paid=rng.choice(
                [rng.choice(BOUNDARY_AMOUNTS), rng.randrange(10**6) / 100]
            ),
            payment_format=rng.choice(["Wire", "Wire", "ACH", "Cheque", "Cash"]),
            is_laundering=int(day > 1 and rng.random() < 0.03),
        )
        if rng.random() < 0.15:
            payment_currency, receiving_currency = rng.sample(["Euro", "US Dollar"], 2)
            row |= {
                "payment_currency": payment_currency,
                "receiving_currency": receiving_currency,
            }
        rows.append(
            _inject_edge_cases(
                rng,
                row,
                0.04,
                from_bank=[None],
                account=[None],
                amount_paid=[None, 0.0, -5.0, nan, inf],
                txn_timestamp=[
                    None,
                    "",
                    "2025/02/30 10:00",
                    "2025/3/4 10:00",
                    "2025/03/04 24:00",
                    "2025/03/04 10:00\n",
                    " 2025/03/04 10:00",
                    "2025/03/04 10:00:00",
                ],
                **edge_cases,
            )
        )
    resend_times = [at(24 * day + 2) for day in (5, 20, 32)]
    resent = [
        _inject_edge_cases(
            rng, row, 0.3, ingestion_timestamp=resend_times, **edge_cases
        )
        for row in rows[:250]
    ]
    return rows + resent + rows[:30]


def _generate_accounts(rng: Random) -> list[dict]:
    entity_names = [
        " Acme Corporation ",
        "Acme Corporation",
        "Partnership of Corporation X",
        "B Partnership",
        "C Sole Proprietorship",
        "small corporation",
        "   ",
        "\tTabbed ",
        "霧谷商会",
        None,
    ]
    return [
        account(
            rng.choice([*ACCOUNTS[4:], "HUB", None]),
            rng.choice([0, 0, 7]),
            bank_id=rng.choice([1, 2, None]),
            entity_name=rng.choice(entity_names),
            bank_name=rng.choice(
                ["First Bank", " First Bank", "Émile & Co", "Zed", None]
            ),
            entity_type=rng.choice([None, " Corporation", " "]),
        )
        for _ in range(90)
    ]


def _generate_prices(rng: Random) -> list[dict]:
    invalid_prices = [None, 0.0, nan, inf, -1.5]
    rows = [
        _inject_edge_cases(
            rng,
            price(
                day,
                rng.randrange(95_000, 105_000) / 10_000,
                rng.choice([10, 30, 31]),
                ticker=ticker,
                open_price=rng.choice([10.0, 10.24, 8.0]),
                file_name=rng.choice(["b.csv", "z é=1%.csv"]),
            ),
            0.06,
            open_price=invalid_prices,
            close_price=invalid_prices,
            high_price=invalid_prices,
            trade_date=[None, "n/a", "2025-02-30", "2025-3-4", "2025-03-04 09:30:00"],
        )
        for ticker in ("ZBNKA", "ZBNKB", "zbnka")
        for day in range(-25, 22)
        for _ in range(rng.choice([0, 1, 1, 2]))
    ]
    single_day_closes = [("ONE", 5.0), ("TWO", 7.0), ("NIL", None), ("ZERO", 0.0)]
    return rows + [
        price(0, close, 10, ticker=ticker) for ticker, close in single_day_closes
    ]


def _generate_mobile_transactions(rng: Random) -> list[dict]:
    edge_cases = {
        "txn_type": [None, "transfer"],
        "old_balance_orig": [None, nan, -3.0],
        "new_balance_orig": [None, inf],
        "new_balance_dest": [None],
        "is_fraud": [None, 1, 1, 7],
    }
    rows = []
    for _ in range(400):
        amount = rng.choice([0.1, 0.3, rng.randrange(10**6) / 100])
        row = mobile_transaction(
            step=rng.randrange(100),
            amount=amount,
            name_orig=f"W{rng.randrange(30)}",
            txn_type=rng.choice(
                ["TRANSFER", "CASH_OUT", "PAYMENT", "DEBIT", "CASH_IN"]
            ),
            old_balance_orig=round(amount + 0.2, 2),
            new_balance_orig=rng.choice([0.2, 0.2, 0.196, 0.195, 0.0, 75.5]),
        )
        rows.append(
            _inject_edge_cases(
                rng,
                row,
                0.05,
                step=[None, -1],
                name_orig=[None],
                amount=[None, 0.0, nan],
                **edge_cases,
            )
        )
    return rows + [_inject_edge_cases(rng, row, 0.3, **edge_cases) for row in rows[:60]]


def _lines() -> list[dict]:
    return [
        *file_lines(
            "t1.csv",
            "transactions",
            [
                "Timestamp,From Bank,Account,Account,Amount Paid,Note",
                "2025/03/03 10:00,007,A,B,1.5,",
                'x,"12"," a,""b"" ",,-3,n',
                "x,1,A,B,N/A,",
                "",
                'x,1,A,B,"1,250.00",',
                "x,1.0,A,B,1,",
                "x,1,A,B,1e3,",
                "x, 1,A,B,1,",
                'x,1,"A,B,1,',
                "x,1,A,B,1,,extra",
                "Timestamp,From Bank,Account,Account,Amount Paid,Note",
                ",,,,,",
            ],
        ),
        *file_lines(
            "t2.csv", "transactions", ['ACCOUNT.1,,"IS LAUNDERING"', "B,,1", "\\,,2"], 1
        ),
        *file_lines("headless.csv", "transactions", ["x,1,A"], 2, first=2),
        *file_lines(
            "a.csv",
            "accounts",
            ["Bank Name,Bank ID", '"  Trust, Ltd. ",3', "霧谷,", "X,three"],
        ),
        *file_lines(
            "AAA.csv",
            "stocks",
            ["Close,Date,Adj Close", "1.25,someday,x", "1.25,someday,x"],
        ),
        *file_lines(
            "B.csv.csv", "stocks", ["Date,Volume", "2025-03-03,10", "2025-03-04,1.5"]
        ),
        *file_lines("SILENT.csv", "stocks", ["Date,Open"]),
        *file_lines("notes.txt", "other", ["Anything"]),
    ]


def _replies(rng: Random, transfers: list[dict]) -> list[dict]:
    parseable = [row for row in transfers[:80] if len(row["txn_timestamp"] or "") == 16]
    parseable = [
        row
        for row in parseable
        if row["txn_timestamp"][5:] not in ("02/30 10:00", "03/04 24:00")
    ]
    reply_templates = ["%s"] * 6 + [
        "```json\n%s\n```",
        "Verdict: %s Done.",
        "%s }",
        '%s {"a": 1}',
    ]
    rows = []
    for reply_id in range(250):
        transaction = rng.choice(parseable)
        assessment = {
            "risk_level": rng.choice(["HIGH", "MEDIUM", "LOW"]),
            "confidence": rng.choice([0, 0.3, 0.59, 0.6, 0.85, 1]),
            "regulatory_flag": rng.choice(
                ["POTENTIAL_LAYERING", "STRUCTURING", "CLEAR"]
            ),
            "recommended_action": rng.choice(
                ["FILE_SAR", "FREEZE", "MONITOR", "CLEAR"]
            ),
            "reasoning": rng.choice(
                ['Memo "réf" {x}\nfits nothing.', None, "long " * 2000]
            ),
        }
        assessment = _inject_edge_cases(
            rng,
            assessment,
            0.06,
            risk_level=["high", None, 3],
            confidence=["0.9", 91, -0.1, None, True],
            regulatory_flag=["OTHER"],
            recommended_action=[["FREEZE"]],
            sources=[{"a": [1]}],
        )
        text = rng.choice(reply_templates) % json.dumps(
            assessment, indent=rng.choice([None, 2])
        )
        row = {
            "reply_id": reply_id,
            "assessed_at": at(24 * 40 + rng.choice([1, 1, 23, 30])),
            "ts": datetime.strptime(transaction["txn_timestamp"], "%Y/%m/%d %H:%M"),
            "reply_text": text,
            **{
                name: transaction[name]
                for name in ("from_bank", "account", "amount_paid")
            },
        }
        malformed_replies = [None, "Timed out.", text[:40], text.replace('"', "'")]
        rows.append(
            _inject_edge_cases(
                rng, row, 0.08, reply_text=malformed_replies, ts=[None, at(-1)]
            )
        )
    return rows + rows[:10]

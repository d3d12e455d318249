from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from riskengine.functions import clock, csv_text, labels, numbers
from riskengine.sources.scratch import create_small_df
from tests.support.compare import to_records


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, data_type: str, cases: dict):
        input_df = create_small_df(
            spark, [[value] for value in cases], f"value {data_type}"
        )
        results = to_records(input_df.select(column_fn(F.col("value")).alias("result")))
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    return assert_cases


def test_parse_minute_is_strict_and_uses_utc(check):
    invalid_inputs = [
        "2025/02/29 10:00",
        "2025/03/09 24:00",
        "2025-03-09 02:30",
        "2025/3/9 2:30",
        "",
        None,
    ]
    invalid_inputs.append("0000/01/01 00:00")
    check(
        clock.parse_minute, "string", {"2025/03/09 02:30": datetime(2025, 3, 9, 2, 30)}
    )
    check(clock.parse_minute, "string", dict.fromkeys(invalid_inputs))


def test_parse_leading_date_ignores_trailing_text(check):
    cases = {
        "2024-02-29 00:00:00-05:00": date(2024, 2, 29),
        "2025-02-29": None,
        "2025-2-1": None,
    }
    check(clock.parse_leading_date, "string", cases)


def test_timestamp_components_use_utc_before_and_after_epoch(check):
    def from_epoch_seconds(column_fn):
        return lambda seconds: column_fn(F.timestamp_seconds(seconds))

    check(
        from_epoch_seconds(clock.utc_date),
        "bigint",
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1)},
    )
    check(from_epoch_seconds(clock.utc_hour), "bigint", {-1: 23, 3599: 0, 3600: 1})
    check(
        from_epoch_seconds(clock.utc_text),
        "bigint",
        {61: "1970-01-01 00:01:01", 2**32: "2106-02-07 06:28:16"},
    )


def test_is_off_hours_boundaries(check):
    check(clock.is_off_hours, "int", {8: True, 9: False, 16: False, 17: True})


def test_round_half_up_matches_decimal_on_ties(spark):
    rng = Random(1)
    pairs = [
        [Decimal(rng.randrange(-(10**7), 10**7)) / 10**4 for _ in "ab"]
        for _ in range(2000)
    ]
    df = create_small_df(
        spark, [map(float, pair) for pair in pairs], "a double, b double"
    )
    means = df.select(numbers.round_half_up((F.col("a") + F.col("b")) / 2, 4)).collect()
    expected = [
        (sum(pair) / 2).quantize(Decimal("0.0001"), ROUND_HALF_UP) for pair in pairs
    ]
    assert [row[0] for row in means] == list(map(float, expected))


def test_half_cent_difference_between_large_amounts_rounds_up(spark):
    rng = Random(2)
    amounts = [Decimal(rng.randrange(10**10)) / 100 for _ in range(500)]
    pairs = [(float(amount + Decimal("0.005")), float(amount)) for amount in amounts]
    rounded_diff = numbers.round_half_up(F.col("a") - F.col("b"), 2, F.col("a"))
    assert create_small_df(spark, pairs, "a double, b double").select(
        rounded_diff
    ).distinct().collect() == [(0.01,)]


def test_round_half_up_preserves_large_values(check):
    cases = {1e13 + 0.25: 1e13 + 0.25, 1e300: 1e300, 0.0: 0.0, None: None}
    check(lambda value: numbers.round_half_up(value, 2), "double", cases)


@pytest.mark.parametrize(
    ("amounts", "total"), [([0.1] * 10, 1.0), ([1e30, 1e30, 1.0], 2e30), ([], None)]
)
def test_exact_sum(spark, amounts, total):
    df = create_small_df(
        spark, [[amount] for amount in amounts], "amount double"
    ).coalesce(1)
    assert df.agg(numbers.exact_sum("amount")).first()[0] == total


def test_amount_labels_round_half_up(check):
    cases = {
        0.5: "$1",
        999.5: "$1000",
        1000.0: "$1.0K",
        1050.0: "$1.1K",
        999_999.99: "$1000.0K",
    }
    check(
        labels.amount_label,
        "double",
        cases | {1_005_000.0: "$1.01M", 1234.5e6: "$1234.50M"},
    )


def test_equals_normalized_ignores_only_case_and_surrounding_whitespace(check):
    cases = {
        "wire": True,
        "\t WIRE \n": True,
        "Wire Transfer": False,
        "wıre": False,
        None: None,
    }
    check(lambda text: labels.equals_normalized(text, "Wire"), "string", cases)


def test_csv_record_parsing(check):
    def parse_fields(line):
        return F.transform(csv_text.split_record(line), csv_text.field_text)

    long_field = '"' + 'a"",' * 50_000 + '"'
    check(
        parse_fields,
        "string",
        {"": [None], ' a,"",': [" a", None, None], '"x,""y""",z': ['x,"y"', "z"]},
    )
    check(
        parse_fields,
        "string",
        {long_field: ['a",' * 50_000], '"a",' * 20_000: ["a"] * 20_000 + [None]},
    )
    check(
        parse_fields, "string", dict.fromkeys(['"open', '"a"b', 'a"b', long_field[:-1]])
    )


def test_header_names_are_normalized_and_duplicates_suffixed(check):
    def parse_header(line):
        return csv_text.suffix_duplicate_names(
            csv_text.normalize_header_names(csv_text.split_record(line))
        )

    check(
        parse_header,
        "string",
        {"From Bank,A.b,X,x,,X": ["from_bank", "a_b", "x", "x_1", None, "x_2"]},
    )


def test_parse_minute_handles_date_and_time_boundaries(check):
    expected_seconds = {
        "0001/01/01 00:00": -62_135_596_800,
        "1582/10/10 00:00": -12_219_724_800,
        "1969/12/31 23:59": -60,
        "9999/12/31 23:59": 253_402_300_740,
        "2025/03/09 12:60": None,
        "2025/13/01 00:00": None,
        "2025/01/00 00:00": None,
        "２025/03/09 02:30": None,
    }
    check(
        lambda text: F.unix_seconds(clock.parse_minute(text)),
        "string",
        expected_seconds,
    )

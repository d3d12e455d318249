"""Convert codes and numbers to human-readable labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskengine import policy

UNKNOWN = "Unknown"


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression returning the value of the first true condition, or `default`."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def mapped(code: Column, mapping: Mapping, default: object = None) -> Column:
    """Look up the code in a small mapping, falling back to `default`."""
    return first_match(
        ((code == key, value) for key, value in mapping.items()), default
    )


def legal_form_code(entity_name: Column) -> Column:
    """Return the code of the first legal form that the name contains, or -1 if none match."""
    forms = enumerate(policy.LEGAL_FORMS)
    return first_match(((entity_name.contains(form), code) for code, form in forms), -1)


def legal_form_name(code: Column) -> Column:
    return mapped(code, dict(enumerate(policy.LEGAL_FORMS)), UNKNOWN)


def bank_label(name_col: str, bank_id_col: str) -> Column:
    """Return the bank name, falling back to a placeholder built from its ID."""
    return F.coalesce(
        name_col, F.concat(F.lit("Institution "), F.col(bank_id_col).cast("string"))
    )


def amount_label(amount: Column) -> Column:
    """Format an amount as an abbreviated dollar string, e.g. `$12.35M`, `$7.0K` or `$950`."""
    return (
        F.when(amount >= 1e6, F.format_string("$%.2fM", F.round(amount / 1e6, 2)))
        .when(amount >= 1e3, F.format_string("$%.1fK", F.round(amount / 1e3, 1)))
        .otherwise(F.format_string("$%.0f", F.round(amount)))
    )


def equals_normalized(text: Column, expected: str) -> Column:
    """Check whether `text` equals `expected`, ignoring case and surrounding whitespace.

    The equality and substring checks short-circuit the regex for nearly all rows.
    """
    matches_regex = text.rlike(
        rf"(?i)^\p{{IsWhite_Space}}*\Q{expected}\E\p{{IsWhite_Space}}*\z"
    )
    return (text == expected) | (
        F.lower(text).contains(F.lower(F.lit(expected))) & matches_regex
    )


def tags(*cases: tuple[Column, object]) -> Column:
    """Return an array of the values whose conditions are true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, value) for condition, value in cases])
    )

"""Strict parsing of individual CSV records.

Spark's CSV reader silently repairs malformed quoting and pads short records. Landing jobs must
quarantine those lines instead, so they parse records with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"^-?\d+\z"
_DECIMAL_NUMBER = r"^-?\d+(?:\.\d+)?\z"


def split_record(line: Column) -> Column:
    """Split a record into fields, preserving quotes; return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_RECORD), quoted_fields
    )


def field_text(field: Column) -> Column:
    """Unquote and unescape a field; return null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def cast_or_null(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`; numbers that overflow or are not in plain notation become null."""
    if isinstance(data_type, StringType):
        return text
    pattern = _DECIMAL_NUMBER if isinstance(data_type, DoubleType) else _INTEGER
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def normalize_header_names(fields: Column) -> Column:
    """Lowercase header fields and replace spaces and dots with underscores."""
    return F.transform(
        fields, lambda field: F.translate(F.lower(field_text(field)), " .", "__")
    )


def suffix_duplicate_names(names: Column) -> Column:
    """Append `_1`, `_2`, ... to duplicate names, leaving the first occurrence unchanged."""

    def add_suffix(name: Column, index: Column) -> Column:
        prior_count = F.size(
            F.filter(F.slice(names, 1, index), lambda other: other == name)
        )
        return F.when(
            prior_count > 0, F.concat_ws("_", name, prior_count.cast("string"))
        ).otherwise(name)

    return F.transform(names, add_suffix)

"""UTC date and timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskengine import policy

HOUR = 3600
DAY = 24 * HOUR


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_minute(text: Column) -> Column:
    """Parse `yyyy/MM/dd HH:mm` as a UTC timestamp; return null for other formats or invalid values.

    A regex check followed by arithmetic is much faster than parsing with a datetime pattern.
    """
    field_spans = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))
    *date_parts, hour, minute = (
        F.substring(text.cast("binary"), *span).cast("string") for span in field_spans
    )
    is_well_formed = text.rlike(r"^(?!0000)\d{4}/\d\d/\d\d (?:[01]\d|2[0-3]):[0-5]\d\z")
    epoch_days = F.unix_date(F.concat_ws("-", *date_parts).try_cast("date")).cast(
        "long"
    )
    epoch_seconds = (
        epoch_days * DAY + hour.try_cast("int") * HOUR + minute.try_cast("int") * 60
    )
    return F.when(is_well_formed, F.timestamp_seconds(epoch_seconds))


def parse_leading_date(text: Column) -> Column:
    """Parse a `yyyy-MM-dd` prefix as a date; return null if it is missing or invalid."""
    return F.when(
        text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d"), text.substr(1, 10).try_cast("date")
    )


def utc_date(time: Column | str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


def utc_hour(time: Column | str) -> Column:
    return (F.pmod(F.unix_seconds(time), DAY) / HOUR).cast("int")


def utc_text(time: Column | str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC."""
    return F.timestamp_add("SECOND", F.unix_seconds(time), _epoch()).cast("string")


def is_off_hours(hour: Column) -> Column:
    start_hour, end_hour = policy.BUSINESS_HOURS
    return (hour < start_hour) | (hour >= end_hour)

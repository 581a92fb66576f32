"""Date parsing and calendar field extraction for dates and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    instr,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_seconds,
    when,
    year,
)

# Spark's cast also accepts signed years and years of up to seven digits, which are invalid in a feed.
_STARTS_WITH_YEAR = r"^\s*\d{4}(?!\d)"


def parse_date(text: Column) -> Column:
    """Parse `text` as a date, returning null if it is malformed.

    The expected format is year-month-day with a four-digit year. Surrounding whitespace and a trailing
    time are ignored; a bare year or year-month resolves to the first day of that period.
    """
    # Fast path: nearly all values pass this cheap check and skip the regex.
    has_iso_prefix = (instr(text, "-") == 5) & (text >= "0")
    return when(has_iso_prefix | text.rlike(_STARTS_WITH_YEAR), text.try_cast("date"))


def is_unreadable_date(text: Column) -> Column:
    """Return true for malformed dates. Null and empty strings count as missing, not malformed."""
    return text.isNotNull() & (text != "") & parse_date(text).isNull()


def calendar_fields(date: Column | str) -> dict[str, Column]:
    """Return day of week (Sunday = 1, Saturday = 7), month and year expressions, keyed by column name."""
    return {"day_of_week": dayofweek(date), "month": month(date), "year": year(date)}


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def utc_clock(timestamp: Column | str) -> Column:
    """Convert `timestamp` to a `timestamp_ntz` in UTC, truncated to the second."""
    return timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )

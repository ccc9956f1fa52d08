"""Expressions for `timestamp_ntz` values, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    hour,
    pmod,
    regexp_extract,
    timestamp_add,
    translate,
    trunc,
    unix_date,
    when,
)

from sylvamix.functions.columns import ColumnOrName, to_column

SLASHED_TIME = r"\A(?!0000)\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}\z"
UTC_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"


def parse_slashed_time(text: Column) -> Column:
    """Parse a timestamp like `2025/3/7 8:05`; null if invalid or in any other format."""
    return when(
        text.rlike(SLASHED_TIME), translate(text, "/", "-").try_cast("timestamp_ntz")
    )


def parse_utc_time(text: Column) -> Column:
    """Parse a timestamp like `2025-02-03T04:05:06Z`; null if invalid or in any other format."""
    return regexp_extract(text, UTC_TIME, 0).substr(1, 19).try_cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date of `timestamp`."""
    return to_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before `timestamp`."""
    return trunc(day_of(timestamp), "week")


def period_start(timestamp: ColumnOrName, days: int) -> Column:
    """Return the start date of the epoch-aligned, `days`-day period that contains `timestamp`."""
    return date_sub(day_of(timestamp), pmod(unix_date(day_of(timestamp)), days))


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), day_of(timestamp).cast("timestamp_ntz")
    )

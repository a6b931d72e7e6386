"""Date and time expressions whose results do not depend on the session's time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    convert_timezone,
    date_sub,
    expr,
    lit,
    next_day,
    struct,
    timestamp_add,
    to_csv,
    trunc,
    when,
)

# Matches a release date with year, month or day precision. Year 0000 is invalid.
PARTIAL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}(-[0-9]{2}){0,2}\z"

EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"
LOCAL_TIME_FORMAT = "yyyy-MM-dd_HH:mm:ss"


def utc_time(seconds: Column | str) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add("SECOND", seconds, expr(EPOCH))


def to_epoch_seconds(timestamp_col: str) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch seconds; the inverse of :func:`utc_time`."""
    return (col(timestamp_col) - expr(EPOCH)).cast("long")


def format_local_time(seconds: Column | str, time_zone: str) -> Column:
    """Format epoch seconds as local time in ``time_zone``, e.g. ``2023-06-30_21:05:09``."""
    local_time = convert_timezone(lit("UTC"), lit(time_zone), utc_time(seconds))
    # date_format converts through the session time zone, which would shift times that fall in its
    # daylight-saving gap; to_csv formats a timestamp_ntz without conversion.
    formatted = to_csv(struct(local_time), {"timestampNTZFormat": LOCAL_TIME_FORMAT})
    return when(local_time.isNotNull(), formatted)


def padded_date(text: Column) -> Column:
    """Parse YYYY, YYYY-MM or YYYY-MM-DD, defaulting missing parts to 01; return null if invalid."""
    return when(text.rlike(PARTIAL_DATE_PATTERN), text.try_cast("date"))


def subtract_years(day: date, years: int) -> Column:
    """Subtract ``years`` from ``day``; 29 February becomes the 28th in non-leap years."""
    return add_months(lit(day), -12 * years)


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day.cast("date"), "week")


def chart_week_end(day: Column) -> Column:
    """Return the last day of the chart week: the Thursday on or after ``day``."""
    return next_day(date_sub(day.cast("date"), 1), "Thursday")

"""Helpers for timezone-naive dates and timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, when

TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAYS_PER_YEAR = 365.25


def timestamp_ntz_lit(value: datetime | date | Column) -> Column:
    """Build a `timestamp_ntz` literal, avoiding the local time zone shift of `F.lit`. Columns are returned as is."""
    return (
        value
        if isinstance(value, Column)
        else expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string, returning null for other formats and invalid timestamps."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def days_between_ceil(start_date: Column | str, end_time: datetime | Column) -> Column:
    """Return the number of days from midnight on `start_date` to `end_time`, rounded up."""
    return (
        datediff(
            timestamp_ntz_lit(end_time) - expr("INTERVAL 1 MICROSECOND"), start_date
        )
        + 1
    )


def age_in_years(birth_date: Column | str, as_of: datetime | Column) -> Column:
    """Return the age in whole 365.25-day years. Near a birthday this can be a day ahead of the calendar age."""
    return (days_between_ceil(birth_date, as_of) / DAYS_PER_YEAR).cast("int")


def format_run_label(run_at: datetime) -> str:
    """A name for a run that is safe in paths and sorts by time, such as `20200607T090000`."""
    return run_at.isoformat().replace("-", "").replace(":", "")

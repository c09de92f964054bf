"""Calendar keys. They are derived from dates only, so they are independent of the time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_COLUMNS = ("year", "month")
PERIOD_PATTERN = r"^\d{4}-(?:0[1-9]|1[0-2])\z"


def month_columns(date_col: str = "event_date") -> dict[str, Column]:
    """Return `year` (yyyy) and `month` (MM) string columns derived from a date column."""
    date_str = F.col(date_col).cast("string")
    return {"year": F.substring(date_str, 1, 4), "month": F.substring(date_str, 6, 2)}


def to_period(date: Column) -> Column:
    """Format a date as a yyyy-MM period."""
    return F.substring(date.cast("string"), 1, 7)


def partition_period() -> Column:
    """Build the yyyy-MM period from `year` and `month`. Filtering on it enables partition pruning."""
    return F.concat("year", F.lit("-"), "month")


def to_month_index(period: Column) -> Column:
    """Convert a valid yyyy-MM period to an integer index in which consecutive months differ by one."""
    return (
        F.substring(period, 1, 4).cast("bigint") * 12
        + F.substring(period, 6, 2).cast("int")
        - 1
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def midnight_utc(date: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86_400)


def in_period_range(period: Column, first: str | None, last: str | None) -> Column:
    """Check whether a yyyy-MM period is within an inclusive range. A bound of None is unbounded."""
    return period.between(
        period if first is None else first, period if last is None else last
    )

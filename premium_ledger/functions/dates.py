"""Date and timezone-naive timestamp helpers. None of them depend on the session time zone."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from premium_ledger.schemas import DAY, TIMESTAMP


def time_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast(TIMESTAMP)


def day_literal(day: date) -> Column:
    """Return a date literal for a date or datetime."""
    return F.make_date(F.lit(day.year), F.lit(day.month), F.lit(day.day))


def start_of_day(day: date) -> Column:
    return time_literal(datetime.combine(day, time.min))


def is_within_days(
    timestamp_col: str, start_date: date | None = None, end_date: date | None = None
) -> Column:
    """Check that a timestamp is in an inclusive date range, using comparisons that allow predicate pushdown."""
    condition = F.lit(True)
    if start_date is not None:
        condition &= F.col(timestamp_col) >= start_of_day(start_date)
    if end_date is not None:
        condition &= F.col(timestamp_col) < start_of_day(end_date + timedelta(days=1))
    return condition


def truncate_to_day(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast(DAY)


def truncate_to_month(timestamp_col: str) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(truncate_to_day(timestamp_col), "month")


def month_sequence(start_month: Column | str, end_month: Column | str) -> Column:
    """Return an array of month start dates from ``start_month`` to ``end_month``, inclusive."""
    return F.sequence(start_month, end_month, F.expr("INTERVAL 1 MONTH"))


def day_difference(effective_at: Column, payment_date: Column) -> Column:
    """Return the days from ``effective_at`` to 00:00 on ``payment_date``, rounded down."""
    effective_date = effective_at.cast(DAY)
    started_after_midnight = effective_at > effective_date.cast(TIMESTAMP)
    return F.datediff(payment_date, effective_date) - started_after_midnight.cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, rounded down."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("bigint")


def format_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp like ``2024-01-31 09:05:00``, dropping fractional seconds."""
    return F.substring_index(F.col(timestamp_col).cast("string"), ".", 1)


def fiscal_period(day: Column) -> tuple[Column, Column]:
    """Return the fiscal year and month, which match the calendar year and month."""
    return F.year(day).alias("fiscal_year"), F.month(day).alias("fiscal_month")

"""Date expressions. Source timestamps are timezone-naive, and these helpers keep them that way."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit, to_date, trunc


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from `start` to `end`, ignoring the time of day."""
    return datediff(to_date(end), to_date(start))


def seconds_between(start: str, end: str) -> Column:
    """Return the whole seconds elapsed from timestamp `start` to the later timestamp `end`."""
    return (col(end) - col(start)).cast("bigint")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def add_months(day: date, months: int) -> date:
    """Add `months` to `day` and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def validate_month_start(month: date) -> date:
    """Validate and return `month`. Months are always represented by their first day."""
    if month.day != 1:
        raise ValueError(f"a month must be given as its first day, not as {month}")
    return month

"""Expressions for date keys, the ``YYYYMMDD`` integers that fact tables store instead of dates.

The date dimension covers every key by construction, so analyses derive dates directly from the key and
avoid one join per role-playing date dimension.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    dayofmonth,
    expr,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    trunc,
    weekday,
    year,
)


def date_key(date_col: str) -> Column:
    """Convert a date column to a ``YYYYMMDD`` date key."""
    return expr(f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})")


def date_from_key(key_col: str) -> Column:
    """Convert a date key column to a date."""
    return expr(
        f"make_date(int({key_col} div 10000), int({key_col} div 100 % 100), {key_col} % 100)"
    )


def month_from_key(key_col: str) -> Column:
    """Return the month of a date key as a ``YYYYMM`` integer."""
    return expr(f"int({key_col} div 100)")


def month_start(key_col: str) -> Column:
    """Return the first day of the month for a date key."""
    return trunc(date_from_key(key_col), "month")


def days_between(from_key: str, to_key: str) -> Column:
    """Return the calendar days between two date key columns; negative if ``to_key`` is earlier."""
    return datediff(date_from_key(to_key), date_from_key(from_key))


def days_late() -> Column:
    """Return the days from estimated to actual delivery; null if either date is missing."""
    return days_between("estimated_delivery_date_key", "customer_delivered_date_key")


def days_to_deliver() -> Column:
    """Return the days from purchase to delivery; null if either date is missing."""
    return days_between("purchase_date_key", "customer_delivered_date_key")


def month_name(date_col: Column | str) -> Column:
    """Return the full English name of the month."""
    return date_format(date_col, "MMMM")


def day_name(date_col: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return date_format(date_col, "EEEE")


def is_weekend(date_col: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date_col) >= 5


def hour_start(timestamp_col: str) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` column to the hour.

    ``date_trunc`` would convert through the session time zone and shift timestamps in a daylight saving gap.
    """
    parts = (
        year(timestamp_col),
        month(timestamp_col),
        dayofmonth(timestamp_col),
        hour(timestamp_col),
    )
    return make_timestamp_ntz(*parts, lit(0), lit(0))

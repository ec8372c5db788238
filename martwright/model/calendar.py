"""The role-playing date dimension shared by all five lifecycle dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    least,
    month,
    quarter,
    sequence,
    year,
)

from martwright.functions.dates import (
    date_key,
    day_name,
    is_weekend,
    date_from_key,
    month_name,
)
from martwright.model.facts import add_lifecycle_date_keys
from martwright.schemas import DATE_KEYS


def get_date_key_bounds(orders: DataFrame) -> DataFrame:
    """Return one row with ``first_key`` and ``last_key`` across all lifecycle dates of staged orders, accepted or not."""
    return add_lifecycle_date_keys(orders).agg(
        F.min(least(*DATE_KEYS)).alias("first_key"),
        F.max(greatest(*DATE_KEYS)).alias("last_key"),
    )


def build_calendar_dimension(bounds: DataFrame) -> DataFrame:
    """Build one row per day in the range from :func:`get_date_key_bounds`. ``day_of_week`` starts at 1 for Sunday."""
    days = bounds.select(
        explode(sequence(date_from_key("first_key"), date_from_key("last_key"))).alias(
            "full_date"
        )
    )
    return days.withColumns(
        {
            "date_key": date_key("full_date"),
            "year": year("full_date"),
            "quarter": quarter("full_date"),
            "month": month("full_date"),
            "month_name": month_name("full_date"),
            "day_of_month": dayofmonth("full_date"),
            "day_of_week": dayofweek("full_date"),
            "day_name": day_name("full_date"),
            "is_weekend": is_weekend("full_date"),
        }
    )


def with_calendar_days(
    df: DataFrame, key_columns: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Add the calendar date for each key column as ``<key>_day``, or null if the key has no match.

    The calendar has at most 36,525 rows, so it is always broadcast.
    """
    for key in key_columns:
        date_lookup = calendar.selectExpr(
            f"date_key AS {key}", f"full_date AS {key}_day"
        )
        df = df.join(broadcast(date_lookup), key, "left")
    return df

"""Exact sums and ratios. Operands are column names or SQL expressions of integer or decimal type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from martwright.schemas import TOTAL


def total(amount: str) -> Column:
    """Sum an amount and cast it to the shared ``TOTAL`` type; null if there are no non-null values."""
    return expr(f"CAST(sum({amount}) AS {TOTAL})")


def coalesce_zero(amount: str) -> Column:
    """Replace a null amount with zero and cast it to the ``TOTAL`` type."""
    return expr(f"CAST(coalesce({amount}, 0) AS {TOTAL})")


def ratio(
    numerator: str, denominator: str, places: int = 2, digits: int = 20
) -> Column:
    """Return the exact quotient rounded once, half away from zero; null if the denominator is zero.

    Spark's decimal division already rounds, so rounding its result risks a double-rounding error near a tie.
    Integer division truncates at one extra decimal place instead, which never changes the rounding direction.
    """
    scale_factor = 10 ** (places + 1)
    truncated = f"(({numerator}) * {scale_factor}BD) div nullif({denominator}, 0)"
    return expr(f"CAST(({truncated}) / {scale_factor}BD AS decimal({digits},{places}))")


def percent(numerator: str, denominator: str) -> Column:
    """Return the ratio as a percentage with two decimal places; null if the denominator is zero."""
    return ratio(f"({numerator}) * 100", denominator)


def bucketise(
    value: Column, upper_bounds: Sequence[tuple[int, str]], default_label: str
) -> Column:
    """Return the label of the first upper bound strictly greater than ``value``, or ``default_label`` if none is."""
    (first_bound, first_label), *remaining_bounds = upper_bounds
    case_expr = when(value < first_bound, first_label)
    for bound, label in remaining_bounds:
        case_expr = case_expr.when(value < bound, label)
    return case_expr.otherwise(default_label)

"""Strict parsers for staged string columns.

Each parser takes a column name and returns null for a value that is empty or does not match its format exactly.
Parsers never raise, regardless of ANSI mode, and do not depend on the session time zone or locale.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnotnull

from martwright.schemas import TEXT, TIMESTAMP, INTEGER

# Casts accept padding, plus signs and exponents, so the format is validated first. Unlike $, \z does not
# match before a trailing newline.
WHOLE_NUMBER_PATTERN = r"^[0-9]{1,9}\z"
DECIMAL_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"

# Pivot year: two-digit years map to the 100 years starting here, which caps the calendar at 36,525 days.
FIRST_YEAR = 1970

# These patterns match only valid dates and times, so a date key can be built directly from the digits.
DATE_PATTERNS = (
    r"(?:[01]?[1-9]|[12]0|2[1-8])-(?:0?[1-9]|1[0-2])-[0-9][0-9]",
    r"(?:29|30)-(?:0?[13-9]|1[0-2])-[0-9][0-9]",
    r"31-(?:0?[13578]|1[02])-[0-9][0-9]",
    r"29-0?2-(?:[02468][048]|[13579][26])",
)
TIMESTAMP_PATTERN = (
    rf"^(?:{'|'.join(DATE_PATTERNS)}) (?:[01]?[0-9]|2[0-3]):[0-5][0-9]\z"
)


def read_text(column: str) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return expr(f"nullif({column}, '')")


def read_whole_number(column: str) -> Column:
    """Parse an unsigned integer of one to nine digits."""
    return _when_matches(column, WHOLE_NUMBER_PATTERN, f"try_cast({column} AS int)")


def parse_decimal(column: str, decimal_type: str) -> Column:
    """Parse a plain decimal, rounding half away from zero; null if the result overflows ``decimal_type``."""
    return _when_matches(
        column, DECIMAL_PATTERN, f"try_cast({column} AS {decimal_type})"
    )


def read_timestamp(column: str) -> Column:
    """Parse a valid ``DD-MM-YY HH:MM`` timestamp. Leading zeros are optional for day, month and hour."""
    timestamp_expr = (
        f"try_make_timestamp_ntz({', '.join(_extract_timestamp_fields(column))}, 0)"
    )
    return _when_matches(column, TIMESTAMP_PATTERN, timestamp_expr)


def parse_date_key(column: str) -> Column:
    """Parse a timestamp string directly to a ``YYYYMMDD`` key, which is much cheaper than building the timestamp."""
    year, month, day, _, _ = _extract_timestamp_fields(column)
    return _when_matches(
        column, TIMESTAMP_PATTERN, f"{year} * 10000 + {month} * 100 + {day}"
    )


def parse_as(column: str, declared_type: str) -> Column:
    """Parse a staged column with the parser for its declared type."""
    if declared_type.startswith("decimal"):
        return parse_decimal(column, declared_type)
    parsers = {TEXT: read_text, INTEGER: read_whole_number, TIMESTAMP: read_timestamp}
    return parsers[declared_type](column)


def is_non_empty(column: str) -> Column:
    """Return true unless the value is null or empty. Whitespace counts as non-empty."""
    return expr(f"{column} IS NOT NULL AND {column} != ''")


def is_parseable(column: str, declared_type: str) -> Column:
    """Return true if parsing the value as ``declared_type`` gives a non-null result."""
    if declared_type.startswith("decimal"):
        return isnotnull(parse_decimal(column, declared_type))
    if declared_type == TEXT:
        return is_non_empty(column)
    pattern = TIMESTAMP_PATTERN if declared_type == TIMESTAMP else WHOLE_NUMBER_PATTERN
    return expr(f"{column} IS NOT NULL AND {column} RLIKE r'{pattern}'")


def _when_matches(column: str, pattern: str, value_expr: str) -> Column:
    return expr(f"CASE WHEN {column} RLIKE r'{pattern}' THEN {value_expr} END")


def _extract_timestamp_fields(column: str) -> tuple[str, str, str, str, str]:
    day, month, short_year, hour, minute = (
        f"try_cast({field_expr} AS int)"
        for field_expr in (
            f"substring_index({column}, '-', 1)",
            f"substring_index(substring_index({column}, '-', 2), '-', -1)",
            f"substring_index(substring_index({column}, ' ', 1), '-', -1)",
            f"substring_index(substring_index({column}, ':', 1), ' ', -1)",
            f"substring_index({column}, ':', -1)",
        )
    )
    return (
        f"({FIRST_YEAR} + pmod({short_year} - {FIRST_YEAR}, 100))",
        month,
        day,
        hour,
        minute,
    )

"""Numeric string parsing and NaN/null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
SPECIAL_DOUBLE_PATTERN = r"(?i:nan|[+-]?inf(?:inity)?)"
INT_RANGE = (-(2**31), 2**31 - 1)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire ``text`` matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def try_parse_number(text: Column | str, data_type: str) -> Column:
    """Parse a number, ignoring surrounding spaces. Invalid input returns null, even in ANSI mode.

    The string is cast to double first, so integer types truncate toward zero.
    """
    trimmed = F.trim(text)
    return (
        F.when(
            is_full_match(trimmed, f"{DECIMAL_PATTERN}|{SPECIAL_DOUBLE_PATTERN}"),
            trimmed,
        )
        .try_cast("double")
        .try_cast(data_type)
    )


def nan_to_null(column: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.nanvl(column, F.lit(None))

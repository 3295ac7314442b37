"""Strict parsers for numeric and timestamp strings. Malformed input returns null.

Spark's casts alone are too permissive for meter data: they accept ``NaN``, ``1d`` and ``0x1p3``
as numbers, and a bare year as a timestamp.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

NUMBER_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _cast_if_matches(column: str, pattern: str, sql_type: str) -> str:
    quoted_col = quoted(column)
    return rf"IF({quoted_col} RLIKE r'\A *+{pattern} *+\z', try_cast({quoted_col} AS {sql_type}), NULL)"


def parse_number(column: str) -> Column:
    """Parse a double from digits with an optional sign, decimal point and exponent."""
    # For these characters the cast accepts exactly NUMBER_PATTERN, which is slower to match.
    return expr(_cast_if_matches(column, r"[\d.eE+-]++", "DOUBLE"))


def parse_whole_number(column: str) -> Column:
    """Parse a whole number as a bigint: ``12`` and ``12.0`` are valid, ``12.5`` is not."""
    number = _cast_if_matches(column, NUMBER_PATTERN, "DECIMAL(38, 18)")
    return expr(f"IF({number} % 1 = 0, try_cast({number} AS BIGINT), NULL)")


def parse_time(column: str) -> Column:
    """Parse a valid timestamp in ``yyyy-MM-dd HH:mm:ss`` format."""
    return expr(
        _cast_if_matches(column, f"{_DATE_PATTERN} {_TIME_PATTERN}", "TIMESTAMP")
    )


def parse_iso_time(column: str) -> Column:
    """Parse like :func:`parse_time`, also accepting a ``T`` separator and fractional seconds."""
    pattern = rf"{_DATE_PATTERN}[ T]{_TIME_PATTERN}(?:\.\d+)?"
    return expr(_cast_if_matches(column, pattern, "TIMESTAMP"))

"""Column expressions shared by all analyses of the curated trip table."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    expr,
    lit,
    try_element_at,
    when,
)

from meterline.functions.text import parse_number, quoted
from meterline.schema import FIRST_UNKNOWN_ZONE, OTHER_PAYMENT_LABEL, PAYMENT_LABELS


def pickup_date() -> Column:
    """Return the calendar date of the pickup."""
    return expr("to_date(pickup_datetime)")


def month_start(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return expr(f"trunc({quoted(column)}, 'month')")


def traffic_hour() -> Column:
    """Encode the pickup hour as 0 to 23 on weekdays and 24 to 47 on weekends."""
    return expr("hour(pickup_datetime) + IF(weekday(pickup_datetime) >= 5, 24, 0)")


def weekday_name(day_of_week: str) -> Column:
    """Return the English name for a day of week from 1 (Sunday) to 7 (Saturday)."""
    base_saturday = "DATE '2000-01-01'"
    return expr(
        f"date_format(date_add({base_saturday}, {quoted(day_of_week)}), 'EEEE')"
    )


def duration_seconds() -> Column:
    """Return dropoff minus pickup, each truncated to seconds. Clock errors can make it negative."""
    return expr("unix_seconds(dropoff_datetime) - unix_seconds(pickup_datetime)")


def in_period(column: str, start: str, end: str) -> Column:
    """Check whether a timestamp is between ``start`` (inclusive) and ``end`` (exclusive)."""
    timestamp = col(quoted(column))
    return (timestamp >= start) & (timestamp < end)


def is_finite(column: str) -> Column:
    """Check whether a double is neither NaN nor infinite. Null input returns null."""
    return expr(f"abs({quoted(column)}) < double('infinity')")


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    return when(is_finite(column), expr(quoted(column)))


def charged_amount(column: str) -> Column:
    """Return the amount if it is finite and non-negative (not a refund), else null."""
    return when(expr(f"{quoted(column)} >= 0"), finite_or_null(column))


def is_known_zone(column: str) -> Column:
    """Check whether a location ID is a real zone rather than "unknown" or "out of town"."""
    return expr(f"{quoted(column)} < {FIRST_UNKNOWN_ZONE}")


def has_known_route() -> Column:
    """Check whether both pickup and dropoff are in known zones."""
    return is_known_zone("pickup_location_id") & is_known_zone("dropoff_location_id")


def is_plausible_trip() -> Column:
    """Check whether the duration is 1 minute to 3 hours and the distance is in (0, 100] miles."""
    has_valid_distance = expr("trip_distance > 0 AND trip_distance <= 100")
    return duration_seconds().between(60, 10_800) & has_valid_distance


def payment_label(column: str = "payment_type") -> Column:
    """Map a payment code to its label, accepting forms such as ``' 1'``, ``'01'`` and ``'1.0'``."""
    labels = create_map(
        *(lit(part) for entry in PAYMENT_LABELS.items() for part in entry)
    )
    code = parse_number(column).try_cast("int")
    return coalesce(try_element_at(labels, code), lit(OTHER_PAYMENT_LABEL))

"""Denormalized trip table that dashboards can query without joins."""

from pyspark.sql import DataFrame

from meterline.analytics.demand import with_holiday_flag
from meterline.analytics.zones import with_zone_names
from meterline.functions.trips import duration_seconds, payment_label
from meterline.workspace import as_lookup


def enrich(trips: DataFrame, zone_lookup: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add zone and borough names, a payment label, duration and a holiday flag to each trip."""
    enriched = with_zone_names(trips, as_lookup(zone_lookup)).withColumns(
        {"payment_label": payment_label(), "duration_seconds": duration_seconds()}
    )
    return with_holiday_flag(enriched, as_lookup(holidays), "pickup_datetime")

"""Incremental ingestion of monthly files that may arrive out of order or be redelivered."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, when
from pyspark.sql.types import StructType

from meterline import schema
from meterline.ingest.monthly import (
    has_valid_file_month,
    get_latest_deliveries,
    with_curated_types,
)
from meterline.sources import files
from meterline.sources.tables import read_paths
from meterline.workspace import snapshot


@dataclass(frozen=True)
class DeliveryTable:
    """A trip table under ``root`` that holds the latest delivery for each month.

    Trips are partitioned by month. A delivery is recorded in the ledger only after its partition
    has been overwritten. A failure in between leaves the ledger stale, so the stored rows are the
    source of truth: they are checked before an overwrite and used to backfill the ledger.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    root: str

    def trips(self) -> DataFrame:
        """Read the stored trips with curated types and delivery metadata."""
        return self._read("trips", schema.DELIVERED_TRIPS)

    def ledger(self) -> DataFrame:
        """Read ``file_month`` and ``delivered_at`` for every applied delivery."""
        return self._read("ledger", schema.DELIVERY_LEDGER)

    def apply(self, deliveries: DataFrame) -> int:
        """Overwrite the months that have a newer file in ``deliveries`` and return their count.

        Deliveries that are already stored, or older than the stored one, are ignored.
        """
        unrecorded = snapshot(
            _filter_newer_deliveries(get_latest_deliveries(deliveries), self.ledger())
        )
        if not unrecorded.rows:
            return 0
        stored = snapshot(self._stored_deliveries(unrecorded.frame)).frame
        pending = snapshot(_filter_newer_deliveries(unrecorded.frame, stored))
        if pending.rows:
            self._replace(
                deliveries.join(
                    pending.as_lookup(), list(schema.DELIVERY_COLUMNS), "left_semi"
                )
            )
        self._record(
            _filter_newer_deliveries(stored, self.ledger()).union(pending.frame)
        )
        return pending.rows

    def month_totals(self) -> DataFrame:
        """Compute monthly control totals to reconcile against the publisher's figures."""
        return (
            self.trips()
            .groupBy(*schema.DELIVERY_COLUMNS)
            .agg(
                expr("count(*) AS trip_count"),
                expr("sum(tip_amount) AS tip_sum"),
                expr("sum(total_amount) AS total_sum"),
            )
        )

    def _stored_deliveries(self, months: DataFrame) -> DataFrame:
        """Return stored deliveries for a small set of ``months``, reading only their partitions."""
        partition_values = [
            value for (value,) in months.select(_month_partition_value()).collect()
        ]
        paths = (
            f"{self.root}/trips/month_folder={value}" for value in partition_values
        )
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return get_latest_deliveries(
            read_paths(self.spark, existing_paths, schema.DELIVERY_LEDGER)
        )

    def _replace(self, df: DataFrame) -> None:
        (
            with_curated_types(df)
            .withColumn("month_folder", _month_partition_value())
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(f"{self.root}/trips", "overwrite", partitionBy="month_folder")
        )

    def _record(self, applied: DataFrame) -> None:
        applied.write.parquet(f"{self.root}/ledger", "append")

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        path = f"{self.root}/{name}"
        paths = [path] if files.exists(self.spark, path) else []
        return read_paths(self.spark, paths, table_schema).select(
            *table_schema.fieldNames()
        )


def _month_partition_value() -> Column:
    """Return ``file_month``, hashing malformed values as they may be unsafe directory names."""
    return when(has_valid_file_month(), col("file_month")).otherwise(
        sha2("file_month", 256)
    )


def _filter_newer_deliveries(deliveries: DataFrame, existing: DataFrame) -> DataFrame:
    is_stale = expr("file_month = known_month AND delivered_at <= known_at")
    return deliveries.join(
        existing.toDF("known_month", "known_at"), is_stale, "left_anti"
    )


def diff_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return records whose occurrence count changed between consecutive deliveries of a month.

    Each row is weighted +1 in its own delivery and -1 in the month's next one, so all deliveries
    are compared in a single aggregation, and months delivered only once are never shuffled.
    """
    month_window = "OVER (PARTITION BY file_month ORDER BY delivered_at)"
    weights = snapshot(
        deliveries.select(*schema.DELIVERY_COLUMNS)
        .distinct()
        .selectExpr(
            "*",
            f"IF(row_number() {month_window} > 1, delivered_at, NULL) AS own",
            f"lead(delivered_at) {month_window} AS next",
        )
        .selectExpr(
            *schema.DELIVERY_COLUMNS,
            "stack(2, own, 1, next, -1) AS (compared_at, vote)",
        )
        .filter("compared_at IS NOT NULL")
    )
    return (
        deliveries.join(weights.as_lookup(), list(schema.DELIVERY_COLUMNS))
        .groupBy(
            "file_month", expr("compared_at AS delivered_at"), *schema.MONTHLY_FIELDS
        )
        .agg(expr("sum(vote) AS copies_change"))
        .filter("copies_change <> 0")
    )

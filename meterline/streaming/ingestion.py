"""Streaming jobs that ingest, deduplicate and classify incoming records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from meterline import schema
from meterline.functions.text import parse_time
from meterline.functions.trips import pickup_date
from meterline.ingest.feed import PERIOD_END, PERIOD_START, curate_trips
from meterline.sources import files
from meterline.sources.tables import read_paths
from meterline.streaming.batch_table import BatchTable
from meterline.streaming.job import StreamJob
from meterline.workspace import as_lookup

_MINUTES_PER_DAY = 24 * 60
_PICKUP_MINUTE_SQL = "unix_seconds(pickup_datetime) DIV 60"


class OutOfOrderError(ValueError):
    """Raised when a delivery arrives after a later delivery has already been processed."""


class FeedIngest(StreamJob):
    """Appends a period's trips from incoming feed files to a curated table, exactly once.

    Spark's file sink records each batch's files in a metadata log; readers see only logged files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        start: str = PERIOD_START,
        end: str = PERIOD_END,
    ) -> None:
        super().__init__(spark, root)
        self.period = start, end
        self.path = f"{root}/table"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            curate_trips(stream, *self.period)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def result(self) -> DataFrame:
        paths = [self.path] if files.exists(self.spark, self.path) else []
        return read_paths(self.spark, paths, schema.TRIPS)


class TripDeduplicator(StreamJob):
    """Appends each distinct meter record once, no matter how late its duplicates arrive.

    Batches are deduplicated against the output table, since a state store would hold every record
    a second time. Duplicates share a pickup time, so a batch reads only the partitions for its
    pickup dates and shuffles only the existing rows that match its pickup minutes.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema_ddl = f"{schema.TRIPS.toDDL()}, period date"
        self.table = BatchTable(spark, f"{root}/table", schema_ddl, "period")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        period = pickup_date().alias("period")
        return stream.select(*schema.TRIP_COLUMNS, period).writeStream.foreachBatch(
            self._append
        )

    def result(self) -> DataFrame:
        return self.table.all_rows().drop("period")

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            return
        if batch_id == 0:
            # The table is still empty, so skip scanning the initial backlog for dates and minutes.
            self._store_unseen(batch, batch_id, self.table.all_rows(batch_id))
            return
        # Every action on a batch rereads all columns of its files, so find both dates and minutes
        # in one pass. This caches one row per minute, regardless of trip volume.
        minutes = (
            batch.selectExpr("period", f"{_PICKUP_MINUTE_SQL} AS arrived")
            .distinct()
            .persist()
        )
        try:
            dates = list(self.table.rows_per_partition(minutes))
            existing = self.table.all_rows(batch_id, dates).join(
                as_lookup(
                    minutes.select("arrived"), rows=_MINUTES_PER_DAY * len(dates)
                ),
                expr(f"{_PICKUP_MINUTE_SQL} <=> arrived"),
                "left_semi",
            )
            self._store_unseen(batch, batch_id, existing)
        finally:
            minutes.unpersist()

    def _store_unseen(
        self, batch: DataFrame, batch_id: int, existing: DataFrame
    ) -> None:
        # Rebalance first: an aggregation task holds all its distinct rows, and a compressed input
        # split has millions. The minute is not a grouping key, so Spark can split a skewed one.
        rebalanced = (
            batch.withColumn("minute", expr(_PICKUP_MINUTE_SQL))
            .hint("rebalance", "minute")
            .drop("minute")
        )
        # One aggregation deduplicates both within the batch and against the table. Partial
        # aggregation collapses heavily duplicated rows before they are shuffled to one task.
        new_records = (
            existing.selectExpr("*", "false AS is_new")
            .unionByName(rebalanced.selectExpr("*", "true AS is_new"))
            .groupBy(*batch.columns)
            .agg(expr("every(is_new) AS is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        self.table.write(batch_id, new_records.hint("rebalance", "period"))


class LateTripClassifier(StreamJob):
    """Classifies the rows of monthly deliveries as ``timely``, ``late`` or ``unusable``.

    A delivery's cutoff is ``grace_days`` before the latest pickup of all earlier deliveries.
    Spark's watermark is unsuitable: one timestamp years in the future would advance it permanently.
    Instead, a pickup counts towards the cutoff only if it is not after its file's month.

    Batch boundaries can fall anywhere in a backlog, even within a delivery. So before a batch is
    classified, a second, lightweight query on the same source records the high-water mark (latest
    pickup) of every available delivery. A delivery that arrives after a later one was recorded
    fails the job with :class:`OutOfOrderError`, since the stored statuses may be wrong.
    """

    STATUSES = ("timely", "late", "unusable")

    def __init__(self, spark: SparkSession, root: str, grace_days: int = 7) -> None:
        super().__init__(spark, root)
        self.grace_days = grace_days
        rows_ddl = f"{schema.DELIVERIES.toDDL()}, cutoff timestamp, status string"
        marks_ddl = "delivered_at timestamp, latest_pickup timestamp, marked_for bigint, year int"
        self.rows = BatchTable(spark, f"{root}/rows", rows_ddl, "status")
        self.marks = BatchTable(spark, f"{root}/marks", marks_ddl, "year")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        parsed = stream.withColumn("pickup", parse_time("tpep_pickup_datetime"))
        return parsed.writeStream.foreachBatch(partial(self._sort, parsed))

    def result(self) -> DataFrame:
        counts = (
            expr(f"count_if(status = '{name}') AS {name}_rows")
            for name in self.STATUSES
        )
        return (
            self.rows.all_rows()
            .groupBy(*schema.DELIVERY_COLUMNS, "cutoff")
            .agg(*counts)
        )

    def _sort(self, stream: DataFrame, batch: DataFrame, batch_id: int) -> None:
        if self.rows.has(batch_id):
            return
        is_plausible = "left(trim(tpep_pickup_datetime), 7) <= file_month"
        pickups = stream.selectExpr(
            "delivered_at", f"IF({is_plausible}, pickup, NULL) credible_pickup"
        )
        marks_writer = pickups.writeStream.foreachBatch(partial(self._mark, batch_id))
        checkpoint = f"{self.root}/marks-checkpoint"
        marks_writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint
        ).awaitTermination()
        status = "IF(pickup IS NULL, 'unusable', IF(pickup < cutoff, 'late', 'timely')) AS status"
        with_cutoff = batch.join(self._cutoffs(), "delivered_at")
        self.rows.write(
            batch_id, with_cutoff.selectExpr(*schema.DELIVERIES.names, "cutoff", status)
        )

    def _mark(self, parent_batch_id: int, batch: DataFrame, batch_id: int) -> None:
        if self.marks.has(batch_id):
            return
        high_water_marks = batch.groupBy("delivered_at").agg(
            expr("max(credible_pickup) AS latest_pickup"),
            expr(f"{parent_batch_id}L AS marked_for"),
            expr("year(delivered_at) AS year"),
        )
        self.marks.write(batch_id, high_water_marks)

    def _cutoffs(self) -> DataFrame:
        """Compute one cutoff per delivery time from the stored high-water marks."""
        high_water_marks = self.marks.all_rows()
        prior_batches = Window.orderBy("marked_for").rangeBetween(
            Window.unboundedPreceding, -1
        )
        row_count, first_out_of_order = (
            high_water_marks.withColumn(
                "newest", F.max("delivered_at").over(prior_batches)
            )
            .selectExpr(
                "count(*)", "string(min(IF(delivered_at < newest, delivered_at, NULL)))"
            )
            .first()
        )
        if first_out_of_order:
            raise OutOfOrderError(
                f"The delivery of {first_out_of_order} arrived after a later one. Rerun under a new root."
            )
        window = Window.orderBy(unix_micros("delivered_at"))
        latest_pickup = F.max("latest_pickup").over(
            window.rangeBetween(Window.unboundedPreceding, -1)
        )
        cutoff = latest_pickup - expr(f"INTERVAL {self.grace_days:d} DAYS")
        return as_lookup(
            high_water_marks.select("delivered_at", cutoff.alias("cutoff")).distinct(),
            row_count,
        )

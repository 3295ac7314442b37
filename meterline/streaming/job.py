"""Base classes for streaming jobs: starting, resuming and upserting batches into a table."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterline.session import configure, temporary_setting
from meterline.streaming.batch_table import BatchTable


class StreamJob(ABC):
    """A job that stores its tables and checkpoint under ``root`` and resumes there on restart."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = configure(spark)
        self.root = root

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Transform ``stream`` and return a writer configured with the job's sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last committed batch."""

    def start(
        self,
        stream: DataFrame,
        every: str | None = None,
        num_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` if omitted.

        A query's shuffle partition count is fixed when it first starts, and every batch commits
        a state store per partition. The default is one per core, so set ``num_partitions``
        explicitly when using dynamic allocation.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream).trigger(**trigger)
        num_partitions = num_partitions or self.spark.sparkContext.defaultParallelism
        with temporary_setting(
            self.spark, "spark.sql.shuffle.partitions", str(num_partitions)
        ):
            return writer.start(checkpointLocation=f"{self.root}/checkpoint")

    def catch_up(self, streams: Iterable[DataFrame]) -> DataFrame:
        """Resume and process all available data for each stream in turn, then return the result."""
        for stream in streams:
            self.start(stream).awaitTermination()
        return self.result()


class UpsertJob(StreamJob):
    """A job that upserts each batch into a table partitioned by calendar ``period``.

    A batch rewrites only the affected partitions and expires their older versions, so its cost
    does not grow with history. Partitions are daily, or yearly if a year has only a few rows.
    ``COLUMNS`` is the table's schema as DDL, excluding the period. ``USES_STATE_STORE`` indicates
    whether :meth:`changes` is a streaming aggregation.
    """

    COLUMNS: ClassVar[str]
    USES_STATE_STORE: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.table = BatchTable(
            spark, f"{root}/table", f"{self.COLUMNS}, period date", "period"
        )

    @abstractmethod
    def changes(self, trips: DataFrame) -> DataFrame:
        """Transform the trip stream into rows to upsert. Missing columns are filled with null."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Reduce the union of existing rows and incoming changes to the rows to write."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self.changes(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._upsert)
        )

    def result(self) -> DataFrame:
        return self.table.latest_rows().drop("period")

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice, so cache it to update the state store only once. That update
        # must happen even if the batch is already committed to the table.
        if self.USES_STATE_STORE:
            batch.persist()
        try:
            periods = list(self.table.rows_per_partition(batch))
            if not self.table.has(batch_id):
                existing = self.table.latest_rows(batch_id, periods)
                combined = existing.unionByName(batch, allowMissingColumns=True)
                merged = self.merge(combined).hint("rebalance", "period")
                self.table.write_versions(batch_id, merged, periods)
        finally:
            batch.unpersist()

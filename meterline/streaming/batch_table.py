"""An idempotent Parquet sink for micro-batches."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterline.session import configure, temporary_setting
from meterline.sources import files

ALL_PARTITIONS = ("*",)
_RETAINED_VERSIONS = 2
_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class BatchTable:
    """A table laid out as ``{path}/{partition}={value}/batch={id}``.

    Each batch writes only to its own directories and then creates a commit marker, so a retried
    batch finds earlier state unchanged and readers never see a partial batch. The table is either
    append-only (:meth:`all_rows`) or versioned, with each batch writing a new version of the
    partitions that it changes (:meth:`latest_rows`).

    ``columns`` is the schema as DDL, with the ``partition`` column last.
    """

    spark: SparkSession
    path: str
    columns: str
    partition: str
    _own_versions: dict[str, list[str]] = field(
        default_factory=dict, init=False, repr=False
    )

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has a commit marker. Spark only retries the latest batch."""
        return files.exists(self.spark, f"{self.path}/_done/{batch_id}")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write and commit a batch, overwriting partial output from an interrupted attempt."""
        (
            rows.withColumn("batch", lit(batch_id))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, "overwrite", partitionBy=[self.partition, "batch"])
        )
        files.make_folder(self.spark, f"{self.path}/_done/{batch_id}")
        self._supersede(f"{self.path}/_done", str(batch_id))

    def write_versions(
        self, batch_id: int, rows: DataFrame, partitions: Sequence[str]
    ) -> None:
        """Write new versions of ``partitions`` and expire older versions written by this run.

        The previous version is retained for readers that have already listed it. Versions from
        earlier runs are never removed; see :meth:`superseded_folders`.
        """
        self.write(batch_id, rows)
        for value in partitions:
            self._supersede(
                f"{self.path}/{self.partition}={value}", f"batch={batch_id}"
            )

    def all_rows(
        self, before: int | None = None, only: Sequence[str] = ALL_PARTITIONS
    ) -> DataFrame:
        """Read all batches with an id below ``before``, from the partitions in ``only``."""
        return self._read(
            [path for paths in self._folders(before, only) for path in paths]
        )

    def latest_rows(
        self, before: int | None = None, only: Sequence[str] = ALL_PARTITIONS
    ) -> DataFrame:
        """Read the latest version below batch id ``before`` of each partition in ``only``."""
        return self._read([paths[-1] for paths in self._folders(before, only)])

    def superseded_folders(self) -> list[str]:
        """List versions that :meth:`latest_rows` no longer reads, for a retention job to expire."""
        return [
            path for paths in self._folders(None, ALL_PARTITIONS) for path in paths[:-1]
        ]

    def rows_per_partition(self, rows: DataFrame) -> dict[str, int]:
        """Collect row counts by partition value. Assumes that a batch spans few partitions."""
        partition_expr = f"coalesce(string({self.partition}), '{_NULL_PARTITION}')"
        return dict(
            rows.groupBy(self.partition)
            .count()
            .selectExpr(partition_expr, "count")
            .collect()
        )

    def _supersede(self, parent: str, name: str) -> None:
        """Track a new version directory and delete this run's oldest beyond the retention limit."""
        versions = self._own_versions.setdefault(parent, [])
        if len(versions) < _RETAINED_VERSIONS:
            versions.append(name)
        elif files.exists(self.spark, f"{parent}/{name}"):
            versions.append(name)
            files.remove_own_folder(self.spark, f"{parent}/{versions.pop(0)}")

    def _folders(
        self, before: int | None, partitions: Sequence[str]
    ) -> list[list[str]]:
        """List each partition's batch directories, oldest first."""
        if before is None:
            commit_markers = files.glob(self.spark, f"{self.path}/_done/*")
            before = max(
                (int(path.rsplit("/", 1)[1]) + 1 for path in commit_markers), default=0
            )
        value_glob = "{" + ",".join(partitions) + "}"
        batches = defaultdict(list)
        for path in files.glob(
            self.spark, f"{self.path}/{self.partition}={value_glob}/batch=*"
        ):
            folder, batch_id = path.rsplit("/batch=", 1)
            if int(batch_id) < before:
                batches[folder].append(int(batch_id))
        return [
            [f"{folder}/batch={n}" for n in sorted(ids)]
            for folder, ids in batches.items()
        ]

    def _read(self, paths: list[str]) -> DataFrame:
        reader = configure(self.spark).read.schema(self.columns)
        if paths:
            reader = reader.option("basePath", self.path)
        # Cap listing parallelism, or Spark starts a task per directory just to list a few files.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with temporary_setting(self.spark, _LISTING_TASKS_SETTING, parallelism):
            return reader.parquet(*paths).drop("batch")

"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing lives only on an executor, so losing one costs a retried task and not the job.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat_ws,
    count,
    expr,
    lit,
    octet_length,
)

from meterline.functions.text import quoted
from meterline.session import configure
from meterline.sources import files

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TEXT_BYTES = 64 << 20

T = TypeVar("T")

_pending_releases: ContextVar[list[Callable[[], None]]] = ContextVar("pending_releases")


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterline-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application ends."""
    return files.create_temp_folder(
        spark, get_checkpoint_root(spark), f"meterline-{label}"
    )


def as_lookup(frame: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark ``frame`` for a broadcast join if its row count and string size are within the limits.

    Runs a job to measure the frame, unless ``rows`` is given and either exceeds the limit or there
    are no string columns. Above either limit, hints a sort-merge join, where AQE handles skew.
    """
    text_cols = [
        quoted(name)
        for name, dtype in frame.dtypes
        if dtype in ("string", "array<string>")
    ]
    text_bytes = 0
    if rows is None or (text_cols and rows <= MAX_BROADCAST_ROWS):
        text_bytes_expr = coalesce(
            F.sum(octet_length(concat_ws("", *text_cols))), lit(0)
        )
        rows, text_bytes = frame.select(count("*"), text_bytes_expr).first()
    can_broadcast = (
        rows <= MAX_BROADCAST_ROWS and text_bytes <= MAX_BROADCAST_TEXT_BYTES
    )
    return broadcast(frame) if can_broadcast else frame.hint("merge")


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate result, with the row count and metrics observed on write.

    Its files are retained until the application ends or ``release()`` deletes them.
    """

    frame: DataFrame
    rows: int
    metrics: Mapping[str, Any]
    release: Callable[[], None]

    def as_lookup(self) -> DataFrame:
        """Return the frame with a join hint, reusing the row count observed on write."""
        return as_lookup(self.frame, self.rows)

    def advance(self, frame: DataFrame, **metrics: Column) -> Snapshot:
        """Materialize the next iteration's state, then release this snapshot."""
        next_snapshot = snapshot(frame, **metrics)
        self.release()
        return next_snapshot


def snapshot(frame: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``frame`` to shared storage and collect ``metrics`` in the same pass.

    Writing a table truncates lineage like ``checkpoint()``, and also gives the planner its actual
    size. A checkpoint inherits a size estimate, which iterative self-joins square on each pass.
    """
    spark = configure(frame.sparkSession)
    path = scratch_folder(spark, "snapshot")
    release = partial(files.remove_own_folder, spark, path)
    _pending_releases.get([]).append(release)
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    frame.observe(observation, expr("count(*) AS rows"), *metric_cols).write.parquet(
        path, "append"
    )
    materialized = spark.read.schema(frame.schema).parquet(path)
    observed = dict(observation.get)
    return Snapshot(materialized, observed.pop("rows"), observed, release)


@contextmanager
def working_tables() -> Iterator[Callable[[Snapshot], Snapshot]]:
    """Release the snapshots this thread creates in the block when it exits, even on error.

    Yields a function that retains a snapshot, passing ownership to the enclosing block, if any.
    """
    outer_releases = _pending_releases.get([])
    releases = []

    def retain(result: Snapshot) -> Snapshot:
        releases.remove(result.release)
        outer_releases.append(result.release)
        return result

    token = _pending_releases.set(releases)
    try:
        yield retain
    finally:
        _pending_releases.reset(token)
        for release in releases:
            release()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so stragglers don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]

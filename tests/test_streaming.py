"""Test that streaming results are independent of micro-batch boundaries and job restarts."""

import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from meterline import schema
from meterline.plans import streams
from meterline.session import temporary_setting
from meterline.sources import files
from meterline.sources.dataset import load
from meterline.streaming.arrivals import (
    replay,
    replay_in_stored_order,
    replay_in_time_order,
    read_parquet_stream,
)
from meterline.streaming.batch_table import BatchTable
from meterline.streaming.ingestion import (
    TripDeduplicator,
    FeedIngest,
    LateTripClassifier,
)
from meterline.streaming.sequences import PickupSessions, DropoffFollowups
from meterline.streaming.summaries import (
    DailySummary,
    RouteLeaderboard,
    ZoneDemandWindows,
)
from tests.support import (
    DEFAULT_TRIP,
    make_arrow_table,
    assert_same_rows,
    assert_same_table,
    parse_datetime,
    frame,
    collect_rows,
    run_sql,
    trips,
)


def replay_batches(spark, *batches: list[dict]):
    """Replay the given batches as a stream, storing each row's batch ID in passenger_count."""
    rows = [
        row | {"passenger_count": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return replay(trips(spark, *rows), col("passenger_count"))


def make_pickups(*times: str) -> list[dict]:
    return [{"pickup_datetime": time, "dropoff_datetime": None} for time in times]


def replay_in_two_batches(spark, data_dir: str, table: str):
    df = load(spark, data_dir, table)
    if table == "monthly_trips":
        return replay_in_time_order(df, "delivered_at", arrivals=2)
    return replay_in_stored_order(df, arrivals=2)


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (FeedIngest, "raw_trips", streams.STREAM_INGEST_FEED_SQL),
        (DailySummary, "curated_trips", streams.STREAM_DAILY_SUMMARY_SQL),
        (ZoneDemandWindows, "curated_trips", streams.STREAM_ZONE_DEMAND_WINDOWS_SQL),
    ],
    ids=["file sink", "state store", "stored state"],
)
def test_reprocessing_written_batch_is_idempotent(
    spark, odd_dir, tmp_path, kind, table, sql
):
    job = kind(spark, str(tmp_path))
    arrivals = replay_in_two_batches(spark, odd_dir, table)
    job.catch_up([next(arrivals)])
    # Simulate a failure after the sink writes the batch but before Spark commits it.
    for commit in (tmp_path / "checkpoint" / "commits").iterdir():
        commit.unlink()
    assert_same_table(job.catch_up(arrivals), run_sql(odd_dir, sql))


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (DailySummary, "curated_trips", streams.STREAM_DAILY_SUMMARY_SQL),
        (ZoneDemandWindows, "curated_trips", streams.STREAM_ZONE_DEMAND_WINDOWS_SQL),
        (TripDeduplicator, "curated_trips", streams.STREAM_DISTINCT_TRIPS_SQL),
        (LateTripClassifier, "monthly_trips", streams.STREAM_LATE_TRIPS_SQL),
    ],
    ids=["state store", "stored state", "first copies", "cutoff"],
)
def test_uncommitted_batch_is_invisible_and_reprocessed_on_restart(
    spark, odd_dir, tmp_path, monkeypatch, kind, table, sql
):
    job = kind(spark, str(tmp_path))
    arrivals = replay_in_two_batches(spark, odd_dir, table)
    committed_rows = collect_rows(job.catch_up([next(arrivals)]))
    second_batch = next(arrivals)

    def fail_before_commit_marker(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "make_folder", fail_before_commit_marker)
        job.catch_up([second_batch])
    assert_same_rows(job.result(), committed_rows)
    assert_same_table(
        kind(spark, str(tmp_path)).catch_up([second_batch]), run_sql(odd_dir, sql)
    )


def test_file_with_old_modification_time_is_ingested(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = TripDeduplicator(spark, f"{tmp_path}/job")
    input_dir.mkdir()
    for vendor, mtime in (("1", 1_600_000_000), ("2", 1_000_000_000)):
        file = input_dir / f"{vendor}.parquet"
        pq.write_table(
            make_arrow_table([DEFAULT_TRIP | {"vendor_id": vendor}], schema.TRIPS), file
        )
        os.utime(file, (mtime, mtime))
        job.catch_up([read_parquet_stream(spark, str(input_dir), schema.TRIPS)])
    assert job.result().count() == 2


def test_replay_stages_rows_without_sorting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "meterline.streaming.arrivals.scratch_folder", lambda *_: str(tmp_path)
    )
    with temporary_setting(spark, "spark.sql.files.maxRecordsPerFile", "1"):
        list(replay(spark.range(20, numPartitions=1), expr("IF(id < 10, 1, 0)")))
    first_half_mtimes, second_half_mtimes = (
        [file.stat().st_mtime_ns for file in tmp_path.glob(f"inbox/{n}/*.parquet")]
        for n in (1, 0)
    )
    assert len(first_half_mtimes) == len(second_half_mtimes) == 10
    assert min(first_half_mtimes) < max(second_half_mtimes)


def test_batch_is_rebalanced_before_deduplication(spark, tmp_path, monkeypatch, capsys):
    original_write, plans = BatchTable.write, []

    def explain_and_write(table, batch_id, df):
        df.explain()
        plans.append(capsys.readouterr().out)
        original_write(table, batch_id, df)

    monkeypatch.setattr(BatchTable, "write", explain_and_write)
    records = [{}, {"vendor_id": None}, {"pickup_datetime": None}]
    duplicates_df = trips(spark, *records * 4).coalesce(1)
    arrivals = replay(duplicates_df, monotonically_increasing_id() % 2)
    result_df = TripDeduplicator(spark, str(tmp_path)).catch_up(arrivals)
    assert_same_rows(result_df, collect_rows(trips(spark, *records)))
    rebalance_pattern = re.compile(
        r"partial_.*hashpartitioning\(minute[^\n]*REBALANCE", re.DOTALL
    )
    assert len(plans) == 2 and all(map(rebalance_pattern.search, plans))


@pytest.mark.parametrize(
    "broadcast_rows", [1_000_000, 0], ids=["broadcast", "shuffled"]
)
def test_deduplication_scans_first_batch_once_and_later_batch_twice(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("meterline.workspace.MAX_BROADCAST_ROWS", broadcast_rows)
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    batch = make_pickups("2018-01-10 08:00", "2018-01-10 08:00:30", "2018-01-11 09:00")
    job = TripDeduplicator(spark, str(tmp_path))
    rows_read = []
    for stream in replay_batches(spark, batch, batch):
        query = job.start(stream)
        query.awaitTermination()
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert rows_read == [len(batch), 2 * len(batch)]
    assert job.result().count() == 2 * len(batch)
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize(
    "empty_at", [0, 1], ids=["empty first batch", "empty later batch"]
)
def test_edge_case_records_are_deduplicated_across_restarts(spark, tmp_path, empty_at):
    initial_records = [
        dict.fromkeys(schema.TRIP_COLUMNS),
        {"pickup_datetime": None},
        {"vendor_id": None, "total_amount": float("nan")},
        {"pickup_datetime": "1969-12-31 23:59:30"},
        {"pickup_datetime": "1970-01-01 00:00:30"},
    ]
    new_records = [{"pickup_datetime": None, "vendor_id": ""}, {"vendor_id": " 1"}, {}]
    batches = [initial_records * 2, (initial_records + new_records) * 2]
    batches.insert(empty_at, [])
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for batch_id, batch in enumerate(batches):
        arrow_table = make_arrow_table(
            [DEFAULT_TRIP | overrides for overrides in batch], schema.TRIPS
        )
        pq.write_table(arrow_table, input_dir / f"{batch_id}.parquet")
        job = TripDeduplicator(spark, f"{tmp_path}/job")
        result_df = job.catch_up(
            [read_parquet_stream(spark, str(input_dir), schema.TRIPS)]
        )
    assert_same_rows(
        result_df, collect_rows(trips(spark, *initial_records, *new_records))
    )


def test_running_job_ingests_new_files_and_preserves_session_config(spark, tmp_path):
    job = DailySummary(spark, str(tmp_path))
    arrivals = replay_batches(
        spark, make_pickups("2018-01-10"), make_pickups("2018-01-10", "2017-12-31")
    )
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "1234"):
        query = job.start(next(arrivals), every="100 milliseconds")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1234"
    try:
        query.processAllAvailable()
        next(arrivals)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.result().orderBy("date").select("trip_count")) == [
        (1,),
        (2,),
    ]


def test_late_pickup_merges_sessions_across_month_boundary(spark, tmp_path):
    first_batch = make_pickups(
        "2018-01-31 23:30", "2018-01-31 23:45", "2018-02-01 00:15"
    )
    late_batch = make_pickups("2018-02-01 00:00", "2018-02-01 00:30:00.000001")
    job = PickupSessions(spark, str(tmp_path))
    arrivals = replay_batches(spark, first_batch, late_batch)
    start = parse_datetime("2018-01-31 23:30")
    assert collect_rows(job.catch_up([next(arrivals)])) == [
        (1.0, start, parse_datetime("2018-01-31 23:45"), 2)
    ]
    assert collect_rows(job.catch_up(arrivals)) == [
        (1.0, start, parse_datetime("2018-02-01 00:15"), 4)
    ]


def test_dropoffs_match_pickups_from_earlier_and_later_batches(spark, tmp_path):
    dropoffs = [
        {
            "pickup_location_id": None,
            "dropoff_location_id": 1.0,
            "dropoff_datetime": time,
        }
        for time in (
            "2018-01-31 10:05",
            "2018-01-31 12:05",
            "2018-01-31 14:05",
            "2018-01-31 23:55",
        )
    ]
    earlier_pickups = make_pickups("2018-01-31 10:15", "2018-01-31 12:15:01")
    later_pickups = make_pickups(
        "2018-01-31 10:06", "2018-01-31 14:05", "2018-02-01 00:01"
    )
    job = DropoffFollowups(spark, str(tmp_path))
    result_df = job.catch_up(
        replay_batches(spark, earlier_pickups, dropoffs * 2, later_pickups)
    )
    assert_same_rows(
        result_df, [(1.0, 10, 2, 2), (1.0, 12, 2, 0), (1.0, 14, 2, 0), (1.0, 23, 2, 2)]
    )


def test_route_entering_leaderboard_has_cumulative_count(spark, tmp_path):
    to_zone_2 = {"dropoff_location_id": 2.0}
    to_zone_3 = {"dropoff_location_id": 3.0}
    lookup_df = frame(spark, schema.ZONE_LOOKUP, [(3, "North", "Quay")])
    job = RouteLeaderboard(spark, str(tmp_path), lookup_df, places=1)
    leaderboard_df = job.catch_up(
        replay_batches(spark, [to_zone_2] * 3 + [to_zone_3] * 2, [to_zone_3] * 2)
    )
    assert collect_rows(
        leaderboard_df.select("route_rank", "dropoff_zone", "trip_count")
    ) == [(1, "Quay", 4)]


@pytest.mark.parametrize("kind", [ZoneDemandWindows, PickupSessions, DropoffFollowups])
def test_batch_rewrites_only_affected_date_partitions(spark, tmp_path, kind):
    two_day_batch = make_pickups("2018-01-10 12:00", "2018-01-11 12:00")
    null_zone_batch = [dict.fromkeys(schema.ROUTE_COLUMNS)]
    one_trip = two_day_batch[1:]
    kind(spark, str(tmp_path)).catch_up(
        replay_batches(spark, two_day_batch, null_zone_batch, one_trip, one_trip)
    )
    partition_dirs = {
        str(path.relative_to(tmp_path))
        for path in tmp_path.glob("table/period=*/batch=*")
    }
    assert partition_dirs == {
        "table/period=2018-01-10/batch=0",
        "table/period=2018-01-11/batch=2",
        "table/period=2018-01-11/batch=3",
    }


def test_run_expires_only_its_own_versions(spark, tmp_path):
    schema_ddl = "value int, part string"
    for batch_ids in (range(1), range(1, 21)):
        table = BatchTable(spark, str(tmp_path), schema_ddl, "part")
        for batch_id in batch_ids:
            table.write_versions(
                batch_id, frame(spark, schema_ddl, [(batch_id, "a")]), ["a"]
            )
    assert {path.name for path in tmp_path.glob("part=a/*")} == {
        "batch=0",
        "batch=19",
        "batch=20",
    }
    assert {path.name for path in tmp_path.glob("_done/*")} == {"0", "19", "20"}
    assert collect_rows(table.latest_rows()) == [(20, "a")]


@pytest.mark.parametrize(
    ("kind", "table", "sql"),
    [
        (FeedIngest, "raw_trips", streams.STREAM_INGEST_FEED_SQL),
        (TripDeduplicator, "curated_trips", streams.STREAM_DISTINCT_TRIPS_SQL),
        (LateTripClassifier, "monthly_trips", streams.STREAM_LATE_TRIPS_SQL),
        (DailySummary, "curated_trips", streams.STREAM_DAILY_SUMMARY_SQL),
        (RouteLeaderboard, "curated_trips", streams.STREAM_TOP_ROUTES_SQL),
        (ZoneDemandWindows, "curated_trips", streams.STREAM_ZONE_DEMAND_WINDOWS_SQL),
        (PickupSessions, "curated_trips", streams.STREAM_ZONE_BUSY_SPELLS_SQL),
        (DropoffFollowups, "curated_trips", streams.STREAM_DROPOFF_FOLLOWUPS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_one_file_per_batch_matches_reference_sql(
    spark, odd_dir, tmp_path, kind, table, sql
):
    source_df = load(spark, odd_dir, table)
    input_dir = f"{tmp_path}/inbox"
    source_df.repartition(3).write.parquet(input_dir)
    extra_args = (
        [load(spark, odd_dir, "zone_lookup")] if kind is RouteLeaderboard else []
    )
    job = kind(spark, f"{tmp_path}/job", *extra_args)
    result_df = job.catch_up(
        [read_parquet_stream(spark, input_dir, source_df.schema, max_batch_bytes=1)]
    )
    assert (tmp_path / "job" / "checkpoint" / "commits" / "2").exists()
    assert_same_table(result_df, run_sql(odd_dir, sql))


def test_watermark_ignores_future_timestamps_and_out_of_order_delivery_fails(
    spark, tmp_path
):
    deliveries = [
        (
            0,
            "2018-01",
            "2018-03-01",
            ["2018-01-31 12:00:00", "2088-01-01 00:00:00", "soon"],
        ),
        (1, "2018-02", "2018-04-01", ["2018-01-24 11:59:59", " 2018-01-24 12:00:00"]),
        (2, "2018-02", "2018-03-15", ["2018-02-28 00:00:00"]),
    ]
    rows = [
        (month, delivered_at, str(n), time)
        for n, month, delivered_at, times in deliveries
        for time in times
    ]
    arrivals = replay(frame(spark, schema.DELIVERIES, rows), col("vendor_name"))
    job = LateTripClassifier(spark, str(tmp_path))
    expected = [
        ("2018-01", parse_datetime("2018-03-01"), None, 2, 0, 1),
        (
            "2018-02",
            parse_datetime("2018-04-01"),
            parse_datetime("2018-01-24 12:00"),
            1,
            1,
            0,
        ),
    ]
    with pytest.raises(
        StreamingQueryException, match="2018-03-15 .* arrived after a later one"
    ):
        job.catch_up(arrivals)
    assert_same_rows(job.result(), expected)


def test_batch_table_orders_versions_numerically_and_reads_null_partition(
    spark, tmp_path
):
    schema_ddl = "value int, part string"
    table = BatchTable(spark, str(tmp_path), schema_ddl, "part")
    table.write(9, frame(spark, schema_ddl, [(1, "a"), (2, None)]))
    table.write(10, frame(spark, schema_ddl, [(3, "a")]))
    assert_same_rows(table.latest_rows(), [(3, "a"), (2, None)])
    assert_same_rows(table.latest_rows(before=10, only=["a"]), [(1, "a")])
    null_partitions = list(
        table.rows_per_partition(frame(spark, schema_ddl, [(0, None)]))
    )
    assert_same_rows(table.all_rows(only=null_partitions), [(2, None)])
    assert table.superseded_folders() == [f"file:{tmp_path}/part=a/batch=9"]

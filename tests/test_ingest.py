"""Tests for ingesting the feed, yearly tables, monthly files and deliveries."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from meterline import schema
from meterline.analytics.profiling import compute_file_ranges
from meterline.ingest import cleaning, feed, layouts, monthly, years
from meterline.ingest.deliveries import DeliveryTable
from meterline.ingest.validation import ValidatedDeliveries
from meterline.operators.clustering import cluster_by_range, get_clustered_file_count
from meterline.operators.conform import MissingColumnsError
from meterline.session import temporary_setting
from meterline.sources.dataset import load, table_path
from meterline.sources.tables import read_table, write_table
from tests.support import (
    DEFAULT_TRIP,
    make_arrow_table,
    assert_same_rows,
    parse_datetime,
    frame,
    collect_rows,
    trips,
)

PICKUP_RANGE = {("first", "last"): "pickup_datetime"}


def make_feed(spark, *pickups):
    return frame(
        spark, schema.FEED, [{"tpeppickupdatetime": pickup} for pickup in pickups]
    )


def make_delivery(month: str, delivered_at: str, *totals: str) -> list[dict]:
    return [
        {"file_month": month, "delivered_at": delivered_at, "total_amount": t}
        for t in totals
    ]


def get_file_mtimes(directory) -> dict:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("*.parquet")}


def test_period_filter_includes_start_and_excludes_end(spark):
    in_period = ["2018-01-01 00:00:00", "2019-12-30 23:59:59.999"]
    out_of_period = ["2017-12-31 23:59:59.999", "2019-12-31 00:00:00", None]
    curated_df = feed.curate_trips(make_feed(spark, *in_period, *out_of_period)).select(
        "pickup_datetime"
    )
    assert_same_rows(
        curated_df,
        [
            (parse_datetime("2018-01-01 00:00:00"),),
            (parse_datetime("2019-12-30 23:59:59"),),
        ],
    )


def test_normalize_maps_improvement_surcharge_to_extra(spark):
    raw_df = frame(spark, schema.FEED, [{"extra": 9.0, "improvementsurcharge": " .3"}])
    assert collect_rows(feed.normalize(raw_df).select("extra")) == [(0.3,)]


def test_curate_trips_accepts_string_columns_in_any_case_and_order(spark, sample_dir):
    typed_df = load(spark, sample_dir, "raw_trips")
    string_df = typed_df.selectExpr(
        *(f"string({name}) AS {name.upper()}" for name in typed_df.columns[::-1])
    )
    assert_same_rows(
        feed.curate_trips(string_df), collect_rows(feed.curate_trips(typed_df))
    )


def test_ingest_overwrites_existing_table_and_is_idempotent(spark, odd_dir, tmp_path):
    source = table_path(odd_dir, "raw_trips")
    target = str(tmp_path)
    expected = collect_rows(feed.curate_trips(load(spark, odd_dir, "raw_trips")))
    write_table(spark.range(3), target)
    for _ in range(2):
        detail = feed.ingest_feed(spark, source, target)
        assert (detail.row_count, detail.location) == (len(expected), target)
        assert_same_rows(read_table(spark, target), expected)


def test_ingested_files_are_sorted_and_have_timestamp_statistics(
    spark, odd_dir, tmp_path
):
    feed.ingest_feed(spark, table_path(odd_dir, "raw_trips"), str(tmp_path))
    (file,) = tmp_path.glob("*.parquet")
    pickups = pq.read_table(file)["pickup_datetime"].to_pylist()
    statistics = pq.read_metadata(file).row_group(0).column(1).statistics
    assert pickups == sorted(pickups)
    assert (statistics.min, statistics.max) == (pickups[0], pickups[-1])


def test_ingested_files_have_disjoint_time_ranges(spark, sample_dir, tmp_path):
    source = table_path(sample_dir, "raw_trips")
    target = f"{tmp_path}/trips"
    detail = feed.ingest_feed(spark, source, target, rows_per_file=500)
    ranges = sorted(
        collect_rows(compute_file_ranges(read_table(spark, target), PICKUP_RANGE))
    )
    assert len(ranges) == -(-detail.row_count // 500) > 1
    assert all(earlier[1] < later[0] for earlier, later in zip(ranges, ranges[1:]))


def test_large_ingest_is_sorted_across_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    source = f"{tmp_path}/feed"
    target = f"{tmp_path}/trips"
    row_count = 1_100_000
    pickups_df = spark.range(row_count).selectExpr(
        "timestamp_seconds(1520000000 + id) tpeppickupdatetime"
    )
    write_table(
        pickups_df.crossJoin(make_feed(spark, None).drop("tpeppickupdatetime")), source
    )
    assert feed.ingest_feed(spark, source, target).row_count == row_count
    earlier, later = sorted(
        collect_rows(compute_file_ranges(read_table(spark, target), PICKUP_RANGE))
    )
    assert earlier[1] < later[0]
    assert earlier[2] == pytest.approx(later[2], rel=0.1)


@pytest.mark.parametrize(
    ("rows", "rows_per_file", "files"),
    [
        (0, None, 1),
        (4_400_000, None, 5),
        (26_000_000, None, 12),
        (800_000_000, None, 100),
        (26_000_000, 20_000_000, 2),
    ],
)
def test_file_size_grows_only_after_file_count_reaches_parallelism(
    spark, monkeypatch, rows, rows_per_file, files
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    assert get_clustered_file_count(spark, rows, rows_per_file) == files


@pytest.mark.parametrize(("is_stuck", "parts"), [("id % 2 = 0", 12), ("id < 6000", 1)])
def test_skewed_timestamp_is_split_across_partitions(spark, tmp_path, is_stuck, parts):
    ids_df = spark.range(0, 12_000, numPartitions=parts)
    skewed_df = ids_df.selectExpr(
        f"timestamp_seconds(60 * IF({is_stuck}, 5000, id)) AS time"
    )
    write_table(skewed_df, str(tmp_path))
    clustered_df = cluster_by_range(
        read_table(spark, str(tmp_path)), ["time"], files=12, row_count=12_000
    )
    sizes = [
        size
        for _, size in collect_rows(clustered_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(sizes) == 12_000 and max(sizes) <= 2000


@pytest.mark.parametrize(
    ("key", "files"),
    [
        ("timestamp_seconds(60 * n)", 12),
        ("timestamp_seconds(n DIV 2)", 12),
        ("string(n)", 300),
    ],
    ids=["hours within a file", "every hour exceeds a file", "text in many files"],
)
def test_range_partitions_are_balanced_and_disjoint_and_preserve_nulls(
    spark, tmp_path, key, files
):
    unsorted_df = spark.range(12_000).selectExpr(
        "IF(id < 5, NULL, id * 7919 % 12000 - 6000) AS n"
    )
    write_table(unsorted_df.selectExpr(f"{key} AS key"), str(tmp_path))
    clustered_df = cluster_by_range(
        read_table(spark, str(tmp_path)), ["key"], files, row_count=12_000
    )
    stats_df = clustered_df.groupBy(spark_partition_id()).agg(
        F.min("key"), F.max("key"), F.count("*")
    )
    _, min_keys, max_keys, sizes = zip(*sorted(collect_rows(stats_df)))
    assert sum(sizes) == 12_000 and sizes == pytest.approx(
        [12_000 / files] * files, abs=5
    )
    assert all(
        prev_max < next_min for prev_max, next_min in zip(max_keys, min_keys[1:])
    )


@pytest.mark.parametrize("copies", [0, 230, 600])
def test_compaction_preserves_rows_and_isolates_skewed_timestamp(
    spark, tmp_path, copies
):
    minutes = [*range(800), *[90] * copies]
    pickups = [parse_datetime("2018-01-01") + timedelta(minutes=n) for n in minutes]
    trips_df = trips(spark, *({"pickup_datetime": pickup} for pickup in pickups))
    source = f"{tmp_path}/source"
    target = f"{tmp_path}/target"
    write_table(trips_df, source)
    feed.compact_table(spark, source, target, max_files=8, split_ties=False)
    assert_same_rows(read_table(spark, target), collect_rows(read_table(spark, source)))
    ranges = collect_rows(compute_file_ranges(read_table(spark, target), PICKUP_RANGE))
    assert len(ranges) <= 8
    assert max(row[2] for row in ranges) <= max(len(minutes) / 4, minutes.count(90))
    with pytest.raises(ValueError, match="overlaps"):
        feed.compact_table(spark, source, f"{source}/inside")


def test_rebuild_only_rewrites_requested_years(spark, tmp_path):
    source = f"{tmp_path}/feed"
    root = tmp_path / "years"
    write_table(
        make_feed(spark, "2012-01-01", "2013-12-31 23:59:59.9", "2014-06-01"), source
    )
    years.rebuild_yearly_tables(spark, source, str(root))
    original_mtimes = get_file_mtimes(root / "2013")

    write_table(make_feed(spark, "2012-02-02", "2012-02-02", "2013-03-03"), source)
    years.rebuild_yearly_tables(spark, source, str(root), [2012, 2014])

    assert sorted(directory.name for directory in root.iterdir()) == [
        "2012",
        "2013",
        "2014",
        "_replaced",
    ]
    assert get_file_mtimes(root / "2013") == original_mtimes
    stored_df = years.read_yearly_tables(spark, str(root), range(2011, 2016))
    assert_same_rows(
        stored_df.select("table_year", "pickup_datetime"),
        [
            (2012, parse_datetime("2012-02-02")),
            (2012, parse_datetime("2012-02-02")),
            (2013, parse_datetime("2013-12-31 23:59:59")),
        ],
    )


def test_yearly_write_does_not_sort_by_partition(spark, tmp_path):
    pickup_expr = (
        "timestamp(IF(id < 10, '2019-06-01', '2018-06-01')) AS pickup_datetime"
    )
    descending_df = spark.range(20, numPartitions=1).selectExpr(pickup_expr)
    with temporary_setting(spark, "spark.sql.files.maxRecordsPerFile", "1"):
        assert years.write_yearly_tables(descending_df, str(tmp_path)) == {2018, 2019}
    mtimes_2019, mtimes_2018 = (
        get_file_mtimes(tmp_path / year).values() for year in ("2019", "2018")
    )
    assert len(mtimes_2019) == len(mtimes_2018) == 10
    assert min(mtimes_2019) < max(mtimes_2018)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_yearly_write_does_not_modify_shared_session_config(
    spark, tmp_path, monkeypatch
):
    original_write = DataFrameWriter.parquet
    observed_settings = []

    def spy_write(*args, **options):
        observed_settings.append(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        )
        original_write(*args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert years.write_yearly_tables(trips(spark, {}), str(tmp_path)) == {2018}
    assert observed_settings == ["0"]


def test_yearly_write_handles_more_years_than_concurrent_writers(spark, tmp_path):
    year_range = range(1990, 2030)
    trips_df = trips(
        spark,
        *({"pickup_datetime": f"{year}-06-01"} for year in [*year_range, *year_range]),
    )
    assert years.write_yearly_tables(trips_df.coalesce(1), str(tmp_path)) == set(
        year_range
    )
    expected = collect_rows(trips_df.selectExpr("year(pickup_datetime)", "*"))
    assert_same_rows(
        years.read_yearly_tables(spark, str(tmp_path), year_range), expected
    )


def test_table_year_comes_from_path_not_pickup_time(spark, tmp_path):
    write_table(trips(spark, {"pickup_datetime": "2018-01-10"}), f"{tmp_path}/2015")
    assert collect_rows(
        years.read_yearly_tables(spark, str(tmp_path), [2015]).select("table_year")
    ) == [(2015,)]


def test_prunes_timezone_naive_feed_files_outside_period(spark, tmp_path):
    for year in (2017, 2018, 2020):
        table = make_arrow_table([{"tpeppickupdatetime": f"{year}-06-01"}], schema.FEED)
        pq.write_table(table, tmp_path / f"{year} 100% é+.parquet")
    pruned_df, count = feed.prune_files_to_period(
        read_table(spark, str(tmp_path)), "2018", "2019"
    )
    # Corrupt the files outside the period so that any attempt to read them fails.
    for year in (2017, 2020):
        (tmp_path / f"{year} 100% é+.parquet").write_text("no parquet")
    assert ([trip[1] for trip in collect_rows(pruned_df)], count) == (
        [parse_datetime("2018-06-01")],
        1,
    )


def test_monthly_reader_accepts_schema_variants_and_rejects_missing_columns(
    spark, tmp_path
):
    typed = make_arrow_table([DEFAULT_TRIP], schema.TRIPS)
    renamed = typed.select(typed.column_names[::-1]).rename_columns(
        layouts.LAYOUTS["typed"]
    )
    string_typed = make_arrow_table([{"trip_distance": " 2.0"}], schema.MONTHLY_FILE)
    partly_typed = string_typed.drop_columns("trip_distance").append_column(
        "TRIP_DISTANCE", [[2]]
    )
    tables = (
        typed,
        renamed,
        string_typed,
        partly_typed,
        renamed.drop_columns("PULocationID"),
    )
    for month, table in enumerate(tables, start=1):
        pq.write_table(table, tmp_path / f"trips [a]_2018-0{month}.parquet")

    def read_months(*months: int):
        return monthly.read_monthly_files(
            spark, str(tmp_path), [2018], months, "trips [a]_"
        )

    assert_same_rows(
        read_months(1, 2),
        [(month, *collect_rows(typed)[0]) for month in ("2018-01", "2018-02")],
    )
    assert collect_rows(read_months(3, 4).select("trip_distance")) == [(2.0,), (2.0,)]
    with pytest.raises(
        MissingColumnsError, match="2018-05.parquet .* lacks: PULocationID"
    ):
        read_months(4, 5)


def test_cleaning_accounts_for_every_row_and_is_idempotent(spark, tmp_path):
    cases = [
        ("kept", {"vendor_id": "2"}),
        ("repeat", {"vendor_id": "2"}),
        ("reversed", {}),
        ("kept", {"trip_distance": 3.0}),
        ("refund", {"total_amount": -10.75}),
        ("repeat", {"total_amount": -10.75}),
        ("bad_amount", {"tip_amount": float("nan"), "passenger_count": 99}),
        ("bad_duration", {"dropoff_datetime": DEFAULT_TRIP["pickup_datetime"]}),
        ("bad_passengers", {"passenger_count": 15}),
        ("unknown_zone", {"dropoff_location_id": None}),
    ]
    trips_df = trips(spark, *(overrides for _, overrides in cases))
    source_path, clean_path, rerun_path, rejected_path = (
        f"{tmp_path}/{name}" for name in "abcd"
    )
    write_table(trips_df, source_path)
    cleaning.clean_table(spark, source_path, clean_path, rejected_path)
    stored_df = (
        read_table(spark, clean_path)
        .selectExpr("*", "'kept'")
        .union(read_table(spark, rejected_path))
    )
    assert_same_rows(
        stored_df,
        [(*row, verdict) for row, (verdict, _) in zip(collect_rows(trips_df), cases)],
    )

    cleaning.clean_table(spark, clean_path, rerun_path, rejected_path)
    assert [
        row[1:]
        for row in collect_rows(
            cleaning.summarize_verdicts(spark, rerun_path, rejected_path)
        )
    ] == [("kept", 2, 21.5)]


@pytest.mark.parametrize("flood", [0, 1500])
def test_cleaning_matches_rows_with_nulls_nans_and_signed_zeros(spark, flood):
    null_row = dict.fromkeys(schema.TRIP_COLUMNS)
    nan = float("nan")
    cases = [
        ("bad_amount", null_row),
        *[("repeat", null_row)] * (1 + flood),
        ("bad_duration", {"pickup_datetime": None}),
        ("bad_amount", {"total_amount": nan}),
        ("repeat", {"total_amount": -nan}),
        ("unknown_zone", {"pickup_location_id": nan}),
        ("repeat", {"pickup_location_id": -nan}),
        ("kept", {"pickup_location_id": 0.0, "extra": 0.0, "total_amount": 0.0}),
        ("repeat", {"pickup_location_id": -0.0, "extra": -0.0, "total_amount": -0.0}),
        ("kept", {"payment_type": "cash"}),
        ("kept", {"payment_type": "CASH"}),
        ("kept", {"payment_type": "cash "}),
        ("kept", {"vendor_id": ""}),
        # Two distinct refunds reverse the first two valid matching charges, ignoring duplicates.
        ("refund", {"vendor_id": None, "total_amount": -10.75}),
        *[("repeat", {"vendor_id": None, "total_amount": -10.75})] * (1 + flood),
        ("refund", {"vendor_id": None, "total_amount": -10.75, "tip_amount": None}),
        ("bad_passengers", {"vendor_id": None, "passenger_count": None}),
        ("reversed", {"vendor_id": None, "trip_distance": None}),
        ("repeat", {"vendor_id": None, "trip_distance": None}),
        ("reversed", {"vendor_id": None}),
        ("kept", {"vendor_id": None, "trip_distance": nan}),
        ("repeat", {"vendor_id": None, "trip_distance": nan}),
    ]
    trips_df = trips(spark, *(overrides for _, overrides in cases))
    expected = [
        (*row, verdict) for row, (verdict, _) in zip(collect_rows(trips_df), cases)
    ]
    assert_same_rows(cleaning.with_cleaning_verdicts(trips_df), expected)
    assert_same_rows(cleaning.with_cleaning_verdicts(trips_df.limit(0)), [])


def test_monthly_reader_skips_files_outside_period(spark, tmp_path):
    table = make_arrow_table([{"passenger_count": "2.5"}], schema.MONTHLY_FILE)
    pq.write_table(table, tmp_path / "cabs_2018-02.parquet")
    # Add a corrupt file outside the period so that any attempt to read it fails.
    (tmp_path / "cabs_2018-03.parquet").write_text("no parquet")
    loaded_df = monthly.read_monthly_files(
        spark, str(tmp_path), [2018], [1, 2], prefix="cabs_"
    )
    assert collect_rows(loaded_df.select("file_month", "passenger_count")) == [
        ("2018-02", 2)
    ]


JANUARY = make_delivery("2018-01", "2018-03-01", "1", "2", "2")
JANUARY_REDELIVERY = make_delivery("2018-01", "2018-06-01", "5", "n/a")
FEBRUARY = make_delivery("2018-02", "2018-04-01", "7")
EXPECTED_TOTALS = [
    ("2018-01", parse_datetime("2018-06-01"), 2, None, 5.0),
    ("2018-02", parse_datetime("2018-04-01"), 1, None, 7.0),
]


def test_delivery_overwrites_only_its_partition_and_only_if_newer(spark, tmp_path):
    table = DeliveryTable(spark, str(tmp_path))
    assert table.apply(frame(spark, schema.DELIVERIES, JANUARY + FEBRUARY)) == 2
    february_mtimes = get_file_mtimes(tmp_path / "trips" / "month_folder=2018-02")
    assert table.apply(frame(spark, schema.DELIVERIES, JANUARY_REDELIVERY)) == 1
    all_mtimes = get_file_mtimes(tmp_path)
    assert table.apply(frame(spark, schema.DELIVERIES, JANUARY + FEBRUARY)) == 0

    assert february_mtimes and february_mtimes.items() <= all_mtimes.items()
    assert get_file_mtimes(tmp_path) == all_mtimes
    assert table.ledger().count() == 3
    assert_same_rows(table.month_totals(), EXPECTED_TOTALS)


@pytest.mark.parametrize(
    "january", [JANUARY_REDELIVERY, JANUARY], ids=["same file", "older file"]
)
def test_apply_recovers_from_failure_before_ledger_write(
    spark, tmp_path, monkeypatch, january
):
    table = DeliveryTable(spark, str(tmp_path))
    deliveries_df = frame(
        spark, schema.DELIVERIES, JANUARY + JANUARY_REDELIVERY + FEBRUARY
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DeliveryTable, "_record", raise_interrupted)
        table.apply(deliveries_df)
    assert table.apply(frame(spark, schema.DELIVERIES, january + FEBRUARY)) == 0
    assert_same_rows(table.month_totals(), EXPECTED_TOTALS)
    assert_same_rows(table.ledger(), [totals[:2] for totals in EXPECTED_TOTALS])


def test_validation_casts_valid_rows_and_quarantines_invalid_rows_unchanged(
    spark, tmp_path
):
    (valid_row,) = make_delivery("2018-01", "2018-03-01", " 7.5 ")
    valid_row |= dict.fromkeys(
        ["tpep_pickup_datetime", "tpep_dropoff_datetime"], "2018-01-05 10:00:00"
    )
    valid_row |= {"passenger_count": "3000000000", "tip_amount": ""}
    # Synthetic invalid values, keyed by the first check that each row should fail.
    invalid_overrides = {
        "bad_pickup_time": {"tpep_pickup_datetime": None, "fare_amount": "?"},
        "bad_dropoff_time": {
            "tpep_dropoff_datetime": "2018-01-32 10:00:00",
            "fare_amount": "?",
        },
        "bad_number": {
            "surcharge": " 0,3",
            "tpep_pickup_datetime": "2017-01-05 10:00:00",
        },
        "outside_month": {
            "tpep_pickup_datetime": "2018-02-01 00:00:00",
            "mta_tax": " ",
        },
    }
    invalid_rows = {
        verdict: valid_row | overrides
        for verdict, overrides in invalid_overrides.items()
    }
    validated = ValidatedDeliveries(spark, str(tmp_path))
    validated.write(
        frame(spark, schema.DELIVERIES, [valid_row, *invalid_rows.values()])
    )

    assert validated.accepted().schema == schema.DELIVERED_TRIPS
    accepted_df = validated.accepted().select(
        "pickup_datetime", "passenger_count", "total_amount"
    )
    assert collect_rows(accepted_df) == [
        (parse_datetime("2018-01-05 10:00:00"), None, 7.5)
    ]
    raw_rows = collect_rows(make_arrow_table(invalid_rows.values(), schema.DELIVERIES))
    assert_same_rows(
        validated.quarantine(),
        [(*row, verdict) for row, verdict in zip(raw_rows, invalid_rows)],
    )


def test_validation_error_lists_missing_columns(spark, tmp_path):
    incomplete_df = frame(spark, schema.DELIVERIES, JANUARY).drop(
        "surcharge", "ratecodeid"
    )
    with pytest.raises(
        MissingColumnsError, match="Missing columns: ratecodeid, surcharge"
    ):
        ValidatedDeliveries(spark, str(tmp_path)).write(incomplete_df)

"""Tests that physical plans include the optimizations needed for large tables."""

import re
from collections import Counter

import pytest

from meterline import workspace
from meterline.analytics.enrichment import enrich
from meterline.ingest import cleaning, feed
from meterline.plans.catalog import QUERIES
from meterline.session import temporary_setting
from meterline.sources.dataset import load
from meterline.sources.tables import read_table, write_table
from tests.support import trips

SKEW_THRESHOLD = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


@pytest.fixture
def executed(spark, sample_dir, capsys):
    """Provide a function that runs a named query and returns its executed plan."""

    def run_and_explain(name: str, mode: str = "simple") -> str:
        spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
        result_df = QUERIES[name].run(spark, sample_dir)
        result_df.collect()
        result_df.explain(mode)
        return capsys.readouterr().out

    return run_and_explain


def extract_final_plan(plan: str) -> str:
    return plan.split("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("total_trips", []),
        ("trips_by_weekday", ["pickup_datetime"]),
        ("holiday_demand_effect", ["pickup_datetime"]),
        ("peak_trips_in_progress", ["pickup_datetime", "dropoff_datetime"]),
        ("zone_pickup_gaps", ["pickup_datetime", "pickup_location_id"]),
        ("top_routes", ["pickup_location_id", "dropoff_location_id"]),
        (
            "borough_flow_totals",
            ["pickup_location_id", "dropoff_location_id", "total_amount"],
        ),
    ],
)
def test_trips_are_scanned_once_with_column_pruning(executed, name, columns):
    (scan,) = [
        line
        for line in extract_final_plan(executed(name)).splitlines()
        if "curated_trips" in line
    ]
    assert re.findall(r"(\w+):", scan.split("ReadSchema: ")[1]) == columns


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("avg_total_by_date", "GreaterThanOrEqual(total_amount,0.0)"),
        ("top_routes", "LessThan(pickup_location_id,264.0)"),
        ("pickups_by_zone_date", "LessThan(pickup_datetime,"),
        ("pickup_grid_counts", "LessThanOrEqual(startlat,90.0)"),
    ],
)
def test_filters_are_pushed_down_to_scan(executed, name, pushed):
    assert pushed in executed(name)


def test_ingest_period_filter_is_pushed_down_to_feed_scan(
    spark, sample_dir, tmp_path, capsys
):
    write_table(load(spark, sample_dir, "raw_trips"), str(tmp_path))
    feed.curate_trips(read_table(spark, str(tmp_path))).explain("formatted")
    assert "GreaterThanOrEqual(tpeppickupdatetime," in capsys.readouterr().out


def test_top_routes_avoids_global_sort(executed):
    assert "TakeOrderedAndProject(limit=100" in extract_final_plan(
        executed("top_routes")
    )


def test_heavy_routes_total_reuses_exchange(executed):
    assert "ReusedExchange" in extract_final_plan(executed("approx_heavy_routes"))


@pytest.mark.parametrize(
    "name",
    [
        "locate_trip_zones",
        "route_fare_outliers",
        "trip_anomaly_scores",
        "trip_duration_model",
    ],
)
def test_per_trip_queries_avoid_shuffles_and_python_udfs(executed, name):
    plan = extract_final_plan(executed(name))
    assert not re.search(
        "Exchange (hash|range|Single)|NestedLoop|Cartesian|Python|Arrow", plan
    )


def test_enrichment_uses_broadcast_joins_with_auto_broadcast_disabled(
    spark, sample_dir, capsys
):
    table_names = ("curated_trips", "zone_lookup", "holidays")
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        enrich(*(load(spark, sample_dir, name) for name in table_names)).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["BroadcastHashJoin"] * 3


def test_cleaning_shuffles_and_sorts_trips_once(spark, sample_dir, capsys):
    cleaning.with_cleaning_verdicts(load(spark, sample_dir, "curated_trips")).explain()
    operators = re.findall(
        r"\b(Sort|\w*Exchange|\w+Aggregate|FileScan)\b", capsys.readouterr().out
    )
    assert operators == ["Sort", "Exchange", "FileScan"]


def test_cleaning_distributes_heavily_duplicated_record_across_tasks(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cleaning, "_REPEATS_PER_TASK", 100)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    write_table(spark.range(5001).crossJoin(trips(spark, {})).drop("id"), str(tmp_path))
    verdicts_df = cleaning.with_cleaning_verdicts(read_table(spark, str(tmp_path)))
    with_partition_id_df = verdicts_df.selectExpr("*", "spark_partition_id() AS task")
    rows = with_partition_id_df.collect()
    assert Counter(row.verdict for row in rows) == {"kept": 1, "repeat": 5000}
    assert max(Counter(row.task for row in rows).values()) <= 1500
    with_partition_id_df.explain()
    assert "ReusedExchange" in extract_final_plan(capsys.readouterr().out)


@pytest.mark.parametrize("name", ["repeat('é', 5)", "array('abcd', NULL, 'efghij')"])
@pytest.mark.parametrize(
    ("limit", "join"), [(30, "BroadcastHashJoin"), (29, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_text_size_limit(
    spark, monkeypatch, capsys, name, limit, join
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_TEXT_BYTES", limit)
    lookup_df = workspace.as_lookup(
        spark.range(3).selectExpr("id", f"{name} AS `a.name`"), rows=3
    )
    spark.range(10).join(lookup_df, "id").explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == [join]


def test_lookup_too_large_to_broadcast_uses_skew_join_for_hot_key(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", 99)
    lookup_df = workspace.snapshot(spark.range(100).toDF("zone")).as_lookup()
    skewed_df = spark.range(0, 80_000, numPartitions=8).selectExpr(
        "id", "IF(id % 9 = 0, id % 100, 7)"
    )
    with (
        temporary_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"
        ),
        temporary_setting(spark, SKEW_THRESHOLD, "1k"),
    ):
        joined_df = skewed_df.toDF("id", "zone").join(lookup_df, "zone", "left")
        assert len(joined_df.collect()) == 80_000
    joined_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["normalize_trips", "describe_trip_columns", "trip_anomaly_scores"]
)
def test_codegen_methods_stay_within_jit_size_limit(executed, name):
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", executed(name, "codegen"))
    assert 0 < max(map(int, method_sizes)) <= 8000

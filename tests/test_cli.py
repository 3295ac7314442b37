"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from meterline.cli import main
from meterline.ingest.monthly import stage_monthly_files
from meterline.plans.catalog import QUERIES
from meterline.plans.staging import stage_csv
from meterline.sources.dataset import load, table_path
from meterline.sources.tables import read_table, write_table
from tests.support import assert_same_table, collect_rows, run_sql


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command and reads its output table."""

    def run_command(*args):
        main([*map(str, args), "--output", f"{tmp_path}/result"])
        return read_table(spark, f"{tmp_path}/result")

    return run_command


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


@pytest.mark.usefixtures("spark")
def test_query_prints_result(odd_dir, capsys):
    main(["query", "trips_by_weekday", odd_dir])
    assert "Monday" in capsys.readouterr().out


def test_pipeline_preserves_row_count_from_ingest_to_report(
    spark, run, odd_dir, tmp_path
):
    table_dir = tmp_path / "table"
    compacted_dir = tmp_path / "compacted"
    feed_path = table_path(odd_dir, "raw_trips")
    count_2018_sql = (
        "SELECT count(*) FROM raw_trips WHERE year(tpeppickupdatetime) = 2018"
    )
    expected = collect_rows(run_sql(odd_dir, count_2018_sql))
    for command in (
        [
            "ingest",
            feed_path,
            table_dir,
            "--end",
            "2019-01-01",
            "--option",
            "mergeSchema=true",
        ],
        ["compact", table_dir, compacted_dir, "--max-files", 2],
        ["detail", compacted_dir],
        [
            "sql",
            "SELECT count(*) AS row_count FROM {trips}",
            "--table",
            f"trips={compacted_dir}",
        ],
    ):
        assert collect_rows(run(*command).select("row_count")) == expected
    zone_csvs = [
        stage_csv(spark, odd_dir, name) for name in ("zone_shapes", "zone_lookup")
    ]
    series_df = run("explore", compacted_dir, *zone_csvs, tmp_path / "report")
    assert (
        collect_rows(series_df.filter("series = 'total'").select("value")) == expected
    )


@pytest.mark.parametrize(
    ("command", "table", "query"),
    [
        ("years", "raw_trips", "build_year_tables"),
        ("validate", "monthly_trips", "validate_monthly_trips"),
        ("upsert", "monthly_trips", "upsert_monthly_deliveries"),
    ],
)
def test_load_commands_return_control_totals(
    run, odd_dir, tmp_path, command, table, query
):
    totals_df = run(command, table_path(odd_dir, table), tmp_path / "target")
    assert_same_table(totals_df, run_sql(odd_dir, QUERIES[query].sql))


def test_loads_cleans_and_clusters_files_with_renamed_columns(
    spark, run, odd_dir, tmp_path
):
    trips_df = load(spark, odd_dir, "curated_trips")
    write_table(
        trips_df.withColumnRenamed("tip_amount", "Gratuity"), f"{tmp_path}/files"
    )
    load_summary_df = run(
        "load",
        tmp_path / "files",
        tmp_path / "table",
        "--column",
        "tip_amount=gratuity",
    )
    assert collect_rows(load_summary_df) == [("own", trips_df.count())]

    totals_df = run(
        "clean", tmp_path / "table", tmp_path / "clean", tmp_path / "quarantine"
    )
    valid_count = collect_rows(
        totals_df.filter("verdict = 'kept'").selectExpr("sum(row_count)")
    )
    cluster_args = "--by", "payment_type", "fare_amount", "--rows-per-file", 50
    detail_df = run(
        "compact", tmp_path / "clean", tmp_path / "clustered", *cluster_args
    )
    assert (
        collect_rows(detail_df.filter("num_files > 1").select("row_count"))
        == valid_count
    )


def test_monthly_filters_files_by_year_and_month(spark, run, odd_dir, tmp_path):
    stage_monthly_files(load(spark, odd_dir, "monthly_trips"), f"{tmp_path}/files")
    loaded_df = run(
        "monthly", tmp_path / "files", "--years", 2017, 2019, "--months", 12
    )
    assert set(collect_rows(loaded_df.select("file_month"))) == {
        ("2017-12",),
        ("2019-12",),
    }


def test_stream_processes_available_input_files(spark, run, odd_dir, tmp_path):
    write_table(load(spark, odd_dir, "curated_trips"), f"{tmp_path}/inbox")
    command = ["stream", "top-routes", tmp_path / "inbox", tmp_path / "job"]
    with pytest.raises(SystemExit, match="--lookup-csv"):
        run(*command)
    top_routes_df = run(
        *command, "--lookup-csv", stage_csv(spark, odd_dir, "zone_lookup")
    )
    assert_same_table(top_routes_df, run_sql(odd_dir, QUERIES["stream_top_routes"].sql))

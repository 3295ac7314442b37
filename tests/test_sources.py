"""Tests for stored tables, views, CSV dimensions, staged downloads and the shared workspace."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from meterline import schema, workspace
from meterline.operators.conform import MissingColumnsError
from meterline.sources import files, geojson, tables, views, zone_csv
from meterline.sources.dataset import load
from tests.support import assert_same_rows, frame, collect_rows


def test_write_table_overwrites_rows_and_schema(spark, tmp_path):
    tables.write_table(spark.range(100), str(tmp_path))
    tables.write_table(frame(spark, "name string", [("new",)]), str(tmp_path))
    stored_df = tables.read_table(spark, str(tmp_path))
    assert (stored_df.columns, collect_rows(stored_df)) == (["name"], [("new",)])


def test_tables_support_non_default_file_format(spark, tmp_path):
    path = str(tmp_path)
    tables.write_table(spark.range(5), path, file_format="orc")
    detail_df = tables.table_detail(spark, path, file_format="orc")
    assert collect_rows(detail_df.select("format", "row_count", "column_count")) == [
        ("orc", 5, 1)
    ]


@pytest.mark.parametrize("target", ["my table", "my table/", "other/../my table", "."])
def test_rejects_overlapping_source_and_target_paths(spark, tmp_path, target):
    with pytest.raises(ValueError, match="overlaps"):
        tables.require_disjoint_paths(
            spark, f"{tmp_path}/my table", f"file:{tmp_path}/{target}"
        )
    tables.require_disjoint_paths(
        spark, f"{tmp_path}/my table", f"{tmp_path}/my table2"
    )


def test_in_place_overwrite_backs_up_previous_version(spark, tmp_path):
    path = f"{tmp_path}/my table"
    tables.write_table(spark.range(3), path)
    tables.write_table(tables.read_table(spark, path).filter("id > 0"), path)
    (backup_path,) = tmp_path.glob(f"{tables.REPLACED_FOLDER}/*/my table")
    assert [
        tables.read_table(spark, str(location)).count()
        for location in (path, backup_path)
    ] == [2, 3]


def test_failed_write_preserves_table_and_leaves_no_partial_files(spark, tmp_path):
    path = f"{tmp_path}/table"
    tables.write_table(spark.range(3), path)
    paths_before = set(tmp_path.rglob("*"))
    failing_df = spark.range(0, 100, numPartitions=1).filter(
        "assert_true(id < 99) IS NULL"
    )
    with pytest.raises(SparkRuntimeException):
        tables.write_table(failing_df, path, rows_per_file=10)
    assert set(tmp_path.rglob("*")) == paths_before
    assert tables.read_table(spark, path).count() == 3


def test_failed_promotion_rolls_back_to_previous_table(spark, tmp_path):
    tables.write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises((OSError, Py4JJavaError)):
        tables.promote_staged_table(
            spark, f"{tmp_path}/never staged", f"{tmp_path}/table"
        )
    assert tables.read_table(spark, f"{tmp_path}/table").count() == 3


def test_run_sql_resolves_paths_and_views_and_ignores_unknown_placeholders(
    spark, tmp_path
):
    tables.write_table(spark.range(5), str(tmp_path))
    result_df = views.run_sql(
        spark,
        "SELECT '{other}', count(*) FROM {numbers} JOIN wanted USING (id)",
        tables={"numbers": str(tmp_path)},
        views={"wanted": spark.range(3, 9)},
    )
    assert collect_rows(result_df) == [("{other}", 2)]


def test_read_options_are_passed_to_reader(spark, tmp_path):
    tables.write_table(spark.range(20), f"{tmp_path}/deep/down")
    views.register_parquet_view(
        spark, tmp_path.as_uri(), "nested feed", {"recursiveFileLookup": "true"}
    )
    assert views.preview(spark, "nested feed").count() == 10


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        "a,b",
        '"',
        '\\"',
        "a\r\nb",
        "\r",
        "#x",
        "N/A",
        "é",
        "x" * 200_000,
    ]
    rows = [(n, text, text, text) for n, text in enumerate(texts)]
    zone_csv.write_csv(frame(spark, schema.ZONE_LOOKUP, rows), f"{tmp_path}/zones")
    assert_same_rows(zone_csv.read_zone_lookup(spark, f"{tmp_path}/zones"), rows)


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    lookup_path = tmp_path / "lookup.csv"
    shapes_path = tmp_path / "shapes.csv"
    lookup_path.write_bytes(
        b"Zone,Notes,service_zone,Borough,LocationID\r\nQuay,x,,N/A,7\r\n"
    )
    shapes_path.write_text("LocationID,borough,zone,the_geom,OBJECTID\n7.0,,Quay,,1\n")
    zone_csv.register_zone_views(spark, str(lookup_path), str(shapes_path))
    assert collect_rows(spark.table("taxi_zones")) == [(7, "N/A", "Quay", None)]
    assert collect_rows(spark.table("taxi_zone_shapes")) == [(1, None, "Quay", 7, None)]
    with pytest.raises(MissingColumnsError, match="objectid, the_geom"):
        zone_csv.read_zone_shapes(spark, str(lookup_path))


@pytest.mark.parametrize(
    "reachable", [{"file": "file"}, {}], ids=["PyArrow", "Hadoop only"]
)
def test_staging_overwrites_only_files_with_same_name(
    spark, tmp_path, monkeypatch, reachable
):
    monkeypatch.setattr(geojson, "_ARROW_SCHEMES", reachable)
    staging_dir = tmp_path / "new folder"
    for downloads in (
        [("a.json", "old and long"), ("b.json", "kept")],
        [("a.json", "é\r\n")],
    ):
        geojson.stage_downloads(
            frame(spark, schema.DOWNLOADS, downloads), str(staging_dir)
        )
    staged_files = {
        file.name: file.read_bytes()
        for file in staging_dir.iterdir()
        if file.suffix != ".crc"
    }
    assert staged_files == {"a.json": "é\r\n".encode(), "b.json": b"kept"}


def test_staging_rejects_path_traversal(spark, tmp_path):
    downloads_df = frame(spark, schema.DOWNLOADS, [("../outside.json", "{}")])
    with pytest.raises(SparkRuntimeException, match="not a plain file name"):
        geojson.stage_downloads(downloads_df, f"{tmp_path}/inside")
    assert not (tmp_path / "outside.json").exists()


def test_list_files_excludes_markers_checksums_and_directories(spark, tmp_path):
    for name in ("_data.json", "_SUCCESS", ".data.json.crc", f".{'0' * 32}.part"):
        (tmp_path / name).touch()
    (tmp_path / "folder").mkdir()
    listing_df = files.list_files(spark, str(tmp_path))
    assert collect_rows(listing_df.select("file_name", "size_bytes")) == [
        ("_data.json", 0)
    ]


def test_failed_downloads_are_reported(spark, odd_dir, tmp_path):
    downloads_df = geojson.with_escaped_file_names(load(spark, odd_dir, "zone_geojson"))
    geojson.stage_downloads(downloads_df, str(tmp_path))
    (tmp_path / "_unescaped.json").write_text(
        '{"type": "FeatureCollection", "features": []}'
    )
    unreadable = {
        Path(row[0]).stem
        for row in collect_rows(geojson.find_unreadable_files(spark, str(tmp_path)))
    }
    malformed = {"cut_off", "twice", "in_a_list", "one_feature", "error", "empty"}
    assert unreadable == malformed | {"_unescaped"}


def test_move_does_not_overwrite_existing_target(spark, tmp_path):
    for name in ("a", "b"):
        (tmp_path / name).write_text(name)
    with pytest.raises(OSError, match="Cannot move"):
        files.move(spark, f"{tmp_path}/a", f"{tmp_path}/b")
    assert (tmp_path / "b").read_text() == "b"


def test_snapshot_writes_under_checkpoint_root_and_collects_metrics(spark):
    numbers_df = spark.range(10)
    snapshot = workspace.snapshot(numbers_df, total=F.sum("id"))
    assert (snapshot.rows, snapshot.metrics) == (10, {"total": 45})
    root = workspace.get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in snapshot.frame.inputFiles())


def test_retained_table_is_deleted_when_outer_scope_exits(spark, new_tables):
    unscoped = workspace.snapshot(spark.range(3))
    with pytest.raises(InterruptedError), workspace.working_tables():
        with workspace.working_tables() as retain:
            retained = retain(
                workspace.snapshot(workspace.snapshot(unscoped.frame).frame)
            )
        assert (len(new_tables()), retained.frame.count()) == (2, 3)
        raise InterruptedError
    assert (len(new_tables()), unscoped.frame.count()) == (1, 3)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
    )
    assert workspace.get_checkpoint_root(configured_session) == "/shared"


def test_local_session_falls_back_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert workspace.get_checkpoint_root(session) == workspace.get_checkpoint_root(
        session
    )
    assert [str(path) for path in tmp_path.iterdir()] == checkpoint_dirs[1:]

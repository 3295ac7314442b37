"""Tests for column expressions: string parsing, payment labels and geometry functions."""

import json
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.functions import geometry
from meterline.functions.text import parse_number, parse_time, parse_whole_number
from meterline.functions.trips import duration_seconds, payment_label
from tests.support import parse_datetime, frame, collect_rows, trips

SQUARE = "(0 0, 2 0, 2 2, 0 2, 0 0)"


def apply_to_strings(spark, column_fn, texts) -> list:
    df = frame(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in collect_rows(df.select(column_fn("text")))]


def assert_outputs(spark, column_fn, expected: dict) -> None:
    assert dict(zip(expected, apply_to_strings(spark, column_fn, expected))) == expected


def parse_outlines(spark, *wkt_strings):
    df = frame(spark, "wkt string", [(wkt,) for wkt in wkt_strings])
    return df.select(geometry.geometry_from_wkt("wkt").alias("outline"))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789.eE+- ,dfx\t\n", max_size=5), min_size=200, max_size=200
    )
)
def test_parse_number_accepts_only_decimal_strings(spark, texts):
    decimal_pattern = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *")
    expected = [
        float(text) if decimal_pattern.fullmatch(text) else None for text in texts
    ]
    assert apply_to_strings(spark, parse_number, texts) == expected


def test_parse_number_rejects_special_literals_accepted_by_spark_cast(spark):
    assert_outputs(
        spark,
        parse_number,
        dict.fromkeys(["NaN", "inf", "Infinity", "1d", "0x1p3", None]),
    )


def test_parse_whole_number_preserves_precision(spark):
    above_double_precision = 2**53 + 1
    valid_cases = {
        " 12 ": 12,
        "12.0": 12,
        "1e2": 100,
        str(above_double_precision): above_double_precision,
    }
    assert_outputs(
        spark,
        parse_whole_number,
        valid_cases | dict.fromkeys(["12.5", "1e19", "1e99", "x", ""]),
    )


def test_parse_time_requires_valid_timestamp_in_full_format(spark):
    out_of_range = ["2019-02-29 00:00:00", "2018-01-01 24:00:00", "0000-01-01 00:00:00"]
    malformed = [
        "2018",
        "2018-01-01",
        "2018-1-1 0:0:0",
        "2018-01-01 00:00:00Z",
        "01/01/2018 00:00",
    ]
    leap_day = {" 2020-02-29 23:59:59 ": parse_datetime("2020-02-29 23:59:59")}
    assert_outputs(
        spark, parse_time, leap_day | dict.fromkeys(out_of_range + malformed)
    )


def test_payment_label_uses_numeric_value_of_code(spark):
    known_codes = {
        " 1": "Credit card",
        "02": "Cash",
        "3.9": "No charge",
        "4 ": "Dispute",
        "5": "Unknown",
    }
    fallback_codes = dict.fromkeys(
        ["0", "6", "-1", "1e30", "CASH", "", None], "Voided trip"
    )
    assert_outputs(spark, payment_label, known_codes | fallback_codes)


def test_duration_truncates_timestamps_to_seconds_before_subtracting(spark):
    trip = {
        "pickup_datetime": "2018-01-01 00:00:00.9",
        "dropoff_datetime": "2018-01-01 00:00:02.1",
    }
    assert collect_rows(trips(spark, trip).select(duration_seconds())) == [(2,)]


def test_wkt_preserves_all_polygons_rings_and_points_in_order(spark):
    wkt = f" multiPolygon(({SQUARE} , (1 1,+1.5 1,1 .15e1,1. 1)),\n({SQUARE})) "
    square = [[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]
    hole = [[1, 1], [1.5, 1], [1, 1.5], [1, 1]]
    expected = {
        "type": "MULTIPOLYGON",
        "srid": 4326,
        "polygons": [[square, hole], [square]],
    }
    assert collect_rows(parse_outlines(spark, wkt)) == [(expected,)]


def test_malformed_wkt_returns_null(spark):
    # Synthetic inputs, each rejected for a different reason.
    invalid_wkts = [
        None,
        "POLYGON EMPTY",
        "POINT (0 0)",
        f"POLYGON ({SQUARE}",
        f"POLYGON (({SQUARE}))",
        f"MULTIPOLYGON ({SQUARE})",
        f"POLYGON ({SQUARE}) x",
        f"POLYGON ({SQUARE}, (0 0, 1 1, 0 0))",
        "POLYGON ((0 0, 2 0, 2 2, 0 2))",
        "POLYGON ((0 0 0, 2 0 0, 2 2 0, 0 0 0))",
        "POLYGON ((0 0, 1e999 0, 2 2, 0 0))",
    ]
    assert collect_rows(parse_outlines(spark, *invalid_wkts)) == [(None,)] * len(
        invalid_wkts
    )


def test_large_ring_is_parsed_without_truncation(spark):
    points = ", ".join(f"{i}.5 {i % 7}" for i in range(50_000))
    parsed_df = parse_outlines(spark, f"POLYGON (({points}, 0.5 0))")
    assert collect_rows(parsed_df.select(geometry.point_count("outline"))) == [
        (50_001,)
    ]


def test_wkt_geometry_round_trips_through_geojson(spark):
    parsed_df = parse_outlines(
        spark, f"POLYGON ({SQUARE})", f"MULTIPOLYGON (({SQUARE}), ({SQUARE}))"
    )
    geojson_rows = collect_rows(
        parsed_df.select(geometry.geometry_to_geojson("outline"))
    )
    documents = [json.loads(text) for (text,) in geojson_rows]
    rows = [
        (document["type"], json.dumps(document["coordinates"]))
        for document in documents
    ]
    geojson_df = frame(spark, "type string, coordinates string", rows)
    round_trip_df = geojson_df.select(
        geometry.geometry_from_geojson("type", "coordinates")
    )
    assert collect_rows(round_trip_df) == collect_rows(parsed_df)


def test_area_subtracts_holes_regardless_of_winding_order(spark):
    holes = ("(0 0, 1 0, 1 1, 0 0)", "(0 0, 1 1, 1 0, 0 0)")
    parsed_df = parse_outlines(
        spark, *(f"POLYGON ({SQUARE}, {hole})" for hole in holes)
    )
    expected = pytest.approx(3.5 * 111.32**2 * math.cos(math.radians(1)))
    assert (
        collect_rows(parsed_df.select(geometry.area_km2("outline")))
        == [(expected,)] * 2
    )

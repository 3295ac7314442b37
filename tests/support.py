"""Shared test helpers for building small tables, querying DuckDB and comparing rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline import schema
from meterline.sources.dataset import TABLES, table_path

DEFAULT_TRIP = {
    "vendor_id": "1",
    "pickup_datetime": "2018-01-10 08:00:00",
    "dropoff_datetime": "2018-01-10 08:10:00",
    "store_and_fwd_flag": "N",
    "rate_code_id": "1",
    "pickup_location_id": 1.0,
    "dropoff_location_id": 2.0,
    "passenger_count": 1,
    "trip_distance": 2.0,
    "fare_amount": 9.0,
    "extra": 0.25,
    "mta_tax": 0.5,
    "tip_amount": 1.0,
    "tolls_amount": 0.0,
    "total_amount": 10.75,
    "payment_type": "1",
}


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _strip_time_zones(arrow_schema: pa.Schema) -> pa.Schema:
    return pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in arrow_schema
    )


def make_arrow_table(rows: Iterable[Mapping], table_schema: StructType) -> pa.Table:
    """Build an Arrow table. Timestamps and dates may be strings; missing values become null."""
    rows = list(rows)
    arrays = {}
    for field in _strip_time_zones(to_arrow_schema(table_schema)):
        values = [row.get(field.name) for row in rows]
        if pa.types.is_temporal(field.type):
            strings = [value and str(value) for value in values]
            arrays[field.name] = pa.array(strings, pa.string()).cast(field.type)
        else:
            arrays[field.name] = pa.array(values, field.type)
    return pa.table(arrays)


def frame(
    spark: SparkSession, table_schema: StructType | str, rows: Iterable
) -> DataFrame:
    """Build a DataFrame from dicts or tuples."""
    table_schema = (
        StructType.fromDDL(table_schema)
        if isinstance(table_schema, str)
        else table_schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(table_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, table_schema), table_schema)


def trips(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build a trips DataFrame with one row per mapping of overrides to ``DEFAULT_TRIP``."""
    return frame(
        spark, schema.TRIPS, [DEFAULT_TRIP | override for override in overrides]
    )


def collect_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Collect a result to Arrow with naive UTC timestamps, regardless of the local time zone."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return table.cast(_strip_time_zones(table.schema))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in collect_arrow(result).columns)))


def collect_pandas(result: DataFrame) -> pd.DataFrame:
    return collect_arrow(result).to_pandas()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` available by name."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(table_path(data_dir, name)).create(name)
        return pa.table(connection.sql(statement))


def _sort_key(row: tuple) -> list:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return [
        non_float_key,
        [f"{value + 0.0:.11g}" if isinstance(value, float) else "" for value in row],
    ]


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match as multisets. Doubles get a tolerance to allow for summation order."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    table = collect_arrow(actual)
    assert table.schema == _strip_time_zones(expected.schema)
    assert_same_rows(collect_rows(table), collect_rows(expected))

"""Read trip files with differing column names, order and types into one curated table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from meterline import schema
from meterline.operators.conform import MissingColumnsError, conform_to_schema
from meterline.session import configure
from meterline.sources import files
from meterline.sources.tables import read_paths, require_disjoint_paths, write_table
from meterline.workspace import run_concurrently

Layouts = Mapping[str, Mapping[str, str]]

# Each layout maps curated column names to source names. Unmapped columns keep their names.
LAYOUTS: Layouts = {
    "feed": schema.FEED_NAMES,
    "text": schema.MONTHLY_NAMES,
    "typed": {
        "vendor_id": "VendorID",
        "pickup_location_id": "PULocationID",
        "dropoff_location_id": "DOLocationID",
    },
    "curated": {},
}


def read_trip_files(
    spark: SparkSession, paths: Sequence[str], layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Read all Parquet files under ``paths`` as ``file_path``, ``layout`` and the curated columns.

    By default Spark applies one file's schema to all files and fills missing columns with null.
    To avoid this, each footer is read first and files with the same schema are scanned together.
    Raises :class:`MissingColumnsError` if a file matches no layout.
    """
    data_files = [file for path in paths for file in files.list_data_files(spark, path)]
    file_schemas = run_concurrently(
        spark, [partial(files.parquet_schema, spark, file) for file in data_files]
    )
    files_by_schema = defaultdict(list)
    for file, file_schema in zip(data_files, file_schemas):
        files_by_schema[file_schema].append(file)
    reader = configure(spark).read
    scans = [
        _conform_to_trip_schema(
            reader.parquet(*map(files.escape_glob, group)), group[0], layouts
        )
        for group in files_by_schema.values()
    ]
    if not scans:
        return _conform_to_trip_schema(read_paths(spark, [], schema.TRIPS), "", LAYOUTS)
    return reduce(DataFrame.union, scans)


def load_trip_files(
    spark: SparkSession, folder: str, target: str, layouts: Layouts = LAYOUTS
) -> None:
    """Overwrite ``target`` with the trips in ``folder``, with ``layout`` as the first column."""
    require_disjoint_paths(spark, folder, target)
    write_table(read_trip_files(spark, [folder], layouts).drop("file_path"), target)


def _conform_to_trip_schema(df: DataFrame, file: str, layouts: Layouts) -> DataFrame:
    source_cols = {name.lower() for name in df.columns}

    def get_missing_columns(layout: str) -> list[str]:
        expected_cols = (
            layouts[layout].get(column, column) for column in schema.TRIP_COLUMNS
        )
        return [name for name in expected_cols if name.lower() not in source_cols]

    layout = min(layouts, key=lambda name: len(get_missing_columns(name)))
    if get_missing_columns(layout):
        raise MissingColumnsError(
            f"{file} is closest to the layout '{layout}', but lacks: {', '.join(get_missing_columns(layout))}"
        )
    lineage_cols = {"file_path": col("_metadata.file_path"), "layout": lit(layout)}
    return conform_to_schema(
        df.withColumns(lineage_cols),
        schema.TRIPS,
        layouts[layout],
        keep=list(lineage_cols),
    )

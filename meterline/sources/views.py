"""SQL over table paths and named views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.text import quoted
from meterline.session import configure
from meterline.sources.tables import read_table


def register_parquet_view(
    spark: SparkSession, uri: str, view: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Register the Parquet data at ``uri`` as a temp view. No rows are read yet."""
    df = read_table(spark, uri, options=options)
    df.createOrReplaceTempView(quoted(view))
    return df


def preview(spark: SparkSession, view: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary rows from a view."""
    return spark.sql(f"SELECT * FROM {quoted(view)} LIMIT {limit:d}")


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, str] | None = None,
    views: Mapping[str, DataFrame] | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Run SQL that references ``tables`` by ``{name}`` placeholder and ``views`` by name."""
    for name, df in (views or {}).items():
        df.createOrReplaceTempView(name)
    for name, path in (tables or {}).items():
        statement = statement.replace(f"{{{name}}}", f"{file_format}.{quoted(path)}")
    return configure(spark).sql(statement)

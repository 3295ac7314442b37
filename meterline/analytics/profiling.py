"""Data profiling for any table: row distribution and column statistics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, get, lit, map_from_arrays
from pyspark.sql.types import NumericType, StringType, StructField, TimestampType

from meterline.functions.text import parse_number, quoted

# Spark's codegen supports up to 100 aggregation buffer fields, and each column needs eight.
_COLUMNS_PER_SCAN = 12


def count_rows_per_partition(df: DataFrame) -> DataFrame:
    """Return the row count of each non-empty partition, smallest first, with the table total."""
    by_partition = df.selectExpr("spark_partition_id() AS partition_id").groupBy(
        "partition_id"
    )
    return summarize_partition_counts(by_partition.agg(expr("count(*) AS row_count")))


def summarize_partition_counts(counts: DataFrame) -> DataFrame:
    """Build :func:`count_rows_per_partition` output from a ``row_count`` per ``partition_id``."""
    with_total = counts.selectExpr("*", "sum(row_count) OVER () AS table_rows")
    return with_total.orderBy("row_count", "partition_id")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: non-null count, mean, sample standard deviation, min and max.

    For string columns, the mean and standard deviation cover values that parse as numbers. Numeric
    columns populate ``min_number`` and ``max_number``; all others use ``min_text`` and ``max_text``.
    Columns are profiled in batches, so with columnar storage each is still read only once.
    """
    string_cols = [field.name for field in df.schema if field.dataType == StringType()]
    non_string_fields = [field for field in df.schema if field.dataType != StringType()]
    profiles = [
        _describe_typed_columns(
            df, non_string_fields[start : start + _COLUMNS_PER_SCAN]
        )
        for start in range(0, len(non_string_fields), _COLUMNS_PER_SCAN)
    ]
    if string_cols:
        profiles.append(_describe_string_columns(df, string_cols))
    return reduce(DataFrame.unionByName, profiles)


def _describe_typed_columns(df: DataFrame, fields: list[StructField]) -> DataFrame:
    profiles = map_from_arrays(lit([field.name for field in fields]), "profiles")
    return (
        df.selectExpr(
            f"array({', '.join(map(_build_profile_sql, fields))}) AS profiles"
        )
        .select(explode(profiles).alias("column_name", "profile"))
        .select("column_name", "profile.*")
    )


def _build_profile_sql(field: StructField) -> str:
    if isinstance(field.dataType, NumericType):
        as_number, as_text = "double({})", "string(NULL)"
    elif field.dataType == TimestampType():
        as_number = "double(NULL)"
        as_text = "date_format({}, 'yyyy-MM-dd HH:mm:ss')"
    else:
        as_number, as_text = "double(NULL)", "string({})"
    column = quoted(field.name)
    numeric_expr = as_number.format(column)
    min_expr = f"min({column})"
    max_expr = f"max({column})"
    return f"""struct(
        count({column}) AS value_count, avg({numeric_expr}) AS mean, stddev({numeric_expr}) AS stddev,
        {as_number.format(min_expr)} AS min_number, {as_number.format(max_expr)} AS max_number,
        {as_text.format(min_expr)} AS min_text, {as_text.format(max_expr)} AS max_text)"""


def _describe_string_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile string columns from value counts, so repeated codes are parsed and compared once."""
    stack_args = ", ".join(
        f"{position}, {quoted(name)}" for position, name in enumerate(columns)
    )
    value_counts = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (position, text)")
        .groupBy("position", "text")
        .count()
        .withColumn("number", parse_number("text"))
    )
    totals = value_counts.groupBy("position").agg(
        expr("sum(count) FILTER (WHERE text IS NOT NULL) AS texts"),
        expr("sum(count) FILTER (WHERE number IS NOT NULL) AS numbers"),
        expr(
            "sum(count * number) / sum(count) FILTER (WHERE number IS NOT NULL) AS mean"
        ),
    )
    column_stats = (
        value_counts.join(
            broadcast(totals), "position"
        )  # Safe to broadcast: one row per column.
        .groupBy(*totals.columns)
        .agg(
            expr("sum(count * pow(number - mean, 2)) AS squares"),
            expr("min(text) AS min_text"),
            expr("max(text) AS max_text"),
        )
    )
    # Left join from the column names so that an empty table still yields one row per column.
    columns_df = df.sparkSession.tvf.posexplode(lit(columns)).toDF(
        "position", "column_name"
    )
    return columns_df.join(column_stats, "position", "left").selectExpr(
        "column_name",
        "coalesce(texts, 0) AS value_count",
        "mean",
        "sqrt(try_divide(squares, numbers - 1)) AS stddev",
        "double(NULL) AS min_number",
        "double(NULL) AS max_number",
        "min_text",
        "max_text",
    )


def count_non_null_values(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based position and non-null count, with the total row count."""
    count_exprs = ", ".join(f"count({quoted(column)})" for column in df.columns)
    return (
        df.selectExpr("count(*) AS row_count", f"array({count_exprs}) AS counts")
        .selectExpr("row_count", "posexplode(counts) AS (position, value_count)")
        .select(
            get(lit(df.columns), "position").alias("column_name"),
            expr("position + 1 AS column_position"),
            "row_count",
            "value_count",
        )
    )


def compute_file_ranges(
    df: DataFrame, ranges: Mapping[tuple[str, str], Column | str]
) -> DataFrame:
    """Compute per-file row counts and min/max values to show how well a stored table is clustered.

    ``ranges`` maps each pair of min and max output names to the column to aggregate.
    """
    min_max_exprs = [
        agg_func(column).alias(alias)
        for aliases, column in ranges.items()
        for alias, agg_func in zip(aliases, (F.min, F.max))
    ]
    return (
        df.groupBy("_metadata.file_path")
        .agg(*min_max_exprs, expr("count(*) AS row_count"))
        .selectExpr("* EXCEPT (file_path)", "sum(row_count) OVER () AS table_rows")
    )

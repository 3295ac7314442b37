"""DataFrame helpers shared by the text operators."""

from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterline.session import temporary_setting
from meterline.workspace import Snapshot, snapshot, working_tables

P = ParamSpec("P")


def materialize(df: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize ``df`` to a shared table, forcing skew join optimization.

    Shuffle files are cleaned up immediately, since the table replaces them. A job's disk usage
    therefore depends on its largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    with (
        temporary_setting(spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "true"),
        temporary_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
    ):
        return snapshot(df, **metrics)


def stored(step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a step to :func:`materialize` its result and then drop its intermediate tables."""

    @wraps(step)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with working_tables() as keep:
            return keep(materialize(step(*args, **kwargs))).frame

    return wrapper


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a side that grows with the corpus isn't broadcast, even if small."""
    return df.hint("merge")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    struct_name = unique_column_name(df, "result")
    with_struct = df.withColumn(struct_name, struct)
    fields = with_struct.schema[struct_name].dataType.names
    return with_struct.withColumns(
        {field: col(struct_name)[field] for field in fields}
    ).drop(struct_name)


def left_join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join ``lookup_df``, whose first column is a unique join key, as one struct column.

    Returns the joined DataFrame and the struct column's name, which is chosen to avoid collisions.
    """
    struct_name = unique_column_name(df, "found")
    key_name = unique_column_name(df, "found_key")
    key_column, *value_columns = lookup_df.columns
    packed = lookup_df.select(
        col(key_column).alias(key_name), F.struct(*value_columns).alias(struct_name)
    )
    return (
        df.join(packed, join_key == col(key_name), "left").drop(key_name),
        struct_name,
    )

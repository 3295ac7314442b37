"""Mapping and casting of source columns to a target schema."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_trunc, expr
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from meterline.functions.text import (
    parse_number,
    parse_time,
    parse_whole_number,
    quoted,
)


class MissingColumnsError(ValueError):
    """Raised when a source is missing columns required by the data dictionary."""


def find_columns(df: DataFrame, names: Iterable[str]) -> dict[str, StructField]:
    """Resolve each name to its source field, matching case-insensitively."""
    source_fields = {field.name.lower(): field for field in df.schema}
    resolved = {name: source_fields.get(name.lower()) for name in names}
    if missing := [name for name, field in resolved.items() if field is None]:
        raise MissingColumnsError(
            f"Missing columns: {', '.join(missing)}. The source has: {', '.join(df.columns)}"
        )
    return resolved


def _cast_field(
    field: StructField, target_type: DataType, time_parser: Callable[[str], Column]
) -> Column:
    value = expr(quoted(field.name))
    is_string = field.dataType == StringType()
    if target_type == TimestampType():
        return date_trunc("second", time_parser(field.name) if is_string else value)
    if field.dataType == target_type:
        return value
    if not is_string:
        return value.try_cast(target_type)
    if target_type == LongType():
        return parse_whole_number(field.name)
    number = parse_number(field.name)
    return number if target_type == DoubleType() else number.try_cast(target_type)


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    source_names: Mapping[str, str] | None = None,
    *,
    keep: Sequence[str] = (),
    time_parser: Callable[[str], Column] = parse_time,
) -> DataFrame:
    """Project ``df`` to the ``keep`` columns followed by ``schema``, preserving all rows.

    Columns are resolved by name, with ``source_names`` mapping target to source names where they
    differ, and may be typed or strings. Values that cannot be cast become null. Timestamps are
    truncated to seconds and int casts drop the fractional part; strings cast to bigint are ids,
    so they must be whole numbers.
    """
    column_mapping = {
        name: (source_names or {}).get(name, name) for name in schema.fieldNames()
    }
    source_fields = find_columns(df, [*keep, *column_mapping.values()])
    cast_cols = [
        _cast_field(
            source_fields[column_mapping[field.name]], field.dataType, time_parser
        ).alias(field.name)
        for field in schema
    ]
    return df.select(*keep, *cast_cols)

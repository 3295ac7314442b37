"""Validate delivered rows against the data dictionary before downstream use."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from meterline import schema
from meterline.functions.text import parse_number
from meterline.ingest.monthly import with_curated_types
from meterline.operators.conform import find_columns
from meterline.sources.tables import read_table, write_table

# Maps each raw numeric field to its parsed column. Passenger count is parsed separately so that
# a value that overflows an int still counts as a valid number.
_NUMERIC_COLUMNS = {
    schema.MONTHLY_NAMES[column.name]: column.name
    for column in schema.TRIPS
    if column.dataType == DoubleType()
} | {"passenger_count": "passengers"}
_HAS_BAD_NUMBER = " OR ".join(
    f"{parsed} IS NULL AND trim(original.{field}) <> ''"
    for field, parsed in _NUMERIC_COLUMNS.items()
)

# Labels each row with the first check it fails, based on its parsed values and their raw text.
_VERDICT_SQL = f"""CASE
    WHEN pickup_datetime IS NULL THEN 'bad_pickup_time'
    WHEN dropoff_datetime IS NULL THEN 'bad_dropoff_time'
    WHEN {_HAS_BAD_NUMBER} THEN 'bad_number'
    WHEN left(trim(original.tpep_pickup_datetime), 7) <> file_month THEN 'outside_month'
    ELSE 'accepted' END"""

_STORED_SCHEMA = StructType(
    [
        *schema.DELIVERED_TRIPS,
        StructField("original", schema.MONTHLY_FILE),
        StructField("verdict", StringType()),
        StructField("outcome", StringType()),
    ]
)


@dataclass(frozen=True)
class ValidatedDeliveries:
    """Validated rows, stored under ``{path}/outcome=accepted`` and ``{path}/outcome=quarantine``.

    A single write produces both partitions, so every field is parsed once and no row is lost.
    """

    spark: SparkSession
    path: str

    def write(self, deliveries: DataFrame) -> None:
        """Validate every row and overwrite both partitions.

        Raises ``MissingColumnsError`` if a column from the data dictionary is missing.
        """
        find_columns(deliveries, schema.DELIVERIES.fieldNames())
        validation_columns = {
            "original": struct(*schema.MONTHLY_FIELDS),
            "passengers": parse_number("passenger_count"),
        }
        validated = (
            with_curated_types(
                deliveries.withColumns(validation_columns),
                keep=[*schema.DELIVERY_COLUMNS, *validation_columns],
            )
            .withColumn("verdict", expr(_VERDICT_SQL))
            .selectExpr(
                "* EXCEPT (original, passengers)",
                "IF(verdict = 'accepted', NULL, original) AS original",
                "IF(verdict = 'accepted', 'accepted', 'quarantine') AS outcome",
            )
        )
        write_table(validated, self.path, partition_by="outcome")

    def accepted(self) -> DataFrame:
        """Return the valid rows with their delivery columns and curated types."""
        return (
            self._read()
            .filter("outcome = 'accepted'")
            .select(*schema.DELIVERED_TRIPS.names)
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected rows exactly as delivered, with their ``verdict``."""
        rejected = self._read().filter("outcome = 'quarantine'")
        return rejected.select(*schema.DELIVERY_COLUMNS, "original.*", "verdict")

    def verdict_counts(self) -> DataFrame:
        """Return the stored ``row_count`` per delivery and verdict."""
        groups = self._read().groupBy(*schema.DELIVERY_COLUMNS, "verdict")
        return groups.agg(expr("count(*) AS row_count"))

    def _read(self) -> DataFrame:
        return read_table(self.spark, self.path, _STORED_SCHEMA)

"""Split trips into an analysis-ready table and a quarantine table of all rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    pmod,
    rank,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from meterline import schema
from meterline.analytics.durations import PASSENGER_COUNT_LIMIT
from meterline.functions.trips import (
    charged_amount,
    finite_or_null,
    month_start,
    has_known_route,
)
from meterline.sources import files
from meterline.sources.tables import (
    promote_staged_table,
    read_table,
    require_disjoint_paths,
    append_partitions,
    write_table,
)

QUARANTINE = StructType([*schema.TRIPS, StructField("verdict", StringType())])
_REPEATS_PER_TASK = 100_000
_BUCKETS_PER_PARTITION = 16
_MIN_FLOOD_ROWS = 1_000


def with_cleaning_verdicts(trips: DataFrame) -> DataFrame:
    """Add a ``verdict`` to every row: ``kept`` or the first matching rejection reason.

    The reasons are ``repeat``, ``refund``, ``bad_amount``, ``bad_duration``, ``bad_passengers``,
    ``unknown_zone`` and ``reversed`` (a valid charge cancelled by a refund, matched one-to-one).

    Pickup times are scanned first to detect skew from heavily duplicated records. Only rows in
    skewed buckets are shuffled more than once.
    """
    trips = trips.select(*schema.TRIP_COLUMNS)
    is_skewed = _is_in_skewed_bucket(trips)

    # Pre-aggregate heavily duplicated records before the shuffle. Copies are numbered from 0 and
    # chunked: copy 0 is classified with the other trips, and the rest are regenerated in parallel.
    chunks = (
        trips.filter(is_skewed)
        .groupBy(*schema.TRIP_COLUMNS)
        .agg(expr("count(*) - 1 AS repeats"))
        .selectExpr("*", f"explode(sequence(0, repeats, {_REPEATS_PER_TASK})) AS first")
    )
    deduplicated = chunks.filter("first = 0").select(*schema.TRIP_COLUMNS)
    duplicates = (
        chunks.filter("repeats > 0")
        .repartition(
            trips.sparkSession.sparkContext.defaultParallelism,
            "first",
            "pickup_datetime",
        )
        .selectExpr("*", f"least(repeats, first + {_REPEATS_PER_TASK - 1}) AS last")
        .selectExpr("*", "explode(sequence(first, last)) AS copy")
        .filter("copy > 0")
        .select(*schema.TRIP_COLUMNS, lit("repeat"))
    )
    return _classify_by_billing_key(trips.filter(~is_skewed).union(deduplicated)).union(
        duplicates
    )


def _is_in_skewed_bucket(trips: DataFrame) -> Column:
    """Check whether a row's pickup time hashes to a bucket with over twice the mean row count.

    Duplicates hash to the same bucket. An average bucket is a small fraction of a shuffle
    partition, so records outside skewed buckets cannot overload a task. Usually none is skewed.
    """
    num_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = _BUCKETS_PER_PARTITION * num_partitions
    bucket = pmod(xxhash64("pickup_datetime"), lit(num_buckets))
    bucket_sizes = dict(trips.groupBy(bucket).count().collect())
    threshold = max(2 * sum(bucket_sizes.values()) / num_buckets, _MIN_FLOOD_ROWS)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def _classify_by_billing_key(trips: DataFrame) -> DataFrame:
    """Assign verdicts in one shuffle and sort, since duplicates and refunds share a billing key."""
    trip_key = (
        "pickup_datetime",
        "dropoff_datetime",
        "vendor_id",
        *schema.ROUTE_COLUMNS,
    )
    other_cols = [
        name for name in schema.TRIP_COLUMNS if name not in (*trip_key, "total_amount")
    ]
    # Refunds sort first within a billing key, so all of them are counted before any charge.
    billing_window = (
        Window.partitionBy(*trip_key, "amount")
        .orderBy("total_amount", *other_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Only exact duplicates tie in this ordering, and they share the first occurrence's rank.
    is_duplicate = row_number().over(billing_window) > rank().over(billing_window)
    rejection_reason = (
        when(is_duplicate, "repeat")
        .when(finite_or_null("total_amount") < 0, "refund")
        .when(
            charged_amount("tip_amount").isNull()
            | charged_amount("total_amount").isNull(),
            "bad_amount",
        )
        .when(expr("(dropoff_datetime > pickup_datetime) IS NOT TRUE"), "bad_duration")
        .when(
            expr(f"(passenger_count < {PASSENGER_COUNT_LIMIT}) IS NOT TRUE"),
            "bad_passengers",
        )
        .when(~has_known_route().eqNullSafe(True), "unknown_zone")
    )
    refund_count = count_if(col("fault") == "refund").over(billing_window)
    charge_rank = count_if(isnull("fault")).over(billing_window)
    verdict = coalesce(
        "fault", when(charge_rank <= refund_count, "reversed").otherwise("kept")
    )
    return (
        trips.withColumn("amount", F.abs("total_amount"))
        .withColumn("fault", rejection_reason)
        .select(*schema.TRIP_COLUMNS, verdict.alias("verdict"))
    )


def clean_table(spark: SparkSession, source: str, target: str, quarantine: str) -> None:
    """Overwrite ``target`` with the valid trips from ``source``, and ``quarantine`` with the rest.

    Each row is written once. Both outputs must be on the same file system.
    """
    for path, other_path in (
        (source, target),
        (source, quarantine),
        (target, quarantine),
    ):
        require_disjoint_paths(spark, path, other_path)
    classified = with_cleaning_verdicts(read_table(spark, source, schema.TRIPS))
    with files.staging_folder(
        spark, files.get_parent_path(spark, target)
    ) as staging_dir:
        staged_path = f"{staging_dir}/rows"
        valid_path = f"{staging_dir}/rows/verdict=kept"
        append_partitions(classified, "verdict", staged_path)
        if files.exists(spark, valid_path):
            promote_staged_table(spark, valid_path, target)
        else:
            write_table(classified.drop("verdict").limit(0), target)
        promote_staged_table(spark, staged_path, quarantine)


def summarize_verdicts(spark: SparkSession, target: str, quarantine: str) -> DataFrame:
    """Count rows and sum amounts by pickup month and verdict in the :func:`clean_table` outputs."""
    valid_trips = read_table(spark, target, schema.TRIPS).withColumn(
        "verdict", lit("kept")
    )
    return (
        valid_trips.unionByName(read_table(spark, quarantine, QUARANTINE))
        .groupBy(month_start("pickup_datetime").alias("month"), "verdict")
        .agg(
            expr("count(*) AS row_count"),
            F.sum(finite_or_null("total_amount")).alias("total_sum"),
        )
    )

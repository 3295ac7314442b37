"""Load, check, explore and model taxi trip records on Apache Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterline import schema
from meterline.analytics.exploration import write_exploration_report
from meterline.ingest import cleaning, feed, layouts, monthly, years
from meterline.ingest.deliveries import DeliveryTable
from meterline.ingest.validation import ValidatedDeliveries
from meterline.plans.catalog import QUERIES
from meterline.session import build_session, configure
from meterline.sources.tables import read_table, table_detail, write_table
from meterline.sources.views import run_sql
from meterline.sources.zone_csv import read_zone_lookup
from meterline.streaming.arrivals import read_parquet_stream
from meterline.streaming.ingestion import (
    TripDeduplicator,
    FeedIngest,
    LateTripClassifier,
)
from meterline.streaming.sequences import PickupSessions, DropoffFollowups
from meterline.streaming.summaries import (
    DailySummary,
    RouteLeaderboard,
    ZoneDemandWindows,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], DataFrame]

# Maps each streaming job name to its class and input schema.
_STREAM_JOBS = {
    "ingest": (FeedIngest, schema.FEED),
    "late-trips": (LateTripClassifier, schema.DELIVERIES),
    "distinct-trips": (TripDeduplicator, schema.TRIPS),
    "daily-summary": (DailySummary, schema.TRIPS),
    "top-routes": (RouteLeaderboard, schema.TRIPS),
    "demand-windows": (ZoneDemandWindows, schema.TRIPS),
    "busy-spells": (PickupSessions, schema.TRIPS),
    "followups": (DropoffFollowups, schema.TRIPS),
}


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query on a data folder."""
    return QUERIES[args.name].run(spark, args.data_dir)


def _run_ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace a curated, time-clustered table with the raw feed's trips of a period."""
    options = dict(args.option)
    detail = feed.ingest_feed(
        spark, args.source, args.target, args.start, args.end, options
    )
    return spark.createDataFrame([detail])


def _run_years(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild one curated table per year from the raw feed."""
    years.rebuild_yearly_tables(spark, args.source, args.root, args.years)
    return years.compute_yearly_totals(
        years.read_yearly_tables(spark, args.root, args.years)
    )


def _run_monthly(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the monthly files of a period with the curated types."""
    return monthly.read_monthly_files(
        spark, args.folder, args.years, args.months, args.prefix
    )


def _run_load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store a folder of trip files whose columns differ in name, order and type as one table."""
    custom_layout = {"own": dict(args.column)} if args.column else {}
    layouts.load_trip_files(
        spark, args.folder, args.target, {**custom_layout, **layouts.LAYOUTS}
    )
    return read_table(spark, args.target).groupBy("layout").count()


def _run_clean(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the trips that are fit for analysis, and quarantine the rest with a reason."""
    cleaning.clean_table(spark, args.source, args.target, args.quarantine)
    return cleaning.summarize_verdicts(spark, args.target, args.quarantine)


def _run_validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Store the delivered rows that fit the data dictionary, and quarantine the rest."""
    validated = ValidatedDeliveries(spark, args.target)
    validated.write(read_table(spark, args.deliveries))
    return validated.verdict_counts()


def _upsert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Replace the months of a stored table for which newer deliveries have arrived."""
    table = DeliveryTable(spark, args.root)
    table.apply(read_table(spark, args.deliveries))
    return table.month_totals()


def _run_compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite a table as few files, clustered by pickup time or by other columns."""
    feed.compact_table(
        spark, args.source, args.target, args.by, args.rows_per_file, args.max_files
    )
    return table_detail(spark, args.target)


def _run_detail(spark: SparkSession, args: Arguments) -> DataFrame:
    """Describe a stored table: files, bytes, last change, rows and columns."""
    return table_detail(spark, args.table)


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement in which {NAME} stands for a stored table."""
    return run_sql(spark, args.statement, dict(args.table))


def _run_explore(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write all charts, maps and profiles of a trip table to a report folder."""
    sections = write_exploration_report(
        spark, args.table, args.shapes_csv, args.lookup_csv, args.report_folder
    )
    return sections["chart_series"]


def _run_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run or resume a streaming job on the files that arrive in a folder."""
    job_class, input_schema = _STREAM_JOBS[args.job]
    if job_class is not RouteLeaderboard:
        job = job_class(spark, args.root)
    elif args.lookup_csv:
        job = RouteLeaderboard(
            spark, args.root, read_zone_lookup(spark, args.lookup_csv)
        )
    else:
        raise SystemExit("The job top-routes needs --lookup-csv")
    stream = read_parquet_stream(spark, args.inbox, input_schema)
    job.start(stream, args.every, args.partitions).awaitTermination()
    return job.result()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Command, *positional: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for argument in positional:
            command.add_argument(argument)
        command.add_argument(
            "--output", help="store the result here instead of showing it"
        )
        command.add_argument(
            "--format", choices=("parquet", "orc", "json"), default="parquet"
        )
        return command

    key_value_opts = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    int_list_opts = {"type": int, "nargs": "+"}

    command = add_command("query", _run_query)
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help="see 'meterline list'"
    )
    command.add_argument("data_dir")
    command = add_command("ingest", _run_ingest, "source", "target")
    command.add_argument("--start", default=feed.PERIOD_START, help="first pickup date")
    command.add_argument(
        "--end", default=feed.PERIOD_END, help="first pickup date to leave out"
    )
    command.add_argument(
        "--option", **key_value_opts, help="reader or file system option"
    )
    command = add_command("years", _run_years, "source", "root")
    command.add_argument("--years", **int_list_opts, default=years.PUBLISHED_YEARS)
    command = add_command("monthly", _run_monthly, "folder")
    command.add_argument("--years", **int_list_opts, required=True)
    command.add_argument("--months", **int_list_opts, default=monthly.ALL_MONTHS)
    command.add_argument(
        "--prefix", default=monthly.FILE_PREFIX, help="file name before YYYY-MM"
    )
    add_command("validate", _run_validate, "deliveries", "target")
    add_command("upsert", _upsert, "deliveries", "root")
    command = add_command("load", _run_load, "folder", "target")
    command.add_argument(
        "--column", **key_value_opts, help="a curated column's name in your files"
    )
    add_command("clean", _run_clean, "source", "target", "quarantine")
    command = add_command("compact", _run_compact, "source", "target")
    command.add_argument(
        "--by", nargs="+", default=["pickup_datetime"], help="clustering columns"
    )
    command.add_argument(
        "--rows-per-file", type=int, help="by default set by rows and cores"
    )
    command.add_argument("--max-files", type=int)
    add_command("detail", _run_detail, "table")
    add_command("sql", _run_sql, "statement").add_argument(
        "--table", **key_value_opts, help="a table's path"
    )
    add_command(
        "explore", _run_explore, "table", "shapes_csv", "lookup_csv", "report_folder"
    )
    command = add_command("stream", _run_stream)
    command.add_argument("job", choices=_STREAM_JOBS)
    command.add_argument("inbox")
    command.add_argument("root", help="folder for the job's tables and checkpoint")
    command.add_argument(
        "--every", help="keep running, with a batch every such interval"
    )
    command.add_argument(
        "--partitions", type=int, help="shuffle partitions, fixed at first start"
    )
    command.add_argument("--lookup-csv", help="zone names, for top-routes")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and display or write its result."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in QUERIES.items():
            print(f"{query.topic:11}{name:29}{query.purpose}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterline").setLevel(logging.INFO)
    result = args.run(
        configure(SparkSession.getActiveSession() or build_session()), args
    )
    if args.output:
        write_table(result, args.output, file_format=args.format)
    else:
        result.show(truncate=60)

"""The command line: one subcommand for each job that a scheduler or an operator would start."""

import logging
import sys
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.catalog import QUERIES
from tillstar.errors import JobError
from tillstar.plans import append, maintenance, net_sales, records, restatement
from tillstar.plans.dashboard import refresh_dashboard
from tillstar.plans.published import audit_referential_integrity
from tillstar.plans.refresh import Refresh, RefreshOptions
from tillstar.runtime.scratch import job_scratch
from tillstar.runtime.session import build_session
from tillstar.sources.destination import FILE_FORMATS, Destination
from tillstar.sources.tables import FEED_SCHEMA, REFUNDS_SCHEMA, TRANSACTIONS_SCHEMA
from tillstar.streaming import activity, exports, marts, sales
from tillstar.streaming.batches import read_feed
from tillstar.warehouse.marts import MARTS

Command = Callable[[SparkSession, Namespace], None]

TASKS = ("extract", "transform", "load")
FEED_JOBS = {
    "monthly-trend": sales.start_monthly_trend,
    "city-sales": sales.start_city_sales,
    "carrier-windows": activity.start_carrier_windows,
    "visits": activity.start_visits,
    "new-customers": marts.start_new_customers,
    **{
        f"{name}-mart": partial(marts.start_mart, mart=mart)
        for name, mart in MARTS.items()
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The status is 1 if a job stopped and left the published tables alone."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and publish the marts from a CSV export."""
    options = RefreshOptions(
        marts=tuple(args.marts),
        file_format=args.format,
        on_invalid=args.on_invalid,
        date_layouts=tuple(args.date_layouts),
        multi_line=args.multi_line,
        ordered=args.ordered,
        keep_positions=args.keep_positions,
        fixed_folders=args.fixed_folders,
    )
    run = Refresh(spark, args.destination, options, args.run_id)
    if "extract" in args.tasks:
        run.extract(args.source)
    if "transform" in args.tasks:
        run.transform(args.on_missing)
    if "load" in args.tasks:
        run.load(on_missing=args.on_missing)


def _append(spark: SparkSession, args: Namespace) -> None:
    """Add a feed's rows to a published mart."""
    append.append_to_mart(_read_feed(spark, args), args.destination, MARTS[args.mart])


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Replace the record table with the valid records of a CSV export."""
    records.reload_records(
        spark, args.source, args.destination, args.on_invalid, args.multi_line
    )


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Apply a feed's new and corrected transactions to the record table."""
    records.upsert_records(_read_feed(spark, args), args.destination)


def _restate(spark: SparkSession, args: Namespace) -> None:
    """Apply a feed to the fact stored by month, and show the months that changed."""
    if args.start_from:
        restatement.store_by_month(
            spark.read.parquet(args.start_from), args.destination
        )
    months = restatement.restate_months(_read_feed(spark, args), args.destination)
    months.orderBy("month_label").show(args.rows, truncate=False)


def _refunds(spark: SparkSession, args: Namespace) -> None:
    """Match refunds to typed transactions and publish the net sales of each order."""
    transactions = spark.read.schema(TRANSACTIONS_SCHEMA).parquet(args.transactions)
    refunds = spark.read.schema(REFUNDS_SCHEMA).parquet(args.refunds)
    net_sales.publish_net_sales(transactions, refunds, args.destination)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Import a CSV export and publish its records with the six charts."""
    refresh_dashboard(
        spark, args.source, args.destination, args.on_invalid, args.multi_line
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from the files that land in a folder."""
    if args.job == "export":
        query = exports.start_export_ingest(
            spark, args.folder, args.destination, args.every
        )
    else:
        feed = read_feed(spark, args.folder)
        query = FEED_JOBS[args.job](feed, args.destination, every=args.every)
    query.awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder, and show or store its result."""
    with job_scratch(spark):
        result = QUERIES[args.name](spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)


def _tables(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that hold each published table."""
    published = Destination(spark, args.destination)
    for name, table in sorted(published.tables.items()):
        print(name, table.file_format, *published.folders(table), sep="\t")


def _show(spark: SparkSession, args: Namespace) -> None:
    """Show some rows of a published table, such as chart_series or a quarantine."""
    Destination(spark, args.destination).read(args.table).show(args.rows, truncate=100)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check the keys of the published marts."""
    report = audit_referential_integrity(
        Destination(spark, args.destination), map(MARTS.get, args.marts)
    )
    report.orderBy("mart", "table_name").show(truncate=False)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small parts that appends have left in a table."""
    print(
        maintenance.compact_table(spark, args.destination, args.table), "parts merged"
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that the latest releases no longer read."""
    for folder in maintenance.find_unused_folders(
        spark, args.destination, args.keep_releases
    ):
        print(folder)


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(args.feed)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillstar")
    parser.add_argument(
        "--master", help="a Spark master, unless spark-submit names one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str) -> ArgumentParser:
        name = command.__name__.lstrip("_")
        purpose = command.__doc__
        arguments = commands.add_parser(name, help=purpose, description=purpose)
        arguments.set_defaults(command=command)
        for positional in positionals:
            arguments.add_argument(positional)
        if "source" in positionals:
            arguments.add_argument(
                "--on-invalid", choices=("fail", "reject"), default="fail"
            )
            arguments.add_argument(
                "--multi-line", action="store_true", help="cells may span lines"
            )
        return arguments

    refresh = add(_refresh, "source", "destination")
    refresh.add_argument("--marts", nargs="+", choices=MARTS, default=tuple(MARTS))
    refresh.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    refresh.add_argument("--run-id", help="give the same id again to resume a run")
    refresh.add_argument("--tasks", nargs="+", choices=TASKS, default=TASKS)
    refresh.add_argument("--on-missing", choices=("fail", "skip"), default="fail")
    refresh.add_argument(
        "--date-layouts", nargs="+", default=(), help="such as M/d/yyyy yyyyMMdd"
    )
    refresh.add_argument("--fixed-folders", action=BooleanOptionalAction, default=True)
    refresh.add_argument(
        "--ordered", action="store_true", help="write rows in input order"
    )
    refresh.add_argument(
        "--keep-positions", action="store_true", help="allow later appends"
    )

    add(_append, "feed", "destination").add_argument(
        "--mart", choices=MARTS, required=True
    )
    add(_reload, "source", "destination")
    add(_upsert, "feed", "destination")
    add(_refunds, "transactions", "refunds", "destination")
    add(_dashboard, "source", "destination")

    restate = add(_restate, "feed", "destination")
    restate.add_argument(
        "--start-from", help="typed transactions to store by month first"
    )
    restate.add_argument(
        "--rows", type=int, default=100, help="how many months to show"
    )

    stream = add(_stream, "folder", "destination")
    stream.add_argument("--job", choices=("export", *FEED_JOBS), required=True)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = add(_query, "data_dir")
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    query.add_argument("--output", help="a new folder for the whole result, as Parquet")
    query.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )

    add(_tables, "destination")
    add(_show, "destination", "table").add_argument("--rows", type=int, default=20)
    audit = add(_audit, "destination")
    audit.add_argument("--marts", nargs="+", choices=MARTS, default=tuple(MARTS))
    add(_compact, "destination", "table")
    add(_unused, "destination").add_argument("--keep-releases", type=int, default=2)
    return parser

"""Load a comic feed into a warehouse, build the marts, and run quality checks and reports."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedmart.catalog import QUERIES
from feedmart.functions.dates import utc_now
from feedmart.operators.decoding import rebalance_scan
from feedmart.plans.ingest import fetching, mending
from feedmart.plans.ingest.database import DatabaseLoader
from feedmart.plans.ingest.loader import Loader
from feedmart.plans.marts import publishing
from feedmart.plans.marts.dictionary import data_dictionary
from feedmart.plans.quality.suite import check_warehouse
from feedmart.plans.refresh import job
from feedmart.schemas import (
    DIM_COMICS,
    FACT,
    POLL_SCHEMA,
    QUALITY_REPORT,
    RAW,
    RESPONSE_SCHEMA,
    Schema,
)
from feedmart.session import start_session
from feedmart.sources.http import Feed
from feedmart.sources.jdbc import Database
from feedmart.sources.landing import Landing
from feedmart.sources.warehouse import Warehouse
from feedmart.streaming import alerts, loads, monitors, unresolved
from feedmart.streaming.runner import Runner, await_stream

# A closed gate means the run should be retried later, so it exits with 75 (EX_TEMPFAIL).
EXIT_STATUS = {"success": 0, "checks_failed": 1, "gate_closed": 75}

LOAD_STREAMS = {"load": loads.append_new, "marts": loads.refresh_marts}
FILE_SINK_STREAMS = {"cleaned": loads.clean_feed}
MONITORING_STREAMS = {
    "alerts": alerts.watch_failures,
    "health": monitors.watch_health,
    "quality": monitors.watch_quality,
    "polls": monitors.watch_polls,
    "unresolved": unresolved.watch_unresolved,
}


def poll(spark: SparkSession, options: Namespace) -> int:
    """Poll the feed once for today's comic and land the result. Exits with 75 if unavailable."""
    client = Feed(options.newest_url, comic_url="")
    available = fetching.poll(
        client, _create_landing(spark, options, POLL_SCHEMA), options.run_id
    )
    return EXIT_STATUS["success" if available else "gate_closed"]


def fetch(spark: SparkSession, options: Namespace) -> None:
    """Download the latest comic and any missing from the raw table into the landing zone."""
    client = Feed(options.newest_url, options.comic_url, options.parallelism)
    landing = _create_landing(spark, options)
    if options.first is None and options.last is None:
        raw_df = _create_warehouse(spark, options).read(RAW)
        landed_count = fetching.download_missing(client, raw_df, landing, options.holes)
    else:
        landed_count = fetching.download_range(
            client, options.first or 1, options.last, landing
        )
    print(f"landed {landed_count} responses")


def refresh(spark: SparkSession, options: Namespace) -> int:
    """Run the scheduled job. Exits with 1 if a check fails, 75 if today's comic is unavailable."""
    warehouse = _create_warehouse(spark, options)
    responses_df = _read_responses(spark, options)
    result = job.refresh(
        warehouse, responses_df, options.now, options.strict, options.keep_marts
    )
    print(f"{result.status}: inserted {result.inserted}")
    return EXIT_STATUS[result.status]


def backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing comics in an id range from the landing zone."""
    responses_df = _read_responses(spark, options)
    result = _create_loader(spark, options).backfill(
        responses_df, options.first, options.last
    )
    print(f"inserted {result.inserted}, rejected {result.rejected}")


def release(spark: SparkSession, options: Namespace) -> None:
    """Reprocess quarantined ids that now have a valid record in the landing zone."""
    released_df = mending.reprocess_quarantine(
        _create_loader(spark, options), _read_responses(spark, options)
    )
    print(f"released {released_df.count()}")


def repair(spark: SparkSession, options: Namespace) -> None:
    """Repair placeholder text and invalid dates in stored records using landed responses."""
    responses_df = rebalance_scan(_create_landing(spark, options).read())
    print(
        f"repaired {mending.repair_stored(_create_warehouse(spark, options), responses_df).count()}"
    )


def export(spark: SparkSession, options: Namespace) -> None:
    """Load the landed comics into the raw table of a relational database."""
    database = Database.logged_in(spark, options.jdbc_url)
    loader = DatabaseLoader(database, options.now, options.strict)
    load = loader.incremental_load if options.from_mark else loader.backfill
    result = load(rebalance_scan(_create_landing(spark, options).read(options.since)))
    print(f"inserted {result.inserted}, rejected {result.rejected}")


def rebuild(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the marts from the raw table, then export them if a JDBC URL is given."""
    warehouse = _create_warehouse(spark, options)
    publishing.rebuild_all_marts(warehouse)
    if options.jdbc_url:
        publishing.export_marts(warehouse, Database.logged_in(spark, options.jdbc_url))


def check(spark: SparkSession, options: Namespace) -> int:
    """Validate the published models and show the report. Exits with 1 if a check fails."""
    warehouse = _create_warehouse(spark, options)
    failed = check_warehouse(warehouse, (options.now or utc_now()).date())
    warehouse.read(QUALITY_REPORT).orderBy("passed", "model", "check_name").show(
        100, False
    )
    return EXIT_STATUS["checks_failed" if failed else "success"]


def describe(spark: SparkSession, options: Namespace) -> None:
    """Show the data dictionary: each published column with its description and checks."""
    warehouse = _create_warehouse(spark, options)
    publishing.register_models(warehouse)
    dictionary_df = data_dictionary(warehouse).drop("model_description")
    dictionary_df.orderBy("model", "column_no").show(100, False)


def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables that accumulate small files from incremental loads or micro-batches."""
    warehouse = _create_warehouse(spark, options)
    for table, key in ((RAW, "num"), (DIM_COMICS, "comic_id"), (FACT, "comic_id")):
        warehouse.compact(table, key)
    for counter in monitors.COUNTERS:
        counter.compact(warehouse)


def stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that reads from the landing zone."""
    landing = _create_landing(
        spark, options, POLL_SCHEMA if options.job == "polls" else RESPONSE_SCHEMA
    )
    stream_df = landing.stream(options.max_files)
    runner = Runner(options.checkpoint, options.every)
    if options.job in LOAD_STREAMS:
        streaming_query = LOAD_STREAMS[options.job](
            stream_df, _create_loader(spark, options), runner
        )
    elif options.job in FILE_SINK_STREAMS:
        streaming_query = FILE_SINK_STREAMS[options.job](
            stream_df, f"{options.warehouse}/{options.job}", runner
        )
    else:
        streaming_query = MONITORING_STREAMS[options.job](
            stream_df, _create_warehouse(spark, options), runner
        )
    await_stream(streaming_query)


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query on a snapshot and preview the result or write it as Parquet."""
    result_df = QUERIES[options.name](spark, options.snapshot)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(50, 40)


def build_parser() -> ArgumentParser:
    """Build a parser with one subcommand per action, using its docstring as the help text."""
    warehouse_args = ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder that holds the tables"
    )
    warehouse_args.add_argument(
        "--database", help="name of the warehouse in Spark's catalog"
    )
    landing_args = ArgumentParser(add_help=False)
    landing_args.add_argument(
        "--landing", required=True, help="folder of landed responses or polls"
    )
    landing_args.add_argument("--format", choices=("json", "parquet"), default="json")
    feed_args = ArgumentParser(add_help=False)
    feed_args.add_argument(
        "--newest-url", required=True, help="address of the newest comic"
    )
    clock_args = ArgumentParser(add_help=False)
    clock_args.add_argument(
        "--now", type=datetime.fromisoformat, help="UTC time to use as the clock"
    )
    load_args = ArgumentParser(add_help=False, parents=[landing_args, clock_args])
    load_args.add_argument(
        "--strict", action="store_true", help="fail on any invalid record"
    )
    batch_args = ArgumentParser(add_help=False, parents=[load_args])
    batch_args.add_argument(
        "--since", type=datetime.fromisoformat, help="skip older files (UTC)"
    )

    parser = ArgumentParser(prog="feedmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(action: Callable, *parents: ArgumentParser) -> ArgumentParser:
        help_kwargs = {"help": action.__doc__, "description": action.__doc__}
        subparser = subparsers.add_parser(
            action.__name__, parents=parents, **help_kwargs
        )
        subparser.set_defaults(action=action)
        return subparser

    command = add_command(poll, landing_args, feed_args)
    command.add_argument(
        "--run-id", type=int, required=True, help="number of the waiting run"
    )
    command = add_command(fetch, warehouse_args, landing_args, feed_args)
    command.add_argument(
        "--comic-url", required=True, help="address of a comic, with {num} for its id"
    )
    command.add_argument(
        "--parallelism", type=int, default=10, help="requests under way at once"
    )
    command.add_argument(
        "--holes", action="store_true", help="also refetch ids below the stored mark"
    )
    command.add_argument(
        "--first", type=int, help="fetch from this id on, whatever is stored"
    )
    command.add_argument(
        "--last", type=int, help="fetch up to this id, whatever is stored"
    )
    command = add_command(refresh, warehouse_args, batch_args)
    command.add_argument(
        "--keep-marts", action="store_true", help="add to the marts, do not rebuild"
    )
    command = add_command(backfill, warehouse_args, batch_args)
    command.add_argument("--first", type=int, default=1, help="first id; 1 by default")
    command.add_argument("--last", type=int, help="last id; the newest by default")
    add_command(release, warehouse_args, batch_args)
    add_command(repair, warehouse_args, landing_args)
    command = add_command(export, batch_args)
    command.add_argument(
        "--jdbc-url", required=True, help="log in by spark.feedmart.jdbc.* settings"
    )
    command.add_argument(
        "--from-mark", action="store_true", help="only ids above the greatest stored"
    )
    add_command(rebuild, warehouse_args).add_argument("--jdbc-url")
    add_command(check, warehouse_args, clock_args)
    add_command(describe, warehouse_args)
    add_command(compact, warehouse_args)
    command = add_command(stream, warehouse_args, load_args)
    command.add_argument(
        "job", choices=[*LOAD_STREAMS, *FILE_SINK_STREAMS, *MONITORING_STREAMS]
    )
    command.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 hour'"
    )
    command.add_argument(
        "--max-files", type=int, help="work a backlog off in batches of so many files"
    )
    command = add_command(query)
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    command.add_argument(
        "--snapshot", required=True, help="folder with one <table>.parquet per table"
    )
    command.add_argument("--out", help="new folder to write the result to")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("feedmart").setLevel(logging.INFO)
    return options.action(spark or start_session(), options) or 0


def _create_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.database)


def _create_landing(
    spark: SparkSession, options: Namespace, schema: Schema = RESPONSE_SCHEMA
) -> Landing:
    return Landing(spark, options.landing, schema, options.format)


def _read_responses(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read landed responses, ignoring ``--since`` when recovering from an interrupted append."""
    interrupted = _create_warehouse(spark, options).was_interrupted(RAW)
    return rebalance_scan(
        _create_landing(spark, options).read(None if interrupted else options.since)
    )


def _create_loader(spark: SparkSession, options: Namespace) -> Loader:
    return Loader(_create_warehouse(spark, options), options.now, options.strict)

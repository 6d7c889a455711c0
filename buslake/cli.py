"""Command-line interface for `python -m buslake` or `spark-submit`.

Secrets are read from environment variables to keep them out of process lists: `BUSLAKE_API_TOKEN`,
`BUSLAKE_DB_USER` and `BUSLAKE_DB_PASSWORD`.
"""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from buslake.analytics import queries as analytics_queries
from buslake.models import queries as model_queries
from buslake.plans import chains, loose_files, snapshots
from buslake.plans import queries as plan_queries
from buslake.plans.compaction import compact_refined
from buslake.plans.gtfs import ingest_feed
from buslake.plans.ridership import fetch_workbooks
from buslake.plans.todos import load_completed_titles
from buslake.quality import listings
from buslake.quality import queries as quality_queries
from buslake.session import build_session
from buslake.sources.client import HttpTransport
from buslake.sources.folders import (
    read_monthly_files,
    read_text_lines,
    stream_documents,
)
from buslake.sources.service import LiveService, RecordedService, Service
from buslake.sources.tables import read_table
from buslake.storage.jdbc import JdbcWarehouse
from buslake.storage.lake import Lake
from buslake.storage.warehouse import ParquetWarehouse, Warehouse
from buslake.streaming import ingest, views

FEEDS = {"positions": snapshots.POSITIONS, "predictions": snapshots.PREDICTIONS}
VIEWS = {
    "line_fleet_windows": views.LineFleetWindows,
    "vehicle_sessions": views.VehicleSessions,
    "feed_agreement": views.FeedAgreement,
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public `(spark, sf_dir)` functions in the `queries` modules, keyed by name."""
    modules = (plan_queries, quality_queries, analytics_queries, model_queries)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }


def _load_recorded_service(spark: SparkSession, args: Namespace) -> Service | None:
    if args.api:
        transport_factory = partial(HttpTransport, args.api)
        token = os.environ.get("BUSLAKE_API_TOKEN")
        return LiveService(
            spark,
            transport_factory,
            token,
            f"{Lake.under(spark, args.lake).audit}/requests",
        )
    return (
        RecordedService(read_table(spark, args.tables, "api_responses"))
        if args.tables
        else None
    )


def _read_ridership_files(spark: SparkSession, args: Namespace) -> DataFrame | None:
    if args.files:
        return read_monthly_files(spark, args.files)
    if args.workbooks:
        folders = spark.createDataFrame(
            [(name,) for name in args.folders], "folder string"
        )
        return fetch_workbooks(folders, args.years, args.workbooks)
    return read_table(spark, args.tables, "ridership_files") if args.tables else None


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if not args.warehouse.startswith("jdbc:"):
        return ParquetWarehouse(spark, args.warehouse)
    env_vars = {"user": "BUSLAKE_DB_USER", "password": "BUSLAKE_DB_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    return JdbcWarehouse(spark, args.warehouse, args.schema, credentials)


def _cmd_run(spark: SparkSession, args: Namespace) -> None:
    service = (
        _load_recorded_service(spark, args) if set(args.only) - {"ridership"} else None
    )
    files = _read_ridership_files(spark, args) if "ridership" in args.only else None
    lake = Lake.under(spark, args.lake)
    chains.run_pipelines(
        lake, _create_warehouse(spark, args), service, files, args.only
    )


def _cmd_capture(spark: SparkSession, args: Namespace) -> None:
    lake = Lake.under(spark, args.lake)
    checkpoint = f"{args.lake}/checkpoints/capture"
    query = ingest.capture_feeds(
        _load_recorded_service(spark, args), lake, checkpoint, drain=args.drain
    )
    query.awaitTermination()


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    lake = Lake.under(spark, args.lake)
    feed = FEEDS[args.feed]
    downstream_stages = {
        "refined": partial(ingest.stream_to_refined, feed, lake),
        "warehouse": partial(
            ingest.stream_to_warehouse, feed, lake, _create_warehouse(spark, args)
        ),
    }
    if args.inbox:
        documents = stream_documents(spark, args.inbox)
        source_stage = {
            "inbox": partial(ingest.stream_documents, feed, documents, lake)
        }
    else:
        source_stage = {"trusted": partial(ingest.stream_to_trusted, feed, lake)}
    for name, start_query in {**source_stage, **downstream_stages}.items():
        query = start_query(
            f"{args.lake}/checkpoints/{feed.dataset}/{name}", args.drain
        )
        if args.drain:
            query.awaitTermination()
    if not args.drain:
        spark.streams.awaitAnyTermination()


def _cmd_view(spark: SparkSession, args: Namespace) -> None:
    lake = Lake.under(spark, args.lake)
    view = VIEWS[args.name](spark, f"{lake.refined}/views/{args.name}")
    view.follow_lake(lake, args.drain).awaitTermination()


def _cmd_todos(spark: SparkSession, args: Namespace) -> None:
    lake = Lake.under(spark, args.lake)
    load_completed_titles(
        _load_recorded_service(spark, args), lake, _create_warehouse(spark, args)
    )


def _cmd_compact(spark: SparkSession, args: Namespace) -> None:
    compact_refined(FEEDS[args.feed], Lake.under(spark, args.lake), args.days).show(
        len(args.days)
    )


def _cmd_import(spark: SparkSession, args: Namespace) -> None:
    loose_files.import_raw_folder(args.folder, Lake.under(spark, args.lake))


def _cmd_list(spark: SparkSession, args: Namespace) -> None:
    listings.build_inventory(
        loose_files.store_file_listing(args.root, Lake.under(spark, args.lake))
    ).show()


def _cmd_gtfs(spark: SparkSession, args: Namespace) -> None:
    ingest_feed(read_text_lines(spark, args.folder), Lake.under(spark, args.lake))


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    result = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    lake_options = argparse.ArgumentParser(add_help=False)
    lake_options.add_argument(
        "--lake", required=True, help="root folder or URI of the lake"
    )
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="JDBC URL, or a folder for Parquet"
    )
    warehouse_options.add_argument(
        "--schema", default="transit", help="database schema"
    )
    drain_options = argparse.ArgumentParser(add_help=False)
    drain_options.add_argument(
        "--drain", action="store_true", help="stop once the backlog is empty"
    )

    parser = argparse.ArgumentParser(prog="buslake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", parents=[lake_options, warehouse_options], help="run chains once"
    )
    run_parser.add_argument(
        "--only", nargs="+", choices=chains.PIPELINES, default=list(chains.PIPELINES)
    )
    run_parser.add_argument("--api", help="base URL of the live transit service")
    run_parser.add_argument("--workbooks", help="base URL of the ridership workbooks")
    run_parser.add_argument(
        "--folders", nargs="+", help="publishing areas under --workbooks"
    )
    run_parser.add_argument(
        "--years", nargs="+", type=int, help="years to fetch from --workbooks"
    )
    run_parser.add_argument(
        "--files", help="folder of ridership files, with a subfolder per area"
    )
    run_parser.add_argument(
        "--tables", help="folder of recorded inputs, for sources not given above"
    )
    run_parser.set_defaults(command=_cmd_run)

    capture_parser = subparsers.add_parser(
        "capture",
        parents=[lake_options, drain_options],
        help="poll both feeds into raw",
    )
    capture_parser.add_argument(
        "--api", required=True, help="base URL of the live transit service"
    )
    capture_parser.set_defaults(command=_cmd_capture)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[lake_options, warehouse_options, drain_options],
        help="follow one feed",
    )
    stream_parser.add_argument("feed", choices=FEEDS)
    stream_parser.add_argument(
        "--inbox", help="follow a folder of JSON files instead of the raw layer"
    )
    stream_parser.set_defaults(command=_cmd_stream)

    view_parser = subparsers.add_parser(
        "view", parents=[lake_options, drain_options], help="keep a live view current"
    )
    view_parser.add_argument("name", choices=VIEWS)
    view_parser.set_defaults(command=_cmd_view)

    todos_parser = subparsers.add_parser(
        "todos", parents=[lake_options, warehouse_options], help="load completed to-dos"
    )
    todos_parser.add_argument(
        "--api", required=True, help="base URL of the to-do service"
    )
    todos_parser.set_defaults(command=_cmd_todos)

    compact_parser = subparsers.add_parser(
        "compact", parents=[lake_options], help="merge a feed's refined files"
    )
    compact_parser.add_argument("feed", choices=FEEDS)
    compact_parser.add_argument(
        "days", nargs="+", type=date.fromisoformat, help="local dates"
    )
    compact_parser.set_defaults(command=_cmd_compact)

    import_parser = subparsers.add_parser(
        "import", parents=[lake_options], help="take in loose JSON polls"
    )
    import_parser.add_argument(
        "folder", help="raw layer with a folder per feed and a file per poll"
    )
    import_parser.set_defaults(command=_cmd_import)

    list_parser = subparsers.add_parser(
        "list", parents=[lake_options], help="store a listing for the audits"
    )
    list_parser.add_argument("root", help="folder above the layers to list")
    list_parser.set_defaults(command=_cmd_list)

    gtfs_parser = subparsers.add_parser(
        "gtfs", parents=[lake_options], help="land and type the static feed"
    )
    gtfs_parser.add_argument("folder", help="folder of the feed's text files")
    gtfs_parser.set_defaults(command=_cmd_gtfs)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of tables"
    )
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name"
    )
    query_parser.add_argument("--tables", required=True, help="folder of input tables")
    query_parser.add_argument(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query_parser.set_defaults(command=_cmd_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "workbooks", None) and not (args.folders and args.years):
        parser.error("--workbooks needs --folders and --years")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("buslake").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)

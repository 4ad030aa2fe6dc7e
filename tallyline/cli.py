"""Command-line interface for running a single cycle, the streaming service, or a job by name."""

import argparse
import inspect
import json
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from tallyline.jobs.catalog import all_jobs
from tallyline.plans.scratch import scratch_scope
from tallyline.service.accounting import (
    read_books,
    reconcile_with_accounting,
    release_transfers,
    with_default_locations,
)
from tallyline.service.cycle import LOOKBACK, Pages
from tallyline.session import build_session
from tallyline.settings import Settings
from tallyline.sources.files import RootedFileSystem
from tallyline.sources.landing import LandingFolder, stream_pages
from tallyline.sources.locations import Folder, scan_table
from tallyline.sources.provider import Fetch, live_provider, recorded_provider
from tallyline.sources.store import Store
from tallyline.sources.tables import SCHEMAS, table_path
from tallyline.streaming.service import POLL_INTERVAL, reconcile_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the process arguments."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _list_jobs(args: argparse.Namespace) -> None:
    for name, job in all_jobs().items():
        print(f"{name:34}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(args: argparse.Namespace) -> None:
    job = all_jobs()[args.name]
    spark = build_session()
    if args.store and "store_dir" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{args.name} keeps nothing in a store; use --output for its result"
        )
    _validate_table_schemas(spark, args.data)
    with scratch_scope(spark):
        result_df = (
            job(spark, args.data, args.store) if args.store else job(spark, args.data)
        )
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=60)


def _run_cycle(args: argparse.Namespace) -> None:
    store = Store(build_session(), args.store)
    reconcile_with_accounting(
        store,
        _build_page_source(store.spark, args),
        _resolve_settings(args),
        now=args.now,
        lookback=timedelta(hours=args.lookback_hours),
        report=args.report,
        force=args.force,
        refetch=args.refetch,
    )
    print(json.dumps(next(store.snapshot().records())))


def _release_held_transfers(args: argparse.Namespace) -> None:
    store = Store(build_session(), args.store)
    release_transfers(store, _resolve_settings(args), args.now)
    print(json.dumps(next(store.snapshot().records())))


def _serve(args: argparse.Namespace) -> None:
    spark = build_session()
    settings = _resolve_settings(args)
    reconcile_stream(
        stream_pages(spark, args.pages, maxBytesPerTrigger=args.batch_megabytes << 20),
        Store(spark, args.store),
        lambda: read_books(spark, settings.accounting),
        every=None if args.drain else POLL_INTERVAL,
        report=args.report,
        force=args.force,
        settings=settings,
    ).awaitTermination()


def _show_runs(args: argparse.Namespace) -> None:
    for record in Store(build_session(), args.store).snapshot().records():
        print(json.dumps(record))


def _show_orphaned_dirs(args: argparse.Namespace) -> None:
    for orphaned_dir in Store(build_session(), args.store).leftovers():
        print(orphaned_dir)


def _validate_table_schemas(spark: SparkSession, data_dir: str) -> None:
    # Jobs read with explicit schemas, so a missing column would silently be read as nulls.
    existing_names = RootedFileSystem(spark, data_dir).names("")
    for name, schema in SCHEMAS.items():
        if f"{name}.parquet" in existing_names:
            scan_table(spark, Folder(table_path(data_dir, name)), schema)


def _build_page_source(spark: SparkSession, args: argparse.Namespace) -> Pages:
    if args.fetch:
        return live_provider(spark, args.fetch, args.settings.feed)
    if args.recorded:
        return recorded_provider(
            scan_table(spark, Folder(args.recorded), SCHEMAS["feed_pages"])
        )
    return LandingFolder(args.pages)


def _resolve_settings(args: argparse.Namespace) -> Settings:
    accounting = args.settings.accounting
    if args.data:
        accounting = with_default_locations(accounting, args.data)
    if not args.staged:
        accounting = replace(accounting, staged=None)
    return replace(args.settings, accounting=accounting)


def _resolve_function(name: str) -> Fetch:
    try:
        return resolve_name(name)
    except (ImportError, AttributeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _load_settings(path: str) -> Settings:
    try:
        return Settings.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(name, help=summary, description=summary)
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("jobs", _list_jobs, "list the jobs")

    job_parser = add_command("job", _run_job, "run one job over a folder of tables")
    job_parser.add_argument(
        "name", choices=all_jobs(), metavar="name", help="one of those in 'jobs'"
    )
    job_parser.add_argument("--data", required=True, help="folder of source tables")
    job_parser.add_argument(
        "--store", help="store for what the job writes; by default a new one"
    )
    job_parser.add_argument(
        "--output", help="new Parquet folder for the result; else its start is shown"
    )

    cycle_parser = add_command("cycle", _run_cycle, "load, report and post once")
    serve_parser = add_command(
        "serve", _serve, "load, report and post every ten minutes"
    )
    release_parser = add_command(
        "release",
        _release_held_transfers,
        "stage held transfers whose account has been opened",
    )
    bool_action = argparse.BooleanOptionalAction
    for subparser in (cycle_parser, serve_parser, release_parser):
        subparser.add_argument(
            "--data", help="folder of the tables that the settings do not name"
        )
        subparser.add_argument(
            "--store", required=True, help="folder that holds the runs"
        )
        subparser.add_argument(
            "--staged",
            action=bool_action,
            default=True,
            help="carry on from the outside staged table",
        )
        subparser.add_argument(
            "--settings",
            type=_load_settings,
            default=Settings(),
            help="TOML file of settings",
        )
    for subparser in (cycle_parser, serve_parser):
        subparser.add_argument(
            "--report", action=bool_action, default=True, help="report what is missing"
        )
        subparser.add_argument(
            "--force", action=bool_action, default=False, help="post what is missing"
        )
    for subparser in (cycle_parser, release_parser):
        subparser.add_argument(
            "--now", type=datetime.fromisoformat, help="time to take for now"
        )
    source_group = cycle_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--fetch", type=_resolve_function, help="module:function that requests a page"
    )
    source_group.add_argument(
        "--recorded", help="Parquet table of responses, polled like the provider"
    )
    source_group.add_argument("--pages", help="landing folder of JSON responses")
    serve_parser.add_argument(
        "--pages", required=True, help="landing folder of JSON responses"
    )
    cycle_parser.add_argument(
        "--refetch", action="store_true", help="fetch the polls listed as failed"
    )
    cycle_parser.add_argument(
        "--lookback-hours", type=float, default=LOOKBACK / timedelta(hours=1)
    )
    serve_parser.add_argument(
        "--drain", action="store_true", help="stop when no new pages are left"
    )
    serve_parser.add_argument(
        "--batch-megabytes", type=int, default=100_000, help="most input per batch"
    )

    runs_parser = add_command(
        "runs", _show_runs, "show the committed runs of a store, newest first"
    )
    leftovers_parser = add_command(
        "leftovers", _show_orphaned_dirs, "list the folders that a store has outgrown"
    )
    for subparser in (runs_parser, leftovers_parser):
        subparser.add_argument(
            "--store", required=True, help="folder that holds the runs"
        )
    return parser

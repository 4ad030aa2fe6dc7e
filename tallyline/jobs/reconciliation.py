"""Jobs that detect, report and post payments missing from both ledgers."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.jobs.loading import AS_OF
from tallyline.operators import preflight, report
from tallyline.operators.notify import extract_table_rows
from tallyline.operators.report import LISTED_COLUMNS, REPORT_COLUMNS
from tallyline.service import layout, postings, snapshot, staging
from tallyline.service.accounting import reconcile_with_accounting
from tallyline.service.catch_up import catch_up
from tallyline.service.cycle import (
    LOOKBACK,
    Cycle,
    open_cycle,
    read_outcomes,
    reconcile_increment,
)
from tallyline.settings import AccountingSettings, FeedSettings, Settings
from tallyline.sources.locations import Folder, Location
from tallyline.sources.provider import recorded_provider
from tallyline.sources.store import Store
from tallyline.sources.tables import Tables

_MONTH_ENDS = (AS_OF - timedelta(days=61), AS_OF - timedelta(days=30), AS_OF)


class _SimulatedFailure(Exception):
    """Raised to interrupt a run during the recovery drill."""


def missing_payments_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report pending payments missing from both ledgers, newest first.

    Marks all pending rows as processed.
    """
    store = _process_pending(spark, data_dir, store_dir, force=False)
    return store.read_latest(layout.REPORT).select(*REPORT_COLUMNS)


def missing_payments_mail(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the report and return the HTML emails written to the outbox, with their recipients."""
    store = _process_pending(spark, data_dir, store_dir, force=False)
    return store.read_latest(layout.OUTBOX).select(
        "message_no",
        "n_payments",
        "recipients",
        "subject",
        "body",
        extract_table_rows().alias("table_rows"),
        "body_format",
    )


def preview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next report without updating flags or writing messages."""
    tables = Tables(spark, data_dir)
    return report.preview_report(tables.staged, *tables.ledgers)


def count_unreconciled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of monitoring metrics on the backlog for the next run."""
    tables = Tables(spark, data_dir)
    return report.count_unreconciled(tables.staged, *tables.ledgers)


def posting_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments that would be force-posted but appear already booked, reversed or invalid."""
    tables = Tables(spark, data_dir)
    return preflight.find_posting_warnings(
        tables.staged, tables.payments, tables.accounts, *tables.ledgers
    )


def posting_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List force-posting candidates with their account status and any report exclusion reason."""
    tables = Tables(spark, data_dir)
    return report.posting_candidates(tables.staged, tables.accounts, *tables.ledgers)


def force_post_missing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Force-post pending payments missing from both ledgers and return their outcomes."""
    store = _process_pending(spark, data_dir, store_dir, force=True)
    return store.read_latest(layout.DECISIONS).select(*LISTED_COLUMNS, "outcome")


def force_post_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process manual posting requests, rejecting unknown accounts and already booked payments."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    with open_cycle(store, tables.books(with_staged=False)) as cycle:
        cycle.post_requests(tables.force_requests)
    return store.read_latest(layout.ANSWERED_REQUESTS).drop("batch_id")


def retry_refused_postings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Retry posting payments that were found missing and are still unbooked."""
    store = Store(spark, store_dir)
    with open_cycle(store, Tables(spark, data_dir).books()) as cycle:
        cycle.retry_refused()
    return store.read_latest(layout.DECISIONS).select(*LISTED_COLUMNS, "outcome")


def reconcile_cycle(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Stage new payments from raw feed pages, then report and post missing ones in one run."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    batch_id = reconcile_increment(
        store, tables.feed_pages, tables.books(), now=now, lookback=lookback, force=True
    )
    outcomes = read_outcomes(store.snapshot(), after=batch_id - 1)
    return outcomes.select(*LISTED_COLUMNS, "in_report", "outcome")


def reconcile_restart(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: load and post by month, fail the second run midway, then restart.

    Returns the stored postings, which match those of an uninterrupted sequence of runs.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    books = tables.books(with_staged=False)

    def fail_second_run(cycle: Cycle) -> None:
        if cycle.run.batch_id == 2:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        catch_up(store, tables.payments, books, force=True, after_load=fail_second_run)
    reopened_store = Store(spark, store.root)
    catch_up(reopened_store, tables.payments, books, force=True)
    return reopened_store.read(layout.POSTINGS).drop("origin", "origin_key")


def reconcile_provider_to_accounting(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    runs_at: Sequence[datetime] = _MONTH_ENDS,
) -> DataFrame:
    """Run the service end to end and return the postings exported to accounting.

    Runs at three month ends by default. Recorded responses simulate the provider, and a folder
    replaces the accounting table.
    """
    store = Store(spark, store_dir)
    target = Folder(f"{store.root}/accounting")
    settings = Settings(
        feed=FeedSettings(list_failed_polls=True),
        accounting=AccountingSettings(
            **snapshot.folder_sources(data_dir), postings=target
        ),
    )
    provider = recorded_provider(Tables(spark, data_dir).feed_pages)
    for now in runs_at:
        reconcile_with_accounting(store, provider, settings, now=now, force=True)
    paid_at = F.col("created_at").alias("paid_at")
    return target.read(spark).select(
        "payment_id", "tax_id", "amount", paid_at, "batch_id"
    )


def merge_staging_flags(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the report on a stored copy of staging and return the copy with updated flags."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    staging.import_staging(store, tables.staged)
    with open_cycle(store, tables.books(with_staged=False)) as cycle:
        cycle.examine(report=True, force=False)
    changed = F.col("marked_by").eqNullSafe(cycle.run.batch_id).alias("changed")
    return staging.read_staging(store.snapshot()).select(
        "row_id", "payment_id", "amount", "batch_id", "processed", "reported", changed
    )


def merge_postings_into_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the forced postings, then the requested ones, into a stored copy of the main ledger."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    books = tables.books()
    postings.import_ledger(store, books.ledger)
    with open_cycle(store, books) as cycle:
        cycle.examine(report=False, force=True)
    postings.merge_into_ledger(store, store.read(layout.POSTINGS))
    with open_cycle(store, books) as cycle:
        cycle.post_requests(tables.force_requests)
    postings.merge_into_ledger(store, store.read(layout.POSTINGS))
    origin_id = F.col("origin_key").try_cast("long").alias("origin_id")
    return store.read(layout.LEDGER).select(
        "origin", origin_id, "payment_id", "tax_id", "amount", "paid_at"
    )


def export_postings(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    target: Location | None = None,
) -> DataFrame:
    """Force-post missing payments, export them to `target` and return validated daily totals."""
    store = _process_pending(spark, data_dir, store_dir, force=True)
    target = target or Folder(f"{store.root}/accounting")
    return postings.export_postings(store.read(layout.POSTINGS), target)


def snapshot_source_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy the source tables into a validated snapshot and return its control totals."""
    books = snapshot.take_snapshot(
        Store(spark, store_dir), snapshot.folder_sources(data_dir)
    )
    return snapshot.describe_books(books)


def _process_pending(
    spark: SparkSession, data_dir: str, store_dir: str | None, *, force: bool
) -> Store:
    """Process pending rows, posting missing payments if `force` is set and reporting them if not."""
    store = Store(spark, store_dir)
    with open_cycle(store, Tables(spark, data_dir).books()) as cycle:
        cycle.examine(report=not force, force=force)
    return store

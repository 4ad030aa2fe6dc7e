"""Streaming jobs that replay a folder's tables in several micro-batches with one restart."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.text import normalize_key_column
from tallyline.service.layout import OUTBOX, STAGED
from tallyline.sources.store import Store
from tallyline.sources.tables import Tables
from tallyline.streaming import approvals, attempts, intake, monitors, service, unbooked
from tallyline.streaming.replay import replay, replay_pages


def reconcile_stream(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run streaming reconciliation over all raw feed pages and return each payment's outcome."""
    tables = Tables(spark, data_dir)
    store = _unused_store(spark, store_dir)
    replay_pages(
        lambda pages: service.reconcile_stream(
            pages,
            store,
            lambda: tables.books(with_staged=False),
            every=None,
            force=True,
        ),
        tables.feed_pages,
    )
    return service.get_payment_outcomes(store.snapshot())


def stream_stage_once(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stream payments into staging, deduplicating deliveries regardless of how late they arrive."""
    tables = Tables(spark, data_dir)
    store = _unused_store(spark, store_dir)
    accounts, staged = tables.accounts, tables.staged
    replay(
        lambda df: intake.start_deduplicated_staging(df, store, accounts, staged),
        tables.payments,
    )
    return store.read(STAGED).select(*intake.DELIVERY_DEDUP_KEY)


def stream_transfer_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit one alert per transfer held for a missing account, deduplicated across polls."""
    tables = Tables(spark, data_dir)
    store = _unused_store(spark, store_dir)
    accounts = tables.accounts
    recipients = tables.recipients
    replay(
        lambda df: intake.start_deduplicated_alerts(df, store, accounts, recipients),
        tables.payments,
    )
    return store.read(OUTBOX).select(
        normalize_key_column("payment_id"),
        normalize_key_column("tax_id"),
        "recipients",
        "subject",
        "body",
    )


def stream_ten_minute_totals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain feed totals by status over ten-minute windows of creation time."""
    store = _unused_store(spark, store_dir)
    replay(
        lambda df: monitors.track_ten_minute_totals(df, store),
        Tables(spark, data_dir).payments,
    )
    return store.read(monitors.FEED_TOTALS).drop("batch_id")


def stream_missing_rate_alarm(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Alert on one-hour sliding windows in which most staged payments are in neither ledger."""
    tables = Tables(spark, data_dir)
    store = _unused_store(spark, store_dir)
    replay(
        lambda df: monitors.track_missing_rate_alarms(df, store, *tables.ledgers),
        tables.staged,
    )
    return store.read(monitors.ALARMS).drop("batch_id")


def stream_pending_approvals(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Track payments that first arrive pending approval until they are approved or rejected."""
    store = _unused_store(spark, store_dir)
    replay(
        lambda df: approvals.start_approvals_stream(df, store),
        Tables(spark, data_dir).payments,
    )
    return store.read(approvals.APPROVALS).drop("batch_id")


def stream_payment_attempts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize each payer's attempts to distinguish retries from repeated charges."""
    store = _unused_store(spark, store_dir)
    replay(
        lambda df: attempts.start_attempts_stream(df, store),
        Tables(spark, data_dir).payments,
    )
    return store.read(attempts.SESSIONS).drop("batch_id")


def stream_overdue_payments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match staging against both ledger streams, and flag payments not booked within 24 hours."""
    tables = Tables(spark, data_dir)
    store = _unused_store(spark, store_dir)
    replay(
        lambda staged, *ledgers: unbooked.track_deadlines(staged, store, *ledgers),
        tables.staged,
        *tables.ledgers,
    )
    return unbooked.get_overdue_payments(store)


def stream_open_balances(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update each payer's open balance as payments are staged and ledger entries clear them."""
    tables = Tables(spark, data_dir)
    store = _unused_store(spark, store_dir)
    replay(
        lambda staged, *ledgers: unbooked.track_open_balances(staged, store, *ledgers),
        tables.staged,
        *tables.ledgers,
    )
    return store.read(unbooked.BALANCES).drop("batch_id")


def _unused_store(spark: SparkSession, store_dir: str | None) -> Store:
    store = Store(spark, store_dir)
    if store.files.names(""):
        raise ValueError(f"a replay starts from nothing, but {store.root} is in use")
    return store

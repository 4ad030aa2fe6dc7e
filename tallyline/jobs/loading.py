"""Jobs that ingest provider payments into staging."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.operators import ingest, load_audit, release, resume
from tallyline.plans.lookups import union_by_name
from tallyline.plans.scratch import new_scratch_path
from tallyline.service import layout, staging
from tallyline.service.cycle import open_cycle
from tallyline.service.outbox import write_alerts
from tallyline.settings import Settings
from tallyline.sources.landing import land_pages, read_pages
from tallyline.sources.pages import repartition_for_parsing
from tallyline.sources.store import Store
from tallyline.sources.tables import Tables

# Fixed default for `now`, so that job results are reproducible.
AS_OF = datetime(2024, 9, 30, 16, tzinfo=UTC)


def flatten_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested provider records into typed columns without applying business rules."""
    return ingest.flatten_payments(Tables(spark, data_dir).payments)


def preview_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the load, returning the result for each payment without writing anything."""
    tables = Tables(spark, data_dir)
    return ingest.preview_payments(tables.payments, tables.accounts)


def stage_payments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = Settings(),
    batch_id: int | None = None,
) -> DataFrame:
    """Load all provider payments as a single batch and return the staged rows."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    with open_cycle(
        store, tables.books(), settings=settings, batch_id=batch_id
    ) as cycle:
        cycle.load(tables.payments)
    return store.read_latest(layout.STAGED).select(*ingest.PAYMENT_COLUMNS, "batch_id")


def rejected_payments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = Settings(),
    batch_id: int | None = None,
) -> DataFrame:
    """Quarantine eligible payments that fail staging validation, with reason and raw payload."""
    tables = Tables(spark, data_dir)
    invalid_df = ingest.filter_by_verdict(
        ingest.REJECTED, tables.payments, tables.accounts, settings.rules
    )
    with Store(spark, store_dir).run(batch_id) as run:
        rejected_df = run.append(layout.REJECTED, invalid_df)
    source_cols = ("transaction_amount", "date_created", "fetched_at")
    return rejected_df.select("payment_id", "tax_id", *source_cols, "reason", "payload")


def transfer_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = Settings(),
    batch_id: int | None = None,
) -> DataFrame:
    """Write an alert to the outbox for each transfer with no matching customer account."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    held_df = ingest.filter_by_verdict(
        ingest.HELD, tables.payments, tables.accounts, settings.rules
    )
    with store.run(batch_id) as run:
        write_alerts(run, held_df, tables.recipients, settings.mail)
    outbox_df = store.read_latest(layout.OUTBOX)
    return outbox_df.select(
        "payment_id", "tax_id", "recipients", "subject", "body", "body_format"
    )


def ingest_feed_pages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    settings: Settings = Settings(),
    batch_id: int | None = None,
    now: datetime = AS_OF,
) -> DataFrame:
    """Land raw pages as JSON files and stage payments created since the latest staged payment."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    with open_cycle(store, tables.books(), now, settings, batch_id) as cycle:
        landing_dir = new_scratch_path(spark)
        land_pages(repartition_for_parsing(tables.feed_pages), landing_dir)
        cycle.load(
            cycle.receive(
                read_pages(spark, landing_dir), cycle.window(lookback=timedelta(0))
            )
        )
    return store.read_latest(layout.STAGED).select(*ingest.PAYMENT_COLUMNS, "batch_id")


def release_held_transfers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    now: datetime = AS_OF + timedelta(days=31),
) -> DataFrame:
    """Load all payments, then stage held transfers whose account has since been opened.

    Returns every transfer held by the load, with its outcome.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    if not store.snapshot().last_note("loaded"):
        stage_payments(spark, data_dir, store.root)
    with open_cycle(store, tables.books(), now) as cycle:
        cycle.release_held(tables.account_openings)
    still_held_df = store.read(layout.HELD).withColumn(
        "outcome", F.lit(release.STILL_HELD)
    )
    release_batch_id = F.when(
        F.col("outcome") == release.RELEASED, F.col("batch_id")
    ).alias("batch_id")
    return union_by_name(store.read(layout.RELEASES), still_held_df).select(
        *ingest.PAYMENT_COLUMNS[:4],
        "fetched_at",
        "opened_at",
        "outcome",
        release_batch_id
    )


def next_fetch_window(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute the fetch window and batch id for the next incremental load."""
    return resume.get_next_window(Tables(spark, data_dir).staged, now)


def backfill_missed_payments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill payments older than the high-water mark, which incremental loads would skip."""
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    staging.import_staging(store, tables.staged)
    backfilled_df = staging.backfill(store, tables.payments, tables.accounts)
    return backfilled_df.select(
        "payment_id", "tax_id", "amount", "created_at", "fetched_at", "cause"
    )


def lookback_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate lookback windows by how many payments each would have missed."""
    tables = Tables(spark, data_dir)
    return resume.evaluate_lookbacks(tables.payments, tables.accounts)


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize provider records per day and channel as dropped, held, rejected or staged."""
    tables = Tables(spark, data_dir)
    return load_audit.ingest_funnel(tables.payments, tables.accounts)


def drop_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each eligibility rule drops and the amount excluded by that rule alone."""
    return load_audit.drop_rule_impact(Tables(spark, data_dir).payments)

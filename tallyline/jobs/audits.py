"""Data quality and audit jobs for staging and the ledgers."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import diagnosis, ledger_audit, lifecycle, load_audit, review
from tallyline.operators.report import LISTED_COLUMNS
from tallyline.service import staging
from tallyline.sources.pages import unnest_pages
from tallyline.sources.store import Store, Table
from tallyline.sources.tables import Tables

VIOLATIONS = Table("violations", "row_id bigint, rule_name string")


def validate_staging(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate staged rows against the load rules, persist violations and count them per rule."""
    staged_df = Tables(spark, data_dir).staged
    violations_df = Store(spark, store_dir).publish(
        VIOLATIONS, load_audit.find_staging_violations(staged_df)
    )
    return load_audit.summarize_violations(staged_df, violations_df)


def verify_staging_against_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each staged row's payer, amount and time with the provider's latest valid record."""
    tables = Tables(spark, data_dir)
    return diagnosis.compare_with_feed(tables.staged, tables.payments, tables.accounts)


def explain_missing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a likely root cause to each unrecorded payment so that staff know what to fix."""
    tables = Tables(spark, data_dir)
    return diagnosis.explain_open_items(
        tables.staged, tables.accounts, tables.account_openings, *tables.ledgers
    )


def deduplicate_staging(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deduplicate a stored copy of staging by payment, flagging conflicting duplicates."""
    store = Store(spark, store_dir)
    staging.import_staging(store, Tables(spark, data_dir).staged)
    return staging.deduplicate(store).select(
        *LISTED_COLUMNS, "n_copies", "processed", "reported", "conflicting"
    )


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each loaded batch's size, its preceding batch, and its late or reloaded rows."""
    return load_audit.audit_batches(Tables(spark, data_dir).staged)


def report_tax_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the tax id at a fixed offset in the metadata differs from the payer's."""
    tables = Tables(spark, data_dir)
    return load_audit.audit_tax_ids(tables.staged, tables.accounts)


def payment_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every payment id from the feed to the ledgers."""
    tables = Tables(spark, data_dir)
    return lifecycle.trace_payments(
        tables.payments, tables.staged, *tables.ledgers, tables.force_requests
    )


def reversed_payments_still_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refunded or charged-back payments that are still booked in the ledgers."""
    tables = Tables(spark, data_dir)
    return lifecycle.find_unreconciled_reversals(tables.payments, *tables.ledgers)


def unbacked_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan ledger entries that reference a payment the provider never delivered."""
    tables = Tables(spark, data_dir)
    feed_dfs = (tables.payments, unnest_pages(tables.feed_pages))
    known_payment_dfs = (df.withColumnRenamed("id", "payment_id") for df in feed_dfs)
    return ledger_audit.find_orphan_entries(
        *tables.ledgers, tables.staged, *known_payment_dfs
    )


def double_recorded_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that were booked more than once, in one ledger or across both."""
    return ledger_audit.find_duplicate_postings(*Tables(spark, data_dir).ledgers)


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose booked amount differs from the collected amount."""
    tables = Tables(spark, data_dir)
    return ledger_audit.find_amount_mismatches(tables.staged, *tables.ledgers)


def misapplied_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find main-ledger entries that credit an account other than the payer's."""
    tables = Tables(spark, data_dir)
    return ledger_audit.find_misapplied_entries(
        tables.ledger, tables.staged, tables.accounts
    )


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers charged the same amount again within ten minutes, under another payment id."""
    return review.find_double_charges(Tables(spark, data_dir).staged)


def unusual_pending_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pending payments that exceed ten times the payer's typical amount."""
    return review.find_unusual_amounts(Tables(spark, data_dir).staged)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample for manual audit, with probability proportional to amount."""
    tables = Tables(spark, data_dir)
    return review.audit_sample(tables.staged, *tables.ledgers)

"""Jobs that process raw provider responses and track the payment lifecycle."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import drift, lifecycle, polls
from tallyline.operators.ingest import flatten_payments
from tallyline.plans.scratch import scratch_scope
from tallyline.service.catch_up import (
    PAYMENT_STATES,
    split_by_month,
    upsert_observed_states,
)
from tallyline.service.layout import BAD_PAGES, FAILED_POLLS
from tallyline.sources import pages
from tallyline.sources.provider import recorded_polls, recorded_source
from tallyline.sources.store import Store, Table
from tallyline.sources.tables import Tables

PAGE_QUARANTINE = Table("page_quarantine", f"{BAD_PAGES.columns}, recovered boolean")
STATUS_HISTORY = Table(
    "status_history",
    """
    payment_id string, version int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz
    """,
)


def unnest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON pages into one flat row per payment record."""
    records_df = pages.unnest_pages(Tables(spark, data_dir).feed_pages)
    return flatten_payments(records_df, "poll_id", "page_offset", "item_no")


def scan_payment_feed(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Paginate through every recorded poll and persist the failed polls for refetching."""
    responses_df = Tables(spark, data_dir).feed_pages
    scan = polls.scan_payment_feed(
        recorded_polls(responses_df),
        recorded_source(responses_df),
        unwanted=("description", "metadata", "external_reference"),
    )
    Store(spark, store_dir).publish(FAILED_POLLS, scan.failed_polls)
    position_cols = (*polls.REQUEST_KEYS, "item_no")
    return flatten_payments(scan.records, *position_cols).select(
        *position_cols, "payment_id", "amount", "created_at", "status"
    )


def quarantine_pages(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine unparseable responses, with the reason and whether a retry succeeded."""
    bad_pages_df = polls.bad_pages(Tables(spark, data_dir).feed_pages)
    return Store(spark, store_dir).publish(PAGE_QUARANTINE, bad_pages_df)


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which polls fetched all their pages and where each incomplete poll must resume."""
    return polls.poll_completeness(Tables(spark, data_dir).feed_pages)


def feed_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time ranges not covered by any complete poll."""
    return polls.find_coverage_gaps(Tables(spark, data_dir).feed_pages)


def plan_refetch(
    spark: SparkSession, data_dir: str, width: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Split coverage gaps into short polls that can be fetched in parallel."""
    return polls.plan_refetch_polls(
        polls.find_coverage_gaps(Tables(spark, data_dir).feed_pages), width
    )


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field path and value type in the provider's JSON to detect schema drift."""
    return drift.profile_fields(Tables(spark, data_dir).feed_pages)


def upsert_payment_state(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert provider records in monthly batches, keeping one current row per payment.

    The oldest month is replayed at the end to simulate a re-sent export. The upsert is idempotent.
    """
    store = Store(spark, store_dir)
    states_df = lifecycle.extract_payment_states(Tables(spark, data_dir).payments)
    with scratch_scope(spark):
        monthly_dfs = list(split_by_month(states_df, "last_fetched_at").values())
        for month_df in monthly_dfs + monthly_dfs[:1]:
            upsert_observed_states(store, month_df)
    return store.read(PAYMENT_STATES).drop("batch_id")


def payment_status_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Persist each payment's observed status history with validity intervals (SCD Type 2)."""
    history_df = lifecycle.build_status_history(Tables(spark, data_dir).payments)
    return Store(spark, store_dir).publish(STATUS_HISTORY, history_df)

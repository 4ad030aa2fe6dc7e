"""Management and collections reports on unrecorded payments by amount, payer and age."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import receivables, timeliness
from tallyline.sources.tables import Tables


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily staged payment counts and amounts, split by which ledgers recorded them."""
    tables = Tables(spark, data_dir)
    return receivables.daily_control_totals(tables.staged, *tables.ledgers)


def ledger_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly difference between booked and staged amounts, to the cent."""
    tables = Tables(spark, data_dir)
    return receivables.ledger_bridge(tables.staged, *tables.ledgers)


def missing_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise unrecorded payments by month and sales channel, with all subtotals."""
    tables = Tables(spark, data_dir)
    return receivables.missing_rate_summary(tables.staged, *tables.ledgers)


def collections_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum collected and unrecorded amounts by plan and billing period."""
    tables = Tables(spark, data_dir)
    return receivables.collections_by_plan(tables.staged, *tables.ledgers)


def open_item_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each payer's unrecorded payments into aging buckets for follow-up."""
    tables = Tables(spark, data_dir)
    return receivables.open_item_aging(tables.staged, tables.accounts, *tables.ledgers)


def top_missing_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten payers by unrecorded amount in each month."""
    tables = Tables(spark, data_dir)
    return receivables.top_missing_payers(tables.staged, *tables.ledgers)


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each account's booked entries and unrecorded payments with running totals."""
    tables = Tables(spark, data_dir)
    return receivables.account_statements(
        tables.staged, tables.accounts, *tables.ledgers
    )


def daily_open_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the end-of-day backlog of unrecorded payments for each day."""
    tables = Tables(spark, data_dir)
    return timeliness.daily_open_backlog(tables.staged, *tables.ledgers)


def recording_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of payment recording delay by month and sales channel."""
    tables = Tables(spark, data_dir)
    return timeliness.recording_delay_percentiles(tables.staged, *tables.ledgers)


def bookkeeping_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which most payments were not recorded in the ledgers on time."""
    tables = Tables(spark, data_dir)
    return timeliness.bookkeeping_outages(tables.staged, *tables.ledgers)

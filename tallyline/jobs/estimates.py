"""Jobs that compute approximate results from sketches, within stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import sketches
from tallyline.operators.matching import select_payment_ids
from tallyline.operators.report import filter_pending
from tallyline.sources.store import Store, Table
from tallyline.sources.tables import Tables

PAYER_SKETCHES = Table(
    "payer_sketches", "created_on date, channel string, n_rows bigint, payers binary"
)
LEDGER_FILTER = Table("ledger_filter", "word bigint, bits bigint")


def approx_distinct_payers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Persist payer sketches per day and channel, and use them to estimate distinct payers."""
    daily_sketches_df = sketches.build_daily_payer_sketches(
        Tables(spark, data_dir).staged
    )
    return sketches.estimate_distinct_payers(
        Store(spark, store_dir).publish(PAYER_SKETCHES, daily_sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly amount quantiles for recorded and missing payments."""
    tables = Tables(spark, data_dir)
    return sketches.estimate_amount_quantiles(tables.staged, *tables.ledgers)


def approx_frequent_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers that account for at least 0.5% of staged rows, without counting every payer."""
    return sketches.find_frequent_payers(Tables(spark, data_dir).staged)


def approx_missing_screen(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Find definitely unrecorded pending payments using a stored Bloom filter of ledger ids.

    If `refresh` is false and a stored filter exists, it is reused and the ledgers are not read.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, store_dir)
    if refresh or not store.snapshot().has(LEDGER_FILTER):
        booked_ids_df = select_payment_ids(*tables.ledgers)
        filter_size = sketches.bloom_filter_size(booked_ids_df.count())
        store.publish(
            LEDGER_FILTER,
            sketches.ledger_filter(filter_size, booked_ids_df),
            filter_words=filter_size,
        )
    snapshot = store.snapshot()
    pending_df = filter_pending(tables.staged).select(
        "row_id", "payment_id", "tax_id", "amount"
    )
    return sketches.find_definitely_missing(
        pending_df, snapshot.read(LEDGER_FILTER), snapshot.last_note("filter_words")
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise overlap of payment ids across the feed, staging and ledgers."""
    tables = Tables(spark, data_dir)
    sources = {
        name: getattr(tables, name) for name in ("staged", "ledger", "clinic_ledger")
    }
    payments_df = tables.payments.withColumnRenamed("id", "payment_id")
    return sketches.estimate_source_overlap({"payments": payments_df, **sources})

"""Jobs that suggest fixes for payments that falsely appear missing or have no account."""

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import ledger_audit, loose_entries, pairing, payers
from tallyline.operators.matching import find_open_items
from tallyline.sources.tables import Tables


def match_loose_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each entry without a payment id to the nearest open item with its payer and amount."""
    return loose_entries.find_nearest_items(
        *_load_entries_and_open_items(spark, data_dir)
    )


def pair_loose_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match entries without a payment id one-to-one with open items to avoid duplicate postings."""
    return pairing.pair_closest_first(*_load_entries_and_open_items(spark, data_dir))


def allocate_loose_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate credit booked without a payment id to the payer's open items, oldest first."""
    return loose_entries.allocate_credit(*_load_entries_and_open_items(spark, data_dir))


def repair_ledger_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose id appears in a ledger with a prefix, a leading zero or extra text."""
    tables = Tables(spark, data_dir)
    staged, ledgers = tables.staged, tables.ledgers
    return ledger_audit.find_repairable_ids(
        *ledgers, staged, find_open_items(staged, *ledgers)
    )


def suggest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended account for tax ids that were mistyped, truncated or punctuated."""
    tables = Tables(spark, data_dir)
    return payers.suggest_accounts(tables.staged, tables.accounts)


def payer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tax ids that pay for one another, such as families and agencies."""
    return payers.payer_groups(Tables(spark, data_dir).staged)


def nearest_linked_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest account in the payer-holder graph for each payer without an account."""
    tables = Tables(spark, data_dir)
    return payers.nearest_linked_account(tables.staged, tables.accounts)


def _load_entries_and_open_items(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return loose_entries.find_entries_without_payment_id(
        tables.ledger
    ), find_open_items(tables.staged, *tables.ledgers)

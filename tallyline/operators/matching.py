"""Match payments to ledgers and accounts.

Ids and account numbers are compared exactly after trimming trailing spaces. Empty ids match each
other, and null ids never match. Amounts and dates are not part of the join key.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyline.functions.text import is_not_blank, key, normalize_key_column
from tallyline.plans.lookups import (
    flag_present,
    build_key_prefilter,
    only_absent,
    union_by_name,
)

MAIN, CLINIC = "main", "clinic"


def select_payment_ids(*tables: DataFrame) -> DataFrame:
    """Select the normalized `payment_id` of every row in the given tables."""
    return union_by_name(
        *(table.select(normalize_key_column("payment_id")) for table in tables)
    )


def select_account_numbers(accounts: DataFrame) -> DataFrame:
    """Select the normalized `account_number` of every account."""
    return accounts.select(normalize_key_column("account_number"))


def get_earliest_openings(openings: DataFrame) -> DataFrame:
    """Return the earliest `opened_at` for each account, or null if none is known."""
    return openings.groupBy(normalize_key_column("account_number")).agg(
        F.min("opened_at").alias("opened_at")
    )


def union_ledgers(ledger: DataFrame, clinic_ledger: DataFrame) -> DataFrame:
    """Union both ledgers, adding a `book` column that identifies each entry's source."""
    return union_by_name(
        ledger.withColumn("book", F.lit(MAIN)),
        clinic_ledger.withColumn("book", F.lit(CLINIC)),
    )


def prefilter_accounts(
    batch: DataFrame, accounts: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Return a superset of the accounts matching the batch's tax ids; see `build_key_prefilter`."""
    lookup_keys = batch.select(F.col("tax_id").alias("account_number"))
    return build_key_prefilter(lookup_keys, key("account_number"), n_rows=n_rows)(
        accounts
    )


def prefilter_payment_ids(
    batch: DataFrame, *tables: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Return a superset of the tables' payment ids found in the batch; see `build_key_prefilter`."""
    return build_key_prefilter(batch, key("payment_id"), n_rows=n_rows)(
        select_payment_ids(*tables)
    )


def flag_known_accounts(
    df: DataFrame, accounts: DataFrame, tax_id_col: str = "tax_id"
) -> DataFrame:
    """Add `has_account`: whether the tax id matches an account number."""
    return flag_present(
        df,
        select_account_numbers(accounts),
        "has_account",
        account_number=key(tax_id_col),
    )


def flag_recorded(df: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Add `recorded`: whether any of the ledgers contains the row's payment id."""
    return flag_present(
        df, select_payment_ids(*ledgers), "recorded", payment_id=key("payment_id")
    )


def find_unreconciled(df: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Return the rows whose payment id is not in any ledger."""
    return only_absent(df, select_payment_ids(*ledgers), payment_id=key("payment_id"))


def group_by_payment(df: DataFrame) -> GroupedData:
    """Group rows by normalized payment id, excluding null and blank ids."""
    return df.where(is_not_blank("payment_id")).groupBy(
        normalize_key_column("payment_id")
    )


def deduplicate_payments(staged: DataFrame) -> DataFrame:
    """Return the first staged row for each non-blank payment id."""
    value_cols = [
        name for name in staged.columns if name not in ("payment_id", "row_id")
    ]
    return group_by_payment(staged).agg(
        F.min("row_id").alias("row_id"),
        *(F.min_by(name, "row_id").alias(name) for name in value_cols)
    )


def find_open_items(staged: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Return the deduplicated payments that are not in any ledger."""
    return deduplicate_payments(find_unreconciled(staged, *ledgers))


def with_first_recorded_at(staged: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Left-join the earliest ledger `recorded_at` to deduplicated payments that have a `created_at`."""
    entries = union_by_name(
        *(ledger.select("payment_id", "recorded_at") for ledger in ledgers)
    )
    earliest_entries = group_by_payment(entries).agg(
        F.min("recorded_at").alias("recorded_at")
    )
    dated_payments = deduplicate_payments(staged).where(F.isnotnull("created_at"))
    return dated_payments.join(earliest_entries, "payment_id", "left")

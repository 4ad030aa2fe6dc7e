"""Audits for ledger errors that matching on payment id alone does not detect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import is_true, total
from tallyline.functions.text import is_not_blank, key, normalize_key_column
from tallyline.operators.matching import (
    CLINIC,
    MAIN,
    select_account_numbers,
    group_by_payment,
    deduplicate_payments,
    union_ledgers,
    select_payment_ids,
)
from tallyline.plans.lookups import (
    lookup,
    build_key_prefilter,
    only_absent,
    semi_join,
    same,
    union_by_name,
)
from tallyline.plans.scratch import materialize


def find_orphan_entries(
    ledger: DataFrame, clinic_ledger: DataFrame, *payment_tables: DataFrame
) -> DataFrame:
    """Return the ledger entries that reference a payment id missing from all `payment_tables`."""
    entries_with_id = union_ledgers(ledger, clinic_ledger).where(
        is_not_blank("payment_id")
    )
    return only_absent(
        entries_with_id,
        select_payment_ids(*payment_tables),
        payment_id=key("payment_id"),
    ).select("book", "ledger_id", "payment_id", "amount", "recorded_at")


def find_duplicate_postings(ledger: DataFrame, clinic_ledger: DataFrame) -> DataFrame:
    """Return the payments with two or more positive entries, in one ledger or across both."""
    amount, book = F.col("amount"), F.col("book")
    posting_stats = group_by_payment(union_ledgers(ledger, clinic_ledger)).agg(
        F.count_if(book == MAIN).alias("n_main"),
        F.count_if(book == CLINIC).alias("n_clinic"),
        F.count_if(amount < 0).alias("n_cancelling"),
        F.sum(amount).alias("booked_amount"),
        F.max(amount).alias("largest_amount"),
        F.min("recorded_at").alias("first_recorded_at"),
        F.max("recorded_at").alias("last_recorded_at"),
        F.count_if(amount > 0).alias("n_positive"),
    )
    return posting_stats.where("n_positive >= 2").drop("n_positive")


def find_amount_mismatches(
    staged: DataFrame, ledger: DataFrame, clinic_ledger: DataFrame
) -> DataFrame:
    """Return the payments whose ledger entries do not sum to the amount collected."""
    ledger_totals = group_by_payment(union_ledgers(ledger, clinic_ledger)).agg(
        F.count("*").alias("n_entries"), total("amount").alias("booked_amount")
    )
    difference = (F.col("booked_amount") - F.col("amount")).cast("decimal(29,4)")
    return (
        deduplicate_payments(staged.select("payment_id", "row_id", "amount"))
        .join(ledger_totals, "payment_id")
        .withColumn("difference", difference)
        .where("difference != 0")
    )


def find_misapplied_entries(
    ledger: DataFrame, staged: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return entries credited to a tax id that did not make the payment, with the expected account."""
    key_cols = (normalize_key_column("payment_id"), normalize_key_column("tax_id"))
    has_keys = is_not_blank("payment_id") & F.isnotnull("tax_id")
    payers = staged.where(has_keys).select(*key_cols, "row_id")
    entries = ledger.where(has_keys).select("ledger_id", *key_cols, "amount")
    payers, entries = _filter_conflicting_tax_ids(payers, entries)
    unmatched_entries = only_absent(entries, payers, **same("payment_id", "tax_id"))
    expected_payers = (
        semi_join(payers, select_account_numbers(accounts), account_number="tax_id")
        .groupBy("payment_id")
        .agg(
            F.min("row_id").alias("row_id"),
            F.min_by("tax_id", "row_id").alias("expected_tax_id"),
        )
    )
    return lookup(
        unmatched_entries, expected_payers, "inner", payment_id="payment_id"
    ).select(
        "ledger_id",
        "payment_id",
        "row_id",
        F.col("tax_id").alias("booked_tax_id"),
        "expected_tax_id",
        "amount",
    )


def _filter_conflicting_tax_ids(
    payers: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter payers and entries to the payments with more than one distinct tax id across both.

    Only these can be misapplied, so one aggregation on a few columns prunes most rows up front.
    """
    conflicting_ids = materialize(
        union_by_name(payers, entries)
        .groupBy("payment_id")
        .agg((F.min("tax_id") != F.max("tax_id")).alias("disputed"))
        .where("disputed")
        .select("payment_id")
    )
    prefilter = build_key_prefilter(conflicting_ids, "payment_id")
    payers, entries = (
        semi_join(prefilter(df), conflicting_ids, payment_id="payment_id")
        for df in (payers, entries)
    )
    return materialize(payers), entries


def find_repairable_ids(
    ledger: DataFrame,
    clinic_ledger: DataFrame,
    staged: DataFrame,
    open_items: DataFrame,
) -> DataFrame:
    """Return entries whose id matches an open item after stripping prefix, leading zeros and suffix."""
    entries = union_ledgers(ledger, clinic_ledger).select(
        "book",
        "ledger_id",
        F.col("payment_id").alias("written_id"),
        F.regexp_extract("payment_id", r"\A[^0-9]*+0*+([0-9]*+)", 1).alias(
            "payment_id"
        ),
        F.col("amount").alias("booked"),
    )
    # An id that needs no cleaning is already in a ledger as is, so it cannot match an open item.
    malformed = entries.where(
        is_not_blank("payment_id") & (F.col("payment_id") != key("written_id"))
    )
    unmatched_entries = only_absent(
        malformed, select_payment_ids(staged), payment_id=key("written_id")
    )
    return lookup(
        unmatched_entries, open_items, "inner", payment_id="payment_id"
    ).select(
        "book",
        "ledger_id",
        "written_id",
        "payment_id",
        "row_id",
        is_true(F.col("booked") == F.col("amount")).alias("same_amount"),
    )

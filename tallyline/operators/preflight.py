"""Preflight checks that flag questionable payments before they are force-posted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import is_true, all_matching_names
from tallyline.functions.text import is_not_blank, key
from tallyline.operators.ledger_audit import find_repairable_ids
from tallyline.operators.lifecycle import find_reversals
from tallyline.operators.loose_entries import find_entries_without_payment_id
from tallyline.operators.matching import find_unreconciled, find_open_items
from tallyline.operators.pairing import pair_closest_first
from tallyline.operators.posting import (
    decide_postings,
    newest_first_order,
    filter_posted,
)
from tallyline.operators.report import LISTED_COLUMNS, filter_pending
from tallyline.plans.lookups import lookup, union_by_name
from tallyline.plans.scratch import materialize


def find_posting_warnings(
    staged: DataFrame,
    deliveries: DataFrame,
    accounts: DataFrame,
    ledger: DataFrame,
    clinic_ledger: DataFrame,
) -> DataFrame:
    """Return one row per `warning` for each pending row that would be force-posted.

    Force-posting matches on id only. It would post payments already in a ledger under a malformed
    or missing id, payments reversed by the provider, and payments with no id or no positive amount.
    """
    ledgers = (ledger, clinic_ledger)
    open_items = materialize(find_open_items(staged.select(*LISTED_COLUMNS), *ledgers))
    findings = {
        "booked_under_mangled_id": find_repairable_ids(*ledgers, staged, open_items),
        "booked_without_id": pair_closest_first(
            find_entries_without_payment_id(ledger), open_items
        ).join(open_items, "row_id"),
        "reversed": find_reversals(deliveries),
    }
    flagged = (
        rows.select("payment_id", F.lit(True).alias(name))
        for name, rows in findings.items()
    )
    warning_flags = (
        union_by_name(*flagged)
        .groupBy("payment_id")
        .agg(*(F.bool_or(n).alias(n) for n in findings))
    )

    unreconciled = find_unreconciled(
        filter_pending(staged).select(*LISTED_COLUMNS), *ledgers
    )
    candidates = materialize(unreconciled).withColumn("recorded", F.lit(False))
    planned_postings = filter_posted(
        decide_postings(candidates, accounts, "row_id", newest_first_order())
    )
    conditions = {name: F.col(name) for name in findings} | {
        "no_payment_id": ~is_true(is_not_blank("payment_id")),
        "no_positive_amount": ~is_true(F.col("amount") > 0),
    }
    return lookup(planned_postings, warning_flags, payment_id=key("payment_id")).select(
        *LISTED_COLUMNS, F.explode(all_matching_names(conditions)).alias("warning")
    )

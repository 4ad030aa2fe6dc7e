"""The audit finds all misapplied entries and filters out correctly booked payments early."""

from collections import Counter
from unittest.mock import Mock

import pytest

from tallyline.operators import ledger_audit
from tallyline.plans import lookups
from tests.builders import (
    CUSTOMER,
    STRANGER,
    to_multiset,
    make_ledger_entry,
    make_dataframe,
    make_staged_row,
)


@pytest.fixture(params=["few disputed", "too many to broadcast"])
def misapplied(request, spark, monkeypatch):
    """Return a function that audits staged rows and ledger entries given as (payment ID, tax ID)."""
    if request.param == "too many to broadcast":
        monkeypatch.setattr(lookups, "MAX_BROADCAST_HASHES", 0)

    def run_audit(payments, entries):
        staged_rows = [
            make_staged_row(i, payment_id, tax_id=tax_id)
            for i, (payment_id, tax_id) in enumerate(payments)
        ]
        ledger_rows = [
            make_ledger_entry(i, payment_id, tax_id=tax_id)
            for i, (payment_id, tax_id) in enumerate(entries)
        ]
        misapplied_df = ledger_audit.find_misapplied_entries(
            make_dataframe(spark, "ledger", ledger_rows),
            make_dataframe(spark, "staged", staged_rows),
            make_dataframe(
                spark, "accounts", [(CUSTOMER,), (f"{CUSTOMER} ",), (None,)]
            ),
        )
        return to_multiset(misapplied_df, "ledger_id", "row_id")

    return run_audit


def test_only_disputed_payments_reach_payer_join(misapplied, monkeypatch):
    monkeypatch.setattr(
        ledger_audit, "only_absent", anti_join_spy := Mock(wraps=lookups.only_absent)
    )
    payments = [("right", CUSTOMER), ("wrong", CUSTOMER), ("unbooked", CUSTOMER)]
    entries = [("right ", f"{CUSTOMER} "), ("wrong", STRANGER), ("unstaged", STRANGER)]
    assert misapplied(payments, entries) == {(1, 1): 1}
    assert [to_multiset(df, "payment_id") for df in anti_join_spy.call_args.args] == [
        {"wrong": 1}
    ] * 2


def test_handles_null_blank_and_duplicate_ids(misapplied):
    rows_without_id = [
        (None, CUSTOMER),
        (" ", CUSTOMER),
        (None, STRANGER),
        ("", STRANGER),
    ]
    payments = [
        ("a", None),
        ("a", STRANGER),
        ("a ", CUSTOMER),
        ("a", CUSTOMER),
        ("b", None),
    ]
    entries = [
        ("a", ""),
        ("a", ""),
        ("a", STRANGER),
        ("a", None),
        ("b", CUSTOMER),
        ("b", STRANGER),
    ]
    assert misapplied(
        payments + rows_without_id[:2], entries + rows_without_id[2:]
    ) == Counter([(0, 2), (1, 2)])
    assert not misapplied([], entries)
    assert not misapplied([], [])

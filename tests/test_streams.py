"""Test streaming jobs across micro-batches and crashes, and in cases the SQL leaves unspecified."""

import re
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyline.jobs import streams
from tallyline.service import layout
from tallyline.sources.files import RootedFileSystem
from tallyline.sources.tables import SCHEMAS
from tallyline.streaming import approvals, attempts, monitors, service, unbooked
from tests.builders import (
    CREATED_AT,
    CUSTOMER,
    STRANGER,
    make_arrow_table,
    to_multiset,
    books,
    make_delivery,
    make_ledger_entry,
    make_dataframe,
    make_page,
    run_duckdb_query,
    make_staged_row,
)


class Inbox:
    """A file stream source that tests feed by writing rows to its folder as Parquet files."""

    def __init__(self, spark, parent_folder, table):
        self._table = table
        self._folder = parent_folder / table
        self._numbers = count()
        self._folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self._folder))

    def drop(self, *rows):
        path = self._folder / f"{next(self._numbers)}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), path)
        return self.stream


@pytest.fixture
def inbox(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyline.sources.store.RUNS_BETWEEN_COMPACTIONS", 2)
    return lambda table: Inbox(spark, tmp_path, table)


def minutes_after_creation(minutes: float):
    return CREATED_AT + timedelta(minutes=minutes)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_service_outcomes_are_independent_of_batching(spark, folders, data):
    accepted_by_payment = defaultdict(list)
    accepted_sql = """
        SELECT rtrim(payment_id), {{is_recorded}}, {{hidden_by}} IS NULL, {{has_account}},
            rtrim(tax_id), amount
        FROM {{ruled_pages}} WHERE verdict = 'staged' AND payment_id IS NOT NULL
    """
    for payment_id, *fields in run_duckdb_query(folders[data], accepted_sql).fetchall():
        accepted_by_payment[payment_id].append(fields)

    outcomes = streams.reconcile_stream(spark, folders[data]).collect()
    assert sorted(row.payment_id for row in outcomes) == sorted(accepted_by_payment)
    for row in outcomes:
        recorded, reportable, *_ = zip(*accepted_by_payment[row.payment_id])
        postable = [
            tuple(fields[3:])
            for fields in accepted_by_payment[row.payment_id]
            if fields[2]
        ]
        unrecorded_outcome = "post" if postable else "no_account"
        assert row.outcome == ("recorded" if any(recorded) else unrecorded_outcome)
        assert row.in_report == (any(reportable) and not any(recorded))
        assert row.n_postings == (row.outcome == "post")
        assert (row.tax_id, row.amount) in (
            postable if row.n_postings else [(None, None)]
        )


def test_service_reads_current_books_and_previous_postings(spark, store, inbox):
    page_source = inbox("feed_pages")
    accounts = [(CUSTOMER,)]

    def load_current_books():
        return books(spark, accounts=accounts)

    def process_batch(*rows):
        service.reconcile_stream(
            page_source.drop(*rows), store, load_current_books, every=None, force=True
        ).awaitTermination()

    transfer = make_delivery("transfer", STRANGER, operation_type="money_transfer")
    process_batch(make_page(transfer, make_delivery("fee")), make_page(body=""))
    process_batch(make_page(transfer, make_delivery("fee", transaction_amount="2")))
    assert to_multiset(store.read(layout.OUTBOX), "body_format") == {
        "TEXT": 1,
        "HTML": 1,
    }
    accounts.append((STRANGER,))
    process_batch(make_page(transfer, make_delivery("fee")))
    assert to_multiset(store.read(layout.POSTINGS), "payment_id") == {
        "fee": 1,
        "transfer": 1,
    }
    assert to_multiset(store.read(layout.EXAMINED), "payment_id") == {
        "fee": 2,
        "transfer": 1,
    }
    assert store.read(layout.BAD_PAGES).count() == 1


def test_service_quarantines_each_unparseable_amount_once(spark, store, inbox):
    page_source = inbox("feed_pages")
    for amounts in (["N/D"], ["N/D", "1.234,50"]):
        stream = page_source.drop(
            make_page(*(make_delivery(transaction_amount=amount) for amount in amounts))
        )
        service.reconcile_stream(
            stream, store, lambda: books(spark), every=None
        ).awaitTermination()
    assert to_multiset(store.read(layout.REJECTED), "transaction_amount") == {
        "N/D": 1,
        "1.234,50": 1,
    }


def test_totals_plan_has_no_python_or_stateful_operators(store, inbox):
    query = monitors.track_ten_minute_totals(
        inbox("payments").drop(make_delivery(), make_delivery("1 ")), store
    )
    query.awaitTermination()
    assert not re.search("Python|Arrow|State", query._jsq.explainInternal(False))
    assert to_multiset(store.read(monitors.FEED_TOTALS), "n_records", "n_payments") == {
        (2, 1): 1
    }


@pytest.mark.parametrize("committed", [False, True])
def test_processes_exactly_once_despite_crash_before_or_after_commit(
    store, inbox, monkeypatch, committed
):
    payment_source = inbox("payments")
    original_publish = RootedFileSystem.publish_text

    def simulate_crash(*args):
        if committed:
            original_publish(*args)
        raise OSError("stopped by the test")

    monitors.track_ten_minute_totals(
        payment_source.drop(make_delivery("1")), store
    ).awaitTermination()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RootedFileSystem, "publish_text", simulate_crash)
        monitors.track_ten_minute_totals(
            payment_source.drop(make_delivery("1")), store
        ).awaitTermination()
    monitors.track_ten_minute_totals(payment_source.stream, store).awaitTermination()
    monitors.track_ten_minute_totals(
        payment_source.drop(make_delivery("2")), store
    ).awaitTermination()
    assert to_multiset(store.read(monitors.FEED_TOTALS), "n_records", "n_payments") == {
        (3, 2): 1
    }
    assert [record["micro_batch"] for record in store.snapshot().records()] == [2, 1, 0]


def test_job_supports_processing_time_trigger(store, inbox):
    pending_stream = inbox("payments").drop(make_delivery(status="pending"))
    query = approvals.start_approvals_stream(
        pending_stream, store, every=timedelta(seconds=1)
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_multiset(store.read(approvals.APPROVALS), "outcome") == {"waiting": 1}


def test_late_waiting_status_selects_earlier_decision(store, inbox):
    payment_source = inbox("payments")

    def process_batch(**minute_by_status):
        rows = [
            make_delivery(status=status, fetched_at=minutes_after_creation(minute))
            for status, minute in minute_by_status.items()
        ]
        approvals.start_approvals_stream(
            payment_source.drop(*rows), store
        ).awaitTermination()
        return list(to_multiset(store.read(approvals.APPROVALS), "outcome").elements())

    assert process_batch(rejected=10) == []
    assert process_batch(pending=20) == ["waiting"]
    assert process_batch(cancelled=30, approved=30) == ["approved"]
    assert process_batch(in_process=5) == ["rejected"]


def test_late_attempt_merges_sessions_without_rewriting_others(store, inbox):
    payment_source = inbox("payments")

    def process_batch(*minute_offsets):
        rows = [
            make_delivery(str(n), date_created=minutes_after_creation(n).isoformat())
            for n in minute_offsets
        ]
        attempts.start_attempts_stream(
            payment_source.drop(*rows), store
        ).awaitTermination()
        return set(
            to_multiset(
                store.read(attempts.SESSIONS), "first_at", "n_attempts", "batch_id"
            )
        )

    assert process_batch(0, 30, 500) == {
        (minutes_after_creation(n), 1, 1) for n in (0, 30, 500)
    }
    assert process_batch(29) == {
        (minutes_after_creation(0), 3, 2),
        (minutes_after_creation(500), 1, 1),
    }
    assert process_batch(-1, 29) == {
        (minutes_after_creation(-1), 4, 3),
        (minutes_after_creation(500), 1, 1),
    }


def test_late_rows_clear_and_retrigger_alarms(spark, store, inbox):
    staged_source = inbox("staged")
    ledger_df = make_dataframe(spark, "ledger", [make_ledger_entry(1, "booked")])
    for payment_id, n_alarms in (("missing", 6), ("booked", 0), (None, 6)):
        stream = staged_source.drop(
            make_staged_row(1, payment_id), make_staged_row(2, payment_id)
        )
        monitors.track_missing_rate_alarms(stream, store, ledger_df).awaitTermination()
        assert store.read(monitors.ALARMS).count() == n_alarms


def test_balances_are_inserted_reassigned_and_deleted(store, inbox):
    staged_source = inbox("staged")
    ledger_source = inbox("ledger")

    def process_batch(rows=(), entries=()):
        unbooked.track_open_balances(
            staged_source.drop(*rows), store, ledger_source.drop(*entries)
        ).awaitTermination()
        return set(
            to_multiset(
                store.read(unbooked.BALANCES), "tax_id", "n_open", "open_amount"
            )
        )

    assert process_batch([make_staged_row(5, "a")], [make_ledger_entry(1, "b")]) == {
        (CUSTOMER, 1, 10)
    }
    earlier_duplicate = make_staged_row(4, "a ", tax_id=None, amount=Decimal(3))
    assert process_batch([earlier_duplicate, make_staged_row(6, "b")]) == {(None, 1, 3)}
    assert process_batch(entries=[make_ledger_entry(2, "a")]) == set()


def test_payment_is_overdue_after_deadline_until_on_time_entry_arrives(store, inbox):
    staged_stream = inbox("staged").drop(make_staged_row(1, "a"))
    ledger_source = inbox("ledger")
    due_at = minutes_after_creation(24 * 60)
    past_due_stream = ledger_source.drop(
        make_ledger_entry(1, "a", recorded_at=due_at + timedelta(microseconds=1))
    )
    unbooked.track_deadlines(staged_stream, store, past_due_stream).awaitTermination()
    assert unbooked.get_overdue_payments(store, now=due_at).isEmpty()
    assert to_multiset(
        unbooked.get_overdue_payments(store, now=due_at + timedelta(1)), "due_at"
    ) == {due_at: 1}
    on_time_stream = ledger_source.drop(make_ledger_entry(2, "a", recorded_at=due_at))
    unbooked.track_deadlines(staged_stream, store, on_time_stream).awaitTermination()
    assert unbooked.get_overdue_payments(store).isEmpty()


def test_deadlines_track_duplicate_ids_per_row_and_ignore_null_bookings(store, inbox):
    staged_source = inbox("staged")
    ledger_source = inbox("ledger")

    def process_batch(rows=(), entries=()):
        query = unbooked.track_deadlines(
            staged_source.drop(*rows), store, ledger_source.drop(*entries)
        )
        query.awaitTermination()
        return to_multiset(unbooked.get_overdue_payments(store), "row_id")

    def make_daily_entries(payment_id):
        return [
            make_ledger_entry(n, payment_id, recorded_at=CREATED_AT + timedelta(n))
            for n in (-1, 0, 1)
        ]

    rows = [
        make_staged_row(1, "a"),
        make_staged_row(2, "a ", created_at=CREATED_AT + timedelta(9)),
    ]
    invalid_rows = [
        make_staged_row(3, None),
        make_staged_row(4, " "),
        make_staged_row(5, "c", created_at=None),
    ]
    invalid_entries = [
        make_ledger_entry(2, None),
        make_ledger_entry(3, "a", recorded_at=None),
    ]
    first_result = process_batch(
        [*rows, *invalid_rows, make_staged_row(6, "b")],
        [*invalid_entries, *make_daily_entries("b")],
    )
    assert first_result == process_batch() == {1: 1, 2: 1}
    rows = [
        make_staged_row(7, "a"),
        make_staged_row(8, "b"),
        make_staged_row(9, "c", tax_id=None, amount=None),
    ]
    assert process_batch(rows, make_daily_entries("a ") * 2) == {2: 1, 9: 1}

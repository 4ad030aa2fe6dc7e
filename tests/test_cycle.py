"""Tests for consecutive reconciliation cycles against the same store."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyline.operators import ingest
from tallyline.service import layout
from tallyline.service.catch_up import catch_up
from tallyline.service.cycle import (
    IncompleteFetch,
    LoadCountMismatch,
    open_cycle,
    read_outcomes,
    reconcile_increment,
)
from tallyline.service.staging import read_staging
from tallyline.settings import FeedSettings, MailSettings, Settings
from tallyline.sources.landing import LandingFolder
from tallyline.sources.provider import live_provider, recorded_provider
from tallyline.sources.store import Table
from tests.builders import (
    CREATED_AT,
    CUSTOMER,
    NOW,
    STRANGER,
    to_multiset,
    body,
    books,
    make_delivery,
    make_ledger_entry,
    make_dataframe,
    make_page,
    make_staged_row,
)

FEED = [
    make_delivery("missing"),
    make_delivery("missing"),
    make_delivery("booked"),
    make_delivery("unknown", STRANGER),
    make_delivery("transfer", operation_type="money_transfer"),
    make_delivery("held", STRANGER, operation_type="money_transfer"),
    make_delivery("misfit", transaction_amount="N/D"),
    make_delivery("pending", status="pending"),
]


@pytest.fixture
def pages(spark):
    return make_dataframe(
        spark, "feed_pages", [make_page(*FEED), make_page(body="<html>")]
    )


def examine(store, input_books, *, report=True, force=False, **options):
    with open_cycle(store, input_books, NOW, **options) as cycle:
        cycle.examine(report=report, force=force)


def assert_latest_run_added_nothing(store):
    for table in vars(layout).values():
        assert (
            not isinstance(table, Table) or store.read_latest(table).isEmpty()
        ), table.name
    stored_tables = {
        name.removeprefix("table=") for name in store.files.names("") if "=" in name
    }
    assert stored_tables <= {
        table.name for table in vars(layout).values() if isinstance(table, Table)
    }


def test_cycle_writes_all_tables_and_rerun_is_idempotent(spark, store, pages):
    input_books = books(spark, clinic_ledger=[("booked  ",), (None,)])
    settings = Settings(
        mail=MailSettings(copy_recipients=("a@example.com", "b@example.com"))
    )
    assert (
        reconcile_increment(
            store, pages, input_books, now=NOW, force=True, settings=settings
        )
        == 1
    )

    assert to_multiset(
        read_outcomes(store.snapshot()), "payment_id", "in_report", "outcome"
    ) == Counter(
        [
            ("missing", True, "post"),
            ("missing", True, "already_posted"),
            ("booked", False, "recorded"),
            ("unknown", True, "no_account"),
            ("transfer", False, "post"),
        ]
    )
    staged_df = read_staging(store.snapshot())
    assert len(to_multiset(staged_df, "row_key")) == 5
    assert to_multiset(staged_df, "ingested_at", "processed", "reported") == {
        (NOW, True, True): 4,
        (NOW, True, None): 1,
    }
    assert to_multiset(store.read(layout.POSTINGS), "payment_id", "amount") == {
        ("missing", Decimal("1500.5000")): 1,
        ("transfer", Decimal("1500.5000")): 1,
    }
    assert to_multiset(store.read(layout.BAD_PAGES), "reason") == {"not_json": 1}
    assert to_multiset(store.read(layout.HELD), "payment_id") == {"held": 1}
    assert to_multiset(store.read(layout.REJECTED), "reason") == {"bad_amount": 1}
    assert to_multiset(
        store.read(layout.OUTBOX), "recipients", "copy_recipients", "body_format"
    ) == {
        ("alerts@example.com", "a@example.com;b@example.com", "TEXT"): 1,
        ("ops@example.com", "a@example.com;b@example.com", "HTML"): 1,
    }
    assert len(to_multiset(store.read(layout.OUTBOX), "message_key")) == 2
    expected_counts = {
        "staged": 5,
        "held": 1,
        "rejected": 1,
        "dropped": 1,
        "repeated": 0,
    }
    assert store.snapshot().last_note("loaded") == expected_counts

    assert reconcile_increment(store, pages, input_books, now=NOW, force=True) == 2
    assert_latest_run_added_nothing(store)


def test_null_id_records_are_deduplicated_across_runs(spark, store):
    held = make_delivery(None, STRANGER, operation_type="money_transfer")
    rejected = make_delivery(None, date_created="ayer")
    pages_df = make_dataframe(
        spark, "feed_pages", [make_page(make_delivery(None), held, rejected)]
    )
    for _ in range(3):
        reconcile_increment(store, pages_df, books(spark), now=NOW, force=True)
    for table in (layout.STAGED, layout.POSTINGS, layout.HELD, layout.REJECTED):
        assert to_multiset(store.read(table), "batch_id") == {1: 1}
    assert to_multiset(store.read(layout.OUTBOX), "body_format") == {
        "HTML": 1,
        "TEXT": 1,
    }


def test_landing_files_are_skipped_once_older_than_window(spark, store, tmp_path):
    landing_dir = tmp_path / "landed pages"
    files_read = []

    class SpyLandingFolder(LandingFolder):
        def read(self, spark, files):
            files_read.append(sorted(file[-1] for file in files))
            return super().read(spark, files)

    def run_cycle(now):
        reconcile_increment(
            store,
            SpyLandingFolder(str(landing_dir)),
            books(spark),
            now=now,
            report=False,
        )

    landing_dir.mkdir()
    run_cycle(NOW)
    for name, days in {"a": 0, "b": 5, "c": 60}.items():
        record = make_delivery(
            name, date_created=(CREATED_AT + timedelta(days)).isoformat()
        )
        (landing_dir / f"[100%+] {name}").write_text(json.dumps({"body": body(record)}))
    for now in NOW, NOW:
        run_cycle(now)
    assert_latest_run_added_nothing(store)
    for _ in range(2):
        run_cycle(NOW + timedelta(days=60))
    assert files_read == [[], ["a", "b", "c"], ["b", "c"], ["b", "c"], ["c"]]
    staged_rows = to_multiset(store.read(layout.STAGED), "payment_id", "batch_id")
    assert staged_rows == {("a", 2): 1, ("b", 2): 1, ("c", 4): 1}


def test_failed_poll_is_listed_until_it_succeeds(spark, store):
    def run_cycle(*responses):
        provider = recorded_provider(make_dataframe(spark, "feed_pages", responses))
        settings = Settings(feed=FeedSettings(list_failed_polls=True))
        reconcile_increment(store, provider, books(spark), now=NOW, settings=settings)

    complete_poll = [make_page(make_delivery("1")), make_page(page_offset=1000)]
    failed_poll = [
        make_page(make_delivery("2"), poll_id=2),
        make_page(poll_id=2, page_offset=1000, body="<html>"),
    ]
    out_of_window_page = make_page(
        poll_id=3, body="", window_begin=NOW + timedelta(seconds=1)
    )
    for _ in range(2):
        run_cycle(*complete_poll, *failed_poll, out_of_window_page)
    assert_latest_run_added_nothing(store)
    assert to_multiset(store.read(layout.FAILED_POLLS), "poll_id", "resume_offset") == {
        (2, 1000): 1
    }
    run_cycle(*complete_poll, *failed_poll, make_page(poll_id=2, page_offset=1000))
    assert store.read(layout.FAILED_POLLS).isEmpty()
    assert to_multiset(store.read(layout.BAD_PAGES), "poll_id") == {2: 1}
    assert to_multiset(store.read(layout.STAGED), "payment_id", "batch_id") == {
        ("1", 1): 1,
        ("2", 3): 1,
    }


def test_cycle_fetches_its_window_and_fails_atomically_on_incomplete_poll(spark, store):
    input_books = books(spark, staged=[make_staged_row(1, "old", processed=True)])
    created_at = CREATED_AT + timedelta(minutes=90)
    bodies = [
        body(make_delivery(n, date_created=created_at.isoformat())) for n in "12"
    ] + [body()]

    def fetch(begin, end, offset, limit):
        return bodies[offset // limit if begin <= created_at <= end else -1]

    def fail_after_first_page(begin, end, offset, limit):
        return fetch(begin, end, offset, limit) if offset == 0 else "<html>"

    now = CREATED_AT + timedelta(hours=3)
    with pytest.raises(IncompleteFetch, match="1 polls"):
        reconcile_increment(
            store,
            live_provider(spark, fail_after_first_page, pause=0),
            input_books,
            now=now,
        )
    assert (
        reconcile_increment(store, live_provider(spark, fetch), input_books, now=now)
        == 8
    )
    assert to_multiset(store.read(layout.STAGED), "payment_id") == {"1": 1, "2": 1}


def test_failed_live_poll_is_listed_once_and_can_be_refetched(spark, store):
    responses = {0: body(make_delivery()), 1000: body()}

    def fetch(begin, end, offset, limit):
        return (
            "<html>"
            if begin.hour == 0
            else responses[offset if begin <= CREATED_AT <= end else 1000]
        )

    feed = FeedSettings(
        first_start=CREATED_AT - timedelta(minutes=100), list_failed_polls=True
    )
    provider = live_provider(spark, fetch, feed, attempts=1)
    options = {
        "now": CREATED_AT + timedelta(hours=2),
        "lookback": timedelta(0),
        "report": False,
    }
    for _ in range(2):
        reconcile_increment(
            store, provider, books(spark), settings=Settings(feed=feed), **options
        )
    assert_latest_run_added_nothing(store)
    midnight = CREATED_AT + timedelta(minutes=30)
    assert to_multiset(store.read(layout.FAILED_POLLS), "window_begin") == {midnight: 1}

    retry_responses = {
        0: body(make_delivery("2", date_created=midnight.isoformat())),
        1000: body(),
    }
    recovered_provider = live_provider(
        spark, lambda begin, end, offset, limit: retry_responses[offset]
    )
    reconcile_increment(
        store, recovered_provider, books(spark), report=False, refetch=True
    )
    assert store.read(layout.FAILED_POLLS).isEmpty()
    assert to_multiset(store.read_latest(layout.STAGED), "payment_id") == {"2": 1}


def test_lookback_ingests_late_approved_payment(spark, store):
    input_books = books(
        spark,
        staged=[
            make_staged_row(1, "newer", created_at=CREATED_AT + timedelta(hours=1))
        ],
    )
    late_pages_df = make_dataframe(
        spark, "feed_pages", [make_page(make_delivery("late"))]
    )
    options = {"now": NOW, "report": False}
    assert (
        reconcile_increment(
            store, late_pages_df, input_books, lookback=timedelta(0), **options
        )
        == 8
    )
    assert store.read(layout.STAGED).isEmpty()
    reconcile_increment(store, late_pages_df, input_books, **options)
    assert to_multiset(store.read(layout.STAGED), "payment_id", "batch_id") == {
        ("late", 9): 1
    }


def test_rows_stay_pending_without_report_or_force_and_force_defaults_to_false(
    spark, store, pages
):
    reconcile_increment(store, pages, books(spark), now=NOW, report=False)
    assert to_multiset(read_staging(store.snapshot()), "processed") == {False: 5}
    reconcile_increment(store, pages, books(spark), now=NOW)
    assert to_multiset(read_staging(store.snapshot()), "processed") == {True: 5}
    assert store.read(layout.REPORT).count() == 4
    assert store.read(layout.POSTINGS).isEmpty()


def test_batch_retry_leaves_postings_and_outbox_unchanged(spark, store):
    input_books = books(
        spark,
        staged=[
            make_staged_row(1, "a"),
            make_staged_row(2, "a "),
            make_staged_row(3, None),
        ],
    )
    examine(store, input_books, force=True)
    first_output = [
        to_multiset(store.read(table)) for table in (layout.POSTINGS, layout.OUTBOX)
    ]
    examine(store, input_books, force=True, batch_id=8)
    assert [
        to_multiset(store.read(table)) for table in (layout.POSTINGS, layout.OUTBOX)
    ] == first_output
    assert to_multiset(store.read(layout.POSTINGS), "origin_key") == {"1": 1, "3": 1}


def test_later_runs_skip_processed_rows_and_treat_postings_as_recorded(spark, store):
    rows = [make_staged_row(1, "a")]
    examine(store, books(spark, staged=rows), force=True)
    updated_books = books(
        spark, staged=[*rows, make_staged_row(2, "a"), make_staged_row(3, "b")]
    )
    staged_df = read_staging(store.snapshot(), updated_books.staged)
    assert set(to_multiset(staged_df, "row_id", "processed")) == {
        (1, True),
        (2, False),
        (3, False),
    }
    examine(store, updated_books, force=True)
    assert to_multiset(store.read_latest(layout.REPORT), "row_id") == {3: 1}
    assert to_multiset(store.read(layout.POSTINGS), "payment_id") == {"a": 1, "b": 1}


def test_rows_with_null_or_duplicate_ids_are_processed_exactly_once(spark, store):
    rows = [make_staged_row(1, None)]
    examine(store, books(spark, staged=rows), report=False, force=True)
    rows += [
        make_staged_row(2, None),
        make_staged_row(3, "a"),
        make_staged_row(4, "a ", created_at=None),
    ]
    rows += [make_staged_row(5, "", tax_id=None)]
    for _ in range(2):
        examine(store, books(spark, staged=rows), force=True)
    assert store.snapshot().last_note("examined") == {
        "pending": 0,
        "missing": 0,
        "in_report": 0,
    }
    assert to_multiset(store.read(layout.REPORT), "row_id") == Counter([2, 3, 4, 5])
    assert to_multiset(store.read(layout.DECISIONS), "row_id", "outcome") == Counter(
        enumerate(["post", "post", "post", "already_posted", "no_account"], 1)
    )


def test_window_starts_after_latest_external_timestamp_or_at_first_start(spark, store):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    cases = {
        (): FeedSettings().first_start,
        (None,): FeedSettings().first_start,
        (None, dst_gap_time, CREATED_AT): dst_gap_time + timedelta(seconds=1),
    }
    for timestamps, expected_begin in cases.items():
        rows = [
            make_staged_row(n, "a", created_at=ts) for n, ts in enumerate(timestamps)
        ]
        with open_cycle(store, books(spark, staged=rows), NOW) as cycle:
            assert cycle.window(timedelta(0)) == (expected_begin, NOW)


def test_open_cycle_tolerates_five_digit_year_in_external_row(spark, store):
    mistyped_timestamp = F.lit("+20240-01-10").cast(
        "timestamp_ntz"
    )  # Synthetic test value.
    staged_df = make_dataframe(spark, "staged", [make_staged_row(1, "a")]).withColumn(
        "created_at", mistyped_timestamp
    )
    with open_cycle(store, replace(books(spark), staged=staged_df)) as cycle:
        assert cycle.run.batch_id == 8


def test_recorded_payments_are_processed_without_notification(spark, store):
    input_books = books(
        spark,
        staged=[make_staged_row(1, "a")],
        ledger=[make_ledger_entry(1, "a", amount=Decimal(1))],
    )
    examine(store, input_books)
    assert store.read(layout.OUTBOX).isEmpty()
    staged_df = read_staging(store.snapshot(), input_books.staged)
    assert to_multiset(staged_df, "processed", "reported") == {(True, None): 1}


def test_report_is_split_into_messages_newest_first(spark, store):
    rows = [
        make_staged_row(1, "<1&>", created_at=None, amount=None),
        make_staged_row(2, "2", amount=Decimal("-1234.5")),
        make_staged_row(3, "3", created_at=NOW, tax_id=None),
    ]
    examine(
        store,
        books(spark, staged=rows),
        settings=Settings(mail=MailSettings(rows_per_message=2)),
    )
    first, second = store.read(layout.OUTBOX).orderBy("message_no").collect()
    assert (
        "<tr><td>3</td><td></td><td>10.00</td><td>01/02/2024</td></tr>"
        f"<tr><td>2</td><td>{CUSTOMER}</td><td>-1234.50</td><td>10/01/2024</td></tr>"
    ) in first.body
    assert "<tbody><tr><td>&lt;1&amp;&gt;</td>" in second.body
    assert (first.n_payments, second.n_payments) == (2, 1)


def test_refused_payment_posts_once_its_account_exists(spark, store):
    rows = [make_staged_row(1, "a", tax_id=STRANGER)]
    examine(store, books(spark, staged=rows), report=False, force=True)
    for _ in range(2):
        with open_cycle(
            store, books(spark, staged=rows, accounts=[(STRANGER,)])
        ) as cycle:
            cycle.retry_refused()
    assert to_multiset(store.read(layout.DECISIONS), "outcome") == {
        "no_account": 1,
        "post": 1,
    }
    assert to_multiset(store.read(layout.POSTINGS), "payment_id") == {"a": 1}


def test_held_transfer_is_released_once_its_account_exists(spark, store):
    transfer = make_delivery("held", STRANGER, operation_type="money_transfer")
    variants = [
        transfer | {"id": None},
        transfer | {"id": "misfit", "transaction_amount": "N/D"},
    ]
    with open_cycle(store, books(spark)) as cycle:
        cycle.load(make_dataframe(spark, "payments", [transfer, transfer, *variants]))
    openings_df = make_dataframe(
        spark, "account_openings", [(f"{STRANGER} ", NOW), (STRANGER, None)]
    )
    released = {"held": 1, None: 1}
    for now, expected_staged, n_held in (NOW - timedelta(seconds=1), {}, 4), *[
        (NOW, released, 0)
    ] * 2:
        with open_cycle(store, books(spark), now) as cycle:
            cycle.release_held(openings_df)
        assert (
            to_multiset(store.read(layout.STAGED).where("NOT processed"), "payment_id")
            == expected_staged
        )
        assert store.read(layout.HELD).count() == n_held
    assert_latest_run_added_nothing(store)
    assert to_multiset(store.read(layout.REJECTED), "payment_id", "reason") == {
        ("misfit", "bad_amount"): 1
    }
    outcomes = to_multiset(store.read(layout.RELEASES), "outcome")
    assert outcomes == {"released": 2, "already_staged": 1, "rejected": 1}


def test_null_id_transfer_is_not_released_if_already_staged(spark, store):
    pages_df = make_dataframe(
        spark,
        "feed_pages",
        [make_page(make_delivery(None, operation_type="money_transfer"))],
    )
    for input_books in books(spark, accounts=[]), books(spark):
        reconcile_increment(store, pages_df, input_books, now=NOW, report=False)
    with open_cycle(store, books(spark), NOW) as cycle:
        cycle.release_held(make_dataframe(spark, "account_openings", [(CUSTOMER, NOW)]))
    assert to_multiset(store.read(layout.RELEASES), "outcome") == {"already_staged": 1}
    assert to_multiset(store.read(layout.STAGED), "batch_id") == {2: 1}


def test_force_requests_are_processed_once_and_deduplicated_against_main_ledger_only(
    spark, store
):
    id_pairs = [
        ("main", STRANGER),
        ("main", CUSTOMER),
        ("clinic", CUSTOMER),
        (None, CUSTOMER),
    ]
    requests_df = make_dataframe(
        spark, "force_requests", [(n, *ids) for n, ids in enumerate(id_pairs)]
    )
    input_books = books(
        spark, ledger=[make_ledger_entry(1, "main")], clinic_ledger=[("clinic",)]
    )
    for _ in range(2):
        with open_cycle(store, input_books) as cycle:
            cycle.post_requests(requests_df)
    assert to_multiset(
        store.read(layout.ANSWERED_REQUESTS), "request_id", "outcome"
    ) == Counter(enumerate(["no_account", "already_posted", "post", "post"]))
    assert to_multiset(store.read(layout.POSTINGS), "payment_id") == {
        "clinic": 1,
        None: 1,
    }


def test_cycle_steps_see_writes_from_earlier_steps(spark, store):
    input_books = books(
        spark, staged=[make_staged_row(1, "a", processed=True, reported=True)]
    )
    requests_df = make_dataframe(
        spark, "force_requests", [(1, "a", CUSTOMER), (2, None, CUSTOMER)]
    )
    with open_cycle(store, input_books) as cycle:
        for name in "ab":
            held = make_delivery(
                f"held {name}", STRANGER, operation_type="money_transfer"
            )
            cycle.load(make_dataframe(spark, "payments", [make_delivery(name), held]))
        cycle.examine(report=False, force=True)
        cycle.retry_refused()
        cycle.post_requests(requests_df)
        cycle.post_requests(requests_df)
        with pytest.raises(RuntimeError, match="examined already"):
            cycle.release_held(make_dataframe(spark, "account_openings"))
    assert len(to_multiset(store.read(layout.STAGED), "row_key")) == 2
    assert list(to_multiset(store.read(layout.OUTBOX), "message_key").values()) == [
        1,
        1,
    ]
    assert to_multiset(store.read(layout.POSTINGS), "payment_id") == {
        "a": 1,
        "b": 1,
        None: 1,
    }


def test_load_with_row_count_mismatch_is_not_committed(spark, store, monkeypatch):
    original_check = ingest.check_transfers
    monkeypatch.setattr(
        ingest, "check_transfers", lambda *args: original_check(*args).limit(1)
    )
    with pytest.raises(LoadCountMismatch), open_cycle(store, books(spark)) as cycle:
        cycle.load(make_dataframe(spark, "payments", FEED))
    assert store.snapshot().last_batch() is None


def test_interrupted_catch_up_hides_uncommitted_batch_and_resumes(spark, store):
    records = [make_delivery("january"), make_delivery("february", fetched_at=NOW)]
    deliveries_df = make_dataframe(spark, "payments", records)

    def interrupt_second_batch(cycle):
        if cycle.run.batch_id == 2:
            assert not cycle.run.added(layout.STAGED).isEmpty()
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        catch_up(
            store,
            deliveries_df,
            books(spark),
            force=True,
            after_load=interrupt_second_batch,
        )
    assert to_multiset(store.read(layout.STAGED), "payment_id") == {"january": 1}
    catch_up(store, deliveries_df, books(spark), force=True)
    for table in (layout.STAGED, layout.POSTINGS):
        written_rows = to_multiset(store.read(table), "payment_id", "batch_id")
        assert written_rows == {("january", 1): 1, ("february", 2): 1}


def test_catch_up_breaks_ties_by_smallest_id(spark, store):
    records = [make_delivery("7 ", operation_type="money_transfer"), make_delivery("7")]
    catch_up(
        store, make_dataframe(spark, "payments", records), books(spark), force=True
    )
    assert to_multiset(store.read(layout.POSTINGS), "payment_id") == {"7": 1}

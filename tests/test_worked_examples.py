"""Test the report, audit and repair jobs on small synthetic datasets with hand-computed results.

Each example is named after its job and returns the input tables and expected output rows.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from tallyline.jobs.catalog import all_jobs
from tests.builders import CREATED_AT as T
from tests.builders import (
    CUSTOMER,
    NOW,
    STRANGER,
    to_multiset,
    make_delivery,
    make_ledger_entry,
    make_page,
    write_tables,
)
from tests.builders import make_staged_row as row

DAY, TICK = T.date(), timedelta(microseconds=1)
ACCOUNTS = [(CUSTOMER,), (f"{CUSTOMER} ",), (None,)]
TRANSFER = {"operation_type": "money_transfer"}
EXAMPLES = {}


def example(function):
    EXAMPLES[function.__name__] = function
    return function


def offset_timestamp(**offset) -> datetime:
    return T + timedelta(**offset)


@example
def daily_control_totals():
    staged = [
        *(
            row(1, "a"),
            row(2, "a ", processed=True, amount=None),
            row(3, "b"),
            row(4, ""),
        ),
        *(
            row(5, None, created_at=offset_timestamp(minutes=30)),
            row(6, " a", created_at=None, amount=None),
        ),
    ]
    ledger = [
        make_ledger_entry(1, "a"),
        make_ledger_entry(2, "a"),
        make_ledger_entry(3, "b"),
        make_ledger_entry(4, None),
    ]
    return {"staged": staged, "ledger": ledger, "clinic_ledger": [("a",), (" ",)]}, [
        (DAY, "both", 2, 1, 10),
        (DAY, "main", 1, 1, 10),
        (DAY, "clinic", 1, 1, 10),
        (date(2024, 1, 11), "missing", 1, 1, 10),
        (None, "missing", 1, 1, 0),
    ]


@example
def ledger_bridge():
    staged = [
        row(1, "a"),
        row(2, "a ", amount=D(3), created_at=NOW),
        row(3, "b", amount=D(5)),
    ]
    staged += [row(4, " ", amount=D(7)), row(5, None, created_at=None)]
    tables = {
        "staged": staged,
        "ledger": [make_ledger_entry(1, "a")],
        "clinic_ledger": [("a", D(-1))],
    }
    return tables, [("2024-01", 25, 7, 3, 5, -1, 9), ("unknown", 10, 10, 0, 0, 0, 0)]


@example
def missing_rate_summary():
    undated_link = {"created_at": None, "metadata": "link de pago"}
    staged = [
        row(1, "a"),
        row(2, "b"),
        row(3, None, tax_id=f"{CUSTOMER} ", **undated_link),
    ]
    staged += [row(4, "c", tax_id=None, amount=None, **undated_link, **TRANSFER)]
    return {"staged": staged, "ledger": [make_ledger_entry(1, "a")]}, [
        *(
            (*group_key, 2, 1, 1, 10, 0.5)
            for group_key in [("2024-01", "checkout"), ("2024-01", "all")]
        ),
        *(
            (*group_key, 2, 2, 1, 10, 1.0)
            for group_key in [("unknown", "link"), ("unknown", "all")]
        ),
        ("all", "checkout", 2, 1, 1, 10, 0.5),
        ("all", "link", 2, 2, 1, 10, 1.0),
        ("all", "all", 4, 3, 1, 20, 0.75),
    ]


@example
def collections_by_plan():
    payloads = [
        '{"plan":"\\u00d1","periodo":""}',
        '{"periodo": "", "plan": "Ñ"}',
        '{"plan": "A"',
    ]
    payloads += [None, '{"plan": 5, "periodo": "May"}']
    staged = [row(n, str(n), metadata=payload) for n, payload in enumerate(payloads)]
    expected = [
        ("Ñ", "", 2, 1, 20, 10),
        (None, None, 2, 2, 20, 20),
        (None, "May", 1, 1, 10, 10),
    ]
    return {"staged": staged, "ledger": [make_ledger_entry(1, "0")]}, expected


@example
def open_item_aging():
    amount_by_age = {30: 1, 31: 2, 90: 4, 91: 8}
    staged = [
        row(age, str(age), created_at=offset_timestamp(days=-age), amount=D(amount))
        for age, amount in amount_by_age.items()
    ]
    staged += [row(1, "booked", created_at=offset_timestamp(hours=-23))]
    staged += [
        row(99, "30", created_at=None),
        row(2, "x", tax_id=None, created_at=None),
    ]
    tables = {
        "staged": staged,
        "ledger": [make_ledger_entry(1, "booked")],
        "accounts": ACCOUNTS,
    }
    return tables, [
        (CUSTOMER, True, 4, 91, 1, 6, 8, 0),
        (None, False, 1, None, 0, 0, 0, 10),
    ]


@example
def top_missing_payers():
    staged = [
        row(n, str(n), tax_id=payer)
        for n, payer in enumerate([*"abcdefghijZk", "k ", None])
    ]
    staged += [
        row(20, "20", created_at=NOW, amount=None),
        row(21, "21", created_at=None),
    ]
    tied_rows = [
        ("2024-01", rank, payer, 1, 10) for rank, payer in enumerate("Zabcdefgh", 2)
    ]
    return {"staged": staged}, [
        ("2024-01", 1, "k", 2, 20),
        *tied_rows,
        ("2024-02", 1, CUSTOMER, 1, 0),
    ]


@example
def account_statements():
    ledger = [
        make_ledger_entry(9, "x", amount=D(3)),
        make_ledger_entry(1, "y", paid_at=None),
        make_ledger_entry(8, "z", amount=None),
    ]
    staged = [row(2, "a"), row(3, "x"), row(4, "b", tax_id=STRANGER)]
    return {"ledger": ledger, "staged": staged, "accounts": ACCOUNTS}, [
        (CUSTOMER, 1, "booked", 8, T, None, 0, 0),
        (CUSTOMER, 2, "booked", 9, T, 3, 3, 0),
        (CUSTOMER, 3, "open", 2, T, 10, 3, 10),
        (CUSTOMER, 4, "booked", 1, None, 10, 13, 10),
    ]


@example
def daily_open_backlog():
    staged = [
        row(1, "a"),
        row(2, "b"),
        row(3, "c", amount=None),
        row(4, "d", created_at=None),
    ]
    recorded_at_by_id = {
        "a": offset_timestamp(days=1, minutes=30),
        "b": offset_timestamp(days=-5),
        "c": None,
    }
    ledger = [
        make_ledger_entry(n, payment_id, recorded_at=ts)
        for n, (payment_id, ts) in enumerate(recorded_at_by_id.items())
    ]
    return {"staged": staged, "ledger": ledger}, [
        (DAY, 3, 1, 2, 10),
        (date(2024, 1, 11), 0, 0, 2, 10),
        (date(2024, 1, 12), 0, 1, 1, 0),
    ]


@example
def recording_delay_percentiles():
    delays = [-1, 0, 0, 1000, 1999, 2000, 2000, 3000, 9000, 50_000]
    ledger = [
        make_ledger_entry(n, str(n), recorded_at=T + micros * TICK)
        for n, micros in enumerate(delays)
    ]
    ledger += [
        make_ledger_entry(10, "10", recorded_at=None),
        make_ledger_entry(11, "11", recorded_at=T - TICK),
    ]
    staged = [*(row(n, str(n)) for n in range(11)), row(11, "11", **TRANSFER)]
    expected = [
        ("2024-01", "checkout", 10, 1, 9, 50, 50),
        ("2024-01", "transfer", 1, *[-1] * 4),
    ]
    return {"staged": staged, "ledger": ledger}, expected


@example
def bookkeeping_outages():
    hours = [0, 1, 5, 6, 6, 7, 8]
    staged = [
        row(n, str(n), created_at=offset_timestamp(hours=hour))
        for n, hour in enumerate(hours)
    ]
    staged += [row(9, "undated", created_at=None)]
    ledger = [make_ledger_entry(1, "3", recorded_at=offset_timestamp(hours=7))]
    ledger += [make_ledger_entry(2, "0", recorded_at=offset_timestamp(hours=1) + TICK)]
    expected = (datetime(2024, 1, 10, 23), datetime(2024, 1, 11, 4), 3, 3, 3)
    return {"staged": staged, "ledger": ledger}, [expected]


@example
def validate_staging():
    staged = [
        row(
            1,
            "1",
            description="producto",
            metadata=None,
            operation_type=None,
            tax_id=" ",
        ),
        row(2, "2 ", status="Approved", description="Un Producto", tax_id=""),
        row(
            3,
            None,
            status=None,
            amount=None,
            metadata="{}",
            operation_type="pos_payment",
        ),
    ]
    return {"staged": staged}, [
        *((rule, 3, 2, 2) for rule in ("payment_id", "status")),
        *((rule, 3, 1, 2) for rule in ("tax_id", "description")),
        *((rule, 3, 1, 3) for rule in ("amount", "metadata", "operation_type")),
        ("created_at", 3, 0, None),
    ]


@example
def batch_audit():
    staged = [row(1, "a", batch_id=2), row(2, "a", batch_id=2)]
    staged += [row(3, "", batch_id=2, processed=True)]
    later_batch = {"batch_id": 9, "ingested_at": NOW}
    staged += [
        row(4, "a ", **later_batch),
        row(5, "", created_at=T + TICK, **later_batch),
    ]
    staged += [row(6, None, created_at=None, **later_batch)]
    return {"staged": staged}, [
        (2, 3, 2, T, None, None, 0, 0),
        (9, 3, 3, NOW, T, T, 1, 1),
    ]


@example
def report_tax_id_audit():
    staged = [row(1, "a", tax_id=f"{CUSTOMER} "), row(2, "b", tax_id=None, amount=None)]
    payloads = [None, f'{{"cuit_rp":"{CUSTOMER}"}}', f'{{"cuit_rp": "{STRANGER}9"}}']
    staged += [row(3 + n, "c", metadata=payload) for n, payload in enumerate(payloads)]
    verdict_totals = [("same", 1, 10), ("other_account", 1, 0), ("unusable", 2, 20)]
    verdict_totals += [("unknown_account", 1, 10)]
    return {"staged": staged, "accounts": ACCOUNTS}, [
        ("checkout", *totals) for totals in verdict_totals
    ]


@example
def payment_trace():
    tables = {
        "payments": [
            make_delivery("7", fetched_at=NOW),
            make_delivery("7 ", fetched_at=T),
            make_delivery(None),
        ],
        "staged": [row(1, "7"), row(2, " ")],
        "ledger": [make_ledger_entry(1, "7", recorded_at=None)],
        "clinic_ledger": [("7", None, NOW)] * 2,
        "force_requests": [(1, "07")],
    }
    return tables, [
        ("7", 2, 1, 1, 2, 0, T, T, NOW),
        ("07", 0, 0, 0, 0, 1, None, None, None),
    ]


@example
def reversed_payments_still_booked():
    status_events = [
        ("a", status, T) for status in ("refunded", "charged_back", "approved")
    ]
    status_events += [
        ("b", "refunded", T),
        ("b", "approved", T + TICK),
        ("c", "refunded", T),
    ]
    tables = {
        "payments": [
            make_delivery(payment_id, status=status, fetched_at=ts)
            for payment_id, status, ts in status_events
        ],
        "ledger": [
            make_ledger_entry(1, "a "),
            make_ledger_entry(2, "b"),
            make_ledger_entry(3, "c"),
        ],
        "clinic_ledger": [("a", None), ("c", D(-10))],
    }
    return tables, [("a", "charged_back", T, 2, 10)]


@example
def unbacked_ledger_entries():
    tables = {
        "staged": [row(1, "1"), row(2, None)],
        "payments": [make_delivery("2", status="rejected")],
        "feed_pages": [make_page(make_delivery("3"))],
        "ledger": [
            make_ledger_entry(n, payment_id)
            for n, payment_id in enumerate(["1 ", "2", "3", None, " ", "01 "])
        ],
        "clinic_ledger": [(" 2",)] * 2,
    }
    return tables, [
        ("main", 5, "01 ", 10, T),
        *[("clinic", None, " 2", None, None)] * 2,
    ]


@example
def double_recorded_payments():
    ledger = [
        make_ledger_entry(1, "a ", amount=D(-4)),
        make_ledger_entry(2, "b"),
        make_ledger_entry(3, "b", amount=D(0)),
    ]
    ledger += [
        make_ledger_entry(4, ""),
        make_ledger_entry(5, ""),
        make_ledger_entry(6, "a", amount=None, recorded_at=None),
    ]
    tables = {"ledger": ledger, "clinic_ledger": [("a", D(4), NOW)] * 2}
    return tables, [("a", 2, 2, 1, 4, 4, T, NOW)]


@example
def amount_mismatches():
    staged = [
        row(1, "a"),
        row(2, "a", amount=D(5)),
        row(3, "b"),
        row(4, "c"),
        row(5, "e"),
    ]
    staged += [row(6, "d", amount=None)]
    clinic_ledger = [
        ("a", D(5)),
        ("a", D(5)),
        ("b ", D("10.0001")),
        ("c", None),
        ("d", D(1)),
    ]
    expected = [("b", 3, 10, 1, D("10.0001"), D("0.0001")), ("c", 4, 10, 1, 0, -10)]
    return {"staged": staged, "clinic_ledger": clinic_ledger}, expected


@example
def misapplied_payments():
    staged = [
        row(1, "a", tax_id=STRANGER),
        row(2, "a"),
        row(3, "a "),
        row(4, "b", tax_id=STRANGER),
    ]
    postings = [("a", "other "), ("a", STRANGER), ("a", None), ("b", "other")]
    ledger = [
        make_ledger_entry(n, payment_id, tax_id=payer)
        for n, (payment_id, payer) in enumerate(postings)
    ]
    tables = {"staged": staged, "ledger": ledger, "accounts": ACCOUNTS}
    return tables, [(0, "a", 2, "other", CUSTOMER, 10)]


@example
def suspected_double_charges():
    window_end = offset_timestamp(seconds=600)
    staged = [row(2, "b"), row(1, "a"), row(3, "a"), row(4, "c", created_at=window_end)]
    staged += [
        row(5, "d", created_at=offset_timestamp(seconds=1200) + TICK),
        row(6, "e", created_at=None),
    ]
    staged += [row(7, "f", amount=D(0)), row(8, "g", amount=D(0))]
    expected = [
        ("b", "a", CUSTOMER, 10, T, 0),
        ("c", "b", CUSTOMER, 10, window_end, 600_000),
    ]
    return {"staged": staged}, expected


@example
def unusual_pending_amounts():
    staged = [
        row(n, "h", amount=D(amount), processed=True)
        for n, amount in enumerate([0, 1, 2, 2, 7, 8, 9])
    ]
    staged += [row(10 + n, "h", tax_id=STRANGER, processed=True) for n in range(4)]
    staged += [
        row(20 + n, "p", amount=amount)
        for n, amount in enumerate([D(20), D("20.01"), None])
    ]
    staged += [row(30, "p", tax_id=STRANGER, amount=D(9999))]
    return {"staged": staged}, [(21, CUSTOMER, D("20.01"), 2, 6)]


@example
def audit_sample():
    # The positive amounts total 1,000 cents, so every odd-numbered cent is a sampling point.
    amounts = [D("0.01"), D("0.01"), None, D(-5), D("0.03"), D("9.95")]
    staged = [row(n, str(n), amount=amount) for n, amount in enumerate(amounts)]
    expected = [(0, "0", D("0.01"), 1, True), (4, "4", D("0.03"), 2, False)]
    expected += [(5, "5", D("9.95"), 497, False)]
    return {"staged": staged, "ledger": [make_ledger_entry(1, "0")]}, expected


@example
def verify_staging_against_feed():
    def make_payment(payment_id, amount, fetched_at=T, **overrides):
        fields = {
            "metadata": None,
            "transaction_amount": amount,
            "fetched_at": fetched_at,
        }
        return make_delivery(payment_id, None, **fields, **overrides)

    payments = [
        make_payment("a", "1", T - TICK),
        make_payment("a", "11"),
        make_payment("a ", "10"),
        make_payment("b", "N/D"),
    ]
    payments += [make_payment("a", "5", NOW, status="refunded"), make_payment("", "10")]
    staged = [
        row(1, "a", tax_id=None),
        row(2, "a"),
        row(3, "b"),
        row(4, "c"),
        row(5, ""),
    ]
    staged += [row(6, "a ", tax_id=None, created_at=T + TICK)]
    return {"payments": payments, "staged": staged}, [
        (1, "a", "same", None, None, 10, 10, T, T),
        (2, "a", "differs", CUSTOMER, None, 10, 10, T, T),
        (3, "b", "not_accepted", CUSTOMER, None, 10, None, T, None),
        (6, "a", "differs", None, None, 10, 10, T + TICK, T),
    ]


@example
def explain_missing_payments():
    cases = [
        (" ", T, None, "no_tax_id"),
        ("late", T, T + TICK, "late_account"),
        (STRANGER, offset_timestamp(hours=1), None, "mistyped_tax_id"),
        ("nobody", offset_timestamp(hours=2), None, "no_account"),
        ("prompt", T, T, "outage"),
        ("20000000021", None, None, "unexplained"),
        (CUSTOMER, None, None, "unexplained"),
    ]
    tables = {
        "staged": [
            row(n, str(n), tax_id=case[0], created_at=case[1])
            for n, case in enumerate(cases)
        ],
        "accounts": ACCOUNTS,
        "account_openings": [
            ("late ", T + TICK),
            ("late", NOW),
            ("prompt", T),
            ("20000000021",),
        ],
    }
    return tables, [
        (n, str(n), case[0].strip(), 10, *case[1:]) for n, case in enumerate(cases)
    ]


@example
def next_fetch_window():
    watermark = T + 999_999 * TICK
    staged = [row(1, "a", created_at=watermark, processed=True)]
    staged += [row(2, "b", created_at=None, batch_id=9)]
    window = "2024-01-10T23:30:01.999-04:00", "2024-09-30T12:00:00.000-04:00"
    return {"staged": staged}, [(watermark, *window, 10)]


@example
def lookback_losses():
    def make_payment(payment_id, created_at, fetched_at):
        return make_delivery(
            payment_id, date_created=created_at.isoformat(), fetched_at=fetched_at
        )

    window_start = offset_timestamp(minutes=-10, seconds=1)
    payments = [
        make_payment("mark", T, T),
        make_payment("tied", offset_timestamp(days=-99), T),
        make_payment(None, offset_timestamp(days=9), T),
    ]
    payments += [
        make_payment("edge", window_start, NOW),
        make_payment("beyond", window_start - TICK, NOW),
        make_payment("tied ", T, NOW),
    ]
    no_loss_rows = [(minutes, 4, 0, 0) for minutes in (60, 1440, 10080, 43200)]
    return {"payments": payments}, [
        (0, 4, 2, 3001),
        (10, 4, 1, D("1500.5")),
        *no_loss_rows,
    ]


@example
def ingest_funnel():
    payments = [
        make_delivery(),
        make_delivery(payer=None),
        make_delivery(payer=None, status=None),
    ]
    payments += [
        make_delivery(transaction_amount=None),
        make_delivery(payer=STRANGER, **TRANSFER),
    ]
    payments += [
        make_delivery(
            sub_unit="payment_link", fetched_at=offset_timestamp(minutes=30), **TRANSFER
        )
    ]
    return {"payments": payments, "accounts": ACCOUNTS}, [
        (DAY, "checkout", 4, 1, 0, 1, 2, 1, 3001),
        (DAY, "transfer", 1, 0, 1, 0, 0, 0, 0),
        (date(2024, 1, 11), "link", 1, 0, 0, 0, 1, 0, D("1500.5")),
    ]


@example
def drop_rule_impact():
    payments = [
        make_delivery(status=None),
        make_delivery(status="x", transaction_amount="N/D"),
    ]
    payments += [
        make_delivery(payer="", date_created=None),
        make_delivery(transaction_amount=""),
    ]
    payments += [
        make_delivery(
            metadata="{}", external_reference="1", operation_type="pos_payment"
        )
    ]
    return {"payments": payments}, [
        ("status", 2, 2, D("1500.5")),
        ("tax_id", 1, 0, 0),
        ("date", 1, 0, 0),
        ("amount", 1, 1, 0),
        *((rule, 0, 0, 0) for rule in ("metadata", "operation_type", "description")),
    ]


@example
def count_unreconciled():
    staged = [
        row(1, "a"),
        row(2, "a ", **TRANSFER),
        row(3, None, amount=None, created_at=None),
    ]
    staged += [
        row(4, "b", created_at=offset_timestamp(days=-1)),
        row(5, "c", processed=True),
    ]
    return {"staged": staged, "clinic_ledger": [("b",), (None,)]}, [(3, 1, 2, 20, T)]


@example
def posting_candidates():
    staged = [
        row(1, None, created_at=None, tax_id=None, status=None),
        row(5, "", created_at=NOW),
    ]
    staged += [row(2, "a", description="VENTA presencial", **TRANSFER)]
    staged += [row(3, "a", status="APPROVED ")]
    return {
        "staged": staged,
        "ledger": [make_ledger_entry(1, " "), make_ledger_entry(2, None)],
        "accounts": ACCOUNTS,
    }, [
        (2, 1, "a", CUSTOMER, 10, T, True, "description"),
        (3, 2, "a", CUSTOMER, 10, T, True, None),
        (1, 3, None, None, 10, None, False, "status"),
    ]


@example
def poll_completeness():
    # Ties on fetched_at are broken by the smaller body, which selects the empty page.
    tied_pages = [
        make_page(make_delivery(), page_offset=1000),
        make_page(page_offset=1000),
    ]
    first_poll = [
        make_page(make_delivery(), make_delivery()),
        make_page(fetched_at=NOW + TICK),
        *tied_pages,
    ]
    second_poll = [
        make_page(make_delivery(), poll_id=2),
        make_page(poll_id=2, page_offset=2000),
    ]
    pages = [*first_poll, *second_poll, make_page(poll_id=3, body=None)]
    expected = [
        (1, 4, 0, 2, True, None),
        (2, 2, 0, 1, False, 1000),
        (3, 1, 1, 0, False, 0),
    ]
    return {"feed_pages": pages}, expected


@example
def feed_coverage_gaps():
    hour = [offset_timestamp(hours=n) for n in range(10)]
    windows = [(hour[0], hour[3]), (hour[1], hour[2]), (hour[3], hour[4])]
    windows += [(hour[4] + TICK, hour[5]), (hour[7], hour[6]), (hour[8], hour[9])]
    pages = [
        make_page(poll_id=-n, window_begin=start, window_end=end)
        for n, (start, end) in enumerate(windows)
    ]
    expected = [(hour[4], hour[4] + TICK, 0), (hour[5], hour[8], 10_800_000)]
    return {"feed_pages": [*pages, make_page(body=None)]}, expected


@example
def feed_field_profile():
    pages = [
        make_page(
            body='{"results":[{"id":1,"fees":[{"a":null},true]},5]}', fetched_at=T
        )
    ]
    pages += [
        make_page(body='{"results":[{"id":2.5},{"id":"3","Id":[]}]}'),
        make_page(body=None),
    ]
    fee_fields = [
        ("fees", "array"),
        ("fees[]", "object"),
        ("fees[]", "boolean"),
        ("fees[].a", "null"),
    ]
    return {"feed_pages": pages}, [
        *((*field, 1, T, T) for field in fee_fields),
        *[
            ("id", "number", 2, T, NOW),
            ("id", "string", 1, NOW, NOW),
            ("Id", "array", 1, NOW, NOW),
        ],
    ]


@example
def payment_status_history():
    status_events = [
        ("pending", 0),
        ("pending", 1),
        ("rejected", 2),
        ("", 2),
        (None, 3),
        ("pending", 4),
    ]
    payments = [
        make_delivery(
            "a" + " " * hour, status=status, fetched_at=offset_timestamp(hours=hour)
        )
        for status, hour in status_events
    ]
    return {"payments": [*payments, make_delivery(None)]}, [
        ("a", 1, "pending", T, offset_timestamp(hours=2)),
        ("a", 2, "", offset_timestamp(hours=2), offset_timestamp(hours=4)),
        ("a", 3, "pending", offset_timestamp(hours=4), None),
    ]


@example
def match_loose_entries():
    timestamps = [
        offset_timestamp(hours=48),
        offset_timestamp(hours=-48),
        offset_timestamp(hours=48) + TICK,
        None,
    ]
    staged = [row(n, f"p{n} ", created_at=ts) for n, ts in enumerate(timestamps)]
    ledger = [
        make_ledger_entry(1, "S/N"),
        make_ledger_entry(2, None),
        make_ledger_entry(3, None, paid_at=None),
        make_ledger_entry(4, "x9"),
    ]
    nearest_match = 2, 0, "p0", 172_800_000
    return {"staged": staged, "ledger": ledger}, [
        (1, *nearest_match),
        (2, *nearest_match),
        (3, 0, *[None] * 3),
    ]


@example
def allocate_loose_credit():
    staged = [
        row(1, "a", created_at=None),
        row(2, "b"),
        row(3, "c"),
        row(4, "d", amount=D(0)),
    ]
    ledger = [
        make_ledger_entry(1, None, paid_at=None, amount=D(99)),
        make_ledger_entry(2, "", amount=D(13)),
    ]
    ledger += [
        make_ledger_entry(3, None, amount=D(7)),
        make_ledger_entry(4, None, amount=D(-5)),
    ]
    allocations = [
        (2, 2, CUSTOMER, 10),
        (2, 3, CUSTOMER, 3),
        (3, 3, CUSTOMER, 7),
        (1, 1, CUSTOMER, 10),
    ]
    return {"staged": staged, "ledger": ledger}, allocations


@example
def repair_ledger_ids():
    staged = [row(1, "70"), row(2, "70"), row(3, "8"), row(4, "08"), row(5, "0")]
    ledger = [
        make_ledger_entry(1, "OP 0070 x 8"),
        make_ledger_entry(2, "08"),
        make_ledger_entry(3, "000"),
        make_ledger_entry(4, None),
    ]
    tables = {"staged": staged, "ledger": ledger, "clinic_ledger": [(" 8",)] * 2}
    duplicate_repairs = [("clinic", None, " 8", "8", 3, False)] * 2
    return tables, [("main", 1, "OP 0070 x 8", "70", 1, True), *duplicate_repairs]


@example
def suggest_accounts():
    tax_id = "20123456789"
    similar_tax_id = "20123456780"
    payers = [
        "20-12345678-9",
        "12345678",
        "12345678 ",
        "02123456789",
        "20123456799",
        tax_id,
        None,
    ]
    payers += ["99123456789"]
    staged = [row(n, "a", tax_id=payer) for n, payer in enumerate(payers)]
    return {
        "staged": staged,
        "accounts": [(tax_id,), (f"{tax_id} ",), (similar_tax_id,)],
    }, [
        ("20-12345678-9", tax_id, "format", 1, 2),
        ("20-12345678-9", similar_tax_id, "digit", 1, 2),
        ("12345678", tax_id, "short", 2, 2),
        ("12345678", similar_tax_id, "short", 2, 2),
        ("02123456789", tax_id, "swap", 1, 1),
        ("20123456799", tax_id, "digit", 1, 1),
    ]


@example
def stream_stage_once():
    no_tax_id = {"payer": None, "metadata": None}
    payments = [
        make_delivery("a", **no_tax_id),
        make_delivery("a ", fetched_at=offset_timestamp(days=300), **no_tax_id),
    ]
    payments += [
        make_delivery("a", transaction_amount="2"),
        make_delivery("b", status="pending"),
    ]
    payments += [make_delivery(None), make_delivery("old")]
    tables = {"payments": payments, "staged": [row(1, "old ")]}
    return tables, [("a", None, D("1500.5"), T), ("a", CUSTOMER, 2, T)]


@example
def reconcile_provider_to_accounting():
    cutoff = datetime(2024, 7, 31, 12)
    after_cutoff = datetime(2024, 7, 31, 12) + TICK
    provider_payments = [
        (None, cutoff),
        ("a", cutoff),
        ("a ", after_cutoff),
        ("b", after_cutoff),
        ("old", after_cutoff),
    ]
    provider_payments += [("future", datetime(2024, 10, 1))]
    records = [
        make_delivery(payment_id, date_created=ts.isoformat())
        for payment_id, ts in provider_payments
    ]
    wide_window = {"window_end": datetime(2025, 1, 1)}
    pages = [
        make_page(*records, **wide_window),
        make_page(page_offset=1000, **wide_window),
        make_page(make_delivery(), poll_id=2),
    ]
    return {"feed_pages": pages, "staged": [row(1, "old")], "accounts": ACCOUNTS}, [
        ("old", CUSTOMER, 10, T, 8),
        (None, CUSTOMER, D("1500.5"), cutoff, 8),
        ("a", CUSTOMER, D("1500.5"), cutoff, 8),
        ("b", CUSTOMER, D("1500.5"), after_cutoff, 9),
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected job. Small jobs mostly wait, so they run concurrently."""

    def run_job(job: str, data_dir) -> Counter:
        return to_multiset(
            all_jobs()[job](spark, write_tables(data_dir, **EXAMPLES[job]()[0]))
        )

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    jobs = [item.callspec.params["job"] for item in selected_tests]
    pool = ThreadPoolExecutor(6)
    yield {
        job: pool.submit(run_job, job, tmp_path_factory.mktemp(job))
        for job in reversed(jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(results, job):
    assert results[job].result() == Counter(EXAMPLES[job]()[1])

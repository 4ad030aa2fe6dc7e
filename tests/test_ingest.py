"""Tests for the ingestion rules against hand-computed expected results."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tallyline.operators import ingest
from tallyline.settings import ColumnLengthLimits, Rules
from tests.builders import CREATED_AT, CUSTOMER, STRANGER, make_delivery, make_dataframe

TELESALES = {"metadata": "{}", "external_reference": "123"}
TRANSFER = {"operation_type": "money_transfer"}

# Each case is (overrides to a valid record, expected verdict, expected column values).
CASES = [
    (
        {},
        "staged",
        {"amount": Decimal("1500.50"), "created_at": CREATED_AT, "recovered": False},
    ),
    *(({"status": status}, "dropped", {}) for status in ("rejected", "Approved", None)),
    ({"metadata": "{ \n}"}, "dropped", {}),
    *(
        ({name: None}, "staged", {})
        for name in ("metadata", "description", "operation_type", "id")
    ),
    ({"operation_type": "pos_payment"}, "dropped", {}),
    ({"description": "Farmacia: Producto 42"}, "dropped", {}),
    ({"description": "Venta presencial"}, "dropped", {}),
    ({"description": "Pago Bank Transfer QR V3 3.0"}, "dropped", {}),
    ({"description": "VENTA PRESENCIAL"}, "staged", {}),
    ({"payer": ""}, "dropped", {}),
    ({"transaction_amount": ""}, "dropped", {}),
    *(({"date_created": text}, "dropped", {}) for text in ("", None)),
    (
        TELESALES | {"sub_unit": "payment_link"},
        "staged",
        {"metadata": "link de pago", "tax_id": CUSTOMER},
    ),
    ({"sub_unit": "payment_link", "payer": None}, "staged", {"tax_id": None}),
    (TELESALES, "staged", {"tax_id": "123", "description": "Pago Televentas"}),
    (TELESALES | TRANSFER, "staged", {"operation_type": "Pago Televentas"}),
    (TELESALES | {"operation_type": "pos_payment", "payer": ""}, "staged", {}),
    *(
        (TELESALES | {"external_reference": text}, "dropped", {})
        for text in ("R-1", "1\n", "４", "")
    ),
    ({"payer": None}, "staged", {"tax_id": CUSTOMER, "recovered": True}),
    (
        {"payer": None, "metadata": '{"cuit_rp":null,"a":{"cuit_rp":4}}'},
        "staged",
        {"tax_id": "4"},
    ),
    ({"payer": None, "status": "pending"}, "dropped", {"tax_id": None}),
    (TRANSFER | {"payer": CUSTOMER + "  "}, "staged", {"tax_id": CUSTOMER + "  "}),
    (TRANSFER | {"payer": None}, "staged", {}),
    (TRANSFER | {"payer": STRANGER, "description": None}, "held", {}),
    (TRANSFER | {"payer": None, "metadata": None}, "held", {}),
    (TRANSFER | {"payer": STRANGER, "transaction_amount": "N/D"}, "held", {}),
    (
        TRANSFER
        | {"payer": STRANGER, "description": "Devolución de Percepciones Generales"},
        "staged",
        {},
    ),
    ({"transaction_amount": "0"}, "staged", {"amount": 0}),
    ({"transaction_amount": " -0.005 "}, "staged", {"amount": Decimal("-0.01")}),
    ({"transaction_amount": "1.75E4"}, "staged", {"amount": 17500}),
    (
        {"transaction_amount": f"5{'0' * 10_000}e-10003"},
        "staged",
        {"amount": Decimal("0.01")},
    ),
    *(
        ({"transaction_amount": text}, "staged", {"amount": 0})
        for text in (
            "1e-10000",
            "0e50",
            " -0.0E99999999999 ",
            "4.9e-3",
            "1e-99999999999",
        )
    ),
    *(
        ({"transaction_amount": text}, "rejected", {"reason": "bad_amount"})
        for text in (None, "99999999.995", "1,5", "４", "NaN", "1e999999999")
    ),
    (
        {"date_created": "2024-03-10T02:30:00.000001Z"},
        "staged",
        {"created_at": datetime(2024, 3, 10, 2, 30, 0, 1)},
    ),
    *(
        ({"date_created": text}, "rejected", {"reason": "bad_date"})
        for text in ("2024-02-30T00:00:00Z", "2024-01-10", "2024-01-10T23:30:00\n")
    ),
    (
        {"id": "1" * 12, "transaction_amount": None},
        "rejected",
        {"reason": "payment_id_too_long"},
    ),
    ({"description": "😀" * 100}, "staged", {}),
    ({"description": "a" * 100 + " "}, "rejected", {"reason": "description_too_long"}),
    (
        {"metadata": '{\n "a" :[1 ,2],"b":"x:y,  \\"z\\" \\\\"\t}'},
        "staged",
        {"metadata": '{"a": [1, 2], "b": "x:y,  \\"z\\" \\\\"}'},
    ),
    (
        {"metadata": '{"a":"' + 'x, \\"' * 50_000 + '"}'},
        "staged",
        {"metadata": '{"a": "' + 'x, \\"' * 50_000 + '"}'},
    ),
]


def apply_rules(spark, deliveries, rules=Rules()):
    accounts_df = make_dataframe(
        spark, "accounts", [(CUSTOMER,), (CUSTOMER + " ",), (None,)]
    )
    return ingest.apply_rules(
        make_dataframe(spark, "payments", deliveries), accounts_df, rules
    )


@pytest.fixture(scope="module")
def ruled(spark):
    deliveries = [
        make_delivery(
            **overrides, fetched_at=CREATED_AT.replace(microsecond=case_index)
        )
        for case_index, (overrides, _, _) in enumerate(CASES)
    ]
    rows = apply_rules(spark, deliveries).orderBy("fetched_at").collect()
    assert len(rows) == len(CASES)
    return rows


@pytest.mark.parametrize("number", range(len(CASES)))
def test_rules_produce_expected_verdict_and_values(ruled, number):
    _, expected_verdict, expected_values = CASES[number]
    assert ruled[number].verdict == expected_verdict
    assert {name: ruled[number][name] for name in expected_values} == expected_values


def test_rejected_record_can_be_restored_from_its_payload(spark):
    record = make_delivery(
        transaction_amount="N/D", metadata='{ "a":1 }', point_of_interaction=None
    )
    restored = json.loads(apply_rules(spark, [record]).first().payload)
    assert (
        restored | {"fetched_at": datetime.fromisoformat(restored["fetched_at"])}
        == record
    )


def test_rules_and_limits_are_configurable(spark):
    rules = Rules(
        dropped_phrases=(), dropped_types=(), limits=ColumnLengthLimits(payment_id=12)
    )
    record = make_delivery(
        "1" * 12, description="Producto", operation_type="pos_payment"
    )
    assert apply_rules(spark, [record], rules).first().verdict == "staged"


def test_window_filter_is_inclusive_and_keeps_unparseable_timestamps(spark):
    times = dict(
        early="22:59:59.999999", begin="23:00:00", end="23:30:00", late="23:30:00.1"
    )
    deliveries = [
        make_delivery(name, date_created=f"2024-01-10T{time}")
        for name, time in times.items()
    ]
    payments_df = make_dataframe(
        spark,
        "payments",
        [*deliveries, make_delivery("unreadable", date_created="ayer")],
    )
    filtered_df = ingest.filter_window(
        payments_df, CREATED_AT.replace(minute=0), CREATED_AT
    )
    assert {row.id for row in filtered_df.collect()} == {"begin", "end", "unreadable"}

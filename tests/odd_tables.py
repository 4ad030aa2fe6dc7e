"""Synthetic tables with nulls, duplicates, ties, hot keys and boundary values.

Malformed text values are intentional.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.builders import body, make_delivery

# This timestamp falls in a daylight saving time gap in the test time zone.
_START = datetime(2024, 3, 10, 2, 20)
_AROUND_RELEASE = [datetime(2024, 10, 31, 12, microsecond=n) for n in (0, 0, 1)]

_ACCOUNTS = [f"2000000{n:03d}1" for n in range(0, 36, 3)] + [
    "00000000120",
    "27000000031",
]
_TAX_IDS = [f"2000000{n:03d}1" for n in range(36)] + [
    *(
        "00000000210",
        "20000000031  ",
        " 20000000031",
        "20-00000003-1",
        "00000003",
        "20000000301",
    ),
    *("", "  ", None, None, "<a&b>", "2000000003１"),
]
_PAYMENT_IDS = [str(n) for n in range(1, 260)] + [f"{n} " for n in range(1, 40)]
_BLANK_IDS = [None, None, "", " ", "S/N"]
_AMOUNTS = [
    None,
    "0",
    "-5",
    "0.01",
    "10",
    "10",
    "10",
    "10",
    "10",
    "20",
    "100",
    "100.01",
    "99999",
]
_STATUSES = [
    *("rejected", "pending", "in_process", "cancelled", "refunded", "charged_back"),
    *("Approved", "approved ", "", "unknown", None),
]
_TYPES = ["money_transfer"] * 4 + ["pos_payment", "POS_PAYMENT ", "x" * 21, None]
_DESCRIPTIONS = [
    *(
        "Producto 4",
        "a Venta presencial",
        "VENTA PRESENCIAL",
        "Pago Bank Transfer QR V3 3.0",
    ),
    *("Devolución de Percepciones Generales", "😀" * 100, "é" * 100 + " ", "", None),
]
_METADATA = [
    *("{}", "{}", "{ }", None, '{"cuit_rp":"HOLDER"}', '{"cuit_rp": "HOLDER"}'),
    '{"cuit_rp":null,"g":[{"cuit_rp" :\n HOLDER}],"z":"a:b,  \\"c\\" \\\\"}',
    '{"periodo":"2024-03","plan":"Ñ \\"x\\""}',
    *(
        '{"plan":5,"periodo":""}',
        '{"Plan":"A","a":{"plan":"B"}}',
        '{"CUIT_RP":"HOLDER"}',
    ),
]
_STAGED_METADATA = [
    *("link de pago", "Pago Televentas", "{} ", "None", '["plan"]', '{"plan": "A"} x'),
    *('{"plan": "A"', "{'plan': 'A'}", '{"plan": "A", "x": 1, "x": 2}'),
]
_AMOUNT_TEXTS = [
    *(
        None,
        "",
        " ",
        "N/D",
        "1.234,50",
        " 1.005 ",
        "-0.005",
        "1.75E2",
        ".5",
        "+7.",
        "４",
    ),
    *("99999999.994", "99999999.995", "1e9"),
]
_BAD_DATES = [
    None,
    "",
    "ayer",
    "2024-02-30T01:00:00",
    "2024-03-10 02:30:00",
    "2024-03-10T24:00:00",
]
_BAD_BODIES = [
    *(
        None,
        "",
        " \n",
        "<html>",
        '{"results":[{"id":1}',
        '{"results":[]} x',
        '{"results":null}',
    ),
    *(
        '{"results":{}}',
        '[{"results":[]}]',
        "null",
        "12",
        '{"results":[]},{}',
        "{'results':[]}",
    ),
]


def generate_edge_case_rows(seed: int) -> dict[str, list]:
    """Generate rows for all nine tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def biased_choice(default, alternatives, default_probability=0.8):
        return default if rng.random() < default_probability else choice(alternatives)

    def random_timestamp() -> datetime:
        return _START + timedelta(
            days=choice([0, 0, 0, 1, 2, 3, 4, -26, -27, -86, -87]),
            minutes=choice([0, 0, 10, 20, 30, 60, 120, 180, 240]),
            microseconds=choice([0, 0, 0, 1, -1, 999_999, 1_000_000]),
        )

    def random_nullable_timestamp() -> datetime | None:
        return biased_choice(random_timestamp(), [None], 0.93)

    def random_payment_id() -> str | None:
        return biased_choice(biased_choice("7", _PAYMENT_IDS, 0.3), _BLANK_IDS, 0.92)

    def random_tax_id() -> str | None:
        return biased_choice("20000000031", _TAX_IDS, 0.4)

    def random_amount() -> Decimal | None:
        return (text := choice(_AMOUNTS)) and Decimal(text)

    def random_metadata() -> str | None:
        holder_tax_id = f"2000000{rng.randrange(90):03d}1"
        return (template := choice(_METADATA)) and template.replace(
            "HOLDER", holder_tax_id
        )

    def make_payment_record() -> dict:
        delay = timedelta(days=biased_choice(0, [1, 5, 300]))
        created_at = (random_timestamp() + delay).isoformat() + choice(
            ["-04:00", "+03:00", "Z", ""]
        )
        record = make_delivery(
            biased_choice(
                random_payment_id(), ["123456789012", *map(str, range(260, 330))], 0.6
            ),
            biased_choice(random_tax_id(), [None, None, "9" * 21]),
            biased_choice("checkout", ["payment_link", None]),
            transaction_amount=biased_choice(choice(["10", "20.5"]), _AMOUNT_TEXTS),
            date_created=biased_choice(created_at, _BAD_DATES, 0.9),
            description=biased_choice("Cuota", _DESCRIPTIONS),
            metadata=random_metadata(),
            operation_type=biased_choice("regular_payment", _TYPES, 0.6),
            status=biased_choice("approved", _STATUSES, 0.65),
            status_detail=biased_choice("accredited", [None, "x" * 31], 0.95),
            external_reference=choice(
                [None, "20000000061", "12", "12\n", "１２", "REF-1", ""]
            ),
            fetched_at=random_timestamp(),
        )
        return record | biased_choice(
            {}, [{"payer": None}, {"point_of_interaction": None}], 0.9
        )

    def make_feed_page_row(poll_id: int) -> tuple:
        offset = biased_choice(
            choice([0, 0, 1000, 1000, 2000]), [500, -1000, 4000], 0.9
        )
        n_records = rng.randrange(6) if offset == 0 else biased_choice(0, [3], 0.7)
        results = json.loads(body(*(make_payment_record() for _ in range(n_records))))[
            "results"
        ]
        results[:0] = biased_choice([], [[5], [None, []], ['{"id":1}']], 0.9)
        payload = json.dumps(
            {"results": results}, indent=choice([None, 1]), ensure_ascii=False
        )
        begin = _START + timedelta(
            days=poll_id % 20 - 8, microseconds=choice([0, 0, 1500])
        )
        end = begin + timedelta(hours=choice([-30, 3, 24, 24]))
        return (
            poll_id,
            offset,
            begin,
            end,
            choice([_START, random_timestamp()]),
            biased_choice(payload, _BAD_BODIES),
        )

    def make_staged_row(row_id: int) -> tuple:
        return (
            *(
                row_id,
                random_payment_id(),
                random_tax_id(),
                random_amount(),
                random_nullable_timestamp(),
            ),
            biased_choice("Cuota", _DESCRIPTIONS),
            biased_choice(random_metadata(), _STAGED_METADATA, 0.5),
            biased_choice("regular_payment", _TYPES),
            biased_choice("approved", _STATUSES),
            *("accredited", random_timestamp(), biased_choice(9, range(0, 60, 2), 0.3)),
            *(rng.random() < 0.5, choice([True, False, None])),
        )

    def random_ledger_payment_id() -> str | None:
        number = rng.randrange(400)
        malformed_ids = [f"0{number}", f" {number}", f"OP {number} x 5", "000"]
        return biased_choice(
            choice([str(rng.randrange(110)), "7", "12  "]),
            _BLANK_IDS * 2 + malformed_ids,
            0.4,
        )

    def add_duplicates(rows: list) -> list:
        return rows + rng.sample(rows, len(rows) // 8)

    def sample_unique_ids(n: int) -> list[int]:
        return rng.sample(range(-5000, 40_000), n)

    return {
        "feed_pages": add_duplicates(
            [make_feed_page_row(biased_choice(3, range(40), 0.2)) for _ in range(260)]
        ),
        "payments": add_duplicates([make_payment_record() for _ in range(700)]),
        "staged": [make_staged_row(row_id) for row_id in sample_unique_ids(700)],
        "ledger": [
            (
                ledger_id,
                random_ledger_payment_id(),
                random_tax_id(),
                random_amount(),
                random_nullable_timestamp(),
                random_nullable_timestamp(),
            )
            for ledger_id in sample_unique_ids(450)
        ],
        "clinic_ledger": add_duplicates(
            [
                (
                    random_ledger_payment_id(),
                    random_amount(),
                    random_nullable_timestamp(),
                )
                for _ in range(120)
            ]
        ),
        "accounts": [
            (number,) for number in [*_ACCOUNTS, "20000000031 ", "12", "", None]
        ],
        "force_requests": [
            (
                request_id,
                random_payment_id(),
                random_tax_id(),
                random_amount(),
                random_nullable_timestamp(),
            )
            for request_id in sample_unique_ids(150)
        ],
        "recipients": [
            *(
                (283, "A", email)
                for email in ("b@example.com", "a@example.com", "", None) * 2
            ),
            (1, "operaciones ", "ops@example.com"),
            (None, "OPERACIONES", "Zed@example.com"),
            (2, None, "nobody@example.com"),
        ],
        "account_openings": add_duplicates(
            [
                (
                    choice(_TAX_IDS),
                    biased_choice(random_nullable_timestamp(), _AROUND_RELEASE, 0.5),
                )
                for _ in range(45)
            ]
        ),
    }

"""Test that pattern matches agree with `re` and Markov models distinguish keys from identifiers.

All keys and passwords in this module are fake test data.
"""

import base64
import random
import re
import string
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.secret_samples import build_labelled_tokens
from tallyline.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    train_randomness_model,
)
from tests.builders import make_dataframe
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    get_executed_plan,
    generate_prose,
    find_contiguous_spans,
    generate_words,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def brute_force(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    matches = sorted(
        (match.start(0 if whole_matches else group), rule_index, kind, match.end(group))
        for rule_index, (kind, regex, group, min_length) in enumerate(RULES)
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in matches]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    corpus_df = make_documents(
        spark,
        [generate_prose(rng, 10, lang) for lang in ("aa", "bb") for _ in range(40)],
    )
    return train_randomness_model(build_labelled_tokens(corpus_df, n_samples=5000))


def test_spans_and_redaction_match_brute_force(spark, model):
    rng = random.Random(2)
    fragments = [
        *(
            "Token",
            "API_KEY",
            "apikey",
            "secret",
            "ſecret",
            "passwd",
            ":",
            " = ",
            '"',
            "'",
            "=",
        ),
        *(
            "AKIA",
            "X" * 13,
            "7",
            "0123456789abcde",
            "f",
            "wxyz-wxyz.w",
            " ",
            "\n",
            "😀",
            "\ufeff",
        ),
        *("token:secret:abcdefghijklmn", "password='"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1500)]
    texts += [None, "é 0123456789abcdef " * 20_000, "a" * 300_000]
    redacted_df = redact_secrets(find_secrets(make_documents(spark, texts), model))
    for text, row in zip(texts, collect_sorted_by_id(redacted_df), strict=True):
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == brute_force(text)
        redacted_spans = find_contiguous_spans(
            {pos for span in row.secrets for pos in range(span.start, span.end)}
        )
        bounds = [0, *(bound for span in redacted_spans for bound in span), None]
        unredacted_parts = text and [
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        ]
        assert row.text == (text and "<SECRET>".join(unredacted_parts))


def test_detects_held_out_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(3)
    keys = [
        base64.b64encode(rng.randbytes(rng.randint(15, 40))).decode()
        for _ in range(200)
    ]
    keys += [
        "".join(rng.choices(string.ascii_letters + string.digits, k=24))
        for _ in range(200)
    ]
    identifiers = [
        sep.join(generate_words(rng, 4))
        for sep in ("", "_", "-", "/")
        for _ in range(100)
    ]
    identifiers += """
        internationalization calculateMonthlyInvoiceTotal MAXIMUM_RETRY_ATTEMPTS
        quarterly_report_2023_final AbstractSingletonProxyFactoryBean /usr/local/share/fonts
        Donaudampfschifffahrtsgesellschaft how-to-bake-sourdough-bread getElementsByTagName
    """.split()
    rows = collect_sorted_by_id(
        find_secrets(
            make_documents(spark, [f"é {token} é" for token in keys + identifiers]),
            model,
        )
    )
    detected = [("random", 2, len(row.text) - 2) in row.secrets for row in rows]
    assert sum(detected[: len(keys)]) >= 0.97 * len(keys)
    assert not any(row.secrets for row in rows[len(keys) :])


def test_training_uses_labels_and_ignores_invalid_samples(spark):
    schema = "token string, is_random boolean"
    samples = [
        ("abab", True),
        ("cdcd", False),
        (None, True),
        ("", False),
        ("é", True),
        ("c", None),
    ]
    tokens_df = make_documents(spark, ["ababab", "cdcdcd", ""])

    def train_and_score(rows) -> list[float]:
        trained_model = train_randomness_model(make_dataframe(spark, schema, rows))
        return [
            row[2]
            for row in collect_sorted_by_id(
                tokens_df.withColumn("x", trained_model.log_ratio(F.col("text")))
            )
        ]

    random_score, non_random_score, empty_score = train_and_score(samples)
    assert random_score > empty_score == 0 > non_random_score
    assert train_and_score([]) == [0, 0, 0]


def test_job_includes_key_name_in_assignment_span(spark, tmp_path):
    expected_by_text = {
        '😀 Token = "0123456789abcdef"': "assign:2:27,hex:11:27",
        "api_key:AKIAXXXXXXXXXXXXXX": "assign:0:26,access:8:26",
        "0123456789abcdeapikey=wxyz-wxyz.wx": "hex:0:16,assign:15:34",
        "password = wxyz-wxyz.w": "",
        None: "",
    }
    make_documents(spark, list(expected_by_text)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = collect_sorted_by_id(jobs.secret_scan(spark, str(tmp_path)))
    for expected, row in zip(expected_by_text.values(), rows, strict=True):
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("random"))
            == expected
        )
        assert row.base_sha256 == sha256(expected.encode()).hexdigest()
        assert row[1:4] == tuple(expected.count(rule[0]) for rule in RULES)


def test_job_matches_brute_force_without_python_udfs_or_shuffles(spark, folders):
    scanned_df = jobs.secret_scan(spark, folders["medium"])
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))
    docs = collect_sorted_by_id(jobs.read_table(spark, folders["medium"], "documents"))
    for doc, row in zip(docs, collect_sorted_by_id(scanned_df), strict=True):
        spans = [
            ":".join(map(str, span))
            for span in brute_force(doc.text, whole_matches=True)
        ]
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(s.startswith(rule[0]) for s in spans) for rule in RULES
        )
        assert set(spans) <= set(row.spans.split(",")) and (spans or not row.n_random)

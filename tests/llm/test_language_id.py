"""Tests for language identification: parity with a reference PPM coder and held-out accuracy."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallyline.llm import jobs
from tallyline.llm.language_id import identify_language, train_language_model
from tests.builders import make_dataframe
from tests.llm.corpus import (
    SYLLABLES,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
)

LABELLED_SCHEMA = "lang string, text string"


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    def iter_context_byte_pairs(sample: str):
        data = b"\xff" * order + sample.encode()
        return ((data[pos - order : pos], data[pos]) for pos in range(order, len(data)))

    counts = defaultdict(Counter)
    for context, byte in (
        pair
        for training_text in training_texts
        for pair in iter_context_byte_pairs(training_text)
    ):
        for backoff in range(order + 1):
            counts[context[backoff:]][byte] += 1

    def estimate_probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for byte_counts in filter(
            None, (counts[context[backoff:]] for backoff in range(order + 1))
        ):
            total_weight = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            if byte in byte_counts:
                return escape_prob * byte_counts[byte] / total_weight
            escape_prob, excluded = escape_prob * len(byte_counts) / total_weight, set(
                byte_counts
            )
        return escape_prob / (256 - len(excluded))

    return -sum(
        math.log2(estimate_probability(*pair)) for pair in iter_context_byte_pairs(text)
    )


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(1)
    return [
        (lang, generate_prose(rng, 4, lang)) for lang in SYLLABLES for _ in range(20)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    edge_cases = [(None, "unlabelled"), ("dd", None), ("ee", ""), *labelled[:1] * 50]
    return train_language_model(
        make_dataframe(spark, LABELLED_SCHEMA, labelled + edge_cases)
    )


def test_code_lengths_match_reference_regardless_of_chunk_size(
    model, labelled, monkeypatch
):
    texts = [
        "",
        "Th",
        "😀 zzz",
        generate_prose(random.Random(2), 3, "bb"),
        labelled[0][1],
    ]
    expected = [
        [
            reference_ppm_bits(
                [sample for label, sample in labelled if label == lang], text, 4
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    unchunked_lengths = model.code_lengths(pa.array(texts))
    assert unchunked_lengths == pytest.approx(np.array(expected), abs=1e-4)
    monkeypatch.setattr("tallyline.llm.language_id._CHUNK_BYTES", 3)
    assert (model.code_lengths(pa.array(texts)) == unchunked_lengths).all()


@pytest.mark.parametrize("context", [b"ther", b"zzer", b"\xff" * 4, b"????"])
def test_byte_probabilities_sum_to_one(model, context):
    bits = model.trees["aa"].code_bits((int.from_bytes(context) << 8) + np.arange(256))
    assert np.exp2(-bits).sum() == pytest.approx(1)


def test_scores_full_text_and_marks_non_alphabetic_text_undetermined(spark, model):
    rng = random.Random(3)
    long_text = f"{generate_prose(rng, 3000, 'aa')} {generate_prose(rng, 9000, 'cc')}"
    rows = collect_sorted_by_id(
        identify_language(
            make_documents(spark, [long_text, "Жук", None, "", "12 %!"]), model
        )
    )
    assert (rows[0].lang_pred, rows[0].score) == ("cc", 1)
    assert rows[1].lang_pred in SYLLABLES and rows[1].bits_per_byte > 8
    assert {row[2:] for row in rows[2:]} == {("und", 0, None)}


def test_ties_break_alphabetically_and_empty_model_returns_undetermined(spark):
    docs = make_documents(spark, ["same"])
    tied_model = train_language_model(
        make_dataframe(spark, LABELLED_SCHEMA, [("y", "same"), ("x", "same")])
    )
    assert identify_language(docs, tied_model).first()[2:4] == ("x", 0.5)
    empty_model = train_language_model(make_dataframe(spark, LABELLED_SCHEMA))
    assert identify_language(docs, empty_model).first()[2:] == ("und", 0, None)


def test_training_sample_is_bounded_and_keeps_a_rare_language(spark):
    rng = random.Random(4)
    rows = [("hex", rng.randbytes(50).hex()) for _ in range(2000)] + [
        ("rare", "é" * 5000)
    ]
    sampled_model = train_language_model(
        make_dataframe(spark, LABELLED_SCHEMA, rows), max_training_bytes=4000
    )
    assert list(sampled_model.trees) == ["hex", "rare"]
    assert 1000 < len(sampled_model.trees["hex"].levels[-1].grams) <= 2000


def test_job_accuracy_on_held_out_documents(spark, folders):
    ground_truth = collect_sorted_by_id(
        jobs.read_table(spark, folders["medium"], "documents")
    )
    predictions = collect_sorted_by_id(jobs.language_id(spark, folders["medium"]))
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 5 == 0 for doc in ground_truth]
    assert [row.held_out for row in predictions] == held_out
    assert (
        np.mean(
            [
                doc.lang == pred.lang_pred
                for doc, pred in zip(ground_truth, predictions)
                if pred.held_out
            ]
        )
        > 0.97
    )

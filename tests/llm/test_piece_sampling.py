"""Tests for segmentation sampling: lattice distribution, per-key determinism and round trips."""

import math
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from tallyline.llm import jobs
from tallyline.llm.piece_sampling import PieceVocabulary, decode_pieces, sample_pieces
from tests.builders import to_multiset, make_dataframe
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    generate_prose,
)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(jobs.get_tokenizer_path(jobs.PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=jobs.get_tokenizer_path(jobs.PIECE_MODEL))


def enumerate_segmentations(processor, text: str):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[end:])
            )


@pytest.mark.parametrize("text, alpha", [("nothing", 0.2), ("a  été", 0.05)])
def test_samples_follow_exact_distribution(spark, vocabulary, library, text, alpha):
    weights = {
        path: math.exp(alpha * vocabulary.log_probability[list(path)].sum())
        for path in enumerate_segmentations(library, f" {text}".replace(" ", "▁"))
    }
    n, total = 20_000, sum(weights.values())
    rows = sample_pieces(make_documents(spark, [text] * n), vocabulary, alpha).collect()
    counts = Counter(tuple(row.piece_ids) for row in rows)
    assert counts.keys() <= weights.keys() and len(counts) > 10
    for path, weight in weights.items():
        assert (
            abs(counts[path] - n * weight / total)
            <= 5 * math.sqrt(n * weight / total) + 2
        )


def test_edge_case_and_long_texts_round_trip(spark, vocabulary, library):
    rng = random.Random(1)
    fragments = [
        " ",
        "   ",
        "▁",
        "\n",
        "\t",
        "the",
        "é",
        "ﬁ",
        "😀",
        "𓀀",
        "漢",
        "<s>",
        "<0x41>",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(15))) for _ in range(2000)]
    texts += [
        None,
        generate_prose(rng, 8000, "bb"),
        "a" * 200_000,
        " " * 5000,
        "да" * 5000,
    ]
    rows = collect_sorted_by_id(
        decode_pieces(
            sample_pieces(make_documents(spark, texts), vocabulary), vocabulary
        )
    )
    assert [row.decoded for row in rows] == texts
    assert all(library.decode(row.piece_ids) == row.text for row in rows if row.text)
    assert {str(row.piece_ids) for row in rows if not row.text} == {"None", "[]"}


def test_sampling_depends_on_seed_and_key_but_not_on_partitioning(spark, vocabulary):
    text = generate_prose(random.Random(2), 10)
    rows = [(1, text), (2, text), (None, text), (1, text), (None, text)]

    def collect_samples(docs_df, seed: int = 0) -> set:
        sampled_df = sample_pieces(docs_df, vocabulary, seed=seed).where(
            "doc_id IS DISTINCT FROM 3"
        )
        return {(row.doc_id, *row.piece_ids) for row in sampled_df.collect()}

    baseline = collect_samples(make_documents_with_ids(spark, rows))
    assert len(baseline) == len({sample[1:] for sample in baseline}) == 3
    assert (
        collect_samples(
            make_documents_with_ids(spark, [(3, "other é"), *rows]).coalesce(1)
        )
        == baseline
    )
    assert not collect_samples(make_documents_with_ids(spark, rows), seed=1) & baseline


def test_invalid_ids_decode_to_replacement_character(spark, vocabulary, library):
    the_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    id_lists = [
        [library.bos_id(), the_id, the_id, library.eos_id()],
        [None, -1, 10**6, 0],
        [lead_byte_id],
        None,
    ]
    pieces_df = make_dataframe(
        spark, "doc_id long, piece_ids array<int>", list(enumerate(id_lists))
    )
    decoded = [
        row.decoded
        for row in collect_sorted_by_id(decode_pieces(pieces_df, vocabulary))
    ]
    assert decoded == ["the the", "\ufffd" * 4, "\ufffd", None]


def test_job_is_lossless(spark, folders):
    n_docs = jobs.read_table(spark, folders["small"], "documents").count()
    assert to_multiset(jobs.sampled_pieces(spark, folders["small"]), "lossless") == {
        True: n_docs
    }

"""Test that token counts match each tokenizer library's counts for the full, unsplit text."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallyline.llm import jobs
from tallyline.llm.token_counts import count_tokens
from tests.llm.corpus import collect_sorted_by_id, make_documents, generate_prose

TEXT_FRAGMENTS = [
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\x85",
        "\u2003",
        "\u3000",
        "\x1c",
        "\x0b",
    ),
    *(
        "the",
        "It",
        "'s",
        "'ll",
        "'",
        "é",
        "漢字。",
        "😀",
        "12",
        "٣",
        ".",
        "...",
        ",",
        "!?",
    ),
    *(
        "_",
        "\x00",
        "<|endoftext|>",
        "<|endoftext",
        "<s>",
        "e\u0301",
        "\u200b",
        "\ufeff",
    ),
]


def reference_token_counts(tokenizer_name: str, texts) -> list[int]:
    path, texts = jobs.get_tokenizer_path(tokenizer_name), [
        text or "" for text in texts
    ]
    if tokenizer_name.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_file=path).encode(texts)))
    tokenizer = Tokenizer.from_file(path)
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize("name", [jobs.BYTE_BPE, "word_bpe_49k.json", jobs.PIECE_MODEL])
def test_handles_edge_case_and_long_texts(spark, name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(4000)
    ]
    texts += [None, generate_prose(rng, 3000, "bb"), "a" * 100_000, " " * 5000]
    counts_df = count_tokens(
        make_documents(spark, texts), jobs.get_tokenizer_path(name), batch_bytes=20_000
    )
    assert [
        row.n_tokens for row in collect_sorted_by_id(counts_df)
    ] == reference_token_counts(name, texts)


def test_rejects_unsupported_tokenizer_file_extension(spark):
    with pytest.raises(ValueError, match="must end in"):
        count_tokens(make_documents(spark, []), "ranks.txt")


def test_job_matches_reference_tokenizer(spark, folders):
    texts = [
        row.text
        for row in collect_sorted_by_id(
            jobs.read_table(spark, folders["small"], "documents")
        )
    ]
    counts = reference_token_counts(jobs.BYTE_BPE, texts)
    expected = [(len(text.encode()), n, n > 512) for text, n in zip(texts, counts)]
    assert [
        row[1:]
        for row in collect_sorted_by_id(jobs.token_counts(spark, folders["small"]))
    ] == expected

"""End-to-end test that every pipeline stage is applied and clean documents are unchanged."""

import random

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyline.llm import jobs
from tallyline.sources.tables import table_path
from tests.builders import make_arrow_table
from tests.llm.corpus import SYLLABLES, generate_prose


def test_filters_or_redacts_bad_documents_and_preserves_clean_ones(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [
        (generate_prose(rng, 60, lang), lang) for lang in SYLLABLES for _ in range(10)
    ]
    benchmark_text = generate_prose(rng, 3)
    base_text = generate_prose(rng, 20)
    # The password is fake test data.
    bad_texts = [
        f"{base_text} password = 'correct-horse-9' end",
        *(None, "", "1234 %%% 5678", "Совсем другой язык, которого никто не учил."),
        *(clean_docs[0][0], f"{clean_docs[1][0].upper()} more"),
        f"{generate_prose(rng, 20)} {benchmark_text} {generate_prose(rng, 5)}",
    ]
    labelled_docs = [*clean_docs, *((text, None) for text in bad_texts)]
    rows = [
        (doc_id, text, lang, "web", len(text or ""))
        for doc_id, (text, lang) in enumerate(labelled_docs)
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "benchmark": ("item_id long, text string", [(0, benchmark_text)]),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), table_path(tmp_path, name))

    result = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id").collect()
    processor = SentencePieceProcessor(
        model_file=jobs.get_tokenizer_path(jobs.PIECE_MODEL)
    )
    expected = [
        *(text for text, _ in clean_docs),
        f"{base_text} password = '<SECRET>' end",
    ]
    assert [processor.decode(row.piece_ids) for row in result] == expected
    assert [row.n_chars for row in result] == list(map(len, expected))
    assert all(row.lossless and row.source == "web" for row in result)

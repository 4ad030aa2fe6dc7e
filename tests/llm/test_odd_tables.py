"""Tests that every operator and stage handles empty tables, nulls and column name collisions."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import jobs
from tallyline.llm.decontamination import flag_contamination
from tallyline.llm.language_id import identify_language, train_language_model
from tallyline.llm.secret_samples import build_labelled_tokens
from tallyline.llm.secret_scan import find_secrets, train_randomness_model
from tallyline.llm.sentence_dedup import remove_repeated_sentences
from tallyline.llm.sharding import assign_shards
from tallyline.llm.suffix_dedup import remove_repeated_bytes
from tallyline.llm.token_counts import count_tokens
from tests.builders import make_dataframe
from tests.llm.corpus import generate_prose

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = """
    id digest start end anchor bucket hash key size part shard slot kept removed row score first
    fingerprint leader words item_id item_ids secrets col n_tokens piece_ids lang_pred a.b
""".split()

OPERATORS = {
    "suffixes": lambda spark, docs, data_dir: remove_repeated_bytes(docs),
    "sentences": lambda spark, docs, data_dir: remove_repeated_sentences(docs),
    "language": lambda spark, docs, data_dir: identify_language(
        docs, train_language_model(docs)
    ),
    "shards": lambda spark, docs, data_dir: assign_shards(docs, 3),
    "secrets": lambda spark, docs, data_dir: find_secrets(
        docs, train_randomness_model(build_labelled_tokens(docs, n_samples=100))
    ),
    "leaks": lambda spark, docs, data_dir: flag_contamination(
        docs, jobs.read_table(spark, data_dir, "benchmark")
    ),
    "tokens": lambda spark, docs, data_dir: count_tokens(
        docs, jobs.get_tokenizer_path(jobs.BYTE_BPE)
    ),
}
STEPS = OPERATORS | dict(corpus_pipeline.STAGES)
OVERWRITTEN_COLUMNS = {
    "suffixes": {"kept", "removed"},
    "sentences": {"kept", "removed"},
    "language": {"lang_pred", "score"},
    "shards": {"size", "shard", "slot"},
    "secrets": {"secrets"},
    "leaks": {"item_ids"},
    "tokens": {"n_tokens"},
    "sentencepiece_encoding": {"piece_ids"},
}

TEXT = generate_prose(random.Random(1), 5)
TABLES = {
    "empty": [],
    "nulls": [(None,) * 5] * 2,
    "mixed": [
        (1, TEXT, "aa"),
        (1, TEXT, "aa"),
        (None, TEXT),
        (2, None, "aa"),
        (3, ""),
        (4, TEXT),
    ],
}
EXPECTED_ROW_COUNTS = {
    ("language_id", "nulls"): 0,
    ("language_id", "mixed"): 4,
    ("simhash_near_dedup", "nulls"): 1,
    ("simhash_near_dedup", "mixed"): 3,
}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected case to a future of its rows, run concurrently as tiny jobs mostly idle."""

    def run_case(step: str, table: str) -> list:
        docs = make_dataframe(spark, DOCUMENTS_SCHEMA, TABLES[table])
        docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x")))
        # Deliberately corrupt document 4 with invalid UTF-8 bytes.
        corrupted_text = F.concat(
            F.left("text", F.lit(80)), F.lit(b"\xff \xe2\x80").cast("string")
        )
        docs = docs.withColumn(
            "text", F.when(F.col("doc_id") == 4, corrupted_text).otherwise(docs.text)
        )
        result_df = STEPS[step](spark, docs, folders["small"])
        text_columns = {
            name for name, dtype in result_df.dtypes if dtype == "string"
        } & {"text", "kept"}
        return result_df.withColumns(
            {name: F.make_valid_utf8(name) for name in text_columns}
        ).collect()

    selected = (item for item in request.session.items if item.module is request.module)
    cases = [item.callspec.params for item in selected]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["step"], case["table"]): pool.submit(run_case, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("step", STEPS)
def test_preserves_expected_rows_and_passthrough_columns(results, step, table):
    rows = results[step, table].result()
    assert len(rows) == EXPECTED_ROW_COUNTS.get((step, table), len(TABLES[table]))
    for row in rows:
        assert {
            name for name in CONFLICTING_COLUMNS if row[name] != "x"
        } == OVERWRITTEN_COLUMNS.get(step, set())

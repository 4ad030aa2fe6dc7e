"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

from tests.builders import make_dataframe

SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es".split(),
    "bb": "sch ung ei ch ß ü ver ge keit zu au".split(),
    "cc": "ción ñ os as que ll rr ado mente í".split(),
}


def generate_words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def generate_prose(rng: random.Random, n_sentences: int, lang: str = "aa") -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(5, 12), lang))
        for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_documents_with_ids(spark, enumerate(texts))


def make_documents_with_ids(spark: SparkSession, rows) -> DataFrame:
    return make_dataframe(spark, "doc_id long, text string", list(rows))


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def find_contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive positions into maximal `(start, end)` spans, with `end` exclusive."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

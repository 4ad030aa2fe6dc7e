"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
All stages except the last preserve their input columns. Null and empty texts, null and duplicate
ids, and empty tables are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.decontamination import drop_contaminated
from tallyline.llm.jobs import encode_and_verify, read_table
from tallyline.llm.language_id import (
    has_letter,
    identify_language,
    train_language_model,
)
from tallyline.llm.secret_samples import build_labelled_tokens
from tallyline.llm.secret_scan import (
    find_secrets,
    redact_secrets,
    train_randomness_model,
)
from tallyline.llm.simhash import drop_near_duplicates
from tallyline.plans.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5
# Text that even the best-matching model cannot compress is not in any known language.
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently identified as one of the labelled languages.

    Texts with no letters are always dropped. If no document is labelled, all others are kept.
    """
    model = train_language_model(docs)
    if not model.trees:
        return docs.where(has_letter(F.col("text")))
    is_confident = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") <= MAX_BITS_PER_BYTE
    )
    return (
        identify_language(_select_text_and_row(docs), model)
        .where(is_confident)
        .select("row.*")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with a placeholder and recompute `n_chars` where the text changed."""
    model = train_randomness_model(build_labelled_tokens(docs))
    redacted_df = redact_secrets(find_secrets(_select_text_and_row(docs), model))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", n_chars)
    return redacted_df.select(row.alias("row")).select("row.*")


def encode_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with sampled `piece_ids`, a token count and a round-trip check result."""
    return encode_and_verify(docs).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", blank_out_secrets),
    ("sentencepiece_encoding", encode_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_text_and_row(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all input columns in `row` so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))

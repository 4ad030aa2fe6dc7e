"""Jobs that run the corpus operators with production settings on full tables in a data directory.

Each SQL constant is a DuckDB reference query for the job that follows it, not intended to scale.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.llm.decontamination import flag_contamination
from tallyline.llm.language_id import identify_language, train_language_model
from tallyline.llm.piece_sampling import PieceVocabulary, sample_pieces
from tallyline.llm.secret_samples import build_labelled_tokens
from tallyline.llm.secret_scan import (
    PATTERNS,
    RANDOM,
    find_secrets,
    train_randomness_model,
)
from tallyline.llm.sentence_dedup import remove_repeated_sentences
from tallyline.llm.sharding import assign_shards
from tallyline.llm.simhash import near_duplicate_groups
from tallyline.llm.suffix_dedup import remove_repeated_bytes
from tallyline.llm.token_counts import count_tokens
from tallyline.llm.topk_search import quantize, top_k_search
from tallyline.plans.sizing import repartition_if_small
from tallyline.sources.tables import table_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 512


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir`, repartitioning it across cores if it is a single small file."""
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, name)), bytes_per_task=1 << 20
    )


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


NEAREST_VECTORS_SQL = """
    WITH usable AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM usable q JOIN usable c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id,
           (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
           vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.select("vec_id", quantize(F.col("embedding")).alias("embedding"))
    neighbours = top_k_search(vectors.where("vec_id % 50 = 0"), vectors, k=5)
    return neighbours.withColumnRenamed("candidate_id", "vec_id")


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and return each document's metrics and checksum."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduped.select(
        "doc_id", *_removal_metrics(), F.sha2("kept", 256).alias("kept_sha256")
    )


def sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence sequences that occurred earlier in the corpus from each document."""
    deduped = remove_repeated_sentences(read_table(spark, data_dir, "documents"))
    return deduped.select("doc_id", *_removal_metrics(), F.col("kept").alias("text"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    predictions = identify_language(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards of roughly equal byte size."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    checksummed = docs.withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return assign_shards(checksummed, n_shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document, with a digest of the fixed-pattern matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = find_secrets(
        docs, train_randomness_model(build_labelled_tokens(docs)), whole_matches=True
    )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != RANDOM)
    return scanned.select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in PATTERNS),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(RANDOM),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose SimHash fingerprints are within Hamming distance 4."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items each document contains, verbatim or with substituted values."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flagged = flag_contamination(docs, benchmark)
    n_items = F.size("item_ids").cast("long").alias("n_items")
    item_ids_csv = F.array_join(F.col("item_ids").cast("array<string>"), ",").alias(
        "items"
    )
    return flagged.select(
        "doc_id", "contaminated", n_items, "n_reparameterised", item_ids_csv
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count byte-level BPE tokens per document and flag documents over the 512-token context."""
    docs = read_table(spark, data_dir, "documents")
    counted = count_tokens(docs, get_tokenizer_path(BYTE_BPE, tokenizer_dir))
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counted.select("doc_id", _n_bytes().alias("n_bytes"), "n_tokens", over_limit)


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with a sampled segmentation and verify that it round-trips."""
    encoded = encode_and_verify(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def encode_and_verify(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `piece_ids`, their count `n_pieces`, and `lossless` (whether they decode to the text)."""
    vocabulary = PieceVocabulary(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    n_pieces = F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("long")
    return sample_pieces(docs, vocabulary, verify=True).withColumn("n_pieces", n_pieces)


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def _removal_metrics() -> list[Column]:
    return [
        _n_bytes().alias("n_bytes"),
        (_n_bytes() - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]

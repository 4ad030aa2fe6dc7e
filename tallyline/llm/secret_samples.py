"""Synthetic training tokens for the secret scanner, for corpora without labelled data."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Common alphabets for keys and tokens.
KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.digits + "abcdef",
)

# Words that are common in source code and URLs, but may be rare in a prose corpus.
CODE_WORDS = """
    abstract access account add api application array async auth buffer build cache callback check
    class client column com config connection context controller count create current data default
    delete docs element error event example exception execute factory field file filter format
    function get handler header html http id image index input instance item java json key length
    library list load local main manager max message method model module name network node number
    object option org output package page parse path post project property query queue read request
    response result server service session set size source src start state static status stream
    string system table test text time to type update url user util value version view window write
""".split()

_WORD = "(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]+(?![A-Za-z0-9+/_=-])"


def build_labelled_tokens(
    docs: DataFrame, n_samples: int = 20_000, text_col: str = "text"
) -> DataFrame:
    """Generate `(token, is_random)` rows of random keys and word-based identifiers.

    Produces `n_samples` keys, `n_samples` identifiers from `CODE_WORDS`, and up to `n_samples`
    identifiers from corpus words, so that long words in the corpus are not misclassified as keys.
    Corpus words come from about `n_samples / 50` texts, sampled by hash. The output is
    deterministic for a given corpus.
    """
    spark = docs.sparkSession
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_phrases = spark.range(n_samples).select(
        F.array(
            *(_choose_by_hash(code_words, F.col("id"), F.lit(i)) for i in range(3))
        ).alias("words")
    )
    phrases = code_phrases.union(_extract_corpus_phrases(docs, text_col, n_samples))
    identifiers = phrases.select(_format_identifier(F.col("words")), F.lit(False))
    return (
        _generate_random_keys(spark, n_samples)
        .union(identifiers)
        .toDF("token", "is_random")
    )


def _generate_random_keys(spark: SparkSession, n_keys: int) -> DataFrame:
    alphabet = _choose_by_hash(F.lit(list(KEY_ALPHABETS)), F.col("id"))

    def sample_char(pos: Column) -> Column:
        return F.substring(
            alphabet, F.pmod(F.xxhash64("id", pos), F.length(alphabet)) + 1, 1
        )

    key = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(32)), sample_char), "")
    return spark.range(n_keys).select(key, F.lit(True))


def _extract_corpus_phrases(
    docs: DataFrame, text_col: str, max_phrases: int
) -> DataFrame:
    """Sample up to `max_phrases` distinct word trigrams from the corpus."""
    sample_modulus = max(50 * docs.count() // max(max_phrases, 1), 1)
    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    sampled_texts = texts.where(
        F.pmod(F.xxhash64("text"), F.lit(sample_modulus)) == 0
    ).distinct()
    words = sampled_texts.select(
        F.explode(F.array(F.regexp_extract_all("text", F.lit(_WORD), 0)))
    )
    trigrams = F.transform(
        "col", lambda _, i: F.array(*(F.get("col", i + j) for j in range(3)))
    )
    phrases = (
        words.select(F.explode(trigrams).alias("run"))
        .select(F.array_compact("run"))
        .distinct()
    )
    return phrases.toDF("words").orderBy(F.xxhash64("words")).limit(max_phrases)


def _format_identifier(words: Column) -> Column:
    """Join the words using a common naming convention, occasionally inserting a number."""
    numbers = F.array(
        *(F.pmod(F.xxhash64(words), F.lit(modulus)) for modulus in (10, 100, 2100))
    )
    number = _choose_by_hash(numbers, words, F.lit("number")).cast("string")
    with_number = [
        F.array_insert(words, F.size(words) + offset, number) for offset in (0, 1)
    ]
    parts = _choose_by_hash(F.array(*[words] * 8, *with_number), words, F.lit("parts"))
    lowercase = F.transform(parts, lambda w: F.lower(w))
    capitalised = F.transform(parts, F.initcap)
    styles = F.array(
        *(F.array_join(lowercase, sep) for sep in ("", "_", "-", "/")),
        *(F.array_join(capitalised, sep) for sep in ("", "_", "-")),
        *(F.upper(F.array_join(lowercase, sep)) for sep in ("", "_")),
        F.initcap(F.array_join(lowercase, "")),
        F.concat(lowercase[0], F.array_join(F.slice(capitalised, 2, 3), "")),
    )
    return _choose_by_hash(styles, words, F.lit("style"))


def _choose_by_hash(choices: Column, *seed_cols: Column) -> Column:
    return F.get(choices, F.pmod(F.xxhash64(*seed_cols), F.size(choices)).cast("int"))

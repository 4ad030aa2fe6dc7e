"""Language identification using prediction by partial matching (PPM).

Each language has a byte-level context tree with escape method C and exclusions (Moffat, 1990).
Counts are frozen after training, and a text is assigned the language with the shortest code length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.buffers import byte_view, lengths_to_offsets, run_starts
from tallyline.llm.frames import broadcast_model, with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# Scoring allocates about 60 bytes of temporary arrays per input byte in a chunk.
_CHUNK_BYTES = 1 << 20
# Code lengths are summed as fixed-point integers so that results do not depend on batching.
_UNITS_PER_BIT = 1 << 24
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class _ContextLevel:
    """Statistics for one context length. An n-gram packs a context above the next (lowest) byte."""

    contexts: np.ndarray
    escape_bits: np.ndarray
    grams: np.ndarray
    gram_bits: np.ndarray


class ContextTree:
    """Static PPM model of one language, built from its highest-order n-gram counts.

    After an escape, bytes predicted by the longer context are excluded. With frozen counts, this
    rescales the shorter context by a constant factor, which is included in the escape cost.
    """

    def __init__(self, max_order_ngrams: np.ndarray, counts: np.ndarray, order: int):
        self.levels: list[_ContextLevel] = []
        probs = None
        for length in range(order + 1):
            ngrams, inverse = np.unique(
                _last_bytes(max_order_ngrams, length + 1), return_inverse=True
            )
            ngram_counts = np.bincount(inverse, counts)
            context_starts = np.flatnonzero(run_starts(ngrams >> 8))
            n_symbols = np.diff(context_starts, append=len(ngrams))
            totals = np.add.reduceat(ngram_counts, context_starts) + n_symbols
            if probs is None:
                excluded_mass = n_symbols / 256
            else:
                suffix_idx = np.searchsorted(
                    self.levels[-1].grams, _last_bytes(ngrams, length)
                )
                excluded_mass = np.add.reduceat(probs[suffix_idx], context_starts)
            probs = ngram_counts / np.repeat(totals, n_symbols)
            escape_bits = -np.log2(n_symbols / totals / (1 - excluded_mass))
            self.levels.append(
                _ContextLevel(
                    ngrams[context_starts] >> 8, escape_bits, ngrams, -np.log2(probs)
                )
            )

    def code_bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for length, level in reversed(list(enumerate(self.levels))):
            suffixes = _last_bytes(ngrams[pending], length + 1)
            idx, has_ngram = _lookup_sorted(level.grams, suffixes)
            bits[pending[has_ngram]] += level.gram_bits[idx[has_ngram]]
            pending = pending[~has_ngram]
            idx, has_context = _lookup_sorted(level.contexts, suffixes[~has_ngram] >> 8)
            bits[pending[has_context]] += level.escape_bits[idx[has_context]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return total code lengths in bits, with a row per text and a column per language."""
        data, offsets = byte_view(texts)
        total_costs = np.zeros((len(texts), len(self.trees)), np.int64)
        for ngrams, chunk_offsets in _iter_ngrams(data, offsets, self.order):
            inverse, unique_ngrams = pd.factorize(ngrams, sort=True)
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = np.rint(tree.code_bits(unique_ngrams) * _UNITS_PER_BIT).astype(
                    np.int64
                )
                total_costs[:, lang_idx] += np.diff(
                    lengths_to_offsets(costs[inverse])[chunk_offsets]
                )
        return total_costs / _UNITS_PER_BIT


def train_language_model(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    max_training_bytes: int = 16 << 20,
) -> LanguageModel:
    """Train a model on the rows, if any, that have a label and non-empty text.

    `order` is the maximum context length in bytes. `max_training_bytes` is split equally across
    languages, and each samples whole texts in hash order until it reaches its quota. This bounds
    the size of the model, which is broadcast. Texts are deduplicated within each label.
    """
    if not 0 <= order <= 6:
        raise ValueError("order must be from 0 to 6")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            for lang_idx, lang in enumerate(labels.dictionary):
                texts = batch["text"].filter(labels.indices.to_numpy() == lang_idx)
                for ngrams, _ in _iter_ngrams(*byte_view(texts), order):
                    unique_ngrams, n = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": unique_ngrams, "n": n}
                    )

    df = labelled_docs.select(
        F.col(lang_col).cast("string"), F.col(text_col).cast("string")
    )
    counts = (
        _sample_training_texts(df.toDF("lang", "text"), max_training_bytes)
        .mapInArrow(count_ngrams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    trees = {
        lang: ContextTree(
            lang_counts["gram"].to_numpy(), lang_counts["n"].to_numpy(), order
        )
        for lang, lang_counts in counts.groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` columns, based only on each row's full text.

    `score` is the predicted language's posterior under a uniform prior. `bits_per_byte` is its
    normalised code length, which is high for text in an unknown language. Ties go to the name that
    sorts first. Null texts, texts without letters, and all texts if the model has no languages get
    `und`, 0 and null. Rows are scored independently, so duplicates and empty DataFrames need no
    special handling.
    """
    load_model = broadcast_model(docs, model)

    @F.arrow_udf("lang_pred string, score double, bits_per_byte double")
    def predict_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        local_model = load_model()
        for texts, letter_mask in batches:
            yield _predict_languages(
                local_model, texts, letter_mask.to_numpy(zero_copy_only=False)
            )

    text = F.col(text_col).cast("string")
    return with_struct_fields(docs, predict_udf(text, has_letter(text)))


def has_letter(text: Column) -> Column:
    """Return whether the text contains a letter in any script; never null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _predict_languages(
    model: LanguageModel, texts: pa.Array, letter_mask: np.ndarray
) -> pa.Array:
    is_scorable = letter_mask & bool(model.trees)
    bits = model.code_lengths(texts) if model.trees else np.zeros((len(texts), 1))
    min_bits = bits.min(axis=1)
    labels = pa.array([UNDETERMINED, *model.trees]).take(
        is_scorable * (1 + bits.argmin(axis=1))
    )
    score = pa.array(is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1))
    bits_per_byte = pa.array(
        min_bits / np.maximum(np.diff(byte_view(texts)[1]), 1), mask=~is_scorable
    )
    return pa.StructArray.from_arrays(
        [labels, score, bits_per_byte], ["lang_pred", "score", "bits_per_byte"]
    )


def _sample_training_texts(df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample texts to fill each language's byte quota, prefiltering by hash to about twice that."""
    df = df.where("lang IS NOT NULL AND text != ''").withColumns(
        {
            "size": F.octet_length("text"),
            "draw": F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_BUCKETS)),
        }
    )
    lang_stats = (
        df.groupBy("lang").agg(F.sum("size"), F.min("draw")).take(MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not lang_stats:
        return df
    quota = max(max_bytes // len(lang_stats), 1)
    max_bucket = F.map_from_arrays(
        F.lit([lang for lang, _, _ in lang_stats]),
        F.lit(
            [
                max(
                    min_bucket,
                    min(_SAMPLING_BUCKETS, 2 * quota * _SAMPLING_BUCKETS // n),
                )
                for _, n, min_bucket in lang_stats
            ]
        ),
    )
    candidates = df.where(F.col("draw") <= max_bucket[F.col("lang")]).distinct()
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("size")
    return candidates.withColumn("taken", preceding_bytes).where(F.col("taken") < quota)


def _iter_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the packed n-grams and chunk-relative text offsets for each chunk.

    An n-gram is a byte plus the `order` bytes before it. Texts are left-padded with 0xFF, which
    never occurs in valid UTF-8.
    """
    for start in range(0, len(data), _CHUNK_BYTES):
        overlap = min(start, order)
        chunk = np.minimum(data[start - overlap : start + _CHUNK_BYTES], 0xFE)
        chunk = np.concatenate([np.zeros(order - overlap, np.uint8), chunk])
        ngrams = np.zeros(len(chunk) - order, np.int64)
        for i in range(order + 1):
            ngrams <<= 8
            ngrams |= chunk[i : i + len(ngrams)]
        for pos in range(order):
            pad_idx = (offsets[:-1] + pos - start)[np.diff(offsets) > pos]
            pad_idx = pad_idx[(pad_idx >= 0) & (pad_idx < len(ngrams))]
            ngrams[pad_idx] |= 256 ** (order + 1) - 256 ** (pos + 1)
        yield ngrams, np.clip(offsets - start, 0, len(ngrams))


def _last_bytes(ngrams: np.ndarray, n: int) -> np.ndarray:
    return ngrams & (256**n - 1)


def _lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return idx, sorted_keys[idx] == values

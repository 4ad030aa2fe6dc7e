"""Detect benchmark items in a corpus, even when their numbers, names and units were changed.

Both sides are split into windows (n-grams) of canonical words, which are hash-joined. Matching
windows are aligned, and an alignment counts only if the document fills the item's template slots
consistently.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.buffers import text_batches
from tallyline.llm.frames import (
    KEY_COLUMNS,
    join_lookup,
    broadcast_if_small,
    document_key,
    restore_original_id,
    select_keyed_texts,
)
from tallyline.llm.templates import NAME, PLAIN, Canonicaliser, TokenizedTexts
from tallyline.plans.scratch import materialize

_BATCH_BYTES = 1 << 19
_FILTER_BITS_PER_WINDOW = 1 << 10
_MAX_SIEVE_BITS = 1 << 28
_WINDOW_SCHEMA = """
    id long, digest long, n_words long, position long, begin long, end long, hash long,
    words array<long>, kinds array<tinyint>
"""

# Maps a batch's tokens, a window width and all window hashes to a mask of the windows to keep.
_WindowSelector = Callable[[TokenizedTexts, int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class ContaminationRule:
    """Overlap thresholds at which a document counts as contaminated by a benchmark item.

    Matching uses windows of `window` words. A shorter item forms a single window, and items under
    `min_item_words` are ignored as too common to indicate a leak. The matched windows must cover
    at least `enough_words` words of the item, or the fraction `enough_share` of it.
    """

    window: int = 8
    min_item_words: int = 4
    enough_words: int = 13
    enough_share: float = 0.8

    def __post_init__(self):
        if not 1 <= self.min_item_words <= self.window:
            raise ValueError("min_item_words must be from 1 to the window's length")

    def is_met(self, n_covered: Column, n_words: Column) -> Column:
        """Return whether matching `n_covered` of an item's `n_words` meets either threshold."""
        return (n_covered >= self.enough_words) | (
            n_covered >= self.enough_share * n_words
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `contaminated`, the sorted matching `item_ids`, and the count `n_reparameterised`.

    `benchmark` has an integer `item_id` and `text`. Case, punctuation and spacing are ignored. An
    item is re-parameterised if any slot holds a different value: each of the item's values must
    then have one replacement throughout, and distinct names must stay distinct.

    Null and empty texts never match, on either side, and long texts are not truncated. A null item
    id is listed as null, and texts that share an item id count as one item. Matching depends only
    on the text, so duplicate rows and duplicate or null ids are safe. An empty benchmark flags
    nothing, and empty input gives empty output.
    """
    item_id = restore_original_id("item_id")
    changed_items = F.collect_set(F.when(F.col("changed"), F.col("item_id")))
    matches = (
        _find_contamination(docs, benchmark, rule, id_col, text_col)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.array_sort(F.collect_set(F.struct(item_id.alias("item"))))["item"].alias(
                "item_ids"
            ),
            F.size(changed_items).cast("long").alias("n_reparameterised"),
        )
    )
    return join_lookup(docs, matches, **document_key(id_col, text_col)).withColumns(
        {
            "item_ids": F.coalesce("item_ids", F.array().cast("array<long>")),
            "n_reparameterised": F.coalesce("n_reparameterised", F.lit(0)),
            "contaminated": F.col("item_ids").isNotNull(),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `flag_contamination` would not flag, unchanged."""
    flagged_keys = materialize(
        _find_contamination(docs, benchmark, rule, id_col, text_col)
        .select(*KEY_COLUMNS)
        .distinct()
    )
    return join_lookup(
        docs, broadcast_if_small(flagged_keys), "anti", **document_key(id_col, text_col)
    )


def _find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return one row per document and leaked item, with `changed` set if any slot differs."""

    def matches_item_width(
        tokens: TokenizedTexts, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        return (np.minimum(np.diff(tokens.offsets), rule.window) == width)[
            tokens.row[: len(hashes)]
        ]

    items = select_keyed_texts(benchmark, "item_id", "text").distinct()
    all_widths = list(range(rule.min_item_words, rule.window + 1))
    item_windows = materialize(_extract_windows(items, all_widths, matches_item_width))
    n_windows, widths = item_windows.agg(
        F.count("*"), F.collect_set(F.size("words"))
    ).first()
    doc_windows = _extract_windows(
        select_keyed_texts(docs, id_col, text_col),
        widths,
        _build_bitmap_filter(item_windows, n_windows),
    )

    item_windows = item_windows.toDF(
        *(name if name == "hash" else f"item_{name}" for name in item_windows.columns)
    )
    item_cols = ("item_id", "item_digest", "item_n_words")
    positions = F.sequence("item_begin", F.col("item_end") - 1)
    aligned_words = F.arrays_zip(
        *(F.col(name) for name in ("item_kinds", "item_words", "words"))
    )
    offset = F.col("position") - F.col("item_position")
    is_template = F.array_max("item_kinds") > 0
    alignments = (
        doc_windows.drop("kinds")
        .join(item_windows, "hash")
        .groupBy(*KEY_COLUMNS, *item_cols, offset, is_template)
        .agg(
            _array_union_agg(positions).alias("matched"),
            _array_union_agg(
                F.filter(aligned_words, lambda slot: slot["item_kinds"] != PLAIN)
            ).alias("slots"),
        )
        .where(_is_valid_substitution(F.col("slots")))
    )
    n_covered = F.size(_array_union_agg(F.col("matched")))
    has_substitution = F.exists(
        "slots", lambda slot: slot["words"] != slot["item_words"]
    )
    return (
        alignments.groupBy(*KEY_COLUMNS, *item_cols)
        .agg(n_covered.alias("covered"), F.bool_or(has_substitution).alias("changed"))
        .where(rule.is_met(F.col("covered"), F.col("item_n_words")))
    )


def _is_valid_substitution(slots: Column) -> Column:
    """Check that distinct (kind, item word, document word) triples are a consistent mapping."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter(slots, lambda slot: slot["item_kinds"] == NAME)
    originals = F.transform(
        slots, lambda slot: F.xxhash64(slot["item_kinds"], slot["item_words"])
    )
    return all_distinct(originals) & all_distinct(name_slots["words"])


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate a group's arrays into their union. Duplicate rows use no extra memory."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _build_bitmap_filter(item_windows: DataFrame, n_windows: int) -> _WindowSelector:
    """Build a bitmap filter of at most 32 MB that drops most non-matching windows before the join.

    It has no false negatives. An oversized benchmark only raises the false positive rate.
    """
    n_bits = min(_FILTER_BITS_PER_WINDOW << n_windows.bit_length(), _MAX_SIEVE_BITS)
    shift = 65 - n_bits.bit_length()
    cells = (
        item_windows.select(F.shiftrightunsigned("hash", shift).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    broadcast_bitmap = item_windows.sparkSession.sparkContext.broadcast(bitmap)

    def might_contain(
        tokens: TokenizedTexts, width: int, hashes: np.ndarray
    ) -> np.ndarray:
        bit = (hashes >> shift).view(np.int64)
        return (broadcast_bitmap.value.take(bit >> 6) >> (bit & 63) & 1).astype(bool)

    return might_contain


def _extract_windows(
    texts: DataFrame, widths: list[int], selector: _WindowSelector
) -> DataFrame:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for batch in text_batches(batches, _BATCH_BYTES):
            for tokens, width in product(
                canonicaliser.read(batch["text"].to_pylist()), widths
            ):
                hashes, is_valid = canonicaliser.windows(tokens, width)
                if len(
                    starts := np.flatnonzero(is_valid & selector(tokens, width, hashes))
                ):
                    yield _build_window_batch(
                        batch, tokens, starts, width, hashes[starts]
                    )

    return texts.withColumn("text", F.make_valid_utf8("text")).mapInArrow(
        extract, _WINDOW_SCHEMA
    )


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: TokenizedTexts,
    starts: np.ndarray,
    width: int,
    hashes: np.ndarray,
) -> pa.RecordBatch:
    row_idx = tokens.row[starts]
    token_idx = (starts[:, None] + np.arange(width)).ravel()
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    text_bounds = tokens.written[tokens.offsets]
    return pa.record_batch(
        {
            **{name: batch[name].take(row_idx) for name in KEY_COLUMNS},
            "n_words": np.diff(text_bounds)[row_idx],
            "position": starts - tokens.offsets[row_idx],
            "begin": tokens.written[starts] - text_bounds[row_idx],
            "end": tokens.written[starts + width] - text_bounds[row_idx],
            "hash": hashes.view(np.int64),
            "words": pa.ListArray.from_arrays(
                offsets, tokens.value[token_idx].view(np.int64)
            ),
            "kinds": pa.ListArray.from_arrays(
                offsets, tokens.kind[token_idx].view(np.int8)
            ),
        }
    )

"""Exact substring deduplication using a suffix array built one bucket at a time.

A window is the first `min_bytes` of a suffix. Its anchor (minimizer) is the smallest hash of its
shorter substrings, so equal windows have equal anchors and adjacent windows usually share one. A
fragment is a run of windows with the same anchor, typically about 35 suffixes in 135 bytes.

1. Shuffle only the anchors. A fragment with a unique anchor cannot contain a duplicate.
2. Shuffle the remaining fragments by anchor and run a deep-shallow suffix sort in each task.
   Among equal adjacent entries in the suffix array, all but the earliest are duplicates.
3. Partition the fragments of hot (skewed) anchors by content instead. Suffixes not yet marked as
   duplicates there are shuffled once more, by window content, and sorted again.

Hashes only determine where a suffix is sorted; every removal is verified by byte comparison. A task
holds the anchors of an eighth of a shuffle partition at a time, so scale the number of shuffle
partitions with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.buffers import (
    balanced_slices,
    binary_array,
    byte_view,
    duplicate_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_batches,
    rebatch_by_key,
)
from tallyline.llm.deep_shallow import sort_suffixes
from tallyline.llm.frames import (
    KEY_COLUMNS,
    broadcast_if_small,
    select_keyed_texts,
    materialize_and_release,
)
from tallyline.llm.spans import remove_spans
from tallyline.plans.lookups import lookup, union_by_name

_BATCH_BYTES = 8 << 20
_CHUNK_BYTES = 1 << 15
_MAX_WINDOWS = 128
_BUCKETS_PER_PARTITION = 8

_OCCURRENCE_DTYPE = np.dtype(
    [("anchor", "i8"), ("id", "i8"), ("digest", "i8"), ("count", "i4"), ("start", "i4")]
)
_CANDIDATE_SCHEMA = "id long, digest long, start int, crowd long"
# A document's bytes from `start` to `end`. A null `text` marks a confirmed duplicate.
_FRAGMENT_SCHEMA = "id long, digest long, start int, end int, anchor long, text binary"
_FRAGMENT_COLUMNS = [column.split()[0] for column in _FRAGMENT_SCHEMA.split(",")]


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    id_col: str = "doc_id",
    text_col: str = "text",
    crowd_size: int = 256,
) -> DataFrame:
    """Remove every substring of `min_bytes` UTF-8 bytes that has an earlier occurrence.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same
    document. Substrings may overlap but never span documents. Adds `kept`, the remaining bytes,
    which may begin or end mid-character, and `removed`, the merged `(start, end)` ranges removed.

    Null texts are treated as empty, and texts are never truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as
    one document and get the same result. Empty input gives empty output. `crowd_size` is the
    fragment count above which an anchor is treated as a hot key; it does not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts = select_keyed_texts(docs, id_col, text_col)
    candidates = materialize_and_release(
        _find_duplicate_candidates(texts, min_bytes, crowd_size)
    )
    starts_by_doc = candidates.groupBy(*KEY_COLUMNS).agg(
        F.collect_set("start").alias("starts")
    )
    extract_fragments = partial(_extract_fragments, width=min_bytes)
    fragments = _sort_deterministically(
        texts.join(starts_by_doc, list(KEY_COLUMNS))
    ).mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)

    hot_anchors = candidates.where("crowd IS NOT NULL").select(
        "crowd", F.lit(True).alias("crowded")
    )
    flagged = lookup(fragments, broadcast_if_small(hot_anchors), crowd="anchor")
    bucket = F.when(F.col("crowded"), F.xxhash64("text")).otherwise(F.col("anchor"))
    first_pass = materialize_and_release(
        _find_repeats_in_buckets(flagged, bucket, min_bytes)
    )
    unresolved_windows = _explode_windows(
        first_pass.where("text IS NOT NULL"), min_bytes
    )
    second_pass = _find_repeats_in_buckets(
        unresolved_windows, F.col("anchor"), min_bytes
    )
    return remove_spans(
        docs,
        union_by_name(first_pass.where("text IS NULL"), second_pass),
        id_col,
        text_col,
    )


def _explode_windows(fragments: DataFrame, width: int) -> DataFrame:
    """Explode fragments into one row per window, using the hash of the window as its anchor."""
    start = F.explode(F.sequence("start", F.col("end") - width)).alias("own_start")
    text = F.substring("text", F.col("own_start") - F.col("start") + 1, width)
    return fragments.select("*", start).select(
        *KEY_COLUMNS,
        F.col("own_start").alias("start"),
        (F.col("own_start") + width).alias("end"),
        F.xxhash64(text).alias("anchor"),
        text.alias("text"),
        F.lit(False).alias("crowded"),
    )


def _find_duplicate_candidates(
    texts: DataFrame, width: int, crowd_size: int
) -> DataFrame:
    """Find fragments with a non-unique anchor. Each hot anchor appears in `crowd` on one row."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    emit_occurrences = partial(
        _emit_anchor_occurrences,
        width=width,
        n_buckets=_BUCKETS_PER_PARTITION * n_partitions,
    )

    def select_candidates(bucket: pa.Table) -> pa.Table:
        occurrences = byte_view(bucket["sightings"].combine_chunks())[0].view(
            _OCCURRENCE_DTYPE
        )
        _, first_idx, anchor_idx = np.unique(
            occurrences["anchor"], return_index=True, return_inverse=True
        )
        anchor_counts = np.bincount(anchor_idx, occurrences["count"])
        is_hot_marker = np.zeros(len(occurrences), bool)
        is_hot_marker[first_idx[anchor_counts > crowd_size]] = True
        is_candidate = (anchor_counts[anchor_idx] > 1) | (occurrences["count"] == 0)
        columns = {
            name: occurrences[name][is_candidate] for name in (*KEY_COLUMNS, "start")
        }
        hot_anchors = pa.array(
            occurrences["anchor"][is_candidate], mask=~is_hot_marker[is_candidate]
        )
        return pa.table({**columns, "crowd": hot_anchors})

    packed_occurrences = _sort_deterministically(texts).mapInArrow(
        emit_occurrences, "bucket long, sightings binary"
    )
    return packed_occurrences.groupBy("bucket").applyInArrow(
        select_candidates, _CANDIDATE_SCHEMA
    )


def _sort_deterministically(texts: DataFrame) -> DataFrame:
    """Sort so that task retries form identical batches, which determine fragment routing."""
    return texts.sortWithinPartitions(*KEY_COLUMNS)


def _emit_anchor_occurrences(
    batches: Iterator[pa.RecordBatch], width: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit one packed record per fragment, bucketed by anchor.

    Each batch sends an anchor to its bucket once, with its count. Later occurrences are already
    known candidates, so they get a count of 0 and are salted to keep buckets from becoming skewed.
    """
    for batch in text_batches(batches, _BATCH_BYTES):
        data, offsets = byte_view(batch["text"])
        row_idx, start, n_windows, anchor = _split_into_fragments(data, offsets, width)
        occurrences = np.zeros(len(row_idx), _OCCURRENCE_DTYPE)
        occurrences["anchor"], occurrences["start"] = anchor, start - offsets[row_idx]
        for name in KEY_COLUMNS:
            occurrences[name] = batch[name].to_numpy()[row_idx]
        _, first_idx, anchor_idx = np.unique(
            anchor, return_index=True, return_inverse=True
        )
        weight = 1 + _may_overlap_itself(data, start, n_windows, width)
        occurrences["count"][first_idx] = np.bincount(anchor_idx, weight)

        salt = np.where(occurrences["count"] == 0, start, 0)
        bucket = (mix64((anchor + salt).view(np.uint64)) % n_buckets).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        bucket_ids, sizes = np.unique(bucket, return_counts=True)
        packed = binary_array(
            occurrences[order].view(np.uint8),
            lengths_to_offsets(sizes * _OCCURRENCE_DTYPE.itemsize),
        )
        yield pa.record_batch(
            {"bucket": bucket_ids, "sightings": packed.cast(pa.binary())}
        )


def _split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each fragment's row index, start offset in `data`, window count and anchor."""
    change_offsets = [np.zeros(0, np.int64)]
    run_anchors = [np.zeros(0, np.int64)]
    for chunk_start in range(0, len(data) - width + 1, _CHUNK_BYTES):
        anchors = _compute_anchors(
            data[chunk_start : chunk_start + _CHUNK_BYTES + width - 1], width
        )
        change_idx = np.flatnonzero(run_starts(anchors))
        change_offsets.append(chunk_start + change_idx)
        run_anchors.append(anchors[change_idx])
    change_offsets = np.concatenate(change_offsets)
    run_anchors = np.concatenate(run_anchors)
    is_run_start = run_starts(run_anchors)
    change_offsets = change_offsets[is_run_start]
    run_anchors = run_anchors[is_run_start]

    start = np.sort(
        np.concatenate([change_offsets, offsets[:-1][np.diff(offsets) >= width]])
    )
    row_idx = np.searchsorted(offsets, start, "right") - 1
    stop = np.minimum(np.append(start[1:], len(data)), offsets[row_idx + 1] - width + 1)
    n_parts = -(np.minimum(start - stop, 0) // _MAX_WINDOWS)
    run_idx = np.repeat(np.arange(len(start)), n_parts)
    start = start[run_idx] + _MAX_WINDOWS * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    anchor = run_anchors[np.searchsorted(change_offsets, start, "right") - 1]
    return (
        row_idx[run_idx],
        start,
        np.minimum(stop[run_idx] - start, _MAX_WINDOWS),
        anchor,
    )


def _compute_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Compute each window's anchor from substrings of up to `width // 3` bytes (minimum 8)."""
    hashes = mix64(_sliding_words64(data).copy())
    substring_len = 8
    while 2 * substring_len <= width // 3:
        hashes = (
            hashes[:-substring_len] * (0x9E3779B97F4A7C15 + substring_len)
            + hashes[substring_len:]
        )
        substring_len *= 2
    n_substrings = width - substring_len + 1
    n_covered = 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes.view(np.int64)


def _may_overlap_itself(
    data: np.ndarray, start: np.ndarray, n_windows: np.ndarray, width: int
) -> np.ndarray:
    """Flag fragments that may contain two equal windows, as in periodic text.

    Every window of a fragment contains the first eight bytes of its last window. If two windows
    are equal, those bytes recur at a shift equal to the distance between the two. The mask may
    have false positives but no false negatives.
    """
    may_overlap = n_windows + 7 > width
    for first, stop in balanced_slices(lengths_to_offsets(n_windows), _CHUNK_BYTES):
        check_idx = first + np.flatnonzero(~may_overlap[first:stop])
        words = _sliding_words64(data)
        n_shifts = n_windows[check_idx] - 1
        last_start = start[check_idx] + n_shifts
        match_idx = np.flatnonzero(
            words[concat_ranges(last_start + 1, n_shifts)]
            == np.repeat(words[last_start], n_shifts)
        )
        may_overlap[
            check_idx[
                np.searchsorted(lengths_to_offsets(n_shifts), match_idx, "right") - 1
            ]
        ] = True
    return may_overlap


def _sliding_words64(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)


def _extract_fragments(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Extract the fragments at `starts`, marking duplicates within each batch map-side."""
    for batch in text_batches(batches, _BATCH_BYTES // 4):
        data, offsets = byte_view(batch["text"])
        row_idx, start, n_windows, anchor = _split_into_fragments(data, offsets, width)
        text_start = np.repeat(offsets[:-1], batch["starts"].value_lengths().to_numpy())
        candidate_idx = np.searchsorted(
            start, text_start + batch["starts"].flatten().to_numpy()
        )
        row_idx, start, size = (
            row_idx[candidate_idx],
            start[candidate_idx],
            n_windows[candidate_idx] + width - 1,
        )
        columns = {
            **{name: batch[name].take(row_idx) for name in KEY_COLUMNS},
            "start": (start - offsets[row_idx]).astype(np.int32),
            "end": (start - offsets[row_idx] + size).astype(np.int32),
            "anchor": anchor[candidate_idx],
            "text": _substrings(data, start, size),
        }
        yield from _split_duplicate_fragments(pa.record_batch(columns))


def _find_repeats_in_buckets(
    fragments: DataFrame, bucket: Column, width: int
) -> DataFrame:
    """Return the duplicates within each bucket, plus the unresolved windows of hot anchors."""

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            duplicates, distinct = _split_duplicate_fragments(
                batch.filter(batch["text"].is_valid())
            )
            known_duplicates = batch.filter(batch["text"].is_null())
            for part in (
                known_duplicates,
                duplicates,
                *_find_duplicate_windows(distinct, width),
            ):
                yield pa.record_batch({name: part[name] for name in _FRAGMENT_COLUMNS})

    partition_key = F.when(
        F.col("text").isNull(), F.xxhash64(*KEY_COLUMNS, "start")
    ).otherwise(bucket)
    bucketed = fragments.withColumn("bucket", partition_key).repartition("bucket")
    return bucketed.sortWithinPartitions("bucket").mapInArrow(
        find_duplicates, _FRAGMENT_SCHEMA
    )


def _split_duplicate_fragments(
    fragments: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split fragments into exact duplicates and first occurrences, in corpus order.

    Sorting a fragment's first suffix to its full length resolves all windows of a duplicate at once.
    """
    sort_keys = (*KEY_COLUMNS, "start")
    fragments = fragments.sort_by([(name, "ascending") for name in sort_keys])
    fragments = fragments.filter(
        run_starts(*(fragments[name].to_numpy() for name in sort_keys))
    )
    data, offsets = byte_view(fragments["text"])
    sizes = np.diff(offsets)
    buckets = fragments["anchor"].to_numpy() << 32 | sizes
    is_duplicate = _duplicate_mask(data, offsets[:-1], sizes, buckets)
    return _as_duplicate_runs(fragments.filter(is_duplicate)), fragments.filter(
        ~is_duplicate
    )


def _find_duplicate_windows(
    fragments: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, ...]:
    """Return the runs of duplicate windows and the unresolved runs of hot anchors."""
    anchor = fragments["anchor"].to_numpy()
    is_hot = fragments["crowded"].fill_null(False).to_numpy(zero_copy_only=False)
    data, offsets = byte_view(fragments["text"])
    n_windows = np.diff(offsets) - width + 1
    is_candidate = is_hot | _may_overlap_itself(data, offsets[:-1], n_windows, width)
    anchor_order = np.argsort(anchor)
    is_candidate[anchor_order] |= duplicate_mask(run_starts(anchor[anchor_order]))

    starts = concat_ranges(offsets[:-1], n_windows * is_candidate)
    fragment_idx = np.repeat(np.arange(len(anchor)), n_windows * is_candidate)
    is_duplicate = _duplicate_mask(
        data, starts, np.full(len(starts), width), anchor[fragment_idx]
    )

    is_run_start = run_starts(fragment_idx, is_duplicate)
    should_emit = is_duplicate | is_hot[fragment_idx]
    first = np.flatnonzero(should_emit & is_run_start)
    last = np.flatnonzero(should_emit & np.roll(is_run_start, -1))
    runs = fragments.take(fragment_idx[first])
    size = last - first + width
    start = runs["start"].to_numpy() + starts[first] - offsets[fragment_idx[first]]
    runs = _replace_columns(
        runs,
        start=start.astype(np.int32),
        end=(start + size).astype(np.int32),
        text=_substrings(data, starts[first], size),
    )
    return _as_duplicate_runs(runs.filter(is_duplicate[first])), runs.filter(
        ~is_duplicate[first]
    )


def _duplicate_mask(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return a mask of the substrings that duplicate one at a lower index in `starts`."""
    order, is_group_start = sort_suffixes(data, starts, lengths, buckets)
    is_duplicate = np.ones(len(starts), bool)
    is_duplicate[np.minimum.reduceat(order, np.flatnonzero(is_group_start))] = False
    return is_duplicate


def _substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = lengths_to_offsets(lengths)
    buffer = np.empty(offsets[-1], np.uint8)
    for first, stop in balanced_slices(offsets, _CHUNK_BYTES):
        chunk = slice(first, stop)
        buffer[offsets[first] : offsets[stop]] = data[
            concat_ranges(starts[chunk], lengths[chunk])
        ]
    return binary_array(buffer, offsets).cast(pa.binary())


def _as_duplicate_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    null_columns = {
        name: pa.nulls(len(batch), batch[name].type) for name in ("anchor", "text")
    }
    return _replace_columns(batch, **null_columns)


def _replace_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), **columns})

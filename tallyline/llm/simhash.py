"""Near-duplicate detection using SimHash (Charikar, 2002) and bit-sliced Hamming distance.

Fingerprints within the Hamming radius match on some combination of bit blocks (Manku, Jain and
Das Sarma, 2007), so each distinct fingerprint is assigned to one bucket per combination. Each task
stores its buckets as 64 bit planes and compares a fingerprint with 64 others per machine word.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyline.llm.buffers import (
    balanced_slices,
    lengths_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from tallyline.llm.frames import (
    KEY_COLUMNS,
    join_lookup,
    document_key,
    restore_original_id,
    select_keyed_texts,
    temp_column_name,
)
from tallyline.plans.graph import connected_components, union_components
from tallyline.plans.lookups import lookup
from tallyline.plans.scratch import materialize

HASH_SEED = 42
MAX_DISTANCE = 15

_USUAL_BUCKET = 512
_MAX_MATCHED_BLOCKS = 4
_BLOCKS_PER_BATCH = 1 << 13
_ALL_LANES = np.uint64((1 << 64) - 1)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in most of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms one shingle. Null texts and texts without words hash to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash_udf(text.cast("binary"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Documents are connected if their `simhash` values differ in at most `max_distance` bits,
    including texts without words. Duplicate rows are preserved. Null ids sort last, so
    `component_id` is null only if every id in the group is null. Empty input gives empty output.
    """
    doc_fingerprints = _fingerprint_documents(docs, shingle_words, id_col, text_col)
    return lookup(
        doc_fingerprints,
        _find_representatives(doc_fingerprints, max_distance),
        fingerprint="fingerprint",
    ).select(
        restore_original_id("id").alias(id_col),
        "fingerprint",
        restore_original_id("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one full row per group in `near_duplicate_groups`, choosing the smallest id.

    Ties between different texts with the same id are broken by the smallest hash.
    """
    doc_fingerprints = _fingerprint_documents(docs, shingle_words, id_col, text_col)
    representatives = (
        _find_representatives(doc_fingerprints, max_distance)
        .where("first = leader")
        .select("leader.*")
    )
    join_keys = dict(
        zip(
            (temp_column_name() for _ in KEY_COLUMNS),
            document_key(id_col, text_col).values(),
        )
    )
    matched_docs = join_lookup(
        docs.withColumns(join_keys),
        representatives,
        "semi",
        **dict(zip(KEY_COLUMNS, map(F.col, join_keys))),
    )
    return matched_docs.dropDuplicates(list(join_keys)).drop(*join_keys)


def hamming_components(
    fingerprints: DataFrame, max_distance: int, slice_size: int = 2048
) -> DataFrame:
    """Return `(vertex, component)` for each `fingerprint` with a neighbour within `max_distance`.

    The input must be materialized and distinct. Buckets larger than `2 * slice_size` are split
    into slices of about `slice_size`, and each pair of slices is compared in its own tile. Tasks
    emit spanning trees rather than every edge.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    masks = F.lit(_bucket_masks(fingerprints.count(), max_distance))
    fingerprint = F.col("fingerprint")
    buckets = F.transform(
        masks, lambda mask: F.xxhash64(mask, mask.bitwiseAND(fingerprint))
    )
    bucketed = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    slice_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_size).alias("n_slices")
    )
    bucketed = lookup(
        bucketed, materialize(slice_counts.where("n_slices > 2")), bucket="bucket"
    )

    slice_id = F.pmod(F.xxhash64("fingerprint"), F.col("n_slices"))
    other_slice_ids = F.array_remove(
        F.sequence(F.lit(0), F.col("n_slices") - 1), slice_id
    )
    tile = F.xxhash64(
        "bucket", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    ).alias("tile")
    tiles = bucketed.withColumn("other", F.explode_outer(other_slice_ids)).select(
        tile, "fingerprint"
    )
    tree_edges = (
        tiles.repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(
            partial(_build_spanning_trees, radius=max_distance), "a long, b long"
        )
    )
    return connected_components(materialize(tree_edges.distinct()))


def _fingerprint_documents(
    docs: DataFrame, shingle_words: int, id_col: str, text_col: str
) -> DataFrame:
    fingerprint = simhash(F.col("text"), shingle_words).alias("fingerprint")
    return materialize(
        select_keyed_texts(docs, id_col, text_col).select(*KEY_COLUMNS, fingerprint)
    )


def _find_representatives(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the smallest document key of each fingerprint (`first`) and its group (`leader`)."""
    fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("first")
        )
    )
    components = hamming_components(fingerprints, max_distance)
    connected = materialize(
        lookup(fingerprints, components, "inner", vertex="fingerprint")
    )
    representatives = connected.groupBy("component").agg(F.min("first").alias("leader"))
    assignments = lookup(connected, representatives, component="component").select(
        "fingerprint", "leader"
    )
    all_fingerprints = fingerprints.join(assignments, "fingerprint", "left")
    return all_fingerprints.withColumn("leader", F.coalesce("leader", "first"))


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (words[shift:] for shift in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _bucket_masks(n_fingerprints: int, radius: int) -> np.ndarray:
    """Build bit masks such that any two fingerprints within `radius` match under at least one.

    Larger corpora get wider masks.
    """
    n_matched = 1
    while (
        n_matched < _MAX_MATCHED_BLOCKS
        and n_fingerprints >> (64 * n_matched // (radius + n_matched)) > _USUAL_BUCKET
    ):
        n_matched += 1
    n_blocks = radius + n_matched
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return np.array(list(map(sum, combinations(blocks, n_matched))), np.uint64).view(
        np.int64
    )


def _build_spanning_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for a, b in _find_near_pairs(fingerprints, batch["tile"].to_numpy(), radius):
            roots = union_components(roots, a, b)
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[roots][has_edge], "b": fingerprints[has_edge]}
        )


def _find_near_pairs(
    fingerprints: np.ndarray, tiles: np.ndarray, radius: int
) -> Iterator[tuple]:
    """Yield index pairs of fingerprints within `radius`, in batches of bounded size.

    Each fingerprint is compared with the later ones in its tile. A block is 64 consecutive
    fingerprints, one per bit lane of a machine word.
    """
    padded = np.concatenate([fingerprints, np.zeros(-len(fingerprints) % 64, np.int64)])
    planes = np.packbits(_bits(padded).T.copy(), axis=1, bitorder="little").view(
        np.uint64
    )
    begin = np.arange(1, len(fingerprints) + 1)
    end = np.searchsorted(tiles, tiles, "right")
    n_blocks = np.where(begin < end, (end - 1) // 64 - begin // 64 + 1, 0)
    for first, stop in balanced_slices(lengths_to_offsets(n_blocks), _BLOCKS_PER_BATCH):
        probe_idx = np.repeat(np.arange(first, stop), n_blocks[first:stop])
        block_idx = concat_ranges(begin[first:stop] // 64, n_blocks[first:stop])
        unused_low = np.maximum(begin[probe_idx] - 64 * block_idx, 0).astype(np.uint64)
        unused_high = np.maximum(64 * (block_idx + 1) - end[probe_idx], 0).astype(
            np.uint64
        )
        lanes = (_ALL_LANES << unused_low) & (_ALL_LANES >> unused_high)
        pair_idx, lanes = _within_radius(
            planes, fingerprints[probe_idx], block_idx, lanes, radius
        )
        match_idx, lane_idx = np.nonzero(_bits(lanes))
        yield probe_idx[pair_idx[match_idx]], 64 * block_idx[
            pair_idx[match_idx]
        ] + lane_idx


def _within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of (probe, block) pairs with `lanes` within `radius`.

    Each lane has a vertical counter, biased to overflow once the distance exceeds the radius.
    A carry-save adder tree accumulates one group of bit planes at a time. After each group,
    blocks whose lanes have all overflowed are pruned.
    """
    n_digits = max(radius.bit_length(), 3)
    group_size = 1 << n_digits
    pair_idx = np.arange(len(blocks))
    bias_bits = np.array(
        [(group_size - 1 - radius) >> digit & 1 for digit in range(n_digits)], bool
    )
    counter = np.repeat(bias_bits[:, None] * _ALL_LANES, len(blocks), axis=1)
    for first_plane in range(0, 64, group_size):
        carries = [
            planes[plane][blocks] ^ (-(probes >> plane & 1)).view(np.uint64)
            for plane in range(first_plane, first_plane + group_size)
        ]
        for digit in counter:
            carries = [
                _carry_save_add(digit, a, b)
                for a, b in zip(carries[::2], carries[1::2])
            ]
        lanes = lanes & ~carries[0]
        active_idx = np.flatnonzero(lanes)
        pair_idx, probes, blocks = (
            pair_idx[active_idx],
            probes[active_idx],
            blocks[active_idx],
        )
        lanes = lanes[active_idx]
        counter = counter.take(active_idx, axis=1)
    return pair_idx, lanes


def _carry_save_add(digit: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Add two bits per lane to `digit` in place, and return the carry."""
    partial_sum = a ^ b
    carry = (a & b) | (partial_sum & digit)
    digit ^= partial_sum
    return carry


def _bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, 64)

"""Size-balanced sharding by histogram sort (Kalé and Krishnan, 1993), using only Spark built-ins.

Each pass computes exact byte and row counts below a set of probe keys, and adds probes only where
a splitter is still too far from its target. These passes read only the keys. The full rows are
shuffled once, after all splitters are known.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.llm.frames import temp_column_name
from tallyline.plans.scratch import materialize, scratch_scope

_PROBES_PER_BIN = 64
_ID_BITS = 22


class _HistogramBin(NamedTuple):
    """Min key, max key, total bytes and row count for the rows between two adjacent probes."""

    low: int
    high: int
    n_bytes: int
    n_rows: int


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    tolerance: float = 0.01,
    row_overhead: int = 16,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add `size`, `shard` (zero-based) and `slot` (the zero-based row index within the shard).

    A row's size is its text's UTF-8 byte length (0 for null) plus `row_overhead`. Rows are ordered
    by text hash, then by a hash of the nullable id. Identical texts are therefore co-located, and
    are split across shards only when needed for balance. A shard's size deviates from the mean by
    at most the fraction `tolerance` or the size of the largest row, whichever is greater. Rows with
    the same id and text count as one large row but get distinct slots. Small inputs may leave some
    shards empty, and an empty DataFrame stays empty.

    Shards are sorted in enough key ranges to fill the session's shuffle partitions, so a low shard
    count does not limit parallelism. The result does not depend on the number of partitions.
    """
    if n_shards < 1 or row_overhead < 1 or tolerance < 0:
        raise ValueError(
            "n_shards and row_overhead must be positive, and tolerance not negative"
        )
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + row_overhead
    key_prefix = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text), _ID_BITS + 2), _ID_BITS
    )
    sort_key = key_prefix + F.shiftrightunsigned(F.xxhash64(id_col), 64 - _ID_BITS)
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with scratch_scope(spark):
        keys = materialize(docs.select(sort_key.alias("key"), size.alias("size")))
        lower_bounds, shard_ids, slot_offsets = _plan_ranges(
            keys, n_shards, n_tasks, tolerance
        )

    key_col = temp_column_name()
    size_col = temp_column_name()
    partition_col = temp_column_name()
    keyed_docs = docs.withColumns({key_col: sort_key, size_col: size})
    keyed_docs = keyed_docs.withColumn(
        partition_col, _floor_index(lower_bounds, F.col(key_col))
    )
    row_idx = (
        F.row_number().over(Window.partitionBy(partition_col).orderBy(key_col, id_col))
        - 1
    )
    output_cols = {
        "size": F.col(size_col),
        "shard": _numbers(shard_ids)[F.col(partition_col)].cast("int"),
        "slot": _numbers(slot_offsets)[F.col(partition_col)] + row_idx,
    }
    return (
        keyed_docs.repartitionById(len(lower_bounds), partition_col)
        .withColumns(output_cols)
        .drop(key_col, size_col, partition_col)
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet.

    The data is partitioned by shard (`shard=N`), and each file is sorted by slot.
    """
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _plan_ranges(
    keys: DataFrame, n_shards: int, n_tasks: int, tolerance: float
) -> tuple[list[int], list[int], list[int]]:
    """Return the lower bound, shard id and first slot of each sort task's key range."""
    *global_stats, max_row_size = keys.agg(*_bin_aggregates(), F.max("size")).first()
    if max_row_size is None:
        return [0], [0], [0]
    bins = [_HistogramBin(*global_stats)]
    bins, shard_splitters = _find_splitters(
        keys, bins, n_shards, tolerance, max_row_size
    )
    bins, task_splitters = _find_splitters(
        keys, bins, n_tasks if n_tasks > n_shards else 1, 0.5, max_row_size
    )

    lower_bounds = sorted({bins[0].low, *shard_splitters, *task_splitters})
    cumulative_rows = accumulate((b.n_rows for b in bins), initial=0)
    rank = dict(zip((b.low for b in bins), cumulative_rows))
    shard_ids = [bisect_right(shard_splitters, low) for low in lower_bounds]
    shard_starts = [bins[0].low, *shard_splitters]
    return (
        lower_bounds,
        shard_ids,
        [rank[low] - rank[shard_starts[i]] for low, i in zip(lower_bounds, shard_ids)],
    )


def _find_splitters(
    keys: DataFrame,
    bins: list[_HistogramBin],
    n_partitions: int,
    tolerance: float,
    max_row_size: int,
) -> tuple[list[_HistogramBin], list[int]]:
    """Refine the histogram until it splits evenly, then return its bins and the splitter keys."""
    mean_size = sum(b.n_bytes for b in bins) / n_partitions
    max_error = max(tolerance * mean_size, max_row_size) / 2
    while True:
        cumulative_bytes = list(accumulate((b.n_bytes for b in bins), initial=0))
        nearest_edges, bins_to_refine = [], set()
        for target in (i * mean_size for i in range(1, n_partitions)):
            idx = bisect_right(cumulative_bytes, target) - 1
            error, edge = min(
                (abs(cumulative_bytes[edge] - target), edge) for edge in (idx, idx + 1)
            )
            nearest_edges.append(edge)
            if error > max_error and bins[idx].low < bins[idx].high:
                bins_to_refine.add(bins[idx])
        if not bins_to_refine:
            return bins, [bins[edge].low for edge in nearest_edges if edge < len(bins)]
        bins = sorted(
            [
                *set(bins) - bins_to_refine,
                *_refine_histogram(keys, sorted(bins_to_refine)),
            ]
        )


def _refine_histogram(
    keys: DataFrame, bins: Sequence[_HistogramBin]
) -> list[_HistogramBin]:
    """Split each bin at evenly spaced probes and aggregate the sub-bins across all partitions."""
    lower_bounds = [b.low for b in bins]
    widths = [(b.high - b.low) // _PROBES_PER_BIN + 1 for b in bins]
    bin_idx, key = F.col("cell"), F.col("key")
    low = _numbers(lower_bounds)[bin_idx]
    high = _numbers([b.high for b in bins])[bin_idx]
    bin_stats = (
        keys.withColumn("cell", _floor_index(lower_bounds, key))
        .where(key.between(low, high))
        .groupBy("cell", F.call_function("div", key - low, _numbers(widths)[bin_idx]))
        .agg(*_bin_aggregates())
    )
    return [_HistogramBin(*row[2:]) for row in bin_stats.collect()]


def _bin_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), F.count("*")]


def _floor_index(bounds: Sequence[int], key: Column) -> Column:
    """Binary search for the index of the last bound <= `key`, returning 0 if there is none."""
    bounds_array = _numbers(bounds)
    steps = F.lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])

    def advance(idx: Column, step: Column) -> Column:
        return F.when(F.get(bounds_array, idx + step) <= key, idx + step).otherwise(idx)

    return F.aggregate(steps, F.lit(0), advance)


def _numbers(values: Sequence[int]) -> Column:
    """Build a constant array column, serialised as one string literal regardless of its length."""
    return F.split(F.lit(" ".join(map(str, values))), " ").cast("array<long>")

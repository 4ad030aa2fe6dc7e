"""Equi-joins that stay parallel when the join key is skewed.

In each function, `keys` maps a join column of `table` to the matching expression over `rows`.
"""

from collections.abc import Callable
from functools import cache, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import format_iso_millis, column, is_true
from tallyline.plans.sizing import estimated_bytes

# Each hash is 8 bytes, so `build_key_prefilter` broadcasts at most 16 MB of keys.
MAX_BROADCAST_HASHES = 2_000_000
SHORT_HISTORY_BYTES = 512 << 10


def lookup(
    rows: DataFrame,
    table: DataFrame,
    how: str = "left",
    *,
    nulls_match: bool = False,
    where: Column | None = None,
    **keys: format_iso_millis,
) -> DataFrame:
    """Join `rows` to a lookup `table` that has one row, or a small bounded number, per key.

    Spark broadcasts the table if it is small enough. Otherwise adaptive query execution splits
    skewed partitions, but only if both sides were shuffled for this join and no later step reuses
    that partitioning. An aggregate on the same key before or after the join would prevent this,
    so the join condition also includes a uniquely seeded hash of the key.
    """
    right_key_aliases = {name: f"_key_{name}" for name in keys}
    left_keys = [column(value) for value in keys.values()]
    seed = F.lit(uuid4().hex[:8])
    conditions = [
        F.xxhash64(seed, *left_keys) == F.xxhash64(seed, *right_key_aliases.values())
    ]
    for left_key, right_key in zip(left_keys, map(F.col, right_key_aliases.values())):
        conditions.append(
            left_key.eqNullSafe(right_key) if nulls_match else left_key == right_key
        )
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(right_key_aliases), conditions, how).drop(
        *right_key_aliases.values()
    )


def flag_present(
    rows: DataFrame, table: DataFrame, flag_col: str, **keys: format_iso_millis
) -> DataFrame:
    """Add a non-null boolean `flag_col` that is true if the row has any match in `table`."""
    distinct_keys = table.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup(rows, distinct_keys, **keys).withColumn(flag_col, is_true(flag_col))


def semi_join(
    rows: DataFrame,
    table: DataFrame,
    *,
    nulls_match: bool = False,
    **keys: format_iso_millis,
) -> DataFrame:
    """Return the rows whose join key exists in `table`."""
    return lookup(
        rows, table.select(*keys).distinct(), "semi", nulls_match=nulls_match, **keys
    )


def only_absent(
    rows: DataFrame,
    table: DataFrame,
    *,
    nulls_match: bool = False,
    **keys: format_iso_millis,
) -> DataFrame:
    """Return the rows whose join key does not exist in `table` (anti join)."""
    return lookup(
        rows, table.select(*keys).distinct(), "anti", nulls_match=nulls_match, **keys
    )


def same(*names: str) -> dict[str, str]:
    """Build the `keys` mapping for join columns that have the same name on both sides."""
    return {name: name for name in names}


def union_by_name(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def build_key_prefilter(
    batch: DataFrame, *keys: format_iso_millis, n_rows: int | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a prefilter that avoids shuffling a large history table to join it to a small batch.

    The filter broadcasts the batch's key hashes to the scan and keeps at least the rows whose
    `keys` occur in the batch. It is a no-op if the batch is too large to broadcast or the history
    is too small to benefit. The batch is read two extra times, so it should be materialized.
    Pass `n_rows`, if known, to skip the read that counts it.
    """
    get_batch_size = cache(lambda: batch.count() if n_rows is None else n_rows)

    def prefilter(history: DataFrame) -> DataFrame:
        if (
            estimated_bytes(history) < SHORT_HISTORY_BYTES
            or get_batch_size() > MAX_BROADCAST_HASHES
        ):
            return history
        key_hashes = F.broadcast(batch.select(F.xxhash64(*keys).alias("_wanted")))
        return history.join(key_hashes, F.xxhash64(*keys) == F.col("_wanted"), "semi")

    return prefilter

"""Exact top-k search by inner product, using distributed histogram selection.

Queries and candidates are scored in tiles of bounded size, so the full score matrix is never
materialized. Each pass aggregates a per-query histogram across all tiles and narrows the search to
the bin containing the k-th score. A final pass selects the candidates at or above that score.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.plans.lookups import union_by_name
from tallyline.plans.scratch import materialize

_BIN_BITS = 10
_N_BINS = 1 << _BIN_BITS
_SCORES_PER_CHUNK = 1 << 20
# Each pass replicates a candidate to at most this many tiles, which bounds the shuffle size.
_QUERY_BLOCKS_PER_WAVE = 8
_MAX_SCORE = 2.0**61


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return `floor(scale * x)` per component, or null if any component is null or non-finite."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(x * scale)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `(query_id, rank, candidate_id, score)`.

    Ids and components are integers (see `quantize`), so scores are exact. Ties are broken by the
    smaller candidate id. Rows with a null id, vector or component are dropped, and shorter vectors
    are zero-padded. Rows are deduplicated by id, keeping the smallest vector. The result is empty
    if either input is empty. Other columns are ignored. Raises `ValueError` if the vector norms
    are so large that a score might not fit in 62 bits.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = (
        _prepare_vectors(df, id_col, vector_col) for df in (queries, candidates)
    )
    (n_queries, max_query_norm), (n_candidates, max_candidate_norm) = (
        df.agg(F.count("*"), F.coalesce(F.max("norm"), F.lit(0.0))).first()
        for df in (queries, candidates)
    )
    if max_query_norm * max_candidate_norm >= _MAX_SCORE:
        raise ValueError(
            "the vectors are too long for exact scores; quantize them more coarsely"
        )

    # By the Cauchy-Schwarz inequality, the product of the norms bounds every absolute score.
    score_bound = F.ceil(F.col("norm") * max_candidate_norm * 1.001) + 1
    shift = F.greatest(F.length(F.bin(2 * score_bound)) - _BIN_BITS, F.lit(0))
    queries = queries.withColumns(
        {"low": -score_bound, "shift": shift, "settled": F.lit(False)}
    )
    n_blocks = max(math.ceil(n_queries / block_rows), 1)
    n_waves = math.ceil(n_blocks / _QUERY_BLOCKS_PER_WAVE)
    grid_shape = math.ceil(n_blocks / n_waves), max(
        math.ceil(n_candidates / block_rows), 1
    )

    def run_pass(wave_queries: DataFrame, func: Callable, schema: str) -> DataFrame:
        return _map_tiles(
            wave_queries,
            candidates,
            grid_shape,
            skip_own_id,
            partial(func, k=k),
            schema,
        )

    results = []
    for wave_idx in range(n_waves):
        wave_queries = queries.where(F.pmod(F.hash("id"), F.lit(n_waves)) == wave_idx)
        while not (pending_queries := wave_queries.where("NOT settled")).isEmpty():
            bin_counts = run_pass(
                pending_queries, _top_bins, "id long, bin long, n long"
            )
            wave_queries = materialize(
                _narrow_score_ranges(wave_queries, bin_counts, k)
            )
        results.append(
            run_pass(
                wave_queries,
                _select_top_candidates,
                "query_id long, candidate_id long, score long",
            )
        )
        if n_waves > 1:
            results[-1] = materialize(results[-1])
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "candidate_id"
    )
    ranked = union_by_name(*results).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "candidate_id", "score"
    )


def _prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(F.col(id_col).cast("long"), F.col(vector_col).cast("array<long>"))
    valid_df = (
        df.toDF("id", "vector")
        .dropna()
        .where(F.forall("vector", lambda x: x.isNotNull()))
    )
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    deduplicated = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated.withColumn("norm", norm))


def _narrow_score_ranges(
    queries: DataFrame, bin_counts: DataFrame, k: int
) -> DataFrame:
    """Narrow each query's score range to the bin containing its k-th score.

    A query is marked `settled` once that bin has width one, exactly k scores fall in or above it,
    or the query has fewer than k scores in total.
    """
    cumulative_window = Window.partitionBy("id").orderBy(F.desc("bin"))
    kth_bins = (
        bin_counts.groupBy("id", "bin")
        .agg(F.sum("n").alias("n"))
        .withColumn("reached", F.sum("n").over(cumulative_window))
        .where((F.col("reached") >= k) & (F.col("reached") - F.col("n") < k))
    )
    updates = {
        "low": F.expr("low + coalesce(shiftleft(bin, shift), 0)"),
        "shift": F.greatest(F.col("shift") - _BIN_BITS, F.lit(0)),
        "settled": F.col("bin").isNull()
        | (F.col("shift") == 0)
        | (F.col("reached") == k),
    }
    return (
        queries.join(kth_bins, "id", "left")
        .withColumns(updates)
        .select(*queries.columns)
    )


def _map_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    grid_shape: tuple[int, int],
    skip_own_id: bool,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Score every query block against every candidate block, and apply `func` to each chunk."""
    col_names = [field.split()[0] for field in schema.split(",")]

    def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        results = [np.zeros((len(col_names), 0), np.int64)]
        if len(query_block) and len(candidate_block):
            results += [
                np.stack(func(*chunk))
                for chunk in _score_tile(query_block, candidate_block, skip_own_id)
            ]
        return pa.table(list(np.concatenate(results, axis=1)), col_names)

    def group_by_tile(df: DataFrame, axis: int):
        block_id = F.pmod(F.xxhash64("id"), F.lit(grid_shape[axis])).cast("int")
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(grid_shape[1 - axis] - 1))
        )
        replicated = df.withColumn(f"block_{axis}", block_id).withColumn(
            f"block_{1 - axis}", other_block_ids
        )
        return replicated.groupBy("block_0", "block_1")

    return (
        group_by_tile(queries, 0)
        .cogroup(group_by_tile(candidates, 1))
        .applyInArrow(process_tile, schema)
    )


def _score_tile(
    queries: pa.Table, candidates: pa.Table, skip_own_id: bool
) -> Iterator[tuple]:
    """Yield chunks of (queries, ascending candidate ids, scores minus each query's `low`)."""
    candidates = candidates.sort_by("id")
    ids = candidates["id"].to_numpy()
    left = _to_matrix(queries)
    right = _to_matrix(candidates)
    n_dims = min(left.shape[1], right.shape[1])
    left = left[:, :n_dims]
    right = right[:, :n_dims].T
    # Matrix multiplication is much faster on doubles than on integers, and is exact below 2**53.
    if n_dims * int(abs(left).max(initial=0)) * int(abs(right).max(initial=0)) < 2**53:
        left = left.astype(float)
        right = right.astype(float)
    chunk_size = max(_SCORES_PER_CHUNK // max(len(ids), _N_BINS), 1)
    for offset in range(0, len(queries), chunk_size):
        chunk = queries.slice(offset, chunk_size)
        excess = (left[offset : offset + chunk_size] @ right).astype(np.int64)
        excess -= chunk["low"].to_numpy()[:, None]
        if skip_own_id:
            excess[chunk["id"].to_numpy()[:, None] == ids] = -1
        yield chunk, ids, excess


def _top_bins(queries: pa.Table, ids: np.ndarray, excess: np.ndarray, k: int) -> tuple:
    """Return a tile's bin counts down to its local k-th score, a lower bound on the global k-th."""
    bins = np.clip(excess >> queries["shift"].to_numpy()[:, None], -1, _N_BINS) + 1
    bins += (_N_BINS + 2) * np.arange(len(queries))[:, None]
    counts = np.bincount(bins.ravel(), minlength=(_N_BINS + 2) * len(queries))
    counts = counts.reshape(len(queries), -1)[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    query_idx, bin_idx = np.nonzero((counts > 0) & (counts_above < k))
    return queries["id"].to_numpy()[query_idx], bin_idx, counts[query_idx, bin_idx]


def _select_top_candidates(
    queries: pa.Table, ids: np.ndarray, excess: np.ndarray, k: int
) -> tuple:
    """Select candidates scoring above each query's `low`, plus the k smallest ids tied at `low`."""
    is_tied = excess == 0
    query_idx, candidate_idx = np.nonzero(
        (excess > 0) | is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= k)
    )
    scores = excess[query_idx, candidate_idx] + queries["low"].to_numpy()[query_idx]
    return queries["id"].to_numpy()[query_idx], ids[candidate_idx], scores


def _to_matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), lengths.max()), np.int64)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix

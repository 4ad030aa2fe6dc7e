"""Test histogram-based top-k selection against a full sort of all scores."""

import math
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyline.llm import jobs
from tallyline.llm.topk_search import quantize, top_k_search
from tallyline.sources.tables import table_path
from tests.builders import to_multiset, make_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def brute_force(queries, candidates, k: int, skip_own_id: bool = True) -> Counter:
    results = Counter()
    for query_id, query_vector in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query_vector, candidate_vector)), candidate_id)
            for candidate_id, candidate_vector in candidates
            if candidate_id != query_id or not skip_own_id
        )
        results.update(
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(scored[:k], 1)
        )
    return results


@pytest.mark.parametrize("largest", [1, 200, 2**28])
def test_matches_brute_force_with_ties_skew_and_many_tiles(spark, largest):
    rng = random.Random(largest)
    rows = [
        (n - 40, [rng.randint(-largest, largest) for _ in range(6)]) for n in range(300)
    ]
    rows += [(1000 + n, rows[0][1]) for n in range(150)]
    input_dfs = make_dataframe(spark, VECTORS_SCHEMA, rows[::9]), make_dataframe(
        spark, VECTORS_SCHEMA, rows
    )
    assert to_multiset(top_k_search(*input_dfs, k=5, block_rows=40)) == brute_force(
        rows[::9], rows, 5
    )


def test_processes_queries_in_multiple_batches(spark, monkeypatch):
    monkeypatch.setattr("tallyline.llm.topk_search._QUERY_BLOCKS_PER_WAVE", 2)
    rows = [(n, [n % 7 - 3, n % 5 - 2]) for n in range(40)]
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, rows)
    result_df = top_k_search(
        vectors_df, vectors_df, k=3, skip_own_id=False, block_rows=10
    )
    assert to_multiset(result_df) == brute_force(rows, rows, 3, skip_own_id=False)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [2, 3]), (2, []), (3, [-1]), (4, [1, 1, 9])]
    edge_case_rows = [(None, [5]), (5, None), (6, [1, None]), (1, [2, 3]), (1, [7, 7])]
    vectors_df = make_dataframe(
        spark,
        f"{VECTORS_SCHEMA}, score string, id string, low int",
        valid_rows + edge_case_rows,
    )
    assert to_multiset(top_k_search(vectors_df, vectors_df, k=5)) == brute_force(
        valid_rows, valid_rows, 5
    )
    assert top_k_search(vectors_df.limit(0), vectors_df, k=5).isEmpty()
    assert top_k_search(vectors_df, vectors_df.limit(0), k=5).isEmpty()


def test_rejects_vectors_whose_scores_would_overflow(spark):
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="too long"):
        top_k_search(vectors_df, vectors_df, k=1)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    inputs = [[0.999, -0.001, 0.5], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = make_dataframe(
        spark, "n int, v array<float>", list(enumerate(inputs))
    ).orderBy("n")
    actual = [row[0] for row in vectors_df.select(quantize(F.col("v"))).collect()]
    assert actual == [[255, -1, 128], [], None, None, None, None]


def test_job_matches_reference_sql(spark, folders):
    connection = duckdb.connect()
    connection.read_parquet(table_path(folders["small"], "embeddings")).create_view(
        "embeddings"
    )
    expected = connection.sql(jobs.NEAREST_VECTORS_SQL)
    result_df = jobs.nearest_vectors(spark, folders["small"])
    assert (result_df.columns, to_multiset(result_df)) == (
        expected.columns,
        Counter(expected.fetchall()),
    )

"""Tests that approximate aggregates stay within their stated error bounds."""

import shutil
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import combinations

import pytest

from tallyline.jobs import estimates
from tallyline.operators import sketches
from tests.builders import run_duckdb_query


@pytest.fixture(params=["medium", "odd"])
def folder(request, folders):
    return folders[request.param]


def test_distinct_payers(spark, folder):
    query = """
        SELECT coalesce(period, 'all'), coalesce(sold_by, 'all'), count(*), count(DISTINCT payer)
        FROM (SELECT strftime(created_at, '%Y-%m') period, {{channel}} sold_by, rtrim(tax_id) payer
            FROM staged WHERE tax_id IS NOT NULL AND created_at IS NOT NULL)
        GROUP BY CUBE (period, sold_by)
    """
    exact = sorted(run_duckdb_query(folder, query).fetchall())
    estimated = sorted(estimates.approx_distinct_payers(spark, folder).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(a[3] - b[3]) <= max(2, 0.05 * b[3]) for a, b in zip(estimated, exact)
    )


def test_amount_quantiles(spark, folder):
    query = """
        SELECT strftime(created_at, '%Y-%m'), {{is_recorded}}, amount FROM staged
        WHERE amount IS NOT NULL AND created_at IS NOT NULL ORDER BY amount
    """
    groups = defaultdict(list)
    for month, recorded, amount in run_duckdb_query(folder, query).fetchall():
        groups[month, recorded].append(amount)
    for row in estimates.approx_amount_quantiles(spark, folder).collect():
        amounts = groups.pop((row.created_month, row.recorded))
        n = len(amounts)
        tolerance = 0.002 * len(amounts) + 1
        assert row.n_rows == n
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
    assert not groups


def assert_frequency_estimates(estimated, exact_counts: dict[str, int], n_total: int):
    assert {payer for payer, n in exact_counts.items() if n >= 0.005 * n_total} <= {
        r[0] for r in estimated
    }
    for payer, n_rows, reported_total in estimated:
        assert reported_total == n_total and exact_counts[payer] >= 0.004 * n_total
        assert abs(n_rows - exact_counts[payer]) <= 0.001 * n_total


def test_frequent_payers(spark, folder):
    query = "SELECT rtrim(tax_id), count(*) FROM staged WHERE tax_id IS NOT NULL GROUP BY ALL"
    exact_counts = dict(run_duckdb_query(folder, query).fetchall())
    estimated = estimates.approx_frequent_payers(spark, folder).collect()
    assert_frequency_estimates(estimated, exact_counts, sum(exact_counts.values()))


def test_frequent_payers_when_cardinality_exceeds_sketch_capacity(spark):
    staged_df = spark.range(0, 400_000, 1, 8).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'at the limit' WHEN id % 400 = 1 THEN 'below'
        WHEN id % 4 = 2 THEN 'agency' ELSE string(id) END AS tax_id"""
    )
    exact_counts = {"at the limit": 2000, "below": 1000, "agency": 100_000}
    assert_frequency_estimates(
        sketches.find_frequent_payers(staged_df).collect(), exact_counts, 400_000
    )


def assert_overlap_estimates(estimated, ids_by_table: dict[str, set]):
    assert [row[:2] for row in estimated] == list(combinations(sorted(ids_by_table), 2))
    for row in estimated:
        a = ids_by_table[row.table_a]
        b = ids_by_table[row.table_b]
        assert (row.n_a, row.n_b) == pytest.approx((len(a), len(b)), rel=0.03, abs=2)
        assert abs(row.n_common - len(a & b)) <= max(2, 0.02 * len(a | b))
        assert 0 <= row.n_common <= min(row.n_a, row.n_b)


@pytest.mark.parametrize("data", ["medium", "odd", "empty"])
def test_source_overlap(spark, folders, data):
    def get_distinct_ids(table: str, column: str = "payment_id") -> set:
        query = f"SELECT rtrim({column}) AS key FROM {table} WHERE key <> ''"
        return set(run_duckdb_query(folders[data], query).fetchall())

    ids_by_table = {
        table: get_distinct_ids(table)
        for table in ("staged", "ledger", "clinic_ledger")
    }
    ids_by_table["payments"] = get_distinct_ids("payments", "id")
    assert_overlap_estimates(
        estimates.approx_source_overlap(spark, folders[data]).collect(), ids_by_table
    )


def test_source_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    id_ranges = {"a": (0, 400_000), "b": (300_000, 900_000), "c": (10, 20)}
    id_expr = "string(id) AS payment_id"
    tables = {
        name: spark.range(*bounds).selectExpr(id_expr)
        for name, bounds in id_ranges.items()
    }
    ids_by_table = {name: set(range(*bounds)) for name, bounds in id_ranges.items()}
    assert_overlap_estimates(
        sketches.estimate_source_overlap(tables).collect(), ids_by_table
    )

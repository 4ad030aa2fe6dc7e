"""Closest-first pairing is equivalent to brute-force greedy matching over all candidate pairs."""

import random
from bisect import bisect
from collections import Counter
from datetime import timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest

from tallyline.jobs.reconciliation import posting_warnings
from tallyline.jobs.repairs import pair_loose_entries
from tallyline.operators import pairing
from tests.builders import CREATED_AT, to_multiset, make_dataframe, run_duckdb_query


def match_greedily(candidates) -> list[tuple[int, int, int]]:
    """Accept each `(gap, entry, item)` in sorted order if neither side is already matched."""
    matched_entries = set()
    matched_items = set()
    pairs = []
    for gap, entry, item in sorted(candidates):
        if entry not in matched_entries and item not in matched_items:
            matched_entries.add(entry)
            matched_items.add(item)
            pairs.append((entry, item, gap))
    return pairs


def compute_expected_pairs(folder: str) -> Counter:
    candidates = run_duckdb_query(
        folder, "SELECT gap, ledger_id, row_id FROM {{possible_pairs}}"
    ).fetchall()
    return Counter(
        (entry, item, gap // 1000) for entry, item, gap in match_greedily(candidates)
    )


def enumerate_candidate_pairs(rows, max_gap: int) -> list[tuple[int, int, int]]:
    """Return every `(gap, entry, item)` within `max_gap` for one group's `(timestamp, is_entry, id)` rows."""
    items = sorted(
        (created_at, item) for created_at, is_entry, item in rows if not is_entry
    )

    def lower_bound(timestamp: int) -> int:
        return bisect(items, (timestamp,))

    return [
        (abs(paid_at - created_at), entry, item)
        for paid_at, is_entry, entry in rows
        if is_entry
        for created_at, item in items[
            lower_bound(paid_at - max_gap) : lower_bound(paid_at + max_gap + 1)
        ]
    ]


def assert_pairing_matches_brute_force(spark, groups, max_gap: int, slice_rows: int):
    """Pair groups of `(second, is_entry, id)` rows on Spark, and compare with brute force."""

    def make_input_df(is_ledger: bool, id_col: str, time_col: str):
        values = [
            (row_id, str(payer), Decimal(1), CREATED_AT + timedelta(seconds=second))
            for payer, rows in enumerate(groups)
            for second, is_entry, row_id in rows
            if is_entry == is_ledger
        ]
        schema = f"{id_col} long, tax_id string, amount decimal(10,2), {time_col} timestamp_ntz"
        return make_dataframe(spark, schema, values)

    input_dfs = make_input_df(True, "ledger_id", "paid_at"), make_input_df(
        False, "row_id", "created_at"
    )
    pairs_df = pairing.pair_closest_first(
        *input_dfs, timedelta(seconds=max_gap), slice_rows
    )
    expected_pairs = (
        pair
        for rows in groups
        for pair in match_greedily(enumerate_candidate_pairs(rows, max_gap))
    )
    assert to_multiset(pairs_df) == Counter(
        (entry, item, gap * 1000) for entry, item, gap in expected_pairs
    )


def generate_group_with_ties(
    rng: random.Random, first_id: int
) -> list[tuple[int, bool, int]]:
    ids = rng.sample(range(first_id, first_id + 100), rng.randrange(20))
    time_span = rng.choice([4, 8, 20])
    return sorted(
        (rng.randrange(time_span), rng.random() < 0.5, row_id) for row_id in ids
    )


def test_single_group_with_ties_matches_brute_force():
    rng = random.Random(11)
    for _ in range(2000):
        rows = generate_group_with_ties(rng, 0)
        max_gap = rng.randrange(8)
        assert pairing.pair_sorted(rows, max_gap) == (
            match_greedily(enumerate_candidate_pairs(rows, max_gap)),
            [],
        )


def test_slice_pairing_is_consistent_with_full_group_pairing():
    def get_first_timestamp_per_side(rows) -> tuple:
        return tuple(
            next(
                (timestamp for timestamp, is_entry, _ in rows if is_entry == side), None
            )
            for side in (0, 1)
        )

    rng = random.Random(10)
    for _ in range(20_000):
        rows, max_gap = generate_group_with_ties(rng, 0), rng.randrange(12)
        start, stop = sorted(rng.choices(range(len(rows) + 1), k=2))
        neighbor_timestamps = get_first_timestamp_per_side(
            rows[:start][::-1]
        ), get_first_timestamp_per_side(rows[stop:])
        pairs, unresolved = pairing.pair_sorted(
            rows[start:stop], max_gap, *neighbor_timestamps
        )
        remaining_rows = [
            *rows[:start],
            *(row for row in rows if row[1:] in unresolved),
            *rows[stop:],
        ]
        pairs += match_greedily(enumerate_candidate_pairs(remaining_rows, max_gap))
        assert sorted(pairs) == sorted(
            match_greedily(enumerate_candidate_pairs(rows, max_gap))
        )


@pytest.mark.parametrize("slice_rows", [1, 8])
def test_groups_spanning_many_slices_match_brute_force(spark, slice_rows):
    rng = random.Random(12)
    assert_pairing_matches_brute_force(
        spark,
        [generate_group_with_ties(rng, 100 * n) for n in range(1000)],
        6,
        slice_rows,
    )


def test_evenly_alternating_chain_takes_at_most_one_pass_per_slice(spark, monkeypatch):
    ascending_id_rows = [(n, n % 2 == 0, n) for n in range(10_000)]
    descending_id_rows = [(n, n % 2 == 0, -1 - n) for n in range(10_000)]
    cut_spy = Mock(wraps=pairing._cut)
    monkeypatch.setattr(pairing, "_cut", cut_spy)
    assert_pairing_matches_brute_force(
        spark, [ascending_id_rows, descending_id_rows], 20, slice_rows=1250
    )
    assert cut_spy.call_count <= 10_000 / 1250


def test_hourly_ties_and_separated_clusters_converge_in_few_passes(spark, monkeypatch):
    rng = random.Random(13)
    hourly_ties = [(3600 * rng.randrange(6), True, n) for n in range(900)]
    hourly_ties += [(rng.randrange(6 * 3600), False, n) for n in range(900)]
    separated_clusters = [
        (n + 5000 * side, bool(side), 1000 + n) for n in range(500) for side in (0, 1)
    ]
    cut_spy = Mock(wraps=pairing._cut)
    monkeypatch.setattr(pairing, "_cut", cut_spy)
    assert_pairing_matches_brute_force(
        spark, [hourly_ties, separated_clusters], 48 * 3600, slice_rows=100
    )
    assert 1 <= cut_spy.call_count <= 4


@pytest.mark.parametrize("data", ["medium", "odd"])
def test_job_matches_brute_force(spark, folders, data):
    assert to_multiset(
        pair_loose_entries(spark, folders[data])
    ) == compute_expected_pairs(folders[data])

"""Tests for ledger entry candidate generation: correctness, shuffle volume and skew handling."""

import math
import random
import re
from collections import Counter
from decimal import Decimal

import pytest

from tallyline.learning import entry_matching
from tests.builders import to_multiset, make_dataframe

MATCH_COLUMNS_SCHEMA = "pool long, tax_id string, amount decimal(19,4), at long"
FACTORS = (0.25, 0.5, 0.95, 1.0)
HOUR_MICROS = 3_600_000_000
LARGE_GAP_MICROS = 730 * 24 * HOUR_MICROS


def find_candidates(spark, entries, items):
    return entry_matching._generate_candidates(
        make_dataframe(spark, f"ledger_id long, {MATCH_COLUMNS_SCHEMA}", entries),
        make_dataframe(spark, f"row_id long, {MATCH_COLUMNS_SCHEMA}", items),
        FACTORS,
    )


def brute_force(entries, items) -> Counter:
    def build_blocking_keys(payer, amount, factors) -> list[tuple]:
        amount_buckets = (
            round(1000 * math.log(float(amount) / f)) if amount else None
            for f in factors
        )
        return [
            (payer, amount),
            *((payer, bucket) for bucket in amount_buckets),
            (payer,),
            (amount,),
        ]

    def bucket_duration(micros: int) -> float:
        return round(math.log1p(micros / HOUR_MICROS) * 2) / 2

    def iter_candidates(entry_ts, block):
        for undated_matches in [r for t, r in block if t is None], [
            r for _, r in block if entry_ts is None
        ]:
            if undated_matches:
                yield min(undated_matches), True, bucket_duration(
                    LARGE_GAP_MICROS
                ), round(math.log2(len(undated_matches))), 0
        dated = sorted(item for item in block if None not in (item[0], entry_ts))
        neighbors = [x for x in dated if x[0] < entry_ts][-1:] + [
            x for x in dated if x[0] >= entry_ts
        ][:1]
        if neighbors:
            gap, row_id = min((abs(ts - entry_ts), row_id) for ts, row_id in neighbors)
            neighbor_span = (
                neighbors[1][0] - neighbors[0][0]
                if len(neighbors) == 2
                else LARGE_GAP_MICROS
            )
            yield row_id, False, bucket_duration(neighbor_span), 0, gap

    keyed_items = [
        (item, build_blocking_keys(*item[2:4], [1.0] * len(FACTORS))) for item in items
    ]
    best_by_pair = {}
    for ledger_id, pool, payer, amount, entry_ts in entries:
        for key_index, key in enumerate(build_blocking_keys(payer, amount, FACTORS)):
            block = [
                (i[4], i[0])
                for i, item_keys in keyed_items
                if i[1] == pool and item_keys[key_index] == key
            ]
            for row_id, *features in iter_candidates(
                entry_ts, [] if None in key else block
            ):
                candidate = (key_index, *features)
                best_by_pair[ledger_id, row_id] = min(
                    candidate, best_by_pair.get((ledger_id, row_id), candidate)
                )
    return Counter(pair + candidate for pair, candidate in best_by_pair.items())


@pytest.mark.parametrize("slice_rows", [1, 7, 25_000])
def test_candidates_match_brute_force_for_any_slice_size(
    spark, monkeypatch, slice_rows
):
    monkeypatch.setattr(entry_matching, "_SLICE_ROWS", slice_rows)
    rng = random.Random(4)

    def make_random_row(row_id: int) -> tuple:
        payer = rng.choice(["agency", "agency", "", None, str(rng.randrange(30))])
        amount = rng.choice(
            [None, *map(Decimal, (0, 10, 20, 40, rng.randrange(1, 60)))]
        )
        ts = rng.choice(
            [None, 0, 0, *(HOUR_MICROS * rng.randrange(-60, 60) for _ in range(6))]
        )
        return row_id, rng.randrange(2), payer, amount, ts

    entries, items = ([make_random_row(n) for n in range(-200, 200)] for _ in range(2))
    columns = "ledger_id row_id clue timeless room_band crowd_band gap".split()
    assert to_multiset(find_candidates(spark, entries, items), *columns) == brute_force(
        entries, items
    )


def test_rows_are_not_shuffled_once_per_blocking_key(spark, capsys):
    rows = [(n, 0, str(n), Decimal(100 + n), n * HOUR_MICROS) for n in range(400)]
    candidates_df = find_candidates(spark, rows, rows)
    assert sorted(row[:2] for row in candidates_df.collect()) == [
        (n, n) for n in range(400)
    ]
    candidates_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    # Each entry, item and candidate is shuffled twice: by payer and by amount.
    assert 0 < sum(map(float, shuffle_row_counts)) <= 6 * len(rows)


def test_skewed_key_with_identical_timestamps_is_balanced_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(entry_matching, "_SLICE_ROWS", 50)
    ids = [pair for n in range(2000) for pair in ((n, None), (None, n))]
    skewed_rows = [(*pair, 0, "agency", Decimal(10), 0) for pair in ids]
    skewed_df = make_dataframe(
        spark, f"ledger_id long, row_id long, {MATCH_COLUMNS_SCHEMA}", skewed_rows
    )
    rows_per_task = to_multiset(
        entry_matching._assign_partitions(skewed_df, n_tasks=8), "task"
    )
    assert (
        len(rows_per_task) == 8
        and max(rows_per_task.values()) <= 2 * rows_per_task.total() / 8
    )

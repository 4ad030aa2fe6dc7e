"""Greedy one-to-one pairing of ledger entries that lack a payment id with open items.

The result is equivalent to sorting all candidate pairs by time gap, entry and item, and keeping
each pair whose sides are both still unmatched. Two properties avoid enumerating the candidates:
entries or items with the same timestamp form a tie group that is consumed in id order, and the
closest unmatched pair always comes from two tie groups that are adjacent in time.

Each timeline is split into slices of bounded size. A task emits the pairs that can be resolved
within its slice and defers rows that depend on a neighbouring slice to the next pass.
"""

import heapq
import math
from collections import deque
from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyline.functions.clock import duration_micros, micros_to_millis
from tallyline.operators.loose_entries import TOLERANCE, to_timeline
from tallyline.operators.pairing_crowds import (
    PAIR_COLUMNS,
    run_distributed_pairing_pass,
)
from tallyline.plans.lookups import lookup, union_by_name
from tallyline.plans.ordering import next_non_null, previous_non_null, scan, sum_before
from tallyline.plans.scratch import materialize

SLICE_ROWS = 100_000

_SORT_COLUMNS = ["at", "is_entry", "id"]
_NEIGHBOUR_COLUMNS = ["item_before", "entry_before", "item_after", "entry_after"]

# Timestamps of the nearest item and the nearest entry beyond a slice boundary, if any.
NeighbourTimes = tuple[int | None, int | None]


def pair_closest_first(
    entries: DataFrame,
    items: DataFrame,
    tolerance: timedelta = TOLERANCE,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return `(ledger_id, row_id, gap_ms)` pairs of entries and items with equal payer and amount."""
    rows = union_by_name(
        to_timeline(entries, "ledger_id", "paid_at").withColumn(
            "is_entry", F.lit(True)
        ),
        to_timeline(items, "row_id", "created_at").withColumn("is_entry", F.lit(False)),
    )
    keyed_rows = rows.withColumn("line", F.concat_ws(" ", "amount", "tax_id"))
    pairs = pair_within_groups(keyed_rows, duration_micros(tolerance), slice_rows)
    return pairs.select("ledger_id", "row_id", micros_to_millis("gap").alias("gap_ms"))


def pair_within_groups(
    rows: DataFrame, max_gap: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Pair `(line, at, is_entry, id)` rows within each `line` as `(ledger_id, row_id, gap)`.

    Even a chain in which each pair depends on the previous one needs only one pass per slice.
    """
    unmatched = rows.select("line", *_SORT_COLUMNS)
    pairs = []
    while True:
        unmatched = materialize(unmatched)
        group_sizes = materialize(
            unmatched.groupBy("line")
            .agg(F.count("*").alias("size"), F.count_if("is_entry").alias("n_entries"))
            .where("n_entries BETWEEN 1 AND size - 1")
            .select(
                "line", "size", F.ceil(F.col("size") / slice_rows).alias("n_slices")
            )
        )
        # A group that fits in one slice needs no ranking and leaves no unresolved rows.
        single_slice_rows = lookup(
            unmatched, group_sizes.where("n_slices = 1"), "semi", line="line"
        )
        null_slice_columns = dict.fromkeys(
            ["slice", *_NEIGHBOUR_COLUMNS], F.lit(None).cast("long")
        )
        pairs.append(
            _pair_slices(single_slice_rows.withColumns(null_slice_columns), max_gap)
        )
        if (large_groups := group_sizes.where("n_slices > 1")).isEmpty():
            return union_by_name(*pairs).select(PAIR_COLUMNS)

        sliced = _cut(lookup(unmatched, large_groups, "inner", line="line"))
        slice_results = materialize(_pair_slices(sliced, max_gap))
        pairs.append(slice_results.where("gap IS NOT NULL"))
        unresolved = slice_results.where("gap IS NULL").selectExpr(
            "line", "row_id IS NULL AS is_entry", "coalesce(ledger_id, row_id) AS id"
        )
        unmatched = unmatched.join(unresolved, unresolved.columns, "semi")
        if pairs[-1].count() <= slice_rows // 8:
            confirmed_pairs, unmatched = run_distributed_pairing_pass(
                unmatched, max_gap
            )
            pairs.append(confirmed_pairs)


def _cut(rows: DataFrame) -> DataFrame:
    """Add each row's `slice` and the timestamps of the previous and next item and entry."""
    item_at, entry_at = (
        F.when(F.col("is_entry") == side, F.col("at")) for side in (False, True)
    )
    folds = (
        previous_non_null(item_at),
        previous_non_null(entry_at),
        next_non_null(item_at),
        next_non_null(entry_at),
    )
    ranked = scan(
        rows,
        ["line"],
        _SORT_COLUMNS,
        rank=sum_before(F.lit(1)),
        **dict(zip(_NEIGHBOUR_COLUMNS, folds)),
    )
    return ranked.withColumn(
        "slice", F.floor(F.col("rank") / F.col("size") * F.col("n_slices"))
    )


def _pair_slices(rows: DataFrame, max_gap: int) -> DataFrame:
    """Pair rows within each slice. Unresolved rows are emitted with a null counterpart and gap."""

    def pair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        buffer: list[tuple] = []
        for (group_key, _), group in groupby(records, key=lambda row: row[:2]):
            slice_records = list(group)
            earlier = slice_records[0][-4:-2]
            later = slice_records[-1][-2:]
            pairs, unresolved = pair_sorted(
                (row[2:-4] for row in slice_records), max_gap, earlier, later
            )
            partial_pairs = (
                (id, None, None) if is_entry else (None, id, None)
                for is_entry, id in unresolved
            )
            buffer += ((group_key, *pair) for pair in chain(pairs, partial_pairs))
            if len(buffer) >= 10_000:
                yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)
                buffer = []
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=arrow_schema)

    output_schema = rows.select(
        "line", *(F.lit(None).cast("long").alias(n) for n in PAIR_COLUMNS)
    ).schema
    arrow_schema = to_arrow_schema(output_schema)
    sort_columns = ["line", "slice", *_SORT_COLUMNS]
    partitioned = rows.select(*sort_columns, *_NEIGHBOUR_COLUMNS).repartition(
        "line", "slice"
    )
    return partitioned.sortWithinPartitions(sort_columns).mapInArrow(
        pair_partition, output_schema
    )


def pair_sorted(
    rows: Iterable[tuple[int, bool, int]],
    max_gap: int,
    earlier: NeighbourTimes = (None, None),
    later: NeighbourTimes = (None, None),
) -> tuple[list[tuple[int, int, int]], list[tuple[bool, int]]]:
    """Pair a slice's sorted `(at, is_entry, id)` rows where other slices cannot affect the result.

    Return the pairs as `(ledger_id, row_id, gap)` and the unresolved rows as `(is_entry, id)`. A tie
    group whose best candidate lies beyond a slice boundary is unresolved, and is then treated as
    lying beyond that boundary itself.
    """
    tie_groups = {
        index: (at, is_entry, deque(row[2] for row in group))
        for index, ((at, is_entry), group) in enumerate(
            groupby(rows, key=lambda row: row[:2])
        )
    }
    boundaries = {
        index: [None if at is None else (at, -math.inf) for at in times]
        for index, times in ((-1, earlier), (len(tie_groups), later))
    }
    next_index = {index: index + 1 for index in range(-1, len(tie_groups))}
    prev_index = {index + 1: index for index in next_index}
    pairs, unresolved = [], []

    def peek(index: int, is_entry: bool) -> tuple | None:
        if index in boundaries:
            return boundaries[index][is_entry]
        at, side, ids = tie_groups[index]
        return (at, ids[0]) if side == is_entry else None

    def find_candidate(left: int | None) -> tuple | None:
        """Return the best pair between a tie group or boundary and the next remaining one."""
        if left not in next_index or (
            left in boundaries and next_index[left] in boundaries
        ):
            return None
        for entry_index, item_index in (left, next_index[left]), (
            next_index[left],
            left,
        ):
            entry = peek(entry_index, True)
            item = peek(item_index, False)
            if entry and item and abs(entry[0] - item[0]) <= max_gap:
                return abs(entry[0] - item[0]), entry[1], item[1], left
        return None

    def unlink(index: int) -> None:
        left = prev_index.pop(index)
        right = next_index.pop(index)
        next_index[left], prev_index[right] = right, left

    def defer_group(index: int, boundary: int) -> None:
        at, is_entry, ids = tie_groups[index]
        boundaries[boundary][is_entry] = at, ids[0]
        unresolved.extend((is_entry, id) for id in ids)
        unlink(index)

    # If a tie group spans the slice boundary, its smaller ids are in the previous slice.
    if tie_groups and earlier[tie_groups[0][1]] == tie_groups[0][0]:
        defer_group(0, -1)
        boundaries[-1][tie_groups[0][1]] = tie_groups[0][0], -math.inf

    heap = sorted(filter(None, map(find_candidate, next_index)))
    while heap:
        gap, entry_id, item_id, left = best = heapq.heappop(heap)
        if best != find_candidate(left):
            continue
        affected_indices = (prev_index.get(left), left, right := next_index[left])
        if left in boundaries or right in boundaries:
            defer_group(*((right, left) if left in boundaries else (left, right)))
        else:
            pairs.append((entry_id, item_id, gap))
            for index in (left, right):
                tie_groups[index][2].popleft()
                if not tie_groups[index][2]:
                    unlink(index)
        for candidate in filter(None, map(find_candidate, affected_indices)):
            heapq.heappush(heap, candidate)
    return pairs, unresolved

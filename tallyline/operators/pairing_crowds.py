"""Distributed closest-first pairing for skewed groups that do not fit in one slice.

A large tie group, or a long run of entries next to a long run of items, can be paired by rank.
Ranks are computed across the cluster, so such a group takes one pass regardless of its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import is_true
from tallyline.plans.lookups import lookup, same, union_by_name
from tallyline.plans.ordering import (
    next_non_null,
    max_before,
    previous_non_null,
    scan,
    sum_before,
)
from tallyline.plans.scratch import materialize

PAIR_COLUMNS = ["ledger_id", "row_id", "gap"]

_TIE_GROUP_KEYS = ["line", "at", "is_entry"]


def run_distributed_pairing_pass(
    unmatched: DataFrame, max_gap: int
) -> tuple[DataFrame, DataFrame]:
    """Run one distributed pass and return the confirmed pairs and the rows that may still match."""
    ranked = scan(unmatched, _TIE_GROUP_KEYS, ["id"], rank=sum_before(F.lit(1)))
    targets = _find_nearest_targets(ranked.where("rank = 0")).where(
        F.col("gap") <= max_gap
    )
    queued = materialize(
        _rank_by_target(lookup(ranked, targets, "inner", **same(*_TIE_GROUP_KEYS)))
    )
    pairs = materialize(
        union_by_name(
            _pair_around_tie_groups(queued), _pair_opposing_queues(queued, max_gap)
        ).distinct()
    )
    matched = pairs.selectExpr(
        "line", "stack(2, true, ledger_id, false, row_id) AS (is_entry, id)"
    )
    return pairs, queued.join(matched, matched.columns, "anti").select(
        *unmatched.columns
    )


def _find_nearest_targets(group_heads: DataFrame) -> DataFrame:
    """Find each tie group's target, the nearest tie group of the opposite side (entry or item).

    `target_at`, `gap` and `forward` are the target's timestamp, distance and direction. `behind` is
    the best candidate in the other direction, and `spacing` is the distance to the nearest tie
    group of the same side.
    """
    is_entry = F.col("is_entry")
    head = F.struct("id", "at")
    sides = {"entry": F.when(is_entry, head), "item": F.when(~is_entry, head)}
    with_neighbours = scan(
        group_heads,
        ["line"],
        ["at", "is_entry"],
        **{
            f"earlier_{side}": previous_non_null(value) for side, value in sides.items()
        },
        **{f"later_{side}": next_non_null(value) for side, value in sides.items()},
    )

    def find_nearest(direction: str, use_entries: Column) -> Column:
        neighbour = F.when(use_entries, F.col(f"{direction}_entry")).otherwise(
            F.col(f"{direction}_item")
        )
        return F.when(
            neighbour.isNotNull(),
            _candidate_sort_key(F.abs(neighbour["at"] - F.col("at")), neighbour["id"]),
        )

    earlier = find_nearest("earlier", ~is_entry)
    later = find_nearest("later", ~is_entry)
    gap = F.least(earlier, later)["gap"]
    forward = earlier.isNull() | is_true(later < earlier)
    return with_neighbours.select(
        *_TIE_GROUP_KEYS,
        gap.alias("gap"),
        forward.alias("forward"),
        (F.col("at") + F.when(forward, gap).otherwise(-gap)).alias("target_at"),
        F.when(forward, earlier).otherwise(later).alias("behind"),
        F.least(find_nearest("earlier", is_entry), find_nearest("later", is_entry))[
            "gap"
        ].alias("spacing"),
    )


def _rank_by_target(rows: DataFrame) -> DataFrame:
    """Rank the rows that share a target into a queue, nearest first.

    `turn` is the zero-based rank in the queue. `depth` is the rank among rows with the same
    direction, and `front_at` is the timestamp of the first of those rows.
    """
    at = F.col("at")
    forward = F.col("forward")
    queue_rank = F.col("turn")
    queued = scan(
        rows,
        ["line", "is_entry", "target_at"],
        ["gap", "id"],
        turn=sum_before(F.lit(1)),
        n_forward=sum_before(forward.cast("int")),
        latest=max_before(F.when(forward, at)),
        minus_earliest=max_before(F.when(~forward, -at)),
    )
    depth = F.when(forward, F.col("n_forward")).otherwise(
        queue_rank - F.col("n_forward")
    )
    front_at = F.when(forward, F.greatest(at, "latest")).otherwise(
        -F.greatest(-at, "minus_earliest")
    )
    return queued.select(
        *rows.columns, queue_rank, depth.alias("depth"), front_at.alias("front_at")
    )


def _pair_around_tie_groups(queued: DataFrame) -> DataFrame:
    """Pair each tie group with its queue by rank, for gaps under half the group's `spacing`."""
    targets = queued.select(
        *_TIE_GROUP_KEYS, "rank", "spacing", F.col("id").alias("host")
    )
    candidates = queued.selectExpr(
        "line",
        "NOT is_entry AS is_entry",
        "target_at AS at",
        "turn AS rank",
        "gap",
        "id",
    )
    return (
        targets.join(candidates, [*_TIE_GROUP_KEYS, "rank"])
        .where("spacing IS NULL OR 2 * gap < spacing")
        .selectExpr("line", "if(is_entry, host, id)", "if(is_entry, id, host)", "gap")
        .toDF("line", *PAIR_COLUMNS)
    )


def _pair_opposing_queues(queued: DataFrame, max_gap: int) -> DataFrame:
    """Pair queues that target each other by `depth`, until a row has a better candidate `behind`."""

    def select_side(
        is_entry: bool, name: str, front_alias: str, target_alias: str
    ) -> DataFrame:
        return queued.where(F.col("is_entry") == is_entry).select(
            "line",
            "depth",
            F.col("front_at").alias(front_alias),
            F.col("target_at").alias(target_alias),
            F.struct("id", "at", "behind").alias(name),
        )

    gap = F.abs(F.col("entry.at") - F.col("item.at"))
    return (
        select_side(True, "entry", "paid", "created")
        .join(
            select_side(False, "item", "created", "paid"),
            ["line", "depth", "paid", "created"],
        )
        .where(gap <= max_gap)
        .where(
            ~is_true(F.col("entry.behind") < _candidate_sort_key(gap, F.col("item.id")))
        )
        .where(
            ~is_true(F.col("item.behind") < _candidate_sort_key(gap, F.col("entry.id")))
        )
        .select("line", "entry.id", "item.id", gap)
        .toDF("line", *PAIR_COLUMNS)
    )


def _candidate_sort_key(gap: Column, candidate_id: Column) -> Column:
    """Build a sort key that orders match candidates by gap, then by id."""
    return F.struct(gap.alias("gap"), candidate_id.alias("id"))

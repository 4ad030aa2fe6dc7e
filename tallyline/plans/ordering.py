"""Skew-resistant row numbers, running totals and lag/lead values.

A plain window sends each group to a single task. Here the rows are range-partitioned on both the
group and sort keys, so a skewed group spreads over many partitions, called slices. Windows run
within each slice, and a small carryover table supplies the aggregates of the group's other slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyline.functions.columns import format_iso_millis, column
from tallyline.plans.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the rows of a group that precede, or follow, the current row."""

    fold: Literal["sum", "max", "nearest"]
    value: Column
    backward: bool = False

    def of_slice(self) -> Column:
        """Return the aggregate expression for a whole slice."""
        if self.fold == "nearest":
            agg_func = F.min_by if self.backward else F.max_by
            return agg_func(self.value, F.when(self.value.isNotNull(), F.col("_place")))
        return F.sum(self.value) if self.fold == "sum" else F.max(self.value)

    def over(self, value: Column, window: WindowSpec, position: str) -> Column:
        """Aggregate `value` over the rows of `window` before the current row in scan order."""
        sort_order = F.desc(position) if self.backward else F.asc(position)
        frame = window.orderBy(sort_order).rowsBetween(Window.unboundedPreceding, -1)
        if self.fold == "nearest":
            return F.last(value, ignorenulls=True).over(frame)
        return (F.sum(value) if self.fold == "sum" else F.max(value)).over(frame)

    def combine(self, local_agg: Column, carryover: Column) -> Column:
        """Merge the slice-local aggregate with the carryover from previously scanned slices."""
        if self.fold == "nearest":
            return F.coalesce(local_agg, carryover)
        if self.fold == "sum":
            return F.coalesce(local_agg, F.lit(0)) + F.coalesce(carryover, F.lit(0))
        return F.greatest(local_agg, carryover)


def sum_before(value: format_iso_millis) -> RunningAggregate:
    """Sum `value` over the group's preceding rows, or return 0 if there are none."""
    return RunningAggregate("sum", column(value))


def sum_after(value: format_iso_millis) -> RunningAggregate:
    """Sum `value` over the group's following rows, or return 0 if there are none."""
    return RunningAggregate("sum", column(value), backward=True)


def max_before(value: format_iso_millis) -> RunningAggregate:
    """Take the maximum `value` over the group's preceding rows."""
    return RunningAggregate("max", column(value))


def previous_non_null(value: format_iso_millis) -> RunningAggregate:
    """Take the last non-null `value` among the group's preceding rows."""
    return RunningAggregate("nearest", column(value))


def next_non_null(value: format_iso_millis) -> RunningAggregate:
    """Take the first non-null `value` among the group's following rows."""
    return RunningAggregate("nearest", column(value), backward=True)


def scan(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[format_iso_millis],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running `aggregates` per group. `order_by` must be unique within each group."""
    sliced, n_slices = _sort_into_slices(df, [*group_by, *order_by])
    partitioned = sliced.repartitionById(n_slices, "_slice")
    return _add_running_aggregates(
        partitioned,
        _filter_boundary_groups(sliced, n_slices, group_by),
        group_by,
        aggregates,
    ).drop("_slice", "_place")


def scan_changes(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[format_iso_millis],
    value_col: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Keep the first row of each run of equal `value_col` values and `scan` them, in one sort.

    The comparison is null-safe.
    """
    sliced, n_slices = _sort_into_slices(df, [*group_by, *order_by])
    boundary_groups = _filter_boundary_groups(sliced, n_slices, group_by)
    current_value = F.struct(value_col)

    def filter_changes(subset: DataFrame) -> DataFrame:
        partitioned = subset.repartitionById(n_slices, "_slice")
        with_previous = _add_running_aggregates(
            partitioned,
            boundary_groups,
            group_by,
            {"_before": previous_non_null(current_value)},
        )
        return with_previous.where(~current_value.eqNullSafe(F.col("_before"))).drop(
            "_before"
        )

    return _add_running_aggregates(
        filter_changes(sliced), filter_changes(boundary_groups), group_by, aggregates
    ).drop("_slice", "_place")


def number_rows(
    df: DataFrame, order_by: Sequence[format_iso_millis], name: str
) -> DataFrame:
    """Add a global row number starting at 1. `order_by` must be unique."""
    sliced, n_slices = _sort_into_slices(df, order_by)
    boundary_groups = _filter_boundary_groups(sliced, n_slices, [])
    with_offsets = _with_slice_carryover(
        sliced, boundary_groups, [], {"n": sum_before(F.lit(1))}
    )
    row_number = F.coalesce("_carried_n", F.lit(0)) + F.col("_place") + 1
    return with_offsets.select(*df.columns, row_number.alias(name))


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_col: str,
) -> DataFrame:
    """Compute each group's exact nearest-rank percentiles, with its row count in `count_col`."""
    value_counts = df.groupBy(*group_by, value_col).agg(F.count("*").alias("_n"))
    ranked = scan(
        value_counts,
        group_by,
        [value_col],
        _below=sum_before("_n"),
        _above=sum_after("_n"),
    )
    cumulative_count = F.col("_below") + F.col("_n")
    group_size = cumulative_count + F.col("_above")
    return ranked.groupBy(*group_by).agg(
        F.sum("_n").alias(count_col),
        *(
            F.min(
                F.when(cumulative_count * 100 >= group_size * percent, F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def _sort_into_slices(
    df: DataFrame, order_by: Sequence[format_iso_millis]
) -> tuple[DataFrame, int]:
    """Return the sorted rows with their `_slice` id and `_place` index, and the slice count."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    # Range boundaries are sampled, so materialize the slices to keep them stable across reads.
    sliced = materialize(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_place": row_index})
    )
    return sliced, max(len(sliced.inputFiles()), 1)


def _filter_boundary_groups(
    sliced: DataFrame, n_slices: int, group_by: Sequence[str]
) -> DataFrame:
    """Return the rows of groups that appear at the start of a slice and so may span slices."""
    if n_slices == 1:
        return sliced.limit(0)
    if not group_by:
        return sliced
    boundary_keys = sliced.where(F.col("_place") == 0).select(
        F.struct(*group_by).alias("_group")
    )
    return sliced.join(
        F.broadcast(boundary_keys), F.struct(*group_by) == F.col("_group"), "semi"
    )


def _add_running_aggregates(
    partitioned: DataFrame,
    boundary_groups: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add the running `aggregates` to rows that are already partitioned by slice."""
    slice_window = Window.partitionBy("_slice", *group_by)
    with_local_aggs = partitioned.withColumns(
        {
            f"_inside_{name}": agg.over(agg.value, slice_window, "_place")
            for name, agg in aggregates.items()
        }
    )
    return _with_slice_carryover(
        with_local_aggs, boundary_groups, group_by, aggregates
    ).select(
        *partitioned.columns,
        *(
            agg.combine(F.col(f"_inside_{name}"), F.col(f"_carried_{name}")).alias(name)
            for name, agg in aggregates.items()
        ),
    )


def _with_slice_carryover(
    sliced: DataFrame,
    boundary_groups: DataFrame,
    group_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add each aggregate's carryover from the previously scanned slices of the row's group.

    The broadcast carryover table has at most two rows per slice, and slices are shuffle partitions.
    """
    slice_aggs = boundary_groups.groupBy("_slice", *group_by).agg(
        *(agg.of_slice().alias(f"_whole_{name}") for name, agg in aggregates.items())
    )
    join_key = F.struct("_slice", *group_by)
    group_window = Window.partitionBy(*group_by)
    carryover = slice_aggs.select(
        join_key.alias("_part"),
        *(
            agg.over(F.col(f"_whole_{name}"), group_window, "_slice").alias(
                f"_carried_{name}"
            )
            for name, agg in aggregates.items()
        ),
    )
    return sliced.join(F.broadcast(carryover), join_key == F.col("_part"), "left")

"""Choices that depend on how large an input is."""

from pyspark.sql import DataFrame

_FULL_SPLIT_BYTES = 128 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """The planner's estimate of the size of `rows`. It starts no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame, bytes_per_task: int) -> DataFrame:
    """Deal out an input that cannot give every core a split of its own; leave larger ones alone.

    A compressed file of some megabytes is read by one task, yet can hold a minute of parsing.
    """
    if rows.isStreaming:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimated_bytes(rows)
    n_tasks = min(cores, n_bytes // bytes_per_task)
    if (
        n_tasks < 2
        or n_bytes >= cores * _FULL_SPLIT_BYTES
        or len(rows.inputFiles()) >= n_tasks
    ):
        return rows
    return rows.repartition(n_tasks)

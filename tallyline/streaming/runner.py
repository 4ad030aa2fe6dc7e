"""Exactly-once micro-batch processing: each batch is committed as one store run.

Payments can be approved, corrected and booked months late, and late data must not be dropped, so
these jobs use no watermarks. State lives in Spark's state store if it can be expressed as an
aggregation, and otherwise in the job's own tables, to which each batch writes only its changes.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.columns import format_iso_millis, total
from tallyline.plans.lookups import build_key_prefilter, union_by_name
from tallyline.session import ROCKSDB_STATE_CONFIG, unless_chosen
from tallyline.sources.store import Run, Store, Table


def start_micro_batch_query(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Run, DataFrame], None],
    every: timedelta | None,
    compact: Sequence[Table] = (),
    output_mode: str = "append",
    afterwards: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` is the trigger interval; None processes all available data and then stops.
    The commit record stores the batch id, so a batch replayed after a restart writes nothing.
    `compact` lists the tables that later batches read. `afterwards` runs after every commit and
    every replay, so it must be idempotent.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.snapshot().last_note("micro_batch") == batch_id:
            # Stateful operators commit their state only when their output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.run(compact=compact) as run:
                run.notes["micro_batch"] = batch_id
                process_batch(run, batch_df)
        afterwards()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    with unless_chosen(stream.sparkSession, ROCKSDB_STATE_CONFIG):
        return writer.start(checkpointLocation=f"{store.root}/checkpoint")


def recall(
    run: Run, table: Table, batch_df: DataFrame, *keys: format_iso_millis
) -> DataFrame:
    """Read a table's previously committed rows, prefiltered at the scan by the batch's keys.

    The result includes every matching row but may also include rows with other keys.
    """
    return run.before.read(table, narrow=build_key_prefilter(batch_df, *keys))


def upsert_running_totals(
    run: Run,
    table: Table,
    previous_totals: DataFrame,
    deltas: DataFrame,
    delete: Column | bool = False,
) -> DataFrame:
    """Add `deltas` to a keyed table of running totals and return the affected rows."""
    agg_exprs = [
        total(name).alias(name) for name in table.names if name not in table.key
    ]
    merged = (
        union_by_name(previous_totals, deltas.withColumn("touched", F.lit(True)))
        .groupBy(*table.key)
        .agg(*agg_exprs, F.bool_or("touched").alias("touched"))
    )
    return run.upsert(table, merged.where("touched"), delete)

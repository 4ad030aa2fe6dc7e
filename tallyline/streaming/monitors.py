"""Streaming metrics windowed by creation time and updated whenever late data arrives."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.columns import total
from tallyline.functions.text import normalize_key_column
from tallyline.operators.ingest import flatten_payments
from tallyline.operators.matching import flag_recorded, prefilter_payment_ids
from tallyline.plans.lookups import union_by_name
from tallyline.sources.store import Run, Store, Table
from tallyline.streaming.runner import (
    upsert_running_totals,
    start_micro_batch_query,
    recall,
)

FEED_TOTALS = Table(
    "feed_totals",
    """
    period_start timestamp_ntz, status string, n_records bigint, n_payments bigint,
    total_amount decimal(20,2)
    """,
    key=("period_start", "status"),
)
COUNTED_IDS = Table(
    "counted_ids", "period_start timestamp_ntz, status string, payment_id string"
)
SLIDING_HOURS = Table(
    "sliding_hours",
    "period_start timestamp_ntz, n_rows bigint, n_missing bigint",
    key=("period_start",),
)
ALARMS = Table("alarms", SLIDING_HOURS.columns, SLIDING_HOURS.key)


def track_ten_minute_totals(
    deliveries: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain `FEED_TOTALS`: record count, distinct payments and amount per window and status."""
    payments = (
        flatten_payments(deliveries)
        .where(F.isnotnull("created_at"))
        .select(
            F.window("created_at", "10 minutes")["start"].alias("period_start"),
            F.coalesce("status", F.lit("unknown")).alias("status"),
            normalize_key_column("payment_id"),
            "amount",
        )
    )

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        agg_exprs = (
            F.count("*").alias("n_records"),
            total("amount").alias("total_amount"),
        )
        batch_totals = run.keep(batch_df.groupBy(COUNTED_IDS.names).agg(*agg_exprs))
        new_payments = batch_totals.where(F.isnotnull("payment_id"))
        if run.before.has(COUNTED_IDS):
            counted_ids = recall(run, COUNTED_IDS, batch_totals, "payment_id")
            new_payments = new_payments.join(counted_ids, COUNTED_IDS.names, "anti")
        new_payment_counts = run.append(COUNTED_IDS, new_payments).withColumn(
            "n_payments", F.lit(1)
        )
        upsert_running_totals(
            run,
            FEED_TOTALS,
            run.before.read(FEED_TOTALS),
            union_by_name(batch_totals, new_payment_counts),
        )

    return start_micro_batch_query(
        payments, store, process_batch, every, compact=(FEED_TOTALS, COUNTED_IDS)
    )


def track_missing_rate_alarms(
    staged: DataFrame, store: Store, *ledgers: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain `ALARMS`: one-hour sliding windows where most rows (at least two) are unrecorded."""

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        incoming = run.keep(batch_df)
        deltas = flag_recorded(
            incoming, prefilter_payment_ids(incoming, *ledgers)
        ).select(
            F.window("created_at", "1 hour", "10 minutes")["start"].alias(
                "period_start"
            ),
            F.lit(1).alias("n_rows"),
            (~F.col("recorded")).cast("int").alias("n_missing"),
        )
        updated_windows = upsert_running_totals(
            run, SLIDING_HOURS, run.before.read(SLIDING_HOURS), deltas
        )
        exceeds_threshold = F.expr("n_missing >= 2 AND n_missing * 2 > n_rows")
        active_alarms = run.before.read(ALARMS).select(
            "period_start", F.lit(True).alias("raised")
        )
        alarm_updates = updated_windows.join(
            active_alarms, "period_start", "left"
        ).where(exceeds_threshold | F.col("raised"))
        run.upsert(ALARMS, alarm_updates, delete=~exceeds_threshold)

    timestamped = staged.where(F.isnotnull("created_at")).select(
        "payment_id", "created_at"
    )
    return start_micro_batch_query(
        timestamped, store, process_batch, every, compact=(SLIDING_HOURS, ALARMS)
    )

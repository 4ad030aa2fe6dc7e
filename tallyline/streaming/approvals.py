"""Track pending payments until the provider reports a decision."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.text import key
from tallyline.plans.lookups import lookup, union_by_name
from tallyline.settings import DECIDED, UNDECIDED
from tallyline.sources.store import Run, Store, Table
from tallyline.streaming.runner import start_micro_batch_query, recall

# A decision may arrive before the pending status it resolves, so store decisions for every ID.
OBSERVATIONS = Table(
    "observations", "payment_id string, fetched_at timestamp_ntz, status string"
)
APPROVALS = Table(
    "approvals",
    "payment_id string, waiting_since timestamp_ntz, outcome string, decided_at timestamp_ntz",
    key=("payment_id",),
)


def start_approvals_stream(
    deliveries_df: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream upserting each payment's first pending time and next decision to `APPROVALS`."""

    def upsert_approvals(run: Run, batch: DataFrame) -> None:
        new_df = run.append(OBSERVATIONS, batch)
        history_df = union_by_name(
            new_df, recall(run, OBSERVATIONS, new_df, "payment_id")
        )
        is_pending = F.col("status").isin(*UNDECIDED)
        pending_since_df = (
            history_df.groupBy("payment_id")
            .agg(
                F.min(F.when(is_pending, F.col("fetched_at"))).alias("waiting_since"),
                F.max("batch_id").alias("last_batch"),
            )
            .where(F.isnotnull("waiting_since") & (F.col("last_batch") == run.batch_id))
        )
        is_decision = ~is_pending & (F.col("fetched_at") >= F.col("waiting_since"))
        precedence = F.array_position(F.lit(list(DECIDED)), F.col("status"))
        first_decision = F.min(
            F.when(is_decision, F.struct("fetched_at", precedence, "status"))
        )
        updates_df = (
            lookup(history_df, pending_since_df, "inner", payment_id="payment_id")
            .groupBy("payment_id", "waiting_since")
            .agg(
                F.coalesce(first_decision["status"], F.lit("waiting")).alias("outcome"),
                first_decision["fetched_at"].alias("decided_at"),
            )
        )
        run.upsert(APPROVALS, updates_df)

    valid_df = deliveries_df.where(
        F.isnotnull("id") & F.col("status").isin(*UNDECIDED, *DECIDED)
    )
    observations_df = valid_df.select(
        key("id").alias("payment_id"), "fetched_at", "status"
    )
    return start_micro_batch_query(
        observations_df,
        store,
        upsert_approvals,
        every,
        compact=(OBSERVATIONS, APPROVALS),
    )

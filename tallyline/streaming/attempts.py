"""Sessionize each payer's payment attempts. Late-arriving rows may extend or merge sessions.

Time is bucketed into slots as wide as the session gap, so a payer's rows in a slot all belong to
one session, and a session spans consecutive slots. Sessionization therefore needs only one row per
payer and slot, which bounds the rows per payer by elapsed time.

An agency may be continuously active, and its single session must not be recounted in every batch.
When sessions grow or merge, the largest one (flagged `stays`) retains its counts, and only the
payments merged into it are deduplicated against its existing attempts.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.clock import slot
from tallyline.functions.columns import is_true, total
from tallyline.functions.text import is_not_blank, normalize_key_column
from tallyline.operators.ingest import flatten_payments
from tallyline.plans.lookups import lookup, semi_join, same, union_by_name
from tallyline.settings import APPROVED, DECLINED
from tallyline.sources.store import Run, Store, Table
from tallyline.streaming.runner import start_micro_batch_query, recall

SESSION_GAP = timedelta(minutes=30)

ATTEMPTS = Table(
    "attempts",
    "tax_id string, slot bigint, created_at timestamp_ntz, payment_id string, status string",
)
SESSIONS = Table(
    "sessions",
    """
    tax_id string, first_at timestamp_ntz, last_at timestamp_ntz, n_attempts bigint,
    n_approved bigint, n_rejected bigint
    """,
    key=("tax_id", "first_at"),
)

_PAYER_SLOT_KEYS = ("tax_id", "slot")
_COUNT_COLUMNS = ("n_attempts", "n_approved", "n_rejected")


def start_attempts_stream(
    deliveries_df: DataFrame, store: Store, every: timedelta | None = None
) -> StreamingQuery:
    """Start a stream that incrementally updates `SESSIONS`."""
    attempts_df = (
        flatten_payments(deliveries_df)
        .where(
            F.isnotnull("payment_id")
            & is_not_blank("tax_id")
            & F.isnotnull("created_at")
        )
        .select(
            normalize_key_column("tax_id"),
            "created_at",
            normalize_key_column("payment_id"),
            "status",
        )
        .withColumn("slot", slot("created_at", SESSION_GAP))
    )
    return start_micro_batch_query(
        attempts_df, store, _upsert_sessions, every, compact=(ATTEMPTS, SESSIONS)
    )


def _upsert_sessions(run: Run, batch: DataFrame) -> None:
    new_df = run.append(ATTEMPTS, batch)
    segments_df = run.keep(
        _merge_sessions(
            _find_affected_sessions(recall(run, SESSIONS, new_df, "tax_id"), new_df),
            new_df,
        )
    )
    existing_df = segments_df.where(F.isnotnull("n_attempts"))
    is_retained = F.col("stays")

    merged_slots_df = _explode_slots(existing_df.where(~is_retained))
    candidates_df = recall(run, ATTEMPTS, merged_slots_df, *_PAYER_SLOT_KEYS)
    incoming_df = union_by_name(
        new_df,
        run.keep(
            lookup(candidates_df, merged_slots_df, "semi", **same(*_PAYER_SLOT_KEYS))
        ),
    )
    increments_df = _compute_count_increments(
        segments_df,
        incoming_df,
        recall(run, ATTEMPTS, incoming_df, "tax_id", "payment_id"),
    )

    retained_counts = (
        F.when(is_retained, F.col(name)).alias(name) for name in _COUNT_COLUMNS
    )
    bounds_df = segments_df.select(
        *SESSIONS.key, F.col("ends").alias("last_at"), *retained_counts
    )
    previous_keys_df = existing_df.select("tax_id", F.col("begins").alias("first_at"))
    sessions_df = (
        union_by_name(bounds_df, increments_df, previous_keys_df)
        .groupBy(*SESSIONS.key)
        .agg(
            F.max("last_at").alias("last_at"),
            *(total(name).alias(name) for name in _COUNT_COLUMNS)
        )
    )
    run.upsert(SESSIONS, sessions_df, delete=F.isnull("last_at"))


def _find_affected_sessions(sessions_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the stored sessions that cover a new attempt's slot or an adjacent slot."""
    attempt_slot = F.col("slot")
    nearby_slots_df = new_df.select(
        "tax_id",
        F.explode(F.sequence(attempt_slot - 1, attempt_slot + 1)).alias("slot"),
    )
    intervals_df = sessions_df.withColumnsRenamed(
        {"first_at": "begins", "last_at": "ends"}
    )
    return (
        semi_join(
            _explode_slots(intervals_df), nearby_slots_df, **same(*_PAYER_SLOT_KEYS)
        )
        .drop("slot")
        .distinct()
    )


def _merge_sessions(affected_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Assign each affected session and new slot the `first_at` of its merged session."""
    new_slots_df = new_df.groupBy(*_PAYER_SLOT_KEYS).agg(
        F.min("created_at").alias("begins"), F.max("created_at").alias("ends")
    )
    payer_window = Window.partitionBy("tax_id").orderBy("begins")
    max_prior_end = F.max("ends").over(
        payer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = is_true(F.col("begins") < max_prior_end + F.lit(SESSION_GAP))
    size_rank_window = Window.partitionBy(*SESSIONS.key).orderBy(
        F.desc_nulls_last("n_attempts"), "begins"
    )
    return (
        union_by_name(affected_df, new_slots_df.drop("slot"))
        .withColumn("first_at", F.when(~continues_session, F.col("begins")))
        .withColumn("first_at", F.max("first_at").over(payer_window))
        .withColumn("stays", F.row_number().over(size_rank_window) == 1)
    )


def _compute_count_increments(
    segments_df: DataFrame, incoming_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Return the increment (0 or 1) to each count column, per session and payment."""
    slot_sessions_df = (
        _explode_slots(segments_df)
        .groupBy(*_PAYER_SLOT_KEYS)
        .agg(F.min("first_at").alias("first_at"), F.bool_or("stays").alias("stays"))
    )
    is_incoming = F.isnotnull("moves")
    status = F.col("status")

    def compute_increment(condition: Column) -> Column:
        already_counted = is_true(F.bool_or(condition & ~is_incoming & F.col("stays")))
        return (F.bool_or(condition & is_incoming) & ~already_counted).cast("long")

    conditions = (F.lit(True), status == APPROVED, status == DECLINED)
    attempts_df = union_by_name(
        incoming_df.withColumn("moves", F.lit(True)), history_df
    )
    return (
        lookup(attempts_df, slot_sessions_df, "inner", **same(*_PAYER_SLOT_KEYS))
        .groupBy(*SESSIONS.key, "payment_id")
        .agg(
            *(
                compute_increment(condition).alias(name)
                for name, condition in zip(_COUNT_COLUMNS, conditions)
            )
        )
    )


def _explode_slots(intervals_df: DataFrame) -> DataFrame:
    slots = F.sequence(slot("begins", SESSION_GAP), slot("ends", SESSION_GAP))
    return intervals_df.withColumn("slot", F.explode(slots))

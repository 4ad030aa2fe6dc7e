"""Match the staging stream against the ledger streams, regardless of arrival order."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.clock import slot, timestamp_ntz_lit
from tallyline.functions.text import is_not_blank, key, normalize_key_column
from tallyline.operators.matching import group_by_payment
from tallyline.operators.report import LISTED_COLUMNS
from tallyline.plans.lookups import lookup, build_key_prefilter, union_by_name
from tallyline.sources.store import Run, Store, Table
from tallyline.streaming.runner import (
    upsert_running_totals,
    start_micro_batch_query,
    recall,
)

BOOKING_DEADLINE = timedelta(hours=24)
_WEEK = timedelta(weeks=1)

BOOKINGS = Table(
    "bookings", "payment string, earliest timestamp_ntz, latest timestamp_ntz"
)
UNBOOKED = Table(
    "unbooked",
    """
    payment string, row_id bigint, payment_id string, tax_id string, amount decimal(10,2),
    created_at timestamp_ntz, due_at timestamp_ntz
    """,
    key=("payment", "row_id"),
)
OPEN_ITEMS = Table(
    "open_items",
    "payment_id string, tax_id string, amount decimal(10,2)",
    key=("payment_id",),
)
BALANCES = Table(
    "balances",
    "tax_id string, n_open bigint, open_amount decimal(20,2)",
    key=("tax_id",),
)


def track_deadlines(
    staged: DataFrame, store: Store, *ledgers: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain `UNBOOKED`: staged rows with no ledger entry within `created_at` +/- the deadline.

    Ledger entries are aggregated to the earliest and latest per payment id and day, which together
    match every row the other entries would. The range join is bucketed by week, so a heavily
    duplicated id does not produce a cross product of all its rows.

    New rows that match no earlier entry are unioned with the existing unbooked rows, then matched
    against the current batch's entries in a single join.
    """
    deadline = F.lit(BOOKING_DEADLINE)

    def aggregate_by_day(bookings: DataFrame) -> DataFrame:
        return bookings.groupBy(
            "payment", slot("earliest", BOOKING_DEADLINE).alias("day")
        ).agg(F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))

    def join_bookings(df: DataFrame, bookings: DataFrame, how: str) -> DataFrame:
        range_start = F.col("earliest") - deadline
        range_end = F.col("latest") + deadline
        weeks = F.explode(F.sequence(slot(range_start, _WEEK), slot(range_end, _WEEK)))
        within_deadline = F.col("created_at").between(range_start, range_end)
        join_keys = {"payment": "payment", "week": slot("created_at", _WEEK)}
        return lookup(
            df,
            bookings.withColumn("week", weeks),
            how,
            where=within_deadline,
            **join_keys
        )

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        incoming, n_incoming = run.keep_counted(batch_df)
        prefilter = build_key_prefilter(incoming, "payment", n_rows=n_incoming)
        # A filter on row_id can skip staged rows at the scan; one on a timestamp_ntz cannot.
        batch_entries = incoming.where(F.isnull("row_id")).selectExpr(
            "payment", "recorded_at AS earliest", "recorded_at AS latest"
        )
        new_bookings = run.append(BOOKINGS, aggregate_by_day(batch_entries.dropna()))
        previous_bookings = aggregate_by_day(
            run.before.read(BOOKINGS, narrow=prefilter)
        )
        new_unbooked = join_bookings(
            incoming.where(F.isnotnull("row_id")), previous_bookings, "anti"
        )
        previous_unbooked = run.before.read(UNBOOKED, narrow=prefilter).withColumn(
            "listed", F.lit(True)
        )
        joined = join_bookings(
            union_by_name(new_unbooked, previous_unbooked),
            new_bookings.drop("batch_id"),
            "left",
        )
        is_booked = F.isnotnull("earliest")
        # A row can match entries from up to three days. The duplicate deletes are harmless.
        changes = joined.where(F.when(F.col("listed"), is_booked).otherwise(~is_booked))
        run.upsert(UNBOOKED, changes, delete=is_booked)

    staged_rows = staged.where(F.isnotnull("created_at")).select(
        *LISTED_COLUMNS, (F.col("created_at") + deadline).alias("due_at")
    )
    ledger_entries = (
        ledger.select("payment_id", "recorded_at").dropna() for ledger in ledgers
    )
    events = union_by_name(staged_rows, *ledger_entries).withColumn(
        "payment", key("payment_id")
    )
    return start_micro_batch_query(
        events.where(is_not_blank("payment")),
        store,
        process_batch,
        every,
        compact=(BOOKINGS, UNBOOKED),
    )


def get_overdue_payments(store: Store, now: datetime | None = None) -> DataFrame:
    """Return the unbooked rows past due at `now`, or all of them if it is None (end of input)."""
    unbooked = store.read(UNBOOKED).select(*LISTED_COLUMNS, "due_at")
    return (
        unbooked
        if now is None
        else unbooked.where(F.col("due_at") < timestamp_ntz_lit(now))
    )


def track_open_balances(
    staged: DataFrame, store: Store, *ledgers: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain `BALANCES`: the count and total amount of open items per payer.

    Spark's state store holds each payment's first staged row and whether it is booked. For every
    payment it changes, a batch subtracts the old contribution to the balances and adds the new one.
    """
    staged_record = F.struct("row_id", normalize_key_column("tax_id"), "amount").alias(
        "copy"
    )
    ledger_entries = (ledger.select("payment_id") for ledger in ledgers)
    payments = group_by_payment(
        union_by_name(staged.select("payment_id", staged_record), *ledger_entries)
    ).agg(F.min("copy").alias("first"), F.bool_or(F.isnull("copy")).alias("booked"))

    def to_balance_deltas(items: DataFrame, sign: int) -> DataFrame:
        amount = (F.col("amount") * sign).alias("open_amount")
        return items.select("tax_id", F.lit(sign).alias("n_open"), amount)

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        staged_payments = batch_df.where(F.isnotnull("first"))
        changed = run.keep(staged_payments.select("payment_id", "first.*", "booked"))
        previous_items = recall(run, OPEN_ITEMS, changed, "payment_id")
        previously_open = previous_items.join(
            changed.select("payment_id", "booked"), "payment_id"
        )
        currently_open = changed.where(~F.col("booked"))
        run.upsert(
            OPEN_ITEMS,
            union_by_name(currently_open, previously_open.where("booked")),
            delete=F.col("booked"),
        )
        deltas = union_by_name(
            to_balance_deltas(currently_open, 1), to_balance_deltas(previously_open, -1)
        )
        balances = recall(run, BALANCES, deltas, "tax_id")
        upsert_running_totals(
            run, BALANCES, balances, deltas, delete=F.col("n_open") == 0
        )

    tables_to_compact = (OPEN_ITEMS, BALANCES)
    return start_micro_batch_query(
        payments, store, process_batch, every, tables_to_compact, output_mode="update"
    )

"""Match ledger entries that have no payment id to candidate open items.

A sweep-line algorithm scans each payer's entries and items in sorted order. This avoids a
pairwise join, so a skewed key, such as an agency with millions of equal payments, costs no more
than the same number of distinct payers.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import duration_micros, epoch_micros, micros_to_millis
from tallyline.functions.columns import is_true
from tallyline.functions.text import normalize_key_column
from tallyline.plans.lookups import union_by_name
from tallyline.plans.ordering import (
    next_non_null,
    max_before,
    previous_non_null,
    scan,
    sum_before,
)

TOLERANCE = timedelta(hours=48)
MATCH_KEYS = ["tax_id", "amount"]


def find_entries_without_payment_id(ledger: DataFrame) -> DataFrame:
    """Return the entries whose payment id is null or contains no digits."""
    return ledger.where(~is_true(F.col("payment_id").rlike("[0-9]")))


def to_timeline(
    df: DataFrame, id_col: str, time_col: str, *extra_cols: Column
) -> DataFrame:
    """Select `(tax_id, amount, at, id)`, dropping null keys or times; `at` is in microseconds."""
    return df.dropna(subset=[*MATCH_KEYS, time_col]).select(
        normalize_key_column("tax_id"),
        F.col("amount").cast("decimal(19,4)"),
        epoch_micros(time_col).alias("at"),
        F.col(id_col).alias("id"),
        *extra_cols,
    )


def find_nearest_items(
    entries: DataFrame, open_items: DataFrame, tolerance: timedelta = TOLERANCE
) -> DataFrame:
    """Count items matching each entry's payer and amount within `tolerance`, and find the nearest."""
    tolerance_micros = duration_micros(tolerance)
    event_time = F.col("at")
    # On timestamp ties, items sort between a range's start and end, making both bounds inclusive.
    start_event, entry_event, item_event, end_event = range(4)

    def make_event(event_type: int, timestamp: Column) -> Column:
        return F.struct(timestamp.alias("at"), F.lit(event_type).alias("kind"))

    events = F.array(
        make_event(start_event, event_time - tolerance_micros),
        make_event(entry_event, event_time),
        make_event(end_event, event_time + tolerance_micros),
    )
    item_struct = F.struct("row_id", "payment_id").alias("item")
    timeline = union_by_name(
        to_timeline(entries, "ledger_id", "paid_at").select(
            *MATCH_KEYS, "id", F.inline(events)
        ),
        to_timeline(
            open_items,
            "row_id",
            "created_at",
            item_struct,
            F.lit(item_event).alias("kind"),
        ),
    )
    event_type = F.col("kind")
    scanned = scan(
        timeline,
        MATCH_KEYS,
        ["at", "kind", "id"],
        n_items=sum_before((event_type == item_event).cast("int")),
        earlier=max_before(
            F.when(
                event_type == item_event, F.struct("at", F.bitwise_not("id"), "item")
            )
        ),
        later=next_non_null(F.when(event_type == item_event, F.struct("at", "item"))),
    )

    def make_candidate(side: str) -> Column:
        gap = F.abs(F.col(f"{side}.at") - event_time)
        return F.when(
            (event_type == entry_event) & (gap <= tolerance_micros),
            F.struct(gap.alias("gap"), f"{side}.item"),
        )

    signed_count = F.when(event_type == end_event, F.col("n_items")).when(
        event_type == start_event, -F.col("n_items")
    )
    matches = (
        scanned.where(event_type != item_event)
        .groupBy(F.col("id").alias("ledger_id"))
        .agg(
            F.sum(signed_count).alias("n_candidates"),
            F.min(F.least(make_candidate("earlier"), make_candidate("later"))).alias(
                "best"
            ),
        )
    )
    return entries.join(matches, "ledger_id", "left").select(
        "ledger_id",
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
        "best.item.row_id",
        "best.item.payment_id",
        micros_to_millis("best.gap").alias("gap_ms"),
    )


def allocate_credit(entries: DataFrame, open_items: DataFrame) -> DataFrame:
    """Allocate each payer's entries to their open items, taking both in FIFO order.

    Running totals map every entry and item to an interval of the payer's cumulative amount. The
    amount allocated from an entry to an item is the overlap of their intervals, which always
    begins at the start of one of them.
    """

    def build_queue(
        df: DataFrame, id_col: str, time_col: str, is_entry: bool
    ) -> DataFrame:
        return df.where(F.isnotnull("tax_id") & (F.col("amount") > 0)).select(
            normalize_key_column("tax_id"),
            F.lit(is_entry).alias("is_entry"),
            F.col(time_col).alias("at"),
            F.col(id_col).alias("id"),
            F.col("amount").cast("decimal(19,4)"),
        )

    queues = union_by_name(
        build_queue(entries, "ledger_id", "paid_at", True),
        build_queue(open_items, "row_id", "created_at", False),
    )
    intervals = scan(
        queues,
        ["tax_id", "is_entry"],
        [F.asc_nulls_last("at"), "id"],
        begins=sum_before("amount"),
    ).withColumn("ends", F.col("begins") + F.col("amount"))

    is_entry = F.col("is_entry")
    interval = F.struct("id", "ends")
    interval_by_side = {
        "entry": F.when(is_entry, interval),
        "item": F.when(~is_entry, interval),
    }
    forward_filled = scan(
        intervals.drop("at", "amount"),
        ["tax_id"],
        ["begins", "is_entry"],
        **{side: previous_non_null(value) for side, value in interval_by_side.items()},
    ).withColumns(
        {side: F.coalesce(value, side) for side, value in interval_by_side.items()}
    )
    overlap = F.least("entry.ends", "item.ends") - F.col("begins")
    return forward_filled.where("entry.ends > begins AND item.ends > begins").select(
        F.col("entry.id").alias("ledger_id"),
        F.col("item.id").alias("row_id"),
        "tax_id",
        overlap.cast("decimal(19,4)").alias("allocated"),
    )

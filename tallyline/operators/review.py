"""Checks that select staged payments for manual review."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.clock import (
    floor_div,
    duration_micros,
    epoch_micros,
    micros_to_millis,
)
from tallyline.functions.text import is_not_blank, key, normalize_key_column
from tallyline.operators.matching import (
    deduplicate_payments,
    flag_recorded,
    prefilter_payment_ids,
)
from tallyline.operators.report import filter_pending
from tallyline.plans.lookups import lookup
from tallyline.plans.ordering import (
    exact_percentiles,
    previous_non_null,
    scan,
    sum_after,
    sum_before,
)
from tallyline.plans.scratch import materialize

# Row ids are unique, so a block of this many consecutive ids has at most this many rows.
_IDS_PER_BLOCK = 4096


def find_double_charges(
    staged: DataFrame, max_gap: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Return payments made within `max_gap` of the previous one with the same payer and amount."""
    charges = (
        deduplicate_payments(staged)
        .where(
            is_not_blank("tax_id") & (F.col("amount") > 0) & F.isnotnull("created_at")
        )
        .select(
            "payment_id",
            normalize_key_column("tax_id"),
            "amount",
            "created_at",
            "row_id",
        )
    )
    with_previous = scan(
        charges,
        ["tax_id", "amount"],
        ["created_at", "row_id"],
        previous_payment_id=previous_non_null("payment_id"),
        previous_at=previous_non_null("created_at"),
    )
    gap_micros = epoch_micros("created_at") - epoch_micros("previous_at")
    return with_previous.where(gap_micros <= duration_micros(max_gap)).select(
        "payment_id",
        "previous_payment_id",
        "tax_id",
        "amount",
        "created_at",
        micros_to_millis(gap_micros).alias("gap_ms"),
    )


def find_unusual_amounts(
    staged: DataFrame, factor: int = 10, min_history: int = 5
) -> DataFrame:
    """Return pending payments that exceed `factor` times the payer's median processed amount."""
    payments = staged.where(F.isnotnull("tax_id")).withColumn("tax_id", key("tax_id"))
    history = payments.where(F.col("processed") & (F.col("amount") > 0))
    medians = exact_percentiles(
        history, ["tax_id"], "amount", {"usual_amount": 50}, "n_history"
    )
    baselines = medians.where(F.col("n_history") >= min_history)
    return (
        lookup(filter_pending(payments), baselines, "inner", tax_id="tax_id")
        .where(F.col("amount") > F.col("usual_amount") * factor)
        .select("row_id", "tax_id", "amount", "usual_amount", "n_history")
    )


def audit_sample(
    staged: DataFrame, *ledgers: DataFrame, n_points: int = 500
) -> DataFrame:
    """Draw a monetary-unit sample at evenly spaced points along the cumulative staged amount.

    Amounts are first summed in cents per block of row ids. At most `n_points` blocks contain a
    sample point, and only their rows are shuffled.
    """
    payments = staged.where(F.col("amount") > 0).select(
        "row_id",
        "payment_id",
        "amount",
        (F.col("amount") * 100).cast("long").alias("cents"),
        floor_div("row_id", _IDS_PER_BLOCK).alias("block"),
    )
    block_totals = payments.groupBy("block").agg(
        F.sum("cents").cast("decimal(18,0)").alias("cents")
    )
    cents = F.col("cents")
    cents_before = F.col("before")
    blocks = scan(
        block_totals,
        [],
        ["block"],
        before=sum_before("cents"),
        after=sum_after("cents"),
    ).withColumn("all_cents", cents_before + cents + F.col("after"))

    def count_points_up_to(cumulative_cents: Column) -> Column:
        # Sample point k is at or before cent c if (2k - 1) * total_cents <= 2 * n_points * c.
        total_cents = F.col("all_cents")
        return F.call_function(
            "div", cumulative_cents * (2 * n_points) + total_cents, total_cents * 2
        )

    point_count = count_points_up_to(cents_before + cents) - count_points_up_to(
        cents_before
    )
    sampled_blocks = blocks.where(point_count > 0).select(
        "block", "before", "all_cents"
    )
    cents_before_in_block = (
        F.sum("cents").over(Window.partitionBy("block").orderBy("row_id")) - cents
    )
    sample = materialize(
        payments.join(F.broadcast(sampled_blocks), "block")
        .withColumn("before", cents_before + cents_before_in_block)
        .select(
            "row_id", "payment_id", "amount", point_count.cast("int").alias("n_points")
        )
        .where("n_points > 0")
    )
    return flag_recorded(sample, prefilter_payment_ids(sample, *ledgers))

"""Decide which payments to post to customer accounts, preventing duplicate postings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import epoch_micros
from tallyline.functions.columns import (
    format_iso_millis,
    first_matching_name,
    is_true,
    nulls_last,
)
from tallyline.functions.text import key
from tallyline.operators.matching import flag_known_accounts, flag_recorded

POST = "post"
NO_ACCOUNT = "no_account"
ALREADY_POSTED = "already_posted"
RECORDED = "recorded"

# Messages shown to staff when their posting request is rejected.
REJECTION_MESSAGES = {
    NO_ACCOUNT: "No se encuentra la cuenta corriente",
    ALREADY_POSTED: "Ya existe esa transaccion",
}


def newest_first_order(*tie_breakers: format_iso_millis) -> list[Column]:
    """Return the sort keys for processing staged payments: newest first, null timestamps last."""
    return [
        F.isnull("created_at"),
        -epoch_micros("created_at"),
        *nulls_last(*tie_breakers),
    ]


def select_first_per_payment(
    candidates: DataFrame, id_column: str, order: Sequence[format_iso_millis]
) -> DataFrame:
    """Return the unique `id_column` value of the first candidate for each payment id."""
    first_id = F.min_by(
        id_column, F.struct(*order, F.col(id_column).alias("_row"))
    ).alias(id_column)
    with_payment_id = candidates.where(F.isnotnull("payment_id"))
    return with_payment_id.groupBy(key("payment_id")).agg(first_id).select(id_column)


def decide_postings(
    candidates: DataFrame,
    accounts: DataFrame,
    id_column: str,
    order: Sequence[format_iso_millis] = (),
) -> DataFrame:
    """Add the `outcome` each candidate would have if posted sequentially in `order`.

    `candidates` needs a unique `id_column` and a `recorded` flag for payments already in the ledger.
    A rejected candidate does not block later ones, and null payment ids are never deduplicated.
    First candidates are found by aggregation and joined back on `id_column` to avoid hot keys.
    """
    flagged = flag_known_accounts(candidates, accounts)
    eligible = flagged.where(F.col("has_account") & ~F.col("recorded"))
    first_per_payment = select_first_per_payment(eligible, id_column, order).withColumn(
        "_first", F.lit(True)
    )
    conditions = {
        NO_ACCOUNT: ~F.col("has_account"),
        POST: is_true("_first") | F.isnull("payment_id"),
    }
    return flagged.join(first_per_payment, id_column, "left").select(
        *candidates.columns,
        first_matching_name(conditions, ALREADY_POSTED).alias("outcome")
    )


def decide_requests(
    requests: DataFrame, accounts: DataFrame, *ledgers: DataFrame
) -> DataFrame:
    """Add `outcome` and `message` to staff requests, evaluated in `request_id` order."""
    decisions = decide_postings(
        flag_recorded(requests, *ledgers), accounts, "request_id"
    )
    message = first_matching_name(
        {
            text: F.col("outcome") == reason
            for reason, text in REJECTION_MESSAGES.items()
        }
    )
    return decisions.drop("recorded").withColumn("message", message)


def filter_posted(decisions: DataFrame) -> DataFrame:
    """Return the decisions that result in a posting."""
    return decisions.where(F.col("outcome") == POST)

"""Decide whether to release transfers that were held because they had no matching account."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import timestamp_ntz_lit
from tallyline.functions.columns import first_matching_name, is_true, nulls_last
from tallyline.functions.text import key
from tallyline.operators.ingest import REJECTED
from tallyline.operators.matching import (
    prefilter_accounts,
    find_unreconciled,
    get_earliest_openings,
    prefilter_payment_ids,
)
from tallyline.operators.posting import select_first_per_payment
from tallyline.plans.lookups import lookup, same
from tallyline.plans.scratch import materialize

STILL_HELD = "still_held"
ALREADY_STAGED = "already_staged"
RELEASED = "released"

_VALUE_COLUMNS = ("tax_id", "amount", "created_at")


def decide_releases(
    held: DataFrame, staged: DataFrame, openings: DataFrame, now: datetime
) -> DataFrame:
    """Add each transfer's `outcome`, and `opened_at` if its account was open by `now`.

    A transfer with an account is rejected if it fails staging validation. Of the rest, the first
    delivery of each unstaged payment id is released. A transfer without an id is released unless
    the same values were staged in a later batch than the one that held it.
    """
    numbered = materialize(held.withColumn("place", F.monotonically_increasing_id()))
    open_accounts = prefilter_accounts(numbered, openings).where(
        F.col("opened_at") <= timestamp_ntz_lit(now)
    )
    with_opened_at = lookup(
        numbered, get_earliest_openings(open_accounts), account_number=key("tax_id")
    )

    eligible = with_opened_at.where("opened_at IS NOT NULL AND reason IS NULL")
    unstaged = find_unreconciled(eligible, prefilter_payment_ids(numbered, staged))
    first_per_payment = select_first_per_payment(
        unstaged, "place", nulls_last("fetched_at", *_VALUE_COLUMNS, "payment_id")
    )
    null_id_groups = staged.where("payment_id IS NULL").groupBy(*_VALUE_COLUMNS)
    last_staged = null_id_groups.agg(F.max("batch_id").alias("staged_by"))
    is_new_without_id = F.isnull("payment_id") & ~is_true(
        F.col("staged_by") > F.col("batch_id")
    )
    conditions = {
        STILL_HELD: F.isnull("opened_at"),
        REJECTED: F.isnotnull("reason"),
        RELEASED: is_true("first") | is_new_without_id,
    }
    return (
        lookup(with_opened_at, last_staged, nulls_match=True, **same(*_VALUE_COLUMNS))
        .join(first_per_payment.withColumn("first", F.lit(True)), "place", "left")
        .withColumn("outcome", first_matching_name(conditions, ALREADY_STAGED))
        .select(*held.columns, "opened_at", "outcome")
    )

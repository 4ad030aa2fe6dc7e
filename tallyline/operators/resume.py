"""Watermarks for incremental loads, and detection of the payments those loads miss."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import year_month, timestamp_ntz_lit
from tallyline.functions.columns import first_matching_name, nulls_last, total
from tallyline.functions.text import key, normalize_key_column
from tallyline.operators.ingest import ACCEPTED, PAYMENT_COLUMNS, filter_by_verdict
from tallyline.operators.matching import select_payment_ids
from tallyline.plans.lookups import lookup
from tallyline.plans.ordering import max_before, scan
from tallyline.plans.scratch import materialize
from tallyline.settings import APPROVED, FeedSettings, Rules

RESUME_STEP = timedelta(seconds=1)
LOOKBACK_MINUTES = (0, 10, 60, 24 * 60, 7 * 24 * 60, 30 * 24 * 60)


def get_staging_watermarks(staged: DataFrame) -> DataFrame:
    """Return one row with the maximum `created_at` and `batch_id`, each null if there is none."""
    return staged.agg(
        F.max("created_at").alias("latest_created_at"),
        F.max("batch_id").alias("last_batch_id"),
    )


def get_resume_point(
    staged: DataFrame,
    lookback: timedelta = timedelta(0),
    feed: FeedSettings = FeedSettings(),
) -> DataFrame:
    """Return one row with the next load's starting creation time (`begins`) and batch id."""
    start_time = F.col("latest_created_at") + F.lit(RESUME_STEP - lookback)
    return get_staging_watermarks(staged).select(
        "latest_created_at",
        F.coalesce(start_time, timestamp_ntz_lit(feed.first_start)).alias("begins"),
        (F.coalesce("last_batch_id", F.lit(0)) + 1).alias("next_batch_id"),
    )


def get_next_window(
    staged: DataFrame,
    now: datetime | None = None,
    lookback: timedelta = timedelta(0),
    feed: FeedSettings = FeedSettings(),
) -> DataFrame:
    """Return one row with the next load's time range (in the provider's format) and batch id."""
    end_time = feed.wall_time(now)
    utc_offset = F.lit(
        end_time.replace(tzinfo=feed.clock).isoformat()[-len("+00:00") :]
    )
    return get_resume_point(staged, lookback, feed).select(
        "latest_created_at",
        F.concat(year_month("begins"), utc_offset).alias("begin_date"),
        F.concat(year_month(timestamp_ntz_lit(end_time)), utc_offset).alias("end_date"),
        "next_batch_id",
    )


def find_missed_payments(
    deliveries: DataFrame,
    staged: DataFrame,
    accounts: DataFrame,
    rules: Rules = Rules(),
) -> DataFrame:
    """Return valid payments that were created before the resume point but never staged.

    Payments are deduplicated to their first delivery, and `cause` says why each was missed.
    """
    watermark = staged.agg(F.max("created_at")).scalar()
    before_resume_point = filter_by_verdict(
        ACCEPTED, deliveries, accounts, rules
    ).where(
        F.isnotnull("payment_id")
        & (F.col("created_at") < watermark + F.lit(RESUME_STEP))
    )
    value_cols = ("fetched_at", *PAYMENT_COLUMNS[1:])
    sort_key = F.struct("fetched_at", *nulls_last("tax_id", "amount", "created_at"))
    first_deliveries = (
        before_resume_point.groupBy(normalize_key_column("payment_id"))
        .agg(F.min_by(F.struct(*value_cols), sort_key).alias("first"))
        .select("payment_id", "first.*")
    )
    unapproved = (
        deliveries.where(~F.col("status").eqNullSafe(APPROVED))
        .groupBy(key("id").alias("payment_id"))
        .agg(F.min("fetched_at").alias("unapproved_at"))
    )
    causes = {
        "late_approval": F.col("unapproved_at") < F.col("fetched_at"),
        "skipped_second": F.col("created_at") >= watermark,
    }
    return (
        first_deliveries.join(
            select_payment_ids(staged).distinct(), "payment_id", "anti"
        )
        .join(unapproved, "payment_id", "left")
        .withColumn("cause", first_matching_name(causes, "not_fetched"))
        .drop("unapproved_at")
    )


def evaluate_lookbacks(
    deliveries: DataFrame,
    accounts: DataFrame,
    minutes: Sequence[int] = LOOKBACK_MINUTES,
    rules: Rules = Rules(),
) -> DataFrame:
    """For each lookback, count and sum the payments that first arrived too late for the window."""
    first_deliveries = materialize(
        filter_by_verdict(
            ACCEPTED, deliveries.where(F.isnotnull("id")), accounts, rules
        )
        .groupBy(key("payment_id"))
        .agg(F.min(F.struct("fetched_at", "created_at", "amount")).alias("first"))
        .select("first.*")
    )
    fetches = first_deliveries.groupBy("fetched_at").agg(
        F.max("created_at").alias("newest")
    )
    watermarks = scan(fetches, [], ["fetched_at"], mark=max_before("newest")).drop(
        "newest"
    )

    def build_loss_metrics(lookback_minutes: int) -> Column:
        window_start = F.col("mark") + F.lit(
            RESUME_STEP - timedelta(minutes=lookback_minutes)
        )
        is_missed = F.col("created_at") < window_start
        return F.struct(
            F.lit(lookback_minutes).alias("lookback_minutes"),
            F.count("*").alias("n_payments"),
            F.count_if(is_missed).alias("n_lost"),
            total("amount", is_missed).alias("lost_amount"),
        )

    with_watermark = lookup(first_deliveries, watermarks, fetched_at="fetched_at")
    return with_watermark.agg(
        F.array(*map(build_loss_metrics, minutes)).alias("rows")
    ).select(F.inline("rows"))

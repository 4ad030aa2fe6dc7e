"""Payment lifecycle tracking across repeated deliveries, staging and the ledgers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import epoch_micros
from tallyline.functions.columns import nulls_last
from tallyline.functions.text import key, normalize_key_column
from tallyline.operators.ingest import flatten_payments
from tallyline.operators.matching import group_by_payment, union_ledgers
from tallyline.plans.lookups import union_by_name
from tallyline.plans.ordering import next_non_null, scan_changes, sum_before
from tallyline.settings import APPROVED, REVERSED

_STATE_COLUMNS = ("status", "amount", "tax_id", "created_at")


def extract_payment_states(deliveries: DataFrame) -> DataFrame:
    """Convert each delivery with a non-null id into a state row for `merge_states`."""
    return flatten_payments(deliveries.where(F.isnotnull("id")), "fetched_at").select(
        normalize_key_column("payment_id"),
        *_STATE_COLUMNS,
        F.col("fetched_at").alias("first_fetched_at"),
        F.col("fetched_at").alias("last_fetched_at"),
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Return the latest fetched state of each payment, regardless of input order or duplicates."""
    sort_key = F.struct(-epoch_micros("last_fetched_at"), *nulls_last(*_STATE_COLUMNS))
    merged = (
        union_by_name(*states)
        .groupBy("payment_id")
        .agg(
            F.min_by(F.struct(*_STATE_COLUMNS), sort_key).alias("current"),
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
    )
    return merged.select(
        "payment_id", "current.*", "first_fetched_at", "last_fetched_at"
    )


def build_status_history(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one versioned row per payment and observed status period."""
    observations = (
        deliveries.dropna(subset=["id", "status"])
        .groupBy(key("id").alias("payment_id"), F.col("fetched_at").alias("valid_from"))
        .agg(F.min("status").alias("status"))
    )
    running_aggs = {
        "n_before": sum_before(F.lit(1)),
        "valid_to": next_non_null("valid_from"),
    }
    periods = scan_changes(
        observations, ["payment_id"], ["valid_from"], "status", **running_aggs
    )
    version = (F.col("n_before") + 1).cast("int").alias("version")
    return periods.select("payment_id", version, "status", "valid_from", "valid_to")


def find_reversals(deliveries: DataFrame) -> DataFrame:
    """Return the payments that were refunded or charged back, and not approved again afterwards."""
    status = F.col("status")
    fetched_at = F.col("fetched_at")
    is_reversal = status.isin(*REVERSED)
    reversal_sort_key = F.when(is_reversal, F.struct(-epoch_micros(fetched_at), status))
    status_events = deliveries.where(is_reversal | (status == APPROVED))
    return (
        group_by_payment(status_events.withColumnRenamed("id", "payment_id"))
        .agg(
            F.min(reversal_sort_key)["status"].alias("status"),
            F.max(F.when(is_reversal, fetched_at)).alias("reversed_at"),
            F.max(F.when(~is_reversal, fetched_at)).alias("approved_at"),
        )
        .where("reversed_at >= coalesce(approved_at, reversed_at)")
        .drop("approved_at")
    )


def find_unreconciled_reversals(
    deliveries: DataFrame, ledger: DataFrame, clinic_ledger: DataFrame
) -> DataFrame:
    """Return the rows of `find_reversals` that still have a positive combined ledger balance."""
    ledger_totals = group_by_payment(union_ledgers(ledger, clinic_ledger)).agg(
        F.count("*").alias("n_entries"), F.sum("amount").alias("booked_amount")
    )
    return find_reversals(deliveries).join(
        ledger_totals.where("booked_amount > 0"), "payment_id"
    )


def trace_payments(
    deliveries: DataFrame,
    staged: DataFrame,
    ledger: DataFrame,
    clinic_ledger: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Return each payment id's row count per table and earliest timestamp per stage."""
    sources = {
        "n_delivered": deliveries.select(F.col("id").alias("payment_id"), "fetched_at"),
        "n_staged": staged.select("payment_id", "ingested_at"),
        "n_main": ledger.select("payment_id", "recorded_at"),
        "n_clinic": clinic_ledger.select("payment_id", "recorded_at"),
        "n_requests": requests.select("payment_id"),
    }
    combined = union_by_name(
        *(df.withColumn(name, F.lit(True)) for name, df in sources.items())
    )
    return group_by_payment(combined).agg(
        *(F.count(name).alias(name) for name in sources),
        *(
            F.min(c).alias(f"first_{c}")
            for c in ("fetched_at", "ingested_at", "recorded_at")
        ),
    )

"""Ingestion rules that transform provider records and assign each a verdict.

Rule order matters. A link payment's metadata is overwritten before telesales tagging and tax id
recovery. A telesales payment's type and description are overwritten before the drop rules and
the account check.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import timestamp_ntz_lit
from tallyline.functions.columns import (
    format_iso_millis,
    any_of,
    first_matching_name,
    is_true,
)
from tallyline.functions.json_text import normalize_json_spacing
from tallyline.functions.payment import holder_tax_id, parse_amount, parse_timestamp
from tallyline.functions.text import contains_any, is_digits
from tallyline.operators.matching import prefilter_accounts, flag_known_accounts
from tallyline.plans.sizing import repartition_if_small
from tallyline.settings import (
    APPROVED,
    LINK_LABEL,
    NO_METADATA,
    PAYMENT_LINK,
    TELESALES_LABEL,
    TRANSFER,
    ColumnLengthLimits,
    Rules,
)
from tallyline.sources.landing import TIMESTAMP_FORMAT_OPTIONS

ACCEPTED = "staged"
DROPPED = "dropped"
HELD = "held"
REJECTED = "rejected"
UNCHECKED = "unchecked"

PAYMENT_COLUMNS = (
    "payment_id",
    "tax_id",
    "amount",
    "created_at",
    "description",
    "metadata",
    "operation_type",
    "status",
    "status_detail",
)

_STORED_BYTES_PER_TASK = 2 << 20


def flatten_payments(
    deliveries: DataFrame, *extra_cols: format_iso_millis
) -> DataFrame:
    """Flatten nested provider records into typed columns, preceded by `extra_cols`."""
    return deliveries.select(
        *extra_cols,
        F.col("id").alias("payment_id"),
        F.col("payer.identification.number").alias("tax_id"),
        parse_amount("transaction_amount").alias("amount"),
        parse_timestamp("date_created").alias("created_at"),
        "description",
        normalize_json_spacing("metadata").alias("metadata"),
        "operation_type",
        "status",
        "status_detail",
        "external_reference",
        "point_of_interaction.business_info.sub_unit",
    )


def filter_window(deliveries: DataFrame, begin: datetime, end: datetime) -> DataFrame:
    """Filter to records created in `[begin, end]`, keeping null or invalid dates for the rules."""
    in_window = parse_timestamp("date_created").between(
        timestamp_ntz_lit(begin), timestamp_ntz_lit(end)
    )
    return deliveries.where(F.coalesce(in_window, F.lit(True)))


def tag_payment_links(payments: DataFrame) -> DataFrame:
    """Replace the metadata of link payments with a label."""
    label = F.when(F.col("sub_unit") == PAYMENT_LINK, LINK_LABEL)
    return payments.withColumn("metadata", label.otherwise(F.col("metadata")))


def tag_telesales(payments: DataFrame) -> DataFrame:
    """Label telesales: payments with no metadata and the customer's tax id in `external_reference`."""
    is_telesale = is_digits("external_reference") & (F.col("metadata") == NO_METADATA)
    overrides = {"tax_id": F.col("external_reference")} | dict.fromkeys(
        ("operation_type", "description", "metadata"), TELESALES_LABEL
    )
    telesale_flag = F.col("_by_phone")
    updates = {
        name: F.when(telesale_flag, value).otherwise(F.col(name))
        for name, value in overrides.items()
    }
    return (
        payments.withColumn("_by_phone", is_telesale)
        .withColumns(updates)
        .drop("_by_phone")
    )


def content_drop_conditions(rules: Rules) -> dict[str, Column]:
    """Return the conditions for out-of-scope payments, by rule name. None evaluates to null."""
    return {
        "status": ~F.col("status").eqNullSafe(APPROVED),
        "metadata": F.col("metadata").eqNullSafe(NO_METADATA),
        "operation_type": is_true(F.col("operation_type").isin(*rules.dropped_types)),
        "description": contains_any("description", rules.dropped_phrases),
    }


def drop_conditions(rules: Rules) -> dict[str, Column]:
    """Return all conditions for dropping a tagged payment, by rule name. None evaluates to null."""
    return {
        "tax_id": F.col("tax_id").eqNullSafe(""),
        "amount": F.col("transaction_amount").eqNullSafe(""),
        "date": ~is_true(F.col("date_created") != ""),
        **content_drop_conditions(rules),
    }


def flag_eligible(payments: DataFrame, rules: Rules) -> DataFrame:
    """Add `eligible`: whether the payment matches none of the `drop_conditions`."""
    return payments.withColumn("eligible", ~any_of(drop_conditions(rules).values()))


def recover_tax_id(payments: DataFrame) -> DataFrame:
    """Fill null tax ids of eligible payments with the holder's, and flag those rows `recovered`."""
    needs_tax_id = F.col("eligible") & F.col("tax_id").isNull()
    fallback_tax_id = F.col("_holder")
    return (
        payments.withColumn("_holder", F.when(needs_tax_id, holder_tax_id()))
        .withColumns(
            {
                "tax_id": F.coalesce("tax_id", fallback_tax_id),
                "recovered": fallback_tax_id.isNotNull(),
            }
        )
        .drop("_holder")
    )


def needs_account(rules: Rules) -> Column:
    """Return whether a tagged payment is a transfer that is loaded only if its payer has an account."""
    is_exempt = is_true(F.col("description").isin(*rules.unchecked_transfers))
    return F.col("operation_type").eqNullSafe(TRANSFER) & ~is_exempt


def route_transfers(
    payments: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Add `held`: whether the payment is a transfer that needs a customer account but matches none.

    Only records delivered as transfers are joined, which avoids shuffling most of the data.
    """
    is_transfer = F.col("delivered_type").eqNullSafe(TRANSFER)
    is_held = needs_account(rules) & ~F.col("has_account")
    transfers = payments.where(is_transfer)
    flagged = flag_known_accounts(transfers, prefilter_accounts(transfers, accounts))
    return (
        payments.where(~is_transfer)
        .withColumn("held", F.lit(False))
        .unionByName(flagged.withColumn("held", is_held).drop("has_account"))
    )


def conform_to_staging(payments: DataFrame, limits: ColumnLengthLimits) -> DataFrame:
    """Add a `reason` and original JSON `payload` to eligible rows that violate the staging schema."""
    reject_conditions = {
        "payment_id_too_long": F.length("payment_id") > limits.payment_id,
        "tax_id_too_long": F.length("tax_id") > limits.tax_id,
        "bad_amount": F.isnull("amount"),
        "bad_date": F.isnull("created_at"),
        "description_too_long": F.length("description") > limits.description,
        "operation_type_too_long": F.length("operation_type") > limits.operation_type,
        "status_detail_too_long": F.length("status_detail") > limits.status_detail,
    }
    original_json = F.to_json(
        "original", {"ignoreNullFields": "false", **TIMESTAMP_FORMAT_OPTIONS}
    )
    return (
        payments.withColumn(
            "reason", F.when(F.col("eligible"), first_matching_name(reject_conditions))
        )
        .withColumn("payload", F.when(F.isnotnull("reason"), original_json))
        .drop("original")
    )


def flatten_and_tag(deliveries: DataFrame) -> DataFrame:
    """Flatten and tag payments, keeping the raw columns that later rules need."""
    raw_cols = (
        "transaction_amount",
        "date_created",
        "fetched_at",
        F.col("operation_type").alias("delivered_type"),
        F.struct("*").alias("original"),
    )
    return tag_telesales(tag_payment_links(flatten_payments(deliveries, *raw_cols)))


def apply_row_rules(deliveries: DataFrame, rules: Rules) -> DataFrame:
    """Apply the row-level rules. Also supports streaming DataFrames."""
    return (
        flatten_and_tag(repartition_if_small(deliveries, _STORED_BYTES_PER_TASK))
        .transform(flag_eligible, rules)
        .transform(recover_tax_id)
        .transform(conform_to_staging, rules.limits)
    )


def assign_verdicts(
    payments: DataFrame, accounts: DataFrame, rules: Rules
) -> DataFrame:
    """Check the transfers in the output of `apply_row_rules`, and add a `verdict` to every row."""
    return route_transfers(payments, accounts, rules).transform(
        _add_verdict, HELD, F.col("held")
    )


def assign_preliminary_verdicts(payments: DataFrame, rules: Rules) -> DataFrame:
    """Like `assign_verdicts`, but in a single pass: transfers needing an account stay `UNCHECKED`."""
    return _add_verdict(payments, UNCHECKED, needs_account(rules))


def check_transfers(
    unchecked: DataFrame, accounts: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Assign a `verdict` to the stored transfers left unchecked by `assign_preliminary_verdicts`."""
    flagged = flag_known_accounts(
        unchecked, prefilter_accounts(unchecked, accounts, n_rows)
    )
    return _add_verdict(
        flagged.withColumn("eligible", F.lit(True)), HELD, ~F.col("has_account")
    )


def _add_verdict(payments: DataFrame, for_transfers: str, applies: Column) -> DataFrame:
    conditions = {
        DROPPED: ~F.col("eligible"),
        for_transfers: applies,
        REJECTED: F.isnotnull("reason"),
    }
    # The explode blocks predicate pushdown. A filter on a plain column would be pushed to the
    # scan with every rule inlined, parsing each field repeatedly.
    return payments.withColumn(
        "verdict", F.explode(F.array(first_matching_name(conditions, ACCEPTED)))
    )


def apply_rules(
    deliveries: DataFrame, accounts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Apply all rules and return every delivery with its transformed values and `verdict`."""
    return assign_verdicts(apply_row_rules(deliveries, rules), accounts, rules)


def filter_by_verdict(
    verdict: str, deliveries: DataFrame, accounts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return the rows of `apply_rules` with the given verdict."""
    classified = apply_rules(
        deliveries.where(verdict_prefilter(verdict)), accounts, rules
    )
    return classified.where(F.col("verdict") == verdict)


def verdict_prefilter(verdict: str) -> Column:
    """Return a pushdown predicate on raw fields that every record with this verdict satisfies."""
    is_approved = F.col("status") == APPROVED
    if verdict == HELD:
        return is_approved & (F.col("operation_type") == TRANSFER)
    return F.lit(True) if verdict == DROPPED else is_approved


def preview_payments(
    deliveries: DataFrame, accounts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Dry-run the rules and return the transformed values of every delivery that is not held."""
    classified = apply_rules(deliveries, accounts, rules)
    return classified.where(F.col("verdict") != HELD).select(
        "payment_id",
        "tax_id",
        "amount",
        "created_at",
        "status",
        "metadata",
        "operation_type",
        "description",
        "eligible",
    )


def add_batch_metadata(payments: DataFrame, batch_id: int, now: datetime) -> DataFrame:
    """Add the batch id and ingestion timestamp, and mark the payments as unprocessed."""
    return payments.withColumns(
        {
            "batch_id": F.lit(batch_id).cast("long"),
            "ingested_at": timestamp_ntz_lit(now),
            "processed": F.lit(False),
        }
    )


def assign_row_keys(payments: DataFrame, prefix: str) -> DataFrame:
    """Add a unique `row_key` without a shuffle. Keys are stable only once the rows are written."""
    return payments.withColumn(
        "row_key", F.concat(F.lit(prefix), F.monotonically_increasing_id())
    )

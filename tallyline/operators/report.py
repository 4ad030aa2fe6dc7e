"""Report of pending payments that are not recorded in any ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import first_matching_name, total
from tallyline.functions.payment import positional_tax_id
from tallyline.functions.text import contains_any, normalize_for_comparison, key
from tallyline.operators.matching import find_unreconciled, flag_known_accounts
from tallyline.plans.ordering import number_rows
from tallyline.settings import APPROVED, NO_METADATA, Rules

LISTED_COLUMNS = ("row_id", "payment_id", "tax_id", "amount", "created_at")
REPORT_COLUMNS = (
    "row_id",
    "line_no",
    "payment_id",
    "tax_id",
    "metadata_tax_id",
    "amount",
    "created_at",
)


def filter_pending(staged: DataFrame) -> DataFrame:
    """Return the staged rows that have not been processed yet."""
    return staged.where(~F.col("processed"))


def exclusion_reason(rules: Rules) -> Column:
    """Return the name of the first matching exclusion rule (case-insensitive), or null."""
    excluded_types = [operation_type.lower() for operation_type in rules.hidden_types]
    conditions = {
        "description": contains_any(
            normalize_for_comparison("description"),
            map(str.lower, rules.hidden_phrases),
        ),
        "status": ~normalize_for_comparison("status").eqNullSafe(APPROVED),
        "metadata": F.rtrim("metadata") == NO_METADATA,
        "operation_type": normalize_for_comparison("operation_type").isin(
            excluded_types
        ),
    }
    return first_matching_name(conditions)


def filter_reportable(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that match no exclusion rule."""
    return df.where(exclusion_reason(rules).isNull())


def number_newest_first(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add a `line_no` row number, ordered by `created_at` descending with nulls last."""
    order_by = [
        F.desc_nulls_last("created_at"),
        F.asc_nulls_last("row_id"),
        *tie_breakers,
    ]
    return number_rows(df, order_by, "line_no")


def preview_report(
    staged: DataFrame, *ledgers: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Build the report as a dry run, without marking any rows as processed."""
    reportable = filter_reportable(filter_pending(staged), rules).select(
        *LISTED_COLUMNS, positional_tax_id().alias("metadata_tax_id")
    )
    return number_newest_first(find_unreconciled(reportable, *ledgers)).select(
        *REPORT_COLUMNS
    )


def count_unreconciled(
    staged: DataFrame, *ledgers: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Summarize unreconciled pending rows in one row: counts, total amount and oldest timestamp."""
    pending = filter_pending(staged).withColumn(
        "reportable", exclusion_reason(rules).isNull()
    )
    return find_unreconciled(pending, *ledgers).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(key("payment_id")).alias("n_payments"),
        F.count_if("reportable").alias("n_reportable"),
        total("amount").alias("total_amount"),
        F.min("created_at").alias("oldest_created_at"),
    )


def posting_candidates(
    staged: DataFrame, accounts: DataFrame, *ledgers: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Return all unreconciled pending payments, with `has_account` and `hidden_by` for review."""
    pending = filter_pending(staged).select(
        *LISTED_COLUMNS, exclusion_reason(rules).alias("hidden_by")
    )
    candidates = flag_known_accounts(find_unreconciled(pending, *ledgers), accounts)
    return number_newest_first(candidates).select(
        "row_id", "line_no", *LISTED_COLUMNS[1:], "has_account", "hidden_by"
    )

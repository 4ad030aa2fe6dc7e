"""Load audits: ingestion funnel metrics and data quality checks on staging."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import day
from tallyline.functions.columns import (
    first_matching_name,
    is_true,
    all_matching_names,
    total,
)
from tallyline.functions.payment import TAX_ID_LENGTH, channel, positional_tax_id
from tallyline.functions.text import is_digits, is_not_blank, key, normalize_key_column
from tallyline.operators.ingest import (
    ACCEPTED,
    DROPPED,
    HELD,
    REJECTED,
    apply_rules,
    flatten_and_tag,
    content_drop_conditions,
    drop_conditions,
)
from tallyline.operators.matching import flag_known_accounts
from tallyline.plans.lookups import lookup
from tallyline.plans.ordering import max_before, previous_non_null, scan
from tallyline.settings import Rules


def ingest_funnel(
    deliveries: DataFrame, accounts: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Count the records with each verdict by delivery date and sales channel."""
    verdict = F.col("verdict")
    verdicts = (DROPPED, HELD, REJECTED, ACCEPTED)
    is_accepted = verdict == ACCEPTED
    return (
        apply_rules(deliveries, accounts, rules)
        .groupBy(day("fetched_at").alias("fetched_on"), channel())
        .agg(
            F.count("*").alias("n_records"),
            *(F.count_if(verdict == name).alias(f"n_{name}") for name in verdicts),
            F.count_if(is_accepted & F.col("recovered")).alias("n_recovered"),
            total("amount", is_accepted).alias("staged_amount"),
        )
    )


def drop_rule_impact(deliveries: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return each rule's failure count, plus the count and amount of records failing only that rule."""
    conditions = drop_conditions(rules)
    failure_flags = flatten_and_tag(deliveries).select(
        "amount",
        *(condition.alias(f"fails_{name}") for name, condition in conditions.items()),
    )
    fails_one_rule = sum(F.col(f"fails_{name}").cast("int") for name in conditions) == 1

    def summarize_rule(name: str) -> Column:
        fails_rule = F.col(f"fails_{name}")
        is_sole_failure = fails_rule & F.col("alone")
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count_if(fails_rule).alias("n_failing"),
            F.count_if(is_sole_failure).alias("n_only"),
            total("amount", is_sole_failure).alias("amount_only"),
        )

    summary = failure_flags.withColumn("alone", fails_one_rule).agg(
        F.array(*map(summarize_rule, conditions)).alias("rows")
    )
    return summary.select(F.inline("rows"))


def find_staging_violations(staged: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Return `(row_id, rule_name)` for every ingestion rule that a staged row violates."""
    violated_rules = all_matching_names(_staging_violation_conditions(rules))
    return staged.select("row_id", F.explode(violated_rules).alias("rule_name"))


def summarize_violations(staged: DataFrame, violations: DataFrame) -> DataFrame:
    """Return the violation count and first violating row id per rule, including rules with none."""

    def summarize_rule(name: str) -> Column:
        violating_row_id = F.when(F.col("rule_name") == name, F.col("row_id"))
        return F.struct(
            F.lit(name).alias("rule_name"),
            F.count(violating_row_id).alias("n_broken"),
            F.min(violating_row_id).alias("first_row_id"),
        )

    summary = violations.agg(
        F.array(*map(summarize_rule, _staging_violation_conditions(Rules()))).alias(
            "rows"
        )
    )
    n_checked = staged.agg(F.count("*")).scalar().alias("n_checked")
    return summary.select(F.inline("rows")).select(
        "rule_name", n_checked, "n_broken", "first_row_id"
    )


def audit_tax_ids(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Summarize by channel how the metadata's fixed-position tax id matches the payer or an account."""
    extracted = staged.select(
        channel(), "tax_id", "amount", positional_tax_id().alias("cut")
    )
    preliminary_verdict = first_matching_name(
        {
            "unusable": ~is_true(is_digits("cut", TAX_ID_LENGTH)),
            "same": F.col("cut") == key("tax_id"),
        }
    )
    subtotals = (
        extracted.withColumn("settled", preliminary_verdict)
        .groupBy(
            "channel",
            "settled",
            F.when(F.isnull("settled"), F.col("cut")).alias("other"),
        )
        .agg(F.count("*").alias("n_rows"), F.sum("amount").alias("amount"))
    )
    account_verdict = F.when(F.col("has_account"), "other_account").otherwise(
        "unknown_account"
    )
    return (
        flag_known_accounts(subtotals, accounts, "other")
        .groupBy("channel", F.coalesce("settled", account_verdict).alias("verdict"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            total("amount").cast("decimal(20,2)").alias("total_amount"),
        )
    )


def audit_batches(staged: DataFrame) -> DataFrame:
    """Return each batch's size, current and previous load times, and late and restaged row counts."""
    batch_stats = staged.groupBy("batch_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("processed")).alias("n_pending"),
        F.count_if(is_not_blank("payment_id")).alias("n_identified"),
        F.min("ingested_at").alias("loaded_at"),
        F.max("created_at").alias("newest"),
    )
    batches = scan(
        batch_stats,
        [],
        ["batch_id"],
        previous_loaded_at=previous_non_null("loaded_at"),
        mark_before=max_before("newest"),
    )
    is_late = F.col("created_at") <= F.col("mark_before")
    watermarks = batches.select("batch_id", "mark_before")
    late_counts = (
        lookup(staged, watermarks, "semi", where=is_late, batch_id="batch_id")
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_late"))
    )
    first_load_counts = (
        staged.where(is_not_blank("payment_id"))
        .groupBy(normalize_key_column("payment_id"), "batch_id")
        .count()
        .groupBy("payment_id")
        .agg(
            F.min("batch_id").alias("first_batch"),
            F.min_by("count", "batch_id").alias("count"),
        )
        .groupBy(F.col("first_batch").alias("batch_id"))
        .agg(F.sum("count").alias("n_debuts"))
    )
    return (
        batches.join(late_counts, "batch_id", "left")
        .join(first_load_counts, "batch_id", "left")
        .fillna(0, ["n_late", "n_debuts"])
        .select(
            "batch_id",
            "n_rows",
            "n_pending",
            "loaded_at",
            "previous_loaded_at",
            "mark_before",
            "n_late",
            (F.col("n_identified") - F.col("n_debuts")).alias("n_restaged"),
        )
    )


def _staging_violation_conditions(rules: Rules) -> dict[str, Column]:
    return {
        "payment_id": ~is_true(is_digits("payment_id")),
        "tax_id": ~is_true(F.col("tax_id") != ""),
        "amount": F.isnull("amount"),
        "created_at": F.isnull("created_at"),
        **content_drop_conditions(rules),
    }

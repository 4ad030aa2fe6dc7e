"""Aggregate collected amounts by reconciliation status and ledger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.clock import day, calendar_date
from tallyline.functions.columns import first_matching_name, is_true, total
from tallyline.functions.json_text import parse_json_object
from tallyline.functions.payment import channel
from tallyline.functions.text import is_not_blank, key, normalize_key_column
from tallyline.operators.matching import (
    CLINIC,
    MAIN,
    select_account_numbers,
    group_by_payment,
    flag_recorded,
    union_ledgers,
    find_open_items,
)
from tallyline.plans.lookups import lookup, union_by_name
from tallyline.plans.ordering import scan, sum_before

ALL = "all"


def daily_control_totals(
    staged: DataFrame, ledger: DataFrame, clinic_ledger: DataFrame
) -> DataFrame:
    """Return staged row counts and amounts by creation date and by which ledgers contain them."""
    ledger_flags = (
        union_ledgers(ledger, clinic_ledger)
        .groupBy(normalize_key_column("payment_id"))
        .agg(*(F.bool_or(F.col("book") == book).alias(book) for book in (MAIN, CLINIC)))
    )
    in_main, in_clinic = F.col(MAIN), F.col(CLINIC)
    match_state = first_matching_name(
        {"both": in_main & in_clinic, MAIN: in_main, CLINIC: in_clinic}, "missing"
    )
    return (
        lookup(staged, ledger_flags, payment_id=key("payment_id"))
        .groupBy(
            day("created_at").alias("created_on"), match_state.alias("match_state")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("processed")).alias("n_pending"),
            total("amount").alias("total_amount"),
        )
    )


def ledger_bridge(
    staged: DataFrame, ledger: DataFrame, clinic_ledger: DataFrame
) -> DataFrame:
    """Reconcile the staged amount to the booked amount for each creation month.

    Booked = staged - rows without an id - duplicates - unrecorded payments + booking differences.
    Duplicates are attributed to the month of the payment's first row.
    """
    has_id = is_true(is_not_blank("payment_id"))
    created_month = F.coalesce(calendar_date("created_at"), F.lit("unknown")).alias(
        "created_month"
    )
    payments = group_by_payment(staged).agg(
        total("amount").alias("all_copies"),
        F.coalesce(F.min_by("amount", "row_id"), F.lit(0)).alias("first_copy"),
        F.min_by("created_at", "row_id").alias("created_at"),
    )
    booked_totals = group_by_payment(union_ledgers(ledger, clinic_ledger)).agg(
        total("amount").alias("booked")
    )
    without_id = staged.where(~has_id).select(
        "created_at", F.col("amount").alias("all_copies")
    )
    all_copies, first_copy, booked = map(F.col, ("all_copies", "first_copy", "booked"))
    aggregates = {
        "staged_amount": total(all_copies),
        "without_id": total(all_copies, first_copy.isNull()),
        "further_copies": total(all_copies - first_copy),
        "unrecorded": total(first_copy, booked.isNull()),
        "booking_differences": total(booked - first_copy),
        "booked_amount": total(booked),
    }
    return (
        union_by_name(payments.join(booked_totals, "payment_id", "left"), without_id)
        .groupBy(created_month)
        .agg(
            *(
                expr.cast("decimal(29,4)").alias(name)
                for name, expr in aggregates.items()
            )
        )
    )


def missing_rate_summary(staged: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Return the share of unrecorded rows by month and channel, with subtotals labelled 'all'."""
    created_month = F.coalesce(calendar_date("created_at"), F.lit("unknown")).alias(
        "created_month"
    )
    payments = staged.select("payment_id", "tax_id", "amount", created_month, channel())
    is_missing = ~F.col("recorded")
    # Pre-aggregate by payer because the cube expands each input row into four.
    payer_totals = (
        flag_recorded(payments, *ledgers)
        .groupBy(
            "created_month", "channel", F.when(is_missing, key("tax_id")).alias("payer")
        )
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_missing).alias("n_missing"),
            total("amount", is_missing).alias("amount"),
        )
    )
    return (
        payer_totals.cube("created_month", "channel")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_missing").alias("n_missing"),
            F.count_distinct("payer").alias("n_missing_payers"),
            F.sum("amount").cast("decimal(20,2)").alias("missing_amount"),
        )
        .fillna(ALL, ["created_month", "channel"])
        .withColumn("missing_share", F.col("n_missing") / F.col("n_rows"))
    )


def collections_by_plan(staged: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Return collected and unrecorded amounts by the plan and billing period in the metadata."""

    def get_string_field(field: str) -> Column:
        value = F.col("fields")[field]
        return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))

    fields = parse_json_object("metadata", "plan variant, periodo variant")
    payments = staged.withColumn("fields", fields).select(
        "payment_id",
        "amount",
        get_string_field("plan").alias("plan_name"),
        get_string_field("periodo").alias("billing_period"),
    )
    is_missing = ~F.col("recorded")
    return (
        flag_recorded(payments, *ledgers)
        .groupBy("plan_name", "billing_period")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_missing).alias("n_missing"),
            total("amount").alias("total_amount"),
            total("amount", is_missing).alias("missing_amount"),
        )
    )


def open_item_aging(
    staged: DataFrame, accounts: DataFrame, *ledgers: DataFrame
) -> DataFrame:
    """Bucket each payer's unrecorded amounts by age as of the latest staged payment's date."""
    as_of_date = staged.agg(day(F.max("created_at"))).scalar()
    age = F.col("age")
    payer_totals = (
        find_open_items(staged, *ledgers)
        .withColumn("age", F.datediff(as_of_date, day("created_at")))
        .groupBy(normalize_key_column("tax_id"))
        .agg(
            F.count("*").alias("n_items"),
            F.max(age).alias("oldest_days"),
            total("amount", age <= 30).alias("amount_0_30"),
            total("amount", age.between(31, 90)).alias("amount_31_90"),
            total("amount", age > 90).alias("amount_over_90"),
            total("amount", age.isNull()).alias("amount_undated"),
        )
    )
    account_numbers = select_account_numbers(accounts).distinct()
    joined = payer_totals.join(
        account_numbers, F.col("tax_id") == F.col("account_number"), "left"
    )
    has_account = F.isnotnull("account_number").alias("has_account")
    return joined.select("tax_id", has_account, *payer_totals.columns[1:])


def top_missing_payers(
    staged: DataFrame, *ledgers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` payers by unrecorded amount for each month."""
    payer_totals = (
        find_open_items(staged, *ledgers)
        .dropna(subset=["tax_id", "created_at"])
        .groupBy(
            calendar_date("created_at").alias("created_month"),
            normalize_key_column("tax_id"),
        )
        .agg(F.count("*").alias("n_items"), total("amount").alias("open_amount"))
    )
    # Spark pushes the rank limit below the shuffle, so each task shuffles only its
    # top N rows per month.
    rank_window = Window.partitionBy("created_month").orderBy(
        F.desc("open_amount"), "tax_id"
    )
    return (
        payer_totals.withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .select("created_month", "place", "tax_id", "n_items", "open_amount")
    )


def account_statements(
    staged: DataFrame, accounts: DataFrame, ledger: DataFrame, clinic_ledger: DataFrame
) -> DataFrame:
    """List each account's booked entries and open items in time order, with running totals of each."""

    def to_statement_lines(
        rows: DataFrame, kind: str, id_column: str, time_column: str
    ) -> DataFrame:
        return rows.select(
            normalize_key_column("tax_id"),
            F.lit(kind).alias("line_kind"),
            F.col(id_column).alias("source_id"),
            F.col(time_column).alias("line_at"),
            F.col("amount").cast("decimal(19,4)"),
        )

    booked = to_statement_lines(ledger, "booked", "ledger_id", "paid_at")
    unrecorded = to_statement_lines(
        find_open_items(staged, ledger, clinic_ledger), "open", "row_id", "created_at"
    )
    account_numbers = select_account_numbers(accounts).distinct()
    account_lines = lookup(
        booked.unionByName(unrecorded),
        account_numbers,
        "inner",
        account_number="tax_id",
    )
    line_amounts = {
        kind: F.coalesce(F.when(F.col("line_kind") == kind, F.col("amount")), F.lit(0))
        for kind in ("booked", "open")
    }
    running_totals = scan(
        account_lines,
        ["tax_id"],
        [F.asc_nulls_last("line_at"), "line_kind", "source_id"],
        n_before=sum_before(F.lit(1)),
        **{kind: sum_before(amount) for kind, amount in line_amounts.items()},
    )
    return running_totals.select(
        "tax_id",
        (F.col("n_before") + 1).alias("line_no"),
        *booked.columns[1:],
        *(
            (F.col(kind) + line_amounts[kind])
            .cast("decimal(29,4)")
            .alias(f"{kind}_total")
            for kind in line_amounts
        ),
    )

"""Process a backlog of payment records in monthly batches, using the store as the checkpoint."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import day
from tallyline.operators.lifecycle import merge_states, extract_payment_states
from tallyline.operators.repeats import dedup_by_payment_id
from tallyline.plans.lookups import build_key_prefilter, semi_join
from tallyline.plans.scratch import materialize, new_scratch_path, scratch_scope
from tallyline.service.cycle import SMALLEST_ID_FIRST_ORDER, Cycle, open_cycle
from tallyline.settings import Settings
from tallyline.sources.files import RootedFileSystem
from tallyline.sources.store import Store, Table
from tallyline.sources.tables import Books

PAYMENT_STATES = Table(
    "payment_states",
    """
    payment_id string, status string, amount decimal(10,2), tax_id string,
    created_at timestamp_ntz, first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz
    """,
    key=("payment_id",),
)


def split_by_month(
    df: DataFrame, time_col: str, after: date | None = None
) -> dict[date, DataFrame]:
    """Return one DataFrame per calendar month of `time_col`, oldest first.

    If `after` is given, only months that start after that date are included. The input is read
    once and written partitioned by month, so each DataFrame scans only its own partition.
    """
    spark = df.sparkSession
    month_start = F.trunc(day(time_col), "month")
    filtered = df.where(
        month_start > F.lit(after) if after else month_start.isNotNull()
    )
    path = new_scratch_path(spark)
    filtered.withColumn("month", month_start).write.parquet(path, partitionBy="month")
    reader = spark.read.schema(df.schema)
    return {
        date.fromisoformat(partition.removeprefix("month=")): reader.parquet(
            f"{path}/{partition}"
        )
        for partition in RootedFileSystem(spark, path).names("")
    }


def catch_up(
    store: Store,
    records: DataFrame,
    books: Books,
    *,
    report: bool = False,
    force: bool = False,
    settings: Settings = Settings(),
    after_load: Callable[[Cycle], None] = lambda cycle: None,
) -> None:
    """Run one cycle for each month that the store has not committed yet.

    The `after_load` hook is called between each cycle's load and posting steps. It can abort the
    cycle by raising.
    """
    last_month = store.snapshot().last_note("month")
    with scratch_scope(store.spark):
        months = split_by_month(
            records, "fetched_at", last_month and date.fromisoformat(last_month)
        )
        for month_start, month_records in months.items():
            with open_cycle(store, books, settings=settings) as cycle:
                cycle.run.notes["month"] = month_start.isoformat()
                cycle.load(month_records, skip=dedup_by_payment_id())
                after_load(cycle)
                cycle.examine(report=report, force=force, ties=SMALLEST_ID_FIRST_ORDER)


def upsert_payment_states(store: Store, records: DataFrame) -> None:
    """Upsert payment records into the current-state table, writing only the affected payments."""
    with scratch_scope(store.spark):
        upsert_observed_states(store, materialize(extract_payment_states(records)))


def upsert_observed_states(store: Store, updates: DataFrame) -> None:
    """Upsert the materialized output of `extract_payment_states` into the current-state table."""
    with store.run(compact=[PAYMENT_STATES]) as run:
        states = [updates]
        if run.before.has(PAYMENT_STATES):
            existing = run.before.read(
                PAYMENT_STATES, narrow=build_key_prefilter(updates, "payment_id")
            )
            states.append(semi_join(existing, updates, payment_id="payment_id"))
        run.upsert(PAYMENT_STATES, merge_states(*states))

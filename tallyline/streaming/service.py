"""Streaming service that runs a full reconciliation cycle on each micro-batch of new pages."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.columns import first_matching_name
from tallyline.functions.text import normalize_key_column
from tallyline.operators.posting import NO_ACCOUNT, POST, RECORDED
from tallyline.operators.repeats import dedup_by_record
from tallyline.plans.lookups import union_by_name
from tallyline.service.accounting import hand_over
from tallyline.service.cycle import Cycle
from tallyline.service.layout import EXAMINED, POSTINGS, CYCLE_INPUT_TABLES
from tallyline.settings import Settings
from tallyline.sources.store import Run, Snapshot, Store
from tallyline.sources.tables import Books
from tallyline.streaming.runner import start_micro_batch_query

POLL_INTERVAL = timedelta(minutes=10)


def reconcile_stream(
    pages: DataFrame,
    store: Store,
    load_books: Callable[[], Books],
    *,
    every: timedelta | None = POLL_INTERVAL,
    report: bool = True,
    force: bool = False,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Stage, report and post a stream of pages, reloading the books for each micro-batch.

    The checkpoint tracks which pages are new, so no time window applies. Only exact duplicates are
    skipped: a payment redelivered with a corrected payer is evaluated for posting again.
    """

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        cycle = Cycle(run, load_books(), settings.feed.wall_time(), settings)
        cycle.load(cycle.receive(batch_df), skip=dedup_by_record())
        cycle.examine(report=report, force=force)

    export = partial(hand_over, store, settings.accounting)
    return start_micro_batch_query(
        pages, store, process_batch, every, CYCLE_INPUT_TABLES, afterwards=export
    )


def get_payment_outcomes(snapshot: Snapshot) -> DataFrame:
    """Return the outcome and posting of each payment id examined with `force=True`."""
    posting = F.struct(normalize_key_column("tax_id"), "amount").alias("posting")
    postings = snapshot.read(POSTINGS).select("payment_id", posting)
    examined = snapshot.read(EXAMINED).select("payment_id", "recorded", "reportable")
    payments = (
        union_by_name(examined, postings)
        .where(F.isnotnull("payment_id"))
        .groupBy(normalize_key_column("payment_id"))
        .agg(
            F.count("posting").alias("n_postings"),
            F.min("posting").alias("posting"),
            F.bool_or("recorded").alias("recorded"),
            F.bool_or("reportable").alias("reportable"),
        )
    )
    # Duplicates that arrive after a posting count as recorded, so check for a posting first.
    conditions = {POST: F.col("n_postings") > 0, RECORDED: F.col("recorded")}
    outcome = first_matching_name(conditions, NO_ACCOUNT)
    return payments.select(
        "payment_id",
        outcome.alias("outcome"),
        "n_postings",
        (F.col("reportable") & (outcome != RECORDED)).alias("in_report"),
        "posting.*",
    )

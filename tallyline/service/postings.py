"""Store postings, merge them into the ledger and export them to accounting."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.clock import day, timestamp_ntz_lit
from tallyline.functions.columns import total
from tallyline.functions.text import key
from tallyline.operators.matching import find_unreconciled, prefilter_payment_ids
from tallyline.operators.posting import filter_posted
from tallyline.plans.lookups import union_by_name
from tallyline.plans.ordering import number_rows
from tallyline.service.layout import LEDGER, POSTINGS
from tallyline.settings import FeedSettings
from tallyline.sources.locations import Location, scan_table
from tallyline.sources.store import Run, Store

EXISTING = "existing"
FORCED = "forced"
REQUESTED = "requested"

_ORIGIN_KEYS = ["origin", "origin_key"]


class ControlTotalsMismatch(RuntimeError):
    """The control totals read back from the target differ from those sent."""


def write_postings(
    run: Run, decisions: DataFrame, origin: str, origin_key_col: str
) -> None:
    """Append one posting for each decision to post."""
    origin_cols = {"origin": F.lit(origin), "origin_key": F.col(origin_key_col)}
    run.append(POSTINGS, filter_posted(decisions).withColumns(origin_cols))


def import_ledger(store: Store, ledger: DataFrame) -> None:
    """Copy the main ledger into the store if it does not exist there yet."""
    if not store.snapshot().has(LEDGER):
        origin_cols = {"origin": F.lit(EXISTING), "origin_key": F.col("ledger_id")}
        store.publish(LEDGER, ledger.withColumns(origin_cols))


def merge_into_ledger(
    store: Store,
    postings: DataFrame,
    now: datetime | None = None,
    feed: FeedSettings = FeedSettings(),
) -> None:
    """Insert the postings missing from the store's ledger, assigning each a new ledger id.

    Postings are matched on their origin keys as well as their payment id, so the merge is
    idempotent even when the payment id is null.
    """
    with store.run() as run:
        ledger = run.before.read(LEDGER)
        recorded_ids = prefilter_payment_ids(postings, ledger)
        already_merged = ledger.where(F.col("origin") != EXISTING)
        new_postings = find_unreconciled(postings, recorded_ids).join(
            already_merged, _ORIGIN_KEYS, "anti"
        )
        max_id = ledger.agg(F.coalesce(F.max("ledger_id"), F.lit(0))).scalar()
        entries = number_rows(new_postings, _ORIGIN_KEYS, "number").withColumns(
            {
                "ledger_id": max_id + F.col("number"),
                "paid_at": F.col("created_at"),
                "recorded_at": timestamp_ntz_lit(feed.wall_time(now)),
            }
        )
        run.append(LEDGER, entries)


def control_totals(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Compute control totals per payment date, so sender and receiver can verify an export."""
    return postings.groupBy(*group_cols, day("created_at").alias("paid_on")).agg(
        F.count("*").alias("n_postings"),
        F.count_distinct(key("tax_id")).alias("n_accounts"),
        F.count_if(F.isnull("payment_id")).alias("n_without_id"),
        total("amount").alias("total_amount"),
    )


def export_postings(postings: DataFrame, target: Location) -> DataFrame:
    """Append the stored postings missing from `target` and return control totals read back from it.

    The export is idempotent: resending a batch or resuming a partial one creates no duplicates.
    """
    spark = postings.sparkSession
    schema = f"{POSTINGS.columns}, batch_id bigint"
    target.append(postings.limit(0))
    new_postings = postings.join(
        scan_table(spark, target, schema), _ORIGIN_KEYS, "anti"
    )
    target.append(new_postings.select(*postings.columns))

    received = scan_table(spark, target, schema).join(postings, _ORIGIN_KEYS, "semi")
    sent_and_received = union_by_name(
        postings.withColumn("sent", F.lit(True)), received
    )
    totals = control_totals(sent_and_received, "sent").drop("sent")
    if not totals.groupBy(*totals.columns).count().where("count != 2").isEmpty():
        raise ControlTotalsMismatch(
            f"{target} does not hold the postings as they were sent"
        )
    return control_totals(received)

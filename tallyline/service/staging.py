"""Read and maintain the staging table and its status flags.

Staging is the union of the store's own rows and any `external` rows loaded before the store
existed. A cycle never rewrites either. It appends its results to EXAMINED, which is merged on read.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.columns import any_of, is_true, nulls_last
from tallyline.functions.text import key
from tallyline.operators.ingest import assign_row_keys, add_batch_metadata
from tallyline.operators.matching import group_by_payment
from tallyline.operators.report import filter_pending
from tallyline.operators.resume import get_staging_watermarks, find_missed_payments
from tallyline.plans.lookups import lookup, union_by_name
from tallyline.service.layout import (
    BACKFILLED,
    EXAMINED,
    MERGED_COPIES,
    REMOVED_COPIES,
    STAGED,
)
from tallyline.settings import Settings
from tallyline.sources.store import Snapshot, Store


def with_row_keys(external: DataFrame) -> DataFrame:
    """Derive `row_key` from `row_id` for rows loaded outside the store."""
    return external.withColumn("row_key", F.col("row_id").cast("string"))


def import_staging(store: Store, external: DataFrame) -> None:
    """Initialize an empty store from an external staging table, preserving its batch ids.

    This is a no-op if the store was already initialized this way.
    """
    snapshot = store.snapshot()
    if snapshot.last_note("staging_imported"):
        return
    if snapshot.last_batch() is not None:
        raise ValueError(
            f"{store.root} has runs that know nothing of the rows to import"
        )
    with store.run(get_staging_watermarks(external).first().last_batch_id or 0) as run:
        run.notes["staging_imported"] = True
        run.replace(STAGED, with_row_keys(external))


def read_loaded_rows(
    snapshot: Snapshot, external: DataFrame | None = None
) -> DataFrame:
    """Read all staged rows as originally loaded, without status updates from later runs."""
    if external is None:
        return snapshot.read(STAGED)
    return union_by_name(snapshot.read(STAGED), with_row_keys(external))


def high_water_marks(external: DataFrame) -> tuple[int | None, DataFrame]:
    """Return the max batch id and a one-row DataFrame with the max creation time, in one scan."""
    # Collect the timestamp as a string, since Spark supports more years than Python's datetime.
    created_at_str = F.col("latest_created_at").cast("string")
    created_at, batch_id = (
        get_staging_watermarks(external).select(created_at_str, "last_batch_id").first()
    )
    return batch_id, external.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("long").alias("row_id"),
        F.lit(created_at).cast("timestamp_ntz").alias("created_at"),
    )


def read_pending_rows(
    snapshot: Snapshot, external: DataFrame | None = None
) -> DataFrame:
    """Read the staged rows that no run has examined.

    Reconciliation always covers every pending row, so the store's older batches are skipped.
    """
    last_examined_batch = snapshot.last_batch(noting=EXAMINED.name)
    store_pending = filter_pending(snapshot.read(STAGED, after=last_examined_batch))
    if external is None:
        return store_pending
    external_pending = filter_pending(external)
    if last_examined_batch is not None:
        external_pending = external_pending.join(
            snapshot.read(EXAMINED), "row_id", "anti"
        )
    return union_by_name(store_pending, with_row_keys(external_pending))


def mark_processed() -> Column:
    """Return the merged `processed` flag: true if already set or if any run examined the row."""
    return F.col("processed") | F.isnotnull("marked_by")


def mark_reported() -> Column:
    """Return the merged `reported` flag: true if the row was found missing, otherwise unchanged."""
    return F.when(F.col("found_missing"), True).otherwise(F.col("reported"))


def read_staging(snapshot: Snapshot, external: DataFrame | None = None) -> DataFrame:
    """Read staging with current flags. `marked_by` is the batch that examined a row, if any."""
    status_updates = snapshot.read(EXAMINED).select(
        "row_key",
        F.col("reported").alias("found_missing"),
        F.col("batch_id").alias("marked_by"),
    )
    return (
        read_loaded_rows(snapshot, external)
        .join(status_updates, "row_key", "left")
        .withColumns({"processed": mark_processed(), "reported": mark_reported()})
        .drop("found_missing")
    )


def backfill(
    store: Store,
    records: DataFrame,
    accounts: DataFrame,
    now: datetime | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Stage missed payments from before the store's resume point and return them with the cause."""
    with store.run() as run:
        missed = find_missed_payments(
            records, run.before.read(STAGED), accounts, settings.rules
        )
        with_metadata = add_batch_metadata(
            missed, run.batch_id, settings.feed.wall_time(now)
        )
        backfill_rows = run.keep(assign_row_keys(with_metadata, run.key_prefix()))
        run.append(STAGED, backfill_rows, blank=["row_id", "reported"])
        return run.append(BACKFILLED, backfill_rows, blank=["row_id"])


def deduplicate(store: Store) -> DataFrame:
    """Rewrite the store's staging table, keeping each payment's first row and archiving duplicates.

    Returns the new table with `n_copies` and a `conflicting` flag for duplicates that differed.
    """

    def has_conflict(col_name: str) -> Column:
        return (F.min(col_name) != F.max(col_name)) | F.count(col_name).between(
            1, F.count("*") - 1
        )

    load_order = F.struct(*nulls_last("row_id"), "batch_id", "row_key")
    flags = ("processed", "reported")
    with store.run() as run:
        staged = read_staging(run.before)
        duplicate_groups = run.keep(
            group_by_payment(staged)
            .agg(
                F.count("*").alias("n_copies"),
                F.min_by("row_key", load_order).alias("survivor_key"),
                F.min("row_id").alias("survivor_row_id"),
                any_of(map(has_conflict, ("tax_id", "amount", "created_at"))).alias(
                    "conflicting"
                ),
                *(F.bool_or(flag).alias(f"any_{flag}") for flag in flags),
            )
            .where("n_copies > 1")
        )
        joined = lookup(staged, duplicate_groups, payment_id=key("payment_id"))
        is_duplicate = is_true(F.col("row_key") != F.col("survivor_key"))
        merged_flags = {
            flag: is_true(F.col(flag) | F.col(f"any_{flag}")) for flag in flags
        }
        run.replace(STAGED, joined.where(~is_duplicate).withColumns(merged_flags))
        run.append(
            REMOVED_COPIES,
            joined.where(is_duplicate).withColumn("loaded_by", F.col("batch_id")),
        )
        dedup_stats = run.append(
            MERGED_COPIES, duplicate_groups.withColumnRenamed("survivor_key", "row_key")
        )
    return (
        store.read(STAGED)
        .join(dedup_stats.drop("batch_id"), "row_key", "left")
        .fillna({"n_copies": 1, "conflicting": False})
    )

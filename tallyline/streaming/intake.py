"""Streaming ingestion of deliveries, with deduplicated staging and alerting."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.text import key, normalize_key_column
from tallyline.operators import ingest
from tallyline.operators.matching import find_unreconciled
from tallyline.plans.lookups import (
    build_key_prefilter,
    only_absent,
    same,
    union_by_name,
)
from tallyline.service.cycle import append_staged
from tallyline.service.layout import HELD, OUTBOX, STAGED
from tallyline.service.outbox import write_alerts
from tallyline.settings import Settings
from tallyline.sources.store import Run, Store, Table
from tallyline.streaming.runner import start_micro_batch_query, recall

WITHOUT_ID = Table("without_id", HELD.columns)

DELIVERY_DEDUP_KEY = ("payment_id", "tax_id", "amount", "created_at")


def start_deduplicated_staging(
    deliveries: DataFrame,
    store: Store,
    accounts: DataFrame,
    staged: DataFrame,
    every: timedelta | None = None,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Stage each payment version missing from `staged` once, however late its duplicates arrive.

    Held and rejected rows are quarantined, as are rows without a payment id, which cannot be
    deduplicated.
    """
    verdict = F.col("verdict")
    is_stageable = (verdict == ingest.ACCEPTED) & F.isnotnull("payment_id")

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        incoming = run.keep(batch_df)
        prefilter = build_key_prefilter(incoming, key("payment_id"))
        classified = ingest.assign_verdicts(incoming, accounts, settings.rules)
        versions = (
            classified.where(is_stageable)
            .select(
                normalize_key_column("payment_id"),
                *ingest.PAYMENT_COLUMNS[1:],
                "verdict",
            )
            .dropDuplicates(DELIVERY_DEDUP_KEY)
        )
        new_versions = only_absent(
            find_unreconciled(versions, prefilter(staged)),
            prefilter(run.before.read(STAGED)),
            nulls_match=True,
            **same(*DELIVERY_DEDUP_KEY),
        )
        quarantined = classified.where(
            ~is_stageable & (verdict != ingest.DROPPED)
        ).withColumn(
            "verdict",
            F.when(verdict == ingest.ACCEPTED, WITHOUT_ID.name).otherwise(verdict),
        )
        append_staged(
            run, union_by_name(new_versions, quarantined), settings.feed.wall_time()
        )

    approved = deliveries.where(ingest.verdict_prefilter(ingest.ACCEPTED))
    payments = ingest.apply_row_rules(approved, settings.rules)
    return start_micro_batch_query(
        payments, store, process_batch, every, compact=[STAGED]
    )


def start_deduplicated_alerts(
    deliveries: DataFrame,
    store: Store,
    accounts: DataFrame,
    recipients: DataFrame,
    every: timedelta | None = None,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Alert on held transfers once per (payment id, tax id), in the first batch containing it."""
    transfer_key = F.struct(
        normalize_key_column("payment_id"), normalize_key_column("tax_id")
    ).alias("transfer")

    def process_batch(run: Run, batch_df: DataFrame) -> None:
        incoming = run.keep(batch_df)
        held = ingest.filter_by_verdict(ingest.HELD, incoming, accounts, settings.rules)
        existing_alerts = recall(
            run,
            OUTBOX,
            incoming.withColumnRenamed("id", "payment_id"),
            key("payment_id"),
        )
        deduplicated = held.select("*", transfer_key).dropDuplicates(["transfer"])
        new_transfers = deduplicated.join(
            existing_alerts.select(transfer_key), "transfer", "anti"
        )
        write_alerts(run, new_transfers, recipients, settings.mail)

    transfers = deliveries.where(ingest.verdict_prefilter(ingest.HELD))
    return start_micro_batch_query(
        transfers, store, process_batch, every, compact=[OUTBOX]
    )

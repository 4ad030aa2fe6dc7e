"""Reconciliation between the provider feed and the configured accounting tables."""

from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyline.service.cycle import Pages, open_cycle, reconcile_increment
from tallyline.service.layout import POSTINGS
from tallyline.service.postings import export_postings
from tallyline.service.snapshot import LOOKUP_KEYS
from tallyline.settings import AccountingSettings, Settings
from tallyline.sources.locations import Folder, scan_table
from tallyline.sources.store import Store
from tallyline.sources.tables import SCHEMAS, Books, table_path


def with_default_locations(
    accounting: AccountingSettings, folder: str
) -> AccountingSettings:
    """Default each unset table location in `accounting` to its path under `folder`."""
    unconfigured_tables = (
        name
        for name, location in vars(accounting).items()
        if location is None and name in SCHEMAS
    )
    return replace(
        accounting,
        **{name: Folder(table_path(folder, name)) for name in unconfigured_tables},
    )


def read_books(spark: SparkSession, accounting: AccountingSettings) -> Books:
    """Read the current accounting tables.

    Fails if a required table is not configured, cannot be read or has the wrong schema.
    """
    table_names = (
        name for name in LOOKUP_KEYS if name != "staged" or accounting.staged
    )
    return Books(
        **{
            name: _read_accounting_table(spark, accounting, name)
            for name in table_names
        }
    )


def reconcile_with_accounting(
    store: Store, feed: Pages, settings: Settings, **options: Any
) -> int:
    """Reload the accounting tables, run one cycle, export its postings and return the batch id.

    `options` are passed to `reconcile_increment`.
    """
    books = read_books(store.spark, settings.accounting)
    batch_id = reconcile_increment(store, feed, books, settings=settings, **options)
    hand_over(store, settings.accounting)
    return batch_id


def hand_over(store: Store, accounting: AccountingSettings) -> None:
    """Export committed postings missing from accounting's postings table, if one is configured.

    The export is idempotent: the next call completes an interrupted one without duplicates.
    """
    if accounting.postings is not None:
        export_postings(store.read(POSTINGS), accounting.postings)


def release_transfers(
    store: Store, settings: Settings, now: datetime | None = None
) -> None:
    """In a separate run, stage the held transfers whose account has been opened by `now`."""
    account_openings = _read_accounting_table(
        store.spark, settings.accounting, "account_openings"
    )
    with open_cycle(
        store, read_books(store.spark, settings.accounting), now, settings
    ) as cycle:
        cycle.release_held(account_openings)


def _read_accounting_table(
    spark: SparkSession, accounting: AccountingSettings, name: str
) -> DataFrame:
    if (location := getattr(accounting, name)) is None:
        raise ValueError(f"the settings do not say where {name} lies")
    return scan_table(spark, location, SCHEMAS[name])

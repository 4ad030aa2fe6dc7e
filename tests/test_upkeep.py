"""Merges, rewrites, snapshots and exports are idempotent."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tallyline.service import layout, postings, snapshot, staging
from tallyline.service.catch_up import PAYMENT_STATES, upsert_payment_states
from tallyline.sources.locations import (
    CatalogTable,
    Folder,
    RelationalTable,
    SchemaMismatch,
    scan_table,
)
from tallyline.sources.tables import Tables
from tests.builders import (
    CREATED_AT,
    CUSTOMER,
    NOW,
    to_multiset,
    books,
    make_delivery,
    make_ledger_entry,
    make_dataframe,
    make_staged_row,
)


@pytest.fixture
def some_postings(spark):
    precise_timestamp = CREATED_AT.replace(microsecond=1)
    rows = [
        (
            "forced",
            key,
            payment_id,
            CUSTOMER + " ",
            Decimal("1.2345"),
            precise_timestamp,
            1,
        )
        for key, payment_id in (("1", "new "), ("2", None), ("3", ""), ("4", "booked"))
    ]
    return make_dataframe(spark, f"{layout.POSTINGS.columns}, batch_id bigint", rows)


def test_backfill_is_idempotent(spark, store):
    staging.import_staging(
        store,
        make_dataframe(spark, "staged", [make_staged_row(1, "known", created_at=NOW)]),
    )
    deliveries_df = make_dataframe(
        spark,
        "payments",
        [make_delivery("known"), make_delivery("lost"), make_delivery("lost ")],
    )
    accounts_df = books(spark).accounts
    assert to_multiset(
        staging.backfill(store, deliveries_df, accounts_df), "cause"
    ) == {"not_fetched": 1}
    assert staging.backfill(store, deliveries_df, accounts_df).isEmpty()
    pending_df = staging.read_pending_rows(store.snapshot())
    assert to_multiset(pending_df, "payment_id", "batch_id") == {
        ("known", 7): 1,
        ("lost", 8): 1,
    }


def test_deduplication_archives_duplicates_and_preserves_earlier_snapshots(
    spark, store
):
    rows = [
        make_staged_row(5, "a"),
        make_staged_row(6, "a ", processed=True),
        make_staged_row(7, ""),
    ]
    staging.import_staging(
        store, make_dataframe(spark, "staged", [*rows, make_staged_row(8, "")])
    )
    initial_snapshot = store.snapshot()
    staging.deduplicate(store)
    deduplicated_rows = to_multiset(
        store.read(layout.STAGED), "row_id", "processed", "batch_id"
    )
    assert deduplicated_rows == {(5, True, 7): 1, (7, False, 7): 1, (8, False, 7): 1}
    assert to_multiset(
        store.read(layout.REMOVED_COPIES), "row_id", "survivor_row_id"
    ) == {(6, 5): 1}
    assert initial_snapshot.read(layout.STAGED).count() == 4


def test_ledger_merge_is_idempotent_and_assigns_new_ids(spark, store, some_postings):
    postings.import_ledger(
        store,
        make_dataframe(
            spark,
            "ledger",
            [make_ledger_entry(40, "booked "), make_ledger_entry(7, None)],
        ),
    )
    for _ in range(2):
        postings.merge_into_ledger(store, some_postings)
    merged_rows = to_multiset(store.read(layout.LEDGER), "ledger_id", "payment_id")
    assert merged_rows == {
        (7, None): 1,
        (40, "booked "): 1,
        (41, "new "): 1,
        (42, None): 1,
        (43, ""): 1,
    }


def test_older_delivery_never_overwrites_a_newer_state(spark, store):
    newer = make_delivery(status="refunded", fetched_at=NOW)
    older = make_delivery(fetched_at=CREATED_AT)
    for record in (newer, older, older):
        upsert_payment_states(store, make_dataframe(spark, "payments", [record]))
    states = to_multiset(
        store.read(PAYMENT_STATES), "status", "first_fetched_at", "last_fetched_at"
    )
    assert states == {("refunded", CREATED_AT, NOW): 1}


@pytest.mark.parametrize("kind", ["parquet", "orc", "catalog"])
def test_export_is_lossless_and_idempotent(spark, tmp_path, some_postings, kind):
    target = (
        CatalogTable("handover")
        if kind == "catalog"
        else Folder(str(tmp_path / kind), kind)
    )
    target.append(some_postings.where("origin_key = '2'"))
    for _ in range(2):
        totals_df = postings.export_postings(some_postings, target)
    assert to_multiset(totals_df) == {
        (CREATED_AT.date(), 4, 1, 1, Decimal("4.9380")): 1
    }
    assert to_multiset(target.read(spark)) == to_multiset(some_postings)


def test_export_fails_on_control_totals_mismatch(tmp_path, some_postings):
    target = Folder(str(tmp_path))
    next_day = F.col("created_at") + F.lit(timedelta(days=1))
    target.append(some_postings.limit(1).withColumn("created_at", next_day))
    with pytest.raises(postings.ControlTotalsMismatch):
        postings.export_postings(some_postings, target)


def test_snapshot_copies_folders_and_catalog_tables_unchanged(spark, store, folders):
    tables = Tables(spark, folders["odd"])
    tables.accounts.selectExpr(
        "account_number AS ACCOUNT_NUMBER", "1 AS x"
    ).createTempView("crm")
    sources = snapshot.folder_sources(folders["odd"]) | {
        "accounts": CatalogTable("crm")
    }
    snapshot_tables = snapshot.take_snapshot(store, sources)
    for name in sources:
        assert to_multiset(getattr(snapshot_tables, name)) == to_multiset(
            getattr(tables, name)
        )


def test_snapshot_fails_on_invalid_source(store, folders, tmp_path):
    sources = snapshot.folder_sources(folders["odd"])
    with pytest.raises(SchemaMismatch, match="no column ledger_id"):
        snapshot.take_snapshot(store, sources | {"ledger": sources["clinic_ledger"]})
    with pytest.raises(AnalysisException):
        snapshot.take_snapshot(
            store, sources | {"ledger": Folder(str(tmp_path / "absent"))}
        )
    assert store.snapshot().last_batch() is None


def test_source_types_may_widen_but_not_narrow(spark):
    spark.sql("SELECT 1 AS id, 1 AS flag, 1.005 AS amount").createTempView("legacy")
    source = CatalogTable("legacy")
    widened_df = scan_table(
        spark, source, "id bigint, flag boolean, amount decimal(19,4)"
    )
    assert to_multiset(widened_df) == {(1, True, Decimal("1.005")): 1}
    with pytest.raises(SchemaMismatch, match="holds amount"):
        scan_table(spark, source, "amount decimal(10,2)")


def test_relational_table_str_omits_credentials():
    # The URL and password are dummy test values.
    url = "jdbc:x://db.example;password=made-up"
    table = RelationalTable(url, "ledger", {"password": "made-up"})
    assert "made-up" not in str(table)

"""Tests for the CLI and settings file loading."""

import json
import sys
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tallyline.cli import main
from tallyline.jobs.catalog import all_jobs
from tallyline.service import layout
from tallyline.settings import ColumnLengthLimits, MailSettings, Rules, Settings
from tallyline.sources.landing import land_pages
from tallyline.sources.locations import CatalogTable, SchemaMismatch
from tallyline.sources.tables import table_path
from tests.builders import (
    CREATED_AT,
    CUSTOMER,
    NOW,
    make_arrow_table,
    to_multiset,
    body,
    make_default_books,
    make_delivery,
    make_dataframe,
    make_page,
    write_tables,
)


@pytest.fixture
def service_options(spark, tmp_path, store):
    landing_dir = str(tmp_path / "landing")
    land_pages(
        make_dataframe(
            spark, "feed_pages", [make_page(make_delivery("1"), make_delivery("2"))]
        ),
        landing_dir,
    )
    data_dir = write_tables(tmp_path / "tables", **make_default_books())
    return ["--data", data_dir, "--pages", landing_dir, "--store", store.root]


def test_lists_all_jobs_with_descriptions(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)


def test_job_writes_output(spark, folders, tmp_path):
    output_dir = str(tmp_path / "result")
    main(["job", "preview_report", "--data", folders["odd"], "--output", output_dir])
    assert min(to_multiset(spark.read.parquet(output_dir), "line_no")) == 1


def test_job_rejects_ledger_without_payment_id_column(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    pq.write_table(
        make_arrow_table("ledger_id bigint", [(1,)]), table_path(data_dir, "ledger")
    )
    with pytest.raises(SchemaMismatch, match="no column payment_id"):
        main(["job", "force_post_missing", "--data", data_dir])


def test_missing_settings_file_exits_with_error(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["cycle", "--settings", str(tmp_path / "absent.toml")])
    assert "No such file" in capsys.readouterr().err


def test_cycle_posts_only_when_forced(service_options, store, capsys):
    main(["cycle", *service_options, "--now", "2024-02-01T00:00:00Z"])
    assert json.loads(capsys.readouterr().out)["examined"]["in_report"] == 2
    assert store.read(layout.POSTINGS).isEmpty()


def test_serve_resumes_from_store_written_by_cycle(service_options, store, capsys):
    main(["cycle", *service_options, "--no-report"])
    main(["serve", *service_options, "--drain", "--force"])
    assert to_multiset(store.read(layout.POSTINGS), "payment_id") == {"1": 1, "2": 1}
    capsys.readouterr()
    main(["runs", "--store", store.root])
    runs = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [(run["batch_id"], run["loaded"]["staged"]) for run in runs] == [
        (2, 0),
        (1, 2),
    ]


def test_cycle_with_fetch_function_posts_to_catalog_exactly_once(
    spark, store, tmp_path, monkeypatch
):
    responses = {0: body(make_delivery("1"), make_delivery("booked")), 1000: body()}

    def fetch(begin, end, offset, limit):
        return responses[offset if begin <= CREATED_AT <= end else 1000]

    monkeypatch.setitem(sys.modules, "provider_client", SimpleNamespace(fetch=fetch))
    tables = make_default_books() | {"clinic_ledger": [("booked",)]}
    for name, rows in tables.items():
        make_dataframe(spark, name, rows).write.saveAsTable(f"own_{name}")
    table_config = "".join(
        f'{name}.name = "own_{name}"\n' for name in [*tables, "postings"]
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f"[feed]\nfirst_start = 2024-01-10T20:00:00\n[accounting]\n{table_config}"
    )
    command = [
        "cycle",
        "--fetch",
        "provider_client:fetch",
        "--settings",
        str(settings_path),
        "--force",
    ]
    command += ["--store", store.root, "--now", "2024-01-11T01:00:00"]

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(
            CatalogTable, "append", Mock(side_effect=OSError("stopped by the test"))
        )
        main(command)
    for _ in range(2):
        main(command)
        assert to_multiset(spark.table("own_postings"), "payment_id", "batch_id") == {
            ("1", 1): 1
        }


def test_release_command_stages_a_held_transfer(spark, store, tmp_path, capsys):
    pages = [
        make_page(make_delivery(operation_type="money_transfer")),
        make_page(page_offset=1000),
    ]
    tables = {"feed_pages": pages, "account_openings": [(CUSTOMER, NOW)]}
    options = [
        "--data",
        write_tables(tmp_path / "tables", **tables),
        "--store",
        store.root,
    ]
    main(["cycle", *options, "--recorded", table_path(options[1], "feed_pages")])
    main(["release", *options])
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["released"] == {
        "released": 1
    }
    with pytest.raises(ValueError, match="do not say where"):
        main(["release", "--store", store.root])


def test_settings_file_overrides_only_specified_keys(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[mail]\ncopy_recipients = ["a@example.com"]\n[rules.limits]\npayment_id = 12'
    )
    assert Settings.from_file(settings_path) == Settings(
        Rules(limits=ColumnLengthLimits(payment_id=12)),
        MailSettings(copy_recipients=("a@example.com",)),
    )
    settings_path.write_text("[mail]\ncopies = 1")
    with pytest.raises(ValueError, match="unknown settings: copies"):
        Settings.from_file(settings_path)

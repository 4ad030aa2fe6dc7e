"""Runs commit atomically, and scratch tables are stored in the shared folder."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyline.plans.scratch import materialize, scratch_scope, get_shared_folder
from tallyline.sources.files import RootedFileSystem
from tallyline.sources.store import ConcurrentRun, Store, Table
from tests.builders import to_multiset, make_dataframe

NOTES = Table("notes", "name string, n int")
COUNTS = Table("counts", NOTES.columns, key=("name",))


@pytest.fixture
def rows(spark):
    return lambda *values: make_dataframe(spark, NOTES.columns, values)


def test_rows_are_visible_only_after_commit(store, rows):
    initial_snapshot = store.snapshot()
    with store.run() as run:
        run.append(NOTES, rows(("a", 1)))
        run.notes["purpose"] = "test"
        assert store.read(NOTES).isEmpty()
    assert to_multiset(store.read(NOTES)) == {("a", 1, 1): 1}
    assert store.snapshot().last_note("purpose") == "test"
    assert initial_snapshot.read(NOTES).isEmpty()


def test_aborted_run_is_not_visible_and_its_batch_id_is_reused(spark, store, rows):
    with pytest.raises(KeyboardInterrupt), store.run() as run:
        run.append(NOTES, rows(("lost", 1)))
        run.route(rows(("lost", 2)), F.lit(NOTES.name))
        raise KeyboardInterrupt
    restarted_store = Store(spark, store.root)
    with restarted_store.run() as run:
        run.append(NOTES, rows(("kept", 1)))
    assert to_multiset(restarted_store.read(NOTES)) == {("kept", 1, 1): 1}


def test_retry_overwrites_its_batch_even_when_empty(store, rows):
    for name in ("first", "second"):
        with store.run() as run:
            run.append(NOTES, rows((name, 1)))
    with store.run(2) as run:
        assert to_multiset(run.before.read(NOTES), "name") == {"first": 1}
    assert to_multiset(store.read(NOTES), "name") == {"first": 1}
    with pytest.raises(ValueError, match="builds on it"), store.run(1):
        pass


def test_concurrent_writer_is_rejected(store, rows):
    with pytest.raises(ConcurrentRun), store.run() as slow_run:
        slow_run.append(NOTES, rows(("slow", 1)))
        with store.run() as fast_run:
            fast_run.append(NOTES, rows(("fast", 1)))
    assert to_multiset(store.read(NOTES), "name") == {"fast": 1}


def test_writer_that_loses_commit_race_is_rejected(store, rows, monkeypatch):
    original_publish = RootedFileSystem.publish_text

    def publish_after_concurrent_commit(*args):
        monkeypatch.undo()
        with store.run() as fast_run:
            fast_run.append(NOTES, rows(("fast", 1)))
        original_publish(*args)

    monkeypatch.setattr(
        RootedFileSystem, "publish_text", publish_after_concurrent_commit
    )
    with pytest.raises(ConcurrentRun), store.run() as slow_run:
        slow_run.append(NOTES, rows(("slow", 1)))
    assert to_multiset(store.read(NOTES), "name") == {"fast": 1}


def test_upserts_deletes_and_compaction(store, rows):
    with store.run() as run:
        run.upsert(COUNTS, rows(("a", 1), ("b", 1), (None, 1), ("c", 1)))
    with store.run() as run:
        run.upsert(
            COUNTS, rows(("a", None), ("b", 0), (None, 2)), F.col("n").eqNullSafe(0)
        )
    assert to_multiset(store.read(COUNTS)) == {
        ("a", None, 2): 1,
        (None, 2, 2): 1,
        ("c", 1, 1): 1,
    }
    with store.run() as run:
        run.compact(COUNTS)
        run.upsert(COUNTS, rows(("b", 3), ("a", 3)))
    current_df = store.read(COUNTS)
    assert set(to_multiset(current_df, "name", "n")) == {
        ("a", 3),
        ("b", 3),
        (None, 2),
        ("c", 1),
    }
    assert all(run.name in file for file in current_df.inputFiles())


def test_compaction_rewrites_each_row_once_and_lists_obsolete_folders(
    store, rows, monkeypatch
):
    monkeypatch.setattr("tallyline.sources.store.RUNS_BETWEEN_COMPACTIONS", 3)
    for n in range(1, 8):
        with store.run(compact=[NOTES]) as run:
            run.append(NOTES, rows(("a", n)))
    snapshot = store.snapshot()
    folder_prefixes = [folder.split("=")[0] for folder in snapshot.folders(NOTES.name)]
    assert folder_prefixes == ["packed", "packed", "run", "run"]
    assert sorted(to_multiset(snapshot.read(NOTES), "n").elements()) == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
    ]
    assert set(to_multiset(snapshot.read(NOTES, after=4), "n")) == {5, 6, 7}
    assert [Path(folder).name[:5] for folder in store.leftovers()] == [
        f"run={n}" for n in "12345"
    ]


def test_scope_removes_only_its_own_scratch_tables(spark, rows):
    shared_folder = Path(get_shared_folder(spark))
    outer_df = materialize(rows(("a", 1)))
    initial_paths = set(shared_folder.iterdir())
    with scratch_scope(spark):
        materialize(outer_df)
        assert len(set(shared_folder.iterdir()) - initial_paths) == 1
    assert set(shared_folder.iterdir()) == initial_paths
    assert outer_df.count() == 1


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"

"""Transactional Parquet tables, updated one numbered run at a time.

A run writes each table to a separate directory, then writes one small commit record. Readers list
only the directories of committed runs, so each run is atomic. Committed data is immutable: a retry
writes new directories, and its commit record supersedes the earlier one.

    <root>/turns/<n>.json                the n-th commit record, which only one run can write
    <root>/commits/<run>.json            the same record, indexed by run name
    <root>/table=<name>/run=<run>/       rows appended by the run
    <root>/table=<name>/packed=<run>/    earlier run directories, compacted into one
    <root>/table=<name>/base=<run>/      rows that replace everything before the run

A store supports a single writer. If two runs overlap, the second to commit is rejected.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache, cached_property
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tallyline.plans.scratch import materialize, new_shared_path, scratch_scope
from tallyline.sources.files import RootedFileSystem

# Daily compaction, assuming one run every ten minutes.
RUNS_BETWEEN_COMPACTIONS = 144


class ConcurrentRun(RuntimeError):
    """Raised when another run committed to the store while this one was in progress."""


@dataclass(frozen=True)
class Table:
    """A table definition. Rows get a `batch_id`; with a `key`, reads return the latest per key."""

    name: str
    columns: str
    key: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The storage schema, including metadata columns."""
        schema = StructType.fromDDL(self.columns)
        if "batch_id" not in schema.names:
            schema.add("batch_id", LongType())
        return schema.add("deleted", BooleanType()) if self.key else schema

    @property
    def names(self) -> list[str]:
        """The column names, excluding `batch_id` and `deleted`."""
        return [
            name for name in self.schema.names if name not in ("batch_id", "deleted")
        ]


class Store:
    """The tables under `root`, which defaults to a new path in the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.files = RootedFileSystem(spark, root or new_shared_path(spark, "store"))
        self.root = self.files.root

    def snapshot(self) -> "Snapshot":
        """Return a point-in-time view of the store, isolated from later commits."""
        return Snapshot(self, self._commits())

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of a table."""
        return self.snapshot().read(table)

    def read_latest(self, table: Table) -> DataFrame:
        """Read the rows that the latest run added to a table."""
        snapshot = self.snapshot()
        return snapshot.read(table, after=(snapshot.last_batch() or 0) - 1)

    def publish(self, table: Table, df: DataFrame, **commit_metadata: Any) -> DataFrame:
        """Overwrite a table in a dedicated run and read it back."""
        with self.run() as run:
            run.replace(table, df)
            run.notes.update(commit_metadata)
        return self.read(table).select(table.names)

    @contextmanager
    def run(
        self, batch_id: int | None = None, compact: Sequence[Table] = ()
    ) -> Iterator["Run"]:
        """Start the next batch, or `batch_id`, and commit it if the block exits without an error.

        Passing the latest committed batch ID retries that batch and replaces all its output. Every
        `RUNS_BETWEEN_COMPACTIONS` batches, the run first compacts the tables in `compact`.
        """
        commits = self._commits()
        latest_batch_id = Snapshot(self, commits).last_batch()
        batch_id = (latest_batch_id or 0) + 1 if batch_id is None else batch_id
        if latest_batch_id is not None and batch_id < latest_batch_id:
            raise ValueError(
                f"batch {batch_id} cannot be redone: batch {latest_batch_id} builds on it"
            )
        prior_commits = [
            commit for commit in commits if _parse_batch_id(commit) < batch_id
        ]
        run_name = f"{batch_id}_{len(commits) - len(prior_commits)}_{uuid4().hex[:12]}"
        run = Run(self, batch_id, run_name, Snapshot(self, prior_commits))
        if batch_id % RUNS_BETWEEN_COMPACTIONS == 0:
            for table in compact:
                run.compact(table)
        with scratch_scope(self.spark):
            yield run
        now = datetime.now(UTC).isoformat()
        record = json.dumps(
            {"batch_id": batch_id, "run": run_name, "committed_at": now, **run.notes}
        )
        try:
            self.files.publish_text("turns", f"{len(commits)}.json", record)
        except FileExistsError:
            raise ConcurrentRun(
                f"batch {batch_id} was not committed to {self.root}"
            ) from None
        self._list_commit(record)

    def leftovers(self) -> list[str]:
        """List unreferenced directories, which are safe to delete while nothing is running."""
        snapshot = self.snapshot()
        table_dirs = (
            name for name in self.files.names("") if name.startswith("table=")
        )
        return [
            f"{self.root}/{table_dir}/{directory}"
            for table_dir in table_dirs
            for directory in sorted(
                set(self.files.names(table_dir))
                - set(snapshot.folders(table_dir.removeprefix("table=")))
            )
        ]

    def scan(self, table: Table, directories: list[str]) -> DataFrame:
        """Read the given directories of a table, whether committed or not."""
        if not directories:
            null_exprs = (
                f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}"
                for c in table.schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        paths = (
            f"{self.root}/table={table.name}/{directory}" for directory in directories
        )
        reader = self.spark.read.schema(table.schema)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _commits(self) -> list[str]:
        run_names = [name.removesuffix(".json") for name in self.files.names("commits")]
        # A run recorded in turns/ is committed, even if it stopped before writing to commits/.
        if self.files.exists(unindexed_path := f"turns/{len(run_names)}.json"):
            run_names.append(self._list_commit(self.files.read_text(unindexed_path)))
        return sorted(run_names, key=lambda name: tuple(map(int, name.split("_")[:2])))

    def _list_commit(self, record: str) -> str:
        run_name = json.loads(record)["run"]
        with suppress(FileExistsError):
            self.files.publish_text("commits", f"{run_name}.json", record)
        return run_name


class Snapshot:
    """A view of the store over a fixed set of committed runs."""

    def __init__(self, store: Store, commits: list[str]):
        self._store = store
        self._runs = {_parse_batch_id(run_name): run_name for run_name in commits}
        self._names_in = cache(store.files.names)

    def last_batch(self, noting: str | None = None) -> int | None:
        """Return the latest batch ID, optionally among commit records with the key `noting`."""
        if noting is None:
            return max(self._runs, default=None)
        return next(
            (record["batch_id"] for record in self.records() if noting in record), None
        )

    def has(self, table: Table) -> bool:
        """Return whether any run has written the table."""
        return bool(self.folders(table.name))

    def records(self) -> Iterator[dict[str, Any]]:
        """Yield the commit records, newest first."""
        for run_name in reversed(self._runs.values()):
            yield json.loads(self._store.files.read_text(f"commits/{run_name}.json"))

    def last_note(self, name: str) -> Any:
        """Return the latest commit metadata value for the key `name`, or None if never set."""
        return next((record[name] for record in self.records() if name in record), None)

    def read(
        self,
        table: Table,
        after: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read a table, optionally limited to rows written after batch `after`.

        `narrow` prefilters on key columns before the shuffle that merges row versions.
        """
        directories = self.folders(table.name, after)
        df = narrow(self._store.scan(table, directories))
        if after is not None:
            df = df.where(F.col("batch_id") > after)
        if not table.key:
            return df
        if len(directories) > 1:
            value_cols = [name for name in table.schema.names if name not in table.key]
            df = df.groupBy(*table.key).agg(
                *(F.max_by(c, "batch_id").alias(c) for c in value_cols)
            )
        return df.where(~F.col("deleted")).select(*table.names, "batch_id")

    def folders(self, table_name: str, after: int | None = None) -> list[str]:
        """List a table's active directories, or those that may hold rows after batch `after`."""
        existing_dirs = (
            set(self._names_in(f"table={table_name}")) if self._runs else set()
        )
        active_dirs: list[str] = []
        for run_name in (
            name
            for batch_id, name in self._runs.items()
            if after is None or batch_id > after
        ):
            if f"base={run_name}" in existing_dirs:
                active_dirs = [f"base={run_name}"]
            elif f"packed={run_name}" in existing_dirs:
                active_dirs = [
                    *(d for d in active_dirs if not d.startswith("run=")),
                    f"packed={run_name}",
                ]
            if f"run={run_name}" in existing_dirs:
                active_dirs.append(f"run={run_name}")
        return active_dirs


class Run:
    """One attempt at a batch. `before` is the pre-batch snapshot; `notes` holds commit metadata."""

    def __init__(self, store: Store, batch_id: int, name: str, before: Snapshot):
        self.store = store
        self.batch_id = batch_id
        self.name = name
        self.before = before
        self.notes: dict[str, Any] = {}
        self._steps = count(1)

    def read(self, table: Table) -> DataFrame:
        """Read an unkeyed table, including the rows that this run has appended so far."""
        return self.before.read(table).unionByName(self.added(table))

    def added(self, table: Table) -> DataFrame:
        """Read the rows that this run has appended to a table so far."""
        return self._rows_in(table, f"run={self.name}")

    def append(
        self, table: Table, df: DataFrame, blank: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows with the `blank` columns set to null, and read back only those rows."""
        directory = f"run={self.name}/step={next(self._steps)}"
        self._write(
            table,
            df,
            directory,
            {"batch_id": self.batch_id} | dict.fromkeys(blank, "NULL"),
        )
        return self.store.scan(table, [directory])

    def route(self, df: DataFrame, table_name: Column) -> Callable[[Table], DataFrame]:
        """Append each row to its `table_name` table in one pass. Return a reader for those rows."""
        step = next(self._steps)
        partition_cols = {
            "table": table_name,
            "run": F.lit(self.name),
            "step": F.lit(step),
        }
        output_df = df.withColumns(
            {"batch_id": F.lit(self.batch_id).cast("long"), **partition_cols}
        )
        output_df.write.parquet(
            self.store.root, mode="append", partitionBy=list(partition_cols)
        )
        return lambda table: self._rows_in(table, f"run={self.name}/step={step}")

    def discard(self, table: Table) -> None:
        """Delete only the rows that this run has appended to a table."""
        self.store.files.remove(f"table={table.name}/run={self.name}")

    def upsert(
        self, table: Table, df: DataFrame, delete: Column | bool = False
    ) -> DataFrame:
        """Upsert one row per key, writing a tombstone where `delete` is true."""
        return self.append(table, df.withColumn("deleted", F.lit(delete)))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace all earlier rows with `df`, preserving its `batch_id` column if present."""
        batch_id_expr = "batch_id" if "batch_id" in df.columns else self.batch_id
        self._write(
            table,
            df,
            f"base={self.name}",
            {"batch_id": batch_id_expr, "deleted": "false"},
        )

    def compact(self, table: Table) -> None:
        """Rewrite a keyed table without stale rows, or merge an unkeyed table's run directories."""
        run_dirs = [
            directory
            for directory in self.before.folders(table.name)
            if directory.startswith("run=")
        ]
        if run_dirs and table.key:
            self.replace(table, self.before.read(table))
        elif run_dirs:
            self._write(
                table, self.store.scan(table, run_dirs), f"packed={self.name}", {}
            )

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse until the run ends."""
        return materialize(df, self.store.spark)

    def keep_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialize a DataFrame with `keep` and count its rows in the same pass."""
        observation = Observation()
        materialized_df = self.keep(
            df.observe(observation, F.count("*").alias("n_rows"))
        )
        return materialized_df, observation.get.get("n_rows", 0)

    def key_prefix(self) -> str:
        """Return a key prefix that is unique across calls and batches."""
        return f"{self.batch_id}-{next(self._steps)}-"

    def _rows_in(self, table: Table, directory: str) -> DataFrame:
        entries = self.store.files.names(f"table={table.name}/{directory}")
        return self.store.scan(table, [directory] if entries else [])

    def _write(
        self, table: Table, df: DataFrame, directory: str, overrides: dict[str, Any]
    ) -> None:
        cast_exprs = (
            f"CAST({overrides.get(c.name, c.name)} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in table.schema
        )
        df.selectExpr(*cast_exprs).write.parquet(
            f"{self.store.root}/table={table.name}/{directory}"
        )


def _parse_batch_id(run_name: str) -> int:
    return int(run_name.split("_")[0])

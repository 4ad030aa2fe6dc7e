"""Take a validated snapshot of all source tables, so every step of a run sees the same rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import key
from tallyline.plans.lookups import union_by_name
from tallyline.sources.locations import Folder, Location, scan_table
from tallyline.sources.store import Store, Table
from tallyline.sources.tables import SCHEMAS, Books, table_path

LOOKUP_KEYS = {
    "staged": "payment_id",
    "ledger": "payment_id",
    "clinic_ledger": "payment_id",
    "accounts": "account_number",
    "recipients": "name",
}

_SNAPSHOT_TABLES = {
    name: Table(f"source_{name}", SCHEMAS[name]) for name in LOOKUP_KEYS
}


def folder_sources(base_path: str, with_staged: bool = True) -> dict[str, Location]:
    """Map each source table name to its location under `base_path`."""
    table_names = (name for name in LOOKUP_KEYS if with_staged or name != "staged")
    return {name: Folder(table_path(base_path, name)) for name in table_names}


def read_validated_books(spark: SparkSession, sources: Mapping[str, Location]) -> Books:
    """Read the source tables, raising if any is unreadable or does not match its schema."""
    return Books(
        **{
            name: scan_table(spark, location, SCHEMAS[name])
            for name, location in sources.items()
        }
    )


def take_snapshot(store: Store, sources: Mapping[str, Location]) -> Books:
    """Copy all sources into the store in a single run. Nothing is written unless all can be read."""
    source_dfs = vars(read_validated_books(store.spark, sources))
    with store.run() as run:
        for name in sources:
            run.replace(_SNAPSHOT_TABLES[name], source_dfs[name])
    snapshot = store.snapshot()
    return Books(
        **{
            n: snapshot.read(_SNAPSHOT_TABLES[n]).select(source_dfs[n].columns)
            for n in sources
        }
    )


def describe_books(books: Books) -> DataFrame:
    """Profile each table: row count, null and distinct lookup key counts, and total amount."""

    def profile_table(name: str, lookup_key: str) -> DataFrame:
        df = getattr(books, name)
        total_amount = F.sum("amount") if "amount" in df.columns else F.lit(None)
        return df.agg(
            F.lit(name).alias("source_table"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(lookup_key)).alias("n_null_keys"),
            F.count_distinct(key(lookup_key)).alias("n_keys"),
            total_amount.cast("decimal(29,4)").alias("total_amount"),
        )

    return union_by_name(
        *(profile_table(name, lookup_key) for name, lookup_key in LOOKUP_KEYS.items())
    )

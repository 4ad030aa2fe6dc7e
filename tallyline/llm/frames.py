"""DataFrame helpers shared by the operators: document keys, lookup joins and broadcasts."""

from collections.abc import Callable
from typing import TypeVar
from uuid import uuid4

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.plans.scratch import materialize
from tallyline.session import unless_chosen

KEY_COLUMNS = ("id", "digest")
NULL_ID_SENTINEL = (1 << 63) - 1
MAX_BROADCAST_KEYS = 1_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Model = TypeVar("Model")


def document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Return the key that identifies and orders documents: the integer id, then a text hash.

    Null ids sort last. Rows with the same key are duplicates of one document.
    """
    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NULL_ID_SENTINEL))
    return {"id": doc_id, "digest": F.xxhash64(text_col)}


def select_keyed_texts(
    docs: DataFrame, id_col: str, text_col: str, **extra: Column
) -> DataFrame:
    """Select `id`, `digest` and `text`, followed by the `extra` columns."""
    columns = {
        **document_key(id_col, text_col),
        "text": F.col(text_col).cast("string"),
        **extra,
    }
    return docs.select(*(value.alias(name) for name, value in columns.items()))


def restore_original_id(id_col: str) -> Column:
    """Recover the id passed to `document_key` by mapping the sentinel back to null."""
    return F.nullif(F.col(id_col), F.lit(NULL_ID_SENTINEL))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    name = temp_column_name()
    df = df.withColumn(name, struct_col)
    field_names = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in field_names}).drop(
        name
    )


def join_lookup(
    df: DataFrame, table: DataFrame, how: str = "left", **keys: Column
) -> DataFrame:
    """Add the non-key columns of `table` (one row per key); `keys` derives join keys from `df`."""
    aliases = {name: temp_column_name() for name in table.columns}
    # Compute the join keys first to avoid shuffling text that is only needed to derive them.
    left_keys = {name: temp_column_name() for name in keys}
    df = df.withColumns({left_keys[name]: value for name, value in keys.items()})
    conditions = [F.col(left_keys[name]) == F.col(aliases[name]) for name in keys]
    joined = df.join(table.withColumnsRenamed(aliases), conditions, how)
    lookup_cols = {
        name: F.col(aliases[name]) for name in table.columns if name not in keys
    }
    return joined.withColumns(lookup_cols).drop(*left_keys.values(), *aliases.values())


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of fixed-width keys if it is small enough."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def broadcast_model(df: DataFrame, model: Model) -> Callable[[], Model]:
    """Broadcast a model of bounded size and return a loader for tasks to call.

    The model's class is serialized with it, so executors do not need this package installed.
    """
    pickled = df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files immediately afterwards.

    Otherwise they fill the executors' disks until a later garbage collection.
    """
    with unless_chosen(df.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        return materialize(df)

"""Replay stored tables through a streaming job to rebuild its results or test restart recovery."""

from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.plans.scratch import new_scratch_path, scratch_scope
from tallyline.session import unless_chosen
from tallyline.sources.files import RootedFileSystem
from tallyline.sources.landing import TIMESTAMP_FORMAT_OPTIONS, stream_pages

# Partitions to land before each query start; each partition is one micro-batch.
_PARTS_PER_START = ((0, 1), (2,))
_N_PARTS = sum(map(len, _PARTS_PER_START))


def replay(start_query: Callable[..., StreamingQuery], *tables: DataFrame) -> None:
    """Stream all rows of the tables through `start_query(*streams)`, restarting the query once.

    Rows are distributed round-robin across micro-batches, so most arrive out of order.
    """

    def read_stream(table: DataFrame, path: str, files_per_batch: int) -> DataFrame:
        reader = table.sparkSession.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        )
        return reader.schema(table.schema).parquet(path, recursiveFileLookup=True)

    _replay(start_query, tables, "parquet", read_stream)


def replay_pages(
    start_query: Callable[[DataFrame], StreamingQuery], pages: DataFrame
) -> None:
    """Like `replay`, but read from a landing directory of JSON files, as the service does."""

    def read_stream(table: DataFrame, path: str, files_per_batch: int) -> DataFrame:
        return stream_pages(
            table.sparkSession, path, maxFilesPerTrigger=files_per_batch
        )

    _replay(start_query, (pages,), "json", read_stream)


def _replay(
    start_query: Callable[..., StreamingQuery],
    tables: tuple[DataFrame, ...],
    file_format: str,
    read_stream: Callable[[DataFrame, str, int], DataFrame],
) -> None:
    spark = tables[0].sparkSession
    with scratch_scope(spark):
        source_dirs = [_write_replay_partitions(table, file_format) for table in tables]
        file_counts = [
            max(len(source_dir.names("waiting/part=0")), 1)
            for source_dir in source_dirs
        ]
        streams = list(
            map(
                read_stream,
                tables,
                (f"{source_dir.root}/landed" for source_dir in source_dirs),
                file_counts,
            )
        )
        # A query keeps its initial shuffle partition count, and each adds overhead to every batch.
        n_partitions = max(sum(file_counts), spark.sparkContext.defaultParallelism)
        for parts in _PARTS_PER_START:
            for source_dir, part in product(source_dirs, parts):
                if f"part={part}" in source_dir.names("waiting"):
                    source_dir.move(f"waiting/part={part}", f"landed/{part}")
            with unless_chosen(spark, {"spark.sql.shuffle.partitions": n_partitions}):
                query = start_query(*streams)
            try:
                query.awaitTermination()
            finally:
                query.stop()


def _write_replay_partitions(table: DataFrame, file_format: str) -> RootedFileSystem:
    """Create a scratch directory with the table's partitions in `waiting` and an empty `landed`."""
    source_dir = RootedFileSystem(
        table.sparkSession, new_scratch_path(table.sparkSession)
    )
    partitioned = table.withColumn("part", F.monotonically_increasing_id() % _N_PARTS)
    partitioned.write.save(
        f"{source_dir.root}/waiting",
        file_format,
        partitionBy="part",
        **TIMESTAMP_FORMAT_OPTIONS,
    )
    source_dir.make_folder("landed")
    return source_dir

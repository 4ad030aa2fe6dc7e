"""Tests for sharding: balance, contiguous slots, partitioning independence and a single shuffle."""

import random
import zlib
from collections import defaultdict

import pytest

from tallyline.llm import jobs
from tallyline.llm.sharding import assign_shards, write_shards
from tests.builders import to_multiset
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    make_documents_with_ids,
    get_executed_plan,
)


def assert_sharding_invariants(rows, n_shards: int, tolerance: float = 0.01):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert set(rows_by_shard) <= set(range(n_shards))
    mean_size = sum(row.size for row in rows) / n_shards
    max_deviation = max(tolerance * mean_size, *(row.size for row in rows))
    for shard_rows in (rows_by_shard[shard_id] for shard_id in range(n_shards)):
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= max_deviation


def test_splits_hot_key_and_colocates_small_groups(spark):
    rng = random.Random(1)
    texts = [f"{n}" + "é" * rng.randrange(40) for n in range(2000)] * 2 + [
        "hot" * 20
    ] * 2000
    assignments = []
    for n_partitions in (3, 50):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", n_partitions)
        assignments.append(
            collect_sorted_by_id(assign_shards(make_documents(session, texts), 7))
        )
    assert assignments[0] == assignments[1]
    assert_sharding_invariants(assignments[0], 7)
    shards_by_text = defaultdict(set)
    for row in assignments[0]:
        shards_by_text[row.text].add(row.shard)
    assert [text for text, shards in shards_by_text.items() if len(shards) > 1] == [
        "hot" * 20
    ]


@pytest.mark.parametrize("n_shards", [1, 40])
def test_handles_small_input_with_edge_case_and_long_rows(spark, n_shards):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "x" * 2_000_000),
        (4, "twice"),
        (4, "twice"),
    ]
    sharded_rows = assign_shards(
        make_documents_with_ids(spark, rows), n_shards
    ).collect()
    assert sorted(row.size for row in sharded_rows) == [16, 16, 18, 21, 21, 2_000_016]
    assert_sharding_invariants(sharded_rows, n_shards)


def test_shards_are_written_as_partition_directories(spark, tmp_path):
    sharded_df = assign_shards(make_documents(spark, map(str, range(100))), 4)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == to_multiset(sharded_df)


def test_job_shuffles_once_without_python_udfs(spark, folders):
    sharded_df = jobs.balanced_shards(spark, folders["medium"])
    assert get_executed_plan(sharded_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_executed_plan(sharded_df)
    docs = collect_sorted_by_id(jobs.read_table(spark, folders["medium"], "documents"))
    texts = [doc.text.encode() for doc in docs]
    rows = collect_sorted_by_id(sharded_df)
    assert [row[1:4] for row in rows] == [
        (len(t) + 16, zlib.crc32(t), "bytes") for t in texts
    ]
    assert_sharding_invariants(rows, 40)

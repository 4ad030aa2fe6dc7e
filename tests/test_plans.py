"""The plan shapes give what the obvious single-task versions give, and do spread hot keys."""

import random
from collections import Counter
from itertools import groupby, pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyline.jobs import feed, loading, reconciliation, reports, streams
from tallyline.operators import ingest, matching
from tallyline.plans import graph, lookups, ordering
from tallyline.service.cycle import open_cycle, reconcile_increment
from tallyline.sources.store import Store, Table
from tallyline.sources.tables import Tables
from tallyline.streaming.runner import recall
from tests.builders import (
    NOW,
    to_multiset,
    make_default_books,
    make_delivery,
    make_ledger_entry,
    make_dataframe,
    make_page,
    make_staged_row,
    write_tables,
)


def make_session(spark, **settings):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name.replace('_', '.')}", value)
    return session


def get_final_plan(rows) -> str:
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("by", [["grp"], []])
def test_scan_equals_a_plain_window_when_groups_span_slices(spark, by):
    rng = random.Random(3)
    values = [
        (
            rng.choice(["hot", "hot", "hot", None, str(n % 40)]),
            n,
            rng.choice([n % 7] + [None] * 30),
        )
        for n in range(600)
    ]
    rows = make_dataframe(
        make_session(spark, shuffle_partitions=23), "grp string, n int, v int", values
    )
    scanned = ordering.scan(
        rows,
        by,
        [F.desc("n")],
        below=ordering.sum_before("v"),
        above=ordering.sum_after("v"),
        top=ordering.max_before("v"),
        last=ordering.previous_non_null("v"),
        next=ordering.next_non_null("v"),
    )
    window = Window.partitionBy(*by).orderBy(F.desc("n"))
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    after = window.rowsBetween(1, Window.unboundedFollowing)
    expected = rows.select(
        "*",
        F.coalesce(F.sum("v").over(before), F.lit(0)).alias("below"),
        F.coalesce(F.sum("v").over(after), F.lit(0)).alias("above"),
        F.max("v").over(before).alias("top"),
        F.last("v", ignorenulls=True).over(before).alias("last"),
        F.first("v", ignorenulls=True).over(after).alias("next"),
    )
    assert to_multiset(scanned) == to_multiset(expected)
    tasks = to_multiset(
        scanned.withColumn("task", F.spark_partition_id()), "task", "below"
    )
    assert max(Counter(task for task, _ in tasks.elements()).values()) < len(values) / 3
    numbered = ordering.number_rows(rows, [F.desc("n")], "line")
    assert to_multiset(numbered, "n", "line") == Counter(
        (n, 600 - n) for n in range(600)
    )


def test_changes_are_scanned_in_one_sort_although_runs_span_slices(spark, monkeypatch):
    timelines = {
        "hot": ["a"] * 150 + [None] * 70 + ["a", "b"] * 40 + ["b"] * 100,
        None: [None, None, "a"],
        **{str(n): ["a", "a", "b", "a"][: n % 5] for n in range(60)},
    }
    values = [
        (name, n, v) for name, line in timelines.items() for n, v in enumerate(line)
    ]
    expected = Counter()
    for name, line in timelines.items():
        starts = [next(run) for _, run in groupby(range(len(line)), line.__getitem__)]
        for number, (start, end) in enumerate(pairwise([*starts, None])):
            expected[name, start, line[start], number, end] += 1

    monkeypatch.setattr(
        ordering, "materialize", stored := Mock(wraps=ordering.materialize)
    )
    rows = make_dataframe(
        make_session(spark, shuffle_partitions=23),
        "grp string, n int, v string",
        values,
    )
    running = {
        "number": ordering.sum_before(F.lit(1)),
        "end": ordering.next_non_null("n"),
    }
    assert (
        to_multiset(ordering.scan_changes(rows, ["grp"], ["n"], "v", **running))
        == expected
    )
    assert stored.call_count == 1


def test_hot_key_of_a_lookup_is_split_even_between_aggregates(spark):
    session = make_session(
        spark,
        autoBroadcastJoinThreshold=-1,
        shuffle_partitions=16,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_advisoryPartitionSizeInBytes="16k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="16k",
    )
    rows = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS payment_id",
        "sha2(string(id), 256) AS payload",
    )
    flagged = matching.flag_recorded(rows, rows.where("payment_id < '5'"))
    totals = matching.group_by_payment(flagged).agg(F.max("payload"), F.max("recorded"))
    assert "skew=true" in get_final_plan(totals)


def test_narrowing_keeps_the_wanted_rows_and_gives_way_to_large_batches(
    spark, monkeypatch
):
    history = spark.range(100)
    batch = spark.range(3, 6)
    assert set(
        to_multiset(lookups.build_key_prefilter(batch, "id")(history), "id")
    ) == {3, 4, 5}
    monkeypatch.setattr(lookups, "MAX_BROADCAST_HASHES", 2)
    assert lookups.build_key_prefilter(batch, "id")(history) is history


def test_history_is_narrowed_before_it_is_shuffled(spark, store):
    states = Table("states", "id bigint", key=("id",))
    for _ in range(2):
        with store.run() as run:
            run.upsert(states, spark.range(100))
    with store.run() as run:
        recalled = recall(run, states, spark.range(3), "id")
    plan = get_final_plan(recalled)
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")
    assert to_multiset(recalled, "id") == {0: 1, 1: 1, 2: 1}


def test_load_shuffles_only_transfers_and_pushes_its_filter_to_the_scan(spark, folders):
    session = make_session(
        spark, autoBroadcastJoinThreshold=-1, maxMetadataStringLength=1000
    )
    tables = Tables(session, folders["small"])
    plan = get_final_plan(
        ingest.filter_by_verdict(ingest.ACCEPTED, tables.payments, tables.accounts)
    )
    assert "Exchange" not in plan[: plan.index("FileScan")]
    assert plan.count("EqualTo(status,approved)") == plan.count("payments.parquet") > 0
    assert "Python" not in plan


@pytest.fixture
def plan_lines(spark, monkeypatch):
    """The lines of the physical plans of all that is written, counted or fetched from now on."""
    lines, rows = [], spark.range(0)

    def recording(action):
        def record(self, *arguments, **options):
            run = getattr(self, "_df", self)
            if action.__name__ in ("count", "isEmpty"):
                run = run.groupBy().count()
            lines.extend(run._jdf.queryExecution().sparkPlan().toString().splitlines())
            return action(self, *arguments, **options)

        return record

    for owner, names in (rows, ["collect", "count", "isEmpty"]), (
        rows.write,
        ["parquet", "save"],
    ):
        for name in names:
            monkeypatch.setattr(
                type(owner), name, recording(getattr(type(owner), name))
            )
    return lines


@pytest.mark.parametrize(
    "job, table, wide_column, n_scans",
    [
        (loading.stage_payments, "payments", "metadata", 1),
        (feed.upsert_payment_state, "payments", "transaction_amount", 1),
        (feed.scan_payment_feed, "feed_pages", "body", 1),
        (reconciliation.reconcile_cycle, "feed_pages", "body", 1),
        # Once before the stop and once after it, however many months there are.
        (reconciliation.reconcile_restart, "payments", "metadata", 2),
    ],
)
def test_large_input_is_read_in_full_width_once(
    spark, tmp_path, plan_lines, job, table, wide_column, n_scans
):
    records = [
        make_delivery("1"),
        make_delivery("2", operation_type="money_transfer", fetched_at=NOW),
    ]
    pages = [make_page(*records), make_page(page_offset=1000)]
    folder = write_tables(
        tmp_path, payments=records, feed_pages=pages, **make_default_books()
    )
    assert job(make_session(spark, maxMetadataStringLength=5000), folder).collect()
    scans = [line for line in plan_lines if f"{folder}/{table}.parquet" in line]
    assert (
        sum(f"{wide_column}:" in scan.partition("ReadSchema")[2] for scan in scans)
        == n_scans
    )


def test_later_cycle_reads_staging_once_per_step_and_its_marks_once(
    spark, tmp_path, plan_lines
):
    session = make_session(spark, maxMetadataStringLength=5000)
    given = {
        "staged": [make_staged_row(1, "old")],
        "feed_pages": [make_page(make_delivery("new"))],
    }
    folder = write_tables(tmp_path, **given, **make_default_books())
    tables = Tables(session, folder)
    store = Store(session, str(tmp_path / "store"))
    with open_cycle(store, tables.books()) as first:
        first.examine(report=False, force=True)
    plan_lines.clear()
    batch_id = reconcile_increment(
        store, tables.feed_pages, tables.books(), now=NOW, force=True
    )

    def n_scans(path: str) -> int:
        return sum(path in line for line in plan_lines)

    # For the resume point, the known ids and the pending rows.
    assert n_scans(f"{folder}/staged.parquet") == 3
    assert n_scans(f"table=examined/run={first.run.name}") == 1
    assert n_scans(f"table=examined/run={batch_id}_") == 1


def test_deadline_batches_are_not_counted_and_read_their_bookings_once(
    spark, tmp_path, plan_lines
):
    staged = [make_staged_row(n, name) for n, name in enumerate("abc")]
    ledger = [make_ledger_entry(n, name) for n, name in enumerate("cda")]
    folder = write_tables(tmp_path, staged=staged, ledger=ledger)
    session = make_session(spark, maxMetadataStringLength=5000)
    assert to_multiset(
        streams.stream_overdue_payments(session, folder), "payment_id"
    ) == {"b": 1}
    # Each of the three batches reads its own, and all but the first also read the earlier ones.
    assert sum("table=bookings" in line for line in plan_lines) == 5
    assert not any("ReadSchema: struct<>" in line for line in plan_lines)
    assert sum("PushedFilters: [IsNull(row_id)]" in line for line in plan_lines) == 3


def test_narrowing_does_not_count_a_batch_of_known_size(spark, plan_lines):
    history = spark.range(100)
    batch = spark.range(3, 6)
    narrowed = lookups.build_key_prefilter(batch, "id", n_rows=3)(history)
    too_many = lookups.MAX_BROADCAST_HASHES + 1
    assert lookups.build_key_prefilter(batch, "id", n_rows=too_many)(history) is history
    assert not plan_lines
    assert set(to_multiset(narrowed, "id")) == {3, 4, 5}


def test_jobs_read_only_the_columns_that_they_need(spark, folders):
    plan = get_final_plan(loading.next_fetch_window(spark, folders["small"]))
    assert "struct<created_at:timestamp_ntz,batch_id:bigint>" in plan
    plan = get_final_plan(reports.top_missing_payers(spark, folders["small"]))
    assert "metadata" not in plan and "Partial" in plan


@pytest.fixture(scope="module", params=["64m", "2k"])
def tangle(request, spark):
    """A long chain, a hub and small clusters; in few partitions, or cut into many tiny ones."""
    rng = random.Random(5)
    chain = rng.sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(5001, 5400)),
        *(tuple(rng.sample(range(2000, 2300), 2)) for _ in range(170)),
    ]
    session = make_session(spark, adaptive_advisoryPartitionSizeInBytes=request.param)
    return edges, make_dataframe(session, "a long, b long", edges)


def compute_shortest_distances(edges, sources) -> dict[int, tuple[int, int]]:
    best = {source: (0, source) for source in sources}
    for _ in edges:
        for a, b in [*edges, *map(reversed, edges)]:
            if a in best:
                offer = (best[a][0] + 1, best[a][1])
                best[b] = min(best.get(b, offer), offer)
    return best


def test_connected_components(tangle):
    edges, table = tangle
    component = dict(graph.connected_components(table).collect())
    assert set(component) == {vertex for edge in edges for vertex in edge}
    assert all(component[a] == component[b] for a, b in edges)
    reached = compute_shortest_distances(edges, set(component.values()))
    assert {vertex: source for vertex, (_, source) in reached.items()} == component


def test_nearest_sources(tangle):
    edges, table = tangle
    sources = [edges[0][0], edges[40][0], 5003, 5002, *range(2000, 2300, 9), 9999]
    found = graph.nearest_sources(
        table, make_dataframe(table.sparkSession, "vertex long", zip(sources))
    )
    expected = compute_shortest_distances(edges, sources)
    assert to_multiset(found) == Counter(
        (v, *best) for v, best in expected.items() if v not in sources
    )


def test_long_chain_and_ring_over_many_partitions_take_few_passes(spark, monkeypatch):
    order = random.Random(6).sample(range(1, 1001), 1000)
    chain, ring = [0, *order[:700]], order[700:]
    edges = [*pairwise(chain), *pairwise([0, *ring, ring[0]])]
    session = make_session(spark, adaptive_advisoryPartitionSizeInBytes="2k")
    passes = Mock(wraps=graph._improvements)
    monkeypatch.setattr(graph, "_improvements", passes)
    sides = make_dataframe(session, "a long, b long", sorted(edges)), make_dataframe(
        session, "vertex long", [(0,)]
    )
    expected = {vertex: hops for hops, vertex in enumerate(chain) if hops}
    expected |= {vertex: 1 + min(n, len(ring) - n) for n, vertex in enumerate(ring)}
    assert dict(graph.nearest_sources(*sides).drop("source").collect()) == expected
    assert 2 < passes.call_count <= 15

"""Connected components and nearest sources in an undirected graph of bigint vertices.

Edges are rows `(a, b)`. Each iteration rebalances them to Spark's advisory partition size, which
also splits the edges of high-degree vertices, solves each partition locally, and merges the results
with an aggregate. Iteration continues until convergence, regardless of path length.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.plans.lookups import (
    flag_present,
    lookup,
    only_absent,
    semi_join,
    union_by_name,
)
from tallyline.plans.scratch import materialize


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    return edges.select(F.inline(F.array(F.struct("a", "b"), reversed_edge)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(vertex, component)` for every vertex with an edge; `component` is a member's id.

    Each iteration contracts every vertex into the connected vertex with the smallest hash found in
    its partitions. The hash is reseeded each iteration, so the graph shrinks by a constant
    factor regardless of topology (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    contractions = []
    for seed in count():
        contraction = _merge_neighbours(edges, seed)
        contractions.append(contraction)
        for endpoint in ("a", "b"):
            edges = (
                lookup(edges, contraction, vertex=endpoint)
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )
        cross_edges = edges.where(F.col("a") != F.col("b"))
        undirected = cross_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(undirected.distinct())
        if edges.isEmpty():
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        final_labels = labels.withColumnRenamed("component", "final")
        labels = lookup(contraction, final_labels, vertex="component").select(
            "vertex", F.coalesce("final", "component").alias("component")
        )
    return labels


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return `(vertex, hops, source)` for each non-source vertex reachable from `sources.vertex`.

    Ties in distance are broken by the smallest source id.
    """
    out_edges = only_absent(symmetrize_edges(edges), sources, vertex="b")
    out_edges = materialize(flag_present(out_edges, sources, "from_source", vertex="a"))
    reached = (
        out_edges.where("from_source")
        .groupBy(F.col("b").alias("vertex"))
        .agg(F.lit(1).alias("hops"), F.min("a").alias("source"))
    )

    # Removing the sources splits the graph into components. A component that stays in one
    # partition is solved in a single pass.
    inner_edges = out_edges.where(~F.col("from_source")).select("a", "b")
    components = connected_components(inner_edges.where(F.col("a") < F.col("b")))
    inner_edges = materialize(lookup(inner_edges, components, vertex="a"))
    seeded_edges = lookup(inner_edges, reached, vertex="a").fillna(
        {"hops": 0, "source": 0}
    )
    candidates = seeded_edges.hint("rebalance", "component").mapInPandas(
        _shortest_in_partition, "vertex long, hops int, source long"
    )
    reached = materialize(_select_nearest_source(union_by_name(reached, candidates)))
    updates = _improvements(
        inner_edges.withColumn("length", F.lit(1)), reached, reached
    )
    unconverged_edges = materialize(
        semi_join(inner_edges, updates, component="component")
    )
    return (
        reached
        if unconverged_edges.isEmpty()
        else _propagate_across_partitions(unconverged_edges, reached)
    )


def union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run task-local union-find on edges `(a, b)`; map each index to its set's smallest index."""
    root = root.copy()
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def _propagate_across_partitions(edges: DataFrame, reached: DataFrame) -> DataFrame:
    """Finish shortest paths by pointer jumping for components too large for one partition.

    Each edge starts as a jump that propagates distances from `a` to `b`. Every iteration doubles
    the jumps that end inside a chain, so a chain of length n takes about log2(n) iterations. Once
    all jumps end at a branch or a leaf, only vertices whose distance just improved are joined to
    them.
    """
    n_edges = edges.count()
    degrees = edges.groupBy("a").agg(
        F.count("*").alias("n"), F.bit_xor("b").alias("ends")
    )
    jumps = materialize(
        lookup(edges, degrees.where("n = 2"), a="a").selectExpr(
            "a", "b", "a AS first_step", "ends ^ b AS next_step", "1L AS length"
        )
    )
    updates, is_doubling = reached, True
    while is_doubling or not updates.isEmpty():
        updates = materialize(
            _select_nearest_source(
                _improvements(jumps, reached if is_doubling else updates, reached)
            )
        )
        reached = materialize(_select_nearest_source(union_by_name(reached, updates)))
        # Jumps around a cycle would double forever, so stop once their length reaches `n_edges`.
        if (
            is_doubling := is_doubling
            and not jumps.where(_can_extend_jump(n_edges)).isEmpty()
        ):
            jumps = materialize(_double_jumps(jumps, n_edges))
    return reached.withColumn("hops", F.col("hops").cast("int"))


def _can_extend_jump(n_edges: int) -> Column:
    return F.col("next_step").isNotNull() & (F.col("length") < n_edges)


def _double_jumps(jumps: DataFrame, n_edges: int) -> DataFrame:
    successors = jumps.select(
        "b", "first_step", F.struct("a", "next_step", "length").alias("sequel")
    )
    joined = lookup(
        jumps.where(_can_extend_jump(n_edges)),
        successors,
        b="a",
        first_step="next_step",
    )
    extended_jumps = joined.selectExpr(
        "sequel.a",
        "b",
        "first_step",
        "sequel.next_step",
        "length + sequel.length AS length",
    )
    return union_by_name(jumps.where(~_can_extend_jump(n_edges)), extended_jumps)


def _improvements(jumps: DataFrame, news: DataFrame, reached: DataFrame) -> DataFrame:
    """Extend the paths in `news` along `jumps` and return those that improve on `reached`."""
    candidates = lookup(jumps, news, "inner", vertex="a").withColumns(
        {"vertex": F.col("b"), "hops": F.col("hops") + F.col("length")}
    )
    current_best = reached.select("vertex", F.struct("hops", "source").alias("held"))
    return lookup(candidates, current_best, vertex="b").where(
        "held IS NULL OR struct(hops, source) < held"
    )


def _select_nearest_source(candidates: DataFrame) -> DataFrame:
    best = F.min(F.struct("hops", "source")).alias("best")
    return candidates.groupBy("vertex").agg(best).select("vertex", "best.*")


def _merge_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_edges = (
        symmetrize_edges(edges)
        .hint("rebalance", "a")
        .select(
            "a",
            "b",
            *(
                F.xxhash64(endpoint, F.lit(seed)).alias(f"rank_{endpoint}")
                for endpoint in "ab"
            ),
        )
    )
    local_labels = ranked_edges.mapInPandas(
        _components_in_partition, "vertex long, component long, rank long"
    )
    min_rank_label = F.min_by("component", F.struct("rank", "component")).alias(
        "component"
    )
    return materialize(local_labels.groupBy("vertex").agg(min_rank_label))


def _components_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each vertex with the lowest-ranked vertex connected to it within this partition."""
    pdfs = list(batches)
    if not pdfs:
        return
    edges = pd.concat(pdfs)
    endpoints = np.concatenate([edges["a"], edges["b"]])
    vertices, first_indices, vertex_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    ranks = np.concatenate([edges["rank_a"], edges["rank_b"]])[first_indices]
    rank_order = np.argsort(ranks, kind="stable")
    vertices = vertices[rank_order]
    ranks = ranks[rank_order]
    a, b = np.split(np.argsort(rank_order)[vertex_indices], 2)

    root = union_components(np.arange(len(vertices)), a, b)
    yield pd.DataFrame(
        {"vertex": vertices, "component": vertices[root], "rank": ranks[root]}
    )


def _shortest_in_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run BFS within this partition. Input `hops` is 1 if `a` is adjacent to a source, else 0."""
    pdfs = list(batches)
    if not pdfs:
        return
    edges = pd.concat(pdfs).sort_values("a")
    vertices, vertex_indices = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    a, b = np.split(vertex_indices, 2)
    edge_offsets = np.searchsorted(a, np.arange(len(vertices) + 1))
    hops = np.zeros(len(vertices), np.int32)
    source = np.zeros(len(vertices), np.int64)
    hops[a], source[a] = edges["hops"], edges["source"]

    frontier = np.flatnonzero(hops)
    while len(frontier):
        end_offsets = edge_offsets[frontier + 1]
        degree = end_offsets - edge_offsets[frontier]
        out_edges = np.repeat(end_offsets - degree.cumsum(), degree) + np.arange(
            degree.sum()
        )
        out_edges = out_edges[hops[b[out_edges]] == 0]
        out_edges = out_edges[np.argsort(source[a[out_edges]])]
        frontier, best = np.unique(b[out_edges], return_index=True)
        hops[frontier], source[frontier] = (
            hops[a[out_edges[best]]] + 1,
            source[a[out_edges[best]]],
        )
    yield pd.DataFrame({"vertex": vertices, "hops": hops, "source": source})[hops > 0]

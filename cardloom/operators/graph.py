"""Shortest paths and connected components as iterative joins, materializing each iteration in shared scratch space."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardloom.operators.joins import lookup_join
from cardloom.schemas import make_struct
from cardloom.storage.workspace import materialize, materialize_with_metrics


def shortest_hops(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return the minimum `hops` to each `node` along directed `edges` (source, target) from `start_nodes` (node, hops).

    Each iteration adds at most one shortcut per node, twice as long as the last (pointer doubling), so a chain of n
    nodes takes about log n iterations instead of n. Only nodes that improved in the previous iteration are expanded.
    """
    weighted_edges, edge_metrics = materialize_with_metrics(
        edges.distinct().withColumn("length", F.lit(1).cast("bigint"))
    )
    shortcuts = weighted_edges.groupBy("source").agg(F.max("target").alias("target"))
    distances = materialize(
        start_nodes.select(
            "node", F.col("hops").cast("bigint"), F.lit(True).alias("improved")
        )
    )
    shortcut_length = 1
    while True:
        frontier = distances.filter("improved").join(
            weighted_edges, F.col("node") == F.col("source")
        )
        candidates = frontier.select(
            F.col("target").alias("node"),
            (F.col("hops") + F.col("length")).alias("offer"),
        )
        current_hops = F.min("hops")
        candidate_hops = F.min("offer")
        merged = (
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.least(current_hops, candidate_hops).alias("hops"),
                F.coalesce(candidate_hops < current_hops, current_hops.isNull()).alias(
                    "improved"
                ),
            )
        )
        distances, iteration_metrics = materialize_with_metrics(
            merged, improved=F.count_if("improved")
        )
        if not iteration_metrics["improved"]:
            return distances.drop("improved")
        if shortcut_length < edge_metrics["rows"]:
            shortcut_length *= 2
            next_shortcuts = shortcuts.toDF("via", "target")
            shortcuts = materialize(
                lookup_join(
                    shortcuts.toDF("source", "via"), next_shortcuts, ["via"], "inner"
                ).drop("via")
            )
            weighted_edges = weighted_edges.unionByName(
                shortcuts.withColumn("length", F.lit(shortcut_length).cast("bigint"))
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for every `node` of the undirected `edges` (left, right).

    Each iteration ranks the nodes by a newly seeded hash and contracts each into the lowest-ranked node it is known to
    be connected to. Regardless of topology, the graph is expected to shrink by a constant factor per iteration
    (Boegeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(edges)
    node_type = edges.schema["left"].dataType
    contractions = []
    while True:
        seed = F.lit(len(contractions))
        ranked_edges = edges.select(
            "left", "right", F.xxhash64(seed, "left"), F.xxhash64(seed, "right")
        )
        candidates = ranked_edges.mapInArrow(
            _find_batch_representatives, make_struct(node=node_type, leader=node_type)
        )
        lowest_ranked = F.min(F.struct(F.xxhash64(seed, "leader"), "leader"))["leader"]
        representatives = materialize(
            candidates.groupBy("node").agg(lowest_ranked.alias("component"))
        )
        contractions.append(representatives)
        for endpoint in ("left", "right"):
            edges = (
                lookup_join(edges, representatives.toDF(endpoint, "leader"), [endpoint])
                .withColumn(endpoint, F.col("leader"))
                .drop("leader")
            )
        canonical_edges = edges.select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges, metrics = materialize_with_metrics(
            canonical_edges.filter(F.col("left") != F.col("right")).distinct()
        )
        if not metrics["rows"]:
            break

    labels = contractions.pop()
    for contraction in reversed(contractions):
        joined = lookup_join(
            contraction, labels.toDF("component", "final"), ["component"]
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels


def _find_batch_representatives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, mapping every node to the lowest-ranked node connected to it in that batch."""
    for batch in batches:
        parents: dict[tuple, tuple] = {}
        for left, right, left_rank, right_rank in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            low_root, high_root = sorted(
                (
                    _find_root(parents, (left_rank, left)),
                    _find_root(parents, (right_rank, right)),
                )
            )
            parents[high_root] = low_root
        nodes = [node for _, node in parents]
        representatives = [
            _find_root(parents, ranked_node)[1] for ranked_node in parents
        ]
        node_type = batch.schema.field(0).type
        yield pa.record_batch(
            {
                "node": pa.array(nodes, node_type),
                "leader": pa.array(representatives, node_type),
            }
        )


def _find_root(parents: dict[tuple, tuple], node: tuple) -> tuple:
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parents[node]
    return node

"""Connected components and temporal reachability over edge tables.

Both algorithms alternate a partition-local step, which traverses any number of co-located edges,
with joins that propagate the results across partitions. Edges are partitioned by size rather than
by node, so a high-degree node does not cause skew. Every iteration is materialized to shared
storage, which truncates the lineage and survives executor loss.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit

from fare_ledger.operators.joins import lookup_join
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import materialize, materialize_with_count

register_pickle_by_value(__name__)

# Two million edges at the default Arrow batch size.
_BATCHES_PER_SLICE = 200
_MAX_EDGES_PER_TASK = 500_000
_TEMPORAL_EDGE_COLUMNS = ["origin", "target", "at"]


def build_membership_edges(
    memberships: DataFrame, member_key: str, group_key: str
) -> DataFrame:
    """Connect each group by building an edge to its smallest member from every other member."""
    roots = (
        memberships.groupBy(group_key)
        .agg(F.min(member_key).alias("root"), F.max(member_key).alias("largest"))
        .filter("root != largest")
    )
    edges = lookup_join(memberships, roots, [group_key], "inner").selectExpr(
        f"{member_key} AS node", "root"
    )
    return edges.filter("node != root")


def connected_components(
    edges: DataFrame, edges_per_task: int = _MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each node to the smallest node in its component, given (``node``, ``root``) edges.

    The smallest node of a component has no output row. This is the alternating algorithm of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), whose iteration count grows only
    logarithmically with the length of the longest path.
    """
    while True:
        edges, edge_count = materialize_with_count(edges, count("*"))
        if not edge_count:
            return edges
        num_partitions = math.ceil(edge_count / edges_per_task)
        edges = materialize(
            edges.repartition(num_partitions).mapInArrow(
                _contract_partition, edges.schema
            )
        )
        if num_partitions == 1 or _is_forest_of_stars(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges))).distinct()


def compute_earliest_arrivals(sources: DataFrame, moves: DataFrame) -> DataFrame:
    """Compute the earliest ``reached_at`` of every ``node`` reachable by a time-respecting path.

    ``sources`` has one ``reached_at`` per ``node``. Each temporal edge in ``moves`` reaches its
    ``target`` at time ``at`` if its ``origin`` is reached by then. Edges are range-partitioned by
    time, so a path needs one iteration per partition that it crosses rather than one per edge.
    """
    moves = materialize(moves.select(*_TEMPORAL_EDGE_COLUMNS).distinct())
    arrivals = materialize(sources.select("node", "reached_at"))
    while True:
        enriched = moves
        for endpoint in ("origin", "target"):
            enriched = lookup_join(
                enriched, arrivals.toDF(endpoint, f"{endpoint}_reached_at"), [endpoint]
            )
        candidates = materialize(
            enriched.filter("target_reached_at IS NULL OR at < target_reached_at")
        )
        # Prune edges that are traversed in this iteration or arrive too late: they can never
        # improve their target's arrival time again.
        moves = candidates.filter(
            "origin_reached_at IS NULL OR at < origin_reached_at"
        ).select(*_TEMPORAL_EDGE_COLUMNS)
        updates = (
            candidates.repartitionByRange("at", "origin", "target")
            .sortWithinPartitions("at")
            .mapInArrow(_apply_in_slices(_relax_temporal_edges), arrivals.schema)
        )
        merged, updated_count = materialize_with_count(
            updates.withColumn("improved", lit(True))
            .unionByName(arrivals, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("reached_at").alias("reached_at"),
                bool_or("improved").alias("improved"),
            ),
            count("improved"),
        )
        arrivals = merged.drop("improved")
        if not updated_count:
            return arrivals


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check whether every node that points to a root appears in exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
        .groupBy("node")
        .agg(expr("any(points) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to its root's smallest root, if there is one."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup_join(edges, min_roots, ["root"]).selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all its other roots, to its smallest root."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return lookup_join(edges, min_roots, ["node"], "inner").selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    )


def _index_nodes(*endpoints: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the sorted distinct nodes and each endpoint column encoded as indices into them."""
    nodes = pc.unique(
        pa.chunked_array([chunk for column in endpoints for chunk in column.chunks])
    ).sort()
    return nodes, [pc.index_in(column, nodes).to_numpy() for column in endpoints]


def _apply_in_slices(transform: Callable[[pa.Table], pa.RecordBatch]) -> Callable:
    """Build a ``mapInArrow`` function that runs ``transform`` on bounded slices of a partition."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_iter = iter(batches)
        while batch_slice := list(islice(batch_iter, _BATCHES_PER_SLICE)):
            yield transform(pa.Table.from_batches(batch_slice))

    return process_partition


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        yield _contract_edges(pa.Table.from_batches(edge_batches))


def _contract_edges(edges: pa.Table) -> pa.RecordBatch:
    """Contract the edges so each non-root node links to its local component's smallest node."""
    nodes, (src, dst) = _index_nodes(edges["node"], edges["root"])
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        {"node": nodes.take(non_roots), "root": nodes.take(root[non_roots])}
    )


def _relax_temporal_edges(moves: pa.Table) -> pa.RecordBatch:
    """Relax the edges until convergence and return the nodes whose arrival time improved."""
    nodes, (origin, target) = _index_nodes(moves["origin"], moves["target"])
    infinity = np.iinfo(np.int64).max
    edge_time, origin_reached_at, target_reached_at = (
        moves[name].cast(pa.int64()).fill_null(infinity).to_numpy()
        for name in ("at", "origin_reached_at", "target_reached_at")
    )
    initial_arrivals = np.full(len(nodes), infinity)
    initial_arrivals[origin], initial_arrivals[target] = (
        origin_reached_at,
        target_reached_at,
    )
    arrivals = initial_arrivals.copy()
    while (
        can_relax := (arrivals[origin] <= edge_time) & (edge_time < arrivals[target])
    ).any():
        np.minimum.at(arrivals, target[can_relax], edge_time[can_relax])
    improved = np.flatnonzero(arrivals < initial_arrivals)
    reached_at = pa.array(arrivals[improved]).cast(moves["at"].type)
    return pa.record_batch({"node": nodes.take(improved), "reached_at": reached_at})

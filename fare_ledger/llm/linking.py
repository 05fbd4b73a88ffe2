"""Compute connected components of a within-group relation without materializing all pairs.

Most members of a large group of near-duplicates can be connected with a few comparisons each, so
groups are first split into small blocks and a task finds a spanning forest of each block. Members
left outside their group's largest component are *outsiders*. If there are many, they are first
compared with a tile-sized sample of that component, which resolves duplicates that are similar only
to a common original. A group that still has many outsiders is split into smaller, overlapping
groups. The remaining outsiders are compared with their entire group, tile by tile, once per pair.
Every potentially related pair is therefore either compared or transitively connected, and no task
holds more than one tile at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fare_ledger.llm.batches import rebatch_by_key, run_bounds
from fare_ledger.operators.graphs import connected_components
from fare_ledger.operators.joins import lookup_join
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import Scratch

register_pickle_by_value(__name__)

# Takes a probe index and target indices within a tile; returns a mask of the related targets.
Test = Callable[[int, np.ndarray], np.ndarray]
# Takes a record batch and its tile boundaries; yields one Test per tile, in order.
Relation = Callable[[pa.RecordBatch, np.ndarray], Iterator[Test]]


@dataclass(frozen=True)
class LinkLimits:
    """Target sizes for initial blocks and for each side of a tile. These do not affect results."""

    block_members: int = 64
    tile_members: int = 512
    weight: int = 500_000


@dataclass(frozen=True)
class Linker:
    """Links nodes by evaluating a relation on ``payloads`` (``node`` plus the relation's inputs).

    A *members* DataFrame has the columns ``node``, ``group`` and ``weight``. A *components*
    DataFrame maps ``node`` to ``root`` for every node except the smallest in each component.
    """

    payloads: DataFrame
    relation: Relation
    limits: LinkLimits
    scratch: Scratch

    def large_groups(self, members: DataFrame) -> DataFrame:
        """Return groups that do not fit in one block, with the number of ``blocks`` they need."""
        n_blocks = self._parts(F.count("*"), F.sum("weight"), self.limits.block_members)
        return (
            members.groupBy("group").agg(n_blocks.alias("blocks")).filter("blocks > 1")
        )

    def crowded_groups(self, members: DataFrame) -> DataFrame:
        """Return groups that do not fit in one tile."""
        n_tiles = self._parts(F.count("*"), F.sum("weight"), self.limits.tile_members)
        return (
            members.groupBy("group")
            .agg(n_tiles.alias("tiles"))
            .filter("tiles > 1")
            .drop("tiles")
        )

    def link_blocks(self, members: DataFrame) -> DataFrame:
        """Find components within blocks. Large groups are bucketed twice so that blocks overlap."""
        block_ids = (
            xxhash64("group", lit(salt), _hash_bucket("blocks", salt))
            for salt in range(2)
        )
        tile_ids = when(isnull("blocks"), array("group")).otherwise(array(*block_ids))
        assignments = lookup_join(
            members, self.large_groups(members), ["group"]
        ).select("node", col("node").alias("root"), explode(tile_ids).alias("tile"))
        return connected_components(
            self._links(assignments.withColumn("probes", lit(True)))
        )

    def link_outsiders(
        self,
        members: DataFrame,
        components: DataFrame,
        refine: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Complete the components by comparing the pairs in each group that are not yet connected.

        ``refine`` takes members with their ``root`` and reassigns them to new groups. Any two
        related members with different roots must still share a group.
        """
        unresolved, max_tile_rows = self._in_divided_groups(members, components)
        if max_tile_rows > 1:
            links = self._links(_assign_trial_tiles(unresolved.filter("rows > 1")))
            components = connected_components(components.unionByName(links))
            unresolved, max_tile_rows = self._in_divided_groups(members, components)
        if max_tile_rows > 1:
            refined = refine(
                unresolved.filter("rows > 1").select(*members.columns, "root")
            )
            members = (
                unresolved.filter("rows = 1")
                .select(*members.columns)
                .unionByName(refined)
            )
            unresolved, max_tile_rows = self._in_divided_groups(
                self.scratch.store(members), components
            )
        if not max_tile_rows:
            return components
        return connected_components(
            components.unionByName(self._links(_assign_tiles(unresolved)))
        )

    def link_or_tie_outsiders(
        self, members: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Like :meth:`link_outsiders`, but fully connect multi-tile groups without comparisons.

        This keeps the cost linear. Components may be over-merged, but are never under-merged.
        """
        unresolved, max_tile_rows = self._in_divided_groups(members, components)
        if not max_tile_rows:
            return components
        links = self._links(_assign_tiles(unresolved.filter("columns = 1")))
        unverified_links = unresolved.filter(
            "columns > 1 AND root != main_root"
        ).select("root", "main_root")
        return connected_components(
            components.unionByName(links).union(unverified_links)
        )

    def _in_divided_groups(
        self, members: DataFrame, components: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the members of :meth:`_divided_groups` and the maximum ``rows`` of any group."""
        members_with_roots = _with_roots(members, components)
        divided_groups = self.scratch.store(self._divided_groups(members_with_roots))
        max_tile_rows = divided_groups.agg(zeroifnull(F.max("rows"))).first()[0]
        return (
            lookup_join(members_with_roots, divided_groups, ["group"], "inner"),
            max_tile_rows,
        )

    def _divided_groups(self, members: DataFrame) -> DataFrame:
        """Return groups with multiple components, along with their tile grid dimensions.

        ``rows`` is the number of buckets needed for the outsiders, and ``columns`` for all members.
        """
        component_sizes = members.groupBy("group", "root").agg(
            F.count("*").alias("count"), F.sum("weight").alias("weight")
        )
        count, weight = F.sum("count"), F.sum("weight")
        largest = F.max(struct("count", "weight", "root"))
        max_members = self.limits.tile_members
        return (
            component_sizes.groupBy("group")
            .agg(
                largest["root"].alias("main_root"),
                self._parts(largest["count"], largest["weight"], max_members).alias(
                    "main_parts"
                ),
                self._parts(
                    count - largest["count"], weight - largest["weight"], max_members
                ).alias("rows"),
                self._parts(count, weight, max_members).alias("columns"),
            )
            .filter("rows > 0")
        )

    def _parts(self, count: Column, weight: Column, max_members: int) -> Column:
        return least(
            count, ceil(greatest(count / max_members, weight / self.limits.weight))
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        return (
            assignments.join(self.payloads, "node")
            .repartition("tile")
            .sortWithinPartitions("tile")
            .mapInArrow(
                partial(_link_tiles, relation=self.relation), "node long, root long"
            )
        )


def _with_roots(members: DataFrame, components: DataFrame) -> DataFrame:
    return lookup_join(members, components, ["node"]).withColumn(
        "root", nvl("root", "node")
    )


def _hash_bucket(n_buckets_col: str, salt: int = 0) -> Column:
    return pmod(xxhash64("group", "node", lit(salt)), n_buckets_col)


def _assign_trial_tiles(members: DataFrame) -> DataFrame:
    """Assign each outsider bucket its own tile, where it probes a sample of the main component."""
    is_probe = col("root") != col("main_root")
    tile_rows = when(is_probe, array(_hash_bucket("rows"))).otherwise(
        expr("sequence(0, rows - 1)")
    )
    return (
        members.filter(is_probe | (_hash_bucket("main_parts") == 0))
        .withColumn("row", explode(tile_rows))
        .select(
            "node",
            "root",
            xxhash64("group", "row").alias("tile"),
            is_probe.alias("probes"),
        )
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles, one tile per pair of buckets to compare.

    Each outsider bucket probes itself, all later outsider buckets and every bucket of the main
    component. A group that fits in one tile is a single bucket.
    """
    fits_one_tile = col("columns") == 1
    is_outsider = col("root") != col("main_root")
    n_rows = col("rows")
    bucket = (
        when(fits_one_tile, 0)
        .when(is_outsider, _hash_bucket("rows"))
        .otherwise(n_rows + _hash_bucket("main_parts"))
    )
    n_tiles = (
        when(fits_one_tile, 1)
        .when(is_outsider, n_rows + col("main_parts"))
        .otherwise(n_rows)
    )
    tile_id = xxhash64("group", least(bucket, "other"), greatest(bucket, "other"))
    return members.withColumn("other", explode(sequence(lit(0), n_tiles - 1))).select(
        "node", "root", tile_id.alias("tile"), (bucket <= col("other")).alias("probes")
    )


def _link_tiles(
    batches: Iterable[pa.RecordBatch], relation: Relation
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile"):
        tile_bounds = run_bounds(batch["tile"].to_numpy())
        roots, is_probe = batch["root"].to_numpy(), batch["probes"].to_numpy(
            zero_copy_only=False
        )
        links = [
            link
            for (start, stop), is_related in zip(
                pairwise(tile_bounds), relation(batch, tile_bounds)
            )
            for link in _find_spanning_links(
                roots[start:stop].copy(), is_probe[start:stop], is_related
            )
        ]
        node, root = np.array(links, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"node": node, "root": root})


def _find_spanning_links(
    roots: np.ndarray, is_probe: np.ndarray, is_related: Test
) -> Iterator[tuple[int, int]]:
    """Compare each probe row with targets in other components, merging components on each match.

    In a block, every row is both a probe and a target. Rows in small components are processed
    first, which leaves few comparisons for the rest.
    """
    is_target = ~is_probe | is_probe.all()
    _, component_ids, sizes = np.unique(roots, return_inverse=True, return_counts=True)
    row_order = np.argsort(sizes[component_ids], kind="stable")
    for probe in row_order[is_probe[row_order]]:
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (roots != roots[probe]))
        if len(targets):
            for root in set(roots[targets[is_related(probe, targets)]].tolist()):
                roots[roots == root] = roots[probe]
                yield root, roots[probe]

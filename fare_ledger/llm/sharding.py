"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

Each key is routed from the root to a leaf. At each level, every child gets an exponentially
distributed score from a hash of the key and the child's name, divided by its weight, and the lowest
score wins (as in Weil et al., "CRUSH", 2006). Children are selected in proportion to their weights,
and sibling scores are independent. When weights change, a key therefore moves only out of a subtree
that lost weight or into one that gained weight.

A shard can be out of service while keeping its position in the tree. A key routed to it is retried
with the region's next score added, so putting a shard in or out of service moves only that shard's
keys. This module uses only built-in Spark functions.
"""

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    col,
    from_json,
    lit,
    ln,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from fare_ledger.llm.frames import let, with_shuffled_index, unit_hash

_NODES_SCHEMA_TEMPLATE = (
    "array<struct<name: string, weight: double, attempts: int, {}>>"
)
_TREE_SCHEMA = _NODES_SCHEMA_TEMPLATE.format(
    f"children: {_NODES_SCHEMA_TEMPLATE.format('children: ' + _NODES_SCHEMA_TEMPLATE.format('number: int'))}"
)
_EPSILON = 1e-12


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf of the tree. The weight of a rack or region is the sum of its shards' weights."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    in_service: bool = True


def build_uniform_layout(
    num_shards: int, shards_per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a layout of equally weighted shards numbered from 0, filling racks and regions in order.

    The last region is padded with out-of-service shards, so adding a shard moves rows only into it.
    """
    per_region = shards_per_rack * racks_per_region
    return [
        Shard(
            f"region-{n // per_region}",
            f"rack-{n // shards_per_rack}",
            n,
            in_service=n < num_shards,
        )
        for n in range(math.ceil(num_shards / per_region) * per_region)
    ]


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard number for a key. Null keys are hashed like any other value."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    shards = sorted(shard for shard in layout if shard.weight > 0)
    active_shard_numbers = [shard.number for shard in shards if shard.in_service]
    if not active_shard_numbers:
        raise ValueError("some shard must be in service and have a positive weight")
    regions = from_json(lit(json.dumps(list(_build_regions(shards)))), _TREE_SCHEMA)

    def score_node(node: Column, attempt: Column) -> Column:
        return -ln(unit_hash(key, node["name"], attempt)) / node["weight"]

    def select_node(nodes: Column, attempt: Column) -> Column:
        scores = transform(
            nodes, lambda node, i: struct(score_node(node, attempt), i.alias("index"))
        )
        return nodes[array_min(scores)["index"]]

    def select_shard(region: Column, attempt: Column) -> Column:
        rack = select_node(region["children"], attempt)
        return let(rack["children"], lambda leaves: select_node(leaves, attempt))[
            "number"
        ]

    def score_region(region: Column, index: Column) -> Column:
        """Return the cumulative score and attempt at which the region first selects an in-service shard."""

        def make_state(score: Column, attempt: Column) -> Column:
            return struct(
                score.alias("time"), attempt.alias("attempt"), index.alias("index")
            )

        def retry(state: Column, attempt: Column) -> Column:
            succeeds = (region["attempts"] == 1) | select_shard(
                region, attempt
            ).isNotNull()
            next_state = make_state(
                state["time"] + score_node(region, attempt), when(succeeds, attempt)
            )
            return when(state["attempt"].isNull(), next_state).otherwise(state)

        initial_state = make_state(lit(0.0), lit(None).cast("int"))
        return aggregate(sequence(lit(1), region["attempts"]), initial_state, retry)

    best_state = array_min(transform(regions, score_region))
    shard_number = let(
        best_state,
        lambda state: select_shard(regions[state["index"]], state["attempt"]),
    )
    return coalesce(shard_number, lit(active_shard_numbers[0]))


def assign_shards(
    df: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard``, determined only by its key, and its ``slot`` within that shard.

    Slots are consecutive from 0, in a pseudo-random order that depends only on row contents. They
    are computed across many tasks, even when keys or shards are heavily skewed. Rows with the same
    key, including null, share a shard but get distinct slots. Existing ``shard`` and ``slot``
    columns are replaced. Each row must fit in one task, and empty input returns no rows.
    """
    sharded = df.withColumn("shard", shard_for_key(col(key), layout))
    return with_shuffled_index(sharded, col("shard"), [_content_hash(df)], "slot")


def write_shards(sharded: DataFrame, out_dir: str) -> None:
    """Write rows to a new directory as Parquet, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(out_dir)


def _content_hash(df: DataFrame) -> Column:
    quoted_columns = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return xxhash64(struct(*quoted_columns).cast("string"))


def _build_regions(shards: Sequence[Shard]) -> Iterator[dict]:
    """Yield regions that have an in-service shard, with enough ``attempts`` to almost certainly find one."""
    for region, region_shards in groupby(shards, attrgetter("region")):
        region_shards = list(region_shards)
        racks = [
            _build_subtree(
                f"{region}/{rack}", [_build_leaf(shard) for shard in rack_shards]
            )
            for rack, rack_shards in groupby(region_shards, attrgetter("rack"))
        ]
        node = _build_subtree(region, racks)
        inactive_fraction = (
            sum(shard.weight for shard in region_shards if not shard.in_service)
            / node["weight"]
        )
        if any(shard.in_service for shard in region_shards):
            yield node | {
                "attempts": (
                    math.ceil(math.log(_EPSILON, inactive_fraction))
                    if inactive_fraction
                    else 1
                )
            }


def _build_subtree(name: str, children: list[dict]) -> dict:
    return {
        "name": name,
        "weight": sum(node["weight"] for node in children),
        "children": children,
    }


def _build_leaf(shard: Shard) -> dict:
    number = shard.number if shard.in_service else None
    name = f"{shard.region}/{shard.rack}/{shard.number}"
    return {"name": name, "weight": shard.weight, "number": number}

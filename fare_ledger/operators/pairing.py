"""Greedy one-to-one matching by nearest timestamp, without enumerating candidate pairs.

Accepting candidates in global rank order is equivalent to repeatedly pairing mutual nearest
neighbors, and an item's best candidate is at one of the two adjacent timestamps. Because that check
is local, the timeline is partitioned into blocks that tasks process independently. Items that cannot
be resolved within their block are deferred to the next pass, which shifts boundaries by half a block.

A *stack* holds the items of one side at one timestamp, smallest id on top. Deep stacks are truncated
to their top items in each pass, which bounds task input even for hot keys or timestamps. Deep stacks
whose nearest neighbors are all mutual are paired first: groups of two or three (*stars*) by a join
on item rank, and longer sequences (*chains*) by :mod:`~fare_ledger.operators.chains`.
"""

import itertools
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fare_ledger.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_to,
    from_epoch_micros,
)
from fare_ledger.operators.chains import pair_chains
from fare_ledger.operators.graphs import connected_components
from fare_ledger.operators.joins import lookup_join, present_in
from fare_ledger.operators.numbering import add_group_row_number
from fare_ledger.operators.timeline import find_nearest_marks
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import materialize, materialize_with_count

register_pickle_by_value(__name__)

LEFT, RIGHT = 0, 1

_STACK_KEYS = ["key", "side", "at"]
_ITEM_KEYS = [*_STACK_KEYS, "id"]
_RESULT_COLUMNS = ["key", "side", "at", "id", "right_at", "right_id"]
_TOLERANCES_PER_BLOCK = 12
_MIN_DEPTH = 4
_PARTS_PER_BUDGET = 4
_ID_BITS_PER_BIN = 17

Stack = tuple[int, int]


def pair_closest(
    items: DataFrame, reach_seconds: int, block_budget: int = 200_000
) -> DataFrame:
    """Pair left and right items of the same key that are at most ``reach_seconds`` apart.

    ``items`` must be distinct rows of ``key`` (string), ``side``, ``id`` and ``at``, without nulls.
    Candidates are ranked by distance, then left id and time, then right id and time, and each is
    accepted unless one of its items is already paired. A task processes about ``block_budget``
    items per block in each pass; this limit does not affect the result. Returns ``key``,
    ``left_id``, ``left_at``, ``right_id`` and ``right_at``.
    """
    if reach_seconds < 1:
        raise ValueError("the reach must be at least one second")
    reach = reach_seconds * MICROS_PER_SECOND
    block_length = _TOLERANCES_PER_BLOCK * reach
    items = items.withColumn("at", epoch_micros(col("at")))
    items, item_count = materialize_with_count(items, count("*"))
    pending = _prefilter_candidates(items, reach)
    pair_dfs = []
    for pass_no in itertools.count():
        if item_count > block_budget:
            pending = materialize(pending)
            nearest_stacks = _find_nearest_stacks(pending, reach)
            star_pairs, pending = _pair_stars(pending, nearest_stacks)
            chain_pair_dfs, pending = _pair_chains(
                pending, nearest_stacks, block_budget
            )
            pair_dfs += [star_pairs, *chain_pair_dfs]
        offset = pass_no % 2 * block_length // 2
        blocks = pending.withColumn(
            "start", floor_to(col("at") - offset, block_length) + offset
        )
        if item_count > block_budget:
            items = materialize(blocks)
            blocks = _truncate_deep_stacks(items, block_budget, seed=pass_no)
        else:
            blocks = blocks.withColumn("cut_here", lit(False))
        pass_result, deferred_count = materialize_with_count(
            _settle_blocks(blocks, block_length, reach),
            expr("count_if(right_id IS NULL)"),
        )
        pair_dfs.append(pass_result.filter("right_id IS NOT NULL"))
        if not deferred_count:
            break
        deferred_tops = pass_result.filter("right_id IS NULL").selectExpr(
            *_STACK_KEYS, "id AS top_id"
        )
        deferred_items = lookup_join(items, deferred_tops, _STACK_KEYS, "inner").filter(
            "id >= top_id"
        )
        items, item_count = materialize_with_count(
            deferred_items.select(*_ITEM_KEYS), count("*")
        )
        pending = items
    return reduce(DataFrame.unionByName, pair_dfs).select(
        "key",
        col("id").alias("left_id"),
        from_epoch_micros(col("at")).alias("left_at"),
        "right_id",
        from_epoch_micros(col("right_at")).alias("right_at"),
    )


def _prefilter_candidates(items: DataFrame, reach: int) -> DataFrame:
    """Drop items with no opposite-side item in the same or an adjacent time bucket."""
    bucketed = items.withColumn("cell", floor_to(col("at"), reach))
    candidate_buckets = bucketed.selectExpr(
        "key",
        "1 - side AS side",
        f"explode(array(cell - {reach}, cell, cell + {reach})) AS cell",
    )
    return present_in(bucketed, candidate_buckets, ["key", "side", "cell"]).drop("cell")


def _pair_stars(
    items: DataFrame, nearest_stacks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Pair the items of each star in id order. Return the pairs and the remaining items."""
    stars = materialize(_find_deep_stars(nearest_stacks))
    members = materialize(lookup_join(items, stars, _STACK_KEYS, "inner"))
    ranked = _rank_by_id(members, struct("star", "side"))
    right_items = ranked.filter(col("side") == RIGHT)
    pairs = ranked.filter(col("side") == LEFT).join(
        right_items.selectExpr("star", "rank", "at AS right_at", "id AS right_id"),
        ["star", "rank"],
    )
    unpaired = ranked.filter("rank >= depth").select(*_ITEM_KEYS)
    return pairs.select(*_RESULT_COLUMNS), lookup_join(
        items, stars, _STACK_KEYS, "left_anti"
    ).unionByName(unpaired)


def _pair_chains(
    items: DataFrame, nearest_stacks: DataFrame, block_budget: int
) -> tuple[list[DataFrame], DataFrame]:
    """Pair the items of each chain. Return the pairs, if any, and the remaining items."""
    chains, stack_count = materialize_with_count(
        _find_deep_chains(nearest_stacks), count("*")
    )
    if not stack_count:
        return [], items
    members = materialize(lookup_join(items, chains, _STACK_KEYS, "inner"))
    is_left = col("side") == LEFT
    ranked = _rank_by_id(members, struct("chain", when(~is_left, col("at"))))
    part_size = block_budget // _PARTS_PER_BUDGET + 1
    pairs = pair_chains(ranked.filter(is_left), ranked.filter(~is_left), part_size)
    pairs = materialize(
        lookup_join(pairs, chains.select("chain", "key").distinct(), ["chain"])
    )
    paired = pairs.selectExpr(
        "key", f"stack(2, {LEFT}, at, id, {RIGHT}, right_at, right_id)"
    )
    unpaired = lookup_join(items, paired.toDF(*_ITEM_KEYS), _ITEM_KEYS, "left_anti")
    return [pairs.withColumn("side", lit(LEFT)).select(*_RESULT_COLUMNS)], unpaired


def _rank_by_id(items: DataFrame, group: Column) -> DataFrame:
    id_bucket = shiftright("id", _ID_BITS_PER_BIN)
    return materialize(
        add_group_row_number(items, group, id_bucket, [col("id"), col("at")], "rank")
    )


def _find_nearest_stacks(items: DataFrame, reach: int) -> DataFrame:
    """Return each stack's ``size`` and its nearest opposite-side stacks within ``reach``.

    ``choices`` holds the one or two timestamps at the minimum ``distance``.
    """
    stacks = items.groupBy(*_STACK_KEYS).agg(count("*").alias("size"))
    stacks = materialize(stacks.withColumn("time", from_epoch_micros(col("at"))))
    opposite_stacks = stacks.selectExpr("key", "1 - side AS side", "time", "at AS mark")
    neighbors = find_nearest_marks(stacks, opposite_stacks, ["key", "side"], "time")
    nearest_sql = (
        "filter(array(before.mark, after.mark), other -> abs(other - at) = distance)"
    )
    return materialize(
        lookup_join(stacks, neighbors, ["key", "side", "time"], "inner")
        .withColumn("distance", expr("least(at - before.mark, after.mark - at)"))
        .filter(col("distance") <= reach)
        .selectExpr(
            *_STACK_KEYS,
            "size",
            "distance",
            f"array_distinct({nearest_sql}) AS choices",
        )
    )


def _find_deep_chains(nearest_stacks: DataFrame) -> DataFrame:
    """Find each deep ``chain``: four or more stacks, ``gap`` apart, with only mutual nearest neighbors."""
    nodes = nearest_stacks.withColumn("node", xxhash64(*_STACK_KEYS))
    target_nodes = nodes.selectExpr(
        "node AS root", "distance AS their_distance", "size AS their_size"
    )
    edges = materialize(
        nodes.withColumn("choice", explode("choices"))
        .withColumn("root", xxhash64("key", 1 - col("side"), "choice"))
        .join(target_nodes, "root")
        .withColumn("is_mutual", col("distance") == col("their_distance"))
    )
    components = connected_components(edges.filter("is_mutual").select("node", "root"))
    chain_edges = lookup_join(edges.drop("root"), components, ["node"])
    chain_edges = chain_edges.withColumn("chain", coalesce("root", "node"))
    is_deep = f"max(least(size, their_size)) > {_MIN_DEPTH}"
    # Three stacks have four directed edges, so more than four edges means at least four stacks.
    qualifies = expr(f"every(is_mutual) AND count(*) > 4 AND {is_deep} AS qualifies")
    deep_chains = chain_edges.groupBy("chain").agg(qualifies).filter("qualifies")
    stacks = lookup_join(chain_edges, deep_chains, ["chain"], "left_semi")
    return stacks.selectExpr(*_STACK_KEYS, "chain", "distance AS gap").distinct()


def _find_deep_stars(nearest_stacks: DataFrame) -> DataFrame:
    """Find each deep ``star``: a stack that is the only nearest neighbor of all its nearest neighbors.

    No outside item competes for a star's items until one side is exhausted, after ``depth`` pairs.
    """
    inbound_counts = (
        nearest_stacks.filter("size(choices) = 1")
        .groupBy("key", expr("1 - side AS side"), expr("choices[0] AS at"), "distance")
        .agg(count("*").alias("votes"), F.sum("size").alias("suitors"))
    )
    centers = (
        nearest_stacks.join(inbound_counts, [*_STACK_KEYS, "distance"])
        .filter(f"votes = size(choices) AND (votes = 2 OR side = {LEFT})")
        .withColumns({"star": struct(*_STACK_KEYS), "depth": least("size", "suitors")})
        .filter(col("depth") > _MIN_DEPTH)
    )
    leaves = centers.selectExpr("key", "1 - side", "explode(choices)", "star", "depth")
    return centers.select(*_STACK_KEYS, "star", "depth").union(leaves)


def _truncate_deep_stacks(items: DataFrame, block_budget: int, seed: int) -> DataFrame:
    """Truncate each stack that exceeds its share of the block budget, keeping the smallest ids.

    Ids are hash-sampled with probability ``1 / share``, and the smallest sampled id is the cutoff.
    This keeps about ``share`` items without sorting the stack.
    """
    stacks_in_block = count("*").over(Window.partitionBy("key", "start"))
    deep_stacks = (
        items.groupBy(*_STACK_KEYS, "start")
        .agg(count("*").alias("size"))
        .withColumn(
            "share", greatest(floor(block_budget / stacks_in_block), lit(_MIN_DEPTH))
        )
        .filter("size > share")
        .select(*_STACK_KEYS, "share")
    )
    sampled = lookup_join(items, deep_stacks, _STACK_KEYS, "inner").filter(
        f"pmod(xxhash64({seed}, id), share) = 0"
    )
    cutoffs = sampled.groupBy(*_STACK_KEYS).agg(F.min("id").alias("cut_id"))
    truncated = lookup_join(items, cutoffs, _STACK_KEYS).filter(
        "cut_id IS NULL OR id <= cut_id"
    )
    return truncated.withColumn("cut_here", expr("id <=> cut_id"))


def _settle_blocks(items: DataFrame, length: int, reach: int) -> DataFrame:
    """Run one matching pass over all blocks.

    Returns one row per pair, plus the top item of each deferred stack with a null ``right_id``.
    """

    def match_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_types = [pa.string()] + [pa.int64()] * 5
        for batch in batches:
            rows = [
                (key.as_py(), *result)
                for key, start, members in zip(*batch.columns)
                for result in _TimeBlock(
                    members.as_py(), start.as_py(), length, reach
                ).settle()
            ]
            if rows:
                yield pa.record_batch(
                    list(map(pa.array, zip(*rows), arrow_types)), names=_RESULT_COLUMNS
                )

    return (
        items.groupBy("key", "start")
        .agg(expr("collect_list(array(side, at, id, int(cut_here))) AS members"))
        .mapInArrow(
            match_batches,
            "key string, "
            + ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS[1:]),
        )
    )


class _TimeBlock:
    """In-memory matching state for the stacks of one key within one time block."""

    def __init__(self, members: list[list[int]], start: int, length: int, reach: int):
        self.first = start
        self.last = start + length - 1
        self.reach = reach
        self.ids: dict[Stack, list[int]] = {}
        for side, at, item_id, _ in sorted(members, reverse=True):
            self.ids.setdefault((side, at), []).append(item_id)
        self.instants = [
            sorted(at for s, at in self.ids if s == side) for side in (LEFT, RIGHT)
        ]
        self.cut_short = {(side, at) for side, at, _, is_cutoff in members if is_cutoff}

    def settle(self) -> Iterator[tuple]:
        """Follow nearest neighbors to yield mutual pairs, then yield the top of each deferred stack."""
        deferred: set[Stack] = set()
        for origin in list(self.ids):
            path: list[Stack] = []
            while origin in self.ids and origin not in deferred:
                path = path or [origin]
                candidate = self._best_candidate(path[-1])
                if candidate in deferred or self._in_doubt(path[-1], candidate):
                    deferred.update(path)
                elif candidate is None:
                    self._discard(path.pop())
                elif path[-2:-1] == [candidate]:
                    left, right = sorted([path.pop(), path.pop()])
                    yield *left, self._take(left), right[1], self._take(right)
                else:
                    path.append(candidate)
        for stack in sorted(deferred):
            yield *stack, self.ids[stack][-1], None, None

    def _best_candidate(self, stack: Stack) -> Stack | None:
        other_side, at = 1 - stack[0], stack[1]
        index = bisect_left(self.instants[other_side], at)
        adjacent_times = self.instants[other_side][max(index - 1, 0) : index + 1]
        candidates = [
            (other_side, ts) for ts in adjacent_times if abs(ts - at) <= self.reach
        ]
        return min(
            candidates,
            key=lambda s: (abs(s[1] - at), self.ids[s][-1], s[1]),
            default=None,
        )

    def _in_doubt(self, stack: Stack, candidate: Stack | None) -> bool:
        """Return whether an item outside the block or removed by truncation could affect the match."""
        at = stack[1]
        distance = abs(candidate[1] - at) if candidate else self.reach
        at_cutoff = (
            candidate is not None
            and stack in self.cut_short
            and len(self.ids[stack]) == 1
        )
        return at_cutoff or at - distance < self.first or at + distance > self.last

    def _take(self, stack: Stack) -> int:
        item_id = self.ids[stack].pop()
        if not self.ids[stack]:
            self._discard(stack)
        return item_id

    def _discard(self, stack: Stack) -> None:
        side, at = stack
        del self.ids[stack]
        del self.instants[side][bisect_left(self.instants[side], at)]

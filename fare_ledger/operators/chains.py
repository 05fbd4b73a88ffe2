"""Parallel greedy matching over chains of large, evenly spaced stacks on alternating sides.

A *stack* holds one side's items at one position. All candidates in a chain are equidistant, so left
items are matched in id order, each to the smallest remaining id in the two adjacent right stacks.
This process is sequential, and its only state is the offset consumed in each right stack.

To parallelize it, left items are split into consecutive *parts*, which tasks replay from estimated
offsets. The cumulative match counts give the next estimate, and a fixed point is the exact result.
Stacks consumed together quickly even out, so each task first replays the preceding part as a
warm-up to reduce the error. Each iteration makes at least two more parts exact, usually far more.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
    zeroifnull,
)

from fare_ledger.operators.joins import lookup_join
from fare_ledger.session import register_pickle_by_value
from fare_ledger.workspace import materialize, materialize_with_count

register_pickle_by_value(__name__)

_PAIR_COLUMNS = ["chain", "part", "at", "id", "right_at", "right_id"]
_PART_STACK_KEYS = ["chain", "part", "at"]
_RIGHT_ITEM_MARKER = -1


def pair_chains(lefts: DataFrame, rights: DataFrame, part_size: int) -> DataFrame:
    """Return the ``chain``, ``at``, ``id``, ``right_at`` and ``right_id`` of every pair.

    Both inputs need ``chain``, ``at``, ``id`` and a ``rank`` by id, computed per chain for ``lefts``
    and per stack for ``rights``. ``lefts`` also needs the chain's ``gap``.
    """
    lefts = lefts.withColumn("part", expr(f"rank DIV {part_size}"))
    shares = (
        lefts.selectExpr("chain", "part", "explode(array(at - gap, at + gap)) AS at")
        .groupBy(*_PART_STACK_KEYS)
        .agg(count("*").alias("demand"), lit(0).cast("long").alias("start"))
    )
    stack_window = Window.partitionBy("chain", "at").orderBy("part")
    start_offset = zeroifnull(
        F.sum("count").over(stack_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    pending_lefts, converged_pairs = lefts, []
    while True:
        pairs = materialize(_replay(pending_lefts, rights, shares))
        match_counts = pairs.groupBy(
            "chain", "part", col("right_at").alias("at")
        ).count()
        shares, num_changed = materialize_with_count(
            lookup_join(shares, match_counts, _PART_STACK_KEYS).select(
                *_PART_STACK_KEYS,
                "demand",
                col("start").alias("guess"),
                start_offset.alias("start"),
            ),
            expr("count_if(guess != start)"),
        )
        pending_chains = shares.filter("guess != start").select("chain").distinct()
        converged_pairs.append(
            lookup_join(pairs, pending_chains, ["chain"], "left_anti")
        )
        if not num_changed:
            return reduce(DataFrame.union, converged_pairs).drop("part")
        pending_lefts, shares = (
            lookup_join(df, pending_chains, ["chain"], "semi") for df in (lefts, shares)
        )


def _replay(lefts: DataFrame, rights: DataFrame, shares: DataFrame) -> DataFrame:
    """Run one matching iteration from the estimated offsets in ``shares``.

    Each task receives two consecutive parts and the slice of each right stack they could consume.
    """
    task_keys = ["chain", "task"]
    task_ids = expr("explode(array(part, part + 1))")
    ranks = expr("sequence(min(start), min(start) + sum(demand) - 1) AS ranks")
    right_candidates = (
        shares.withColumn("task", task_ids)
        .groupBy(*task_keys, "at")
        .agg(ranks)
        .withColumn("rank", explode("ranks"))
        .join(rights, ["chain", "at", "rank"])
        .selectExpr(
            *task_keys, "NULL AS gap", f"array(id, at, {_RIGHT_ITEM_MARKER}) AS item"
        )
    )
    return (
        lefts.withColumn("task", task_ids)
        .selectExpr(*task_keys, "gap", "array(id, at, part) AS item")
        .union(right_candidates)
        .groupBy(*task_keys)
        .agg(F.max("gap"), sort_array(collect_list("item")))
        .mapInArrow(
            _run_pairing_tasks, ", ".join(f"{name} bigint" for name in _PAIR_COLUMNS)
        )
    )


def _run_pairing_tasks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tasks = ([value.as_py() for value in row] for row in zip(*batch.columns))
        if pairs := [pair for task in tasks for pair in _pair_greedily(*task)]:
            yield pa.record_batch(list(map(pa.array, zip(*pairs))), names=_PAIR_COLUMNS)


def _pair_greedily(
    chain: int, output_part: int, gap: int, items: list[list[int]]
) -> Iterator[tuple]:
    stacks: dict[int, list[int]] = {}
    for item_id, at, part in reversed(items):
        if part == _RIGHT_ITEM_MARKER:
            stacks.setdefault(at, []).append(item_id)
    for item_id, at, part in items:
        candidates = [
            (stacks[neighbor][-1], neighbor)
            for neighbor in (at - gap, at + gap)
            if stacks.get(neighbor)
        ]
        if part != _RIGHT_ITEM_MARKER and candidates:
            right_id, right_at = min(candidates)
            stacks[right_at].pop()
            if part == output_part:
                yield chain, part, at, item_id, right_at, right_id

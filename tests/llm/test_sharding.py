import math
import zlib
from collections import Counter
from dataclasses import replace
from itertools import count

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from fare_ledger.llm.queries import document_shards
from fare_ledger.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_tuples

NUM_KEYS = 36_000


def count_shard_moves(spark, before, after):
    shard_cols = (shard_for_key(col("id"), layout) for layout in (before, after))
    return Counter(
        collect_tuples(
            spark.range(NUM_KEYS).select(*shard_cols).toDF("before", "after")
        )
    )


def reference_shard(key, layout):
    """Retry each region until it selects an in-service shard; return the earliest arrival."""

    def wait_time(node, attempt):
        seed = 42
        if key is not None:
            seed = xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), seed)
        for part in ("/".join(node).encode(), attempt.to_bytes(4, "little")):
            seed = xxhash.xxh64_intdigest(part, seed)
        weight = sum(
            shard.weight for path, shard in leaves.items() if path[: len(node)] == node
        )
        return -math.log(((seed >> 12) + 0.5) / 2**52) / weight

    def select_candidate(region):
        arrival_time = 0
        for attempt in count(1):
            node = (region,)
            arrival_time += wait_time(node, attempt)
            for depth in (1, 2):
                children = {
                    path[: depth + 1] for path in leaves if path[:depth] == node
                }
                _, node = min((wait_time(child, attempt), child) for child in children)
            if leaves[node].in_service:
                return arrival_time, leaves[node].number

    leaves = {(shard.region, shard.rack, str(shard.number)): shard for shard in layout}
    return min(
        map(select_candidate, {shard.region for shard in layout if shard.in_service})
    )[1]


def assert_contiguous_slots(assignments):
    sizes = Counter(shard for shard, _ in assignments)
    assert to_multiset(assignments) == to_multiset(
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    )


@pytest.mark.parametrize("shards", [1, 2, 5, 8, 9, 11])
def test_adding_shard_rebalances_keys_only_to_new_shard(spark, shards):
    moves = count_shard_moves(
        spark, build_uniform_layout(shards), build_uniform_layout(shards + 1)
    )
    assert set(moves) == {(old, new) for old in range(shards) for new in (old, shards)}
    for old in range(shards):
        assert moves[old, old] == pytest.approx(NUM_KEYS / (shards + 1), rel=0.06)


def test_reweighting_moves_keys_proportionally_within_affected_subtree(spark):
    before = build_uniform_layout(8)
    after = [
        replace(before[0], weight=1.5),
        replace(before[1], weight=0.5),
        *before[2:],
    ]
    moves = count_shard_moves(spark, before, after)
    assert {pair for pair in moves if pair[0] != pair[1]} == {(1, 0)}
    assert moves[1, 0] == pytest.approx(NUM_KEYS / 16, rel=0.08)

    drained = [
        replace(before[0], weight=0),
        before[1],
        replace(before[2], weight=2),
        *before[3:],
    ]
    moves = count_shard_moves(spark, before, drained)
    assert all(old < 4 and 0 < new < 4 for old, new in moves if old != new or old == 0)


def test_assigns_slot_to_every_row_regardless_of_partitioning(
    spark, configure, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 50),
        *((7, str(n)) for n in range(150)),
        *[(None, None)] * 3,
    ]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, rows), "cell", "slot", "rows_before"
    )
    assigned_df = assign_shards(docs_df, build_uniform_layout(3))
    assignments = collect_tuples(assigned_df, "doc_id", "text", "cell", "shard", "slot")
    assert to_multiset(row[:3] for row in assignments) == to_multiset(
        (*row, "mine") for row in rows
    )
    assert len({(doc_id, shard) for doc_id, *_, shard, _ in assignments}) == len(
        dict(rows)
    )
    assert_contiguous_slots([row[3:] for row in assignments])

    configure({"spark.sql.shuffle.partitions": "3"})
    reassigned_df = assign_shards(
        docs_df.repartition(5, "text"), build_uniform_layout(3)
    )
    assert to_multiset(
        collect_tuples(reassigned_df, "doc_id", "text", "cell", "shard", "slot")
    ) == to_multiset(assignments)
    write_shards(reassigned_df.select("shard", "slot"), f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row[3] == 1 for row in assignments)))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_docs_df(spark, []), build_uniform_layout(8)).count() == 0


@pytest.mark.parametrize(
    "layout", [[], [Shard("a", "a", 0, 0)], build_uniform_layout(1) * 2]
)
def test_rejects_invalid_layout(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)


def test_document_shards_on_sample_data(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    assert to_multiset(
        collect_tuples(sharded_df, "doc_id", "size", "text_crc32")
    ) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_contiguous_slots(collect_tuples(sharded_df, "shard", "slot"))
    assert sharded_df.filter(
        "shard NOT BETWEEN 0 AND 7 OR grown_shard NOT IN (shard, 8)"
    ).isEmpty()


def test_shards_match_reference_for_weighted_layout(spark):
    layout = [
        replace(shard, weight=1 + shard.number % 3)
        for shard in build_uniform_layout(10)
    ]
    shards_df = spark.range(-500, 500).select("id", shard_for_key(col("id"), layout))
    assert dict(collect_tuples(shards_df)) == {
        key: reference_shard(key, layout) for key in range(-500, 500)
    }


def test_manifest_handles_edge_case_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS * 20), (None, None), (None, "x"), (1, "")]
    make_docs_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(
        collect_tuples(document_shards(spark, str(tmp_path)).drop("law", "slot"))
    ) == to_multiset(
        (
            key,
            len(data) + 1,
            zlib.crc32(data),
            *(reference_shard(key, build_uniform_layout(n)) for n in (8, 9)),
        )
        for key, text in rows
        for data in [(text or "").encode()]
    )

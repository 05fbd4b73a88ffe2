"""Compare operators that avoid quadratic joins or skewed groups with brute-force references."""

import random
from datetime import timedelta
from itertools import combinations
from unittest.mock import Mock

import pytest

from fare_ledger.operators import chains, file_overlap, pairing
from fare_ledger.operators.graphs import connected_components, compute_earliest_arrivals
from fare_ledger.operators.joins import repeat_rows
from fare_ledger.operators.pairing import LEFT, RIGHT, pair_closest
from fare_ledger.operators.ranges import sum_per_range, filter_within_ranges
from fare_ledger.operators.timeline import find_nearest_marks
from fare_ledger.plans.reconciliation.queries import (
    load_keyed_operations,
    unmatched_pairing,
)
from fare_ledger.sources.tables import Tables
from tests.support import (
    at,
    to_multiset,
    make_feed_file,
    make_input_df,
    record,
    make_df_from_tuples,
    collect_tuples,
)

START = at("1969-12-31 22:00")
ITEMS_SCHEMA = "key string, side int, id bigint, at timestamp_ntz"
RANGES_SCHEMA = "n int, key string, starts_at timestamp_ntz, ends_at timestamp_ntz"


def after(seconds):
    return START + timedelta(seconds=seconds)


def greedy_pairs(items, tolerance_seconds):
    sides_by_key = {}
    for key, side, item_id, ts in items:
        sides_by_key.setdefault(key, ([], []))[side].append((item_id, ts))
    candidates = sorted(
        (abs(left[1] - right[1]), left, right, key)
        for key, (left_items, right_items) in sides_by_key.items()
        for left in left_items
        for right in right_items
        if abs(left[1] - right[1]) <= timedelta(seconds=tolerance_seconds)
    )
    matched = set()
    for _, left, right, key in candidates:
        if matched.isdisjoint(pair := {(key, LEFT, left), (key, RIGHT, right)}):
            matched |= pair
            yield key, *left, *right


@pytest.mark.parametrize("budget", [100, 1_000_000])
def test_pair_closest_matches_greedy_reference(spark, budget):
    rng = random.Random(1)
    spacings = {
        "dense": (1, 60),
        "tied": (10, 100),
        "sparse": (0.5, 5000),
        "far": (11, 100),
    }
    items = {
        (
            key,
            rng.choice([LEFT, RIGHT]),
            rng.randrange(50),
            after(step * rng.randrange(steps)),
        )
        for key, (step, steps) in spacings.items()
        for _ in range(300)
    }
    items |= {("chain", n % 2, n, after(10 * n)) for n in range(30)}
    items |= {
        ("deep", n % 3 % 2, rng.randrange(999), after(30 + n % 3)) for n in range(150)
    }
    pairs_df = pair_closest(
        make_df_from_tuples(spark, ITEMS_SCHEMA, items),
        reach_seconds=10,
        block_budget=budget,
    )
    assert to_multiset(collect_tuples(pairs_df)) == to_multiset(greedy_pairs(items, 10))


def test_large_same_timestamp_groups_are_paired_in_one_pass(spark, monkeypatch):
    rng = random.Random(2)
    settle_spy = Mock(wraps=pairing._settle_blocks)
    monkeypatch.setattr(pairing, "_settle_blocks", settle_spy)
    group_sizes = {
        ("two", LEFT, 50): 400,
        ("two", RIGHT, 53): 300,
        ("three", RIGHT, 50): 500,
    }
    group_sizes |= {("three", LEFT, 49): 300, ("three", LEFT, 51): 300}
    items = [
        (key, side, item_id, after(second))
        for (key, side, second), size in group_sizes.items()
        for item_id in rng.sample(range(-500_000, 500_000, 1000), size)
    ]
    pairs_df = pair_closest(
        make_df_from_tuples(spark, ITEMS_SCHEMA, items),
        reach_seconds=10,
        block_budget=20,
    )
    assert (
        to_multiset(collect_tuples(pairs_df)) == to_multiset(greedy_pairs(items, 10))
        and settle_spy.call_count == 1
    )


def test_chains_of_large_groups_are_replayed_in_parallel_chunks(spark, monkeypatch):
    rng = random.Random(3)
    settle_spy = Mock(wraps=pairing._settle_blocks)
    replay_spy = Mock(wraps=chains._replay)
    monkeypatch.setattr(pairing, "_settle_blocks", settle_spy)
    monkeypatch.setattr(chains, "_replay", replay_spy)
    group_sizes = {
        "four": [600] * 4,
        "uneven": [90, 400, 300, 40, 200, 500, 5],
        "long": [15] * 40,
    }
    items = [
        (key, position % 2, item_id, after(7 * position))
        for key, sizes in group_sizes.items()
        for position, size in enumerate(sizes)
        for item_id in rng.sample(range(-500_000, 500_000, 1000), size)
    ]
    pairs_df = pair_closest(
        make_df_from_tuples(spark, ITEMS_SCHEMA, items),
        reach_seconds=10,
        block_budget=500,
    )
    assert to_multiset(collect_tuples(pairs_df)) == to_multiset(greedy_pairs(items, 10))
    assert settle_spy.call_count <= 2 and replay_spy.call_count <= 4


def test_forty_chunk_chain_needs_fewer_than_ten_replays(spark, monkeypatch):
    replay_spy = Mock(wraps=chains._replay)
    monkeypatch.setattr(chains, "_replay", replay_spy)
    items_df = spark.range(400_000).selectExpr(
        "'hot' AS key",
        "int(id % 2) AS side",
        "TIMESTAMP_NTZ '2017-08-30' + id % 4 * INTERVAL 7 SECONDS AS at",
        "xxhash64(id) AS id",
    )
    pairs_df = pair_closest(items_df, reach_seconds=10, block_budget=20_000)
    assert replay_spy.call_count < 10

    sorted_items = sorted(collect_tuples(items_df, "id", "at", "side"))
    stacks, expected = {}, []
    for item_id, ts, side in reversed(sorted_items):
        stacks.setdefault((side, ts.second), []).append((item_id, ts))
    for item_id, ts, side in sorted_items:
        adjacent = [
            stacks.get((RIGHT, ts.second + offset))
            for offset in (-7, 7)
            if side == LEFT
        ]
        if any(adjacent):
            best_stack = min(filter(None, adjacent), key=lambda stack: stack[-1])
            expected.append(("hot", item_id, ts, *best_stack.pop()))
    assert to_multiset(collect_tuples(pairs_df)) == to_multiset(expected)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_unmatched_records_are_paired_greedily(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = Tables(spark, data_dir)
    feed_keys = set(
        collect_tuples(
            load_keyed_operations(tables), "card_num", "base_id", "value_date"
        )
    )
    ledger_keys = set(collect_tuples(tables.ledger, "card_num", "id", "date_of"))
    items = [
        (card, side, item_id, ts)
        for side, keys in (
            (LEFT, feed_keys - ledger_keys),
            (RIGHT, ledger_keys - feed_keys),
        )
        for card, item_id, ts in keys
        if None not in (card, item_id, ts)
    ]
    expected = to_multiset(greedy_pairs(items, 300))
    assert (
        expected
        and to_multiset(collect_tuples(unmatched_pairing(spark, data_dir))) == expected
    )


def test_nearest_marks_are_found_across_multi_day_gaps(spark):
    rng = random.Random(2)

    def random_point():
        step = rng.choice([0.5, 3600, 40 * 86400])
        return rng.choice("abc"), after(step * rng.randrange(-9, 9))

    marks = [(*random_point(), rng.randrange(9)) for _ in range(40)]
    probes = {random_point() for _ in range(150)} | {("no marks", START)}
    expected = []
    for key, ts in probes:
        min_marks = {t: mark for k, t, mark in sorted(marks, reverse=True) if k == key}
        earlier = [t for t in min_marks if t <= ts]
        later = [t for t in min_marks if t >= ts]
        prev_ts = max(earlier, default=None)
        next_ts = min(later, default=None)
        expected.append(
            (key, ts, prev_ts, min_marks.get(prev_ts), next_ts, min_marks.get(next_ts))
        )
    result_df = find_nearest_marks(
        make_df_from_tuples(
            spark, "key string, t timestamp_ntz", [*probes, (None, START), ("a", None)]
        ),
        make_df_from_tuples(spark, "key string, t timestamp_ntz, mark int", marks),
        ["key"],
        "t",
    )
    columns = [
        "before.at AS t1",
        "before.mark AS m1",
        "after.at AS t2",
        "after.mark AS m2",
    ]
    assert to_multiset(
        collect_tuples(result_df.selectExpr("key", "t", *columns))
    ) == to_multiset(expected)


def test_range_filter_and_sum_match_brute_force(spark):
    rng = random.Random(3)
    units = [1, 60, 3600, 86400, 32 * 86400, 1024 * 86400]

    def random_timestamp():
        return after(
            7200 + sum(rng.choice(units) * rng.randrange(-70, 70) for _ in range(2))
        )

    spans = [sorted([random_timestamp(), random_timestamp()]) for _ in range(60)] + [
        [START, START]
    ]
    ranges = [(n, rng.choice("abcdefgh"), *span) for n, span in enumerate(spans)]
    ranges.append((99, "a", at("0001-01-01"), at("9999-12-31 23:59:59")))
    points = [
        (key, ts + timedelta(seconds=offset), 1)
        for _, key, *bounds in ranges[:-1]
        for ts in [*bounds, random_timestamp()]
        for offset in (-1, -0.5, 0, 0, 0.5, 1)
    ]
    matches = [
        (n, point)
        for n, key, start, end in ranges
        for point in points
        if point[0] == key and start <= point[1] <= end
    ]
    args = (
        make_df_from_tuples(
            spark, "key string, t timestamp_ntz, one int", [*points, ("a", None, 1)]
        ),
        make_df_from_tuples(spark, RANGES_SCHEMA, ranges),
        "key",
        "t",
        "n",
    )
    first_range = {point: n for n, point in reversed(matches)}
    assert to_multiset(collect_tuples(filter_within_ranges(*args))) == to_multiset(
        (*p, n) for p, n in first_range.items()
    )
    sums = collect_tuples(sum_per_range(*args, ["one"]))
    assert {(n,): count for n, count in sums} == to_multiset((n,) for n, _ in matches)


def test_connected_components_handles_chains_and_hubs_across_partitions(
    spark, as_if_large
):
    rng = random.Random(4)
    nodes = rng.sample(range(10_000), 900)
    chain = nodes[:400]
    star = nodes[400:700]
    other_nodes = nodes[700:]
    edges = [*zip(chain, chain[1:]), *((star[0], node) for node in star)]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(120)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    roots_df = connected_components(
        make_df_from_tuples(spark, "node bigint, root bigint", edges), 100
    )
    assert to_multiset(collect_tuples(roots_df)) == to_multiset(
        (n, min(c)) for n, c in components.items() if n != min(c)
    )


def test_earliest_arrivals_respect_time_order_across_partitions(spark, as_if_large):
    rng = random.Random(5)
    edges = [(f"c{n}", f"c{n + 1}", after(n // 3)) for n in range(200)]
    random_nodes = [f"r{n}" for n in range(80)]
    edges += [
        (rng.choice(random_nodes), rng.choice(random_nodes), after(n % 70))
        for n in range(300)
    ]
    sources = {"c0": after(0), "c150": after(500), "r1": after(9), "alone": after(1)}
    arrivals = dict(sources)
    for origin, target, ts in edges * 80:
        if origin in arrivals and arrivals[origin] <= ts:
            arrivals[target] = min(ts, arrivals.get(target, ts))
    result_df = compute_earliest_arrivals(
        make_df_from_tuples(
            spark, "node string, reached_at timestamp_ntz", sources.items()
        ),
        make_df_from_tuples(
            spark, "origin string, target string, at timestamp_ntz", edges
        ),
    )
    assert to_multiset(collect_tuples(result_df)) == to_multiset(arrivals.items())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_find_similar_files_matches_all_pairs_jaccard(spark, monkeypatch, threshold):
    monkeypatch.setattr(file_overlap, "_FILES_PER_BUNDLE", 4)
    rng = random.Random(6)
    id_ranges = [
        range(start := rng.randrange(30), start + rng.randrange(16)) for _ in range(90)
    ]
    contents = [
        {"everywhere", *(str(n) for n in ids if rng.random() < 0.95)}
        for ids in id_ranges
    ]
    doc_nos = {
        f"f{i}": content for i, content in enumerate(contents + contents[:2] * 9)
    }
    files = [
        make_feed_file(name, *(record(doc_no=n) for n in doc_nos[name]))
        for name in doc_nos
    ]
    all_pairs = (
        (a, b, len(doc_nos[a] & doc_nos[b]) / len(doc_nos[a] | doc_nos[b]))
        for a, b in combinations(sorted(doc_nos), 2)
    )
    result_df = file_overlap.find_similar_files(
        make_input_df(spark, "feed_files", files), threshold
    )
    assert to_multiset(collect_tuples(result_df)) == to_multiset(
        pair for pair in all_pairs if pair[2] >= threshold
    )


def test_rows_are_repeated_exactly_across_chunk_boundaries(spark):
    counts = [1, 2, 99, 100, 101, 1_000_000, 1_000_101]
    df = make_df_from_tuples(spark, "n bigint, copies bigint", zip(counts, counts))
    repeated_df = repeat_rows(df, "copies")
    assert dict(collect_tuples(repeated_df.groupBy("n").count())) == dict(
        zip(counts, counts)
    )

import random
from itertools import combinations

import pytest

from fare_ledger.llm import prefix_filter
from fare_ledger.llm.prefix_filter import refine_posting_lists, build_candidate_edges
from fare_ledger.operators.graphs import connected_components
from fare_ledger.workspace import Scratch
from tests.llm.corpus import make_df
from tests.support import get_final_plan, collect_tuples


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_similar_sets_share_connected_component(spark, percent):
    rng = random.Random(percent)
    value_ranges = [range(20 * i, 20 * i + rng.randint(2, 14)) for i in range(150)] * 3
    sets = [
        set(rng.sample(values, rng.randint(len(values) // 2, len(values))))
        for values in value_ranges
    ]
    rows = [
        (node, len(values), value)
        for node, values in enumerate(sets)
        for value in values
    ]
    with Scratch(spark) as scratch:
        postings_df = make_df(spark, "node bigint, size bigint, value bigint", rows)
        edges_df = build_candidate_edges(postings_df, percent, scratch)
        roots = dict(collect_tuples(connected_components(edges_df)))
    similar_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert similar_pairs and all(
        roots.get(a, a) == roots.get(b, b) for a, b in similar_pairs
    )


@pytest.mark.parametrize("percent", [60, 75])
def test_refinement_prunes_candidates_without_losing_similar_pairs(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(prefix_filter, "_COST_OF_ENTRY", 0)
    rng = random.Random(percent)

    def make_random_set():
        slots = [(slot, rng.randrange(5)) for slot in range(8) if rng.random() < 0.9]
        return {
            100 * slot + 10 * choice + n
            for slot, choice in slots
            for n in range(1 + slot % 3)
        }

    sets = [make_random_set() for _ in range(500)] + [
        {-1, -2, -3} | {1000 + n} for n in range(6)
    ]
    sets += [{-1, -2, -3}] * 4
    rows = [
        (node, len(values), value)
        for node, values in enumerate(sets)
        for value in values
    ]
    postings_df = make_df(spark, "node bigint, size bigint, value bigint", rows)
    members_df = postings_df.selectExpr(
        "node", "0L AS group", "size AS weight", "node DIV 2 AS root"
    )
    with Scratch(spark) as scratch:
        refined_rows = collect_tuples(
            refine_posting_lists(
                members_df.distinct(), postings_df, percent, 2, scratch
            )
        )
    groups_by_node = [
        {group for member, group, _ in refined_rows if member == node}
        for node in range(len(sets))
    ]
    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if a // 2 != b // 2]
    candidate_pairs = {
        (a, b) for a, b in pairs if groups_by_node[a] & groups_by_node[b]
    }
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    }
    assert (
        similar_pairs
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(pairs) / 10
    )


def test_postings_are_not_broadcast_even_when_small(spark):
    postings_df = spark.range(40).selectExpr(
        "id % 10 AS node", "4L AS size", "id DIV 10 AS value"
    )
    with Scratch(spark) as scratch:
        assert "Broadcast" not in get_final_plan(
            build_candidate_edges(postings_df, 75, scratch)
        )

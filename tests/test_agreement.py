"""Test that distance and pattern counts match brute-force comparison and scale linearly."""

import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import reduce
from operator import xor

import pytest

from fare_ledger import workspace
from fare_ledger.models import agreement, linkage
from fare_ledger.operators import distances, joins
from tests.support import at, to_multiset, make_df_from_tuples, collect_tuples

COMPARISON_SCHEMA = (
    "base_id bigint, value_date timestamp_ntz, card_num string, wallet string, "
    "counterparty string, credit_value decimal(18,2), tran_type string"
)


def test_tallies_equal_measuring_every_distance(spark):
    rng, radii = random.Random(0), [0, 3, 2**33]

    def random_point():
        return int(rng.expovariate(0.5)), rng.choice([1, 2**31]) * rng.randrange(
            -12, 12
        )

    candidates = [(*random_point(), rng.getrandbits(63)) for _ in range(400)]
    points = [random_point() for _ in range(200)]
    expected = defaultdict(list)
    for key, point in set(points):
        for candidate_key, position, row_hash in candidates:
            if candidate_key == key:
                expected[
                    key, point, sum(abs(point - position) > r for r in radii)
                ].append(row_hash)
    counts_df = distances.tally_by_distance(
        make_df_from_tuples(spark, "key bigint, at bigint", points),
        make_df_from_tuples(spark, "key bigint, at bigint, mark bigint", candidates),
        radii,
    )
    assert to_multiset(
        collect_tuples(counts_df.selectExpr("key", "at", "inline(tallies)"))
    ) == to_multiset(
        (*band, len(hashes), reduce(xor, hashes)) for band, hashes in expected.items()
    )


def reference_pair_class(probe, row, is_matched):
    """Return a pair's agreement pattern, time band and ID band, or None for a non-candidate."""
    probe_fields, row_fields = (
        (r[0], r[2] and int(r[2]), *r[3:5], r[5] and r[5:7]) for r in (probe, row)
    )
    agreements = [
        left is not None and left == right
        for left, right in zip(probe_fields, row_fields)
    ]
    same_id, same_card, same_wallet, same_party, _ = agreements
    if not (
        same_id
        or same_party
        and (same_card or same_wallet)
        or not is_matched
        and any(agreements[:4])
    ):
        return None
    is_similar_card, id_band = False, None
    if same_party and not is_matched and probe[2] and row[2]:
        is_similar_card = (
            sum(a != b for a, b in zip(probe[2].zfill(10), row[2].zfill(10))) == 1
        )
    if same_party and not is_matched and None not in (probe[0], row[0]):
        id_band = next(
            (n for n in (0, 1) if 0 < abs(probe[0] - row[0]) <= (10, 100)[n]), None
        )
    gap_seconds = (
        abs(probe[1] - row[1]).total_seconds() if probe[1] and row[1] else float("inf")
    )
    pattern = sum(
        flag << bit
        for bit, flag in enumerate([*agreements, is_similar_card, is_matched])
    )
    return (
        pattern,
        sum(gap_seconds * 1e6 > radius for radius in agreement.TIME_BAND_THRESHOLDS),
        id_band,
    )


def compute_pair_classes(spark, probes, rows):
    """Build DataFrames from tuples and count each probe's candidates by pair class.

    Each tuple in ``probes`` ends with the probe ID, a matched flag and the ground-truth keys.
    """
    probe_schema = "probe bigint, learns int, a bigint, b timestamp_ntz, c string"
    truth_expr = "IF(learns = 1, struct(a AS base_id, b AS value_date, c AS card_num), NULL) AS truth"
    probes = make_df_from_tuples(spark, f"{COMPARISON_SCHEMA}, {probe_schema}", probes)
    rows = make_df_from_tuples(
        spark,
        f"{COMPARISON_SCHEMA}, mark bigint, matches int, spoiled_matches int",
        rows,
    )
    return agreement.count_candidates_by_class(
        probes.selectExpr("*", "learns = 1 AS matched", truth_expr), rows
    )


def test_classes_equal_comparing_all_pairs(spark):
    rng = random.Random(1)

    def random_record():
        seconds = rng.randrange(-2, 3) * 8 ** rng.randrange(8)
        ids = [0, rng.randrange(-150, 150)]
        timestamps = [at("2017-08-30") + timedelta(0, seconds)]
        cards = [
            "0700000011",
            "700000011",
            "0700000012",
            "0700000022",
            "0000000011",
            "0812345678",
        ]
        cards += [f"07000{rng.randrange(100):02}011"] * 2
        choices = [ids, timestamps, cards, "VWX", "JKL", [Decimal(1), Decimal(2)], "st"]
        return tuple(
            rng.choice(options) if rng.random() < 0.9 else None for options in choices
        )

    match_counts = [(0, 0), (1, 0), (1, 1), (2, 1)]
    rows = [
        (*random_record(), rng.getrandbits(63), *rng.choice(match_counts))
        for _ in range(500)
    ]
    probes = [
        (*random_record(), probe_id, probe_id % 2, *rows[probe_id][:3])
        for probe_id in range(80)
    ]
    expected = defaultdict(list)
    for probe in probes:
        probe_id, is_training, *true_keys = probe[7:]
        for row in rows:
            row_hash, matches, corrupted_matches = row[7:]
            if pair_class := reference_pair_class(
                probe, row, matches > corrupted_matches * is_training
            ):
                expected[probe_id, *pair_class].append(
                    (row_hash, is_training and list(row[:3]) == true_keys)
                )
    assert to_multiset(
        collect_tuples(compute_pair_classes(spark, probes, rows))
    ) == to_multiset(
        (*key, len(hashes), reduce(xor, hashes), any(labels))
        for key, members in expected.items()
        for hashes, labels in [zip(*members)]
    )


def test_materialized_rows_scale_linearly_with_skewed_keys(spark, monkeypatch):
    materialized_counts = []

    def materialize_and_count(df):
        materialized_df = workspace.materialize(df)
        materialized_counts[-1] += materialized_df.count()
        return materialized_df

    for module in (agreement, distances):
        monkeypatch.setattr(module, "materialize", materialize_and_count)
    for size in (100, 1000):
        timestamps = [at("2017-08-30") + timedelta(days=n / size) for n in range(size)]
        rides = [
            (7, timestamp, "0550000017", "W", "K", Decimal(19), "t")
            for timestamp in timestamps
        ]
        probes = [(*ride, n, 0, *ride[:3]) for n, ride in enumerate(rides)]
        materialized_counts.append(0)
        classes_df = compute_pair_classes(
            spark, probes, [(*ride, n, 0, 0) for n, ride in enumerate(rides)]
        )
        assert collect_tuples(
            materialize_and_count(classes_df).selectExpr("sum(count)")
        ) == [(size**2,)]
    assert materialized_counts[1] < 11 * materialized_counts[0]


@pytest.mark.parametrize(
    "comparison",
    [
        test_tallies_equal_measuring_every_distance,
        test_classes_equal_comparing_all_pairs,
    ],
)
def test_range_partitioning_skewed_keys_preserves_counts(
    spark, monkeypatch, comparison
):
    monkeypatch.setattr(distances, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(distances, "ENTRIES_PER_STRETCH", 20)
    comparison(spark)


def test_rows_are_shuffled_per_card_and_wallet_not_per_pattern(spark, monkeypatch):
    shuffled_counts = []

    def count_inputs_and_tally(points_df, candidates_df, *args):
        shuffled_counts.append(points_df.count() + candidates_df.count())
        return distances.tally_by_distance(points_df, candidates_df, *args)

    def make_ride(n):
        timestamp = at("2017-08-30") + timedelta(minutes=n)
        cardholder = n % 100
        return (
            1000 * n,
            timestamp,
            f"{cardholder:02}" * 5,
            f"W{cardholder}",
            "K",
            Decimal(19),
            "t",
        )

    monkeypatch.setattr(agreement, "tally_by_distance", count_inputs_and_tally)
    rows = [(*make_ride(n), n, int(n >= 100), 0) for n in range(5000)]
    classes_df = compute_pair_classes(
        spark, [(*make_ride(n), n, 0, *make_ride(n)[:3]) for n in range(100)], rows
    )
    assert collect_tuples(classes_df.selectExpr("sum(count)")) == [(100 * (100 + 49),)]
    assert len(rows) < sum(shuffled_counts) < 2.5 * len(rows)


@pytest.mark.parametrize("words", [1, joins.MAX_BROADCAST_KEYS])
def test_matches_are_exact_regardless_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", words)
    rng = random.Random(2)
    schema = "base_id bigint, value_date timestamp_ntz, card_num string"

    def key():
        values = rng.randrange(60), at("2017-08-30"), "C"
        return tuple(value if rng.random() < 0.9 else None for value in values)

    ledger_keys, operation_keys = ([key() for _ in range(90)] for _ in range(2))
    matched_keys = [
        key for key in operation_keys if key in ledger_keys and None not in key
    ]
    ledger_df = make_df_from_tuples(spark, schema, ledger_keys)
    operations_df = make_df_from_tuples(spark, schema, operation_keys)
    labelled_df = make_df_from_tuples(spark, schema, matched_keys[:9])
    non_one_to_one_df = workspace.materialize(
        linkage._find_non_one_to_one_keys(operations_df, ledger_df)
    )
    matched_df, unmatched_df = linkage._split_by_match_status(
        operations_df, non_one_to_one_df
    )
    assert to_multiset(collect_tuples(matched_df.union(unmatched_df))) == to_multiset(
        (*key, key in matched_keys) for key in operation_keys
    )
    assert to_multiset(
        collect_tuples(
            linkage._add_match_counts(ledger_df, non_one_to_one_df, labelled_df)
        )
    ) == to_multiset(
        (*key, matched_keys.count(key), matched_keys[:9].count(key))
        for key in set(ledger_keys)
    )

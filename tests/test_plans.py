"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from fare_ledger.operators import deactivation, joins, matching, sketches
from fare_ledger.operators.joins import (
    absent_from,
    count_matches,
    flag_presence,
    present_in,
)
from fare_ledger.operators.messages import get_pending_rows
from fare_ledger.operators.reconciliation import findings, with_report_copies
from fare_ledger.operators.records import validate_records, parse_operations
from fare_ledger.plans import defaults
from fare_ledger.plans.reconciliation.queries import load_keyed_operations
from fare_ledger.sources.tables import Tables
from fare_ledger.workspace import materialize
from tests.support import (
    to_multiset,
    get_final_plan,
    find_shuffled_scans,
    collect_tuples,
)


@pytest.fixture
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


def test_reconciliation_parses_xml_once_in_jvm_and_prunes_ledger_columns(
    tables, as_if_large, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_final_plan(
        findings(validate_records(tables.files), tables.ledger, tables.wallets)
    )
    assert plan.count("from_xml(") == 1 and "LeftAnti" in plan
    assert "ReadSchema: struct<id:bigint,date_of:timestamp_ntz,card_num:string>" in plan
    for node in ("Python", "Arrow", "Broadcast", "NestedLoop", "Cartesian"):
        assert node not in plan


@pytest.mark.parametrize(
    "join",
    [
        absent_from,
        present_in,
        pytest.param(lambda *args: flag_presence(*args, "found"), id="flag_presence"),
        pytest.param(lambda *args: count_matches(*args, "found"), id="count_matches"),
    ],
)
def test_hot_key_on_both_sides_triggers_skew_join(spark, as_if_large, configure, join):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    range_df = spark.range(0, 60_000, 1, 8)
    skewed_df = range_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x")
    assert "skew=true" in get_final_plan(
        join(skewed_df, skewed_df.filter("x > 0"), ["key"])
    )


@pytest.mark.parametrize("task_size", ["64m", "1k"])
def test_ledger_and_journal_are_shuffled_once(
    tables, as_if_large, configure, task_size
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": task_size})
    keyed_df = load_keyed_operations(tables)
    for join_key, joined_df in [
        ("base_id", matching.find_unmatched(keyed_df, tables.ledger)),
        ("base_id", matching.join_ledger(keyed_df, tables.ledger)),
        ("doc_no", matching.join_journal(keyed_df, tables.journal)),
        ("id", get_pending_rows(tables.ledger, tables.journal)),
    ]:
        plan = joined_df._jdf.queryExecution().executedPlan().toString()
        assert (
            plan.count(f"Exchange hashpartitioning({join_key}#") == 2
            and "REBALANCE" not in plan
        )


def test_journal_is_filtered_to_reported_documents_before_aggregation(tables):
    plan = get_final_plan(with_report_copies(tables.journal.limit(9), tables.journal))
    assert re.search(r"(?s)partial_count.*LeftSemi", plan)


def test_only_hot_keys_are_aggregated_in_nearly_unique_table(
    spark, as_if_large, configure
):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id % 2 AS x"
    )
    left_df = spark.range(4).toDF("key")
    assert collect_tuples(joins.find_hot_keys(skewed_df, ["key"])) == [(0,)]
    assert collect_tuples(
        absent_from(left_df, skewed_df, ["key"], nearly_unique=True)
    ) == [(3,)]
    joined_df = joins.skew_safe_left_join(left_df, skewed_df, ["key"])
    assert to_multiset(collect_tuples(joined_df)) == to_multiset(
        collect_tuples(left_df.join(skewed_df, "key", "left"))
    )


def test_batch_is_broadcast_only_up_to_max_broadcast_keys(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 3)
    df = spark.range(100)
    key_pruned_df = joins.prune_to_batch_keys(df, spark.range(3), "id")
    assert key_pruned_df.count() == 3 and "hashpartitioning" not in get_final_plan(
        key_pruned_df
    )
    range_pruned_df = joins.prune_to_batch_keys(df, spark.range(4), "id")
    assert range_pruned_df.count() == 4 and "Exchange" not in get_final_plan(
        range_pruned_df
    )


def test_single_deactivation_pushes_filters_down_to_scan(tables, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    hits_df = deactivation.find_card_hits(
        tables.ledger, "C1", defaults.PERIOD_START, defaults.PERIOD_END
    )
    pushed_filters = get_final_plan(hits_df).partition("PushedFilters")[2]
    for predicate in (
        "EqualTo(card_num,C1)",
        "EqualTo(d,0)",
        "LessThanOrEqual(date_of",
    ):
        assert predicate in pushed_filters


def test_small_deactivation_does_not_shuffle_large_ledger(tables, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "50k"})
    period = defaults.PERIOD_START, defaults.PERIOD_END
    hits_df = deactivation.find_card_hits(tables.ledger, defaults.POOLED_CARD, *period)
    ledger_df = deactivation.add_storage_columns(tables.ledger)
    updated_df = deactivation.deactivate(
        ledger_df, materialize(hits_df.select(*deactivation.HIT_COLUMNS)), 1
    )
    assert not any("card_ledger" in scan for scan in find_shuffled_scans(updated_df))


def test_document_scan_is_repartitioned_only_when_it_has_few_partitions(
    tables, configure
):
    assert "Exchange" in get_final_plan(tables.files)
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    assert "Exchange" not in get_final_plan(tables.files)


def test_audit_sample_applies_partial_limit_before_shuffle(tables, as_if_large):
    plan = get_final_plan(sketches.stratified_sample(parse_operations(tables.files)))
    assert "row_number(), 25, Partial" in plan

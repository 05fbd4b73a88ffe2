"""Tests that the ledger and journal storage layout minimizes shuffles and scans in daily jobs."""

import re
from decimal import Decimal

import pytest

from fare_ledger.functions.times import time_literal
from fare_ledger.operators.joins import probe_bucketed_keys
from fare_ledger.operators.messages import (
    build_batch_messages,
    get_pending_rows_bucketed,
)
from fare_ledger.operators.reconciliation import findings, get_findings_bucketed
from fare_ledger.operators.records import validate_records
from fare_ledger.plans import defaults
from fare_ledger.plans.building_blocks.queries import time_range_filter
from fare_ledger.plans.export.queries import (
    create_messages,
    daily_export,
    wallet_lookup,
)
from fare_ledger.plans.ledger.queries import deactivate_card, ledger_incremental_load
from fare_ledger.plans.reconciliation.queries import reconcile
from fare_ledger.sources import buckets
from fare_ledger.sources import store as store_module
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import EXPORTED_IDS, Tables
from tests.support import (
    append_part_file,
    assert_matches_sql,
    at,
    to_multiset,
    read_field_per_feed,
    get_final_plan,
    ledger_row,
    find_shuffled_scans,
    collect_tuples,
    write_tables,
)

PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def corrupt_files(paths):
    """Overwrite the files with invalid bytes so that any attempt to read them fails."""
    for path in paths:
        path.write_bytes(b"wiped")


def is_shuffled(df, source_name):
    return any(source_name in scan for scan in find_shuffled_scans(df))


def test_key_set_remains_bucketed_as_it_grows(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(store_module, "CHANGES_PER_MERGE", 2)
    root = f"{tmp_path}/it's [a] %20 store"
    probe_df = spark.range(-50, 9000).toDF("key")

    def add_and_count_buckets(start, stop):
        keys_df = spark.range(start, stop).selectExpr(
            "explode(array(id, id, NULL)) AS key"
        )
        with Store(spark, root).commit() as txn:
            txn.add_keys("set", keys_df)
        stored_df = Store(spark, root).read("set")
        matched_df = probe_bucketed_keys(probe_df, stored_df, "semi")
        assert not find_shuffled_scans(matched_df) and sorted(
            collect_tuples(matched_df)
        ) == list(zip(range(stop)))
        return stored_df.distinct().rdd.getNumPartitions()

    key_ranges = [(0, 2000), (1500, 2500), (2500, 3000), (3000, 3000)]
    assert {add_and_count_buckets(*key_range) for key_range in key_ranges} == {
        buckets.MIN_BUCKETS
    }
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 8000)
    assert add_and_count_buckets(3000, 8000) > 2 * buckets.MIN_BUCKETS


def test_skewed_key_or_small_key_set_does_not_overload_bucket(
    spark, tmp_path, as_if_large, configure
):
    configure({PARTITION_SIZE_CONF: "10k"})
    with Store(spark, str(tmp_path)).commit() as txn:
        txn.add_keys("large", spark.range(1, 30_000).toDF("key"))
        txn.add_keys("small", spark.range(1).toDF("key"))
    large_keys_df, small_keys_df = map(
        Store(spark, str(tmp_path)).read, ("large", "small")
    )
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr("IF(id % 3 = 0, 0, id) AS key")
    assert probe_bucketed_keys(skewed_df, large_keys_df, "anti").count() == 20_001
    assert (
        probe_bucketed_keys(skewed_df, small_keys_df, "anti").rdd.getNumPartitions()
        > buckets.MIN_BUCKETS
    )


@pytest.mark.parametrize("task_size", ["64m", "1k"])
def test_second_export_does_not_shuffle_journal(
    spark, sample_dir, tmp_path, as_if_large, configure, task_size
):
    configure({PARTITION_SIZE_CONF: task_size})
    tables = Tables(spark, sample_dir)
    first_cutoff = at("2017-08-29 23:59:59")
    first_batch_df = create_messages(
        spark, sample_dir, cutoff=first_cutoff, out_dir=str(tmp_path)
    )
    exported_ids_df = Store(spark, f"{tmp_path}/journal").read(EXPORTED_IDS)
    assert is_shuffled(
        probe_bucketed_keys(tables.ledger, exported_ids_df, "anti"), "card_ledger"
    )
    assert not is_shuffled(
        probe_bucketed_keys(tables.ledger, exported_ids_df, "anti"), "/journal/"
    )
    assert not is_shuffled(
        get_pending_rows_bucketed(tables.ledger, exported_ids_df), "/journal/"
    )

    second_batch_df = build_batch_messages(
        tables.ledger, exported_ids_df, tables.wallets, defaults.CUTOFF, Decimal(19)
    )
    combined_df = first_batch_df.union(second_batch_df).withColumn(
        "batch_cutoff", time_literal(defaults.CUTOFF)
    )
    assert first_batch_df.count() > 0 < second_batch_df.count()
    assert_matches_sql(combined_df, create_messages, sample_dir)


def test_export_does_not_scan_prior_messages_and_lookup_finds_its_batch(
    spark, tmp_path
):
    sent_message = {"doc_no": "1_1", "batch_cutoff": at("2017-08-20 23:59:59")}
    rows = [ledger_row(1), ledger_row(2)]
    data_dir = write_tables(
        tmp_path / "tables", card_ledger=rows, message_journal=[sent_message]
    )
    out_dir = f"{tmp_path}/out"
    journal_dir = f"{tmp_path}/out/journal"
    daily_export(spark, data_dir, out_dir=out_dir)
    lookup_kwargs = {"cutoff": defaults.CUTOFF, "wallet_no": "KT1"}
    assert (
        wallet_lookup(spark, data_dir, **lookup_kwargs, journal_dir=journal_dir).count()
        == 1
    )

    for table in ("opening_journal", "messages"):
        corrupt_files((tmp_path / "out" / "journal" / table).rglob("*.parquet"))
    append_part_file(data_dir, "card_ledger", [ledger_row(3)])
    daily_export(spark, data_dir, run_time=at("2017-09-02 10:00"), out_dir=out_dir)
    doc_numbers_by_feed = read_field_per_feed(f"{out_dir}/target", "DOCNO")
    assert doc_numbers_by_feed["03_ophist_transport_01092017_235959.xml"] == ["3"]


@pytest.fixture(scope="module", params=[deactivate_card, ledger_incremental_load])
def stored(request, spark, awkward_dir, tmp_path_factory):
    """Return tables whose ledger was initialized by either job, then updated by a deactivation."""
    ledger_dir = str(tmp_path_factory.mktemp("stored"))
    request.param(spark, awkward_dir, out_dir=ledger_dir)
    deactivate_card(spark, awkward_dir, date_to="30.08.2017", out_dir=ledger_dir)
    return Tables(spark, awkward_dir, ledger_dir)


def test_reconciliation_does_not_shuffle_stored_ledger(spark, stored, as_if_large):
    validated_df = validate_records(stored.files)
    bucketed_df = get_findings_bucketed(
        validated_df, stored.ledger_keys, stored.wallets
    )
    baseline_df = findings(validated_df, stored.ledger, stored.wallets)
    assert not is_shuffled(bucketed_df, stored.ledger_dir) and is_shuffled(
        baseline_df, stored.ledger_dir
    )
    assert to_multiset(collect_tuples(bucketed_df)) == to_multiset(
        collect_tuples(baseline_df)
    )
    report_df = reconcile(spark, stored.folder, ledger_dir=stored.ledger_dir)
    assert_matches_sql(report_df, reconcile, stored.folder)


def test_time_range_filter_prunes_partitions(spark, stored, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    start = defaults.PERIOD_START
    end = defaults.PERIOD_END
    period_df = time_range_filter(spark, stored.folder, ledger_dir=stored.ledger_dir)
    assert re.search(
        r"PartitionFilters: \[[^]]*value_\w+#\d+ >= 2017-05-01",
        get_final_plan(period_df),
    )
    expected = [
        row
        for row in collect_tuples(stored.ledger)
        if row[1] and start <= row[1] <= end
    ]
    assert expected and to_multiset(collect_tuples(period_df)) == to_multiset(expected)

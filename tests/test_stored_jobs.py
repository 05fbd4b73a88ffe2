"""Tests that stateful jobs are idempotent and restartable. The corrupt documents are synthetic."""

import pytest
from pyspark.sql.functions import col, lit

from fare_ledger.jobs import corrections, loads, open_items
from fare_ledger.operators.journal_repair import repaired_journal
from fare_ledger.plans import defaults
from fare_ledger.plans.audits.queries import export_precheck
from fare_ledger.plans.feeds.queries import operations_upsert
from fare_ledger.plans.reconciliation.queries import reconcile_open_items
from fare_ledger.schemas import HISTORY_FEED, JOURNAL_COLUMNS
from fare_ledger.sources import feeds
from fare_ledger.sources import store as store_module
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import LEDGER, Tables, read_ledger
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    snapshot_data_files,
    document,
    make_feed_file,
    get_final_plan,
    make_input_df,
    ledger_row,
    record,
    collect_tuples,
)

LATER = at("2017-09-01")


@pytest.fixture
def tables(spark, awkward_dir):
    return Tables(spark, awkward_dir)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that reopens the test's store, simulating a job restart."""
    return lambda: Store(spark, f"{tmp_path}/store")


def test_ingest_folder_is_idempotent_and_quarantines_corrupt_input(tmp_path, reopen):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a [1].xml").write_text(
        f"<LIST>{record(value_date='x')}{record(doc_no='1')}</LIST>"
    )
    (inbox / "cut.xml").write_text(f"<LIST>{record(doc_no='2')}")
    (inbox / "zero.xml").write_text("")
    assert [loads.ingest_folder(str(inbox), reopen()) for _ in range(2)] == [
        True,
        False,
    ]
    (inbox / "b.xml").write_text(f"<LIST>{record(doc_no='1')}</LIST>")
    assert loads.ingest_folder(str(inbox), reopen())

    operations = collect_tuples(
        reopen().read(loads.OPERATIONS), "file_name", "position", "doc_no"
    )
    assert sorted(operations) == [("a [1].xml", 2, "1"), ("b.xml", 1, "1")]
    assert sorted(collect_tuples(reopen().read(loads.QUARANTINE).drop("document"))) == [
        ("a [1].xml", 1, "bad_time", "x"),
        ("cut.xml", None, "malformed", None),
        ("zero.xml", None, "zero_length", None),
    ]


def test_partially_written_file_is_reingested(tmp_path, reopen, monkeypatch):
    monkeypatch.setattr(store_module, "CHANGES_PER_MERGE", 2)
    (tmp_path / "inbox").mkdir()
    complete_xml = f"<LIST>{record(doc_no='1')}{record(doc_no='2')}</LIST>"
    for text, operation_count, reject_count in [
        (complete_xml[:30], 0, 1),
        (complete_xml, 2, 0),
        ("<LIST/>", 0, 0),
    ]:
        (tmp_path / "inbox" / "a.xml").write_text(text)
        assert loads.ingest_folder(f"{tmp_path}/inbox", reopen())
        assert reopen().read(loads.OPERATIONS).count() == operation_count
        assert reopen().read(loads.QUARANTINE).count() == reject_count


def test_rewritten_feed_replaces_previous_part_files(
    spark, tmp_path, reopen, monkeypatch
):
    monkeypatch.setattr(feeds, "RECORDS_PER_FILE", 2)
    file_name = "03_ophist_transport_31072017_235959.xml"
    for doc_numbers in ("12345", "678"):
        messages_df = make_input_df(
            spark, "message_journal", [{"doc_no": doc_no} for doc_no in doc_numbers]
        )
        feeds.write_feed(messages_df, f"{tmp_path}/inbox/{file_name}", HISTORY_FEED)
        loads.ingest_folder(f"{tmp_path}/inbox", reopen())
    stored_rows = collect_tuples(
        reopen().read(loads.OPERATIONS), "file_name", "position", "doc_no"
    )
    assert list(map(sorted, zip(*stored_rows))) == [
        [file_name] * 3,
        [1, 2, 3],
        ["6", "7", "8"],
    ]


def test_incremental_load_includes_late_rows_at_watermark(spark, reopen):
    first = ledger_row(1)
    second = ledger_row(2)
    watermark = at("2017-08-30 09:00")
    for rows, cutoff in [
        ([first], watermark),
        ([first] * 2, watermark),
        ([first, first, second], LATER),
    ]:
        assert loads.load_ledger(
            make_input_df(spark, "card_ledger", rows), reopen(), cutoff
        )
        stored_df = read_ledger(reopen())
        assert to_multiset(collect_tuples(stored_df)) == to_multiset(
            row.values() for row in rows
        )


def test_register_includes_late_arrivals_at_watermark(spark, reopen):
    def make_ride_file(doc_no):
        ride = record(
            doc_no=doc_no, value_date="30.08.2017 08:00:00", credit_wallet_no="W1"
        )
        return make_feed_file(doc_no, ride, received_at="2017-08-30 09:00")

    def run_update(files, ledger_rows, cutoff):
        sources = make_input_df(spark, "feed_files", files), make_input_df(
            spark, "card_ledger", ledger_rows
        )
        wallets_df = make_input_df(
            spark, "wallets", [{"wallet_no": "W1", "card_num": "C1"}]
        )
        changed = open_items.update_register(*sources, wallets_df, reopen(), cutoff)
        return changed, sorted(
            collect_tuples(open_items.read_register(reopen(), LATER.date()), "doc_no")
        )

    watermark = at("2017-08-30 09:00")
    assert run_update(map(make_ride_file, "12"), [], watermark) == (
        True,
        [("1",), ("2",)],
    )
    assert run_update(map(make_ride_file, "12"), [], watermark) == (
        False,
        [("1",), ("2",)],
    )
    assert run_update(map(make_ride_file, "123"), [ledger_row(1)], LATER) == (
        True,
        [("2",), ("3",)],
    )


def test_upsert_documents_handles_out_of_order_input_and_failed_commit(
    tables, reopen, monkeypatch
):
    def fail_publish(*_args):
        raise OSError("staged failure just before the commit")

    loads.upsert_documents(tables.files.filter("received_at > '2017-08-25'"), reopen())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "publish", fail_publish)
        loads.upsert_documents(tables.files, reopen())
    assert [loads.upsert_documents(tables.files, reopen()) for _ in range(2)] == [
        True,
        False,
    ]
    assert_matches_sql(
        loads.read_current_documents(reopen()), operations_upsert, tables.folder
    )


def test_upsert_quarantines_records_without_document_number(spark, reopen):
    files = [
        make_feed_file("a", record(), record(credit_value="x")),
        document("b", "<"),
        make_feed_file("c"),
    ]
    loads.upsert_documents(make_input_df(spark, "feed_files", files), reopen())
    assert sorted(
        collect_tuples(
            reopen().read(loads.QUARANTINE), "file_name", "position", "reason"
        )
    ) == [
        ("a", 1, "no_doc_no"),
        ("a", 2, "bad_amount"),
        ("b", None, "malformed"),
    ]
    assert sorted(collect_tuples(reopen().read(loads.LOADED_FILES))) == [
        ("a",),
        ("b",),
        ("c",),
    ]


def test_late_row_is_appended_to_day_partition_and_reads_are_pruned(
    spark, tmp_path, reopen
):
    rows = [
        ledger_row(1, "2017-07-01", loaded_at=at("2017-07-01")),
        ledger_row(2, "2017-07-01", loaded_at=at("2017-08-05")),
        ledger_row(3, "2017-08-05", loaded_at=at("2017-08-05")),
    ]
    source_df = make_input_df(spark, "card_ledger", rows)
    loads.load_ledger(source_df, reopen(), at("2017-07-01"))
    initial_files = snapshot_data_files(tmp_path)
    assert loads.load_ledger(source_df, reopen(), at("2017-09-01"))
    assert not loads.load_ledger(source_df, reopen(), at("2017-09-01"))
    assert initial_files.items() < snapshot_data_files(tmp_path).items()
    day_df = reopen().read(LEDGER).filter("value_day = DATE '2017-07-01'")
    assert sorted(collect_tuples(day_df, "id")) == [(1,), (2,)]
    assert "PartitionFilters: [isnotnull(value_day" in get_final_plan(day_df)


def test_register_is_independent_of_batch_boundaries(tables, reopen):
    for cutoff in (
        "2017-08-21",
        "2017-08-30 10:00",
        "2017-08-30 10:00",
        "2017-08-01",
        "2018-01-01",
    ):
        open_items.update_register(
            tables.files, tables.ledger, tables.wallets, reopen(), at(cutoff)
        )
    register_df = open_items.read_register(reopen(), defaults.RUN_TIME.date())
    assert_matches_sql(register_df, reconcile_open_items, tables.folder)


def test_deactivation_matches_by_id_and_range_ends_at_midnight(spark, reopen):
    cases = [
        (ledger_row(10, "2024-01-04 23:59:59"), 0),
        (ledger_row(11, "2024-01-05"), 1),
        (ledger_row(12, "2024-01-20"), 1),
        (ledger_row(13, "2024-01-20 00:00:01"), 0),
        (ledger_row(14, "2024-01-10", card_num="C2"), 0),
        (ledger_row(15, "2024-01-10", d=None), None),
        (ledger_row(11, "2024-02-01", card_num="C2", d=None), 1),
    ]
    ledger_df = make_input_df(spark, "card_ledger", [row for row, _ in cases])
    for _ in range(2):
        ledger_df = corrections.apply_deactivation(
            ledger_df, reopen(), "C1", "05.01.2024", "20.01.2024"
        )
        assert to_multiset(collect_tuples(ledger_df)) == to_multiset(
            (row | {"d": flag}).values() for row, flag in cases
        )


def test_invalid_date_raises_without_deactivating(tables, reopen):
    with pytest.raises(ValueError):
        corrections.apply_deactivation(
            tables.ledger, reopen(), "C1", "01.06.2017", "31.06.2017"
        )
    assert LEDGER not in reopen()


def test_apply_requests_is_idempotent_and_quarantines_invalid_requests(tables, reopen):
    first_df = corrections.apply_requests(tables.ledger, tables.requests, reopen())
    second_df = corrections.apply_requests(first_df, tables.requests, reopen())
    assert first_df.filter("changed").count() > 0 == second_df.filter("changed").count()
    assert to_multiset(collect_tuples(first_df.drop("changed"))) == to_multiset(
        collect_tuples(second_df.drop("changed"))
    )
    reasons = collect_tuples(reopen().read(corrections.INVALID_REQUESTS), "reason")
    assert set(reasons) == {("no_card",), ("bad_date",), ("reversed",)}


def test_revoke_requests_uses_only_store_and_preserves_other_deactivations(
    spark, reopen
):
    rows = [ledger_row(1, "2017-07-01"), ledger_row(1, d=None), ledger_row(1, d=1)]
    rows += [ledger_row(2, "2017-07-02"), ledger_row(3)]
    requests = [
        {
            "request_id": day,
            "card_num": "C1",
            "date_from": f"{day}.7.2017",
            "date_to": "2.7.2017",
        }
        for day in (1, 2)
    ]
    ledger_df = make_input_df(spark, "card_ledger", rows)
    corrections.apply_requests(
        ledger_df, make_input_df(spark, "deactivation_requests", requests), reopen()
    )
    for _ in range(2):
        restored_df = corrections.revoke_requests(reopen(), col("request_id") == 1)
        assert to_multiset(
            collect_tuples(restored_df, "id", "d", "restored")
        ) == to_multiset(
            [(1, 0, True), (1, None, True), (1, 1, False), (2, 1, False), (3, 0, False)]
        )
    corrections.apply_deactivation(
        ledger_df, reopen(), "C1", "01.07.2017", "02.07.2017"
    )
    still_deactivated_df = corrections.revoke_requests(reopen(), col("request_id") == 2)
    assert set(collect_tuples(still_deactivated_df, "id", "d")) == {
        (1, 1),
        (2, 1),
        (3, 0),
    }
    fully_restored_df = corrections.revoke_requests(reopen(), lit(True)).drop(
        "restored"
    )
    assert to_multiset(collect_tuples(fully_restored_df)) == to_multiset(
        collect_tuples(ledger_df)
    )


def test_journal_repair_is_lossless_and_idempotent(tables, reopen):
    repaired_df = corrections.repair_journal(tables.journal, tables.files, reopen())
    retained_rows = collect_tuples(
        repaired_df.filter("origin = 'journal'"), *JOURNAL_COLUMNS
    )
    dropped_rows = collect_tuples(reopen().read(corrections.DROPPED_MESSAGES))
    assert to_multiset(retained_rows + dropped_rows) == to_multiset(
        collect_tuples(tables.journal)
    )
    rerun_df = repaired_journal(repaired_df.select(*JOURNAL_COLUMNS), tables.files)
    assert to_multiset(collect_tuples(rerun_df, *JOURNAL_COLUMNS)) == to_multiset(
        collect_tuples(repaired_df, *JOURNAL_COLUMNS)
    )


def test_quarantined_ledger_rows_list_failed_rules(spark, awkward_dir, tmp_path):
    summary_df = export_precheck(spark, awkward_dir, out_dir=str(tmp_path))
    failed_rules_df = (
        Store(spark, str(tmp_path))
        .read("quarantine")
        .selectExpr("explode(failed_rules)")
    )
    assert to_multiset(
        collect_tuples(failed_rules_df.groupBy("col").count())
    ) == to_multiset(collect_tuples(summary_df, "rule", "failing_rows"))

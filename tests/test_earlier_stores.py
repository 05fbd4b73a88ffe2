"""Test legacy stores without bucketed keys, simulated by removing fields from commit metadata."""

import json
from decimal import Decimal

import pytest

from fare_ledger.jobs import corrections
from fare_ledger.jobs.export import ExportJob, open_journal
from fare_ledger.operators.deactivation import add_storage_columns
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import (
    LEDGER,
    MESSAGES,
    OPENING_JOURNAL,
    Tables,
    add_to_ledger,
    read_journal,
    read_ledger,
)
from tests.support import (
    at,
    snapshot_data_files,
    make_input_df,
    ledger_row,
    make_df_from_tuples,
    collect_tuples,
    write_tables,
)


def downgrade_to_legacy_store(store):
    commits = Folder(store.spark, f"{store.root}/_commits")
    state = json.loads(commits.read(commits.names()[-1]))
    for table in state["tables"].values():
        del table["buckets"], table["few_updates"]
        for version in table["versions"]:
            del version["supersedes"]
    state["number"] += 1
    commits.publish(f"{state['number']:010d}.json", json.dumps(state))
    return Store(store.spark, store.root)


def test_legacy_store_preserves_upsert_and_append_semantics(spark, tmp_path):
    def write_row(store, key, value):
        df = make_df_from_tuples(spark, "key string, value int", [(key, value)])
        with store.commit() as change:
            change.upsert("latest", df, ["key"])
            change.append("all", df)

    store = Store(spark, str(tmp_path))
    for value, key in enumerate("xyx"):
        write_row(store, key, value)
    store = downgrade_to_legacy_store(store)
    write_row(store, "y", 3)
    assert sorted(collect_tuples(store.read("latest"))) == [("x", 2), ("y", 3)]
    assert store.read("all").count() == 4


def test_export_resumes_from_legacy_journal_without_resending(spark, tmp_path):
    ledger_rows = [ledger_row(row_id) for row_id in (1, 2, 3)]
    tables = Tables(spark, write_tables(tmp_path / "tables", card_ledger=ledger_rows))
    legacy_store = Store(spark, f"{tmp_path}/journal")
    for table_name, doc_no in ((OPENING_JOURNAL, "1_1"), (MESSAGES, "2")):
        message = {"doc_no": doc_no, "batch_cutoff": at("2017-08-30 23:59:59")}
        legacy_store.seed(
            table_name, make_input_df(spark, "message_journal", [message])
        )
    store = open_journal(tables, downgrade_to_legacy_store(legacy_store).root)
    upgraded_files = snapshot_data_files(store.root)
    open_journal(tables, store.root)
    assert snapshot_data_files(store.root) == upgraded_files
    job = ExportJob(tables, store, f"{tmp_path}/report", f"{tmp_path}/target")
    assert job.run(at("2017-09-01 10:00"), Decimal(19))
    assert sorted(collect_tuples(read_journal(store), "doc_no")) == [
        ("1_1",),
        ("2",),
        ("3",),
    ]


def test_legacy_ledger_is_read_only_but_can_seed_new_store(spark, tmp_path):
    ledger_df = make_input_df(
        spark, "card_ledger", [ledger_row(1, card_num="A"), ledger_row(2, card_num="B")]
    )
    store = Store(spark, f"{tmp_path}/earlier")
    request = ("A", "01.08.2017", "01.09.2017")
    store.seed(LEDGER, ledger_df)
    store = downgrade_to_legacy_store(store)
    with pytest.raises(ValueError, match="read-only"):
        corrections.apply_deactivation(ledger_df, store, *request)
    with pytest.raises(ValueError, match="read-only"), store.commit() as change:
        add_to_ledger(change, add_storage_columns(ledger_df), keys_of=ledger_df)
    new_store = Store(spark, f"{tmp_path}/new")
    corrected_df = corrections.apply_deactivation(
        read_ledger(store), new_store, *request
    )
    assert dict(collect_tuples(corrected_df, "id", "d")) == {1: 1, 2: 0}

"""Streaming results match batch results regardless of micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pytest

from fare_ledger.jobs.corrections import INVALID_REQUESTS
from fare_ledger.operators.deactivation import invalid_requests
from fare_ledger.operators.records import validate_records, select_rejects
from fare_ledger.plans.streams import queries
from fare_ledger.sources.tables import Tables
from tests.support import (
    append_part_file,
    at,
    make_feed_file,
    ledger_row,
    record,
    collect_tuples,
    write_tables,
)

STREAMED_TABLES = {
    queries.stream_feed_ingest: ["feed_files"],
    queries.stream_reconcile: ["feed_files"],
    queries.stream_wallet_balances: ["feed_files"],
    queries.stream_create_messages: ["card_ledger"],
    queries.stream_daily_totals: ["card_ledger"],
    queries.stream_deactivations: ["deactivation_requests"],
    queries.stream_export_overdue: ["card_ledger", "message_journal"],
}
NUM_ARRIVALS = 3


def drop_last_checkpoint_commit(out_dir):
    """Simulate a crash between writing a batch and committing it to the checkpoint."""
    commits_dir = Path(out_dir, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_amendment_fully_replaces_earlier_booking(spark, tmp_path):
    def make_version(day, wallet_no):
        booking = record(doc_no="1", credit_value=str(day), credit_wallet_no=wallet_no)
        return [make_feed_file(f"day {day}", booking, received_at=f"2017-08-{day}")]

    data_dir = write_tables(tmp_path / "tables")
    balances = []
    for files in (make_version(11, "A"), make_version(12, "B"), make_version(10, "C")):
        append_part_file(data_dir, "feed_files", files)
        result_df = queries.stream_wallet_balances(
            spark, data_dir, out_dir=f"{tmp_path}/out"
        )
        balances.append(collect_tuples(result_df, "wallet_no", "balance"))
    assert balances == [[("A", 11)], [("B", 12)], [("B", 12)]]


def test_late_message_clears_overdue_status(spark, tmp_path):
    loaded_row = ledger_row(1, loaded_at=at("2017-08-10 12:00"))
    data_dir = write_tables(tmp_path / "tables", card_ledger=[loaded_row])
    overdue_counts = []
    for doc_no, cutoff in [
        (None, "12 12:00:00"),
        (None, "12 12:00:01"),
        ("1_1", "09 12:00:00"),
    ]:
        message = {"doc_no": doc_no, "batch_cutoff": at(f"2017-08-{cutoff}")}
        append_part_file(data_dir, "message_journal", [message])
        result_df = queries.stream_export_overdue(
            spark, data_dir, out_dir=f"{tmp_path}/out"
        )
        overdue_counts.append(result_df.count())
    assert overdue_counts == [0, 1, 0]

"""Task sizes in correction jobs are bounded by row count, regardless of file compression."""

import re

import pyarrow.parquet as pq
import pytest

from fare_ledger.jobs import corrections
from fare_ledger.operators import deactivation, joins
from fare_ledger.plans.ledger import queries
from fare_ledger.plans.streams.queries import stream_deactivations
from fare_ledger.sources import tables
from tests.support import (
    assert_matches_sql,
    at,
    get_final_plan,
    ledger_row,
    write_tables,
)

NUM_ROWS = 5000


@pytest.fixture
def data_dir(tmp_path):
    """Write two requests and a skewed single-file ledger: half its rows share an id and date."""
    rows = [
        ledger_row(n, f"2017-05-{n % 28 + 1:02} 08:00")
        for n in range(NUM_ROWS // 2 - 3)
    ]
    rows += [
        ledger_row(7, "2017-05-02", debit_wallet_no=f"W{n}")
        for n in range(NUM_ROWS // 2)
    ]
    rows += [
        ledger_row(3, None),
        *[ledger_row(3, "2017-05-30", card_num="0550000017")] * 2,
    ]
    columns = "request_id", "card_num", "date_from", "date_to", "requested_at"
    requests = [
        dict(zip(columns, (1, "C1", "05.05.2017", "15.05.2017", at("2017-08-12")))),
        dict(zip(columns, (2, "C1", "10.05.2017", "20.05.2017", at("2017-08-15")))),
    ]
    return write_tables(
        tmp_path / "tables", card_ledger=rows, deactivation_requests=requests
    )


def assert_bounded_part_sizes(directory):
    row_counts = [
        pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet")
    ]
    assert sum(row_counts) == NUM_ROWS and max(row_counts) < 1.5 * tables.ROWS_PER_PART


def test_new_and_rewritten_ledgers_have_bounded_partitions(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 400)
    monkeypatch.setattr(corrections, "MAX_BROADCAST_KEYS", 1)
    ledger_df = queries.deactivate_card(spark, data_dir, out_dir=f"{tmp_path}/out")
    assert_bounded_part_sizes(tmp_path / "out/ledger/commit=1")
    assert_matches_sql(ledger_df, queries.deactivate_card, data_dir)
    queries.deactivate_card(spark, data_dir, card_num="C1", out_dir=f"{tmp_path}/out")
    assert_bounded_part_sizes(tmp_path / "out/ledger/commit=2")


def test_request_cells_are_not_broadcast_above_threshold(spark, data_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 10)
    input_tables = tables.Tables(spark, data_dir)
    hits_df = deactivation.find_request_hits(input_tables.ledger, input_tables.requests)
    for df in (hits_df, queries.deactivation_preview(spark, data_dir)):
        assert re.findall(r"(\w+Join).* \[card_num.*cell#", get_final_plan(df)) == [
            "SortMergeJoin"
        ]
    for query in (queries.deactivate_cards_bulk, queries.deactivation_preview):
        assert_matches_sql(query(spark, data_dir), query, data_dir)


def test_streaming_ledger_copy_has_bounded_partitions(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 400)
    cards_df = stream_deactivations(spark, data_dir, out_dir=f"{tmp_path}/out")
    assert_bounded_part_sizes(tmp_path / "out/ledger/commit=1")
    assert_matches_sql(cards_df, stream_deactivations, data_dir)


def capture_return_values(monkeypatch, module, func_name):
    """Patch a function and return a list that collects its subsequent return values."""
    original_func = getattr(module, func_name)
    results = []

    def wrapper(*args, **kwargs):
        results.append(original_func(*args, **kwargs))
        return results[-1]

    monkeypatch.setattr(module, func_name, wrapper)
    return results


def test_correction_history_does_not_broadcast_hits_above_threshold(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    report_dfs = capture_return_values(monkeypatch, deactivation, "deactivated_rows")
    history_df = queries.correction_history(spark, data_dir)
    many_hits_df, single_hit_df, _ = report_dfs
    assert get_final_plan(many_hits_df).count("SortMergeJoin") == 2
    assert "SortMergeJoin" not in get_final_plan(single_hit_df)
    assert_matches_sql(history_df, queries.correction_history, data_dir)


def test_undo_does_not_broadcast_remaining_hits_above_threshold(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    anti_join_dfs = capture_return_values(monkeypatch, corrections, "absent_from")
    ledger_df = queries.deactivation_undo(spark, data_dir)
    assert re.findall(r"\w+Join", get_final_plan(*anti_join_dfs)) == ["SortMergeJoin"]
    assert ledger_df.filter("restored").count() > 0
    assert_matches_sql(ledger_df, queries.deactivation_undo, data_dir)

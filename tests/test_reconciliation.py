"""Tests for the reconciliation matching rule. The corrupt documents are synthetic."""

from collections import Counter

import pytest

from fare_ledger.functions.wallets import RIDE_TYPE, decode_card
from fare_ledger.operators.matching import find_unmatched, with_ledger_keys
from fare_ledger.operators.records import FeedError, parse_operations, select_rejects
from fare_ledger.plans.building_blocks.queries import report_sort
from fare_ledger.plans.feeds.queries import feed_file_validation, wallet_lookup_archive
from fare_ledger.plans.reconciliation.queries import (
    reconcile,
    unmatched_summary,
    wallet_number_decode,
)
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import Tables
from tests.support import (
    at,
    to_multiset,
    document,
    make_feed_file,
    make_input_df,
    ledger_row,
    record,
    collect_tuples,
    write_tables,
)

# Each case: document number, time, type, debit wallet, credit wallet, expected report row count.
CASES = {
    "card on the debit side": ("1", "8:00:00", "purchase", "W1", "SYS", 0),
    "card on the credit side": ("2", "9:00:00", "top_up", "SYS", "W2", 0),
    "no type means the credit side": ("2", "9:00:00", None, "SYS", "W2", 0),
    "suffix": ("1_2", "8:00:00", "purchase", "W1", "SYS", 0),
    "deactivated row": ("3", "10:00:00", "purchase", "W1", "SYS", 0),
    "two-digit suffix": ("1_10", "8:00:00", "purchase", "W1", "SYS", 1),
    "one second off": ("2", "9:00:01", "top_up", "SYS", "W2", 1),
    "sides swapped": ("1", "8:00:00", "purchase", "SYS", "W1", 1),
    "unknown and journaled twice": ("9", "8:00:00", "purchase", "W1", "SYS", 2),
    "no number": (None, "8:00:00", "purchase", "W1", "SYS", 1),
    "no time on either side": ("4", None, "purchase", "W1", "SYS", 1),
}
CORRUPT_DOCUMENTS = {
    "zero_length": document("x (1).xml", ""),
    "malformed": document("x (1).xml", "<LIST><OPER></OPER>"),
    "bad_amount": make_feed_file("x (1).xml", record(credit_value="19,50")),
}


def test_reconcile_reports_only_unmatched_operations(spark, tmp_path):
    files = [
        make_feed_file(
            case,
            record(
                doc_no=doc_no,
                value_date=time_of_day and f"01.01.2024 {time_of_day}",
                tran_type=tran_type,
                debit_wallet_no=debit,
                credit_wallet_no=credit,
            ),
        )
        for case, (doc_no, time_of_day, tran_type, debit, credit, _) in CASES.items()
    ]
    data_dir = write_tables(
        tmp_path,
        feed_files=files,
        card_ledger=[
            ledger_row(1, "2024-01-01 08:00"),
            ledger_row(2, "2024-01-01 09:00", card_num="C2"),
            ledger_row(3, "2024-01-01 10:00", d=1),
            ledger_row(4, None),
        ],
        message_journal=[
            {"doc_no": doc_no, "batch_cutoff": at("2024-01-01")}
            for doc_no in ("1", "9", "9", None, None)
        ],
        wallets=[
            {"wallet_no": "W1", "card_num": "C1"},
            {"wallet_no": "W2", "card_num": "C2"},
        ],
    )
    report_df = reconcile(spark, data_dir, debit_type="purchase")
    counts_by_file = Counter(row.file_name for row in report_df.collect())
    assert counts_by_file == Counter(
        {case: values[-1] for case, values in CASES.items()}
    )


@pytest.mark.parametrize("query", [reconcile, report_sort])
def test_report_is_sorted_with_nulls_last(spark, awkward_dir, as_if_large, query):
    rows = collect_tuples(query(spark, awkward_dir))
    assert rows == sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )


def test_file_name_filter_matches_filtered_full_report(spark, awkward_dir):
    expected_df = reconcile(spark, awkward_dir).filter("file_name LIKE '%2_082017%'")
    actual = collect_tuples(reconcile(spark, awkward_dir, files_like="%2_082017%"))
    assert actual and actual == collect_tuples(expected_df)
    with pytest.raises(ValueError, match="no file is named like"):
        reconcile(spark, awkward_dir, files_like="%mistyped%")


@pytest.mark.parametrize("fault", CORRUPT_DOCUMENTS)
@pytest.mark.parametrize("query", [reconcile, feed_file_validation])
def test_strict_mode_raises_with_corrupt_file_name(spark, tmp_path, query, fault):
    data_dir = write_tables(
        tmp_path,
        feed_files=[make_feed_file("fine.xml", record()), CORRUPT_DOCUMENTS[fault]],
    )
    with pytest.raises(FeedError, match=r"x \(1\)\.xml"):
        query(spark, data_dir, strict=True)


@pytest.mark.parametrize(("query", "rows"), [(reconcile, 1), (feed_file_validation, 4)])
def test_strict_mode_accepts_absent_empty_and_wrong_root_feeds(
    spark, tmp_path, query, rows
):
    files = [
        make_feed_file("a", record()),
        make_feed_file("b"),
        document("c", None),
        document("d", "<X/>"),
    ]
    assert (
        query(spark, write_tables(tmp_path, feed_files=files), strict=True).count()
        == rows
    )


@pytest.mark.parametrize("query", [reconcile, unmatched_summary, wallet_lookup_archive])
def test_rejects_are_stored_and_logged(spark, tmp_path, caplog, query):
    matching_record = record(
        doc_no="1", value_date="30.08.2017 08:00:00", credit_wallet_no="W1"
    )
    repeated_field_record = matching_record.replace(
        "</OPER>", "<CREDITVALUE/><CREDITVALUE/></OPER>"
    )
    data_dir = write_tables(
        tmp_path,
        feed_files=[
            make_feed_file("a", matching_record, repeated_field_record),
            document("b", "<LIST>"),
        ],
        card_ledger=[ledger_row(1)],
        wallets=[{"wallet_no": "W1", "card_num": "C1"}],
    )
    assert query(spark, data_dir, out_dir=f"{tmp_path}/out").count() == 0
    rejects_df = select_rejects(Store(spark, f"{tmp_path}/out").read("findings"))
    assert to_multiset(collect_tuples(rejects_df)) == to_multiset(
        [("a", 2, "repeated_field", "CREDITVALUE"), ("b", None, "malformed", None)]
    )
    assert "unusable files: 1, bad records: 1" in caplog.text


def test_card_decoder_can_replace_wallet_lookup_table(spark):
    rides = [
        record(
            doc_no="1",
            value_date="30.08.2017 8:0:0",
            tran_type=RIDE_TYPE,
            debit_wallet_no=wallet_no,
        )
        for wallet_no in ("2055000001708", "2055000001701")
    ]
    operations_df = parse_operations(
        make_input_df(spark, "feed_files", [make_feed_file("f", *rides)])
    )
    ledger_df = make_input_df(
        spark, "card_ledger", [ledger_row(1, card_num="0550000017")]
    )
    unmatched_df = find_unmatched(
        with_ledger_keys(operations_df, decode_card), ledger_df
    )
    assert collect_tuples(unmatched_df, "position") == [(2,)]


def test_decoded_cards_are_consistent_with_wallet_table(spark, sample_dir):
    registered_cards = dict(
        collect_tuples(Tables(spark, sample_dir).wallets, "wallet_no", "card_num")
    )
    decoded_df = wallet_number_decode(spark, sample_dir).filter("status = 'decoded'")
    decoded_cards = dict(collect_tuples(decoded_df, "card_wallet_no", "card_num"))
    assert decoded_cards and all(
        registered_cards.get(wallet, card) == card
        for wallet, card in decoded_cards.items()
    )

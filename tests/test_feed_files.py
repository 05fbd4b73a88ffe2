"""Tests for writing, replacing, delivering and scanning files. Malformed documents are synthetic."""

import glob
import hashlib
import itertools
import os
import time
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pytest
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, udf, when

from fare_ledger.jobs import history
from fare_ledger.plans.export.queries import (
    history_feed,
    resend_missing_operations,
    reversal_feed,
    sl_fare_adjustment,
    wallet_feed,
    wallet_lookup,
)
from fare_ledger.schemas import HISTORY_FEED
from fare_ledger.sources import documents, feeds
from fare_ledger.sources.documents import list_documents, read_documents
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.task_files import SHARED_MOUNTS_CONF, list_in_pages
from tests.support import (
    append_part_file,
    at,
    to_multiset,
    snapshot_data_files,
    document,
    make_feed_file,
    read_field_per_feed,
    make_input_df,
    ledger_row,
    record,
    collect_tuples,
    write_tables,
)

JULY, EARLY, LATE = (
    f"03_ophist_transport_{day}2017_235959.xml" for day in ("3107", "0108", "3108")
)
AUGUST = date(2017, 8, 1), date(2017, 8, 31)


def journal(spark, doc_nos_by_day):
    rows = [
        {"doc_no": doc_no, "batch_cutoff": at(f"2017-{day} 23:59:59")}
        for day, doc_nos in doc_nos_by_day.items()
        for doc_no in doc_nos
    ]
    return make_input_df(spark, "message_journal", rows)


def count_records_per_file(directory):
    files = snapshot_data_files(directory)
    assert all(name.endswith(".xml") for name in files)
    return sorted(len(ElementTree.fromstring(text)) for text, _ in files.values())


def test_write_feed_overwrites_parts_and_never_writes_empty_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "RECORDS_PER_FILE", 4)
    path = f"{tmp_path}/{JULY}"
    for count in (10, 2, 0, 5):
        doc_nos = [str(i) for i in range(count)]
        assert (
            feeds.write_feed(journal(spark, {"07-31": doc_nos}), path, HISTORY_FEED)
            == count
        )
        record_counts = count_records_per_file(path)
        assert sum(record_counts) == count and max(record_counts) <= 4
        actual = collect_tuples(
            feeds.read_feed(spark, path, HISTORY_FEED), "feed_name", "doc_no"
        )
        assert to_multiset(actual) == to_multiset((JULY, doc_no) for doc_no in doc_nos)
    assert sum(count_records_per_file(f"{tmp_path}.superseded")) == 10 + 2 + 0


def test_failed_write_preserves_existing_feed(spark, tmp_path):
    path = f"{tmp_path}/{JULY}"
    messages_df = journal(spark, {"07-31": "123"})
    feeds.write_feed(messages_df, path, HISTORY_FEED)
    snapshot = snapshot_data_files(tmp_path)
    failing_col = when(col("doc_no") == "3", raise_error("staged")).otherwise(
        col("doc_no")
    )
    with pytest.raises(PySparkException, match="staged"):
        feeds.write_feed(
            messages_df.withColumn("doc_no", failing_col), path, HISTORY_FEED
        )
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        feeds.deliver_feed(spark, f"{tmp_path}/missing", path, HISTORY_FEED)
    assert snapshot_data_files(tmp_path) == snapshot


def test_failed_swap_restores_previous_feed(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/{JULY}"
    original_move = Folder.move
    feeds.write_feed(journal(spark, {"07-31": "12"}), path, HISTORY_FEED)
    snapshot = snapshot_data_files(tmp_path)

    def fail_move_from_staging(folder, *args):
        if ".incoming/" in folder.uri:
            raise OSError("staged failure of the last move")
        original_move(folder, *args)

    monkeypatch.setattr(Folder, "move", fail_move_from_staging)
    with pytest.raises(OSError, match="staged"):
        feeds.write_feed(journal(spark, {"07-31": "3"}), path, HISTORY_FEED)
    assert snapshot_data_files(tmp_path) == snapshot


@pytest.mark.parametrize("failing_move", range(5))
def test_archive_write_rolls_back_if_any_move_fails(
    spark, tmp_path, monkeypatch, failing_move
):
    history.archive_history(journal(spark, {"07-31": "1", "08-31": "2"}), str(tmp_path))
    snapshot = snapshot_data_files(tmp_path)
    original_move = Folder.move
    move_counter = itertools.count()

    def fail_once(folder, *args):
        if next(move_counter) == failing_move:
            raise OSError("staged failure of one move")
        original_move(folder, *args)

    monkeypatch.setattr(Folder, "move", fail_once)
    new_messages_df = journal(spark, {"07-31": "3", "08-01": "4", "08-31": "5"})
    with pytest.raises(OSError, match="staged"):
        history.archive_history(new_messages_df, str(tmp_path))
    assert snapshot_data_files(tmp_path) == snapshot
    history.archive_history(new_messages_df, str(tmp_path))
    assert read_field_per_feed(tmp_path, "DOCNO") == {
        JULY: ["3"],
        EARLY: ["4"],
        LATE: ["5"],
    }


def test_move_fails_if_destination_exists(spark, tmp_path):
    for dir_name in ("from", "to"):
        (tmp_path / dir_name / JULY / dir_name).mkdir(parents=True)
    with pytest.raises(FileExistsError):
        Folder(spark, f"{tmp_path}/from").move(
            JULY, Folder(spark, f"{tmp_path}/to"), JULY
        )
    assert os.listdir(tmp_path / "to" / JULY) == ["to"]


def test_task_commits_part_files_before_job_completes(spark, tmp_path):
    committed_glob = f"{tmp_path}/feeds.incoming/*/feed_name=*/*.xml"

    def count_committed_parts(task_index):
        deadline = time.monotonic() + 30
        while (
            task_index and not glob.glob(committed_glob) and time.monotonic() < deadline
        ):
            time.sleep(0.05)
        return str(len(glob.glob(committed_glob)))

    columns = dict.fromkeys(HISTORY_FEED.columns, lit(None)) | {"feed_name": lit(JULY)}
    columns["doc_no"] = udf(count_committed_parts, useArrow=False)("id")
    two_partition_df = spark.range(0, 2, 1, 2).withColumns(columns)
    feeds.write_archive(two_partition_df, f"{tmp_path}/feeds", HISTORY_FEED)
    assert read_field_per_feed(tmp_path / "feeds", "DOCNO") == {JULY: ["0", "1"]}


def test_write_feed_evaluates_input_once(spark, tmp_path, as_if_large):
    calls = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda _doc_no: calls.add(1) is None, "boolean", useArrow=False)
    messages_df = journal(spark, {"07-31": "123"}).filter(counting_udf("doc_no"))
    assert (
        feeds.write_feed(messages_df, f"{tmp_path}/{JULY}", HISTORY_FEED)
        == calls.value
        == 3
    )
    assert 0 not in count_records_per_file(tmp_path)


def test_deliver_feed_copies_parts_with_constant_driver_calls(
    spark, tmp_path, monkeypatch
):
    calls = []
    for name in ("__contains__", "create", "move", "names"):
        original = getattr(Folder, name)
        monkeypatch.setattr(
            Folder, name, lambda *args, func=original: calls.append(1) or func(*args)
        )

    def read_contents(directory):
        return {path.name: path.read_bytes() for path in directory.iterdir()}

    def count_driver_calls(num_parts):
        source = tmp_path / f"report [{num_parts}]" / JULY
        target = tmp_path / f"inbox {num_parts} %20"
        source.mkdir(parents=True)
        for i in range(num_parts):
            (source / f"part {i}.xml").write_bytes(f"<LIST>\r\nЖ{i}</LIST>".encode())
        calls.clear()
        feeds.deliver_feed(spark, str(source), f"{target}/{JULY}", HISTORY_FEED)
        assert read_contents(target / JULY) == read_contents(source)
        return len(calls)

    assert count_driver_calls(1) == count_driver_calls(300)


def test_archive_summary_ignores_non_history_feeds(spark, awkward_dir, tmp_path):
    wallet_feed(spark, awkward_dir, out_dir=str(tmp_path))
    (tmp_path / "notes.txt").write_text("no XML")
    history.archive_history(journal(spark, {"07-31": "1"}), str(tmp_path))
    (tmp_path / LATE).write_text("<LIST/>")
    summary = collect_tuples(history.summarize_archive(spark, str(tmp_path)))
    assert sorted(summary) == [(JULY, 1, 0), (LATE, 0, 0)]


def test_non_feed_paths_are_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ValueError, match="does not end in the name"):
        feeds.write_feed(journal(spark, {}), str(tmp_path), HISTORY_FEED)
    with pytest.raises(ValueError, match="does not end in the name"):
        feeds.deliver_feed(spark, f"{tmp_path}/{JULY}", str(tmp_path), HISTORY_FEED)
    history.archive_history(journal(spark, {"07-31": ["1"]}), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_feed_export_preserves_other_feeds(spark, awkward_dir, tmp_path):
    wallet_feed(
        spark, awkward_dir, cutoff=at("2017-06-30 23:59:59"), out_dir=str(tmp_path)
    )
    snapshot = snapshot_data_files(tmp_path)
    counts = [
        wallet_feed(spark, awkward_dir, out_dir=str(tmp_path)).count() for _ in range(2)
    ]
    assert counts[0] == counts[1] > 0
    assert snapshot.items() < snapshot_data_files(tmp_path).items()


def test_reissue_history_rewrites_only_feeds_in_period(spark, tmp_path):
    messages_df = journal(
        spark, {"07-31": ["1", "2"], "08-01": ["1_1", "2", None], "08-31": ["1"]}
    )
    ledger_df = make_input_df(spark, "card_ledger", [ledger_row(1, d=1), ledger_row(2)])
    history.archive_history(messages_df, str(tmp_path))
    july_snapshot = snapshot_data_files(tmp_path / JULY)
    for _ in range(2):
        history.reissue_history(messages_df, ledger_df, str(tmp_path), *AUGUST)
        summary = collect_tuples(
            history.summarize_archive(spark, str(tmp_path)), "feed_name", "records"
        )
        assert dict(summary) == {JULY: 2, EARLY: 2, LATE: 0}
        assert count_records_per_file(tmp_path) == [0, 2, 2]
        assert snapshot_data_files(tmp_path / JULY) == july_snapshot


def test_all_writers_use_same_feed_path(spark, tmp_path):
    cutoff = at("2017-07-31 23:59:59")
    out_dir = f"{tmp_path}/out"
    messages = [{"doc_no": doc_no, "batch_cutoff": cutoff} for doc_no in "12"]
    data_dir = write_tables(tmp_path / "tables", message_journal=messages)
    wallet_lookup(spark, data_dir, cutoff=cutoff, out_dir=out_dir)
    assert history_feed(spark, data_dir, out_dir=out_dir).count() == 2
    assert read_field_per_feed(out_dir, "DOCNO") == {JULY: ["1", "2"]}


def test_resend_excludes_delivered_messages(spark, tmp_path):
    days = {"1": "07-31", "2": "08-01", "3": "08-01"}
    messages = [
        {"doc_no": n, "batch_cutoff": at(f"2017-{d} 23:59:59")} for n, d in days.items()
    ]
    data_dir = write_tables(tmp_path, message_journal=messages)
    out_dir = f"{tmp_path}/out"
    resend_missing_operations(spark, data_dir, out_dir=out_dir)
    assert read_field_per_feed(out_dir, "DOCNO") == {JULY: ["1"], EARLY: ["2", "3"]}
    append_part_file(
        data_dir,
        "feed_files",
        [make_feed_file("f", record(doc_no="1"), record(doc_no="2"))],
    )
    resend_missing_operations(spark, data_dir, out_dir=out_dir)
    assert read_field_per_feed(out_dir, "DOCNO") == {JULY: [], EARLY: ["3"]}


def test_reversal_feed_contains_negated_messages(spark, tmp_path):
    message = {
        "credit_value": Decimal("19.00"),
        "batch_cutoff": at("2017-07-31 23:59:59"),
    }
    data_dir = write_tables(
        tmp_path,
        message_journal=[message | {"doc_no": doc_no} for doc_no in "12"],
        card_ledger=[ledger_row(1, d=1), ledger_row(2)],
    )
    reversal_feed(spark, data_dir, out_dir=f"{tmp_path}/out")
    assert read_field_per_feed(f"{tmp_path}/out", "DOCNO") == {LATE: ["1"]}
    assert read_field_per_feed(f"{tmp_path}/out", "CREDITVALUE") == {LATE: ["-19.00"]}


def test_fare_adjustment_overwrites_feed_when_result_is_empty(spark, tmp_path):
    base_row = ledger_row(
        0, value_date=at("2017-06-01"), batch_cutoff=at("2017-06-01 23:59:59")
    )
    data_dir = write_tables(
        tmp_path,
        message_journal=[
            base_row | {"doc_no": doc_no} for doc_no in ("7_1", "7_2", "7_2")
        ],
        wallets=[{"wallet_no": "W1", "series": "SL"}],
    )
    out_dir = f"{tmp_path}/out"
    sl_fare_adjustment(spark, data_dir, out_dir=out_dir)
    assert read_field_per_feed(out_dir, "CREDITVALUE") == {LATE: ["-1.00"]}
    sl_fare_adjustment(
        spark, data_dir, tariff={at("2017-01-01"): Decimal(20)}, out_dir=out_dir
    )
    assert read_field_per_feed(out_dir, "CREDITVALUE") == {LATE: []}


def test_wallet_lookup_exports_unfiltered_feed(spark, tmp_path):
    messages = [
        {
            "credit_wallet_no": wallet_no,
            "tran_type": "t",
            "batch_cutoff": at("2017-07-31 23:59:59"),
        }
        for wallet_no in ("KT1", "KT1", "kt1", "KT1 ", None)
    ]
    matched_df = wallet_lookup(
        spark,
        write_tables(tmp_path / "tables", message_journal=messages),
        cutoff=at("2017-07-31 23:59:59"),
        tran_type="t",
        wallet_no="KT1",
        out_dir=f"{tmp_path}/out",
    )
    assert collect_tuples(matched_df) == [("KT1", "t", None, None)] * 2
    assert count_records_per_file(tmp_path / "out" / JULY) == [5]


def test_deliver_backlog_resumes_and_overwrites_stale_files(spark, tmp_path):
    texts = {
        "a [1]+%20.xml": "\ufeff<Ж>\r\n",
        "_b:c.gz": "\ufeff\ufeffx",
        "empty": "",
        "no": None,
    }
    expected = {
        "a [1]+%20.xml": "<Ж>\r\n".encode(),
        "_b:c.gz": "\ufeffx".encode(),
        "empty": b"",
    }
    files_df = make_input_df(
        spark, "feed_files", [document(*entry) for entry in texts.items()]
    )
    history.deliver_backlog(files_df.filter("file_name LIKE 'a%'"), str(tmp_path))
    (tmp_path / "_b:c.gz").write_bytes(b"an older version")

    manifest_df = history.deliver_backlog(files_df, str(tmp_path))
    assert {
        p.name: p.read_bytes() for p in tmp_path.rglob("*") if p.is_file()
    } == expected
    assert to_multiset(collect_tuples(manifest_df)) == to_multiset(
        (
            name,
            len(content),
            hashlib.sha256(content).hexdigest(),
            not name.startswith("a"),
        )
        for name, content in expected.items()
    )


def test_deliver_backlog_rejects_path_traversal(spark, tmp_path):
    files_df = make_input_df(
        spark, "feed_files", [document("../outside.xml", "<LIST/>")]
    )
    with pytest.raises(Exception, match="cannot name a file inside the folder"):
        history.deliver_backlog(files_df, f"{tmp_path}/target")
    assert snapshot_data_files(tmp_path) == {}


def test_read_documents_handles_special_names_and_empty_files(spark, tmp_path):
    texts = {
        "a+b c.xml": "\N{BOM}<Ж/>\r\n",
        "x [1] %20 #Ж.xml": "",
        "again/and again/a+b c.xml": "",
        "_10:23.xml.gz": "<LIST/>",
        ".xml": "<LIST/>",
    }
    for path, text in (
        texts | {"_SUCCESS": "", ".a.crc": "", "_temporary/part": "<LI"}
    ).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(text.encode())
    (tmp_path / "not utf-8.xml").write_bytes("<Ж/>".encode("cp1251"))
    texts["not utf-8.xml"] = "\N{REPLACEMENT CHARACTER}"
    assert to_multiset(
        collect_tuples(read_documents(spark, str(tmp_path)))
    ) == to_multiset(
        (path, path, path.rpartition("/")[2], text) for path, text in texts.items()
    )


def test_large_flat_directory_listing_is_paginated(spark, tmp_path):
    names = {f"{i}.xml" for i in range(100_000)}
    for name in names:
        os.mknod(tmp_path / name)
    pages = documents._list_folder(fs.LocalFileSystem(), str(tmp_path), "")
    assert {page.num_rows for page in pages} == {documents.ENTRIES_PER_PAGE}
    assert to_multiset(
        collect_tuples(list_documents(spark, str(tmp_path)), "path")
    ) == to_multiset(zip(names))


def test_list_in_pages_reads_pages_lazily(tmp_path):
    for name in "abcde":
        (tmp_path / name).write_text("")
    remote_fs = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    assert list(map(len, list_in_pages(remote_fs, tmp_path.name, 2))) == [2, 2, 1]

    pages = list_in_pages(fs.LocalFileSystem(), str(tmp_path), 2)
    deleted_name, *modified_names = set("abcde") - {
        entry.base_name for entry in next(pages)
    }
    (tmp_path / deleted_name).unlink()
    for name in modified_names:
        (tmp_path / name).write_text("1")
    assert [entry.size for page in pages for entry in page] == [1, 1]


def test_batched_read_preserves_content_of_mixed_size_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "_BYTES_PER_BATCH", 100)
    texts = {str(i): str(i) * (i % 70) for i in range(300)}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    files_df = read_documents(spark, str(tmp_path))
    assert to_multiset(collect_tuples(files_df, "path", "xml_text")) == to_multiset(
        texts.items()
    )


def test_read_documents_opens_only_listed_files(spark, tmp_path):
    for name in ("old", "new"):
        (tmp_path / name).write_text(name)
    listing_df = list_documents(spark, str(tmp_path))
    files_df = read_documents(spark, str(tmp_path), listing_df.filter("path != 'old'"))
    (tmp_path / "old").unlink()
    assert collect_tuples(files_df, "xml_text") == [("new",)]


def test_cluster_delivery_rejects_node_local_paths(
    spark, tmp_path, monkeypatch, configure
):
    files_df = make_input_df(spark, "feed_files", [document("a.xml", "<LIST/>")])
    history.deliver_backlog(files_df, f"{tmp_path}/local")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    configure({SHARED_MOUNTS_CONF: f"{tmp_path}/mount"})
    assert history.deliver_backlog(files_df, f"{tmp_path}/mount/inbox").count() == 1
    with pytest.raises(ValueError, match="local to each machine"):
        history.deliver_backlog(files_df, f"{tmp_path}/mounted not")

"""Test that the daily export commits atomically. Failures are injected by the tests."""

import re
from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import pytest

from fare_ledger import export_command
from fare_ledger.export_command import EXIT_FAILURE, EXIT_SUCCESS, Settings
from fare_ledger.jobs import export
from fare_ledger.operators.ledger_checks import failing_rows
from fare_ledger.operators.matching import find_unmatched, with_ledger_keys
from fare_ledger.operators.records import parse_operations
from fare_ledger.plans import defaults
from fare_ledger.plans.export.queries import (
    create_messages,
    daily_export,
    export_catch_up,
    history_feed,
)
from fare_ledger.plans.ledger.queries import deactivate_card
from fare_ledger.plans.reconciliation.queries import reconcile
from fare_ledger.sources.documents import read_documents
from fare_ledger.sources.feeds import deliver_feed
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import (
    MESSAGES,
    Tables,
    read_committed_messages,
    read_journal,
)
from tests.support import (
    append_part_file,
    at,
    to_multiset,
    snapshot_data_files,
    read_field_per_feed,
    ledger_row,
    collect_tuples,
    write_tables,
)

CLIENTS, WALLETS, HISTORY = FEEDS = [
    f"{feed}_transport_31082017_235959.xml"
    for feed in ("01_client", "02_wallet", "03_ophist")
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(
        tmp_path / "tables",
        card_ledger=[
            ledger_row(1, "2017-08-20"),
            ledger_row(2, "2017-08-28", loaded_at=at("2017-08-29 10:00")),
            ledger_row(
                3,
                "2017-08-28",
                loaded_at=at("2017-08-30 10:00:01"),
                debit_wallet_no="W2",
            ),
            ledger_row(4, "2017-09-01"),
        ],
        message_journal=[{"doc_no": "1_1", "batch_cutoff": at("2017-08-20 23:59:59")}],
        wallets=[{"wallet_no": "W1", "series": "SL", "opened_at": at("2017-01-01")}],
    )


@pytest.fixture
def settings(tmp_path, data_dir):
    return Settings.under(f"{tmp_path}/not yet there", data_dir, defaults.RUN_TIME)


def make_failing_delivery(feed_name):
    def deliver(spark, source, target, layout):
        if target.endswith(feed_name):
            raise ConnectionError("the receiver went away")
        deliver_feed(spark, source, target, layout)

    return deliver


def delivered(directory, feed_name):
    part_files = snapshot_data_files(Path(directory, feed_name))
    roots = [ElementTree.fromstring(text) for text, _ in part_files.values()]
    assert roots and all(root.tag == "LIST" for root in roots)
    return [
        {field.tag: field.text for field in entry} for root in roots for entry in root
    ]


def test_feeds_are_delivered_in_order_before_commit(spark, settings):
    deliveries = []

    def deliver(spark, source, target, layout):
        written_feeds = sorted(
            path.name for path in Path(settings.report_dir).iterdir()
        )
        is_committed = MESSAGES in Store(spark, settings.journal_dir)
        deliveries.append((Path(target).name, written_feeds, is_committed))
        deliver_feed(spark, source, target, layout)

    assert export_command.run(spark, settings, ["19"], deliver) == EXIT_SUCCESS
    assert deliveries == [(name, FEEDS, False) for name in FEEDS]
    manifest_df = export.read_manifest(
        Store(spark, settings.journal_dir), defaults.CUTOFF
    )
    assert sorted(collect_tuples(manifest_df, "feed_name", "records", "total")) == [
        (CLIENTS, 0, 0),
        (WALLETS, 1, 0),
        (HISTORY, 2, 29),
    ]
    assert [len(delivered(settings.target_dir, name)) for name in FEEDS] == [0, 1, 2]


def test_rerun_overwrites_failed_run_but_not_committed_run(spark, settings):
    assert (
        export_command.run(spark, settings, ["91.00"], make_failing_delivery(HISTORY))
        == EXIT_FAILURE
    )
    store = Store(spark, settings.journal_dir)
    assert collect_tuples(read_journal(store), "doc_no") == [("1_1",)]
    assert export.read_manifest(store, defaults.CUTOFF).count() == 0

    assert export_command.run(spark, settings, ["19.00"]) == EXIT_SUCCESS
    messages_df = read_committed_messages(Store(spark, settings.journal_dir))
    assert sorted(collect_tuples(messages_df, "doc_no", "credit_value")) == [
        ("2", 19),
        ("3", 10),
    ]
    for directory in (settings.report_dir, settings.target_dir):
        sent = [
            (entry["DOCNO"], entry["CREDITVALUE"])
            for entry in delivered(directory, HISTORY)
        ]
        assert sorted(sent) == [("2", "19.00"), ("3", "10.00")]

    output_dirs = (settings.journal_dir, settings.report_dir, settings.target_dir)
    files_before = [snapshot_data_files(directory) for directory in output_dirs]
    assert export_command.run(spark, settings, ["25.00"]) == EXIT_SUCCESS
    assert [snapshot_data_files(directory) for directory in output_dirs] == files_before

    logs = [
        text.decode()
        for _, (text, _) in sorted(snapshot_data_files(settings.log_dir).items())
    ]
    expected_logs = ["the receiver went away", "committed cutoff", "already committed"]
    assert [msg in text for msg, text in zip(expected_logs, logs, strict=True)] == [
        True
    ] * 3


def test_later_run_retracts_delivered_but_uncommitted_history(spark, settings):
    snapshots = []

    def deliver(spark, source, target, layout):
        deliver_feed(spark, source, target, layout)
        doc_nos_by_feed = read_field_per_feed(settings.target_dir, "DOCNO")
        snapshots.append(
            {
                name[20:24]: doc_nos
                for name, doc_nos in doc_nos_by_feed.items()
                if name.startswith("03")
            }
        )

    def deliver_without_ack(spark, source, target, layout):
        deliver(spark, source, target, layout)
        if read_field_per_feed(settings.target_dir, "DOCNO")[Path(target).name]:
            raise TimeoutError("the receiver took the feed but did not say so")

    def run_after(days, deliver_fn):
        later_settings = replace(
            settings, run_time=settings.run_time + timedelta(days=days)
        )
        return export_command.run(spark, later_settings, ["19"], deliver_fn)

    assert [run_after(days, deliver_without_ack) for days in (0, 1)] == [
        EXIT_FAILURE
    ] * 2
    assert [run_after(days, deliver) for days in (2, 3)] == [EXIT_SUCCESS] * 2
    assert snapshots[-1] == {
        "3108": [],
        "0109": [],
        "0209": ["2", "3", "4"],
        "0309": [],
    }
    assert (
        max(
            sum(doc_nos.count("2") for doc_nos in feeds.values()) for feeds in snapshots
        )
        == 1
    )
    assert len(snapshots) == 4 * len(FEEDS) + 2


def test_undelivered_history_is_not_retracted(spark, settings):
    assert (
        export_command.run(spark, settings, ["19"], make_failing_delivery(HISTORY))
        == EXIT_FAILURE
    )
    next_day_settings = replace(
        settings, run_time=settings.run_time + timedelta(days=1)
    )
    assert export_command.run(spark, next_day_settings, ["19"]) == EXIT_SUCCESS
    assert not Path(settings.target_dir, HISTORY).exists()


def test_delivered_history_reconciles_with_ledger(spark, sample_dir, tmp_path):
    tables = Tables(spark, sample_dir)
    manifest_df = daily_export(spark, sample_dir, out_dir=str(tmp_path))
    operations_df = parse_operations(
        read_documents(spark, f"{tmp_path}/target/{HISTORY}")
    )
    assert (
        operations_df.count()
        == dict(collect_tuples(manifest_df, "feed_name", "records"))[HISTORY]
        > 0
    )
    unmatched_df = find_unmatched(
        with_ledger_keys(operations_df, tables.wallets), tables.ledger
    )
    invalid_df = failing_rows(tables.ledger, tables.wallets, tables.tran_types)
    card_conflicts_df = invalid_df.filter(
        "array_contains(failed_rules, 'card_conflict')"
    )
    assert set(collect_tuples(unmatched_df, "base_id")) <= set(
        collect_tuples(card_conflicts_df, "id")
    )


def test_delivery_preserves_values(spark, awkward_dir, tmp_path):
    daily_export(spark, awkward_dir, out_dir=str(tmp_path))
    for name in FEEDS:
        written, sent = (
            delivered(tmp_path / subdir, name) for subdir in ("report", "target")
        )
        assert sent and to_multiset(map(dict.items, sent)) == to_multiset(
            map(dict.items, written)
        )


@pytest.mark.parametrize("lost", [r"(?s)<OPER>.*?</OPER>", r"</LIST>"])
def test_feed_corrupted_in_transit_fails_run(spark, settings, lost):
    def deliver_corrupted(spark, source, target, layout):
        Path(target).mkdir(parents=True)
        for name, (text, _) in snapshot_data_files(source).items():
            Path(target, name).write_text(re.sub(lost, "", text.decode(), count=1))

    assert (
        export_command.run(spark, settings, ["19"], deliver_corrupted) == EXIT_FAILURE
    )
    assert MESSAGES not in Store(spark, settings.journal_dir)
    assert len(snapshot_data_files(settings.target_dir)) == len(FEEDS)


@pytest.mark.parametrize(
    "arguments", [[], ["19", "19"], ["18,00"], ["l9"], ["NaN"], [""]]
)
def test_command_requires_exactly_one_valid_fare(spark, settings, arguments):
    assert export_command.run(spark, settings, arguments) == EXIT_FAILURE
    assert [path.name for path in Path(settings.log_dir).parent.iterdir()] == ["log"]


def test_command_reads_directories_from_settings_file(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setenv("FARE_LEDGER_SETTINGS", f"{tmp_path}/settings.toml")
    assert export_command.main(["19"]) == EXIT_FAILURE
    directories = {
        name: value for name, value in vars(settings).items() if isinstance(value, str)
    }
    lines = [f'{name} = "{value}"' for name, value in directories.items()]
    (tmp_path / "settings.toml").write_text(
        "\n".join([*lines, "run_time = 2017-09-01 10:00:00"])
    )
    assert export_command.main(["19"]) == EXIT_SUCCESS
    assert sorted(path.name for path in Path(settings.target_dir).iterdir()) == FEEDS


def test_create_messages_is_idempotent(spark, data_dir, tmp_path):
    counts = [
        create_messages(spark, data_dir, out_dir=f"{tmp_path}/out").count()
        for _ in range(2)
    ]
    assert counts == [2, 0]
    assert read_journal(Store(spark, f"{tmp_path}/out/journal")).count() == 3


def test_precreated_messages_are_delivered_by_matching_export(
    spark, data_dir, tmp_path
):
    out_dir = f"{tmp_path}/out"
    create_messages(spark, data_dir, out_dir=out_dir)
    with pytest.raises(RuntimeError):
        daily_export(spark, data_dir, run_time=at("2017-09-02 10:00"), out_dir=out_dir)
    daily_export(spark, data_dir, out_dir=out_dir)
    assert read_field_per_feed(f"{out_dir}/target", "DOCNO")[HISTORY] == ["2", "3"]
    append_part_file(data_dir, "card_ledger", [ledger_row(5)])
    with pytest.raises(ValueError, match="exported already"):
        create_messages(spark, data_dir, out_dir=out_dir)


def test_corrections_export_and_reconciliation_end_to_end(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables",
        card_ledger=[
            ledger_row(n, card_num=f"C{n}", debit_wallet_no=f"W{n}") for n in range(4)
        ],
        wallets=[{"wallet_no": f"W{n}", "card_num": f"C{n}"} for n in range(3)],
    )
    store_dirs = {
        "ledger_dir": f"{tmp_path}/ledger",
        "journal_dir": f"{tmp_path}/export/journal",
    }
    period = {"date_from": "30.08.2017", "date_to": "31.08.2017"}
    for card in ("C0", "C1"):
        deactivate_card(
            spark, data_dir, card_num=card, **period, out_dir=store_dirs["ledger_dir"]
        )
    daily_export(
        spark,
        data_dir,
        ledger_dir=store_dirs["ledger_dir"],
        out_dir=f"{tmp_path}/export",
    )

    target_dir = f"{tmp_path}/export/target"
    assert read_field_per_feed(target_dir, "DOCNO")[HISTORY] == ["2", "3"]
    assert (
        history_feed(spark, data_dir, journal_dir=store_dirs["journal_dir"]).count()
        == 2
    )
    report_df = reconcile(
        spark, data_dir, feeds_dir=target_dir, strict=True, **store_dirs
    )
    assert collect_tuples(report_df, "file_name", "doc_no") == [(HISTORY, "3")]
    with pytest.raises(FileNotFoundError):
        reconcile(spark, data_dir, ledger_dir=f"{tmp_path}/mistyped")


def test_catch_up_resumes_after_last_committed_day(spark, data_dir, tmp_path):
    tables = Tables(spark, data_dir)
    target_dir = f"{tmp_path}/out/target"
    store = export.open_journal(tables, f"{tmp_path}/out/journal")
    failing_delivery = make_failing_delivery("01_client_transport_29082017_235959.xml")
    job = export.ExportJob(
        tables, store, f"{tmp_path}/out/report", target_dir, failing_delivery
    )
    with pytest.raises(ConnectionError):
        job.catch_up(defaults.FIRST_MISSED_RUN, defaults.RUN_TIME, Decimal(18))
    first_day_files = snapshot_data_files(target_dir)

    messages_df = export_catch_up(spark, data_dir, out_dir=f"{tmp_path}/out")
    assert to_multiset(
        collect_tuples(messages_df, "doc_no", "credit_value", "batch_cutoff")
    ) == to_multiset(
        [("2", 18, at("2017-08-28 23:59:59")), ("3", 10, at("2017-08-30 23:59:59"))]
    )
    assert (
        len(first_day_files) == 3
        and first_day_files.items() < snapshot_data_files(target_dir).items()
    )
    assert len(list(Path(target_dir).iterdir())) == 12

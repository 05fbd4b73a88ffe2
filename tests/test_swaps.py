"""Simulate crashes to verify that a swap interrupted at any point can be rolled back."""

import itertools
from contextlib import contextmanager
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest

from fare_ledger import export_command
from fare_ledger.jobs import history
from fare_ledger.plans import defaults
from fare_ledger.schemas import HISTORY_FEED, WALLET_FEED
from fare_ledger.session import run_concurrently
from fare_ledger.sources import feeds
from fare_ledger.sources.documents import read_documents
from fare_ledger.sources.filesystem import Folder
from fare_ledger.sources.swaps import (
    Swap,
    UnfinishedSwapError,
    recover_swaps,
    require_no_pending_swap,
)
from tests.support import (
    at,
    read_field_per_feed,
    make_input_df,
    ledger_row,
    collect_tuples,
    write_tables,
)

JULY, AUGUST, SEPTEMBER = (
    f"03_ophist_transport_{day}2017_235959.xml" for day in ("3107", "3108", "0109")
)
OLD_CONTENTS = {"a": "old a", "c": "old c", "other": "old other"}
NEW_CONTENTS = {"a": "new a", "b": "new b", "c": "new c"}
# Two renames per replaced entry, one for the new entry, and one for the swap record.
NUM_RENAMES = 6


class SimulatedCrash(BaseException):
    """Simulated process termination: no exception handler can rename anything afterwards."""


@contextmanager
def killed_when(is_fatal):
    original_move, has_crashed = Folder.move, False

    def move_or_crash(*args):
        nonlocal has_crashed
        if has_crashed := has_crashed or is_fatal(*args):
            raise SimulatedCrash
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "move", move_or_crash)
        yield


def crash_after_renames(num_renames):
    rename_counter = itertools.count()
    return killed_when(lambda *_args: next(rename_counter) == num_renames)


def swap_in(spark, folder, texts):
    swap = Swap(spark, str(folder))
    for name, text in texts.items():
        staging_dir = Path(swap.drafts.uri.removeprefix("file:"), f"draft {name}")
        staging_dir.mkdir(parents=True)
        (staging_dir / "part").write_text(text)
    swap.commit({name: f"draft {name}" for name in texts})


def read_contents(folder):
    return {entry.name: (entry / "part").read_text() for entry in folder.iterdir()}


def journal(spark, **doc_nos):
    cutoffs = {"july": at("2017-07-31 23:59:59"), "august": at("2017-08-31 23:59:59")}
    rows = [
        {"doc_no": doc_no, "batch_cutoff": cutoffs[month]}
        for month, doc_no in doc_nos.items()
    ]
    return make_input_df(spark, "message_journal", rows)


@pytest.fixture
def folder(spark, tmp_path):
    swap_in(spark, tmp_path / "out [1]", OLD_CONTENTS)
    return tmp_path / "out [1]"


@pytest.mark.parametrize("renames", range(NUM_RENAMES))
def test_interrupted_swap_is_detected_and_rolled_back(spark, folder, renames):
    with crash_after_renames(renames):
        swap_in(spark, folder, NEW_CONTENTS)
    with pytest.raises(UnfinishedSwapError):
        require_no_pending_swap(spark, str(folder))
    assert recover_swaps(spark, f"{folder}/") == ["a", "b", "c"]
    assert read_contents(folder) == OLD_CONTENTS
    assert recover_swaps(spark, str(folder)) == []
    require_no_pending_swap(spark, str(folder))


@pytest.mark.parametrize(
    ("undone", "renames"),
    list(itertools.combinations_with_replacement(range(NUM_RENAMES), 2)),
)
def test_interrupted_recovery_can_be_retried(spark, folder, undone, renames):
    with crash_after_renames(renames):
        swap_in(spark, folder, NEW_CONTENTS)
    with crash_after_renames(undone):
        recover_swaps(spark, str(folder))
    recover_swaps(spark, str(folder))
    assert read_contents(folder) == OLD_CONTENTS


@pytest.mark.parametrize("renames", range(NUM_RENAMES))
def test_overlapping_swap_fully_rolls_back_interrupted_swap(spark, folder, renames):
    with crash_after_renames(renames):
        swap_in(spark, folder, NEW_CONTENTS)
    swap_in(spark, folder, {"b": "newest b"})
    assert recover_swaps(spark, str(folder)) == []
    assert read_contents(folder) == OLD_CONTENTS | {"b": "newest b"}


def test_swaps_of_disjoint_names_are_isolated(spark, folder):
    with crash_after_renames(1):
        swap_in(spark, folder, NEW_CONTENTS)
    added = {f"entry {i}": str(i) for i in range(24)}
    run_concurrently(
        spark,
        *(partial(swap_in, spark, folder, dict([item])) for item in added.items()),
    )
    require_no_pending_swap(spark, str(folder), lambda name: name in added)
    assert recover_swaps(spark, str(folder)) == ["a", "b", "c"]
    assert read_contents(folder) == OLD_CONTENTS | added


def test_swap_is_durable_once_record_is_committed(spark, folder, monkeypatch):
    original_move = Folder.move
    rename_counter = itertools.count(1)

    def time_out_after_last_move(*args):
        original_move(*args)
        if next(rename_counter) == NUM_RENAMES:
            raise TimeoutError("staged")

    monkeypatch.setattr(Folder, "move", time_out_after_last_move)
    with pytest.raises(TimeoutError):
        swap_in(spark, folder, NEW_CONTENTS)
    assert recover_swaps(spark, str(folder)) == []
    assert read_contents(folder) == OLD_CONTENTS | NEW_CONTENTS


def test_reading_partially_swapped_archive_raises_until_recovered(spark, tmp_path):
    archive_dir = f"{tmp_path}/archive"
    history.archive_history(journal(spark, july="1", august="2"), archive_dir)
    with crash_after_renames(1):
        history.archive_history(journal(spark, july="3"), archive_dir)
    assert read_field_per_feed(archive_dir, "DOCNO") == {AUGUST: ["2"]}

    for reader in (feeds.read_feed, feeds.scan_feed, feeds.archived_feeds):
        for path in (archive_dir, f"{archive_dir}/{JULY}"):
            with pytest.raises(UnfinishedSwapError, match=JULY):
                reader(spark, path, HISTORY_FEED)
    with pytest.raises(UnfinishedSwapError, match=JULY):
        read_documents(spark, archive_dir)
    assert feeds.read_feed(spark, f"{archive_dir}/{AUGUST}", HISTORY_FEED).count() == 1

    assert feeds.recover_feeds(spark, archive_dir, WALLET_FEED) == []
    assert feeds.recover_feeds(spark, archive_dir, HISTORY_FEED) == [JULY]
    records_df = feeds.read_feed(spark, archive_dir, HISTORY_FEED)
    assert dict(collect_tuples(records_df, "feed_name", "doc_no")) == {
        JULY: "1",
        AUGUST: "2",
    }


def test_stale_resend_feed_is_emptied_after_interrupted_swap(spark, tmp_path):
    resend_dir = f"{tmp_path}/offers"
    history.write_resend_feeds(journal(spark, july="1"), resend_dir)
    with crash_after_renames(1):
        history.write_resend_feeds(journal(spark, july="1"), resend_dir)
    history.write_resend_feeds(journal(spark, august="2"), resend_dir)
    assert read_field_per_feed(resend_dir, "DOCNO") == {JULY: [], AUGUST: ["2"]}


def test_next_day_export_rolls_back_interrupted_delivery(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "tables", card_ledger=[ledger_row(1, "2017-08-28")]
    )
    day1_settings, day2_settings = (
        export_command.Settings.under(
            f"{tmp_path}/out", data_dir, defaults.RUN_TIME + delay
        )
        for delay in (timedelta(0), timedelta(days=1))
    )
    with killed_when(lambda *_args: Path(day1_settings.target_dir, AUGUST).exists()):
        export_command.run(spark, day1_settings, ["19"])
    assert read_field_per_feed(day1_settings.target_dir, "DOCNO")[AUGUST] == ["1"]

    assert (
        export_command.run(spark, day2_settings, ["19"]) == export_command.EXIT_SUCCESS
    )
    delivered = read_field_per_feed(day2_settings.target_dir, "DOCNO")
    assert {name: doc_nos for name, doc_nos in delivered.items() if doc_nos} == {
        SEPTEMBER: ["1"]
    }

"""Test that all correction types share one stored ledger and history. Failures are injected."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import expr, lit

from fare_ledger.jobs import corrections, loads
from fare_ledger.plans.ledger import queries
from fare_ledger.plans.streams.queries import stream_deactivations
from fare_ledger.sources.store import Change, Store
from fare_ledger.sources.tables import Tables, read_ledger
from tests.support import (
    assert_matches_sql,
    at,
    to_multiset,
    snapshot_data_files,
    make_input_df,
    ledger_row,
    find_shuffled_scans,
    collect_tuples,
)

START = at("2017-06-25")


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a factory that opens the test store from disk, as a new job would."""
    return lambda: Store(spark, f"{tmp_path}/store")


def make_request(request_id, card_num, first_day, last_day):
    date_bounds = (
        f"{START + timedelta(days=day):%d.%m.%Y}" for day in (first_day, last_day)
    )
    fields = "request_id", "card_num", "date_from", "date_to", "days"
    return dict(
        zip(
            fields, (request_id, card_num, *date_bounds, range(first_day, last_day + 1))
        )
    )


def is_hit(row, request):
    in_date_range = (row["date_of"] - START).days in request["days"]
    return in_date_range and row["card_num"] == request["card_num"] and row["d"] == 0


def expected_ledger(rows, requests):
    hit_ids = {
        row["id"] for row in rows for request in requests if is_hit(row, request)
    }
    return [row | {"d": 1} if row["id"] in hit_ids else row for row in rows]


def expected_changes(run_no, before, after, requests):
    for old, new in zip(before, after):
        if old["d"] != new["d"]:
            same_id_rows = [row for row in before if row["id"] == old["id"]]
            request_ids = [
                r["request_id"]
                for r in requests
                if any(is_hit(row, r) for row in same_id_rows)
            ]
            change_type = (
                "hit" if any(is_hit(old, r) for r in requests) else "collateral"
            )
            values = (
                old[name] for name in ("id", "date_of", "card_num", "credit_value", "d")
            )
            reason = (change_type, min(request_ids)) if requests else ("restored", None)
            yield run_no, *values, new["d"], *reason


@pytest.mark.parametrize("few_ids", [1_000_000, 15])
def test_mixed_runs_match_replay_of_active_requests(
    spark, reopen, monkeypatch, few_ids
):
    monkeypatch.setattr(corrections, "MAX_BROADCAST_KEYS", few_ids)
    rng = random.Random(0)
    initial_rows = [
        ledger_row(rng.randrange(150), str(START + timedelta(days=rng.randrange(12))))
        | {
            "card_num": rng.choice(["A", "B", "C", None]),
            "d": rng.choice([0, 0, 0, 1, None]),
        }
        for _ in range(300)
    ]
    initial_rows += initial_rows[:20]
    runs = [
        [
            make_request(2, "A", 0, 5),
            make_request(1, "A", 4, 8),
            make_request(3, "B", 2, 3),
        ],
        [make_request(None, "A", 3, 10)],
        "request_id IN (1, 3)",
        [
            make_request(1, "A", 4, 8),
            make_request(4, "B", 3, 6),
            make_request(5, "C", 0, 0),
        ],
        "run_no = 2",
        [make_request(None, "A", 3, 10)],
        "true",
    ]
    revoked_by_run = {3: [1, 3], 5: [None], 7: [None, 2, 4, 5]}
    initial_df, rows, active_requests, history = (
        make_input_df(spark, "card_ledger", initial_rows),
        initial_rows,
        [],
        [],
    )
    for run_no, run in enumerate(runs, start=1):
        new_requests = []
        if isinstance(run, str):
            corrections.revoke_requests(reopen(), expr(run))
            active_requests = [
                r
                for r in active_requests
                if r["request_id"] not in revoked_by_run[run_no]
            ]
        elif run[0]["request_id"] is None:
            corrections.apply_deactivation(
                initial_df, reopen(), *list(run[0].values())[1:4]
            )
            new_requests = run
        else:
            requests_df = make_input_df(spark, "deactivation_requests", run)
            corrections.apply_requests(initial_df, requests_df, reopen())
            new_requests = [
                r for r in run if run_no < 3 or r["request_id"] not in revoked_by_run[3]
            ]
        active_requests += new_requests
        before, rows = rows, (
            expected_ledger(rows, new_requests)
            if new_requests
            else expected_ledger(initial_rows, active_requests)
        )
        assert to_multiset(collect_tuples(read_ledger(reopen()))) == to_multiset(
            row.values() for row in rows
        )
        history += expected_changes(run_no, before, rows, new_requests)
    assert to_multiset(
        collect_tuples(reopen().read(corrections.HISTORY))
    ) == to_multiset(history)
    assert rows == initial_rows and {run_no for run_no, *_ in history} == set(
        range(1, 8)
    )


@pytest.mark.parametrize(
    "earlier_job", [queries.deactivate_cards_bulk, stream_deactivations]
)
def test_undo_restores_rows_deactivated_by_another_job(
    spark, sample_dir, tmp_path, earlier_job
):
    earlier_job(spark, sample_dir, out_dir=str(tmp_path))
    undo_df = queries.deactivation_undo(spark, sample_dir, out_dir=str(tmp_path))
    assert undo_df.filter("restored").count() > 0
    assert_matches_sql(undo_df, queries.deactivation_undo, sample_dir)


def test_correction_history_is_idempotent(spark, awkward_dir, tmp_path):
    for _ in range(2):
        history_df = queries.correction_history(
            spark, awkward_dir, out_dir=str(tmp_path)
        )
    assert_matches_sql(history_df, queries.correction_history, awkward_dir)
    requests_df = Store(spark, str(tmp_path)).read(corrections.REQUESTS)
    assert requests_df.count() == requests_df.select("request_id").distinct().count()


def test_previews_read_stored_ledger_without_modifying_it(spark, awkward_dir, tmp_path):
    out_dir, previewed_changes = str(tmp_path), []
    for job in (queries.deactivate_card, queries.deactivate_cards_bulk):
        files_before = snapshot_data_files(tmp_path)
        previewed_changes += collect_tuples(
            job(spark, awkward_dir, dry_run=True, out_dir=out_dir)
        )
        assert snapshot_data_files(tmp_path) == files_before
        job(spark, awkward_dir, out_dir=out_dir)
    assert to_multiset(previewed_changes) == to_multiset(
        collect_tuples(Store(spark, out_dir).read(corrections.HISTORY))
    )
    assert {(row[0], row[-2]) for row in previewed_changes} >= {
        (1, "hit"),
        (2, "hit"),
        (2, "collateral"),
    }

    assert (
        queries.deactivation_collateral(spark, awkward_dir, ledger_dir=out_dir).count()
        == 0
    )
    preview_df = queries.deactivation_preview(spark, awkward_dir, ledger_dir=out_dir)
    assert set(collect_tuples(preview_df, "hit_rows")) == {(0,)}


def test_failed_history_write_leaves_flags_unchanged(spark, reopen, monkeypatch):
    initial_df = make_input_df(spark, "card_ledger", [ledger_row(1)])
    original_append = Change.append
    corrections.apply_deactivation(
        initial_df, reopen(), "other", "30.08.2017", "31.08.2017"
    )

    def fail_on_history_append(change, name, *args):
        if name == corrections.HISTORY:
            raise OSError("staged failure")
        return original_append(change, name, *args)

    monkeypatch.setattr(Change, "append", fail_on_history_append)
    with pytest.raises(OSError, match="staged"):
        corrections.apply_deactivation(
            initial_df, reopen(), "C1", "30.08.2017", "31.08.2017"
        )
    assert collect_tuples(read_ledger(reopen()), "d") == [(0,)]
    assert collect_tuples(reopen().read(corrections.REQUESTS), "card_num") == [
        ("other",)
    ]


def test_loads_and_corrections_can_be_interleaved(spark, reopen):
    def read_flags():
        return sorted(collect_tuples(read_ledger(reopen()), "id", "card_num", "d"))

    late_row = ledger_row(1, card_num="C2", loaded_at=at("2017-09-02"))
    source_df = make_input_df(
        spark, "card_ledger", [ledger_row(1), ledger_row(2, card_num="C2"), late_row]
    )
    loads.load_ledger(source_df, reopen(), at("2017-09-01"))
    corrections.apply_deactivation(
        source_df, reopen(), "C1", "30.08.2017", "31.08.2017"
    )
    loads.load_ledger(source_df, reopen(), at("2017-09-03"))
    assert read_flags() == [(1, "C1", 1), (1, "C2", 0), (2, "C2", 0)]
    corrections.revoke_requests(reopen(), lit(True))
    assert read_flags() == [(1, "C1", 0), (1, "C2", 0), (2, "C2", 0)]


def test_later_correction_writes_only_changed_rows_and_reads_skip_base_shuffle(
    spark, sample_dir, tmp_path, as_if_large
):
    queries.deactivate_card(
        spark, sample_dir, date_to="02.05.2017", out_dir=str(tmp_path)
    )
    files_before = snapshot_data_files(tmp_path / "ledger")
    ledger_df = queries.deactivate_card(spark, sample_dir, out_dir=str(tmp_path))
    assert_matches_sql(ledger_df, queries.deactivate_card, sample_dir)
    assert files_before.items() < snapshot_data_files(tmp_path / "ledger").items()
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/ledger/commit=2").count()
        < ledger_df.count() / 20
    )
    shuffled_scans = find_shuffled_scans(
        Tables(spark, sample_dir, str(tmp_path)).ledger
    )
    assert shuffled_scans and not any("commit=1" in scan for scan in shuffled_scans)

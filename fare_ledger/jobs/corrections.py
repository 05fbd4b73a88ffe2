"""Correction jobs that commit their results to a store without modifying their input.

Each deactivation or revocation is a numbered *run* on the store's ledger, which starts as a copy of
the ``opening`` ledger. A run commits the ledger together with its audit tables:

- ``requests``: every valid request (order), with the runs that applied it (``run_no``) and revoked
  it, if any (``revoked_by``). Single-card requests are included with a null ``request_id``.
- ``hits``: the matches through which active requests keep an id deactivated.
- ``history``: every change to a row's deactivation flag.

All request types share these tables, so any request can be revoked regardless of other runs.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from fare_ledger.functions.times import parse_time_argument
from fare_ledger.operators import deactivation
from fare_ledger.operators.joins import (
    MAX_BROADCAST_KEYS,
    absent_from,
    prune_to_batch_keys,
    present_in,
    avoid_broadcast_if_large,
)
from fare_ledger.operators.journal_repair import dropped_rows, repaired_journal
from fare_ledger.schemas import TABLE_SCHEMAS, to_ddl
from fare_ledger.session import run_concurrently
from fare_ledger.sources.store import Change, Store
from fare_ledger.sources.tables import (
    LEDGER,
    add_to_ledger,
    repartition_ledger_if_large,
    read_ledger,
    require_mutable_ledger,
)
from fare_ledger.workspace import materialize

REQUESTS = "requests"
HITS = "hits"
HISTORY = "history"
INVALID_REQUESTS = "invalid_requests"
JOURNAL = "journal"
DROPPED_MESSAGES = "dropped_messages"

# A large ledger is fully rewritten once its accumulated patches exceed this fraction of its rows.
MAX_PATCHED_SHARE = 0.1

_ORDER_COLUMNS = TABLE_SCHEMAS["deactivation_requests"]
_REQUESTS_SCHEMA = f"{to_ddl(_ORDER_COLUMNS)}, run_no int, revoked_by int"


def read_current_ledger(opening: DataFrame, store: Store) -> DataFrame:
    """Return the stored ledger, or ``opening`` with storage columns added if none exists yet."""
    require_mutable_ledger(store)
    return (
        store.read(LEDGER)
        if LEDGER in store
        else deactivation.add_storage_columns(opening)
    )


def apply_deactivation(
    opening: DataFrame, store: Store, card_num: str, date_from: str, date_to: str
) -> DataFrame:
    """Deactivate one card's rows in a date range, then commit and return the ledger.

    The bounds are day-first strings. A date without a time means midnight, so only the first
    instant of such an end date is included. An invalid date raises ``ValueError`` before any write.
    """
    ledger = read_current_ledger(opening, store)
    hits = _find_card_hits(ledger, card_num, date_from, date_to)
    fields = {"card_num": card_num, "date_from": date_from, "date_to": date_to}
    cols = (
        lit(fields.get(name)).cast(dtype).alias(name)
        for name, dtype in _ORDER_COLUMNS.items()
    )
    with store.commit() as change:
        _deactivate(
            ledger, hits, store.spark.range(0, 1, 1, 1).select(*cols), store, change
        )
    return read_ledger(store)


def apply_requests(opening: DataFrame, requests: DataFrame, store: Store) -> DataFrame:
    """Apply the requests, then commit and return the ledger; ``changed`` flags the updated rows."""
    with store.commit() as change:
        add_requests(opening, requests, store, change)
    changed = col("changed_by").eqNullSafe(store.progress["run_no"]).alias("changed")
    return store.read(LEDGER).select(*TABLE_SCHEMAS["card_ledger"], changed)


def add_requests(
    opening: DataFrame, requests: DataFrame, store: Store, change: Change
) -> None:
    """Apply requests within a commit, quarantining invalid ones and skipping revoked ones."""
    ledger = read_current_ledger(opening, store)
    valid = _filter_applicable_requests(requests, store)
    invalid = deactivation.invalid_requests(requests)
    run_concurrently(
        store.spark,
        lambda: _deactivate(
            ledger, _find_request_hits(ledger, valid), valid, store, change
        ),
        lambda: change.upsert(INVALID_REQUESTS, invalid, ["request_id"]),
    )


def has_applied_requests(store: Store) -> bool:
    """Check whether a request table or stream was ever applied; single-card runs do not count."""
    return INVALID_REQUESTS in store


def preview_deactivation(
    opening: DataFrame, store: Store, card_num: str, date_from: str, date_to: str
) -> DataFrame:
    """Return the history rows :func:`apply_deactivation` would add, without modifying the store."""
    ledger = read_current_ledger(opening, store)
    return _preview_deactivation(
        ledger, _find_card_hits(ledger, card_num, date_from, date_to), store
    )


def preview_requests(
    opening: DataFrame, requests: DataFrame, store: Store
) -> DataFrame:
    """Return the history rows :func:`apply_requests` would add, without modifying the store."""
    ledger = read_current_ledger(opening, store)
    return _preview_deactivation(
        ledger,
        _find_request_hits(ledger, _filter_applicable_requests(requests, store)),
        store,
    )


def revoke_requests(store: Store, condition: Column) -> DataFrame:
    """Revoke the stored requests that match ``condition``, then commit and return the ledger.

    The result is as if they had never been applied. To ensure this, deactivated rows are rechecked
    against all remaining requests, including those that arrived after the rows were deactivated.
    ``restored`` marks rows whose previous flag was restored by this or an earlier run.
    """
    ledger = store.read(LEDGER)
    run_no = _next_run_no(store)
    revoked_by = coalesce("revoked_by", when(condition, run_no))
    with store.commit(run_no=run_no) as change:
        requests = change.replace(
            REQUESTS, _read_orders(store).withColumn("revoked_by", revoked_by)
        )
        prior_rows = materialize(deactivation.get_rows_before_deactivation(ledger))
        hits = deactivation.find_earliest_hits(
            prior_rows, requests.filter("revoked_by IS NULL")
        )
        active_hits = avoid_broadcast_if_large(change.replace(HITS, hits))
        restore_ids = materialize(
            absent_from(prior_rows.select("id").distinct(), active_hits, ["id"])
        )
        update = partial(deactivation.restore, ids=restore_ids, run_no=run_no)
        build_history = partial(deactivation.restored_rows, run_no=run_no)
        _write_run(ledger, restore_ids, update, build_history, store, change)
    restored = expr("changed_by IS NOT NULL AND d IS DISTINCT FROM 1").alias("restored")
    return store.read(LEDGER).select(*TABLE_SCHEMAS["card_ledger"], restored)


def repair_journal(journal: DataFrame, files: DataFrame, store: Store) -> DataFrame:
    """Commit and return the repaired journal, saving dropped rows to a separate table."""
    with store.commit() as change:
        repaired = change.replace(JOURNAL, repaired_journal(journal, files))
        change.replace(DROPPED_MESSAGES, dropped_rows(journal, repaired))
    return repaired


def _next_run_no(store: Store) -> int:
    return store.progress.get("run_no", 0) + 1


def _read_orders(store: Store) -> DataFrame:
    return store.read(REQUESTS, _REQUESTS_SCHEMA)


def _exclude_stored_orders(
    requests: DataFrame, store: Store, condition: str
) -> DataFrame:
    if REQUESTS not in store:
        return requests
    return requests.subtract(
        _read_orders(store).filter(condition).select(*_ORDER_COLUMNS)
    )


def _filter_applicable_requests(requests: DataFrame, store: Store) -> DataFrame:
    valid = (
        deactivation.validate_requests(requests)
        .filter("reason IS NULL")
        .select(*_ORDER_COLUMNS)
    )
    return materialize(_exclude_stored_orders(valid, store, "revoked_by IS NOT NULL"))


def _find_card_hits(
    ledger: DataFrame, card_num: str, date_from: str, date_to: str
) -> DataFrame:
    date_range = parse_time_argument(date_from), parse_time_argument(date_to)
    hits = deactivation.find_card_hits(ledger, card_num, *date_range)
    return hits.selectExpr(*deactivation.HIT_COLUMNS, "bigint(NULL) AS request_id")


def _find_request_hits(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    return deactivation.find_request_hits(
        deactivation.prune_to_requested_days(ledger, requests), requests
    )


def _deactivate(
    ledger: DataFrame,
    hits: DataFrame,
    requests: DataFrame,
    store: Store,
    change: Change,
) -> None:
    run_no = change.progress["run_no"] = _next_run_no(store)
    new_requests = _exclude_stored_orders(requests, store, "revoked_by IS NULL")
    request_rows = new_requests.selectExpr(
        "*", f"{run_no} AS run_no", "int(NULL) AS revoked_by"
    )

    def write_flags() -> None:
        stored_hits = change.append(HITS, hits.withColumn("run_no", lit(run_no)))
        update = partial(deactivation.deactivate, hits=stored_hits, run_no=run_no)
        history_hits = avoid_broadcast_if_large(stored_hits)
        build_history = partial(
            deactivation.deactivated_rows, hits=history_hits, run_no=run_no
        )
        _write_run(ledger, stored_hits, update, build_history, store, change)

    run_concurrently(
        store.spark, write_flags, lambda: change.append(REQUESTS, request_rows)
    )


def _preview_deactivation(
    ledger: DataFrame, hits: DataFrame, store: Store
) -> DataFrame:
    hits = materialize(hits)
    run_no = _next_run_no(store)
    updated = deactivation.deactivate(_filter_by_ids(ledger, hits), hits, run_no)
    return deactivation.deactivated_rows(
        updated, avoid_broadcast_if_large(hits), run_no
    )


def _filter_by_ids(ledger: DataFrame, ids: DataFrame) -> DataFrame:
    return present_in(prune_to_batch_keys(ledger, ids, "id"), ids, ["id"])


def _write_run(
    ledger: DataFrame,
    ids: DataFrame,
    update: Callable[[DataFrame], DataFrame],
    build_history: Callable[[DataFrame], DataFrame],
    store: Store,
    change: Change,
) -> None:
    """Write the update for ``ids`` and its history, usually as an upsert of only those rows."""
    if LEDGER in store:
        patched_count = store.progress.get("patched_ids", 0) + ids.count()
        is_small = patched_count <= MAX_BROADCAST_KEYS
        if is_small or patched_count <= MAX_PATCHED_SHARE * ledger.count():
            change.progress["patched_ids"] = patched_count
            rows = update(_filter_by_ids(ledger, ids)).hint("rebalance", "value_month")
            change.append(
                HISTORY,
                build_history(change.upsert(LEDGER, rows, ["id"], are_few=is_small)),
            )
            return
        write_full_ledger = partial(change.replace, LEDGER)
    else:
        write_full_ledger = partial(add_to_ledger, change, keys_of=ledger)
    change.progress["patched_ids"] = 0
    run_concurrently(
        store.spark,
        lambda: write_full_ledger(
            repartition_ledger_if_large(update(ledger), ledger.count())
        ),
        lambda: change.append(
            HISTORY, build_history(update(_filter_by_ids(ledger, ids)))
        ),
    )

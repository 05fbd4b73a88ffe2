"""Queries that read, load and correct the ledger.

``ledger_dir`` points to a store whose corrected ledger overrides the input table.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fare_ledger.jobs import corrections, loads
from fare_ledger.operators import deactivation, ledger_checks
from fare_ledger.plans import defaults
from fare_ledger.sources.statements import run_statement
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import LEDGER, Tables
from fare_ledger.workspace import new_temp_path

CARD_ACTIVITY_SQL = """
    SELECT tran_type, count(*) AS row_count, sum(credit_value) AS total
    FROM card_ledger
    WHERE d = 0 AND card_num = :card AND date_of BETWEEN :start AND :end
      AND credit_value >= :minimum
    GROUP BY tran_type
"""

_BASE_BINDING = {
    "card": defaults.POOLED_CARD,
    "start": defaults.PERIOD_START,
    "end": defaults.CUTOFF,
    "minimum": Decimal("0.00"),
}
CARD_ACTIVITY_BINDINGS = (
    _BASE_BINDING | {"end": defaults.PERIOD_END, "minimum": defaults.FARE},
    _BASE_BINDING,
    # A SQL injection attempt is bound as a literal, so it only matches that exact card number.
    _BASE_BINDING | {"card": "0' OR '1'='1"},
)


def deactivate_card(
    spark: SparkSession,
    data_dir: str,
    *,
    card_num: str = defaults.POOLED_CARD,
    date_from: str = "01.05.2017",
    date_to: str = "01.06.2017",
    dry_run: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Soft-delete a card's rows in a date range and return the updated ledger.

    Corrections previously committed to ``out_dir`` are preserved. A ``dry_run`` writes nothing and
    returns the directly matched and collateral rows that would change.
    """
    job = (
        corrections.preview_deactivation if dry_run else corrections.apply_deactivation
    )
    store = Store(spark, out_dir or new_temp_path(spark, "ledger"))
    return job(Tables(spark, data_dir).ledger, store, card_num, date_from, date_to)


def deactivate_cards_bulk(
    spark: SparkSession,
    data_dir: str,
    *,
    dry_run: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Apply all deactivation requests in a single update and return the updated ledger.

    A ``dry_run`` writes nothing and returns the directly matched and collateral rows that would
    change.
    """
    job = corrections.preview_requests if dry_run else corrections.apply_requests
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir or new_temp_path(spark, "ledger"))
    return job(tables.ledger, tables.requests, store)


def deactivation_undo(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2017, 8, 14),
    last_day: date = date(2017, 8, 20),
    out_dir: str | None = None,
) -> DataFrame:
    """Revoke the deactivation requests made in a date range, leaving all others applied.

    The requests are first applied to a stored ledger, unless already applied in ``out_dir``.
    Returns the final ledger, where ``restored`` marks rows reverted to their previous flag value.
    """
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir or new_temp_path(spark, "ledger"))
    if not corrections.has_applied_requests(store):
        corrections.apply_requests(tables.ledger, tables.requests, store)
    return corrections.revoke_requests(
        Store(spark, store.root), _is_requested_between(first_day, last_day)
    )


def correction_history(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2017, 8, 14),
    last_day: date = date(2017, 8, 20),
    out_dir: str | None = None,
) -> DataFrame:
    """Run four corrections on a stored ledger and return the audit log of flag changes.

    The runs apply the requests made up to ``last_day``, deactivate the pooled card's May rows,
    apply the later requests, and revoke those made from ``first_day`` to ``last_day``. Each run
    starts from the previous run's committed state and is idempotent.
    """
    tables = Tables(spark, data_dir)
    out_dir = out_dir or new_temp_path(spark, "ledger")
    is_late = col("requested_at").cast("date") > last_day
    early_requests = tables.requests.filter(~is_late)
    late_requests = tables.requests.filter(is_late)
    corrections.apply_requests(tables.ledger, early_requests, Store(spark, out_dir))
    deactivate_card(spark, data_dir, out_dir=out_dir)
    corrections.apply_requests(tables.ledger, late_requests, Store(spark, out_dir))
    corrections.revoke_requests(
        Store(spark, out_dir), _is_requested_between(first_day, last_day)
    )
    return Store(spark, out_dir).read(corrections.HISTORY)


def deactivation_preview(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Preview each request's impact, including already exported rows, without applying it."""
    tables = Tables(spark, data_dir, ledger_dir)
    return deactivation.preview_requests(tables.requests, tables.ledger, tables.journal)


def deactivation_collateral(
    spark: SparkSession, data_dir: str, *, ledger_dir: str | None = None
) -> DataFrame:
    """Find rows that would be deactivated only because they share an ID with a matched row."""
    tables = Tables(spark, data_dir, ledger_dir)
    return deactivation.find_collateral_rows(tables.ledger, tables.requests)


def ledger_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit duplicate ledger IDs, since both updates and exports are keyed by ID."""
    return ledger_checks.find_duplicate_ids(Tables(spark, data_dir).ledger)


def ledger_incremental_load(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Load the ledger by arrival month into a table partitioned by day and return daily totals.

    The last month is replayed to simulate a restart; the replay adds no rows.
    """
    ledger = Tables(spark, data_dir).ledger
    store = Store(spark, out_dir or new_temp_path(spark, "ledger"))
    months = loads.monthly_increments(ledger, "loaded_at")
    for _, end in [*months, months[-1]]:
        loads.load_ledger(ledger, store, end)
    return ledger_checks.compute_daily_totals(store.read(LEDGER))


def parameterized_ledger_query(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = CARD_ACTIVITY_SQL,
    bindings: Sequence[Mapping[str, object]] = CARD_ACTIVITY_BINDINGS,
) -> DataFrame:
    """Run a SQL statement against ``card_ledger`` once per set of named parameters."""
    tables = {"card_ledger": Tables(spark, data_dir).ledger}
    results = (
        run_statement(spark, statement, params, tables).select(
            lit(index).alias("binding"), "*"
        )
        for index, params in enumerate(bindings, start=1)
    )
    return reduce(DataFrame.unionByName, results)


def _is_requested_between(first_day: date, last_day: date) -> Column:
    return col("requested_at").cast("date").between(first_day, last_day)

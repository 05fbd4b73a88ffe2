"""Soft-delete ledger rows by card and time range.

A *hit* is an active row that matches a request's card and inclusive time range. Updates are applied
by id: every row that shares an id with a hit is set to ``d = 1``, regardless of its own card, time
or flag.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from fare_ledger.functions.times import parse_timestamp, time_literal
from fare_ledger.operators.joins import (
    absent_from,
    any_of,
    compute_covering_ranges,
    flag_presence,
    lookup_join,
)
from fare_ledger.operators.messages import journaled_ids
from fare_ledger.operators.ranges import sum_per_range, filter_within_ranges
from fare_ledger.schemas import TABLE_SCHEMAS, TOTAL_TYPE
from fare_ledger.workspace import materialize

# Columns that distinguish a hit from other rows with the same id.
HIT_COLUMNS = ["id", "card_num", "date_of", "d"]

_CHANGE_LOG_COLUMNS = [
    "changed_by AS run_no",
    "id",
    "date_of",
    "card_num",
    "credit_value",
    "earlier_d AS d_before",
    "d AS d_after",
]


def add_storage_columns(ledger: DataFrame) -> DataFrame:
    """Add the audit and data-skipping columns of the stored ledger.

    ``changed_by`` is the last run that changed a row's flag, and ``earlier_d`` is the previous flag.
    ``value_month`` and ``value_day`` enable data skipping, which Spark does not apply to wall-clock
    timestamps.
    """
    return ledger.selectExpr(
        *TABLE_SCHEMAS["card_ledger"],
        "int(NULL) AS changed_by",
        "int(NULL) AS earlier_d",
        "date(date_of) AS value_day",
        "trunc(date(date_of), 'month') AS value_month",
    )


def filter_by_period(ledger: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return rows from ``start`` to ``end`` inclusive, pruning other days of a stored ledger."""
    if "value_day" in ledger.columns:
        ledger = ledger.filter(_day_partition_filter(start.date(), end.date()))
    return ledger.filter(col("date_of").between(time_literal(start), time_literal(end)))


def find_card_hits(
    ledger: DataFrame, card_num: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the rows matching a single request. All predicates are pushed down to the scan."""
    return filter_by_period(ledger, start, end).filter(
        (col("d") == 0) & (col("card_num") == card_num)
    )


def deactivate(ledger: DataFrame, hits: DataFrame, run_no: int) -> DataFrame:
    """Set ``d = 1`` for the ids in ``hits``. Requires the columns from :func:`add_storage_columns`.

    Materialized hits are usually small enough to broadcast, which avoids shuffling the ledger.
    """
    return _update_flags(ledger, hits, "d IS DISTINCT FROM 1", "1", run_no)


def restore(ledger: DataFrame, ids: DataFrame, run_no: int) -> DataFrame:
    """Undo :func:`deactivate` for the given ids. Rows that it did not change are unaffected."""
    return _update_flags(
        ledger, ids, "changed_by IS NOT NULL AND d = 1", "earlier_d", run_no
    )


def get_rows_before_deactivation(ledger: DataFrame) -> DataFrame:
    """Return the rows soft-deleted by :func:`deactivate`, with their previous flags."""
    deactivated = ledger.filter("changed_by IS NOT NULL AND d = 1")
    return deactivated.withColumn("d", col("earlier_d")).select(*HIT_COLUMNS)


def deactivated_rows(ledger: DataFrame, hits: DataFrame, run_no: int) -> DataFrame:
    """Return the change log of a :func:`deactivate` run, with the smallest ``request_id`` per id.

    ``kind`` is ``hit`` for a direct match, or ``collateral`` for a row that only shares a hit's id.
    """
    changed = lookup_join(
        ledger.filter(f"changed_by = {run_no}"), _first_request_per_id(hits), ["id"]
    )
    hit_keys = hits.select(*HIT_COLUMNS).withColumnRenamed("d", "earlier_d")
    flagged = flag_presence(changed, hit_keys, hit_keys.columns, "is_hit")
    return flagged.selectExpr(
        *_CHANGE_LOG_COLUMNS, "IF(is_hit, 'hit', 'collateral') AS kind", "request_id"
    )


def restored_rows(ledger: DataFrame, run_no: int) -> DataFrame:
    """Return the change log of a :func:`restore` run, in the schema of :func:`deactivated_rows`."""
    changed = ledger.filter(f"changed_by = {run_no}")
    return changed.selectExpr(
        *_CHANGE_LOG_COLUMNS, "'restored' AS kind", "bigint(NULL) AS request_id"
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``starts_at``, ``ends_at`` and, if invalid, a ``reason``."""
    reason_sql = """
        CASE WHEN card_num IS NULL THEN 'no_card'
             WHEN starts_at IS NULL OR ends_at IS NULL THEN 'bad_date'
             WHEN starts_at > ends_at THEN 'reversed' END
    """
    return (
        requests.distinct()
        .withColumn("starts_at", parse_timestamp(col("date_from")))
        .withColumn("ends_at", parse_timestamp(col("date_to")))
        .withColumn("reason", expr(reason_sql))
    )


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct requests that fail validation, with the ``reason``."""
    return (
        validate_requests(requests)
        .filter("reason IS NOT NULL")
        .drop("starts_at", "ends_at")
    )


def prune_to_requested_days(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Prune unrequested days from the scan. Requires the columns from :func:`add_storage_columns`."""
    valid_requests = validate_requests(requests).filter("reason IS NULL")
    day_ranges = valid_requests.groupBy(expr("date(starts_at) AS low")).agg(
        expr("date(max(ends_at)) AS high")
    )
    return ledger.filter(
        any_of(
            _day_partition_filter(*bounds)
            for bounds in compute_covering_ranges(day_ranges)
        )
    )


def find_request_hits(
    ledger: DataFrame, requests: DataFrame, min_col: str = "request_id"
) -> DataFrame:
    """Return distinct :data:`HIT_COLUMNS` values with the minimum ``min_col`` of matching requests."""
    valid_requests = validate_requests(requests).filter("reason IS NULL")
    return filter_within_ranges(
        ledger.filter("d = 0").select(*HIT_COLUMNS),
        valid_requests,
        "card_num",
        "date_of",
        min_col,
    )


def find_earliest_hits(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Run :func:`find_request_hits`, attributing each hit to the earliest matching ``run_no``."""
    ranked = requests.withColumn("cause", struct("run_no", "request_id"))
    return find_request_hits(ledger, ranked, "cause").select(
        *HIT_COLUMNS, "cause.request_id", "cause.run_no"
    )


def find_collateral_rows(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the rows that would be deactivated only because they share an id with a hit."""
    hits = materialize(find_request_hits(ledger, requests))
    first_requests = _first_request_per_id(hits)
    affected_rows = lookup_join(
        ledger.filter("d IS DISTINCT FROM 1"), first_requests, ["id"], "inner"
    )
    return absent_from(affected_rows, hits, HIT_COLUMNS).select(
        "id", "date_of", "card_num", "d", "credit_value", "request_id"
    )


def preview_requests(
    requests: DataFrame, ledger: DataFrame, journal: DataFrame
) -> DataFrame:
    """Summarize each request's hits independently, including how many are already exported."""
    validated = validate_requests(requests)
    active_rows = flag_presence(
        ledger.filter("d = 0"), journaled_ids(journal), ["id"], "journaled"
    )
    row_metrics = active_rows.selectExpr(
        "card_num",
        "date_of",
        "1 AS hit_rows",
        "credit_value AS hit_total",
        "int(journaled) AS journaled_rows",
    )
    request_totals = sum_per_range(
        row_metrics,
        validated.filter("reason IS NULL"),
        key="card_num",
        time="date_of",
        range_id="request_id",
        sums=["hit_rows", "hit_total", "journaled_rows"],
    )
    status_sql = """
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN NOT card_known THEN 'unknown_card'
             WHEN hit_rows IS NULL THEN 'no_hits'
             ELSE 'ready' END AS status
    """
    flagged_requests = flag_presence(validated, ledger, ["card_num"], "card_known")
    return lookup_join(flagged_requests, request_totals, ["request_id"]).selectExpr(
        "request_id",
        status_sql,
        "coalesce(hit_rows, 0) AS hit_rows",
        f"CAST(coalesce(hit_total, 0) AS {TOTAL_TYPE}) AS hit_total",
        "coalesce(journaled_rows, 0) AS journaled_rows",
    )


def summarize_card_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count each card's rows by flag in ``after``, with the net change in deactivated rows."""
    return (
        after.selectExpr("card_num", "d", "true AS current")
        .unionByName(
            before.filter("d = 1").selectExpr("card_num", "d", "false AS current")
        )
        .groupBy("card_num")
        .agg(
            expr("count_if(current) AS row_count"),
            expr("count_if(current AND d = 0) AS active_rows"),
            expr("count_if(current AND d = 1) AS deactivated_rows"),
            expr("count_if(current AND d = 1) - count_if(NOT current) AS changed_rows"),
        )
    )


def _first_request_per_id(hits: DataFrame) -> DataFrame:
    return hits.groupBy("id").agg(F.min("request_id").alias("request_id"))


def _day_partition_filter(first_day: date, last_day: date) -> Column:
    month_filter = col("value_month").between(
        lit(str(first_day.replace(day=1))), lit(str(last_day))
    )
    return month_filter & col("value_day").between(
        lit(str(first_day)), lit(str(last_day))
    )


def _update_flags(
    ledger: DataFrame, ids: DataFrame, update_condition: str, new_flag: str, run_no: int
) -> DataFrame:
    new_values = {"d": new_flag, "earlier_d": "d", "changed_by": run_no}
    updates = {
        column: expr(f"IF(is_listed AND {update_condition}, {value}, {column})")
        for column, value in new_values.items()
    }
    return (
        flag_presence(ledger, ids, ["id"], "is_listed")
        .withColumns(updates)
        .drop("is_listed")
    )

"""Streaming jobs for incoming feed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, expr, lit
from pyspark.sql.streaming import DataStreamWriter

from fare_ledger.functions.amounts import total
from fare_ledger.functions.documents import base_id
from fare_ledger.operators.accounts import to_wallet_entries
from fare_ledger.operators.deliveries import as_versions, merge_versions
from fare_ledger.operators.reconciliation import get_batch_findings
from fare_ledger.operators.records import (
    RECORD_KEY,
    REJECT_COLUMNS,
    validate_records,
    parse_operations,
)
from fare_ledger.schemas import OPERATION_COLUMNS, OPERATION_TYPES, TOTAL_TYPE, to_ddl
from fare_ledger.sources.store import Change, Store
from fare_ledger.streaming.sinks import merge_into_store
from fare_ledger.workspace import materialize

RECORDS = "records"
BOOKINGS = "bookings"
BALANCES = "balances"

_BOOKING_KEY = ["place", "doc_no"]
_RECORD_TYPES = {
    "file_name": "string",
    "position": "bigint",
    **OPERATION_TYPES,
    "reason": "string",
    "bad_text": "string",
}


def ingest_operations(files: DataFrame, folder: str) -> DataStreamWriter:
    """Deduplicate and store operations, no matter how late a duplicate arrives.

    The streaming state holds every operation seen, so a micro-batch never rereads the table.
    Rejected records keep their file name and position, so each occurrence is stored.
    """
    reject_key_columns = {c: expr(f"IF(reason IS NULL, NULL, {c})") for c in RECORD_KEY}
    # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle.
    # current_timestamp() returns the micro-batch timestamp, which is stable across replays.
    new_records = (
        validate_records(files)
        .filter("position IS NOT NULL OR reason IS NOT NULL")
        .withColumns({**reject_key_columns, "seen_at": current_timestamp()})
        .groupBy(*_RECORD_TYPES)
        .agg(
            F.min("seen_at").alias("first_seen_at"),
            F.max("seen_at").alias("last_seen_at"),
        )
        .filter("first_seen_at = last_seen_at")
    )
    return merge_into_store(new_records, folder, _append_records)


def reconcile_arrivals(
    files: DataFrame, ledger: DataFrame, wallets: DataFrame, folder: str
) -> DataStreamWriter:
    """Store the unmatched operations and rejected records of each incoming document."""

    def reconcile_batch(records: DataFrame, store: Store, change: Change) -> None:
        _append_records(get_batch_findings(records, ledger, wallets), store, change)

    return merge_into_store(validate_records(files), folder, reconcile_batch)


def read_operations(spark: SparkSession, folder: str) -> DataFrame:
    """Read the operations stored by :func:`ingest_operations` or :func:`reconcile_arrivals`."""
    return _read_records(spark, folder, "operation").select(
        *RECORD_KEY, *OPERATION_COLUMNS
    )


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Read the invalid files and records quarantined during ingestion or reconciliation."""
    return _read_records(spark, folder, "quarantine").select(*REJECT_COLUMNS)


def maintain_balances(files: DataFrame, folder: str) -> DataStreamWriter:
    """Incrementally maintain per-wallet totals over the latest version of each document.

    Each micro-batch reverses its documents' previous bookings and applies their latest versions,
    so only the affected documents and wallets are written.
    """
    return merge_into_store(files, folder, _update_balances)


def read_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Read :func:`maintain_balances` totals for wallets with entries, adding ``balance``."""
    schema = (
        f"wallet_no string, entries bigint, credited {TOTAL_TYPE}, debited {TOTAL_TYPE}"
    )
    wallet_totals = Store(spark, folder).read(BALANCES, schema).filter("entries > 0")
    return wallet_totals.withColumn(
        "balance", expr("credited - debited").cast(TOTAL_TYPE)
    )


def _append_records(records: DataFrame, _store: Store, change: Change) -> None:
    kind_expr = "IF(reason IS NULL, 'operation', 'quarantine') AS kind"
    change.append(
        RECORDS, records.selectExpr(*_RECORD_TYPES, kind_expr), partition_by=["kind"]
    )


def _read_records(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    records = Store(spark, folder).read(
        RECORDS, to_ddl({**_RECORD_TYPES, "kind": "string"})
    )
    return records.filter(col("kind") == kind)


def _update_balances(files: DataFrame, store: Store, change: Change) -> None:
    versions = _with_sort_key(as_versions(parse_operations(files)))
    existing = versions.limit(0)
    if BOOKINGS in store:
        versions = materialize(versions)
        existing = materialize(store.read(BOOKINGS, keys_of=versions))
    latest = _with_sort_key(merge_versions(versions.unionByName(existing))).orderBy(
        *_BOOKING_KEY
    )
    latest = change.upsert(BOOKINGS, latest, _BOOKING_KEY)
    signed = latest.selectExpr("*", "1 AS sign").unionByName(
        existing.selectExpr("*", "-1 AS sign")
    )
    amount_exprs = (f"sign * {side} AS {side}" for side in ("credited", "debited"))
    deltas = _aggregate_by_wallet(
        to_wallet_entries(signed).selectExpr(
            "wallet_no", "sign AS entries", *amount_exprs
        )
    )
    previous_balances = store.read(BALANCES, deltas.schema, keys_of=deltas)
    change.upsert(
        BALANCES,
        _aggregate_by_wallet(deltas.unionByName(previous_balances)),
        ["wallet_no"],
    )


def _with_sort_key(documents: DataFrame) -> DataFrame:
    """Add a numeric sort key that clusters a batch's bookings together in storage."""
    return documents.withColumn("place", coalesce(base_id(col("doc_no")), lit(-1)))


def _aggregate_by_wallet(entries: DataFrame) -> DataFrame:
    return entries.groupBy("wallet_no").agg(
        F.sum("entries").alias("entries"),
        total("credited").alias("credited"),
        total("debited").alias("debited"),
    )

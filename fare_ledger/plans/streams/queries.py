"""Streaming queries that process all available data and return the persisted results.

When rerun with the same ``out_dir``, each query processes only files added since the last run.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fare_ledger.operators.deactivation import summarize_card_changes
from fare_ledger.plans import defaults
from fare_ledger.schemas import OPERATION_COLUMNS
from fare_ledger.sources.tables import Tables, read_feed_file_stream, read_table_stream
from fare_ledger.streaming import feeds, ledger, overdue
from fare_ledger.streaming.sinks import run_available_batches
from fare_ledger.workspace import new_temp_path


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest incoming documents and deduplicate resent operations."""
    out_dir = out_dir or new_temp_path(spark, "ingest")
    run_available_batches(
        feeds.ingest_operations(read_feed_file_stream(spark, data_dir), out_dir)
    )
    return feeds.read_operations(spark, out_dir).select(*OPERATION_COLUMNS)


def stream_reconcile(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Reconcile each document against the ledger as soon as it arrives."""
    out_dir = out_dir or new_temp_path(spark, "reconciliation")
    tables = Tables(spark, data_dir)
    files = read_feed_file_stream(spark, data_dir)
    run_available_batches(
        feeds.reconcile_arrivals(files, tables.ledger, tables.wallets, out_dir)
    )
    return feeds.read_operations(spark, out_dir)


def stream_wallet_balances(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the receiver's wallet balances; an amended document replaces its earlier posting."""
    out_dir = out_dir or new_temp_path(spark, "balances")
    run_available_batches(
        feeds.maintain_balances(read_feed_file_stream(spark, data_dir), out_dir)
    )
    return feeds.read_balances(spark, out_dir)


def stream_create_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    fare: Decimal = defaults.FARE,
    out_dir: str | None = None
) -> DataFrame:
    """Create messages from the ledger stream instead of in a daily batch."""
    out_dir = out_dir or new_temp_path(spark, "outbox")
    tables = Tables(spark, data_dir)
    ledger_stream = read_table_stream(spark, data_dir, "card_ledger")
    run_available_batches(
        ledger.populate_outbox(
            ledger_stream, tables.journal, tables.wallets, fare, out_dir
        )
    )
    return ledger.read_outbox(spark, out_dir)


def stream_daily_totals(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily totals of rides credited to each wallet, handling out-of-order rows."""
    out_dir = out_dir or new_temp_path(spark, "daily-totals")
    run_available_batches(
        ledger.maintain_daily_totals(
            read_table_stream(spark, data_dir, "card_ledger"), out_dir
        )
    )
    return ledger.read_daily_totals(spark, out_dir)


def stream_deactivations(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply incoming deactivation requests to a stored ledger and summarize changes per card."""
    out_dir = out_dir or new_temp_path(spark, "ledger")
    input_ledger = Tables(spark, data_dir).ledger
    requests = read_table_stream(spark, data_dir, "deactivation_requests")
    run_available_batches(ledger.apply_request_stream(requests, input_ledger, out_dir))
    return summarize_card_changes(
        input_ledger, ledger.read_stored_ledger(spark, out_dir)
    )


def stream_export_overdue(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Monitor the ledger and journal streams for rows not exported within two days of arrival."""
    out_dir = out_dir or new_temp_path(spark, "overdue")
    ledger_stream = read_table_stream(spark, data_dir, "card_ledger")
    journal_stream = read_table_stream(spark, data_dir, "message_journal")
    run_available_batches(
        overdue.monitor_exports(ledger_stream, journal_stream, out_dir)
    )
    return overdue.read_overdue_arrivals(spark, out_dir)

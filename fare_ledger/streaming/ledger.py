"""Streaming jobs for incoming ledger rows and deactivation requests."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from fare_ledger.functions.amounts import total
from fare_ledger.jobs.corrections import add_requests
from fare_ledger.operators.deactivation import add_storage_columns
from fare_ledger.operators.joins import prune_to_batch_keys
from fare_ledger.operators.messages import (
    journaled_ids,
    build_pending_messages,
    with_ledger_id,
)
from fare_ledger.operators.rides import get_active_rides
from fare_ledger.schemas import OPERATION_TYPES, TOTAL_TYPE, to_ddl
from fare_ledger.sources.store import Change, Store
from fare_ledger.sources.tables import (
    LEDGER,
    LEDGER_ORDER,
    add_to_ledger,
    repartition_ledger_if_large,
    read_ledger,
)
from fare_ledger.streaming.sinks import merge_into_store

OUTBOX = "outbox"
JOURNALED_IDS = "journaled_ids"
DAILY_TOTALS = "daily_totals"


def populate_outbox(
    ledger: DataFrame,
    journal: DataFrame,
    wallets: DataFrame,
    fare: Decimal,
    folder: str,
) -> DataStreamWriter:
    """Append deduplicated outbox messages for incoming rows that are not in the journal.

    The journaled ids and the outbox are sorted by id, so a micro-batch reads only the relevant id
    ranges. The id snapshot is refreshed only if the journal has grown since the last start.
    """
    store = Store(ledger.sparkSession, folder)
    journal_count = journal.count()
    if store.progress.get("journal_rows") != journal_count:
        ids = journaled_ids(journal).distinct().orderBy("id")
        store.snapshot(JOURNALED_IDS, ids, journal_rows=journal_count)

    def append_new_messages(batch_df: DataFrame, store: Store, change: Change) -> None:
        sent_ids = prune_to_batch_keys(store.read(JOURNALED_IDS), batch_df, "id")
        messages = build_pending_messages(
            batch_df, sent_ids.selectExpr("string(id) AS doc_no"), wallets, fare
        )
        messages = with_ledger_id(messages).distinct()
        if OUTBOX in store:
            messages = messages.subtract(
                prune_to_batch_keys(store.read(OUTBOX), batch_df, "id")
            )
        change.append(OUTBOX, messages.orderBy("id", "value_date"))

    return merge_into_store(ledger, folder, append_new_messages)


def read_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """Read the messages written by :func:`populate_outbox`."""
    return Store(spark, folder).read(OUTBOX, to_ddl(OPERATION_TYPES)).drop("id")


def maintain_daily_totals(ledger: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain daily ride totals per credited wallet, upserting only the totals that change."""
    key_columns = ["value_day", "credit_wallet_no"]
    totals = (
        get_active_rides(ledger)
        .withColumn("value_day", expr("date(date_of)"))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("rides"),
            total("credit_value").alias("total"),
            expr("count_if(date(loaded_at) > value_day)").alias("late_rides"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )

    def upsert_totals(updated_totals: DataFrame, _store: Store, change: Change) -> None:
        change.upsert(DAILY_TOTALS, updated_totals, key_columns)

    return merge_into_store(totals, folder, upsert_totals)


def read_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the totals written by :func:`maintain_daily_totals`."""
    schema = f"""
        value_day date, credit_wallet_no string,
        rides bigint, total {TOTAL_TYPE}, late_rides bigint, last_loaded_at timestamp_ntz
    """
    return Store(spark, folder).read(DAILY_TOTALS, schema)


def apply_request_stream(
    requests: DataFrame, ledger: DataFrame, folder: str
) -> DataStreamWriter:
    """Apply deactivation requests to the stored ledger, initialized as a copy of ``ledger``.

    The copy is sorted by day and id, so a micro-batch reads only the requested days and matching
    ids. Each micro-batch is a regular correction run and can be revoked.
    """
    store = Store(ledger.sparkSession, folder)
    if LEDGER not in store:
        sorted_ledger = add_storage_columns(ledger).orderBy(*LEDGER_ORDER)
        with store.commit() as change:
            add_to_ledger(
                change,
                repartition_ledger_if_large(sorted_ledger, ledger.count()),
                keys_of=ledger,
            )
    return merge_into_store(requests, folder, partial(add_requests, ledger))


def read_stored_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ledger maintained by :func:`apply_request_stream`."""
    return read_ledger(Store(spark, folder))

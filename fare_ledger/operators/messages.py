"""Convert ledger rows into journal messages."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from fare_ledger.functions.amounts import amount_literal
from fare_ledger.functions.documents import base_id
from fare_ledger.functions.times import time_literal
from fare_ledger.functions.wallets import FLAT_FARE_SERIES, RIDE_TYPE, is_ride
from fare_ledger.operators.joins import (
    absent_from,
    fits_in_one_task,
    flag_presence,
    probe_bucketed_keys,
    prune_to_batch_keys,
    present_in,
)
from fare_ledger.workspace import materialize

_EXPORTABLE = "d = 0 AND date_of IS NOT NULL"


def with_ledger_id(messages: DataFrame) -> DataFrame:
    """Add ``id``, the ledger id that each message's document number refers to."""
    return messages.withColumn("id", base_id(col("doc_no")))


def journaled_ids(journal: DataFrame) -> DataFrame:
    """Return the ledger ``id`` of each journal row. These ids count as already exported."""
    return with_ledger_id(journal).select("id")


def flag_flat_fare_rides(
    rows: DataFrame, wallets: DataFrame, debit_type: str = RIDE_TYPE
) -> DataFrame:
    """Add ``flat_fare``, indicating whether the row is a ride paid from an SL-series wallet."""
    flat_fare_wallets = wallets.filter(col("series") == FLAT_FARE_SERIES)
    flat_fare_wallets = flat_fare_wallets.selectExpr("wallet_no AS debit_wallet_no")
    flagged = flag_presence(rows, flat_fare_wallets, ["debit_wallet_no"], "flat_fare")
    return flagged.withColumn("flat_fare", col("flat_fare") & is_ride(debit_type))


def exported_amount(fare: Decimal) -> Column:
    """Return ``fare`` for rows flagged by :func:`flag_flat_fare_rides`, else ``credit_value``."""
    return when(col("flat_fare"), amount_literal(fare)).otherwise(col("credit_value"))


def get_pending_rows(ledger: DataFrame, journal: DataFrame) -> DataFrame:
    """Return the active ledger rows that have a timestamp and whose id is not in the journal."""
    active = ledger.filter(_EXPORTABLE)
    return absent_from(active, journaled_ids(journal), ["id"], nearly_unique=True)


def get_pending_rows_bucketed(ledger: DataFrame, exported_ids: DataFrame) -> DataFrame:
    """Like :func:`get_pending_rows`, but use bucketed journal ids to avoid shuffling them.

    For a large ledger, only its ids are shuffled. The few pending rows are then looked up by id.
    """
    active = ledger.filter(_EXPORTABLE)
    if fits_in_one_task(active):
        return active.join(exported_ids, "id", "left_anti")
    pending_ids = materialize(probe_bucketed_keys(active, exported_ids, "anti"))
    return present_in(
        prune_to_batch_keys(active, pending_ids, "id"),
        pending_ids,
        ["id"],
        nearly_unique=True,
    )


def build_pending_messages(
    ledger: DataFrame,
    journal: DataFrame,
    wallets: DataFrame,
    fare: Decimal,
    debit_type: str = RIDE_TYPE,
) -> DataFrame:
    """Build a six-column export message for each row from :func:`get_pending_rows`."""
    return _as_messages(get_pending_rows(ledger, journal), wallets, fare, debit_type)


def build_batch_messages(
    ledger: DataFrame,
    exported_ids: DataFrame,
    wallets: DataFrame,
    cutoff: datetime,
    fare: Decimal,
    debit_type: str = RIDE_TYPE,
) -> DataFrame:
    """Build a new batch's journal rows from all pending messages up to ``cutoff``, of any age."""
    eligible = ledger.filter(col("date_of") <= time_literal(cutoff))
    messages = _as_messages(
        get_pending_rows_bucketed(eligible, exported_ids), wallets, fare, debit_type
    )
    return messages.withColumn("batch_cutoff", time_literal(cutoff))


def _as_messages(
    rows: DataFrame, wallets: DataFrame, fare: Decimal, debit_type: str
) -> DataFrame:
    return flag_flat_fare_rides(rows, wallets, debit_type).select(
        col("id").cast("string").alias("doc_no"),
        col("date_of").alias("value_date"),
        exported_amount(fare).alias("credit_value"),
        "tran_type",
        "debit_wallet_no",
        "credit_wallet_no",
    )

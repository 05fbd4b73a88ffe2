"""Select and format the records for each feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from fare_ledger.functions.feed_names import feed_name
from fare_ledger.functions.times import format_timestamp, time_literal
from fare_ledger.operators.joins import absent_from, lookup_join
from fare_ledger.operators.messages import with_ledger_id
from fare_ledger.schemas import HISTORY_FEED


def build_client_entries(holders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the holders registered at or before ``cutoff``."""
    return holders.filter(col("registered_at") <= time_literal(cutoff))


def build_wallet_entries(wallets: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the wallets opened as of ``cutoff``, setting any later ``closed_at`` to null."""
    cutoff_ts = time_literal(cutoff)
    closed_at = col("closed_at")
    opened = wallets.filter(col("opened_at") <= cutoff_ts)
    return opened.withColumn("closed_at", when(closed_at <= cutoff_ts, closed_at))


def with_history_feed_name(messages: DataFrame) -> DataFrame:
    """Add ``feed_name``, the name of the history feed for each message's batch."""
    return messages.withColumn(
        "feed_name", feed_name(HISTORY_FEED, col("batch_cutoff"))
    )


def build_history_entries(messages: DataFrame) -> DataFrame:
    """Convert ``value_date`` to the timestamp format that the receiver expects."""
    return messages.withColumn("value_date", format_timestamp(col("value_date")))


def is_credited_to(wallet_no: str, tran_type: str) -> Column:
    """Return a predicate for an exact match on transaction type and credited wallet."""
    return (col("tran_type") == tran_type) & (col("credit_wallet_no") == wallet_no)


def exclude_deactivated(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop messages whose id matches a deactivated ledger row."""
    return absent_from(with_ledger_id(messages), ledger.filter("d = 1"), ["id"]).drop(
        "id"
    )


def build_reversals(journal: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build one reversal (negated amount) per distinct message of a withdrawn transaction.

    An id is withdrawn once it has a deactivated ledger row and no active one.
    """
    withdrawn = (
        ledger.filter("d IN (0, 1)")
        .groupBy("id")
        .agg(F.min("d").alias("d"))
        .filter("d = 1")
    )
    return (
        lookup_join(with_ledger_id(journal), withdrawn, ["id"], "left_semi")
        .drop("id")
        .distinct()
        .withColumn("credit_value", -col("credit_value"))
        .withColumnRenamed("batch_cutoff", "original_cutoff")
    )


def find_undelivered_messages(journal: DataFrame, operations: DataFrame) -> DataFrame:
    """Return distinct messages whose non-null ``doc_no`` matches no delivered operation."""
    # Force a sort-merge join: Spark estimates size from the compressed files and would otherwise
    # broadcast far too many operations.
    delivered = operations.hint("merge")
    return absent_from(
        journal.filter("doc_no IS NOT NULL"), delivered, ["doc_no"]
    ).distinct()

"""History feed jobs outside the daily export: archiving, reissuing and backlog delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, regexp_replace

from fare_ledger.functions.amounts import parse_amount, total
from fare_ledger.operators.feed_content import (
    build_history_entries,
    with_history_feed_name,
    exclude_deactivated,
)
from fare_ledger.operators.shredding import split_records
from fare_ledger.schemas import HISTORY_FEED
from fare_ledger.sources.documents import write_documents
from fare_ledger.sources.feeds import (
    archived_feeds,
    clear_archived_feeds,
    read_feed_parts,
    recover_feeds,
    write_archive,
)
from fare_ledger.workspace import materialize


def archive_history(messages: DataFrame, folder: str) -> list[str]:
    """Write one history feed per ``batch_cutoff``, overwriting only those. Returns their names."""
    # Rebalancing coalesces each small batch into one file and splits large batches across tasks.
    batches = messages.hint("rebalance", "batch_cutoff")
    return write_archive(
        build_history_entries(with_history_feed_name(batches)), folder, HISTORY_FEED
    )


def write_resend_feeds(missing_messages: DataFrame, folder: str) -> None:
    """Rewrite the folder's history feeds to contain exactly the missing messages.

    Feeds with no remaining missing messages are emptied to prevent duplicate postings.
    """
    spark = missing_messages.sparkSession
    recover_feeds(spark, folder, HISTORY_FEED)
    existing_feeds = set(archived_feeds(spark, folder, HISTORY_FEED))
    if stale_feeds := sorted(
        existing_feeds.difference(archive_history(missing_messages, folder))
    ):
        names = spark.range(0, 1, 1, 1).select(
            explode(lit(stale_feeds)).alias("feed_name")
        )
        clear_archived_feeds(names, folder)


def reissue_history(
    journal: DataFrame, ledger: DataFrame, folder: str, first_day: date, last_day: date
) -> None:
    """Rewrite the archived feeds for a date range, excluding deactivated transactions."""
    period_messages = journal.filter(
        col("batch_cutoff").cast("date").between(first_day, last_day)
    )
    active_messages = materialize(exclude_deactivated(period_messages, ledger))
    archive_history(active_messages, folder)
    clear_archived_feeds(
        _feed_names(period_messages).subtract(_feed_names(active_messages)), folder
    )


def summarize_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ``records`` and ``total`` for each history feed in a folder from its files."""
    amount = parse_amount(col("credit_value"))
    return (
        split_records(read_feed_parts(spark, folder, HISTORY_FEED), strict=True)
        .groupBy("feed_name")
        .agg(count("position").alias("records"), total(amount).alias("total"))
    )


def deliver_backlog(files: DataFrame, folder: str) -> DataFrame:
    """Publish rendered documents as UTF-8 files without a BOM and return the delivery receipt.

    Rerunning after an interruption writes only the files that are missing or differ.
    """
    text_without_bom = regexp_replace("xml_text", r"\A\x{FEFF}", "")
    return write_documents(files.withColumn("xml_text", text_without_bom), folder)


def _feed_names(messages: DataFrame) -> DataFrame:
    return with_history_feed_name(messages.select("batch_cutoff").distinct()).select(
        "feed_name"
    )

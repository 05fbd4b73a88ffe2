"""Monthly statements of the amounts credited to each carrier in the history feeds.

Each statement is a self-contained JSON Lines partition, ``<year>-<month>/carrier=<wallet number>``.
It has one ``heading`` line with the carrier, month and transaction type, and one ``record`` line
per transaction, so a carrier with no transactions still gets a statement.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, url_encode

from fare_ledger.functions.feed_names import named_cutoff
from fare_ledger.functions.times import month_start, parse_timestamp
from fare_ledger.jobs.history import archive_history
from fare_ledger.operators.joins import present_in
from fare_ledger.schemas import HISTORY_FEED, to_ddl
from fare_ledger.sources.feeds import read_feed
from fare_ledger.sources.swaps import Swap, require_no_pending_swap
from fare_ledger.workspace import escape_glob

RECORD_TYPES = {
    "wallet_no": "string",
    "batch_cutoff": "timestamp_ntz",
    "doc_no": "string",
    "debit_wallet_no": "string",
    "value_date": "timestamp_ntz",
    "credit_value": "string",
}


def build_monthly_records(journal: DataFrame, month: date, feeds_dir: str) -> DataFrame:
    """Write a history feed for each batch with a cutoff in ``month`` and read the records back."""
    batches = journal.filter(month_start(col("batch_cutoff")) == month.replace(day=1))
    feed_names = archive_history(batches, feeds_dir)
    records = read_feed(journal.sparkSession, feeds_dir, HISTORY_FEED)
    return records.filter(col("feed_name").isin(feed_names))


def issue_statements(
    records: DataFrame,
    merchants: DataFrame,
    month: date,
    tran_type: str,
    statements_dir: str,
) -> None:
    """Atomically overwrite the month's statements, leaving other months unchanged.

    Wallet numbers and the transaction type must match exactly. Amounts keep their feed formatting.
    """
    carriers = merchants.filter(col("merchant_kind") == "carrier")
    headers = carriers.select(
        lit("heading").alias("line"),
        "wallet_no",
        "merchant_name",
        lit(f"{month:%Y-%m}").alias("month"),
        lit(tran_type).alias("tran_type"),
    )
    credit_rows = records.filter(col("tran_type") == tran_type).withColumns(
        {
            "line": lit("record"),
            "wallet_no": col("credit_wallet_no"),
            "batch_cutoff": named_cutoff(col("feed_name")),
            "value_date": parse_timestamp(col("value_date")),
        }
    )
    carrier_rows = present_in(
        credit_rows.select("line", *RECORD_TYPES), carriers, ["wallet_no"]
    )
    swap = Swap(records.sparkSession, statements_dir)
    month_dir = f"{month:%Y-%m}"
    # Rebalance so that each small statement lands in one file and large ones are split across tasks.
    (
        headers.unionByName(carrier_rows, allowMissingColumns=True)
        .withColumn("carrier", url_encode("wallet_no"))
        .hint("rebalance", "carrier")
        .sortWithinPartitions("carrier", "line", "batch_cutoff", "value_date", "doc_no")
        .write.partitionBy("carrier")
        .json(f"{swap.drafts.uri}/{month_dir}")
    )
    swap.commit({month_dir: month_dir})


def read_statements(spark: SparkSession, statements_dir: str, month: date) -> DataFrame:
    """Read the transaction records from the month's statements."""
    require_no_pending_swap(
        spark, statements_dir, lambda name: name == f"{month:%Y-%m}"
    )
    reader = spark.read.schema(f"line string, {to_ddl(RECORD_TYPES)}, carrier string")
    lines = reader.json(f"{escape_glob(statements_dir)}/{month:%Y-%m}", mode="FAILFAST")
    return lines.filter("line = 'record'").select(*RECORD_TYPES)

"""Queries that run a single job step over a whole table, to inspect it in isolation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from fare_ledger.functions import amounts, documents, feed_names, times, wallets, xml
from fare_ledger.operators import deactivation, matching, reconciliation
from fare_ledger.operators.feed_content import (
    is_credited_to,
    build_history_entries,
    with_history_feed_name,
)
from fare_ledger.operators.joins import present_in
from fare_ledger.operators.records import RECORD_KEY, parse_operations
from fare_ledger.operators.shredding import (
    WELL_FORMED_STATUSES,
    parse_documents,
    shred_xml,
)
from fare_ledger.plans import defaults
from fare_ledger.plans.reconciliation.queries import load_keyed_operations
from fare_ledger.schemas import (
    CLIENT_FEED,
    HISTORY_FEED,
    OPERATION_COLUMNS,
    WALLET_FEED,
)
from fare_ledger.sources.feeds import scan_feed, write_feed
from fare_ledger.sources.statements import run_statement
from fare_ledger.sources.tables import Tables
from fare_ledger.workspace import materialize, new_temp_path


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ledger with its declared schema."""
    return Tables(spark, data_dir).ledger


def parameterized_query(
    spark: SparkSession,
    data_dir: str,
    *,
    tran_type: str = wallets.RIDE_TYPE,
    wallet_no: str = defaults.BUSIEST_CARRIER,
) -> DataFrame:
    """Select messages by transaction type and credit wallet using parameterized SQL."""
    statement = (
        "SELECT * FROM journal WHERE tran_type = :type AND credit_wallet_no = :wallet"
    )
    tables = {"journal": Tables(spark, data_dir).journal}
    return run_statement(
        spark, statement, {"type": tran_type, "wallet": wallet_no}, tables
    )


def xml_sink(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the whole journal as one large feed, and return its text from a streaming read."""
    file_name = feed_names.feed_name_for_cutoff(
        HISTORY_FEED, defaults.LAST_EXPORTED_CUTOFF
    )
    path = f"{out_dir or new_temp_path(spark, 'feeds')}/{file_name}"
    write_feed(
        build_history_entries(Tables(spark, data_dir).journal), path, HISTORY_FEED
    )
    return scan_feed(spark, path, HISTORY_FEED)


def xml_value(
    spark: SparkSession, data_dir: str, *, path: str = "LIST/OPER[last()]/DOCNO"
) -> DataFrame:
    """Extract the text at an XPath from each document, or null if it is not well-formed."""
    well_formed_xml = when(
        col("file_status").isin(*WELL_FORMED_STATUSES), col("xml_text")
    )
    parsed = parse_documents(Tables(spark, data_dir).files)
    return parsed.select(
        "file_name", xml.xml_value(well_formed_xml, path).alias("value")
    )


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the six fields of each archived operation as named, typed columns."""
    return parse_operations(Tables(spark, data_dir).files).select(
        *RECORD_KEY, *OPERATION_COLUMNS
    )


def source_file_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each operation with its source file, arrival time and the cutoff in the file name."""
    cutoff = feed_names.named_cutoff(col("file_name"))
    files = Tables(spark, data_dir).files.withColumn("named_cutoff", cutoff)
    return parse_operations(files).select(
        *RECORD_KEY, "received_at", "named_cutoff", "doc_no"
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union delivered operations and journaled messages, keeping duplicates."""
    tables = Tables(spark, data_dir)
    delivered = parse_operations(tables.files).withColumn("origin", lit("feed"))
    journaled = with_history_feed_name(tables.journal).withColumn(
        "origin", lit("journal")
    )
    columns = ["origin", "file_name", *OPERATION_COLUMNS]
    journaled = journaled.withColumnRenamed("feed_name", "file_name")
    return delivered.select(*columns).unionByName(journaled.select(*columns))


def equality_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    tran_type: str = wallets.RIDE_TYPE,
    wallet_no: str = defaults.BUSIEST_CARRIER,
) -> DataFrame:
    """Filter the ledger by exact match on transaction type and credit wallet."""
    return Tables(spark, data_dir).ledger.filter(is_credited_to(wallet_no, tran_type))


def time_range_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = defaults.PERIOD_START,
    end: datetime = defaults.PERIOD_END,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Filter the ledger to rows between ``start`` and ``end``, inclusive."""
    return Tables(spark, data_dir, ledger_dir).ledger_between(start, end)


def like_escape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return split messages, identified by a literal underscore in the document number."""
    return Tables(spark, data_dir).journal.filter(documents.has_suffix(col("doc_no")))


def null_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of :func:`ledger_left_join` that have no matching ledger row."""
    return ledger_left_join(spark, data_dir).filter("ledger_id IS NULL")


def journal_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join operations to the journal on document number, adding the batch of each match."""
    tables = Tables(spark, data_dir)
    operations = parse_operations(tables.files).select(*RECORD_KEY, "doc_no")
    return matching.join_journal(operations, tables.journal)


def ledger_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join operations to the ledger on the match keys."""
    tables = Tables(spark, data_dir)
    keyed = load_keyed_operations(tables).select(*RECORD_KEY, *matching.MATCH_KEYS)
    return matching.join_ledger(keyed, tables.ledger)


def ledger_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation with no ledger match once, regardless of the journal's contents."""
    tables = Tables(spark, data_dir)
    unmatched = matching.find_unmatched(load_keyed_operations(tables), tables.ledger)
    return unmatched.select(*RECORD_KEY, *OPERATION_COLUMNS)


def id_semi_join(
    spark: SparkSession,
    data_dir: str,
    *,
    card_num: str = defaults.POOLED_CARD,
    start: datetime = defaults.PERIOD_START,
    end: datetime = defaults.PERIOD_END,
) -> DataFrame:
    """Return ledger rows that share an id with the card's active rows in the given period."""
    ledger = Tables(spark, data_dir).ledger
    return present_in(
        ledger, deactivation.find_card_hits(ledger, card_num, start, end), ["id"]
    )


def wallet_to_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each message's card in the wallets table."""
    tables = Tables(spark, data_dir)
    card_wallets = card_side_wallet(spark, data_dir)
    return matching.resolve_card(card_wallets, "card_wallet_no", tables.wallets)


def report_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all archived operations in reconciliation report order."""
    operations = parse_operations(Tables(spark, data_dir).files)
    return reconciliation.build_sorted_report(materialize(operations))


def key_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each message's document number to the ledger id it references."""
    base_id = documents.base_id(col("doc_no"))
    return Tables(spark, data_dir).journal.select("doc_no", base_id.alias("base_id"))


def base_doc_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the suffix from each message's document number."""
    base = documents.base_doc_no(col("doc_no"))
    return Tables(spark, data_dir).journal.select("doc_no", base.alias("base_doc_no"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw timestamp string and its parsed value (null if invalid)."""
    text = col("value_date")
    return shred_xml(Tables(spark, data_dir).files).select(
        *RECORD_KEY,
        text.alias("time_text"),
        times.parse_timestamp(text).alias("value_date"),
    )


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw amount string and its parsed value (null if invalid)."""
    text = col("credit_value")
    return shred_xml(Tables(spark, data_dir).files).select(
        *RECORD_KEY,
        text.alias("amount_text"),
        amounts.parse_amount(text).alias("credit_value"),
    )


def card_side_wallet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the wallet on the card's side (debit or credit) of each message."""
    card_wallet = wallets.card_side_wallet().alias("card_wallet_no")
    return Tables(spark, data_dir).journal.select("doc_no", "tran_type", card_wallet)


def business_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the export cutoff for each ledger row's load date."""
    cutoff = times.business_cutoff(col("loaded_at"))
    return Tables(spark, data_dir).ledger.select(
        "id", "loaded_at", cutoff.alias("cutoff")
    )


def feed_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three feed names and the message count for each journaled batch."""
    batches = Tables(spark, data_dir).journal.groupBy("batch_cutoff")
    layouts = {
        "client_feed": CLIENT_FEED,
        "wallet_feed": WALLET_FEED,
        "history_feed": HISTORY_FEED,
    }
    cutoff = col("batch_cutoff")
    return batches.agg(count("*").alias("messages")).withColumns(
        {
            column: feed_names.feed_name(layout, cutoff)
            for column, layout in layouts.items()
        }
    )

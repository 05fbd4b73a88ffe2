"""Queries that create messages, generate feeds and deliver them to the receiver.

``ledger_dir`` and ``journal_dir`` point to stores whose corrected ledger and updated journal
override the corresponding input tables.
"""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from fare_ledger import export_command
from fare_ledger.functions.feed_names import feed_name_for_cutoff
from fare_ledger.functions.times import (
    business_cutoff_datetime,
    parse_timestamp,
    time_literal,
)
from fare_ledger.functions.wallets import RIDE_TYPE
from fare_ledger.jobs import export, history
from fare_ledger.operators import feed_content
from fare_ledger.operators.export_checks import compute_batch_totals
from fare_ledger.operators.fares import Tariff, build_fare_adjustments
from fare_ledger.operators.records import parse_operations
from fare_ledger.plans import defaults
from fare_ledger.schemas import (
    CLIENT_FEED,
    HISTORY_FEED,
    OPERATION_COLUMNS,
    TABLE_SCHEMAS,
    WALLET_FEED,
    FeedLayout,
)
from fare_ledger.sources.feeds import deliver_feed, read_feed, write_feed
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import Tables, read_committed_messages, read_journal
from fare_ledger.workspace import materialize, new_temp_path


def daily_export(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = defaults.RUN_TIME,
    fare: str = "19",
    ledger_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the daily export end to end, as the scheduler would, and return its manifest."""
    out_dir = out_dir or new_temp_path(spark, "export")
    settings = export_command.Settings.under(out_dir, data_dir, run_time, ledger_dir)
    if export_command.run(spark, settings, [fare]) != export_command.EXIT_SUCCESS:
        raise RuntimeError(f"the export failed; its log is in {settings.log_dir}")
    return export.read_manifest(
        Store(spark, settings.journal_dir), business_cutoff_datetime(run_time)
    )


def daily_export_restart(
    spark: SparkSession, data_dir: str, *, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Simulate recovery from a failed export and return the journal's batch totals.

    The export runs three times in a temporary directory: a run with an incorrect fare and a
    connection failure after the wallet feed, a successful retry, and a redundant rerun. Only the
    second run should commit any changes.
    """
    settings = export_command.Settings.under(
        new_temp_path(spark, "rehearsal"), data_dir, run_time
    )
    attempts = [
        ("91.00", _deliver_all_but_history, export_command.EXIT_FAILURE),
        ("19.00", deliver_feed, export_command.EXIT_SUCCESS),
        ("25.00", deliver_feed, export_command.EXIT_SUCCESS),
    ]
    for fare, deliver, expected_code in attempts:
        exit_code = export_command.run(spark, settings, [fare], deliver)
        if exit_code != expected_code:
            raise RuntimeError(
                f"the start at fare {fare} ended with {exit_code}, not {expected_code}"
            )
    return compute_batch_totals(read_journal(Store(spark, settings.journal_dir)))


def export_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    first_run: datetime = defaults.FIRST_MISSED_RUN,
    last_run: datetime = defaults.RUN_TIME,
    fare: Decimal = defaults.FARE,
    ledger_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill missed days with one export per day and return the messages for those days."""
    out_dir = out_dir or new_temp_path(spark, "export")
    tables = Tables(spark, data_dir, ledger_dir)
    store = export.open_journal(tables, f"{out_dir}/journal")
    job = export.ExportJob(tables, store, f"{out_dir}/report", f"{out_dir}/target")
    cutoffs = map(time_literal, job.catch_up(first_run, last_run, fare))
    return read_committed_messages(store).filter(col("batch_cutoff").isin(*cutoffs))


def create_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.CUTOFF,
    fare: Decimal = defaults.FARE,
    ledger_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Append one message per unexported ledger row to a stored journal and return the messages."""
    out_dir = out_dir or new_temp_path(spark, "messages")
    tables = Tables(spark, data_dir, ledger_dir)
    store = export.open_journal(tables, f"{out_dir}/journal")
    return export.append_messages(tables, store, cutoff, fare)


def client_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the client feed for a cutoff, then read it back and return its records."""
    entries = feed_content.build_client_entries(Tables(spark, data_dir).holders, cutoff)
    path = _write_named_feed(entries, CLIENT_FEED, cutoff, out_dir)
    return _cast_to_table_schema(read_feed(spark, path, CLIENT_FEED), "card_holders")


def wallet_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the wallet feed as of a cutoff, then read it back and return its records."""
    entries = feed_content.build_wallet_entries(Tables(spark, data_dir).wallets, cutoff)
    path = _write_named_feed(entries, WALLET_FEED, cutoff, out_dir)
    return _cast_to_table_schema(read_feed(spark, path, WALLET_FEED), "wallets")


def history_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a history feed for each journal batch, then read the records back as raw strings."""
    out_dir = out_dir or new_temp_path(spark, "history")
    history.archive_history(
        Tables(spark, data_dir, journal_dir=journal_dir).journal, out_dir
    )
    return read_feed(spark, out_dir, HISTORY_FEED)


def wallet_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2017, 7, 3, 23, 59, 59),
    tran_type: str = RIDE_TYPE,
    wallet_no: str = defaults.BUSIEST_CARRIER,
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a batch's history feed and return its records for a credit wallet and transaction type.

    The unfiltered feed remains in ``out_dir``. Amounts are returned as raw strings from the feed.
    """
    journal = Tables(spark, data_dir, journal_dir=journal_dir).journal
    batch = journal.filter(col("batch_cutoff") == time_literal(cutoff))
    path = _write_named_feed(
        feed_content.build_history_entries(batch), HISTORY_FEED, cutoff, out_dir
    )
    records = read_feed(spark, path, HISTORY_FEED)
    matches = records.filter(feed_content.is_credited_to(wallet_no, tran_type))
    value_date = parse_timestamp(col("value_date")).alias("value_date")
    return matches.select("credit_wallet_no", "tran_type", value_date, "credit_value")


def feed_rewrite(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2017, 8, 1),
    last_day: date = date(2017, 8, 31),
    ledger_dir: str | None = None,
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Archive the history feeds, then rewrite a date range, excluding deactivated transactions.

    Returns the record count and total amount of each feed in the resulting archive.
    """
    out_dir = out_dir or new_temp_path(spark, "history")
    tables = Tables(spark, data_dir, ledger_dir, journal_dir)
    history.archive_history(tables.journal, out_dir)
    history.reissue_history(tables.journal, tables.ledger, out_dir, first_day, last_day)
    return history.summarize_archive(spark, out_dir)


def resend_missing_operations(
    spark: SparkSession,
    data_dir: str,
    *,
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write supplementary feeds for journal messages that were never delivered intact."""
    tables = Tables(spark, data_dir, journal_dir=journal_dir)
    operations = parse_operations(tables.files)
    undelivered = materialize(
        feed_content.find_undelivered_messages(tables.journal, operations)
    )
    history.write_resend_feeds(undelivered, out_dir or new_temp_path(spark, "resend"))
    return feed_content.with_history_feed_name(undelivered).select(
        "feed_name", *OPERATION_COLUMNS
    )


def reversal_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.CUTOFF,
    ledger_dir: str | None = None,
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a feed of reversals for transactions that were deactivated after export."""
    tables = Tables(spark, data_dir, ledger_dir, journal_dir)
    reversals = materialize(feed_content.build_reversals(tables.journal, tables.ledger))
    _write_named_feed(
        feed_content.build_history_entries(reversals), HISTORY_FEED, cutoff, out_dir
    )
    return reversals


def sl_fare_adjustment(
    spark: SparkSession,
    data_dir: str,
    *,
    tariff: Tariff = defaults.TARIFF,
    cutoff: datetime = defaults.CUTOFF,
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write a feed of adjustments for SL rides whose exported fare differs from the tariff."""
    tables = Tables(spark, data_dir, journal_dir=journal_dir)
    adjustments = materialize(
        build_fare_adjustments(tables.journal, tables.wallets, tariff)
    )
    _write_named_feed(
        feed_content.build_history_entries(adjustments), HISTORY_FEED, cutoff, out_dir
    )
    return adjustments


def feed_delivery(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Publish the archived documents as files and return a delivery receipt built from them.

    Delivery stops after the older half of the archive, then resumes and writes only missing files.
    """
    files = Tables(spark, data_dir).files
    target_dir = out_dir or new_temp_path(spark, "delivery")
    if median_ts := files.select(percentile_approx("received_at", 0.5)).first()[0]:
        history.deliver_backlog(
            files.filter(col("received_at") <= time_literal(median_ts)), target_dir
        )
    return history.deliver_backlog(files, target_dir).drop("written")


def _deliver_all_but_history(
    spark: SparkSession, source: str, target: str, layout: FeedLayout
) -> None:
    if layout is HISTORY_FEED:
        raise ConnectionError(
            "rehearsed failure: the receiver went away after the wallet feed"
        )
    deliver_feed(spark, source, target, layout)


def _write_named_feed(
    entries: DataFrame, layout: FeedLayout, cutoff: datetime, out_dir: str | None
) -> str:
    path = f"{out_dir or new_temp_path(entries.sparkSession, 'feeds')}/{feed_name_for_cutoff(layout, cutoff)}"
    write_feed(entries, path, layout)
    return path


def _cast_to_table_schema(records: DataFrame, table_name: str) -> DataFrame:
    casts = (
        f"CAST({column} AS {data_type})"
        for column, data_type in TABLE_SCHEMAS[table_name].items()
    )
    return records.selectExpr("feed_name", *casts)

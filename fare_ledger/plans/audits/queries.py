"""Queries for pre-export validation and post-delivery audits."""

from pyspark.sql import DataFrame, SparkSession

from fare_ledger.jobs import corrections
from fare_ledger.operators import deliveries, export_checks, ledger_checks
from fare_ledger.operators.joins import flag_presence
from fare_ledger.operators.messages import journaled_ids
from fare_ledger.operators.records import parse_operations
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import Tables
from fare_ledger.workspace import new_temp_path


def export_precheck(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Quarantine ledger rows that fail export validation, and count the failures per rule."""
    store = Store(spark, out_dir or new_temp_path(spark, "precheck"))
    tables = Tables(spark, data_dir)
    invalid = ledger_checks.failing_rows(
        tables.ledger, tables.wallets, tables.tran_types
    )
    invalid = flag_presence(invalid, journaled_ids(tables.journal), ["id"], "journaled")
    quarantined = store.snapshot("quarantine", invalid)
    return ledger_checks.count_failures_per_rule(tables.ledger, quarantined)


def daily_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare ledger, journal and feed control totals per day and transaction type."""
    tables = Tables(spark, data_dir)
    operations = parse_operations(tables.files)
    return export_checks.compute_control_totals(
        tables.ledger, tables.journal, operations
    )


def journal_feed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field-level differences between the export journal and the feeds."""
    tables = Tables(spark, data_dir)
    return export_checks.find_value_differences(
        tables.journal, parse_operations(tables.files)
    )


def journal_repair(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write a journal deduplicated by document, backfilling missing documents from the feeds."""
    tables = Tables(spark, data_dir)
    store = Store(spark, out_dir or new_temp_path(spark, "journal"))
    return corrections.repair_journal(tables.journal, tables.files, store)


def export_calendar_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's export ran, was journaled and was delivered."""
    tables = Tables(spark, data_dir)
    return export_checks.build_export_calendar(
        tables.runs, tables.journal, tables.files
    )


def rolled_back_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations delivered by failed runs, and report whether they were resent."""
    tables = Tables(spark, data_dir)
    return deliveries.find_failed_run_uploads(tables.files, tables.runs, tables.journal)


def feed_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between each batch's history and its wallet and client feeds."""
    tables = Tables(spark, data_dir)
    return export_checks.find_dangling_messages(
        tables.journal, tables.wallets, tables.holders
    )


def sl_fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each batch's SL rides were exported at the fare configured for their run."""
    tables = Tables(spark, data_dir)
    return export_checks.audit_fares(tables.journal, tables.wallets, tables.runs)

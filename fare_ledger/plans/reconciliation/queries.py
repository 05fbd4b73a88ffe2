"""Queries that reconcile delivered feeds against the ledger."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, when

from fare_ledger.functions.wallets import (
    CARD_LAYOUTS,
    RIDE_TYPE,
    CardLayouts,
    decode_card,
    ean_fault,
)
from fare_ledger.jobs import loads, open_items
from fare_ledger.jobs.findings import store_findings
from fare_ledger.operators import accounts, matching, reconciliation
from fare_ledger.operators.joins import prune_to_batch_keys
from fare_ledger.operators.records import validate_records, parse_operations
from fare_ledger.plans import defaults
from fare_ledger.sources.documents import read_documents
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import Tables, read_feed_files
from fare_ledger.workspace import new_temp_path


def reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds_dir: str | None = None,
    files_like: str | None = None,
    debit_type: str = RIDE_TYPE,
    card_rule: str | CardLayouts = "register",
    strict: bool = False,
    ledger_dir: str | None = None,
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return a sorted report of delivered operations that have no matching ledger row.

    Files are read from the archive, or from ``feeds_dir`` if set, and optionally filtered by name
    with the SQL LIKE pattern ``files_like``. Invalid files and bad records are logged and stored
    under ``out_dir``; with ``strict`` they fail the query. ``debit_type`` is the transaction type
    whose card is on the debit side. ``card_rule`` is ``register`` to look up cards in the wallets
    table, or ``layouts`` (or a custom layout mapping) to decode them from wallet numbers.
    ``ledger_dir`` and ``journal_dir`` point to stores that override the corresponding input tables.
    """
    tables = Tables(spark, data_dir, ledger_dir, journal_dir)
    report_inputs = _find_discrepancies(
        tables, feeds_dir, files_like, debit_type, card_rule, strict, out_dir
    )
    return reconciliation.build_sorted_report(*report_inputs)


def unmatched_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds_dir: str | None = None,
    files_like: str | None = None,
    debit_type: str = RIDE_TYPE,
    card_rule: str | CardLayouts = "register",
    strict: bool = False,
    ledger_dir: str | None = None,
    journal_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Return counts and totals of the :func:`reconcile` report by file and transaction type."""
    tables = Tables(spark, data_dir, ledger_dir, journal_dir)
    report_inputs = _find_discrepancies(
        tables, feeds_dir, files_like, debit_type, card_rule, strict, out_dir
    )
    return reconciliation.summarize_report(*report_inputs)


def operation_ledger_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operation's ledger join keys and its journal and ledger match counts."""
    tables = Tables(spark, data_dir)
    return matching.add_match_counts(
        load_keyed_operations(tables), tables.ledger, tables.journal
    )


def unmatched_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each unmatched operation has no matching ledger row."""
    tables = Tables(spark, data_dir)
    return reconciliation.explain_unmatched(
        load_keyed_operations(tables), tables.ledger
    )


def unmatched_nearest_ledger_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each unmatched operation, find the ledger row nearest in time for the same card."""
    tables = Tables(spark, data_dir)
    return reconciliation.find_nearest_ledger_rows(
        load_keyed_operations(tables), tables.ledger
    )


def unmatched_pairing(
    spark: SparkSession, data_dir: str, *, tolerance_seconds: int = 300
) -> DataFrame:
    """Pair unmatched operations one-to-one with unmatched ledger rows for the same card."""
    tables = Tables(spark, data_dir)
    return reconciliation.pair_unmatched(
        load_keyed_operations(tables), tables.ledger, tolerance_seconds
    )


def reconcile_open_items(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = defaults.RUN_TIME.date(),
    out_dir: str | None = None,
) -> DataFrame:
    """Track discrepancies and the late-arriving rows that cleared them, in monthly increments."""
    tables = Tables(spark, data_dir)
    files = read_feed_files(spark, data_dir, splits_per_core=12)
    ledger, wallets = tables.ledger, tables.wallets
    store = Store(spark, out_dir or new_temp_path(spark, "open-items"))
    arrival_times = files.select("received_at").union(ledger.select("loaded_at"))
    for _, end in loads.monthly_increments(arrival_times, "received_at"):
        open_items.update_register(files, ledger, wallets, store, end)
    return open_items.read_register(store, today)


def ledger_not_delivered(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = defaults.LAST_EXPORTED_CUTOFF,
) -> DataFrame:
    """Reconcile in reverse: find ledger rows due for export that have no delivered operation."""
    tables = Tables(spark, data_dir)
    operations = load_keyed_operations(tables)
    return reconciliation.find_undelivered_rows(
        tables.ledger, operations, tables.journal, cutoff
    )


def amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions whose delivered amounts do not sum to the ledger amount."""
    tables = Tables(spark, data_dir)
    operations = parse_operations(tables.files)
    return reconciliation.find_amount_mismatches(
        operations, tables.ledger, tables.wallets
    )


def unresolved_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List wallet numbers in the feeds that do not resolve to a card, with the reason."""
    tables = Tables(spark, data_dir)
    operations = parse_operations(tables.files)
    return accounts.find_unresolved_wallets(
        operations, tables.wallets, tables.merchants
    )


def wallet_number_decode(
    spark: SparkSession, data_dir: str, *, layouts: CardLayouts = CARD_LAYOUTS
) -> DataFrame:
    """Decode each operation's card number from its EAN-13 wallet number, without a lookup table.

    ``status`` is ``decoded``, the EAN validation error, or ``unknown_layout`` for a valid number
    that is not known to embed a card number, such as a serial number.
    """
    operations = parse_operations(Tables(spark, data_dir).files)
    decode_status = when(isnull("card_num"), "unknown_layout").otherwise("decoded")
    status = coalesce(ean_fault(col("card_wallet_no")), decode_status)
    return matching.with_ledger_keys(
        operations, partial(decode_card, layouts=layouts)
    ).select(
        "file_name",
        "position",
        "doc_no",
        "card_wallet_no",
        "card_num",
        status.alias("status"),
    )


def load_keyed_operations(tables: Tables) -> DataFrame:
    """Load the archived operations with their ledger join keys."""
    return matching.with_ledger_keys(parse_operations(tables.files), tables.wallets)


def _build_card_mapping(
    tables: Tables, card_rule: str | CardLayouts
) -> matching.CardMapping:
    if card_rule == "register":
        return tables.wallets
    if card_rule == "layouts":
        return decode_card
    if isinstance(card_rule, str):
        raise ValueError(
            f"expected the card rule 'register' or 'layouts', got {card_rule!r}"
        )
    return partial(decode_card, layouts=card_rule)


def _find_discrepancies(
    tables: Tables,
    feeds_dir: str | None,
    files_like: str | None,
    debit_type: str,
    card_rule: str | CardLayouts,
    strict: bool,
    out_dir: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Return the unmatched operations and the candidate journal rows to join them with."""
    store = Store(
        tables.spark, out_dir or new_temp_path(tables.spark, "reconciliation")
    )
    card_mapping = _build_card_mapping(tables, card_rule)
    files = read_documents(tables.spark, feeds_dir) if feeds_dir else tables.files
    if files_like is not None:
        files = files.filter(col("file_name").like(files_like))
        if files.isEmpty():
            raise ValueError(
                f"no file is named like {files_like!r}, so nothing was reconciled"
            )
    validated = validate_records(files)
    is_batch = bool(feeds_dir) or files_like is not None
    if (ledger_keys := tables.ledger_keys) is not None:
        findings = reconciliation.get_findings_bucketed(
            validated, ledger_keys, card_mapping, debit_type
        )
    elif is_batch:
        findings = reconciliation.get_batch_findings(
            validated, tables.ledger, card_mapping, debit_type
        )
    else:
        findings = reconciliation.findings(
            validated, tables.ledger, card_mapping, debit_type
        )
    unmatched = store_findings(findings, store, strict)
    journal = tables.journal
    return unmatched, (
        prune_to_batch_keys(journal, unmatched, "doc_no") if is_batch else journal
    )

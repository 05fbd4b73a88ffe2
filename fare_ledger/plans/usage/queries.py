"""Queries that analyze rides, wallets and cardholders."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from fare_ledger.operators import accounts, rides
from fare_ledger.plans import defaults
from fare_ledger.sources.tables import Tables


def repeated_taps(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = 60
) -> DataFrame:
    """Find bursts of rides charged seconds apart to the same card by the same carrier."""
    return rides.find_tap_bursts(Tables(spark, data_dir).ledger, gap_seconds)


def sl_card_peak_use(
    spark: SparkSession, data_dir: str, *, fare: Decimal = defaults.FARE
) -> DataFrame:
    """Find each SL card's peak seven-day window to identify date ranges for deactivation."""
    tables = Tables(spark, data_dir)
    return rides.compute_peak_usage(
        rides.get_flat_fare_rides(tables.ledger, tables.wallets), fare
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, per carrier, the ledger ingestion delays that make rides miss their daily batch."""
    tables = Tables(spark, data_dir)
    return rides.compute_arrival_delays(tables.ledger, tables.merchants)


def carrier_settlement(
    spark: SparkSession, data_dir: str, *, fare: Decimal = defaults.FARE
) -> DataFrame:
    """Compute monthly settlement per carrier with subtotals, pricing SL rides at the flat fare."""
    tables = Tables(spark, data_dir)
    return rides.compute_settlement(
        tables.ledger, tables.wallets, tables.merchants, fare
    )


def wallet_daily_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily exported credits, debits and running balance for each wallet."""
    return accounts.build_daily_statement(Tables(spark, data_dir).journal)


def voided_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace funds from deactivated credits through subsequent card-to-card transfers."""
    tables = Tables(spark, data_dir)
    return accounts.trace_voided_funds(tables.ledger, tables.wallets)


def duplicate_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cardholders who would appear in the client feed under multiple IDs."""
    return accounts.resolve_person_ids(Tables(spark, data_dir).holders)

"""Queries based on sketches, sampling and machine learning models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fare_ledger.functions.times import time_literal
from fare_ledger.models import card_usage, linkage, ride_forecast, transaction_type
from fare_ledger.models.deactivation_risk import (
    add_risk_features,
    score_risk,
    train_risk_model,
)
from fare_ledger.operators import sketches
from fare_ledger.operators.joins import flag_presence
from fare_ledger.operators.records import parse_operations
from fare_ledger.operators.rides import get_flat_fare_rides
from fare_ledger.plans import defaults
from fare_ledger.plans.reconciliation.queries import load_keyed_operations
from fare_ledger.sources.store import Store
from fare_ledger.sources.tables import Tables
from fare_ledger.workspace import new_temp_path


def approx_active_cards(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save daily sketches of active cards, and estimate daily, monthly and overall counts."""
    store = Store(spark, out_dir or new_temp_path(spark, "active-cards"))
    daily_sketches = sketches.build_daily_card_sketches(Tables(spark, data_dir).ledger)
    return sketches.active_cards(store.snapshot("daily_sketches", daily_sketches))


def approx_export_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the transaction-to-arrival delay, per transaction type."""
    return sketches.estimate_delay_percentiles(
        parse_operations(Tables(spark, data_dir).files)
    )


def approx_busiest_wallets(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent wallets in exported messages without counting every wallet."""
    return sketches.estimate_busiest_wallets(Tables(spark, data_dir).journal, share)


def approx_unmatched_screen(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of the ledger's keys, and return the operations that it rules out.

    The filter and its size (``words``) are stored in ``out_dir`` for reuse with later feeds.
    """
    tables = Tables(spark, data_dir)
    num_words = sketches.bloom_filter_num_words(tables.ledger.count())
    store = Store(spark, out_dir or new_temp_path(spark, "screen"))
    bloom = sketches.ledger_filter(tables.ledger, num_words)
    bloom = store.snapshot("ledger_filter", bloom, words=num_words)
    unmatched = sketches.find_definitely_unmatched(
        load_keyed_operations(tables), bloom, num_words
    )
    return unmatched.select(
        "file_name", "position", "doc_no", "value_date", "credit_value"
    )


def audit_sample(
    spark: SparkSession, data_dir: str, *, size: int = 25, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of operations for manual review, stratified by month and type."""
    return sketches.stratified_sample(
        parse_operations(Tables(spark, data_dir).files), size, seed
    )


def deactivation_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = defaults.TRAINING_END,
    out_dir: str | None = None,
) -> DataFrame:
    """Train and save a deactivation risk model, then score rows from ``training_end`` onward."""
    out_dir = out_dir or new_temp_path(spark, "risk")
    tables = Tables(spark, data_dir)
    is_training = col("date_of") < time_literal(training_end)
    training_data = add_risk_features(tables.ledger.filter(is_training), tables.wallets)
    model = train_risk_model(training_data, f"{out_dir}/model")
    return score_risk(
        model, add_risk_features(tables.ledger.filter(~is_training), tables.wallets)
    )


def missing_type_prediction(
    spark: SparkSession,
    data_dir: str,
    *,
    training_end: datetime = defaults.TRAINING_END,
) -> DataFrame:
    """Predict the transaction type for rows where it is null or unknown.

    Held-out rows with a known type also get predictions, so the model can be evaluated.
    """
    tables = Tables(spark, data_dir)
    ledger = flag_presence(
        tables.ledger, tables.tran_types, ["tran_type"], "type_known"
    )
    features = transaction_type.add_type_features(ledger, tables.merchants)
    before_split = col("date_of").isNotNull() & (
        col("date_of") < time_literal(training_end)
    )
    is_training = col("type_known") & before_split
    model = transaction_type.train_type_model(features.filter(is_training))
    return transaction_type.predict_types(model, features.filter(~is_training))


def ride_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2017, 4, 24),
    last_day: date = date(2017, 8, 13),
    days_ahead: int = 14,
) -> DataFrame:
    """Forecast each carrier's daily rides after the training period, alongside the actuals."""
    tables = Tables(spark, data_dir)
    ledger = tables.ledger
    merchants = tables.merchants
    return ride_forecast.forecast_rides(
        ledger, merchants, first_day, last_day, days_ahead
    )


def card_usage_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4
) -> DataFrame:
    """Cluster cards by ride times, as a baseline for assessing card usage."""
    return card_usage.cluster_cards_by_usage(Tables(spark, data_dir).ledger, segments)


def card_misuse_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 6.0,
    pooled_card: str = defaults.POOLED_CARD,
    with_taps: bool = False,
) -> DataFrame:
    """Rank weekly SL card usage by anomaly score to identify deactivation candidates.

    ``with_taps`` includes rides from ``sl_taps``, which are logged by validators but never posted
    to the ledger.
    """
    tables = Tables(spark, data_dir)
    rides = get_flat_fare_rides(tables.ledger, tables.wallets)
    if with_taps:
        taps = tables.taps.dropna(subset=["card_num", "date_of"]).withColumnRenamed(
            "tap_id", "id"
        )
        rides = rides.unionByName(taps, allowMissingColumns=True)
    return card_usage.score_card_misuse(rides, threshold, [pooled_card])


def learned_ledger_linkage(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    labelled_operations: int = 10_000,
    out_dir: str | None = None,
) -> DataFrame:
    """Link unmatched operations to their most likely ledger rows, tolerating errors in any key.

    The model is trained on at most ``labelled_operations`` matched operations and scores all
    unmatched operations.
    """
    model_path = f"{out_dir or new_temp_path(spark, 'linkage')}/model"
    tables = Tables(spark, data_dir)
    keyed = load_keyed_operations(tables)
    return linkage.link_unmatched(
        keyed, tables.ledger, model_path, threshold, labelled_operations
    )

"""Predict which ledger rows are likely to be deactivated, so they can be reviewed before export."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, expr, lag

from fare_ledger.functions.times import DAY, seconds_between
from fare_ledger.functions.wallets import FLAT_FARE_SERIES, card_side_wallet
from fare_ledger.models.banded import (
    cross_features,
    fit_logistic_regression,
    magnitude_band,
    positive_probability,
)
from fare_ledger.operators.joins import flag_presence, lookup_join

FEATURES = ["card_kind", "repetition", "days_late"]

_REPEAT_SECONDS = 90

# A card that averages more rows than this per active day is treated as pooled (shared by riders).
_POOLED_ROWS_PER_DAY = 6


def add_risk_features(ledger: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return the dated ledger rows with :data:`FEATURES` added. No feature uses the label ``d``.

    The features capture whether the wallet is flat-fare or unregistered, whether the card is
    pooled, whether the row repeats a recent tap, and how late it was loaded. Deactivations are
    rare, so more granular features would mostly fit noise.
    """
    df = ledger.filter("date_of IS NOT NULL")
    tap_keys = ["card_num", "credit_wallet_no", "date_of"]
    day = expr("date(date_of)")
    daily_window = Window.partitionBy("card_num", "credit_wallet_no", day).orderBy(
        "date_of"
    )
    gap_seconds = seconds_between(lag("date_of").over(daily_window), col("date_of"))
    taps = (
        df.select(*tap_keys)
        .distinct()
        .withColumn("repeated", gap_seconds <= _REPEAT_SECONDS)
    )
    pooled_cards = (
        df.groupBy("card_num")
        .agg((count("*") / count_distinct(day)).alias("rows_per_day"))
        .filter(col("rows_per_day") > _POOLED_ROWS_PER_DAY)
    )
    wallet_types = wallets.select(
        "wallet_no", col("series").eqNullSafe(FLAT_FARE_SERIES).alias("flat")
    )
    df = lookup_join(
        df.withColumn("wallet_no", card_side_wallet()), wallet_types, ["wallet_no"]
    )
    df = flag_presence(df, pooled_cards, ["card_num"], "pooled")
    days_late = seconds_between(col("date_of"), col("loaded_at")) / DAY
    return lookup_join(df, taps.filter("repeated"), tap_keys).select(
        *ledger.columns,
        cross_features(col("flat"), col("pooled")).alias("card_kind"),
        cross_features(col("repeated"), col("pooled")).alias("repetition"),
        cross_features(magnitude_band(days_late, base=4.0)).alias("days_late"),
    )


def train_risk_model(features_df: DataFrame, path: str) -> PipelineModel:
    """Train on the rows where ``d`` is 0 or 1, and save the model for ``PipelineModel.load``."""
    examples = features_df.filter("d IN (0, 1)").withColumnRenamed("d", "label")
    return fit_logistic_regression(examples, FEATURES, penalty=1e-4, path=path)


def score_risk(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict each row's deactivation probability as ``risk``."""
    risk = positive_probability().alias("risk")
    return model.transform(features_df).select("id", "date_of", "card_num", "d", risk)

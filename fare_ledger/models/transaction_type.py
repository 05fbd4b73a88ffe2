"""Predict a transaction's type, which determines whether its card is on the debit or credit side."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr

from fare_ledger.functions.times import seconds_between
from fare_ledger.models.banded import (
    aggregate_example_weights,
    cross_features,
    magnitude_band,
    build_feature_hasher,
)
from fare_ledger.operators.joins import lookup_join

FEATURES = ["route", "route_and_delay", "paying_merchant", "amount_shape"]


def add_type_features(ledger: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES` columns, derived from the payer, payee, amount and load delay."""
    enriched = ledger
    for side in ("debit", "credit"):
        merchant_kinds = merchants.selectExpr(
            f"wallet_no AS {side}_wallet_no",
            f"coalesce(merchant_kind, 'merchant') AS {side}_kind",
        )
        kind = expr(f"coalesce({side}_kind, nvl2({side}_wallet_no, 'card', 'none'))")
        enriched = lookup_join(
            enriched, merchant_kinds, [f"{side}_wallet_no"]
        ).withColumn(f"{side}_kind", kind)
    route = col("debit_kind"), col("credit_kind")
    load_delay = seconds_between(col("date_of"), col("loaded_at"))
    amount_roundness = expr("int(credit_value % 1 = 0) + int(credit_value % 10 = 0)")
    return enriched.select(
        *ledger.columns,
        cross_features(*route).alias("route"),
        cross_features(*route, magnitude_band(load_delay)).alias("route_and_delay"),
        cross_features(expr("IF(debit_kind = 'card', NULL, debit_wallet_no)")).alias(
            "paying_merchant"
        ),
        cross_features(amount_roundness, magnitude_band(col("credit_value"))).alias(
            "amount_shape"
        ),
    )


def train_type_model(training_df: DataFrame) -> PipelineModel:
    """Train a naive Bayes classifier for ``tran_type``. The input must have reliable labels."""
    weighted_examples = aggregate_example_weights(training_df, *FEATURES, "tran_type")
    label_indexer = StringIndexer(inputCol="tran_type", outputCol="label").fit(
        weighted_examples
    )
    if not label_indexer.labels:
        raise ValueError("there are no rows of a known type to learn from")
    stages = [
        build_feature_hasher(FEATURES),
        NaiveBayes(weightCol="weight", smoothing=0.001),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_type",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(label_indexer.transform(weighted_examples))


def predict_types(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Predict the most likely type for each row, with its probability as ``confidence``."""
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    predictions = model.transform(features_df)
    return predictions.select(
        "id", "date_of", "tran_type", "predicted_type", confidence
    )

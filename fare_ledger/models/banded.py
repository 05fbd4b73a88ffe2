"""Helpers for fitting classifiers on banded (bucketed) features."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, floor, log, struct, when

from fare_ledger.workspace import materialize

_NUM_HASHED_FEATURES = 1 << 12


def magnitude_band(value: Column, base: float = 3.0) -> Column:
    """Bucket a value by order of magnitude. Values below 1 fall into band -1."""
    return when(value < 1, -1).otherwise(floor(log(base, value)))


def cross_features(*bands: Column) -> Column:
    """Cross the bands into one categorical feature, treating null as a regular value."""
    return struct(*bands).cast("string")


def build_feature_hasher(feature_cols: Sequence[str]) -> FeatureHasher:
    """Build a categorical encoder that needs no fitting and handles unseen categories."""
    return FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )


def aggregate_example_weights(examples: DataFrame, *columns: str) -> DataFrame:
    """Count examples per group as ``weight``, sort within partitions, and materialize."""
    counts = examples.groupBy(*columns).agg(count("*").alias("weight"))
    return materialize(counts.sortWithinPartitions(*columns))


def fit_logistic_regression(
    examples: DataFrame, feature_cols: Sequence[str], penalty: float, path: str
) -> PipelineModel:
    """Fit a logistic regression of the 0/1 ``label`` on categorical features and save to ``path``.

    One featureless example per label is added, so fitting succeeds even if a label is absent.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).selectExpr("int(id) AS label")
    examples = examples.unionByName(prior, allowMissingColumns=True)
    regression = LogisticRegression(
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    )
    pipeline = Pipeline(stages=[build_feature_hasher(feature_cols), regression])
    pipeline.fit(aggregate_example_weights(examples, *feature_cols, "label")).save(path)
    # Reload the model to drop its training summary, which cannot always be serialized to tasks.
    return PipelineModel.load(path)


def positive_probability() -> Column:
    """Return the probability of label 1 from a :func:`fit_logistic_regression` model's output."""
    return vector_to_array("probability")[1]

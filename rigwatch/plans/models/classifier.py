"""Logistic regression over categorical features of unbounded cardinality."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rigwatch.functions.rates import sum_or_zero
from rigwatch.workspace import eager_checkpoint

_HASH_BUCKETS = 2**15
_MAX_ITERATIONS = 30

# A Gaussian prior on each category's log-odds shrinks the coefficients of rare categories towards zero.
_PRIOR_VARIANCE = 0.25


@dataclass(frozen=True)
class Classifier:
    """Binary classifier that predicts a label's probability from categorical features.

    Features are hashed, so the model has a fixed size, scoring needs no join, and null or unseen
    values need no special handling. If the training data lacks either class, ``model`` is ``None``
    and every row is scored with ``base_rate``.
    """

    features: Mapping[str, Column]
    base_rate: float
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls, df: DataFrame, label: Column, features: Mapping[str, Column]
    ) -> "Classifier":
        """Fit the model, aggregating identical examples into weighted rows so the optimiser never rescans the events."""
        examples = eager_checkpoint(
            df.groupBy(
                *_to_categorical(features), label.cast("double").alias("label")
            ).agg(F.count("*").alias("weight"))
        )
        total, positives = examples.agg(
            sum_or_zero("weight"), sum_or_zero(F.col("weight") * F.col("label"))
        ).first()
        base_rate = (positives + 1) / (total + 2)
        if positives in (0, total):
            return cls(features, base_rate, None)
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (_PRIOR_VARIANCE * total),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        return cls(
            features, base_rate, estimator.fit(_hash_features(examples, features))
        )

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability as ``output_col``."""
        if self.model is None:
            return df.withColumn(output_col, F.lit(self.base_rate))
        scored = self.model.transform(
            _hash_features(
                df.select("*", *_to_categorical(self.features)), self.features
            )
        )
        return scored.select(
            *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
        )


def log_bucket(seconds_col: str) -> Column:
    """Bucket a duration on a log scale, with two buckets per doubling."""
    return F.when(F.col(seconds_col) > 0, F.floor(F.log2(F.col(seconds_col) + 1) * 2))


def _to_categorical(features: Mapping[str, Column]) -> list[Column]:
    return [
        feature.cast("string").alias(f"_{name}") for name, feature in features.items()
    ]


def _hash_features(df: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    input_cols = [f"_{name}" for name in features]
    return FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=input_cols, outputCol="features"
    ).transform(df)

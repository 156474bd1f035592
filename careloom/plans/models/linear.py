"""Regression models trained with Spark ML and scored with native column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, exp, lit, stddev_pop

# Round weights to this precision to remove floating-point noise from parallel summation order.
SIGNIFICANT_DIGITS = 6


@dataclass(frozen=True)
class LinearModel:
    """Fitted model coefficients, small enough to log or store and cheap to apply at scale."""

    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        """Return the linear regression prediction."""
        return sum(
            (col(name) * w for name, w in self.weights.items()), lit(self.intercept)
        )

    def probability(self) -> Column:
        """Return the probability predicted by logistic regression."""
        return 1 / (1 + exp(-self.value()))


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit a logistic regression to a boolean label using non-null, roughly unit-scale features.

    If the training data is empty or has only one class, the model predicts the smoothed base
    rate. ``train_df`` is scanned several times, so materialize it first.
    """
    labelled_df = train_df.withColumn("label", col(label_col).cast("double"))
    stats, non_constant_cols = _compute_training_stats(labelled_df, feature_cols)
    if not stats.spread or not non_constant_cols:
        positives = stats.examples * (stats.mean or 0)
        return LinearModel(
            _round_significant(
                math.log((positives + 1) / (stats.examples - positives + 1))
            ),
            {},
        )
    return _fit_glm(
        labelled_df, non_constant_cols, family="binomial", ridge=1 / stats.examples
    )


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, shrinkage: float
) -> LinearModel:
    """Fit a ridge regression, or predict the label mean if the label or all features are constant.

    ``shrinkage`` is the L2 penalty on standardised weights, in units of one training example.
    """
    labelled_df = train_df.withColumn("label", col(label_col).cast("double"))
    stats, non_constant_cols = _compute_training_stats(labelled_df, feature_cols)
    if not stats.spread or not non_constant_cols:
        return LinearModel(_round_significant(stats.mean or 0.0), {})
    ridge = shrinkage * stats.spread / stats.examples
    return _fit_glm(labelled_df, non_constant_cols, family="gaussian", ridge=ridge)


def _compute_training_stats(
    labelled_df: DataFrame, feature_cols: Sequence[str]
) -> tuple[Row, list[str]]:
    """Return the label count, mean and standard deviation, and the non-constant feature names."""
    stats = labelled_df.agg(
        count("*").alias("examples"),
        avg("label").alias("mean"),
        stddev_pop("label").alias("spread"),
        array(*(F.min(name) < F.max(name) for name in feature_cols)).alias("varies"),
    ).first()
    return stats, [name for name, varies in zip(feature_cols, stats.varies) if varies]


def _fit_glm(
    labelled_df: DataFrame, feature_cols: list[str], family: str, ridge: float
) -> LinearModel:
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    assembled_df = (
        assembler.transform(labelled_df).select("features", "label").persist()
    )
    try:
        model = GeneralizedLinearRegression(family=family, regParam=ridge).fit(
            assembled_df
        )
    finally:
        assembled_df.unpersist()
    weights = dict(zip(feature_cols, map(_round_significant, model.coefficients)))
    return LinearModel(_round_significant(model.intercept), weights)


def _round_significant(value: float) -> float:
    return round(float(f"{value:.{SIGNIFICANT_DIGITS}g}"), 9)

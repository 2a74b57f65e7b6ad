"""Linear model training that falls back to a constant prediction when there is too little data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carelake.session import cached

_MAX_ITERATIONS = 30
_TOLERANCE = 1e-4


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    output_column: str,
    reg_param: float = 0.01,
) -> DataFrame:
    """Fit a ridge logistic regression of the boolean `label` on `features` and add probabilities to `scoring_df`."""
    with cached(_select_training_columns(train_df)) as examples:
        label_stats = _summarize_labels(examples)
        if label_stats.least == label_stats.greatest:
            return scoring_df.withColumn(
                output_column,
                F.lit(0.5 if label_stats.mean is None else label_stats.mean),
            )
        model = LogisticRegression(
            regParam=reg_param, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        ).fit(examples)
    probability = 1 / (1 + F.exp(-F.col("score")))
    return _with_linear_score(scoring_df, model.coefficients, model.intercept).select(
        *scoring_df.columns, probability.alias(output_column)
    )


def predict_value(
    train_df: DataFrame,
    scoring_df: DataFrame,
    output_column: str,
    bounds: tuple[float, float],
    reg_param: float = 0.05,
) -> DataFrame:
    """Fit a ridge regression of `label` on `features` and add predictions, clipped to `bounds`, to `scoring_df`."""
    low, high = map(float, bounds)
    with cached(_select_training_columns(train_df)) as examples:
        label_stats = _summarize_labels(examples)
        if label_stats.least == label_stats.greatest:
            return scoring_df.withColumn(
                output_column,
                F.lit(
                    (low + high) / 2 if label_stats.mean is None else label_stats.mean
                ),
            )
        regression = LinearRegression(
            solver="l-bfgs", regParam=reg_param, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        model = regression.fit(examples)
    clipped = F.least(F.greatest("score", F.lit(low)), F.lit(high))
    return _with_linear_score(scoring_df, model.coefficients, model.intercept).select(
        *scoring_df.columns, clipped.alias(output_column)
    )


def _with_linear_score(
    df: DataFrame, coefficients: Vector, intercept: float
) -> DataFrame:
    """Add the linear `score`, sending only the coefficients to the executors.

    A fitted classifier's `transform` serialises its training summary, which references the session.
    The session is no longer serialisable once any of its jobs has observed metrics.
    """
    scaler = ElementwiseProduct(
        scalingVec=coefficients.toArray(), inputCol="features", outputCol="terms"
    )
    terms = F.unwrap_udt("terms")["values"]
    return scaler.transform(df).withColumn(
        "score", F.aggregate(terms, F.lit(intercept), lambda acc, x: acc + x)
    )


def _select_training_columns(train_df: DataFrame) -> DataFrame:
    return train_df.select("features", F.col("label").cast("double"))


def _summarize_labels(examples: DataFrame) -> Row:
    return examples.agg(
        F.min("label").alias("least"),
        F.max("label").alias("greatest"),
        F.avg("label").alias("mean"),
    ).first()

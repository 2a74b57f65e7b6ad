"""Star rating prediction from review text."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import RATING_RANGE, REPORTING_PERIOD
from carelake.functions.numbers import null_if_out_of_range
from carelake.functions.text import words
from carelake.models.training import predict_value
from carelake.plans.gold import open_star

RECENT_SINCE = REPORTING_PERIOD.months()[-2].start

_NUM_HASH_FEATURES = 1 << 15


def predict_ratings(reviews: DataFrame, cutoff: date = RECENT_SINCE) -> DataFrame:
    """Train on reviews with valid ratings before `cutoff`, and return a `predicted_rating` for each review since.

    Term frequencies cover all words and are L1-normalized, so long reviews do not get more extreme ratings
    than short ones. Feature hashing avoids collecting a vocabulary, and unseen words carry no weight.
    """
    tokenized = reviews.dropna(subset=["review_text"]).select(
        "review_id",
        "review_date",
        null_if_out_of_range("rating", RATING_RANGE).alias("rating"),
        words("review_text").alias("words"),
    )
    term_counts = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=_NUM_HASH_FEATURES
    ).transform(tokenized)
    examples = Normalizer(inputCol="counts", outputCol="features", p=1.0).transform(
        term_counts
    )

    is_recent = F.col("review_date") >= cutoff
    train_df = examples.filter(
        ~is_recent & F.col("rating").isNotNull()
    ).withColumnRenamed("rating", "label")
    scored = predict_value(
        train_df, examples.filter(is_recent), "predicted_rating", RATING_RANGE
    )
    return scored.select("review_id", "review_date", "rating", "predicted_rating")


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent review's rating from its text, for use when the rating is missing or contradicts the text."""
    return predict_ratings(open_star(spark, data_dir).distinct_rows("fact_review"))

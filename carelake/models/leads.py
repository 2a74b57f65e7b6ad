"""Conversion scoring for sales leads."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import REPORTING_PERIOD
from carelake.functions.text import strip_lower
from carelake.models.training import predict_probability
from carelake.plans.gold import open_star

RECENT_SINCE = REPORTING_PERIOD.months()[-2].start

# Leads are scored two weeks after creation. Using later milestones would cause target leakage.
EARLY_TOUR_DAYS = 14
_NUM_HASH_FEATURES = 1 << 10


def score_leads(leads: DataFrame, cutoff: date = RECENT_SINCE) -> DataFrame:
    """Train on won and lost leads created before `cutoff`, and predict `win_probability` for leads created since.

    Communities and channels use feature hashing, so no vocabulary is collected and unseen values need no handling.
    """
    days_to_tour = F.datediff("tour_date", "created_date")
    toured_early = days_to_tour.between(0, EARLY_TOUR_DAYS)
    predictors = {
        "place": F.col("community_id"),
        "channel": strip_lower(F.col("lead_source")),
        "toured_early": F.when(toured_early, 1.0).otherwise(0.0),
        "tour_wait": F.when(toured_early, days_to_tour / EARLY_TOUR_DAYS).otherwise(
            0.0
        ),
    }
    is_won = F.when(F.col("status") == "Won", True).when(
        F.col("status") == "Lost", False
    )
    hasher = FeatureHasher(
        inputCols=list(predictors), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    examples = hasher.transform(leads.withColumns({**predictors, "won": is_won}))

    is_recent = F.col("created_date") >= cutoff
    train_df = examples.filter(~is_recent & F.col("won").isNotNull()).withColumnRenamed(
        "won", "label"
    )
    scored = predict_probability(
        train_df, examples.filter(is_recent), "win_probability"
    )
    return scored.select(
        "lead_id", "community_id", "created_date", "won", "win_probability"
    )


def lead_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion probability and actual outcome, if known, for each lead from the last two months."""
    return score_leads(open_star(spark, data_dir).distinct_rows("fact_lead"))

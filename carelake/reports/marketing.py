"""Sales lead and public review reports. Leads and reviews exported more than once are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import CALENDAR, LOW_RATING_RANGE, RATING_RANGE, Period
from carelake.functions.dates import month_start, months_apart, within
from carelake.functions.numbers import null_if_out_of_range
from carelake.operators.ranking import with_median
from carelake.plans.gold import open_star


def compute_lead_funnel(leads: DataFrame, period: Period = CALENDAR) -> DataFrame:
    """Summarize stages, conversion time and lost reasons of leads created in `period`, by community and source."""
    keys = ["community_id", "lead_source"]
    stages = ["leads", "toured", "deposited", "won", "lost"]
    is_won = F.col("status") == "Won"
    is_lost = F.col("status") == "Lost"
    days_to_move_in = F.datediff("move_in_date", "created_date")
    # Pre-aggregate by days to move-in and lost reason so the counts, median and mode share one input.
    outcomes = (
        leads.filter(within("created_date", period))
        .groupBy(
            *keys,
            F.when(is_won & (days_to_move_in >= 0), days_to_move_in).alias("days"),
            F.when(is_lost, F.col("lost_reason")).alias("reason"),
        )
        .agg(
            F.count("*").alias("leads"),
            F.count("tour_date").alias("toured"),
            F.count("deposit_date").alias("deposited"),
            F.count_if(is_won).alias("won"),
            F.count_if(is_lost).alias("lost"),
        )
    )
    reason_sort_key = F.when(
        F.col("reason").isNotNull(), F.struct(-F.col("leads"), "reason")
    )
    return (
        with_median(outcomes, keys, "days", "leads", "median")
        .groupBy(*keys)
        .agg(
            *(F.sum(stage).alias(stage) for stage in stages),
            F.try_divide(F.sum("won"), F.sum("won") + F.sum("lost")).alias("win_rate"),
            F.max("median").alias("median_days_to_move_in"),
            F.min(reason_sort_key)["reason"].alias("top_lost_reason"),
        )
    )


def summarize_reviews(reviews: DataFrame, period: Period = CALENDAR) -> DataFrame:
    """Summarize ratings, their three-month rolling average and response metrics by community and month."""
    rating = null_if_out_of_range("rating", RATING_RANGE)
    response_days = F.datediff("responded_at", "review_date")
    monthly_stats = (
        reviews.filter(
            F.col("community_id").isNotNull() & within("review_date", period)
        )
        .groupBy("community_id", month_start("review_date").alias("month_start"))
        .agg(
            F.count("*").alias("reviews"),
            F.sum(rating).alias("stars"),
            F.count(rating).alias("rated"),
            F.count("responded_at").alias("answered"),
            F.avg(F.when(response_days >= 0, response_days)).alias("avg_response_days"),
            F.count_if(
                F.col("responded_at").isNull() & rating.between(*LOW_RATING_RANGE)
            ).alias("unanswered_low"),
        )
    )
    month_number = months_apart(F.lit(period.start), "month_start")
    rolling_window = (
        Window.partitionBy("community_id").orderBy(month_number).rangeBetween(-2, 0)
    )
    return monthly_stats.select(
        "community_id",
        "month_start",
        "reviews",
        F.try_divide("stars", "rated").alias("avg_rating"),
        F.try_divide(
            F.sum("stars").over(rolling_window), F.sum("rated").over(rolling_window)
        ).alias("avg_rating_3m"),
        (F.col("answered") / F.col("reviews")).alias("response_rate"),
        "avg_response_days",
        "unanswered_low",
    )


def lead_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales funnel by community and lead source, with time to move-in and the top lost reason."""
    return compute_lead_funnel(open_star(spark, data_dir).distinct_rows("fact_lead"))


def review_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each community's monthly ratings, rating trend and review response metrics."""
    return summarize_reviews(open_star(spark, data_dir).distinct_rows("fact_review"))

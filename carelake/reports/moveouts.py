"""Reports on the reasons for and timing of resident move-outs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import REPORTING_PERIOD, SEVERE_RANGE, Period
from carelake.functions.dates import within
from carelake.functions.numbers import percentage
from carelake.operators.ranking import top_per_group
from carelake.operators.timelines import trailing_sums
from carelake.plans.gold import open_star
from carelake.plans.incremental import open_current_leases
from carelake.semantic import measures
from carelake.semantic.selection import Selection


def rank_reasons(leases: DataFrame, top_n: int = 3) -> DataFrame:
    """Rank each community's `top_n` move-out reasons, with their percentage of lease rows that have a move-out."""
    reason_counts = (
        leases.dropna(subset=["community_id", "move_out_date"])
        .groupBy("community_id", "move_out_reason")
        .agg(F.count("*").alias("move_out_count"))
        .withColumn(
            "total_moveouts",
            F.sum("move_out_count").over(Window.partitionBy("community_id")),
        )
    )
    order_by = [F.desc("move_out_count"), F.asc_nulls_last("move_out_reason")]
    return top_per_group(
        reason_counts, ["community_id"], order_by, top_n, "reason_rank"
    ).select(
        "community_id",
        "reason_rank",
        "move_out_reason",
        "move_out_count",
        "total_moveouts",
        percentage("move_out_count", "total_moveouts").alias("pct_of_moveouts"),
    )


def summarize_pre_moveout_incidents(
    leases: DataFrame, incidents: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Count ended leases with incidents in their last `lookback_days` days, by community and move-out reason."""
    daily_counts = incidents.groupBy("resident_id", "incident_date").agg(
        F.count("*").alias("incidents"),
        F.count_if(F.col("severity").between(*SEVERE_RANGE)).alias("severe"),
    )
    ended = leases.dropna(subset=["move_out_date"]).select(
        "lease_id", "resident_id", "community_id", "move_out_date", "move_out_reason"
    )
    lease_incidents = trailing_sums(
        ended,
        daily_counts,
        "resident_id",
        "move_out_date",
        "incident_date",
        lookback_days,
    )
    totals = lease_incidents.groupBy("community_id", "move_out_reason").agg(
        F.count("*").alias("move_outs"),
        F.count_if(F.col("incidents") > 0).alias("with_incident"),
        F.count_if(F.col("severe") > 0).alias("with_severe_incident"),
        F.sum("incidents").alias("incident_count"),
    )
    return totals.withColumn(
        "incident_share", F.col("with_incident") / F.col("move_outs")
    )


def compute_survival_curve(
    leases: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute each community's Kaplan-Meier curve for leases starting in `period`, right-censored at its end."""
    started = leases.filter(
        F.col("community_id").isNotNull() & within("move_in_date", period)
    )
    stay_days = F.datediff(F.least("move_out_date", F.lit(period.end)), "move_in_date")
    durations = started.groupBy("community_id", stay_days.alias("stay_days")).agg(
        F.count("*").alias("leases"),
        F.count_if(F.col("move_out_date") <= period.end).alias("move_outs"),
    )
    community_window = Window.partitionBy("community_id")
    survival = F.product(1 - F.col("move_outs") / F.col("at_risk")).over(
        community_window.orderBy("stay_days")
    )
    return (
        durations.filter(F.col("stay_days") >= 0)
        .withColumn(
            "at_risk",
            F.sum("leases").over(community_window.orderBy(F.desc("stay_days"))),
        )
        .filter(F.col("move_outs") > 0)
        .select(
            "community_id",
            "stay_days",
            "at_risk",
            "move_outs",
            survival.alias("survival"),
        )
    )


def top_moveout_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each community's three most frequent move-out reasons. Lease exports are not deduplicated."""
    leases = open_star(spark, data_dir).columns(
        "fact_lease", "community_id", "move_out_date", "move_out_reason"
    )
    return rank_reasons(leases).orderBy("community_id", "reason_rank")


def trailing_moveout_rate(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Report each community's ratio of trailing 90-day move-outs to average residents at each month end."""
    star = open_star(spark, data_dir)
    return measures.moveout_rate(
        star, ["community_id", "month_start"], Selection(period=period)
    )


def incidents_before_moveout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident frequency in the last 30 days of a stay, by community and move-out reason."""
    incidents = open_star(spark, data_dir).distinct_rows("fact_incident")
    return summarize_pre_moveout_incidents(
        open_current_leases(spark, data_dir), incidents
    )


def length_of_stay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of new leases still active by days since move-in, treating ongoing stays as censored."""
    return compute_survival_curve(open_current_leases(spark, data_dir))

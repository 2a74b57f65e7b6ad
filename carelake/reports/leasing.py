"""Rent, revenue and unit utilization reports. `leases` always holds the current record of each lease."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import REPORTING_PERIOD, Period
from carelake.functions.dates import overlap_days_in_month, month_start, months_of
from carelake.operators.ranking import top_per_group
from carelake.operators.timelines import (
    asof_join,
    count_overlaps,
    build_validity_periods,
)
from carelake.plans.gold import open_star
from carelake.plans.incremental import open_current_leases


def get_daily_list_rents(units: DataFrame) -> DataFrame:
    """Return the maximum list rent for each unit and snapshot date."""
    rents = units.groupBy("unit_id", "snapshot_date").agg(
        F.max("monthly_rent").alias("monthly_rent")
    )
    return rents.dropna()


def build_rent_history(units: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each unit's list rent. Missing months do not close a version."""
    periods = build_validity_periods(
        get_daily_list_rents(units), "unit_id", "snapshot_date", "monthly_rent"
    )
    return periods.withColumnRenamed("entries", "snapshots")


def compute_prorated_revenue(
    leases: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute rent revenue by community and month, prorating each lease's rate by the days it covers."""
    lease_months = (
        leases.dropna(subset=["move_in_date"])
        .withColumn("month_start", F.explode(months_of(period)))
        .withColumn(
            "days",
            overlap_days_in_month("move_in_date", "move_out_date", "month_start"),
        )
        .filter(F.col("days") > 0)
    )
    return lease_months.groupBy("community_id", "month_start").agg(
        F.count("*").alias("active_leases"),
        F.sum("days").alias("lease_days"),
        F.count_if(F.col("monthly_rate").isNull()).alias("unpriced_leases"),
        F.sum(
            F.col("monthly_rate")
            * F.col("days")
            / F.dayofmonth(F.last_day("month_start"))
        ).alias("revenue"),
    )


def compare_rates_to_list_rents(leases: DataFrame, units: DataFrame) -> DataFrame:
    """Compare lease rates to unit list rents as of move-in, by community and move-in month."""
    priced_leases = leases.filter(F.col("monthly_rate") > 0).select(
        "lease_id", "unit_id", "community_id", "move_in_date", "monthly_rate"
    )
    rents = get_daily_list_rents(units).filter(F.col("monthly_rent") > 0)
    joined = asof_join(
        priced_leases, rents, "unit_id", "move_in_date", "snapshot_date"
    ).dropna(subset=["monthly_rent"])
    totals = joined.groupBy(
        "community_id", month_start("move_in_date").alias("month_start")
    ).agg(
        F.count("*").alias("leases"),
        F.count_if(F.col("monthly_rate") < F.col("monthly_rent")).alias(
            "discounted_leases"
        ),
        F.sum("monthly_rate").alias("total_rate"),
        F.sum("monthly_rent").alias("total_list_rent"),
    )
    return totals.withColumn(
        "rate_to_list", F.col("total_rate") / F.col("total_list_rent")
    )


def find_next_leases(leases: DataFrame) -> DataFrame:
    """For each ended lease, find the first other lease on the same unit starting on or after the move-out."""
    unit_leases = leases.dropna(subset=["unit_id"])
    started = unit_leases.dropna(subset=["move_in_date"])
    # A lease cannot be its own successor, so keep each day's first move-in plus the next one as a fallback.
    move_ins = top_per_group(
        started, ["unit_id", "move_in_date"], ["lease_id"], 2, "rank"
    )
    lease = F.struct("lease_id", "move_in_date", "monthly_rate")
    fallback_lease = F.lead(lease).over(
        Window.partitionBy("unit_id").orderBy("move_in_date", "rank")
    )
    candidates = (
        move_ins.withColumn(
            "offer", F.struct(lease.alias("first"), fallback_lease.alias("second"))
        )
        .filter(F.col("rank") == 1)
        .select("unit_id", "move_in_date", "offer")
    )
    ended = unit_leases.dropna(subset=["move_out_date"]).select(
        "lease_id", "unit_id", "move_out_date", "monthly_rate"
    )
    is_self_match = F.col("offer.first.lease_id") == F.col("lease_id")
    successor = F.when(is_self_match, F.col("offer.second")).otherwise(
        F.col("offer.first")
    )
    return asof_join(
        ended, candidates, "unit_id", "move_out_date", "move_in_date", forward=True
    ).select(
        "lease_id",
        "unit_id",
        "move_out_date",
        successor["lease_id"].alias("next_lease_id"),
        F.datediff(successor["move_in_date"], "move_out_date").alias("vacant_days"),
        (successor["monthly_rate"] - F.col("monthly_rate")).alias("rate_change"),
    )


def find_overlapping_leases(leases: DataFrame) -> DataFrame:
    """Find leases that overlap others on the same unit by at least one day, with their overlap counts."""
    has_duration = F.col("move_out_date").isNull() | (
        F.col("move_out_date") > F.col("move_in_date")
    )
    intervals = (
        leases.dropna(subset=["unit_id", "move_in_date"])
        .filter(has_duration)
        .select("lease_id", "unit_id", "move_in_date", "move_out_date")
    )
    overlap_counts = count_overlaps(
        intervals, "unit_id", "move_in_date", "move_out_date", "overlapping_leases"
    )
    return overlap_counts.filter(F.col("overlapping_leases") > 0)


def unit_rent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report list rent history with validity dates, derived from monthly unit snapshots."""
    return build_rent_history(
        open_star(spark, data_dir).with_repeats("fact_unit_snapshot")
    )


def lease_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rent revenue from the exported leases by community and month, prorated by day."""
    return compute_prorated_revenue(open_current_leases(spark, data_dir))


def lease_rate_vs_list_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discounts on new leases relative to the unit's list rent at move-in."""
    units = open_star(spark, data_dir).with_repeats("fact_unit_snapshot")
    return compare_rates_to_list_rents(open_current_leases(spark, data_dir), units)


def unit_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the vacant days and rate change between each move-out and the unit's next lease."""
    return find_next_leases(open_current_leases(spark, data_dir))


def unit_double_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overlapping leases on the same unit, which help explain occupancy above 100%."""
    return find_overlapping_leases(open_current_leases(spark, data_dir))

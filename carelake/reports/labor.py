"""Labor hours, cost and staffing reports.

Shifts are the largest fact table and are skewed toward one agency employee ID. Every report therefore
pre-aggregates them to a grain bounded by the calendar before processing each employee or community.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import CALENDAR, CARE_ROLES, REPORTING_PERIOD, Period
from carelake.functions.dates import (
    days_of,
    month_start,
    months_apart,
    months_of,
    within,
)
from carelake.functions.numbers import sum_where
from carelake.functions.places import community_bit, region_of
from carelake.operators.frames import full_outer_join_all
from carelake.plans.gold import open_star
from carelake.plans.layout import Layer
from carelake.reports.census import build_monthly_stays

FULL_WEEK_HOURS = 40
COST_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Floating-point sums of hours such as 8.1 and 7.9 can slightly exceed 40.
_HOURS_TOLERANCE = 1e-9


def compute_cost_subtotals(star: Layer, period: Period = CALENDAR) -> DataFrame:
    """Aggregate monthly shifts, employees, hours and cost by role, with community, region and overall totals."""
    shifts = star.columns(
        "fact_shift",
        "shift_date",
        "community_id",
        "role",
        "employee_id",
        "hours_worked",
        "labor_cost",
    )
    employee_months = (
        shifts.filter(F.col("community_id").isNotNull() & within("shift_date", period))
        .groupBy(
            month_start("shift_date").alias("month_start"),
            "community_id",
            "role",
            "employee_id",
        )
        .agg(*build_shift_aggregates())
        .withColumn("region", region_of(F.col("community_id")))
    )
    keys = ["month_start", "region", "community_id", "role"]
    grain = F.get(
        F.lit(["role", "community", "region", "total"]), F.bit_count(F.grouping_id())
    )
    subtotals = employee_months.groupingSets(
        [keys, keys[:3], keys[:2], keys[:1]], *keys
    ).agg(
        grain.alias("grain"),
        F.count_distinct("employee_id").alias("employees"),
        *(
            F.sum(name).alias(name)
            for name in ("shifts", "unpriced_shifts", "total_hours", "labor_cost")
        ),
    )
    return subtotals.select(
        "month_start",
        "grain",
        *keys[1:],
        "shifts",
        "unpriced_shifts",
        "employees",
        "total_hours",
        "labor_cost",
    )


def build_shift_aggregates() -> list[Column]:
    """Return the additive aggregate expressions for shifts."""
    return [
        F.count("*").alias("shifts"),
        F.count_if(F.col("labor_cost").isNull()).alias("unpriced_shifts"),
        F.sum("hours_worked").alias("total_hours"),
        F.sum("labor_cost").alias("labor_cost"),
    ]


def compute_staffing_intensity(star: Layer) -> DataFrame:
    """Compute care hours and labor cost per resident-day for each community and month with residents."""
    keys = ["community_id", "month_start"]
    shifts = star.columns(
        "fact_shift",
        "community_id",
        month_start("shift_date").alias("month_start"),
        F.when(F.col("role").isin(*CARE_ROLES), F.col("hours_worked")).alias(
            "care_hours"
        ),
        "labor_cost",
    )
    labor = shifts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("care_hours", "labor_cost"))
    )
    resident_days = (
        build_monthly_stays(star)
        .groupBy(*keys)
        .agg(F.sum("days").alias("resident_days"))
    )
    joined = (
        full_outer_join_all([resident_days, labor], keys)
        .dropna(subset=["resident_days"])
        .fillna(0.0)
    )
    return joined.withColumns(
        {
            "care_hours_per_day": F.col("care_hours") / F.col("resident_days"),
            "cost_per_day": F.col("labor_cost") / F.col("resident_days"),
        }
    )


def find_overtime_weeks(shifts: DataFrame, limit: float = FULL_WEEK_HOURS) -> DataFrame:
    """Find employee-weeks (Monday to Sunday) above `limit` hours and the date the limit was first exceeded."""
    worked_shifts = (
        shifts.dropna(subset=["employee_id", "shift_date"])
        .filter(F.col("hours_worked") > 0)
        .select(
            "employee_id",
            "hours_worked",
            F.trunc("shift_date", "week").alias("week_start"),
            F.weekday("shift_date").alias("weekday"),
            community_bit(F.col("community_id")).alias("place"),
        )
    )
    # Compute seven cumulative sums in one aggregation to avoid a window over each employee's shifts.
    weekday = F.col("weekday")
    weekly_totals = worked_shifts.groupBy("employee_id", "week_start").agg(
        F.array(*(sum_where(weekday <= day, "hours_worked") for day in range(7))).alias(
            "hours_so_far"
        ),
        F.sum("hours_worked").alias("total_hours"),
        F.bit_or(F.call_function("shiftleft", F.lit(1), weekday)).alias("days"),
        F.bit_or("place").alias("places"),
    )
    threshold = limit + _HOURS_TOLERANCE
    days_within_limit = F.size(
        F.filter("hours_so_far", lambda hours: hours <= threshold)
    )
    return weekly_totals.filter(F.col("total_hours") > threshold).select(
        "employee_id",
        "week_start",
        "total_hours",
        (F.col("total_hours") - limit).alias("overtime_hours"),
        F.date_add("week_start", days_within_limit).alias("first_overtime_date"),
        F.bit_count("days").cast("long").alias("days_worked"),
        F.zeroifnull(F.bit_count("places")).cast("long").alias("communities"),
    )


def find_consecutive_workdays(shifts: DataFrame, min_days: int = 7) -> DataFrame:
    """Find each employee's streaks of at least `min_days` consecutive days worked, across all communities."""
    employee_days = shifts.groupBy("employee_id", "shift_date").agg(
        F.max("hours_worked").alias("longest")
    )
    row_number = F.row_number().over(
        Window.partitionBy("employee_id").orderBy("shift_date")
    )
    streaks = (
        employee_days.dropna()
        .filter(F.col("longest") > 0)
        .withColumn("run", F.date_sub("shift_date", row_number))
        .groupBy("employee_id", "run")
        .agg(
            F.min("shift_date").alias("first_day"),
            F.max("shift_date").alias("last_day"),
            F.count("*").alias("days"),
        )
    )
    return streaks.filter(F.col("days") >= min_days).drop("run")


def find_rn_coverage_gaps(star: Layer, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Find each community's date ranges without a registered nurse (RN), with practical nurse (LPN) hours in each."""
    role = F.col("role")
    has_hours = F.col("hours_worked") > 0
    covered_day = F.when((role == "RN") & has_hours, F.col("shift_date")).alias("day")
    uncovered_days = (
        star.with_repeats("fact_shift")
        .dropna(subset=["community_id"])
        .select("community_id", covered_day)
        .distinct()
        .groupBy("community_id")
        .agg(
            F.array_except(
                days_of(period),
                F.collect_list(F.when(within("day", period), F.col("day"))),
            ).alias("days")
        )
        .select("community_id", F.posexplode("days").alias("position", "shift_date"))
    )
    daily_lpn_hours = (
        star.columns("fact_shift", "community_id", "role", "shift_date", "hours_worked")
        .filter(role == "LPN")
        .groupBy("community_id", "shift_date")
        .agg(sum_where(has_hours, "hours_worked").alias("lpn_hours"))
    )
    # Gaps and islands: the date minus its position is constant across consecutive uncovered days.
    gaps = uncovered_days.join(
        daily_lpn_hours, ["community_id", "shift_date"], "left"
    ).groupBy("community_id", F.date_sub("shift_date", "position").alias("run"))
    return gaps.agg(
        F.min("shift_date").alias("gap_start"),
        F.max("shift_date").alias("gap_end"),
        F.count("*").cast("int").alias("gap_days"),
        F.zeroifnull(F.sum("lpn_hours")).alias("lpn_hours"),
    ).drop("run")


def compute_cohort_retention(
    shifts: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly employee retention, with cohorts defined by the month and community of the first shift."""
    day = F.when(within("shift_date", period), F.col("shift_date"))
    monthly_activity = (
        shifts.dropna(subset=["employee_id", "community_id"])
        .select("employee_id", "community_id", day.alias("day"))
        .groupBy("employee_id", "community_id", month_start("day").alias("month"))
        .agg(F.min("day").alias("first_day"))
        .dropna(subset=["first_day"])
    )
    employees = monthly_activity.groupBy("employee_id").agg(
        F.min(F.struct("first_day", "community_id", "month")).alias("first"),
        F.collect_set("month").alias("months"),
    )
    employee_months = (
        employees.select(
            "first.community_id", F.col("first.month").alias("cohort_month"), "months"
        )
        .withColumn("month", F.explode(months_of(period)))
        .withColumn("months_since", months_apart("cohort_month", "month"))
        .filter(F.col("months_since") >= 0)
    )
    cohorts = employee_months.groupBy(
        "community_id", "cohort_month", "months_since"
    ).agg(
        F.count("*").alias("cohort_size"),
        F.count_if(F.array_contains("months", F.col("month"))).alias(
            "active_employees"
        ),
    )
    return cohorts.withColumn(
        "retention", F.col("active_employees") / F.col("cohort_size")
    )


def compute_cost_quantiles(shifts: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate quantiles of non-null shift costs by community and role."""
    cost_stats = shifts.groupBy("community_id", "role").agg(
        F.count("labor_cost").alias("shifts"),
        F.min("labor_cost").alias("min_cost"),
        F.max("labor_cost").alias("max_cost"),
        F.percentile_approx(
            "labor_cost", list(COST_QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("estimates"),
    )
    quantile_columns = {
        name: F.col("estimates")[index] for index, name in enumerate(COST_QUANTILES)
    }
    return (
        cost_stats.filter(F.col("shifts") > 0)
        .withColumns(quantile_columns)
        .drop("estimates")
    )


def labor_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly hours and labor cost by region, community and role, with subtotals."""
    return compute_cost_subtotals(open_star(spark, data_dir))


def labor_per_resident_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report care hours and labor cost per resident-day by community and month."""
    return compute_staffing_intensity(open_star(spark, data_dir))


def overtime_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employee-weeks above 40 hours across all communities, using deduplicated shifts."""
    return find_overtime_weeks(open_star(spark, data_dir).distinct_rows("fact_shift"))


def work_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report employee streaks of seven or more consecutive workdays, which risk fatigue and premium pay."""
    return find_consecutive_workdays(
        open_star(spark, data_dir).with_repeats("fact_shift")
    )


def nurse_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges in which a community had no registered nurse on any shift."""
    return find_rn_coverage_gaps(open_star(spark, data_dir))


def staff_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly staff retention by cohort (the month and community of the first shift)."""
    return compute_cohort_retention(
        open_star(spark, data_dir).with_repeats("fact_shift")
    )


def approx_shift_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate shift cost percentiles by community and role."""
    return compute_cost_quantiles(
        open_star(spark, data_dir).columns(
            "fact_shift", "community_id", "role", "labor_cost"
        )
    )

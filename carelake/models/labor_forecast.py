"""Daily labor hours forecasting by community."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import REPORTING_PERIOD, Period
from carelake.functions.dates import days_of, within
from carelake.plans.gold import open_star

# Half-life of the exponential weights used to estimate the level.
HALF_LIFE_DAYS = 28
# A community's weekly seasonality is noisy, so it is shrunk toward the portfolio-wide pattern.
OWN_PATTERN_WEIGHT = 0.5


def aggregate_daily_hours(
    shifts: DataFrame, period: Period, forecast_start: date
) -> DataFrame:
    """Return zero-filled daily hours over `period` for each community with a shift before `forecast_start`."""
    daily = shifts.groupBy("community_id", "shift_date").agg(
        F.sum("hours_worked").alias("hours")
    )
    hours_by_date = F.map_from_entries(F.collect_list(F.struct("shift_date", "hours")))
    return (
        daily.filter(F.col("community_id").isNotNull() & within("shift_date", period))
        .groupBy("community_id")
        .agg(hours_by_date.alias("series"), F.min("shift_date").alias("first_day"))
        .filter(F.col("first_day") < forecast_start)
        .withColumn("shift_date", F.explode(days_of(period)))
        .withColumn(
            "actual_hours", F.zeroifnull(F.try_element_at("series", "shift_date"))
        )
        .select("community_id", "shift_date", "actual_hours")
    )


def forecast_hours(shifts: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Forecast the last month of `period` from the preceding days, and return forecast and actual hours.

    The forecast is a weekday factor times an exponentially weighted level. The shifts are read once,
    and the model is then fitted on one row per community and day.
    """
    forecast_start = period.months()[-1].start
    is_past = F.col("shift_date") < forecast_start
    past_hours = F.when(is_past, F.col("actual_hours"))
    by_community = Window.partitionBy("community_id")
    by_weekday = Window.partitionBy("weekday")
    daily = aggregate_daily_hours(shifts, period, forecast_start).withColumns(
        {
            "weekday": F.weekday("shift_date"),
            "usual_hours": F.avg(past_hours).over(by_community),
        }
    )

    unpooled = F.try_divide(
        F.avg(past_hours).over(Window.partitionBy("community_id", "weekday")),
        "usual_hours",
    )
    pooled = F.coalesce(
        F.try_divide(
            F.avg(past_hours).over(by_weekday), F.avg("usual_hours").over(by_weekday)
        ),
        F.lit(1.0),
    )
    weekday_factor = (
        OWN_PATTERN_WEIGHT * F.coalesce(unpooled, pooled)
        + (1 - OWN_PATTERN_WEIGHT) * pooled
    )

    decay = F.when(
        is_past,
        F.pow(0.5, F.datediff(F.lit(forecast_start), "shift_date") / HALF_LIFE_DAYS),
    )
    level = F.try_divide(
        F.sum(decay * past_hours).over(by_community),
        F.sum(decay * F.col("factor")).over(by_community),
    )
    forecast = F.greatest(level * F.col("factor"), F.lit(0.0))
    return (
        daily.withColumn("factor", weekday_factor)
        .select(
            "community_id",
            "shift_date",
            "actual_hours",
            forecast.alias("forecast_hours"),
        )
        .filter(~is_past)
    )


def labor_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each community's forecast and actual daily labor hours for the last month."""
    shifts = open_star(spark, data_dir).columns(
        "fact_shift", "community_id", "shift_date", "hours_worked"
    )
    return forecast_hours(shifts)

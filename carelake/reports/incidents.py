"""Incident reports by resident care level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import CARE_HISTORY
from carelake.functions.dates import overlap_days_in_month, month_start
from carelake.functions.numbers import percentage, sum_where
from carelake.operators.frames import union_all
from carelake.operators.timelines import asof_join
from carelake.plans.gold import open_star
from carelake.plans.layout import Layer
from carelake.plans.silver import open_silver
from carelake.reports.care import build_care_level_periods, get_monthly_care_levels


def compute_monthly_incident_rates(star: Layer) -> DataFrame:
    """Compute incidents per 100 resident-days by community, care level and month.

    An incident counts once per snapshot row matching its resident, community and month, under that row's
    care level. Both sides are pre-aggregated and their counts multiplied to avoid a many-to-many join.
    """
    join_keys = ["resident_id", "community_id", "month_start"]
    snapshots = star.columns(
        "fact_resident_month",
        "resident_id",
        "community_id",
        "care_level",
        F.col("snapshot_date").alias("month_start"),
    )
    incidents = star.columns(
        "fact_incident",
        "resident_id",
        "community_id",
        month_start("incident_date").alias("month_start"),
    )
    is_in_house = (F.col("admit_date") <= F.last_day("month_start")) & (
        F.col("discharge_date").isNull()
        | (F.col("discharge_date") >= F.col("month_start"))
    )
    resident_months = (
        snapshots.groupBy(*join_keys, "care_level")
        .agg(F.count("*").alias("rows"))
        .join(
            incidents.groupBy(*join_keys).agg(F.count("*").alias("incidents")),
            join_keys,
            "left",
        )
        .join(
            star.table("dim_resident").select(
                "resident_id", "admit_date", "discharge_date"
            ),
            "resident_id",
        )
        .withColumn("pairs", F.col("rows") * F.col("incidents"))
        .withColumn(
            "days",
            F.when(
                is_in_house,
                overlap_days_in_month("admit_date", "discharge_date", "month_start"),
            ),
        )
    )
    totals = resident_months.groupBy("community_id", "care_level", "month_start").agg(
        sum_where(F.col("care_level").isNotNull(), "pairs").alias("incident_count"),
        F.sum("days").alias("resident_days"),
    )
    return totals.filter(F.col("resident_days").isNotNull()).withColumn(
        "incidents_per_100_resident_days", percentage("incident_count", "resident_days")
    )


def with_care_level(
    incidents: DataFrame, history: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Add the care level as of each incident date from the change history, falling back to that month's snapshot."""
    history_levels = build_care_level_periods(history).select(
        "resident_id",
        F.col("valid_from").alias("since"),
        F.struct("care_level", "valid_from").alias("period"),
    )
    snapshot_levels = get_monthly_care_levels(snapshots).select(
        "resident_id",
        F.col("snapshot_date").alias("since"),
        F.struct("care_level", "snapshot_date").alias("month"),
    )
    enriched_incidents = asof_join(
        incidents,
        union_all([history_levels, snapshot_levels]),
        "resident_id",
        "incident_date",
        "since",
    )
    level_from_history = F.col("period.care_level")
    level_from_snapshot = F.when(
        F.col("month.snapshot_date") == month_start("incident_date"),
        F.col("month.care_level"),
    )
    return enriched_incidents.select(
        *incidents.columns,
        F.coalesce(level_from_history, level_from_snapshot).alias("care_level"),
        F.when(level_from_history.isNotNull(), "history")
        .when(level_from_snapshot.isNotNull(), "snapshot")
        .alias("level_source"),
        F.col("period.valid_from").alias("level_since"),
    )


def incident_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resident-days and incidents per 100 resident-days by community, care level and month."""
    rates = compute_monthly_incident_rates(open_star(spark, data_dir))
    return rates.orderBy(
        *map(F.asc_nulls_last, ("month_start", "community_id", "care_level"))
    )


def incident_care_level_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every incident with the care level as of the incident date and the source of that level."""
    star = open_star(spark, data_dir)
    return with_care_level(
        star.columns(
            "fact_incident",
            "incident_id",
            "resident_id",
            "community_id",
            "incident_date",
        ),
        open_silver(spark, data_dir).with_repeats(CARE_HISTORY),
        star.with_repeats("fact_resident_month"),
    )

"""Scorecard combining all seven fact tables into one row per community and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import RATING_RANGE, REPORTING_PERIOD, Period
from carelake.functions.dates import month_start, months_of
from carelake.functions.numbers import null_if_out_of_range
from carelake.functions.places import region_of
from carelake.operators.frames import full_outer_join_all
from carelake.plans.gold import FACTS, open_star
from carelake.plans.layout import Layer

_KEYS = ("community_id", "month_start")
_COUNTS = ("occupied_residents", "total_units", "move_outs", "incidents", "leads")


def build_monthly_scorecard(
    star: Layer, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Build the scorecard, aggregating each fact table by community and month first to avoid join fan-out."""
    distinct_counts = {
        "fact_resident_month": F.count_distinct("resident_id").alias(
            "occupied_residents"
        ),
        "fact_unit_snapshot": F.count_distinct("unit_id").alias("total_units"),
        "fact_lease": F.count_distinct("resident_id").alias("move_outs"),
    }
    row_aggregates = {
        "fact_incident": ([], F.count("*").alias("incidents")),
        "fact_lead": ([], F.count("*").alias("leads")),
        "fact_shift": (["labor_cost"], F.sum("labor_cost").alias("labor_cost")),
        "fact_review": (
            ["rating"],
            F.avg(null_if_out_of_range("rating", RATING_RANGE)).alias("avg_rating"),
        ),
    }

    def aggregate_fact(name: str) -> DataFrame:
        month = month_start(FACTS[name].calendar_date).alias("month_start")
        if name in distinct_counts:
            return (
                star.with_repeats(name)
                .groupBy("community_id", month)
                .agg(distinct_counts[name])
            )
        input_columns, aggregate = row_aggregates[name]
        return (
            star.columns(name, "community_id", month, *input_columns)
            .groupBy(*_KEYS)
            .agg(aggregate)
        )

    # Every community in any fact table gets a row for each month of the period, even months with no data.
    metrics = full_outer_join_all([star.stack(FACTS, aggregate_fact)], _KEYS).dropna(
        subset=["community_id"]
    )
    map_entry = F.struct(
        "month_start",
        F.struct(*(name for name in metrics.columns if name not in _KEYS)),
    )
    is_in_period = F.array_contains(months_of(period), F.col("month_start"))
    metrics_by_month = F.map_from_entries(
        F.collect_list(F.when(is_in_period, map_entry))
    )
    scorecard = (
        metrics.groupBy("community_id")
        .agg(metrics_by_month.alias("by_month"))
        .withColumn("month_start", F.explode(months_of(period)))
        .withColumn("line", F.try_element_at("by_month", "month_start"))
        .select(*_KEYS, region_of(F.col("community_id")).alias("region"), "line.*")
        .fillna(0, subset=list(_COUNTS))
        .withColumn(
            "occupancy_ratio", F.try_divide("occupied_residents", "total_units")
        )
    )
    rank_window = Window.partitionBy("region", "month_start").orderBy(
        F.desc_nulls_last("occupancy_ratio")
    )
    return scorecard.select(
        "community_id",
        "region",
        "month_start",
        "occupied_residents",
        "total_units",
        "occupancy_ratio",
        "move_outs",
        "incidents",
        "leads",
        "labor_cost",
        "avg_rating",
        F.when(F.col("occupancy_ratio").isNotNull(), F.rank().over(rank_window)).alias(
            "occupancy_rank"
        ),
    )


def community_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly community metrics from all seven fact tables, ranked by occupancy within each region."""
    return build_monthly_scorecard(open_star(spark, data_dir))

"""Community occupancy reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import CARE_LEVELS, REPORTING_PERIOD, Period
from carelake.functions.dates import month_start
from carelake.functions.numbers import percentage
from carelake.functions.places import region_of
from carelake.functions.text import normalize_care_level
from carelake.operators.frames import full_outer_join_all
from carelake.plans.gold import open_star
from carelake.plans.layout import Layer
from carelake.semantic import measures
from carelake.semantic.selection import Selection


def get_occupancy_observations(residents: DataFrame, units: DataFrame) -> DataFrame:
    """Union batch or streaming resident and unit snapshots into occupancy observations, keeping duplicates."""

    def to_observations(snapshots: DataFrame, id_column: str) -> DataFrame:
        return snapshots.select(
            "community_id",
            F.col("snapshot_date").alias("month_start"),
            F.lit(id_column == "unit_id").alias("is_unit"),
            F.col(id_column).alias("id"),
        )

    return to_observations(residents, "resident_id").union(
        to_observations(units, "unit_id")
    )


def count_occupancy_observations(observations: DataFrame) -> DataFrame:
    """Count residents, units and unit listings by community and date. Expects deduplicated observations."""
    is_unit = F.col("is_unit")
    has_id = F.col("id").isNotNull()
    has_group_keys = (
        F.col("community_id").isNotNull() & F.col("month_start").isNotNull()
    )
    return observations.groupBy("community_id", "month_start").agg(
        F.count_if(~is_unit & has_id & has_group_keys).alias("occupied_residents"),
        F.count_if(is_unit & has_id).alias("total_units"),
        F.count_if(is_unit).alias("unit_listings"),
    )


def compute_occupancy_rates(counts: DataFrame) -> DataFrame:
    """Compute residents per 100 units, uncapped, for each community and date with unit listings."""
    counts_with_units = counts.filter(F.col("unit_listings") > 0).drop("unit_listings")
    return counts_with_units.withColumn(
        "occupancy_rate_pct", percentage("occupied_residents", "total_units")
    )


def compute_monthly_occupancy(star: Layer) -> DataFrame:
    """Compute each community's occupancy rate on each unit snapshot date."""
    observations = get_occupancy_observations(
        star.with_repeats("fact_resident_month"),
        star.with_repeats("fact_unit_snapshot"),
    )
    return compute_occupancy_rates(
        count_occupancy_observations(observations.distinct())
    )


def compute_occupancy_by_region_and_level(
    star: Layer, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compare distinct and average monthly residents by region and care level to the region's total units."""
    keys = ["region", "care_level"]
    selection = Selection(period=period)
    # Emit all three care levels for a region, even if it has no units and no resident at a canonical level.
    residents = (
        selection.apply(star)
        .with_repeats("fact_resident_month")
        .dropna(subset=["resident_id", "community_id"])
    )
    regions = residents.select(
        region_of(F.col("community_id")).alias("region")
    ).distinct()
    spine = regions.withColumn("care_level", F.explode(F.lit(list(CARE_LEVELS))))
    dfs = [
        spine,
        measures.occupancy(star, keys, selection),
        measures.avg_occupied_residents(star, keys, selection),
    ]
    return full_outer_join_all(dfs, keys).select(
        *keys,
        "occupied_residents",
        "avg_occupied_residents",
        "total_units",
        "occupancy_ratio",
    )


def compare_care_levels_to_unit_types(star: Layer) -> DataFrame:
    """Compare resident counts to units of the matching type by community, month and care level."""
    keys = ["community_id", "month_start", "care_level"]

    def count_distinct_ids(
        fact: str, level: Column, id_column: str, output_column: str
    ) -> DataFrame:
        df = star.with_repeats(fact).withColumns(
            {"care_level": level, "month_start": month_start("snapshot_date")}
        )
        return df.groupBy(*keys).agg(F.count_distinct(id_column).alias(output_column))

    residents = count_distinct_ids(
        "fact_resident_month", F.col("care_level"), "resident_id", "residents"
    )
    units = count_distinct_ids(
        "fact_unit_snapshot",
        normalize_care_level(F.col("unit_type")),
        "unit_id",
        "units",
    )
    counts = (
        full_outer_join_all([residents, units], keys)
        .dropna(subset=keys)
        .filter(F.col("care_level").isin(*CARE_LEVELS))
    )
    return counts.fillna(0).withColumns(
        {
            "spare_units": F.col("units") - F.col("residents"),
            "occupancy_rate_pct": percentage("residents", "units"),
        }
    )


def monthly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each community's monthly occupancy rate: distinct residents per 100 distinct units."""
    rates = compute_monthly_occupancy(open_star(spark, data_dir))
    return rates.orderBy(
        F.asc_nulls_last("month_start"), F.asc_nulls_last("community_id")
    )


def occupancy_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report community-months with more residents than units. Capping the rate would hide source data errors."""
    excess = F.col("occupied_residents") - F.col("total_units")
    return (
        compute_monthly_occupancy(open_star(spark, data_dir))
        .filter(excess > 0)
        .select(
            "community_id",
            "month_start",
            "occupied_residents",
            "total_units",
            excess.alias("excess_residents"),
            "occupancy_rate_pct",
        )
    )


def occupancy_by_care_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report occupancy by region and care level. The care level filters residents but not units."""
    return compute_occupancy_by_region_and_level(open_star(spark, data_dir))


def occupancy_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each community's monthly occupancy and its change from the previous calendar month."""
    return measures.occupancy_change(
        open_star(spark, data_dir), ["community_id", "month_start"]
    )


def occupancy_by_unit_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each community's unit mix compares to its residents' care levels."""
    return compare_care_levels_to_unit_types(open_star(spark, data_dir))

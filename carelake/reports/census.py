"""Resident census reports: daily counts, monthly roll-forwards and distinct counts over month ranges."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import COMMUNITY_IDS, REPORTING_PERIOD, RESIDENTS, Period
from carelake.functions.dates import overlap_days_in_month, within
from carelake.functions.numbers import distinct_sketch, sum_where
from carelake.functions.places import community_bit
from carelake.plans.cleaning import clean
from carelake.plans.gold import open_star
from carelake.plans.layout import Layer, open_bronze
from carelake.semantic.axes import scopes_of
from carelake.session import new_work_folder
from carelake.sources.tables import TableFolder, feed_schema


def build_monthly_stays(star: Layer) -> DataFrame:
    """Return the `first_day` in house and the number of `days` per resident, community and snapshot month.

    The admit date is inclusive and the discharge date is exclusive. Residents without an admit date are excluded.
    """
    snapshots = star.with_repeats("fact_resident_month").select(
        "resident_id", "community_id", "snapshot_date"
    )
    stay_dates = star.table("dim_resident").select(
        "resident_id", "admit_date", "discharge_date"
    )
    stays = (
        snapshots.distinct()
        .join(stay_dates, "resident_id")
        .dropna(subset=["community_id", "admit_date"])
    )
    return stays.select(
        "community_id",
        F.col("snapshot_date").alias("month_start"),
        F.greatest("admit_date", "snapshot_date").alias("first_day"),
        overlap_days_in_month("admit_date", "discharge_date", "snapshot_date").alias(
            "days"
        ),
        (F.col("admit_date") >= F.col("snapshot_date")).alias("is_admission"),
    ).filter(F.col("days") > 0)


def compute_daily_census(stays: DataFrame) -> DataFrame:
    """Count residents and admissions per community and day.

    Identical stays are aggregated before being exploded into days. A month has fewer than a thousand
    distinct stay patterns, so this avoids generating a row per resident and day.
    """
    stay_counts = stays.groupBy(
        "community_id", "first_day", "days", "is_admission"
    ).count()
    stay_days = stay_counts.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
    )
    return stay_days.groupBy(
        "community_id", F.date_add("first_day", "offset").alias("census_date")
    ).agg(
        F.sum("count").alias("residents"),
        sum_where(F.col("is_admission") & (F.col("offset") == 0), "count").alias(
            "admissions"
        ),
    )


def compute_census_roll_forward(snapshots: DataFrame) -> DataFrame:
    """Reconcile each community's resident count between consecutive monthly snapshots."""
    # Each snapshot is both the closing census of its own month and the opening census of the next.
    memberships = (
        snapshots.dropna(subset=["resident_id", "community_id"])
        .select(
            "resident_id",
            "snapshot_date",
            community_bit(F.col("community_id")).alias("place"),
        )
        .withColumn("months_on", F.explode(F.lit([0, 1])))
    )
    movements = (
        memberships.groupBy(
            "resident_id",
            F.add_months("snapshot_date", "months_on").alias("month_start"),
        )
        .agg(
            F.bit_or(F.col("place") * F.col("months_on")).alias("before"),
            F.bit_or(F.col("place") * (1 - F.col("months_on"))).alias("now"),
        )
        .groupBy("month_start", "before", "now")
        .count()
        .withColumn("community_id", F.explode(F.lit(list(COMMUNITY_IDS))))
        .withColumn("place", community_bit(F.col("community_id")))
    )
    was_present, is_present = (
        F.col(bitmask_column).bitwiseAND(F.col("place")) != 0
        for bitmask_column in ("before", "now")
    )
    is_inflow = is_present & ~was_present
    is_outflow = was_present & ~is_present
    flows = (
        movements.filter(was_present | is_present)
        .groupBy("community_id", "month_start")
        .agg(
            sum_where(was_present, "count").alias("opening_residents"),
            sum_where(is_inflow & (F.col("before") == 0), "count").alias("arrived"),
            sum_where(is_inflow & (F.col("before") != 0), "count").alias(
                "transferred_in"
            ),
            sum_where(is_outflow & (F.col("now") == 0), "count").alias("departed"),
            sum_where(is_outflow & (F.col("now") != 0), "count").alias(
                "transferred_out"
            ),
            sum_where(is_present, "count").alias("closing_residents"),
        )
    )
    month_window = Window.partitionBy("month_start")
    has_both_snapshots = (F.sum("opening_residents").over(month_window) > 0) & (
        F.sum("closing_residents").over(month_window) > 0
    )
    flagged_flows = flows.withColumn(
        "is_reported", has_both_snapshots & F.col("month_start").isNotNull()
    )
    return flagged_flows.filter("is_reported").drop("is_reported")


def find_readmissions(
    residents: DataFrame, early_threshold_days: int = 30
) -> DataFrame:
    """Find admissions on or after the resident's previous discharge, with the gap in days."""
    stays = residents.groupBy("resident_id", "admit_date").agg(
        F.max("discharge_date").alias("ended")
    )
    previous_discharge = F.lag("ended").over(
        Window.partitionBy("resident_id").orderBy("admit_date")
    )
    admission_gaps = stays.dropna(subset=["resident_id", "admit_date"]).select(
        "resident_id",
        previous_discharge.alias("discharge_date"),
        F.col("admit_date").alias("readmit_date"),
        F.datediff("admit_date", previous_discharge).alias("days_away"),
    )
    return admission_gaps.filter(F.col("days_away") >= 0).withColumn(
        "is_early", F.col("days_away") <= early_threshold_days
    )


def build_resident_sketches(
    star: Layer, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the snapshot row count and a HyperLogLog sketch of resident IDs per community and month."""
    snapshots = star.columns(
        "fact_resident_month", "resident_id", "community_id", "snapshot_date"
    )
    valid_snapshots = snapshots.dropna(subset=["resident_id", "community_id"]).filter(
        within("snapshot_date", period)
    )
    return valid_snapshots.groupBy("community_id", "snapshot_date").agg(
        F.count("*").alias("snapshot_rows"),
        distinct_sketch(F.col("resident_id")).alias("residents"),
    )


def merge_sketches(sketches: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Estimate distinct residents per scope and month range from the output of `build_resident_sketches`."""
    return (
        sketches.select("*", F.inline(_month_ranges(period)))
        .filter(
            F.col("snapshot_date").between(F.col("first_month"), F.col("last_month"))
        )
        .withColumn("scope_name", F.explode(scopes_of(F.col("community_id"))))
        .groupBy("scope_name", "first_month", "last_month")
        .agg(
            F.sum("snapshot_rows").alias("snapshot_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("residents")).alias(
                "approx_residents"
            ),
        )
    )


def _month_ranges(period: Period) -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(first.start).alias("first_month"),
                F.lit(last.start).alias("last_month"),
            )
            for first, last in combinations_with_replacement(period.months(), 2)
        )
    )


def daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of in-house residents and admissions for each community."""
    return compute_daily_census(build_monthly_stays(open_star(spark, data_dir)))


def census_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's opening and closing census, with arrivals, departures and transfers."""
    return compute_census_roll_forward(
        open_star(spark, data_dir).with_repeats("fact_resident_month")
    )


def readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readmissions, flagging those within 30 days of discharge.

    `dim_resident` keeps one stay per resident, so resident-days derived from it are wrong for these residents.
    This report reads Bronze because some monthly exports use month-first dates, which are lost in Silver.
    """
    raw = open_bronze(spark, data_dir).read(RESIDENTS, feed_schema(RESIDENTS))
    return find_readmissions(clean(raw, RESIDENTS, month_first=True))


def approx_distinct_residents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write compact HyperLogLog sketches and use them to estimate distinct residents per scope and month range."""
    sketch_folder = TableFolder(spark, output_dir or new_work_folder(spark, "sketches"))
    sketch_folder.replace(
        "resident_sketches", build_resident_sketches(open_star(spark, data_dir))
    )
    return merge_sketches(sketch_folder.read("resident_sketches"))

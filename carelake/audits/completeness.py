"""Audits for completeness, late-arriving data and cross-system reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake import domain
from carelake.domain import REPORTING_PERIOD, Period
from carelake.functions.dates import file_month, month_start, months_apart
from carelake.functions.numbers import sum_where
from carelake.functions.places import community_bit
from carelake.operators.frames import create_local_dataframe, union_all
from carelake.plans.gold import FACTS, open_star
from carelake.plans.layout import Layer, open_bronze
from carelake.plans.silver import open_silver
from carelake.sources.tables import TableFolder

EVENT_DATES = {
    domain.SHIFTS: "shift_date",
    domain.INCIDENTS: "incident_date",
    domain.CARE_HISTORY: "change_date",
    domain.REVIEWS: "review_date",
    domain.LEADS: "created_date",
}
_ROW_COUNT_COLUMNS = {
    "fact_resident_month": "resident_rows",
    "fact_incident": "incident_rows",
    "fact_lease": "lease_rows",
    "fact_shift": "shift_rows",
    "fact_review": "review_rows",
    "fact_lead": "lead_rows",
    "fact_unit_snapshot": "unit_rows",
}


def count_rows_per_day(star: Layer) -> DataFrame:
    """Return the date dimension with a daily row count for each fact table."""

    def select_fact_dates(name: str) -> DataFrame:
        dates_df = star.columns(name, F.col(FACTS[name].calendar_date).alias("date"))
        return dates_df.withColumn(_ROW_COUNT_COLUMNS[name], F.lit(True))

    counts_df = (
        star.stack(FACTS, select_fact_dates)
        .groupBy("date")
        .agg(*(F.count(name).alias(name) for name in _ROW_COUNT_COLUMNS.values()))
    )
    return star.table("dim_date").join(counts_df, "date", "left").fillna(0)


def summarize_restatements(silver: Layer) -> DataFrame:
    """Count rows by feed, event month and file month, with the cumulative share of the event month received."""

    def select_event_months(feed: str) -> DataFrame:
        df = silver.columns(
            feed, month_start(EVENT_DATES[feed]).alias("event_month"), "source_file"
        )
        return df.withColumn("source", F.lit(feed))

    # Aggregate by file first to avoid parsing the month from the file name on every row.
    file_counts_df = (
        silver.stack(EVENT_DATES, select_event_months)
        .groupBy("source", "event_month", "source_file")
        .count()
    )
    monthly_df = file_counts_df.groupBy(
        "source", "event_month", file_month().alias("file_month")
    ).agg(F.sum("count").alias("row_count"))
    event_month_window = Window.partitionBy("source", "event_month")
    cumulative_rows = F.sum("row_count").over(event_month_window.orderBy("file_month"))
    return monthly_df.dropna().select(
        "source",
        "event_month",
        "file_month",
        months_apart("event_month", "file_month").alias("months_late"),
        "row_count",
        cumulative_rows.alias("rows_so_far"),
        (cumulative_rows / F.sum("row_count").over(event_month_window)).alias(
            "share_so_far"
        ),
    )


def reconcile_departures(residents_df: DataFrame, leases_df: DataFrame) -> DataFrame:
    """Compare each resident's latest clinical discharge date with their latest lease move-out date."""
    discharge = F.col("discharge_date")
    move_out = F.col("move_out_date")
    latest_df = (
        union_all(
            [
                residents_df.select("resident_id", discharge),
                leases_df.select("resident_id", move_out),
            ]
        )
        .filter(
            F.col("resident_id").isNotNull()
            & F.coalesce(discharge, move_out).isNotNull()
        )
        .groupBy("resident_id")
        .agg(
            F.max(discharge).alias("discharge_date"),
            F.max(move_out).alias("move_out_date"),
        )
    )
    finding = (
        F.when(move_out.isNull(), "no_move_out")
        .when(discharge.isNull(), "no_discharge")
        .when(discharge == move_out, "match")
        .otherwise("dates_differ")
    )
    return latest_df.withColumns(
        {"days_apart": F.datediff(move_out, discharge), "finding": finding}
    )


def reconcile_incident_reporters(
    incidents_df: DataFrame, shifts_df: DataFrame
) -> DataFrame:
    """Count dated incidents by community and month, broken down by the reporter's payroll status that day.

    In order of precedence, the reporter worked on site, at an unknown location, only elsewhere, or not at all.
    Incidents without a reporter are counted separately. Both sides are pre-aggregated before the join on
    employee and day, so the shared agency badge id does not cause skew.
    """
    reports_df = incidents_df.select(
        F.col("reported_by").alias("employee_id"),
        F.col("incident_date").alias("day"),
        "community_id",
    ).dropna(subset=["day", "community_id"])
    workdays_df = (
        shifts_df.filter(F.col("hours_worked") > 0)
        .groupBy("employee_id", F.col("shift_date").alias("day"))
        .agg(
            F.zeroifnull(F.bit_or(community_bit(F.col("community_id")))).alias(
                "places"
            ),
            F.bool_or(F.col("community_id").isNull()).alias("has_blank_place"),
        )
    )
    joined_df = (
        reports_df.groupBy(*reports_df.columns)
        .count()
        .join(workdays_df, ["employee_id", "day"], "left")
    )
    is_on_site = F.col("places").bitwiseAND(community_bit(F.col("community_id"))) != 0
    has_reporter = F.col("employee_id").isNotNull()
    return joined_df.groupBy(
        "community_id", month_start("day").alias("month_start")
    ).agg(
        F.sum("count").alias("incidents"),
        sum_where(is_on_site, "count").alias("reporter_on_site"),
        sum_where(~is_on_site & F.col("has_blank_place"), "count").alias(
            "reporter_place_unknown"
        ),
        sum_where(~is_on_site & ~F.col("has_blank_place"), "count").alias(
            "reporter_elsewhere"
        ),
        sum_where(has_reporter & F.col("places").isNull(), "count").alias(
            "reporter_off_duty"
        ),
        sum_where(~has_reporter, "count").alias("no_reporter"),
    )


def check_monthly_volumes(
    bronze: TableFolder, period: Period = REPORTING_PERIOD, tolerance: float = 0.25
) -> DataFrame:
    """Compare each feed's monthly raw row count with its median and flag volume anomalies."""

    def read_lineage(feed: str) -> DataFrame:
        return bronze.read(feed, "source_file string").withColumn("source", F.lit(feed))

    file_counts_df = (
        union_all(map(read_lineage, domain.FEED_COLUMNS))
        .groupBy("source", "source_file")
        .count()
    )
    expected_df = create_local_dataframe(
        bronze.spark,
        [
            (feed, month.start, 0)
            for feed in domain.FEED_COLUMNS
            for month in period.months()
        ],
        "source string, file_month date, count long",
    )
    monthly_df = (
        union_all([expected_df, file_counts_df.withColumn("file_month", file_month())])
        .groupBy("source", "file_month")
        .agg(F.count("source_file").alias("files"), F.sum("count").alias("row_count"))
    )
    deviation = F.try_divide("row_count", "usual_rows") - 1
    finding = (
        F.when(F.col("files") == 0, "missing")
        .when(F.col("file_month").isNull(), "undated")
        .when(deviation < -tolerance, "thin")
        .when(deviation > tolerance, "swollen")
        .otherwise("usual")
    )
    median_rows = F.median(F.nullifzero("row_count")).over(Window.partitionBy("source"))
    return monthly_df.withColumn("usual_rows", median_rows).withColumn(
        "finding", finding
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily row counts per fact table, to detect gaps and volume spikes."""
    return count_rows_per_day(open_star(spark, data_dir))


def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late-arriving rows restate each month, to show when its figures stabilize."""
    return summarize_restatements(open_silver(spark, data_dir))


def discharge_lease_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile discharges in the clinical system with move-outs in the leasing system."""
    silver = open_silver(spark, data_dir)
    return reconcile_departures(
        silver.with_repeats(domain.RESIDENTS), silver.with_repeats(domain.LEASES)
    )


def incident_reporter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check against payroll whether each incident's reporter worked in that community that day."""
    star = open_star(spark, data_dir)
    return reconcile_incident_reporters(
        star.distinct_rows("fact_incident"), star.with_repeats("fact_shift")
    )


def export_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months in which a feed is missing or has an unusually low or high row count."""
    return check_monthly_volumes(open_bronze(spark, data_dir))

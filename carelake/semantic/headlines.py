"""Overall KPIs for one selection, computed in a single pass over each fact table.

The general measures support any grouping, but each scans its own fact tables. Overall KPIs are queried most
often and need no grouping, so this module aggregates snapshots, incidents and move-outs together to one row
per resident.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.domain import Period
from carelake.functions.dates import overlap_days_in_month, within
from carelake.operators.frames import full_outer_join_all, union_all
from carelake.plans.layout import Layer
from carelake.semantic.measures import TRAILING_DAYS, total_units
from carelake.semantic.selection import Selection


def compute_overall_kpis(star: Layer, selection: Selection) -> DataFrame:
    """Return one row with occupancy, incident rate and trailing move-out rate, matching the general measures."""
    window = _trailing_window(star, selection)
    in_window = within("day", window) if window else F.lit(False)
    in_period = within("day", selection.days(star)) if selection.period else F.lit(True)
    filtered_star = selection.apply(star)
    all_dates_star = replace(selection, period=None).apply(star)
    is_snapshot, is_incident, is_move_out = (F.col("kind") == kind for kind in range(3))

    snapshots_df = all_dates_star.columns(
        "fact_resident_month", "resident_id", F.col("snapshot_date").alias("day")
    )
    leases_df = all_dates_star.with_repeats("fact_lease").withColumnRenamed(
        "move_out_date", "day"
    )
    fact_dfs = [
        snapshots_df.filter(in_period | in_window),
        filtered_star.columns("fact_incident", "resident_id"),
        leases_df.filter(in_window).select("resident_id"),
    ]
    combined_df = union_all(
        df.withColumn("kind", F.lit(kind)) for kind, df in enumerate(fact_dfs)
    )
    stays_df = star.table("dim_resident").select(
        "resident_id", "admit_date", "discharge_date"
    )
    has_resident_id = F.col("resident_id").isNotNull()
    per_resident_df = (
        combined_df.groupBy(*combined_df.columns)
        .count()
        .join(stays_df, "resident_id", "left")
        .groupBy("resident_id")
        .agg(
            F.bool_or(is_snapshot & in_period & has_resident_id).alias("is_listed"),
            F.sum(
                F.when(
                    in_period,
                    F.col("count")
                    * overlap_days_in_month("admit_date", "discharge_date", "day"),
                )
            ).alias("days"),
            F.sum(F.when(is_incident, F.col("count"))).alias("incidents"),
            F.bool_or(is_move_out & has_resident_id).alias("has_left"),
            F.bit_or(
                F.when(in_window & has_resident_id, F.expr("shiftleft(1, month(day))"))
            ).alias("window_months"),
        )
    )
    avg_residents = F.try_divide(
        F.sum(F.bit_count("window_months")), F.bit_count(F.bit_or("window_months"))
    )
    totals_df = per_resident_df.agg(
        F.nullifzero(F.count_if("is_listed")).alias("occupied_residents"),
        F.sum("days").alias("resident_days"),
        F.sum(F.when(F.col("is_listed"), F.col("incidents"))).alias("incident_count"),
        F.try_divide(F.nullifzero(F.count_if("has_left")), avg_residents).alias(
            "trailing_moveout_rate"
        ),
    )
    return full_outer_join_all(
        [totals_df, total_units(star, selection=selection)], []
    ).select(
        "occupied_residents",
        "total_units",
        F.try_divide("occupied_residents", "total_units").alias("occupancy_ratio"),
        "resident_days",
        "incident_count",
        F.try_divide(F.col("incident_count") * 100.0, "resident_days").alias(
            "incident_rate"
        ),
        "trailing_moveout_rate",
    )


def _trailing_window(star: Layer, selection: Selection) -> Period | None:
    """Return the trailing window clipped to the calendar, or None if there is no such window.

    The window ends on the earlier of the last selected date and the latest move-out date.
    """
    ((latest_move_out,),) = (
        star.with_repeats("fact_lease").agg(F.max("move_out_date")).collect()
    )
    calendar = selection.calendar_of(star)
    if latest_move_out is None or latest_move_out < calendar.start:
        return None
    window_end = min(latest_move_out, selection.days(star).end)
    return Period(window_end - timedelta(TRAILING_DAYS - 1), window_end).overlap(
        calendar
    )

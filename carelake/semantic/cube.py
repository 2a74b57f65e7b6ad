"""A cube of all ten measures by scope, care level and period, stored as one table for other reporting tools."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import CARE_LEVELS, REPORTING_PERIOD, Period
from carelake.operators.frames import create_local_dataframe, full_outer_join_all
from carelake.plans.gold import get_or_create_star
from carelake.plans.layout import Layer, Warehouse
from carelake.semantic import measures
from carelake.semantic.axes import (
    ALL_LEVELS,
    SCOPE_NAMES,
    build_care_level_axis,
    build_period_axis,
)
from carelake.semantic.selection import Selection
from carelake.session import map_concurrently, materialize, new_work_folder

MEASURES = (
    "occupied_residents",
    "total_units",
    "occupancy_ratio",
    "move_outs",
    "avg_occupied_residents",
    "trailing_moveout_rate",
    "resident_days",
    "incident_count",
    "incident_rate",
    "occupancy_mom",
)


def expand_to_quarters_and_months(period: Period) -> list[Period]:
    """Expand a period of whole months into itself, its consecutive three-month chunks and its individual months."""
    quarters = [
        Period(months[0].start, months[-1].end)
        for months in batched(period.months(), 3)
    ]
    return list(dict.fromkeys([period, *quarters, *period.months()]))


def evaluate_cube(
    star: Layer, periods: Sequence[Period], calendar: Period | None = None
) -> DataFrame:
    """Evaluate the measures for each scope, care level (including the all-levels total) and period.

    The prior period for `occupancy_mom` (the period's whole months shifted back by one) is evaluated in the
    same pass. A period outside `calendar`, which defaults to the star schema's calendar, raises an error.
    """
    calendar = calendar or star.calendar
    prior_periods = {
        Selection(period=period, calendar=calendar)
        .days(star): _shift_back_one_month(period)
        .overlap(calendar)
        for period in periods
    }
    all_periods = list(
        dict.fromkeys([*prior_periods, *filter(None, prior_periods.values())])
    )
    span = Period(
        min(period.start for period in all_periods),
        max(period.end for period in all_periods),
    )
    selection = Selection(period=span, calendar=calendar)
    by = ["scope_name", build_period_axis(all_periods), build_care_level_axis()]

    measure_functions = (
        measures.occupancy,
        measures.move_outs,
        measures.avg_occupied_residents,
        measures.incident_rate,
        _compute_trailing_moveout_rate,
    )
    measure_dfs = map_concurrently(
        star.spark,
        lambda measure: materialize(measure(star, by, selection)),
        measure_functions,
    )
    spine = create_local_dataframe(
        star.spark,
        [
            (
                scope,
                level,
                index,
                period.start,
                period.end,
                prior_period and all_periods.index(prior_period),
            )
            for scope in SCOPE_NAMES
            for level in (ALL_LEVELS, *CARE_LEVELS)
            for index, (period, prior_period) in enumerate(prior_periods.items())
        ],
        "scope_name string, care_level string, period_index int, period_start date, period_end date, previous int",
    )
    ratios = F.collect_list(F.struct("period_index", "occupancy_ratio")).over(
        Window.partitionBy(*spine.columns[:2])
    )
    mom_change = F.col("occupancy_ratio") - F.try_element_at(
        F.map_from_entries(ratios), "previous"
    )
    cube = full_outer_join_all([spine, *measure_dfs], spine.columns[:3]).withColumn(
        "occupancy_mom", mom_change
    )
    return cube.dropna(subset=["period_start"]).select(
        *spine.columns[:2], "period_start", "period_end", *MEASURES
    )


def measure_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    periods: Sequence[Period] = tuple(expand_to_quarters_and_months(REPORTING_PERIOD)),
    calendar: Period | None = None,
) -> DataFrame:
    """Overwrite and return the table of all ten measures for every scope, care level and period.

    Reads from the persisted Gold layer. If `data_dir` has none, the full star schema is published first.
    """
    output = Warehouse(spark, output_dir or new_work_folder(spark, "cube"))
    output.dashboard.replace(
        "measure_cube",
        evaluate_cube(get_or_create_star(spark, data_dir, output), periods, calendar),
    )
    return output.dashboard.read("measure_cube")


def _shift_back_one_month(period: Period) -> Period:
    return Period(
        Period.month_of(period.start, -1).start, Period.month_of(period.end, -1).end
    )


def _compute_trailing_moveout_rate(
    star: Layer, by: measures.GroupByAxes, selection: Selection
) -> DataFrame:
    rates = measures.moveout_rate(star, by, selection).drop(
        "window_end", "move_outs", "avg_occupied_residents"
    )
    return rates.withColumnRenamed("moveout_rate", "trailing_moveout_rate")

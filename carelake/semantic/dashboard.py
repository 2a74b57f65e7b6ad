"""Datasets for the executive dashboard. Every panel supports region, community and period filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import REPORTING_PERIOD, Period
from carelake.operators.frames import create_local_dataframe, full_outer_join_all
from carelake.plans.gold import open_star, get_or_create_star
from carelake.plans.layout import Layer, Warehouse
from carelake.semantic import measures
from carelake.semantic.axes import (
    SCOPE_NAMES,
    get_axis_names,
    build_period_axis,
    resolve,
)
from carelake.semantic.headlines import compute_overall_kpis
from carelake.semantic.selection import Selection
from carelake.session import new_work_folder, run_concurrently
from carelake.sources.tables import TableFolder

DEFAULT_SELECTION = Selection(period=REPORTING_PERIOD)
KPI_COLUMNS = (
    "occupied_residents",
    "occupancy_ratio",
    "incident_rate",
    "trailing_moveout_rate",
)


def compute_kpis(
    star: Layer,
    by: measures.GroupByAxes = (),
    selection: Selection = DEFAULT_SELECTION,
    data_end_by: measures.GroupByAxes = (),
) -> DataFrame:
    """Compute occupancy and incident rate with their underlying counts, plus the trailing move-out rate."""
    join_keys = get_axis_names(resolve(by))
    occupancy_df, incident_rate_df, moveout_rate_df = run_concurrently(
        star.spark,
        lambda: measures.occupancy(star, by, selection),
        lambda: measures.incident_rate(star, by, selection),
        lambda: measures.moveout_rate(star, by, selection, data_end_by=data_end_by),
    )
    trailing_rate_df = moveout_rate_df.select(
        *join_keys, F.col("moveout_rate").alias("trailing_moveout_rate")
    )
    return full_outer_join_all(
        [occupancy_df, incident_rate_df, trailing_rate_df], join_keys
    )


def compute_kpis_for_all_filters(
    star: Layer, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute KPIs for every scope, over the full period and each of its months.

    Distinct counts are non-additive, so each filter combination needs its own aggregate. All are computed in one pass.
    """
    periods = list(dict.fromkeys([period, *period.months()]))
    full_range_selection = Selection(
        period=Period(min(p.start for p in periods), max(p.end for p in periods))
    )
    filters_df = create_local_dataframe(
        star.spark,
        [
            (scope, index, p.start, p.end)
            for scope in SCOPE_NAMES
            for index, p in enumerate(periods)
        ],
        "scope_name string, period_index int, period_start date, period_end date",
    )
    kpis_df = compute_kpis(
        star, ["scope_name", build_period_axis(periods)], full_range_selection
    )
    joined_df = full_outer_join_all(
        [filters_df, kpis_df], ["scope_name", "period_index"]
    )
    return joined_df.select("scope_name", "period_start", "period_end", *KPI_COLUMNS)


def compute_all_measures(
    star: Layer, by: measures.GroupByAxes = (), selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Compute every measure in the semantic model and join the results on the grouping keys."""
    join_keys = get_axis_names(resolve(by))
    measure_dfs = [
        compute_kpis(star, by, selection),
        measures.move_outs(star, by, selection),
        measures.avg_occupied_residents(star, by, selection),
        measures.occupancy_change(star, by, selection).select(
            *join_keys, "occupancy_mom"
        ),
    ]
    return full_outer_join_all(measure_dfs, join_keys)


def get_top_moveout_reasons(
    star: Layer, selection: Selection = DEFAULT_SELECTION, top_n: int = 3
) -> DataFrame:
    """Return the top move-out reasons by distinct resident count, breaking ties by name with nulls last."""
    reasons_df = measures.move_outs(star, selection=selection, by_reason=True)
    sort_key = F.struct(
        -F.col("move_outs"), F.isnull("move_out_reason"), "move_out_reason", "move_outs"
    )
    top_reasons_df = (
        reasons_df.orderBy(sort_key)
        .limit(top_n)
        .agg(F.sort_array(F.collect_list(sort_key)).alias("leaders"))
    )
    return top_reasons_df.select(
        F.posexplode("leaders").alias("index", "leader")
    ).select(
        (F.col("index") + 1).alias("reason_rank"),
        "leader.move_out_reason",
        "leader.move_outs",
    )


def refresh_dashboard(
    star: Layer, output: TableFolder, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Overwrite the four dashboard tables and return the KPI table."""
    selection = Selection(period=period)
    panel_builders = {
        "headline_figures": lambda: compute_kpis_for_all_filters(star, period),
        "occupancy_trend": lambda: measures.occupancy(star, ["month_start"], selection),
        "top_reasons_overall": lambda: get_top_moveout_reasons(star, selection),
        "incident_rate_by_level": lambda: measures.incident_rate(
            star, ["care_level"], selection
        ),
    }
    output.replace_all(panel_builders, lambda name: panel_builders[name]())
    return output.read("headline_figures")


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Refresh the dashboard tables from the persisted Gold layer and return KPIs for every filter combination.

    If `data_dir` has no persisted star schema, the full star schema is published first.
    """
    warehouse = Warehouse(spark, output_dir or new_work_folder(spark, "dashboard"))
    return refresh_dashboard(
        get_or_create_star(spark, data_dir, warehouse), warehouse.dashboard, period
    )


def kpi_summary(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return one row with occupied residents, occupancy, incident rate and trailing 90-day move-out rate."""
    return compute_overall_kpis(open_star(spark, data_dir), selection)


def occupancy_trend(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return monthly occupancy. A resident listed in two communities is counted once."""
    return measures.occupancy(open_star(spark, data_dir), ["month_start"], selection)


def top_reasons_overall(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the top three move-out reasons by distinct resident count."""
    return get_top_moveout_reasons(open_star(spark, data_dir), selection)


def incident_rate_by_level(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return incidents per 100 resident-days for each care level."""
    return measures.incident_rate(open_star(spark, data_dir), ["care_level"], selection)


def regional_measures(
    spark: SparkSession, data_dir: str, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return all ten measures by region and month, for use in downstream reporting tools."""
    return compute_all_measures(
        open_star(spark, data_dir), ["region", "month_start"], selection
    )

"""Measures defined on the star schema.

Each measure takes the star schema, the axes to group `by` and a `Selection`, and returns one row per group,
or exactly one row if there are no axes. Values are not rounded. A count over no rows is null rather than 0,
as is any value derived from it, so that dashboards show a blank instead of a misleading zero. Fact tables
are aggregated separately and only the results are combined; there are no fact-to-fact joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from carelake.domain import Period
from carelake.functions.dates import overlap_days_in_month, within
from carelake.operators.dedup import merge_equivalent_ids
from carelake.operators.frames import full_outer_join_all, union_all
from carelake.plans.gold import FACTS, build_date_dimension
from carelake.plans.layout import Layer
from carelake.semantic.axes import Axis, label, get_axis_names, resolve
from carelake.semantic.selection import Selection

GroupByAxes = Sequence[Axis | str]

UNFILTERED = Selection()
TRAILING_DAYS = 90


def occupied_residents(
    star: Layer, by: GroupByAxes = (), selection: Selection = UNFILTERED
) -> DataFrame:
    """Count distinct residents in the selected snapshots. The count is non-additive across months and communities."""
    return _count_distinct(
        star, "fact_resident_month", "resident_id", "occupied_residents", by, selection
    )


def total_units(
    star: Layer, by: GroupByAxes = (), selection: Selection = UNFILTERED
) -> DataFrame:
    """Count distinct units in the selected snapshots. Units have no care level, so each level gets the full count."""
    return _count_distinct(
        star, "fact_unit_snapshot", "unit_id", "total_units", by, selection
    )


def occupancy(
    star: Layer, by: GroupByAxes = (), selection: Selection = UNFILTERED
) -> DataFrame:
    """Compute `occupied_residents`, `total_units` and their uncapped ratio, `occupancy_ratio`."""
    count_dfs = [
        occupied_residents(star, by, selection),
        total_units(star, by, selection),
    ]
    joined_df = full_outer_join_all(count_dfs, get_axis_names(resolve(by)))
    return joined_df.withColumn(
        "occupancy_ratio", F.try_divide("occupied_residents", "total_units")
    )


def avg_occupied_residents(
    star: Layer, by: GroupByAxes = (), selection: Selection = UNFILTERED
) -> DataFrame:
    """Average the monthly `occupied_residents`, excluding months with no residents."""
    monthly_df = _monthly_residents(
        star, by, replace(selection, period=selection.days(star))
    )
    return monthly_df.groupBy(*get_axis_names(resolve(by))).agg(
        F.avg("residents").alias("avg_occupied_residents")
    )


def move_outs(
    star: Layer,
    by: GroupByAxes = (),
    selection: Selection = UNFILTERED,
    by_reason: bool = False,
) -> DataFrame:
    """Count distinct residents with a move-out in the selected period. Re-exported leases do not affect the count."""

    def filter_ended_leases(table_name: str, df: DataFrame) -> DataFrame:
        return (
            df.filter(F.col("move_out_date").isNotNull())
            if table_name == "fact_lease"
            else df
        )

    extra_keys = ["move_out_reason"] if by_reason else []
    return _count_distinct(
        star.restrict(filter_ended_leases),
        "fact_lease",
        "resident_id",
        "move_outs",
        by,
        selection,
        extra_keys,
    )


def incident_rate(
    star: Layer, by: GroupByAxes = (), selection: Selection = UNFILTERED
) -> DataFrame:
    """Compute `resident_days`, `incident_count` and `incident_rate` (incidents per 100 resident-days).

    Each selected snapshot row contributes the days in its month from the admit date (inclusive) to the
    discharge date (exclusive). An incident counts toward a group if its resident has a snapshot in that group.
    This is how incidents are attributed to care levels, so a resident who changed level is counted under both.
    """
    axes = resolve(by)
    group_keys = get_axis_names(axes)
    filtered_star = _apply_selection(star, axes, selection)
    disjoint_axes, overlapping_axes = _split_axes_by_overlap(axes)
    grain_columns = [
        *get_axis_names(disjoint_axes),
        *_key_columns(overlapping_axes).values(),
    ]

    def prepare_fact(fact_name: str, fact_axes: Sequence[Axis]) -> DataFrame:
        foreign_keys, (immediate_axes, deferred_axes) = FACTS[
            fact_name
        ].relationships, _split_axes_by_overlap(fact_axes)
        dimensions = [
            "dim_resident",
            "dim_date",
            *(axis.dimension for axis in fact_axes),
        ]
        df = filtered_star.columns(
            fact_name,
            *(foreign_keys[dimension] for dimension in dict.fromkeys(dimensions)),
        )
        return _with_keys(
            label(df, foreign_keys, immediate_axes, star), fact_name, deferred_axes
        )

    def extend_axis_to_incidents(axis: Axis) -> Axis:
        if axis.dimension != "dim_care_level":
            return axis
        all_level_groups = _level_groups(axis, selection)
        return replace(
            axis,
            of_key=lambda key: F.when(F.col("is_snapshot"), axis.of_key(key)).otherwise(
                all_level_groups
            ),
        )

    snapshots_df = prepare_fact("fact_resident_month", axes).select(
        "resident_id", *grain_columns, "snapshot_date"
    )
    incidents_df = _explode_care_levels(
        prepare_fact("fact_incident", _exclude_care_level_axes(axes)),
        disjoint_axes,
        selection,
    )
    incidents_df = incidents_df.select(
        "resident_id", *(name for name in grain_columns if name in incidents_df.columns)
    )
    combined_df = union_all(
        [
            snapshots_df.withColumn("is_snapshot", F.lit(True)),
            incidents_df.dropna(subset=["resident_id"]).withColumn(
                "is_snapshot", F.lit(False)
            ),
        ]
    )
    # Pre-aggregating by month bounds the number of rows per resident, even for heavily skewed IDs.
    stays_df = star.table("dim_resident").select(
        "resident_id", "admit_date", "discharge_date"
    )
    resident_days = F.col("count") * overlap_days_in_month(
        "admit_date", "discharge_date", "snapshot_date"
    )
    activity_df = (
        combined_df.groupBy(*combined_df.columns)
        .count()
        .join(stays_df, "resident_id", "left")
        .withColumn("days", resident_days)
    )
    if overlapping_axes:
        # Compare snapshots only, since they alone determine which groups an incident counts toward.
        # Comparing incident dates too would leave few equivalent residents to merge.
        merged_df = merge_equivalent_ids(
            activity_df,
            "resident_id",
            combined_df.columns[1:],
            ["days", "count"],
            compared="is_snapshot",
        )
        activity_df = label(
            merged_df,
            _key_columns(overlapping_axes),
            list(map(extend_axis_to_incidents, overlapping_axes)),
            star,
        )

    per_resident_df = activity_df.groupBy(*group_keys, "resident_id").agg(
        F.bool_or("is_snapshot").alias("is_listed"),
        F.sum("days").alias("days"),
        F.sum(F.when(~F.col("is_snapshot"), F.col("count"))).alias("incidents"),
    )
    totals_df = (
        per_resident_df.filter("is_listed")
        .groupBy(*group_keys)
        .agg(
            F.sum("days").alias("resident_days"),
            F.sum("incidents").alias("incident_count"),
        )
    )
    return totals_df.withColumn(
        "incident_rate", F.try_divide(F.col("incident_count") * 100.0, "resident_days")
    )


def moveout_rate(
    star: Layer,
    by: GroupByAxes = (),
    selection: Selection = UNFILTERED,
    days: int = TRAILING_DAYS,
    data_end_by: GroupByAxes = (),
) -> DataFrame:
    """Compute `move_outs` / `avg_occupied_residents` over a trailing window of `days` ending on `window_end`.

    Each group's window replaces the selected period and ends on the earlier of the group's last selected
    date and the latest move-out date in the star schema. A monthly snapshot is included if the first day of
    its month is in the window. The latest move-out date ignores the selection; `data_end_by` names the
    subset of axes to compute it by, for users who can access only part of the data.
    """
    axes = resolve(by)
    time_axes = [axis for axis in axes if axis.dimension == "dim_date"]
    non_time_axes = [axis for axis in axes if axis.dimension != "dim_date"]
    data_end_keys = get_axis_names(resolve(data_end_by))
    join_keys = [*get_axis_names(axes), "window_end"]

    # Safe to broadcast: at most scopes x calendar days x window length rows, regardless of fact table size.
    window_days_df = F.broadcast(
        _window_days(star, time_axes, resolve(data_end_by), selection, days)
    )
    all_dates_selection = replace(selection, period=None)

    def group_by_window(
        df: DataFrame, date_column: str, group_axes: Sequence[Axis]
    ) -> GroupedData:
        windowed_df = df.withColumnRenamed(date_column, "_day").join(
            window_days_df, [*data_end_keys, "_day"]
        )
        return windowed_df.groupBy(*get_axis_names(group_axes), "window_end")

    leases_df = _get_fact_with_axes(
        all_dates_selection.apply(star),
        "fact_lease",
        _exclude_care_level_axes(non_time_axes),
    ).dropna(subset=["resident_id"])
    grouped_move_outs = group_by_window(
        leases_df, "move_out_date", _exclude_care_level_axes(axes)
    )
    grouped_monthly_counts = group_by_window(
        _monthly_residents(star, non_time_axes, all_dates_selection),
        "snapshot_date",
        axes,
    )
    measure_dfs = [
        _explode_care_levels(
            grouped_move_outs.agg(F.count_distinct("resident_id").alias("move_outs")),
            axes,
            selection,
        ),
        grouped_monthly_counts.agg(F.avg("residents").alias("avg_occupied_residents")),
    ]
    joined_df = full_outer_join_all(measure_dfs, join_keys)
    return joined_df.withColumn(
        "moveout_rate", F.try_divide("move_outs", "avg_occupied_residents")
    )


def occupancy_change(
    star: Layer, by: GroupByAxes = (), selection: Selection = UNFILTERED
) -> DataFrame:
    """Compute `occupancy_ratio`, the prior month's `previous_ratio` and their difference, `occupancy_mom`.

    Each group's selected dates are compared with the same dates one month earlier, even if those are outside
    the selection. Grouping by `month_start` compares full months. The previous ratio is null after a missing month.
    """
    axes = resolve(by)
    group_keys = get_axis_names(axes)
    period = selection.days(star)
    calendar = selection.calendar_of(star)
    if [axis.name for axis in axes if axis.dimension == "dim_date"] == ["month_start"]:
        # At monthly grain, lag() supplies the previous ratio, so occupancy is only computed once.
        extended_period = Period(
            Period.month_of(period.start, -1).start, Period.month_of(period.end).end
        )
        window_spec = Window.partitionBy(
            *(key for key in group_keys if key != "month_start")
        ).orderBy("month_start")
        is_consecutive_month = F.lag("month_start").over(window_spec) == F.add_months(
            "month_start", -1
        )
        ratios_df = (
            occupancy(
                star, by, replace(selection, period=extended_period.overlap(calendar))
            )
            .withColumn(
                "previous_ratio",
                F.when(
                    is_consecutive_month, F.lag("occupancy_ratio").over(window_spec)
                ),
            )
            .filter(F.col("month_start") > extended_period.start)
        )
    else:
        shifted_star = star.restrict(
            lambda table_name, df: _shift_forward_one_month(table_name, df, calendar)
        )
        previous_occupancy_df = occupancy(
            shifted_star, by, replace(selection, period=period)
        )
        previous_ratio_df = previous_occupancy_df.select(
            *group_keys, F.col("occupancy_ratio").alias("previous_ratio")
        )
        ratios_df = full_outer_join_all(
            [occupancy(star, by, selection), previous_ratio_df], group_keys
        )
        if group_keys:
            ratios_df = ratios_df.dropna(
                "all", subset=["occupied_residents", "total_units"]
            )
    mom_change = F.col("occupancy_ratio") - F.col("previous_ratio")
    return ratios_df.select(
        *group_keys,
        "occupancy_ratio",
        "previous_ratio",
        mom_change.alias("occupancy_mom"),
    )


def _shift_forward_one_month(
    table_name: str, df: DataFrame, calendar: Period
) -> DataFrame:
    if table_name not in FACTS:
        return df
    date_column = FACTS[table_name].calendar_date
    return df.filter(within(date_column, calendar)).withColumn(
        date_column, F.add_months(date_column, 1)
    )


def _apply_selection(star: Layer, axes: Sequence[Axis], selection: Selection) -> Layer:
    """Apply the selection. When grouping by a date axis, also exclude dates outside the calendar."""
    if selection.period is None and any(axis.dimension == "dim_date" for axis in axes):
        selection = replace(selection, period=selection.days(star))
    return selection.apply(star)


def _get_fact_with_axes(star: Layer, fact_name: str, axes: Sequence[Axis]) -> DataFrame:
    return label(
        star.with_repeats(fact_name), FACTS[fact_name].relationships, axes, star
    )


def _exclude_care_level_axes(axes: Sequence[Axis]) -> list[Axis]:
    return [axis for axis in axes if axis.dimension != "dim_care_level"]


def _explode_care_levels(
    df: DataFrame, axes: Sequence[Axis], selection: Selection
) -> DataFrame:
    """Repeat rows that the care level does not reach under each selected level, if that is an axis."""
    for axis in axes:
        if axis.dimension == "dim_care_level":
            df = df.withColumn(axis.name, F.explode(_level_groups(axis, selection)))
    return df


def _level_groups(axis: Axis, selection: Selection) -> Column:
    """Return an array of the groups that the selected levels map to on a care level axis."""
    levels = F.lit(selection.levels()).cast("array<string>")
    if not axis.overlapping:
        return levels
    return F.array_distinct(
        F.array_compact(F.flatten(F.transform(levels, axis.of_key)))
    )


def _split_axes_by_overlap(axes: Sequence[Axis]) -> tuple[list[Axis], list[Axis]]:
    """Split axes into those with disjoint groups and those with overlapping groups.

    Overlapping axes cause row fan-out, so they are applied last, after merging IDs that occur in the same
    communities and on the same dates.
    """
    return [axis for axis in axes if not axis.overlapping], [
        axis for axis in axes if axis.overlapping
    ]


def _key_columns(axes: Sequence[Axis]) -> dict[str, str]:
    """Map each axis's dimension to the column that holds its foreign key until the axis is applied."""
    return {axis.dimension: f"{axis.dimension}_key" for axis in axes}


def _with_keys(df: DataFrame, fact_name: str, axes: Sequence[Axis]) -> DataFrame:
    foreign_keys = FACTS[fact_name].relationships
    return df.withColumns(
        {
            column: F.col(foreign_keys[dimension])
            for dimension, column in _key_columns(axes).items()
        }
    )


def _count_distinct(
    star: Layer,
    fact_name: str,
    id_column: str,
    output_column: str,
    by: GroupByAxes,
    selection: Selection,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Count distinct IDs in a fact table, grouped by the given axes and any fact columns in `extra_keys`."""
    axes = resolve(by)
    has_care_level = "dim_care_level" in FACTS[fact_name].relationships
    disjoint_axes, overlapping_axes = _split_axes_by_overlap(
        axes if has_care_level else _exclude_care_level_axes(axes)
    )
    group_keys = [*get_axis_names(disjoint_axes), *extra_keys]
    fact_df = _get_fact_with_axes(
        _apply_selection(star, axes, selection), fact_name, disjoint_axes
    ).dropna(subset=[id_column])
    if overlapping_axes:
        key_columns = _key_columns(overlapping_axes)
        merged_df = merge_equivalent_ids(
            _with_keys(fact_df, fact_name, overlapping_axes),
            id_column,
            [*group_keys, *key_columns.values()],
        )
        group_keys += get_axis_names(overlapping_axes)
        representative_ids_df = (
            label(merged_df, key_columns, overlapping_axes, star)
            .select(*group_keys, id_column, "ids")
            .distinct()
        )
        counts_df = representative_ids_df.groupBy(*group_keys).agg(
            F.sum("ids").alias(output_column)
        )
    else:
        counts_df = fact_df.groupBy(*group_keys).agg(
            F.nullifzero(F.count_distinct(id_column)).alias(output_column)
        )
    if not has_care_level:
        counts_df = _explode_care_levels(counts_df, axes, selection)
    return counts_df.select(*get_axis_names(axes), *extra_keys, output_column)


def _monthly_residents(star: Layer, by: GroupByAxes, selection: Selection) -> DataFrame:
    return _count_distinct(
        star,
        "fact_resident_month",
        "resident_id",
        "residents",
        by,
        selection,
        ["snapshot_date"],
    )


def _window_days(
    star: Layer,
    time_axes: Sequence[Axis],
    data_end_axes: Sequence[Axis],
    selection: Selection,
    days: int,
) -> DataFrame:
    """Return one row per calendar date (`_day`) in the trailing window of each group of the time and data-end axes."""
    selected_dates_df = build_date_dimension(star.spark, selection.days(star)).select(
        "date"
    )
    last_dates_df = (
        label(selected_dates_df, {"dim_date": "date"}, time_axes, star)
        .groupBy(*get_axis_names(time_axes))
        .agg(F.max("date").alias("last_day"))
    )
    latest_move_outs_df = (
        _get_fact_with_axes(star, "fact_lease", data_end_axes)
        .groupBy(*get_axis_names(data_end_axes))
        .agg(F.max("move_out_date").alias("data_end"))
    )
    return (
        latest_move_outs_df.withColumn(
            "groups", last_dates_df.agg(F.collect_list(F.struct("*"))).scalar()
        )
        .select(*get_axis_names(data_end_axes), "data_end", F.inline("groups"))
        .dropna(subset=["data_end", "last_day"])
        .withColumn("window_end", F.least("data_end", "last_day"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .select(
            *get_axis_names([*data_end_axes, *time_axes]),
            "window_end",
            F.date_sub("window_end", "age").alias("_day"),
        )
        .filter(within("_day", selection.calendar_of(star)))
    )

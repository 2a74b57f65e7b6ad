"""Dimension attributes (axes) that measures can be grouped by."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.domain import CARE_LEVELS, COMMUNITY_IDS, REGIONS, Period
from carelake.functions.dates import month_start
from carelake.functions.places import region_of, state_of
from carelake.operators.skew import salted_join
from carelake.plans.layout import Layer

WHOLE_PORTFOLIO = "All"
ALL_LEVELS = "All"
SCOPE_NAMES = (WHOLE_PORTFOLIO, *(region.name for region in REGIONS), *COMMUNITY_IDS)


@dataclass(frozen=True)
class Axis:
    """A grouping column that belongs to a dimension.

    `of_key` derives the column from the dimension key to avoid a join; if unset, the column is
    joined from the dimension table. An `overlapping` axis maps each key to an array of groups, so
    a measure can be evaluated under multiple filters in a single pass.
    """

    name: str
    dimension: str
    of_key: Callable[[Column], Column] | None = None
    overlapping: bool = False


def scopes_of(community_id: Column) -> Column:
    """Return a community's scopes: portfolio, region and community. The last two are null for a null ID."""
    return F.array(F.lit(WHOLE_PORTFOLIO), region_of(community_id), community_id)


def build_care_level_axis() -> Axis:
    """Build a `care_level` axis with each canonical level plus a total that includes unknown levels."""

    def get_level_groups(level: Column) -> Column:
        return F.array(F.lit(ALL_LEVELS), AXES["care_level"].of_key(level))

    return Axis("care_level", "dim_care_level", get_level_groups, overlapping=True)


def build_period_axis(periods: Sequence[Period]) -> Axis:
    """Build a `period_index` axis for periods that may overlap, such as months and their half-year."""

    def get_period_indexes(day: Column) -> Column:
        return F.array(
            *(
                F.when(day.between(p.start, p.end), index)
                for index, p in enumerate(periods)
            )
        )

    return Axis("period_index", "dim_date", get_period_indexes, overlapping=True)


AXES = {
    axis.name: axis
    for axis in (
        Axis("community_id", "dim_community", lambda community_id: community_id),
        Axis("state", "dim_community", state_of),
        Axis("region", "dim_community", region_of),
        Axis("scope_name", "dim_community", scopes_of, overlapping=True),
        Axis("date", "dim_date", lambda day: day),
        Axis("year", "dim_date", F.year),
        Axis("month_number", "dim_date", F.month),
        Axis("month_name", "dim_date", lambda day: F.date_format(day, "MMMM")),
        Axis("month_start", "dim_date", month_start),
        Axis(
            "care_level",
            "dim_care_level",
            lambda level: F.when(level.isin(*CARE_LEVELS), level),
        ),
        Axis("gender", "dim_resident"),
        Axis("unit_type", "dim_unit"),
    )
}


def resolve(by: Sequence[Axis | str]) -> list[Axis]:
    """Resolve axis names to `Axis` objects, passing existing objects through unchanged."""
    unknown = [axis for axis in by if isinstance(axis, str) and axis not in AXES]
    if unknown:
        raise ValueError(
            f"Cannot group by {unknown}; the named axes are {sorted(AXES)}"
        )
    return [AXES[axis] if isinstance(axis, str) else axis for axis in by]


def get_axis_names(axes: Sequence[Axis]) -> list[str]:
    """Return the grouping column names of the given axes."""
    return [axis.name for axis in axes]


def label(
    df: DataFrame, foreign_keys: dict[str, str], axes: Sequence[Axis], star: Layer
) -> DataFrame:
    """Add each axis's grouping column using the dimension keys in `foreign_keys`. Rows in no group are dropped.

    For a date axis, `df` must already be filtered to the calendar range.
    """
    for axis in axes:
        if axis.dimension not in foreign_keys:
            raise ValueError(
                f"This measure cannot be grouped by {axis.name}: {axis.dimension} does not reach it"
            )
        key = foreign_keys[axis.dimension]
        if axis.of_key is None:
            df = salted_join(
                df.drop(axis.name),
                star.table(axis.dimension).select(key, axis.name),
                [key],
            )
        else:
            groups = axis.of_key(F.col(key))
            df = df.withColumn(
                axis.name, F.explode(groups) if axis.overlapping else groups
            )
        if axis.overlapping or axis.dimension != "dim_date":
            df = df.filter(F.col(axis.name).isNotNull())
    return df

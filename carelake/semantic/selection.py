"""Dimension filters and their propagation to fact tables."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import CARE_LEVELS, REGIONS, Period
from carelake.functions.dates import month_start, within
from carelake.operators.dedup import select_deduplicated
from carelake.operators.skew import salted_join
from carelake.plans.gold import FACTS, FactSpec, open_star
from carelake.plans.layout import Layer


@dataclass(frozen=True, eq=False)
class Selection:
    """Filters on any of the five dimensions. None leaves a dimension unfiltered.

    A filter propagates only to fact tables related to its dimension. Rows with a null or unknown key are
    dropped if that dimension is filtered and kept otherwise. `residents` and `units` are predicates,
    given as a Column or SQL string, on the columns of `dim_resident` and `dim_unit`.

    `period` must fall within `calendar`, which defaults to the star schema's calendar.
    """

    regions: Collection[str] | None = None
    states: Collection[str] | None = None
    communities: Collection[str] | None = None
    period: Period | None = None
    care_levels: Collection[str] | None = None
    residents: Column | str | None = None
    units: Column | str | None = None
    calendar: Period | None = None

    def __post_init__(self) -> None:
        for name in ("regions", "states", "communities", "care_levels"):
            if isinstance(getattr(self, name), str):
                raise TypeError(
                    f"{name} takes a collection of names, not a single string"
                )

    def community_ids(self) -> list[str] | None:
        """Return the selected community IDs, or None if that dimension is unfiltered."""
        filters = (self.regions, self.states, self.communities)
        if all(allowed_values is None for allowed_values in filters):
            return None
        return [
            community
            for region in REGIONS
            for community in region.communities
            if all(
                allowed_values is None or value in allowed_values
                for allowed_values, value in zip(
                    filters, (region.name, region.state, community)
                )
            )
        ]

    def apply(self, star: Layer) -> Layer:
        """Return the star schema with the filters applied to its fact tables.

        Communities, dates and care levels are fixed lists, so their filters become foreign key predicates
        that are pushed down to the scans. Only the resident and unit dimensions, which grow, need a semi-join.
        """
        return star.restrict(
            lambda name, df: (
                self._filter(FACTS[name], df, star) if name in FACTS else df
            )
        )

    def _filter(self, fact: FactSpec, df: DataFrame, star: Layer) -> DataFrame:
        foreign_keys = fact.relationships
        if (communities := self.community_ids()) is not None:
            df = df.filter(F.col("community_id").isin(*communities))
        if self.period is not None:
            df = df.filter(within(fact.calendar_date, self.days(star)))
        if self.care_levels is not None and "dim_care_level" in foreign_keys:
            df = df.filter(F.col("care_level").isin(*self.levels()))
        for dimension, condition in (
            ("dim_resident", self.residents),
            ("dim_unit", self.units),
        ):
            if condition is not None and dimension in foreign_keys:
                matching_keys_df = (
                    star.table(dimension)
                    .filter(condition)
                    .select(foreign_keys[dimension])
                )
                # Deduplicate first, because identical rows would all get the same salt.
                df = salted_join(
                    select_deduplicated(df, *fact.columns),
                    matching_keys_df,
                    [foreign_keys[dimension]],
                    "left_semi",
                )
        return df

    def levels(self) -> list[str]:
        """Return the selected canonical care levels."""
        return [
            level
            for level in CARE_LEVELS
            if self.care_levels is None or level in self.care_levels
        ]

    def calendar_of(self, star: Layer) -> Period:
        """Return the full date range available to measures, including dates outside the selected period."""
        return self.calendar or star.calendar

    def days(self, star: Layer) -> Period:
        """Return the selected period, defaulting to the full calendar.

        Raises `ValueError` if the period extends outside the calendar, as its measures would be incomplete.
        """
        calendar = self.calendar_of(star)
        if self.period is not None and self.period not in calendar:
            raise ValueError(
                f"The period {self.period} reaches outside the calendar, {calendar}"
            )
        return self.period or calendar


# Memory care in the South in early 2025, for residents admitted since 2024.
RECENT_SOUTHERN_MEMORY_CARE = Selection(
    regions=["South"],
    period=Period(date(2025, 2, 1), date(2025, 4, 30)),
    care_levels=["Memory Care"],
    residents="admit_date >= DATE '2024-01-01'",
)


def count_rows_by_month(star: Layer) -> DataFrame:
    """Count the rows in each fact table by community and month."""

    def select_group_keys(fact_name: str) -> DataFrame:
        month = month_start(FACTS[fact_name].calendar_date).alias("month_start")
        return star.columns(fact_name, "community_id", month).withColumn(
            "table_name", F.lit(fact_name)
        )

    combined_df = star.stack(FACTS, select_group_keys)
    return combined_df.groupBy("table_name", "community_id", "month_start").agg(
        F.count("*").alias("selected_rows")
    )


def star_filter(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = RECENT_SOUTHERN_MEMORY_CARE,
) -> DataFrame:
    """Count the rows in each fact table that match the dimension filters, by community and month."""
    return count_rows_by_month(selection.apply(open_star(spark, data_dir)))

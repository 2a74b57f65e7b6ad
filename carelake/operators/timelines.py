"""Keyed time-series operators: as-of joins, trailing sums, validity periods and interval overlaps.

A timeline has at most one row per key and day. Windows here run only over timelines and the distinct
(day, salt) pairs being looked up, so their size is bounded by the date range rather than by a key's
row count. No operator does a pairwise self-join of a key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from carelake.operators.frames import union_all
from carelake.operators.skew import SALT, with_salt

_DAY = "_day"


def asof_join(
    df: DataFrame,
    timeline: DataFrame,
    key: str,
    on: str,
    timeline_on: str,
    forward: bool = False,
) -> DataFrame:
    """Add the latest non-null value of each timeline column for each row's key, on or before the row's date.

    With `forward`, use the earliest value on or after the date. Unmatched rows get null. Put values
    that must come from the same timeline entry in one struct column.
    """
    value_columns = [
        name for name in timeline.columns if name not in (key, timeline_on)
    ]
    by_day = Window.partitionBy(key).orderBy(F.desc(_DAY) if forward else _DAY)
    asof_values = [
        F.last(name, ignorenulls=True).over(_cumulative_window(by_day, 0)).alias(name)
        for name in value_columns
    ]
    return _evaluate_timeline_windows(
        df, timeline, key, on, timeline_on, asof_values
    ).select(*df.columns, *value_columns)


def trailing_sums(
    df: DataFrame, timeline: DataFrame, key: str, on: str, timeline_on: str, days: int
) -> DataFrame:
    """Add per-key rolling sums of the timeline counts over the `days` days ending on each row's date."""
    count_columns = [
        name for name in timeline.columns if name not in (key, timeline_on)
    ]
    # Subtracting two cumulative sums takes one pass, whereas a sliding frame is recomputed for each row.
    sums = [
        (_cumulative_sum(name, key, 0) - _cumulative_sum(name, key, -days)).alias(name)
        for name in count_columns
    ]
    return (
        _evaluate_timeline_windows(df, timeline, key, on, timeline_on, sums)
        .select(*df.columns, *count_columns)
        .fillna(0, count_columns)
    )


def build_validity_periods(
    timeline: DataFrame, key: str, on: str, value_column: str
) -> DataFrame:
    """Collapse a timeline of non-null values into SCD Type 2 periods, one per run of equal values.

    Returns the key, a 1-based `version`, the value, `valid_from`, the exclusive `valid_to` (null for the
    last period) and the number of timeline `entries` in the period.
    """
    by_day = Window.partitionBy(key).orderBy(on)
    change_count = F.count_if(
        ~F.col(value_column).eqNullSafe(F.lag(value_column).over(by_day))
    )
    periods = (
        timeline.withColumn("version", change_count.over(by_day).cast("int"))
        .groupBy(key, "version", value_column)
        .agg(F.min(on).alias("valid_from"), F.count("*").alias("entries"))
    )
    valid_to = F.lead("valid_from").over(Window.partitionBy(key).orderBy("version"))
    return periods.select(
        key,
        "version",
        value_column,
        "valid_from",
        valid_to.alias("valid_to"),
        "entries",
    )


def count_overlaps(
    intervals: DataFrame, key: str, start: str, end: str, output_column: str
) -> DataFrame:
    """Add to each interval the number of other intervals with the same key that overlap it by at least a day.

    Intervals are half-open, [`start`, `end`); `end` must be after `start`, or null if open-ended. An interval's
    overlap count is the number that start before its end, minus those that end by its start, minus itself.
    """
    open_end_sentinel = 2**30
    salted = with_salt(intervals).withColumns(
        {
            "_start": F.unix_date(start),
            "_end": F.coalesce(F.unix_date(end), F.lit(open_end_sentinel)),
        }
    )
    endpoint_counts = (
        salted.select(
            key, SALT, F.posexplode(F.array("_start", "_end")).alias("_is_end", _DAY)
        )
        .groupBy(key, _DAY, SALT)
        .agg(
            F.count_if(F.col("_is_end") == 0).alias("_begun"),
            F.sum("_is_end").alias("_over"),
        )
    )
    by_day = Window.partitionBy(key).orderBy(_DAY)
    running_counts = endpoint_counts.withColumns(
        {
            "_begun": F.sum("_begun").over(_cumulative_window(by_day, -1)),
            "_over": F.sum("_over").over(_cumulative_window(by_day, 0)),
        }
    )
    started_before_end = running_counts.select(
        key, SALT, F.col(_DAY).alias("_end"), "_begun"
    )
    ended_by_start = running_counts.select(
        key, SALT, F.col(_DAY).alias("_start"), "_over"
    )
    return (
        salted.join(started_before_end, [key, SALT, "_end"])
        .join(ended_by_start, [key, SALT, "_start"])
        .select(
            *intervals.columns,
            (F.col("_begun") - F.col("_over") - 1).alias(output_column),
        )
    )


def _evaluate_timeline_windows(
    df: DataFrame,
    timeline: DataFrame,
    key: str,
    on: str,
    timeline_on: str,
    window_exprs: Sequence[Column],
) -> DataFrame:
    """Evaluate window expressions over the timeline at the key and date of each row."""
    entries = timeline.withColumn(_DAY, F.unix_date(timeline_on))
    salted = with_salt(df).withColumn(_DAY, F.unix_date(on))
    join_keys = [key, _DAY, SALT]
    lookups = salted.select(*join_keys).distinct()
    windowed = (
        union_all([entries, lookups])
        .dropna(subset=[key, _DAY])
        .select(*join_keys, *window_exprs)
    )
    return salted.join(windowed.filter(F.col(SALT).isNotNull()), join_keys, "left")


def _cumulative_sum(column: str, key: str, offset: int) -> Column:
    by_day = Window.partitionBy(key).orderBy(_DAY)
    return F.zeroifnull(F.sum(column).over(_cumulative_window(by_day, offset)))


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rangeBetween(Window.unboundedPreceding, offset)

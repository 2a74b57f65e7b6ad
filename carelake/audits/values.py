"""Audits of raw values for data-quality issues that cleaning would mask."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import (
    FEED_COLUMNS,
    INCIDENTS,
    LEASES,
    LINEAGE_COLUMNS,
    RESIDENTS,
    SHIFTS,
)
from carelake.functions.numbers import distinct_sketch, sum_where
from carelake.functions.parsing import parse_date
from carelake.functions.text import column_named
from carelake.operators.frames import union_all
from carelake.operators.frequency import find_frequent_values
from carelake.plans.cleaning import COMMUNITY_RULE, build_cast_expressions
from carelake.plans.layout import open_bronze
from carelake.session import map_concurrently
from carelake.sources.tables import feed_schema

# Id columns where staff are known to enter shared badge ids and placeholder values.
SHARED_ID_COLUMNS = (
    (SHIFTS, "employee_id"),
    (INCIDENTS, "resident_id"),
    (INCIDENTS, "reported_by"),
    (LEASES, "unit_id"),
)
IMPLAUSIBLE_SHARE = 0.005


def typing_losses(raw: DataFrame, source: str) -> DataFrame:
    """Count non-null values that become null when cast, per file and column, with the minimum as an example."""
    cast_exprs = build_cast_expressions(raw, source)

    def build_cast_outcome(name: str) -> Column:
        lost_value = F.when(cast_exprs[name].isNull(), F.col(name))
        return F.struct(
            F.isnotnull(name).alias("is_filled"), lost_value.alias("lost")
        ).alias(name)

    outcomes_df = raw.select(
        "source_file", *map(build_cast_outcome, cast_exprs)
    ).unpivot("source_file", None, "column_name", "outcome")
    # Spark uses a sort-based aggregate for min() on strings, so pre-aggregate to reduce the rows sorted.
    counts_df = outcomes_df.groupBy(
        "source_file", "column_name", "outcome.is_filled", "outcome.lost"
    ).count()
    non_null_count = sum_where(F.col("is_filled"), "count")
    lost_count = sum_where(F.isnotnull("lost"), "count")
    return counts_df.groupBy("source_file", "column_name").agg(
        F.sum("count").alias("row_count"),
        non_null_count.alias("filled_values"),
        lost_count.alias("lost_values"),
        F.try_divide(lost_count, non_null_count).alias("lost_share"),
        F.min("lost").alias("example_value"),
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null counts, min/max lengths and approximate distinct counts per file and column in a single scan."""

    def build_column_profile(name: str) -> Column:
        value = column_named(name)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            F.hll_sketch_estimate(distinct_sketch(value)).alias("approx_distinct"),
        )

    profiles = F.array(
        *(
            build_column_profile(name)
            for name in raw.columns
            if name not in LINEAGE_COLUMNS
        )
    )
    return (
        raw.groupBy("source_file")
        .agg(profiles.alias("columns"))
        .select("source_file", F.inline("columns"))
    )


def recover_stay_dates(raw_residents_df: DataFrame) -> DataFrame:
    """Return each resident's admit and discharge dates with month-first parsing enabled, flagging any that change."""
    valid_df = COMMUNITY_RULE.enforce(raw_residents_df).filter(
        F.col("resident_id").isNotNull()
    )
    admit = F.col("admit_date")
    discharge = F.col("discharge_date")
    stays_df = valid_df.groupBy("resident_id").agg(
        F.min(parse_date(admit, month_first=True)).alias("admit_date"),
        F.max(parse_date(discharge, month_first=True)).alias("discharge_date"),
        F.min(parse_date(admit)).alias("standard_admit"),
        F.max(parse_date(discharge)).alias("standard_discharge"),
    )
    dates_match = admit.eqNullSafe(F.col("standard_admit")) & discharge.eqNullSafe(
        F.col("standard_discharge")
    )
    return stays_df.select(
        "resident_id", "admit_date", "discharge_date", (~dates_match).alias("changed")
    )


def _audit_feeds(
    spark: SparkSession, data_dir: str, audit_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    bronze = open_bronze(spark, data_dir)

    def audit_feed(feed: str) -> DataFrame:
        return audit_fn(bronze.read(feed), feed).select(
            F.lit(feed).alias("source"), "*"
        )

    return union_all(map_concurrently(spark, audit_feed, FEED_COLUMNS))


def coercion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that type coercion silently converts to null, per feed, file and column."""
    return _audit_feeds(spark, data_dir, typing_losses)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column in each monthly file to help detect data drift."""
    return _audit_feeds(spark, data_dir, lambda raw, _: profile_columns(raw))


def date_format_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover month-first admit and discharge dates and flag residents whose dates differ from standard cleaning."""
    return recover_stay_dates(
        open_bronze(spark, data_dir).read(RESIDENTS, feed_schema(RESIDENTS))
    )


def approx_placeholder_ids(
    spark: SparkSession, data_dir: str, share: float = IMPLAUSIBLE_SHARE
) -> DataFrame:
    """Find likely shared badge and placeholder ids: values that account for an implausible share of a feed's rows."""
    bronze = open_bronze(spark, data_dir)

    def find_frequent_ids(feed_column: tuple[str, str]) -> DataFrame:
        feed, column = feed_column
        return find_frequent_values(
            bronze.read(feed, feed_schema(feed)), column, share
        ).select(
            F.lit(feed).alias("source"),
            F.lit(column).alias("column_name"),
            F.col("value").alias("id_value"),
            "filled_rows",
            F.col("rows").alias("approx_rows"),
        )

    return union_all(map_concurrently(spark, find_frequent_ids, SHARED_ID_COLUMNS))

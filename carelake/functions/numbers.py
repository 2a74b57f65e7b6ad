"""Numeric column expressions: percentages, range checks and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimals; null if `denominator` is 0.

    Rounding uses integer arithmetic because a double cannot represent a tie such as 1.005 exactly.
    """
    divisor = F.nullifzero(denominator).cast("decimal(19,0)")
    hundredths = F.call_function(
        "div", F.col(numerator).cast("decimal(19,0)") * 20_000 + divisor, divisor * 2
    )
    return hundredths / 100.0


def null_if_out_of_range(column: str, bounds: tuple[int, int]) -> Column:
    """Replace values outside the inclusive `bounds` with null."""
    return F.when(F.col(column).between(*bounds), F.col(column))


def sum_where(condition: Column, column: str) -> Column:
    """Sum `column` over the rows that match `condition`, returning 0 if there are none."""
    return F.zeroifnull(F.sum(F.when(condition, F.col(column))))


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch.

    The 2^14 buckets use at most 16 KB and give a standard error of 0.8%. Values are hashed first
    because the sketch would otherwise ignore empty strings.
    """
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), 14)

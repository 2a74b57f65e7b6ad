"""Order statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the top `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= limit)


def with_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    output_column: str,
) -> DataFrame:
    """Add each group's exact median, given the row count of each value in `weight_column`.

    Intended for low-cardinality values, such as days: only their histogram is sorted. Nulls are
    ignored, and an even row count gives the mean of the two middle values.
    """
    window = Window.partitionBy(*keys)
    row_count = F.sum(F.when(F.col(value_column).isNotNull(), F.col(weight_column)))
    cumulative = histogram.withColumn(
        "_past_middle",
        row_count.over(window.orderBy(value_column)) * 2 - row_count.over(window),
    )
    lower = F.min(F.when(F.col("_past_middle") >= 0, F.col(value_column))).over(window)
    upper = F.min(F.when(F.col("_past_middle") > 0, F.col(value_column))).over(window)
    return cumulative.select(
        *histogram.columns, ((lower + upper) / 2).alias(output_column)
    )

"""Find the most frequent values (heavy hitters) in a column."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def find_frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return each `value` whose exact count (`rows`) is at least `min_support` of the non-null total (`filled_rows`).

    Partial aggregation shuffles a frequent value only once per scan task. Each row is also counted under a null
    key, which gives the total in the same pass. At most 1 / min_support values can reach the threshold.
    """
    non_null = df.filter(F.col(column).isNotNull())
    counts = (
        non_null.select(F.explode(F.array(column, F.lit(None))).alias("value"))
        .groupBy("value")
        .count()
    )
    top_values = (
        counts.orderBy(F.desc("count"))
        .limit(ceil(1 / min_support) + 1)
        .agg(
            F.max("count").alias("filled_rows"),
            F.collect_list(F.struct("value", "count")).alias("leaders"),
        )
    )
    return top_values.select(
        F.inline("leaders").alias("value", "rows"), "filled_rows"
    ).filter(
        F.col("value").isNotNull()
        & (F.col("rows") / F.col("filled_rows") >= min_support)
    )

"""Compute running totals over a global sort order without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.storage import shuffle_partitions, store_bucketed_table
from carelake.operators.frames import create_local_dataframe
from carelake.session import materialize


def store_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize `df` with a unique `serial` id that distinguishes duplicate rows and is stable across retries."""
    return materialize(df.withColumn("serial", F.monotonically_increasing_id()))


def store_range_partitioned(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Store `df` range-partitioned by `keys`, with an ascending `range` id. Equal keys share a range.

    Spark samples the data to choose range boundaries, so they must be fixed before aggregating by range.
    """
    num_buckets = shuffle_partitions(df)
    range_id = F.element_at(
        _distinct_bucket_keys(df.sparkSession, num_buckets), F.spark_partition_id() + 1
    )
    return store_bucketed_table(
        df.repartitionByRange(*keys).withColumn("range", range_id), "range", num_buckets
    )


def with_running_totals(
    partitioned_df: DataFrame, sort_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `start`, the sum of `value_col` over all preceding rows, and `position`, the zero-based row number.

    `sort_keys` must identify rows uniquely and begin with the range partitioning keys. One sum and one count per
    range are collected to the driver.
    """
    totals = sorted(
        partitioned_df.groupBy("range").agg(F.sum(value_col), F.count("*")).collect()
    )
    range_ids, sums, counts = zip(*totals) if totals else ((), (), ())
    offset_rows = zip(
        range_ids, accumulate(sums, initial=0), accumulate(counts, initial=0)
    )
    offsets = create_local_dataframe(
        partitioned_df.sparkSession, offset_rows, "range int, start long, position long"
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(F.broadcast(offsets), "range").withColumns(
        {
            "start": F.col("start")
            + F.sum(value_col).over(running_window)
            - F.col(value_col),
            "position": F.col("position") + F.count("*").over(running_window) - 1,
        }
    )


def _distinct_bucket_keys(spark: SparkSession, num_buckets: int) -> Column:
    """Return ascending keys that hash to distinct buckets. Sequential ids would put several ranges in one task."""
    num_candidates = 16 * num_buckets
    candidates = spark.range(num_candidates, numPartitions=1).select(
        F.col("id").cast("int")
    )
    bucket_min_keys = (
        candidates.groupBy(F.pmod(F.hash("id"), F.lit(num_buckets)))
        .agg(F.min("id"))
        .collect()
    )
    keys = sorted(key for _, key in bucket_min_keys) + list(
        range(num_candidates, num_candidates + num_buckets - len(bucket_min_keys))
    )
    return F.split(F.lit(",".join(map(str, keys))), ",").cast("array<int>")

"""Aggregations with bounded task sizes for high-cardinality keys.

Spark partially aggregates each input split before the shuffle. With nearly unique keys this saves nothing, and the task
holds or spills its entire split, decoded to many times its Parquet size. These helpers repartition first instead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import column_named

ROWS_PER_TASK = 250_000
MOST_ROWS_PER_TASK = 2_000_000

# Spark bypasses the shuffle sort up to this many partitions, so let tasks grow somewhat before exceeding it.
_UNSORTED_PARTITIONS = 200
_SAMPLE_ROWS_PER_TASK = 100


def task_count(row_count: int) -> int:
    """Return the number of tasks to use for `row_count` rows."""
    return max(
        min(ceil(row_count / ROWS_PER_TASK), _UNSORTED_PARTITIONS),
        ceil(row_count / MOST_ROWS_PER_TASK),
        1,
    )


def is_well_partitioned(rows: DataFrame) -> bool:
    """Return whether `rows` needs more than one task and no partition exceeds `MOST_ROWS_PER_TASK`."""
    partition_sizes = rows.groupBy(F.spark_partition_id()).count()
    row_count, max_partition_size = partition_sizes.agg(
        F.zeroifnull(F.sum("count")), F.max("count")
    ).first()
    return task_count(row_count) > 1 and max_partition_size <= MOST_ROWS_PER_TASK


def build_hot_key_condition(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> Column | None:
    """Build a predicate matching keys that would fill about half a task or more, or return None if there are none.

    Hot keys are estimated from a sample, so the predicate may guide partitioning but must never affect results.
    """
    if (num_tasks := task_count(row_count)) == 1:
        return None
    key_hash = F.xxhash64(*map(column_named, keys))
    sample = rows.sample(
        min(_SAMPLE_ROWS_PER_TASK * num_tasks / row_count, 1.0), seed=0
    )
    hot_keys = (
        sample.groupBy(key_hash.alias("key"))
        .count()
        .filter(F.col("count") >= _SAMPLE_ROWS_PER_TASK / 2)
        .collect()
    )
    return key_hash.isin([row.key for row in hot_keys]) if hot_keys else None


def aggregate_by_key_partition(
    rows: DataFrame, keys: Sequence[str], agg_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition by `keys` and apply `agg_fn`, which must group by at least those keys. Counts the rows eagerly.

    Hot keys and tables that fit in one task still use partial aggregation before the shuffle.
    """
    # Exclude floating-point keys: Spark groups by their normalised form, which would cause a second shuffle.
    keys = [
        name
        for name, dtype in rows.dtypes
        if name in keys and dtype not in ("float", "double")
    ]
    row_count = rows.count()
    if (num_tasks := task_count(row_count)) == 1 or not keys:
        return agg_fn(rows)
    num_tasks = max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)

    def repartition_and_aggregate(df: DataFrame) -> DataFrame:
        return agg_fn(df.repartition(num_tasks, *map(column_named, keys)))

    if (is_hot_key := build_hot_key_condition(rows, keys, row_count)) is None:
        return repartition_and_aggregate(rows)
    return repartition_and_aggregate(rows.filter(~is_hot_key)).union(
        agg_fn(rows.filter(is_hot_key))
    )

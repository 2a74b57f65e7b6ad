"""Split rows into contiguous, size-balanced shards using a global prefix sum of row sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.corpus import doc_id, unwrap_rows, sanitized_text, wrap_row
from carelake.llm.ordering import (
    with_running_totals,
    store_range_partitioned,
    store_with_row_ids,
)

ID_BYTES = 8
GROUP_PARTS_PER_SHARD = 100


def document_size() -> Column:
    """Return a document's size in bytes: its UTF-8 text plus its id."""
    return F.octet_length(sanitized_text()).cast("long") + ID_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, key: Column
) -> DataFrame:
    """Add or replace the columns `size`, `shard` (zero-based) and `slot` (consecutive from 0 within each shard).

    Rows are sorted by `key`, then `doc_id`, nulls first, and split at equal intervals of cumulative size. Rows with
    the same key form a group, which is assigned to the shard containing its midpoint. A group is split only if it
    exceeds both the largest row and 1% of the target size, so no shard deviates from the target by more than that.

    Every row gets its own slot, including duplicates. A null size is treated as 0. Shards can be empty if there are
    too few rows or a single row spans them. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size = F.coalesce(size.cast("long"), F.lit(0))
    sized_df = store_with_row_ids(
        df.select(wrap_row(df), doc_id(), size.alias("size"), key.alias("key"))
    )
    total_size, max_row_size = (
        value or 1 for value in sized_df.agg(F.sum("size"), F.max("size")).first()
    )

    # Each oversized group exceeds 1% of a shard, so there are at most 100 per shard to broadcast.
    max_group_size = max(
        max_row_size, total_size // (num_shards * GROUP_PARTS_PER_SHARD)
    )
    group_sizes = sized_df.groupBy(F.col("key").alias("large_key")).agg(
        F.sum("size").alias("large_size")
    )
    oversized_groups = F.broadcast(
        group_sizes.filter(F.col("large_size") > max_group_size)
    )
    is_oversized = F.col("large_size").isNotNull()
    keyed_df = sized_df.join(
        oversized_groups, F.col("key").eqNullSafe(F.col("large_key")), "left"
    ).select(
        *sized_df.columns,
        *(
            F.when(is_oversized, F.col(name)).alias(f"own_{name}")
            for name in ("doc_id", "serial")
        ),
    )

    group_cols = ["key", "own_doc_id", "own_serial"]
    cumulative_df = with_running_totals(
        store_range_partitioned(keyed_df, group_cols),
        [*group_cols, "doc_id", "serial"],
        "size",
    )
    group_window = Window.partitionBy("range", *group_cols)
    doubled_midpoint = (
        2 * F.min("start").over(group_window) + F.sum("size").over(group_window)
    ).cast("decimal(20,0)")
    shard = F.least(
        F.call_function("div", doubled_midpoint * num_shards, F.lit(2 * total_size)),
        F.lit(num_shards - 1),
    )
    sharded_df = cumulative_df.withColumn("shard", shard.cast("int"))
    shard_offsets = sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    result_df = sharded_df.join(F.broadcast(shard_offsets), "shard").withColumn(
        "slot", F.col("position") - F.col("first")
    )
    return unwrap_rows(result_df, "size", "shard", "slot")


def write_shards(documents: DataFrame, num_shards: int, path: str) -> None:
    """Write documents in `doc_id` order to new Parquet partitions `{path}/shard=N`, balanced by byte size."""
    sharded_df = assign_shards(documents, num_shards, document_size(), F.col("doc_id"))
    sharded_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )

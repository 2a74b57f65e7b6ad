"""Materialize intermediate tables in the shared work directory so downstream steps can avoid another shuffle."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from carelake.operators.skew import broadcast_if_small
from carelake.session import materialize, new_work_folder

MAX_BUCKETS = 100_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count before adaptive coalescing."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        int(conf.get("spark.sql.shuffle.partitions")), int(initial_partitions or 0)
    )


def store_bucketed_table(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize `df` as a bucketed table so that aggregations, windows and joins on `key` need no shuffle.

    Bucketing requires a catalog table. The catalog entry is dropped immediately, but the data files remain.
    """
    spark = df.sparkSession
    table_name = f"carelake_{uuid.uuid4().hex}"
    df.write.bucketBy(min(num_buckets, MAX_BUCKETS), key).saveAsTable(
        table_name,
        format="parquet",
        path=new_work_folder(spark, "bucketed"),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table for a join with a larger table.

    The rows are counted and broadcast if there are few enough. Otherwise both sides of the join are plain shuffles,
    which lets adaptive query execution split skewed keys.
    """
    return broadcast_if_small(materialize(df))

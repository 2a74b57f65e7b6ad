"""Joins that handle key skew without dropping rows.

Placeholder IDs, shared badges and null keys all cause skew. Each row gets a salt derived from its content,
which spreads a hot key across tasks. The other side is replicated only for the (key, salt) pairs that
occur, so rare keys add no overhead and hot keys need not be known in advance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
MAX_SALTS = 1024
MAX_BROADCAST_ROWS = 100_000


def build_salt_column(df: DataFrame, *columns: str, per_task: int = 1) -> Column:
    """Build a salt with `per_task` buckets per shuffle partition, capped at `MAX_SALTS`. Stable across task retries."""
    num_buckets = min(
        per_task * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_SALTS,
    )
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def with_salt(df: DataFrame) -> DataFrame:
    """Add a salt column derived from the whole row."""
    return df.withColumn(SALT, build_salt_column(df, *df.columns))


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `skewed_df`, which may contain hot keys, to a `lookup_df` that may be too large to broadcast.

    `lookup_df` should have few rows per key. `how` is "left", "inner", "left_semi" or "left_anti".
    """
    salt_column = "_join_salt"
    # Salts hash to arbitrary partitions, so several per task are needed to balance the load.
    salted = skewed_df.withColumn(
        salt_column, build_salt_column(skewed_df, *skewed_df.columns, per_task=8)
    )
    replicated = (
        salted.select(*keys, salt_column).distinct().join(lookup_df, list(keys))
    )
    joined = salted.join(replicated, [*keys, salt_column], how)
    return joined.select(
        *skewed_df.columns,
        *(name for name in joined.columns if name not in salted.columns),
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count `df` and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df

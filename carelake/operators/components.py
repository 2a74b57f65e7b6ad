"""Connected components, for finding IDs that are transitively linked by shared values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.skew import SALT, build_salt_column, salted_join
from carelake.session import materialize


def build_group_edges(
    df: DataFrame, group_keys: Sequence[str], node_column: str
) -> DataFrame:
    """Build edges (`node`, `parent`) that connect all nodes in each group, with at most one edge per row.

    Groups are split into salt buckets. Each node links to its bucket's minimum, and one row per bucket
    links that to the group's minimum, so no task holds an entire large group.
    """
    bucket_window = Window.partitionBy(*group_keys, SALT).orderBy(node_column)
    bucket_edges = df.withColumn(SALT, build_salt_column(df, node_column)).select(
        *group_keys,
        F.col(node_column).alias("node"),
        F.first(node_column).over(bucket_window).alias("parent"),
        F.when(F.row_number().over(bucket_window) > 1, F.col(SALT)).alias(SALT),
    )
    edges = bucket_edges.select(
        "node",
        F.min("parent").over(Window.partitionBy(*group_keys, SALT)).alias("parent"),
    )
    return edges.filter(F.col("node") != F.col("parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node, where `root` is the minimum node in its component.

    `edges` has the columns `node` and `parent`; either may be the larger. This uses the alternating
    large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014). The edge count never grows, and the number of iterations is logarithmic in the path length.
    """
    edges = materialize(
        edges.select(
            F.greatest("node", "parent").alias("node"),
            F.least("node", "parent").alias("parent"),
        )
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )
    while not is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    with_grandparent = salted_join(
        edges, _get_min_parents(edges).withColumnRenamed("node", "parent"), ["parent"]
    )
    return with_grandparent.select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and link its other parents to that minimum."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    with_min_parent = salted_join(edges, _get_min_parents(edges), ["node"])
    return with_min_parent.select(
        child.alias("node"), F.col("least").alias("parent")
    ).distinct()


def is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("has_parent").alias("has_parent"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("has_parent") == 1) & (F.col("degree") > 1)).isEmpty()

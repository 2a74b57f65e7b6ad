"""Entity resolution for people recorded under multiple resident ids, which inflates the census."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import RESIDENTS, UNKNOWN_BIRTH_DATE
from carelake.functions.text import strip_lower
from carelake.operators.components import connected_components, build_group_edges
from carelake.operators.skew import salted_join
from carelake.plans.silver import open_silver

_MATCH_COLUMNS = ("first_name", "last_name", "dob", "admit_date")


def build_identity_edges(residents_df: DataFrame) -> DataFrame:
    """Build edges between ids that match on at least three of first name, last name, birth date and admit date.

    Two records match on three columns if and only if they are equal with the fourth masked. Each record
    is therefore grouped by four match keys, which avoids pairwise comparisons.
    """
    records_df = (
        residents_df.filter(F.col("resident_id").isNotNull())
        .select("resident_id", *_MATCH_COLUMNS)
        .distinct()
    )
    normalized_df = records_df.withColumns(
        {
            "first_name": _normalize_name("first_name"),
            "last_name": _normalize_name("last_name"),
            "dob": F.nullif("dob", F.lit(UNKNOWN_BIRTH_DATE)),
        }
    )
    match_keys_df = normalized_df.withColumn(
        "blanked", F.explode(F.lit(list(range(len(_MATCH_COLUMNS)))))
    ).select(
        "resident_id",
        *(
            F.when(F.col("blanked") != index, F.col(column)).alias(column)
            for index, column in enumerate(_MATCH_COLUMNS)
        ),
    )
    return build_group_edges(
        match_keys_df.dropna(
            thresh=len(_MATCH_COLUMNS) - 1, subset=list(_MATCH_COLUMNS)
        ),
        _MATCH_COLUMNS,
        "resident_id",
    )


def _normalize_name(column: str) -> Column:
    return F.nullif(strip_lower(F.col(column)), F.lit(""))


def resolve_identities(residents_df: DataFrame) -> DataFrame:
    """Map each resident id to its canonical person id (the minimum id in its cluster) and the cluster size."""
    aliases_df = connected_components(build_identity_edges(residents_df)).toDF(
        "resident_id", "person_id"
    )
    cluster_sizes_df = aliases_df.groupBy("person_id").agg(
        (F.count("*") + 1).alias("id_count")
    )
    linked_df = salted_join(aliases_df, cluster_sizes_df, ["person_id"]).unionByName(
        cluster_sizes_df.withColumn("resident_id", F.col("person_id"))
    )
    return (
        residents_df.select("resident_id")
        .dropna()
        .distinct()
        .join(linked_df, "resident_id", "left")
        .select(
            "resident_id",
            F.coalesce("person_id", "resident_id").alias("person_id"),
            F.coalesce("id_count", F.lit(1)).alias("id_count"),
        )
    )


def resident_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resident ids that belong to the same person by transitively matching near-duplicate records."""
    return resolve_identities(open_silver(spark, data_dir).with_repeats(RESIDENTS))

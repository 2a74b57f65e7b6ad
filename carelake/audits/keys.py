"""Key audits for duplicate rows, grain violations and referential integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import LINEAGE_COLUMNS, SHIFTS
from carelake.functions.numbers import sum_where
from carelake.operators.dedup import deduplicate_across_files, fingerprint
from carelake.operators.frames import create_local_dataframe, union_all
from carelake.plans.gold import DIMENSION_KEYS, FACTS, open_star
from carelake.plans.layout import Layer, open_bronze

_ROW_HASH_COLUMNS = ("version_high", "version_low")


def find_duplicate_keys(star: Layer) -> DataFrame:
    """Return each fact table's duplicate keys with their row count and number of distinct row versions."""

    def select_row_hashes(name: str) -> DataFrame:
        key_id, *key_date = FACTS[name].grain
        hashed_df = star.columns(
            name,
            key_id,
            *key_date,
            *fingerprint(FACTS[name].columns, _ROW_HASH_COLUMNS),
        )
        return hashed_df.dropna(subset=list(FACTS[name].grain)).select(
            F.lit(name).alias("table_name"),
            F.col(key_id).alias("key_id"),
            (F.col(*key_date) if key_date else F.lit(None).cast("date")).alias(
                "key_date"
            ),
            *_ROW_HASH_COLUMNS,
        )

    key_counts_df = (
        star.stack(FACTS, select_row_hashes)
        .groupBy("table_name", "key_id", "key_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*_ROW_HASH_COLUMNS).alias("version_count"),
        )
    )
    return key_counts_df.filter(F.col("row_count") > 1)


def find_orphan_keys(star: Layer) -> DataFrame:
    """For each relationship, count the fact rows whose foreign key is null or missing from the dimension.

    Rows are pre-aggregated by key before the dimension join, so a placeholder id is looked up only once.
    """

    def select_foreign_keys(name: str) -> DataFrame:
        relationships = FACTS[name].relationships
        foreign_keys = F.array(
            *(
                _dimension_key(dimension, column)
                for dimension, column in relationships.items()
            )
        )
        return star.columns(name, *relationships.values()).select(
            F.lit(name).alias("fact_table"), F.inline(foreign_keys)
        )

    def select_dimension_keys(dimension: str) -> DataFrame:
        return (
            star.table(dimension)
            .select(_dimension_key(dimension, DIMENSION_KEYS[dimension]).alias("key"))
            .select("key.*")
        )

    join_keys = ["dim_table", "key"]
    dim_keys_df = star.stack(DIMENSION_KEYS, select_dimension_keys).withColumn(
        "is_known", F.lit(True)
    )
    joined_df = (
        star.stack(FACTS, select_foreign_keys)
        .groupBy("fact_table", *join_keys)
        .count()
        .join(dim_keys_df, join_keys, "left")
    )
    relationships_df = create_local_dataframe(
        star.spark,
        [
            (name, dimension, 0)
            for name, fact in FACTS.items()
            for dimension in fact.relationships
        ],
        "fact_table string, dim_table string, count long",
    )
    is_orphan = F.col("key").isNotNull() & F.col("is_known").isNull()
    return (
        union_all([relationships_df, joined_df])
        .groupBy("fact_table", "dim_table")
        .agg(
            F.sum("count").alias("fact_rows"),
            sum_where(F.col("key").isNull(), "count").alias("null_key_rows"),
            sum_where(is_orphan, "count").alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _dimension_key(dimension: str, column: str) -> Column:
    """Build a struct of the dimension name and its key as a string.

    Dates are encoded as epoch days, which are much cheaper to cast to a string.
    """
    key_string = (
        F.unix_date(column).cast("string") if dimension == "dim_date" else F.col(column)
    )
    return F.struct(F.lit(dimension).alias("dim_table"), key_string.alias("key"))


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that violate each fact's declared grain, distinguishing exact duplicates from conflicting records."""
    return find_duplicate_keys(open_star(spark, data_dir))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the star schema's twenty relationships for null and orphan foreign keys."""
    return find_orphan_keys(open_star(spark, data_dir))


def dedup_across_files(
    spark: SparkSession, data_dir: str, feed: str = SHIFTS
) -> DataFrame:
    """Deduplicate a raw feed (shifts by default) by dropping rows re-exported in later files, which Silver keeps."""
    raw = open_bronze(spark, data_dir).read(feed)
    return deduplicate_across_files(
        raw, [name for name in raw.columns if name not in LINEAGE_COLUMNS]
    )

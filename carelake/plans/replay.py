"""Replay quarantined rows into Silver and Gold with corrected community IDs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import column_named
from carelake.operators.frames import union_all
from carelake.plans.cleaning import COMMUNITY_RULE, get_valid_rows
from carelake.plans.gold import (
    DERIVED_DIMENSIONS,
    FACT_BY_SOURCE,
    FACTS,
    derive_star,
    build_fact,
)
from carelake.plans.layout import Layer, Warehouse
from carelake.session import map_concurrently
from carelake.sources.changes import FileChangeSet
from carelake.sources.delivery import list_exports
from carelake.sources.tables import read_stored_csv, overwrite_csv


def read_quarantine(warehouse: Warehouse, source: str) -> DataFrame:
    """Read a source's rows quarantined for invalid community IDs, cast to its Silver schema."""
    silver_df = warehouse.silver.read(source)
    paths_by_header = defaultdict(list)
    if warehouse.root.has(_get_quarantine_path(source)):
        for file in list_exports(
            warehouse.spark, warehouse.root.child(_get_quarantine_path(source))
        ):
            paths_by_header[file.header].append(file.path)
    dfs = [
        read_stored_csv(warehouse.spark, paths, header)
        for header, paths in paths_by_header.items()
        if header
    ]
    raw_df = union_all(
        [
            silver_df.limit(0).select(
                *(column_named(name).cast("string") for name in silver_df.columns)
            ),
            *dfs,
        ]
    )
    return raw_df.select(
        *(column_named(name).cast(dtype) for name, dtype in silver_df.dtypes)
    )


def replay_quarantine(
    spark: SparkSession,
    warehouse_dir: str,
    corrections: Mapping[str, str],
    run_timestamp: str,
) -> dict[str, int]:
    """Release the quarantined rows whose `community_id` is corrected to a valid one, and count them by source.

    They leave the quarantine and join Silver and their fact, and the dimensions are brought up to date. Each is
    also kept under `released`, with its `old_community_id`. All of that is one change, so a stop or a second call
    neither loses nor doubles a row. A later rebuild or sync starts from the exports again and undoes it.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    change_set = FileChangeSet(warehouse.root)
    has_gold = bool(warehouse.gold.names())
    old_ids, new_ids = (
        F.lit(list(ids)).cast("array<string>")
        for ids in (corrections, corrections.values())
    )
    corrected_id = F.try_element_at(F.map_from_arrays(old_ids, new_ids), "community_id")
    is_released = F.coalesce(COMMUNITY_RULE.accepts(corrected_id), F.lit(False))
    released_dfs: dict[str, DataFrame] = {}

    def stage_table(table_path: str, df: DataFrame) -> tuple[str, str]:
        df.write.parquet(warehouse.root.child(change_set.draft(table_path)))
        return change_set.draft(table_path), table_path

    def replay_source(source: str) -> tuple[str, int]:
        quarantine_df = read_quarantine(warehouse, source)
        if count := quarantine_df.filter(is_released).count():
            df = released_dfs[source] = get_valid_rows(
                quarantine_df.filter(is_released).withColumn(
                    "community_id", corrected_id
                ),
                source,
            )
            audit_df = quarantine_df.filter(is_released).withColumns(
                {
                    "old_community_id": F.col("community_id"),
                    "community_id": corrected_id,
                    "released_at": F.lit(run_timestamp),
                }
            )
            change_set.add(*stage_table(f"released/{source}.parquet", audit_df))
            change_set.add(*stage_table(f"silver/{source}.parquet", df))
            if has_gold and (fact_name := FACT_BY_SOURCE.get(source)):
                change_set.add(
                    *stage_table(f"gold/{fact_name}.parquet", build_fact(fact_name, df))
                )
            overwrite_csv(
                quarantine_df.filter(~is_released),
                warehouse.root.child(change_set.draft(_get_quarantine_path(source))),
            )
            change_set.replace(
                change_set.draft(_get_quarantine_path(source)),
                _get_quarantine_path(source),
            )
        return source, count

    sources = [
        source
        for source in warehouse.silver.names()
        if warehouse.root.has(_get_quarantine_path(source))
    ]
    counts = dict(map_concurrently(spark, replay_source, sources))
    if released_dfs and has_gold:
        silver = Layer.stored(warehouse.silver)
        star = derive_star(
            silver.restrict(
                lambda name, df: (
                    df.union(released_dfs[name]) if name in released_dfs else df
                )
            )
        )
        map_concurrently(
            spark,
            lambda name: change_set.replace(
                *stage_table(f"gold/{name}.parquet", star.table(name))
            ),
            DERIVED_DIMENSIONS,
        )
    if released_dfs:
        change_set.commit(corrections=dict(corrections))
    return counts


def count_rows_by_community(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Count persisted rows by fact `source`, `location` (Quarantine, Silver or Gold) and `community_id`."""
    warehouse = Warehouse(spark, warehouse_dir)

    def get_row_locations(fact_name: str) -> DataFrame:
        source = FACTS[fact_name].source
        dfs_by_location = {
            "Quarantine": read_quarantine(warehouse, source),
            "Silver": warehouse.silver.read(source),
            "Gold": warehouse.gold.read(fact_name),
        }
        return union_all(
            df.select(
                F.lit(source).alias("source"),
                F.lit(location).alias("location"),
                "community_id",
            )
            for location, df in dfs_by_location.items()
        )

    return (
        union_all(map_concurrently(spark, get_row_locations, FACTS))
        .groupBy("source", "location", "community_id")
        .count()
    )


def _get_quarantine_path(source: str) -> str:
    return f"quarantine/{COMMUNITY_RULE.quarantine_name(source)}"

"""Inventory of warehouse tables, discovered by listing directories rather than from a fixed list of sources."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import FEED_COLUMNS
from carelake.functions.text import quote_identifier
from carelake.operators.frames import create_local_dataframe, union_all
from carelake.plans.gold import GOLD_TABLES, describe_table, open_star
from carelake.plans.layout import Layer, Warehouse, open_bronze
from carelake.plans.silver import open_silver
from carelake.session import map_concurrently
from carelake.sources.delivery import list_exports
from carelake.sources.tables import TableFolder


class TableEntry(NamedTuple):
    """A stored or expected warehouse table."""

    layer: str
    name: str
    folder: TableFolder
    is_stored: bool

    @property
    def sql_name(self) -> str:
        """The SQL view name: `bronze_{source}`, `silver_{source}` or the Gold table name."""
        return (
            self.name if self.layer == "Gold" else f"{self.layer.lower()}_{self.name}"
        )


def find_tables(
    warehouse: Warehouse, expected_sources: Iterable[str] = ()
) -> list[TableEntry]:
    """List stored tables, plus missing Gold tables and missing Bronze or Silver tables for known sources."""
    stored_tables = {
        layer: set(folder.names()) for layer, folder in warehouse.layers.items()
    }
    sources = stored_tables["Bronze"] | stored_tables["Silver"] | set(expected_sources)
    return [
        TableEntry(layer, name, folder, name in stored_tables[layer])
        for layer, folder in warehouse.layers.items()
        for name in sorted(
            stored_tables[layer] | set(GOLD_TABLES) if layer == "Gold" else sources
        )
    ]


def register_tables(warehouse: Warehouse) -> None:
    """Register every stored Bronze, Silver and Gold table as a temporary view for `spark.sql`."""

    def register_view(entry: TableEntry) -> None:
        entry.folder.read(entry.name).createOrReplaceTempView(
            quote_identifier(entry.sql_name)
        )

    map_concurrently(
        warehouse.spark,
        register_view,
        [entry for entry in find_tables(warehouse) if entry.is_stored],
    )


def warehouse_catalog(
    spark: SparkSession, warehouse_dir: str, delivery_dir: str | None = None
) -> DataFrame:
    """List each stored table's columns with data types and null counts, plus one row per missing table.

    Also registers the stored tables as temporary views. If `delivery_dir` is given, tables are expected for
    all of its sources, even those whose files were all rejected.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    register_tables(warehouse)
    export_files = list_exports(spark, delivery_dir) if delivery_dir else []
    entries = find_tables(warehouse, [file.source for file in export_files])
    missing_df = create_local_dataframe(
        spark,
        [
            (entry.layer, entry.sql_name, None, "absent", None, None, None)
            for entry in entries
            if not entry.is_stored
        ],
        "layer string, table_name string, column_name string, status string, data_type string, row_count long, "
        "null_count long",
    )

    def describe_entry(entry: TableEntry) -> DataFrame:
        columns_df = describe_table(entry.sql_name, entry.folder.read(entry.name))
        return columns_df.withColumns(
            {"layer": F.lit(entry.layer), "status": F.lit("stored")}
        ).select(*missing_df.columns)

    return union_all(
        [
            missing_df,
            *map_concurrently(
                spark, describe_entry, [entry for entry in entries if entry.is_stored]
            ),
        ]
    )


def layer_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of every Bronze, Silver and Gold table (null if missing), to reconcile the layers.

    For a directory of raw feeds, return the counts that the layers would have if built.
    """
    warehouse = Warehouse(spark, data_dir)
    entries = find_tables(warehouse)
    if any(entry.is_stored for entry in entries):
        missing_tables = [
            (entry.layer, entry.name, None) for entry in entries if not entry.is_stored
        ]
        folders = warehouse.layers.items()
        counts_by_layer = {
            layer: folder.row_counts(names)
            for layer, folder in folders
            if (names := folder.names())
        }
    else:
        missing_tables, counts_by_layer = [], {
            "Bronze": Layer.stored(open_bronze(spark, data_dir)).row_counts(
                FEED_COLUMNS
            ),
            "Silver": open_silver(spark, data_dir).row_counts(FEED_COLUMNS),
            "Gold": open_star(spark, data_dir).row_counts(GOLD_TABLES),
        }
    missing_df = create_local_dataframe(
        spark, missing_tables, "layer string, table_name string, row_count long"
    )
    return union_all(
        [
            missing_df,
            *(
                df.withColumn("layer", F.lit(layer))
                for layer, df in counts_by_layer.items()
            ),
        ]
    )

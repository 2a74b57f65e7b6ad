"""Incrementally sync new, corrected and withdrawn exports into a stored warehouse.

Each export is cleaned independently, so every Bronze, Silver, quarantine and fact file can hold rows from a
single export, identified by its filename prefix. A sync writes files for changed exports, removes files that
belong to no current export, and rebuilds the dimensions.
"""

from __future__ import annotations

import hashlib
import logging
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import CALENDAR, Period
from carelake.functions.numbers import sum_where
from carelake.functions.text import column_named
from carelake.operators.frames import (
    create_local_dataframe,
    full_outer_join_all,
    union_all,
)
from carelake.operators.parts import aggregate_by_key_partition
from carelake.plans.bronze import BronzeLoad, write_bronze_table
from carelake.plans.cleaning import RULES
from carelake.plans.gold import (
    DIMENSION_KEYS,
    FACT_BY_SOURCE,
    FACTS,
    GOLD_SOURCES,
    derive_star,
    build_fact,
)
from carelake.plans.layout import Layer, Warehouse
from carelake.plans.logs import (
    WITHDRAWN,
    RunLogEntry,
    describe_error,
    write_quarantine_log,
    write_run_log,
)
from carelake.plans.silver import SilverLoad, store_cleaned
from carelake.session import map_concurrently, materialize
from carelake.sources.changes import FileChangeSet, list_data_files
from carelake.sources.delivery import (
    ExportFile,
    compute_checksums,
    inspect_exports,
    list_exports,
)
from carelake.sources.filesystem import escape_glob_path
from carelake.sources.tables import EXPORT_PREFIX, TableFolder, overwrite_csv

logger = logging.getLogger(__name__)

# Other attributes of these dimensions are picked from several reported values, so they are excluded from the diff.
_COMPARED_COLUMNS = {
    "gold/dim_unit.parquet": ["unit_id"],
    "gold/dim_resident.parquet": ["resident_id", "admit_date", "discharge_date"],
}


def sync_warehouse(
    spark: SparkSession,
    delivery_dir: str,
    warehouse_dir: str,
    run_timestamp: str,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Incrementally update a warehouse to match a full rebuild from this delivery, and report the changes.

    Returns `row_count`, `rows_added` and `rows_removed` for each table present before or after the sync.
    An export is unchanged if its path, size and modification time match, or else if its checksum does. Gold is
    absent if a required source is missing. An interrupted sync leaves tables readable, and the next completes it.
    """
    sync = _SyncRun(Warehouse(spark, warehouse_dir), run_timestamp)
    try:
        exports = sync.load_changed(list_exports(spark, delivery_dir))
        sync.update_gold(calendar)
        differences = sync.differences()
        sync.commit(exports=exports, calendar=str(calendar))
    finally:
        sync.store_logs()
    row_counts = (
        folder.row_counts(table_names).withColumn("layer", F.lit(layer))
        for layer, folder in sync.warehouse.layers.items()
        if (table_names := folder.names())
    )
    return materialize(
        full_outer_join_all([differences, *row_counts], ["layer", "table_name"])
    )


def _build_export_prefix(export_name: str) -> str:
    return f"{EXPORT_PREFIX}{hashlib.sha256(export_name.encode()).hexdigest()[:16]}-"


def _extract_export_prefix(path: str) -> str:
    return path.rpartition("/")[2][: len(_build_export_prefix(""))]


class _SyncRun:
    """State of a single sync. Tables and files are identified by paths relative to the warehouse root."""

    def __init__(self, warehouse: Warehouse, run_timestamp: str) -> None:
        self.warehouse = warehouse
        self._spark = warehouse.spark
        self._root = warehouse.root
        self._run_timestamp = run_timestamp
        self._change = FileChangeSet(self._root)
        self._stored = {
            f"{layer}/{table}": list_data_files(self._root, f"{layer}/{table}")
            for layer in ("bronze", "silver", "quarantine", "gold")
            for table in self._root.subfolder(layer).names()
            if table.endswith(
                (".parquet", *(rule.quarantine_name("") for rule in RULES))
            )
        }
        # Each table's post-commit contents, keyed by export prefix: retained files and staged files.
        self._parts: dict[str, dict[str, list[str]]] = defaultdict(dict)
        self._events: list[RunLogEntry] = []
        self._cleaned: list[SilverLoad] = []

    def load_changed(self, files: Sequence[ExportFile]) -> dict[str, dict]:
        """Stage new and changed exports for Bronze and Silver, and return the updated export manifest."""
        previous_manifest = self._change.latest_note("exports", {})
        file_stats = {
            file.name: [file.path, file.size, file.modified] for file in files
        }
        modified_files = [
            file
            for file in files
            if previous_manifest.get(file.name, {}).get("stamp")
            != file_stats[file.name]
        ]
        checksums = {
            name: record["checksum"] for name, record in previous_manifest.items()
        } | compute_checksums(self._spark, modified_files)
        # A rebuild or quarantine replay removes an export's files, in which case it must be reloaded.
        stored_file_counts = Counter(
            _extract_export_prefix(path)
            for table, paths in self._stored.items()
            if not table.startswith("gold/")
            for path in paths
        )
        file_counts = {
            name: record["files"]
            for name, record in previous_manifest.items()
            if name in file_stats
            and record["checksum"] == checksums[name]
            and record["files"] == stored_file_counts[_build_export_prefix(name)]
        }
        unchanged_prefixes = set(map(_build_export_prefix, file_counts))
        for table, paths in self._stored.items():
            for path in paths:
                if _extract_export_prefix(path) in unchanged_prefixes:
                    self._parts[table].setdefault(
                        _extract_export_prefix(path), []
                    ).append(path)

        changed_exports = inspect_exports(
            self._spark, [file for file in files if file.name not in file_counts]
        )
        for file, (load, staged_tables) in zip(
            changed_exports, map_concurrently(self._spark, self._load, changed_exports)
        ):
            self._events += load.log_entries()
            if load.error is None:
                file_counts[file.name] = sum(
                    self._add(table, _build_export_prefix(file.name))
                    for table in staged_tables
                )
        withdrawn_names = sorted(previous_manifest.keys() - file_stats.keys())
        self._events += [
            RunLogEntry(name, "Bronze", WITHDRAWN, 0, "No longer delivered")
            for name in withdrawn_names
        ]
        return {
            name: {"stamp": file_stats[name], "checksum": checksums[name], "files": n}
            for name, n in file_counts.items()
        }

    def update_gold(self, calendar: Period) -> None:
        """Stage missing fact files for each Silver export, and rebuild any stale or missing dimensions."""
        if not all(
            f"silver/{source}.parquet" in self._parts for source in GOLD_SOURCES
        ):
            for fact in FACTS:
                self._parts.pop(f"gold/{fact}.parquet", None)
            return

        def stage_fact(export_key: tuple[str, str]) -> None:
            source, prefix = export_key
            fact = FACT_BY_SOURCE[source]
            fact_rows = build_fact(
                fact, self._read(self._parts[f"silver/{source}.parquet"][prefix])
            )
            self._write(
                f"gold/{fact}.parquet",
                prefix,
                fact_rows.sortWithinPartitions(FACTS[fact].calendar_date),
            )

        map_concurrently(
            self._spark,
            stage_fact,
            [
                (source, prefix)
                for source, fact in FACT_BY_SOURCE.items()
                for prefix in self._parts[f"silver/{source}.parquet"].keys()
                - self._parts[f"gold/{fact}.parquet"].keys()
            ],
        )
        is_current = self._change.latest_note("calendar", None) == str(
            calendar
        ) and all(
            self._files(f"gold/{fact}.parquet")
            == self._stored.get(f"gold/{fact}.parquet")
            for fact in FACTS
        )
        silver = Layer(
            self._spark,
            lambda source, _: self._read(self._files(f"silver/{source}.parquet")),
        )
        star = derive_star(silver, calendar)

        def update_dimension(name: str) -> None:
            table = f"gold/{name}.parquet"
            if is_current and table in self._stored:
                self._parts[table][""] = self._stored[table]
            else:
                self._write(table, "", star.table(name))

        map_concurrently(self._spark, update_dimension, DIMENSION_KEYS)

    def differences(self) -> DataFrame:
        """Count the rows added to and removed from each table, reading only added and removed files."""

        def diff_table(table: str) -> tuple:
            old_files = set(self._stored.get(table, []))
            new_files = set(self._files(table))
            files_by_sign = {1: new_files - old_files, -1: old_files - new_files}
            signed_dfs = [
                (sign, self._read(sorted(files)))
                for sign, files in files_by_sign.items()
                if files
            ]
            layer, _, name = table.partition("/")
            change_counts = (
                _count_added_and_removed(signed_dfs, _COMPARED_COLUMNS.get(table))
                if signed_dfs
                else (0, 0)
            )
            return layer.capitalize(), name.removesuffix(".parquet"), 0, *change_counts

        tables = [
            table
            for table in self._stored.keys() | self._parts.keys()
            if not table.startswith("quarantine/")
        ]
        return create_local_dataframe(
            self._spark,
            map_concurrently(self._spark, diff_table, tables),
            "layer string, table_name string, row_count long, rows_added long, rows_removed long",
        )

    def commit(self, **metadata: object) -> None:
        """Publish the staged files and remove the superseded ones."""
        for table, paths in self._stored.items():
            for path in (
                sorted(set(paths) - set(self._files(table)))
                if table in self._parts
                else [table]
            ):
                self._change.retire(path)
        self._change.commit(**metadata)

    def store_logs(self) -> None:
        """Log the exports this run loaded, rejected or withdrew, and the Silver and violation counts per source."""
        loads_by_source = defaultdict(list)
        for load in self._cleaned:
            loads_by_source[load.source].append(load)
        totals = [
            SilverLoad.total(loads) for _, loads in sorted(loads_by_source.items())
        ]
        write_run_log(
            self.warehouse,
            self._run_timestamp,
            self._events + [load.log_entry() for load in totals],
        )
        violations = [entry for load in totals for entry in load.quarantine_entries()]
        write_quarantine_log(self.warehouse, self._run_timestamp, violations)

    def _load(self, file: ExportFile) -> tuple[BronzeLoad, list[str]]:
        """Stage one export's Bronze, Silver and quarantine files, and return the load result and staged tables."""
        staging_folder = self._root.subfolder(
            self._draft("", _build_export_prefix(file.name))
        )
        bronze, silver = (
            TableFolder(self._spark, staging_folder.child(layer))
            for layer in ("bronze", "silver")
        )
        tables = [f"{layer}/{file.source}.parquet" for layer in ("bronze", "silver")]

        def stage_quarantine(name: str, df: DataFrame) -> None:
            tables.append(f"quarantine/{name}")
            overwrite_csv(df, staging_folder.child(tables[-1]))

        try:
            load = write_bronze_table(bronze, [file], self._run_timestamp)
            if load.is_stored:
                self._cleaned.append(
                    store_cleaned(
                        bronze.read(file.source), file.source, silver, stage_quarantine
                    )
                )
        except Exception as error:
            logger.exception("Could not load %s", file.name)
            load = BronzeLoad(file.source, [file], describe_error(error))
        return load, tables if load.is_stored else []

    def _draft(self, table: str, prefix: str) -> str:
        return self._change.draft(f"{prefix}parts/{table}")

    def _add(self, table: str, prefix: str) -> int:
        self._parts[table][prefix] = self._change.add(
            self._draft(table, prefix), table, prefix
        )
        return len(self._parts[table][prefix])

    def _write(self, table: str, prefix: str, df: DataFrame) -> None:
        df.write.parquet(self._root.child(self._draft(table, prefix)))
        self._add(table, prefix)

    def _files(self, table: str) -> list[str]:
        return sorted(
            path for paths in self._parts.get(table, {}).values() for path in paths
        )

    def _read(self, files: Sequence[str]) -> DataFrame:
        return self._spark.read.parquet(
            *(escape_glob_path(self._root.child(file)) for file in files),
            mergeSchema=True,
        )


def _count_added_and_removed(
    signed_dfs: Sequence[tuple[int, DataFrame]], columns: Sequence[str] | None
) -> tuple[int, int]:
    """Count the multiset differences between new (1) and old (-1) rows. Missing columns are treated as null."""
    if len(signed_dfs) == 1:
        net_change = signed_dfs[0][0] * signed_dfs[0][1].count()
        return max(net_change, 0), max(-net_change, 0)
    # Reuse the ingestion timestamp column for the sign: it is not compared and cannot collide with export columns.
    sign_column = "ingestion_timestamp"
    signed_rows = union_all(
        df.withColumn(sign_column, F.lit(sign)) for sign, df in signed_dfs
    )
    compared_columns = columns or signed_rows.drop(sign_column).columns

    def sum_signs(partition: DataFrame) -> DataFrame:
        return (
            partition.groupBy(*map(column_named, compared_columns))
            .agg(F.sum(sign_column).alias(sign_column))
            .select(F.col(sign_column).alias("surplus"))
        )

    net_change = aggregate_by_key_partition(signed_rows, compared_columns, sum_signs)
    is_added = F.col("surplus") > 0
    positive_total, negative_total = net_change.agg(
        sum_where(is_added, "surplus"), sum_where(~is_added, "surplus")
    ).first()
    return positive_total, -negative_total

"""Streaming ingestion of CSV exports from a watched folder into Bronze and Silver."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from carelake.operators.frames import create_local_dataframe, full_outer_join_all
from carelake.plans.bronze import group_files_by_source, write_bronze_table
from carelake.plans.cleaning import COMMUNITY_RULE
from carelake.plans.logs import RunLogEntry
from carelake.plans.silver import store_cleaned
from carelake.session import map_concurrently
from carelake.sources.commits import AppendTable
from carelake.sources.delivery import (
    ExportFile,
    inspect_exports,
    is_hidden,
    list_exports,
)
from carelake.sources.filesystem import Folder, escape_glob_path
from carelake.sources.tables import BATCH_PREFIX, TableFolder
from carelake.streaming.jobs import StreamingJob

_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_LOG_SCHEMA = "source_file string, source string, status string, message string, has_header boolean"


class _BatchFolder(TableFolder):
    """A table folder scoped to one batch's partition, so a replayed batch overwrites only its own rows."""

    def __init__(self, spark: SparkSession, path: str, batch_id: int) -> None:
        super().__init__(spark, path)
        self._batch = batch_id

    def _entry(self, name: str) -> str:
        return f"{super()._entry(name)}/{BATCH_PREFIX}{self._batch}"


class ExportIngestStream(StreamingJob):
    """Ingest each CSV file directly under `inbox_dir` into Bronze and Silver exactly once. Files must arrive complete.

    Only file names are streamed, so each file can be parsed with its own header and split across tasks,
    as in a full rebuild. Duplicates can only occur within a file, so no row-level state is needed.
    """

    @cached_property
    def log(self) -> AppendTable:
        """The per-file ingestion log. A batch is logged only after all its tables are written."""
        return AppendTable(self.spark, f"{self.root}/file_log", _LOG_SCHEMA)

    @cached_property
    def hidden_log(self) -> AppendTable:
        """The ingestion log for hidden files, which Spark's file source skips. Their batch ids count down from -1."""
        return AppendTable(self.spark, f"{self.root}/hidden_file_log", _LOG_SCHEMA)

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        self._take_hidden_files()
        return super().start(interval)

    def writers(self) -> dict[str, DataStreamWriter]:
        reader = self.file_reader(_LISTING_SCHEMA)
        listing = reader.load(
            escape_glob_path(self.inbox_dir),
            format="binaryFile",
            pathGlobFilter="*.csv",
        )
        file_names = listing.select(F.substring_index("path", "/", -1).alias("name"))
        return {"export_ingest": file_names.writeStream.foreachBatch(self._take_batch)}

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.log.is_committed(batch_id + 1):
            # Deduplicate names: the file source lists a batch's files more than once if any name has a glob character.
            self._take_files(
                {row.name for row in batch_df.collect() if not is_hidden(row.name)},
                batch_id,
                self.log,
            )
        self._take_hidden_files()

    def _take_hidden_files(self) -> None:
        """Ingest new CSV files whose names start with `_` or `.`. Runs at startup and after each batch."""
        file_names = Folder(self.spark, self.inbox_dir).file_names()
        hidden_names = {
            name for name in file_names if is_hidden(name) and name.endswith(".csv")
        }
        if new_names := hidden_names - self.hidden_log.recorded_files():
            self._take_files(new_names, -self.hidden_log.next_step(), self.hidden_log)

    def _take_files(
        self, file_names: set[str], batch_id: int, log: AppendTable
    ) -> None:
        bronze, silver, quarantine = (
            _BatchFolder(self.spark, f"{self.root}/{layer}", batch_id)
            for layer in ("bronze", "silver", "quarantine")
        )
        ingested_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%S")

        def ingest_source(files: list[ExportFile]) -> list[RunLogEntry]:
            load = write_bronze_table(bronze, files, ingested_at)
            if load.is_stored:
                store_cleaned(
                    bronze.read(load.source), load.source, silver, quarantine.replace
                )
            return load.log_entries()

        exports = list_exports(self.spark, self.inbox_dir, file_names)
        file_groups = list(
            group_files_by_source(inspect_exports(self.spark, exports)).values()
        )
        log_rows = [
            (file.name, file.source, entry.status, entry.message, bool(file.header))
            for files, entries in zip(
                file_groups, map_concurrently(self.spark, ingest_source, file_groups)
            )
            for file, entry in zip(files, entries)
        ]
        step = max(batch_id + 1, -batch_id)
        log.stage(
            step, create_local_dataframe(self.spark, log_rows, log.schema).coalesce(1)
        )
        log.commit(step, sorted(file_names))

    def table(self, layer: str, name: str) -> DataFrame:
        """Read a "bronze", "silver" or "quarantine" table, merging the schemas of all batches."""
        return TableFolder(self.spark, f"{self.root}/{layer}").read(name)

    def result(self) -> DataFrame:
        """Return the status and the Bronze, quarantine and Silver row counts of each file that had a header."""
        log_df = self.log.read().union(self.hidden_log.read())
        files = log_df.filter("has_header").select("source_file", "source", "status")
        counts = [
            self._rows_by_file("bronze", "bronze_rows"),
            self._rows_by_file(
                "quarantine", "dropped_rows", COMMUNITY_RULE.quarantine_name("")
            ),
            self._rows_by_file("silver", "silver_rows"),
        ]
        logged_files = full_outer_join_all([files, *counts], ["source_file"]).dropna(
            subset=["status"]
        )
        return logged_files.fillna(0).withColumnRenamed("source_file", "file_name")

    def _rows_by_file(
        self, layer: str, count_column: str, table_suffix: str = ""
    ) -> DataFrame:
        folder = TableFolder(self.spark, f"{self.root}/{layer}")
        paths = [
            escape_glob_path(folder.location(table))
            for table in folder.names()
            if table.endswith(table_suffix)
        ]
        lineage = self.spark.read.schema("source_file string").parquet(
            *paths, recursiveFileLookup=True
        )
        return lineage.groupBy("source_file").agg(F.count("*").alias(count_column))

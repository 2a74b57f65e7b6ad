"""Read and write Parquet tables and human-readable CSV outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import batched
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.domain import FEED_COLUMNS
from carelake.operators.frames import create_local_dataframe, union_all
from carelake.session import map_concurrently
from carelake.sources.filesystem import Folder, decode_path, escape_glob_path

# Path prefixes for the parts of an incrementally loaded table. Each part has the schema of its own exports.
BATCH_PREFIX = "ingestion_batch="
EXPORT_PREFIX = "export-"

# Directories for staging new table data and archiving the data it replaces.
DRAFTS, SUPERSEDED = "_drafts", "_superseded"

_SUFFIX = ".parquet"
_MAX_SCANS = 64


def feed_schema(feed: str) -> str:
    """Return the Bronze schema of a documented feed: its columns plus `source_file`, all as strings."""
    return ", ".join(f"{name} string" for name in (*FEED_COLUMNS[feed], "source_file"))


class TableFolder:
    """A directory of Parquet tables, each stored as `{name}.parquet`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._schemas: dict[str, StructType] = {}

    def location(self, name: str) -> str:
        """Return a table's storage path."""
        return f"{self.path}/{self._entry(name)}"

    def names(self) -> list[str]:
        """Return the sorted names of existing tables."""
        entries = Folder(self.spark, self.path).names()
        return sorted(
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        )

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table, merging its parts' schemas. A given or cached schema is preferred to avoid an inference job."""
        path = escape_glob_path(self.location(name))
        if known_schema := schema or self._schemas.get(name):
            return (
                self.spark.read.schema(known_schema)
                .parquet(path)
                .drop(BATCH_PREFIX[:-1])
            )
        has_parts = Folder(self.spark, self.location(name)).has_match(
            f"{{{BATCH_PREFIX},{EXPORT_PREFIX}}}*"
        )
        df = self.spark.read.parquet(path, mergeSchema=has_parts).drop(
            BATCH_PREFIX[:-1]
        )
        self._schemas[name] = df.schema
        return df

    def read_by_file(self, name: str, num_tasks: int = 1) -> DataFrame:
        """Read a table with roughly one file per task, for operations that buffer a partition, such as a sort.

        Spark bin-packs a scan's files only when they outnumber the cores, so each scan gets one file per core.
        If `num_tasks` exceeds the file count, each scan gets fewer files, which Spark then splits across the cores.
        """
        df = self.read(name)
        files = sorted(escape_glob_path(unquote(file)) for file in df.inputFiles())
        num_cores = self.spark.sparkContext.defaultParallelism
        files_per_scan = max(
            min(num_cores, num_cores * len(files) // num_tasks),
            ceil(len(files) / _MAX_SCANS),
        )
        if len(files) <= files_per_scan:
            return df
        reader = self.spark.read.schema(df.schema).option(
            "basePath", self.location(name)
        )
        return union_all(
            reader.parquet(*batch).drop(BATCH_PREFIX[:-1])
            for batch in batched(files, files_per_scan)
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite a table with `df`."""
        self.replace_all([name], lambda _: df)

    def replace_all(
        self, names: Iterable[str], build_table: Callable[[str], DataFrame]
    ) -> None:
        """Write tables to a staging directory and swap them in only after all writes succeed.

        A failed write leaves every table unchanged. The previous data is moved to `_superseded`.
        """
        folder = Folder(self.spark, self.path)
        write_id = uuid.uuid4().hex

        def stage_table(name: str) -> tuple[str, StructType]:
            df = build_table(name)
            df.write.parquet(folder.child(f"{DRAFTS}/{name}-{write_id}"))
            return name, df.schema

        for name, schema in map_concurrently(self.spark, stage_table, names):
            if folder.has(self._entry(name)):
                folder.move(self._entry(name), f"{SUPERSEDED}/{name}-{write_id}")
            folder.move(f"{DRAFTS}/{name}-{write_id}", self._entry(name))
            self._schemas[name] = schema

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return `table_name` and `row_count` for one or more tables, using a single scan that reads no columns."""
        paths = [escape_glob_path(self.location(name)) for name in names]
        df = self.spark.read.schema(StructType()).parquet(
            *paths, recursiveFileLookup=True
        )
        file_counts_df = df.groupBy("_metadata.file_path").count()
        table_name = F.regexp_extract(
            decode_path(F.col("file_path")), rf".*/([^/]*)\{_SUFFIX}/", 1
        )
        zero_counts_df = create_local_dataframe(
            self.spark, [(name, 0) for name in names], "table_name string, count long"
        )
        return (
            zero_counts_df.union(file_counts_df.select(table_name, "count"))
            .groupBy("table_name")
            .agg(F.sum("count").alias("row_count"))
        )

    def _entry(self, name: str) -> str:
        return f"{name}{_SUFFIX}"


def overwrite_csv(df: DataFrame, path: str) -> None:
    """Overwrite `path` as standard CSV with a header. Surrounding whitespace is kept, as it is often the defect."""
    df.write.mode("overwrite").csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_stored_csv(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> DataFrame:
    """Read `overwrite_csv` output files that share a header as verbatim strings. Empty strings do not become null."""
    reader = spark.read.schema(
        ", ".join(f"field_{position} string" for position in range(len(header)))
    )
    reader = reader.options(
        header=True,
        escape='"',
        multiLine=True,
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
    )
    return reader.csv([escape_glob_path(path) for path in paths]).toDF(*header)

"""Read and validate a delivery: a directory of monthly CSV exports named `{source}_{YYYY_MM}.csv`.

Schemas drift from month to month as columns are added, dropped and reordered. Spark's CSV reader would
silently load values into the wrong columns, so files are grouped by header and aligned by column name.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from itertools import chain, count, dropwhile
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import LINEAGE_COLUMNS, NULL_TOKENS
from carelake.functions.text import column_named
from carelake.operators.frames import create_local_dataframe, union_all
from carelake.session import map_concurrently, new_work_folder
from carelake.sources import csv_records
from carelake.sources.filesystem import Folder, escape_glob_path

_FILE_NAME = re.compile(
    r"(?P<source>.*?)(?:_(?P<period>[0-9]{4}_[0-9]{2}))?\.csv", re.DOTALL
)
_CSV_DIALECT = {"escape": '"'}

# Multiline files up to this size are read by a single task; larger ones are split across tasks.
SMALL_FILE_BYTES = 16 << 20

# File-level rejection reasons.
PROBLEMS = {
    "empty": "The file has no header",
    "overlong": "A record has more fields than the header",
    "encoding": "The file is not valid UTF-8",
    "unreadable": "The file cannot be opened or ends inside a quoted field",
}


@dataclass(frozen=True)
class ExportFile:
    """Metadata and validation results for one file in a delivery."""

    name: str
    path: str
    size: int = 0
    modified: int = 0
    header: tuple[str, ...] = ()
    record_count: int = 0
    overlong_records: int = 0
    has_line_breaks: bool = False
    problem: str | None = None

    @property
    def source(self) -> str:
        """The file name without the period suffix and `.csv` extension."""
        return _FILE_NAME.fullmatch(self.name)["source"]

    @property
    def period(self) -> str | None:
        """The file name's `YYYY_MM` suffix, if present."""
        return _FILE_NAME.fullmatch(self.name)["period"]


def list_exports(
    spark: SparkSession, delivery_dir: str, names: Iterable[str] | None = None
) -> list[ExportFile]:
    """List the top-level CSV files, or those in `names`, with their headers, sorted by name.

    Only the start of each file is read, so the cost is independent of file size.
    """
    folder = Folder(spark, delivery_dir)
    if not folder.has("."):
        raise FileNotFoundError(f"No delivery folder at {folder.path}")
    csv_names = sorted(
        name
        for name in (folder.file_names() if names is None else names)
        if name.endswith(".csv")
    )
    return map_concurrently(spark, lambda name: _with_header(folder, name), csv_names)


def _with_header(folder: Folder, name: str) -> ExportFile:
    file = ExportFile(name, folder.child(name))
    try:
        file = replace(file, size=folder.size(name), modified=folder.modified(name))
        with folder.open_lines(name) as lines:
            lines_without_bom = (line.removeprefix("\ufeff") + "\n" for line in lines)
            header = next(
                csv.reader(
                    dropwhile(lambda line: not line.strip(" \t\n"), lines_without_bom)
                ),
                None,
            )
    except (Py4JJavaError, csv.Error):
        return replace(file, problem="unreadable")
    return (
        replace(file, header=tuple(header))
        if header
        else replace(file, problem="empty")
    )


def inspect_exports(
    spark: SparkSession, files: Sequence[ExportFile]
) -> list[ExportFile]:
    """Validate records against their file's header, and populate each file's counts and rejection reason.

    A single line-based scan validates files with one record per line. Only files with line breaks
    inside quotes need a second, record-based scan.
    """
    readable_files = [
        _ensure_visible_file(spark, file) for file in files if file.problem is None
    ]
    if not readable_files:
        return list(files)
    line_stats = _collect_file_stats(
        csv_records.read_lines(spark, [file.path for file in readable_files]),
        readable_files,
    )
    multiline_files = [
        file
        for file in readable_files
        if file.name in line_stats and line_stats[file.name].has_open_quote
    ]
    record_stats = (
        _collect_file_stats(_read_records(spark, multiline_files), multiline_files)
        if multiline_files
        else {}
    )

    validated = {
        file.name: _validate_file(file, line_stats.get(file.name))
        for file in readable_files
    }
    for file in multiline_files:
        validated[file.name] = _validate_file(
            replace(file, has_line_breaks=True), record_stats.get(file.name)
        )
    return [validated.get(file.name, file) for file in files]


def compute_checksums(
    spark: SparkSession, files: Sequence[ExportFile]
) -> dict[str, str]:
    """Compute an order-sensitive checksum of each file's lines, independent of split boundaries."""
    totals = {file.name: (0, 0, 0) for file in files}
    if paths := [
        _ensure_visible_file(spark, file).path for file in files if file.problem is None
    ]:
        for name, _, line_count, hash_sum, weighted_sum in sorted(
            csv_records.compute_split_checksums(spark, paths).collect()
        ):
            offset, hash_total, weighted_total = totals[name]
            totals[name] = (
                offset + line_count,
                hash_total + int(hash_sum),
                weighted_total + int(weighted_sum) + offset * int(hash_sum),
            )
    return {
        file.name: "/".join(map(str, (file.size, *totals[file.name]))) for file in files
    }


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file with this name."""
    return name.startswith(("_", "."))


def _ensure_visible_file(spark: SparkSession, file: ExportFile) -> ExportFile:
    if not is_hidden(file.name) and not file.name.startswith(csv_records.COPY_PREFIX):
        return file
    staging_folder = Folder(spark, new_work_folder(spark, "exports"))
    copy_name = csv_records.COPY_PREFIX + file.name
    Folder(spark, file.path.removesuffix(file.name)).copy_file(
        file.name, staging_folder, copy_name
    )
    return replace(file, path=staging_folder.child(copy_name))


class _FileStats(NamedTuple):
    """Scan statistics for one file. The record count includes the header."""

    records: int
    overlong: int
    has_open_quote: bool
    is_utf8: bool


def _collect_file_stats(
    records_df: DataFrame, files: Sequence[ExportFile]
) -> dict[str, _FileStats]:
    """Compute per-file statistics. Grouping by file and field count sends only a few rows per file to the driver."""
    masked_df = records_df.withColumn(
        "masked", csv_records.mask_quoted_fields(F.col("text"))
    )
    stats_df = masked_df.groupBy(
        "source_file", csv_records.field_count(F.col("masked")).alias("fields")
    ).agg(
        F.count("*").alias("records"),
        F.bool_or(csv_records.leaves_quote_open(F.col("masked"))).alias("is_open"),
        F.bool_and(F.is_valid_utf8("text")).alias("is_utf8"),
    )
    rows_by_file = defaultdict(list)
    for row in stats_df.collect():
        rows_by_file[row.source_file].append(row)
    return {
        file.name: _FileStats(
            records=sum(row.records for row in file_rows),
            overlong=sum(
                row.records for row in file_rows if row.fields > len(file.header)
            ),
            has_open_quote=any(row.is_open for row in file_rows),
            is_utf8=all(row.is_utf8 for row in file_rows),
        )
        for file in files
        if (file_rows := rows_by_file[file.name])
    }


def _validate_file(file: ExportFile, stats: _FileStats | None) -> ExportFile:
    if stats is None or stats.has_open_quote:
        return replace(file, problem="unreadable")
    problem = (
        "encoding" if not stats.is_utf8 else "overlong" if stats.overlong else None
    )
    return replace(
        file,
        record_count=stats.records - 1,
        overlong_records=stats.overlong,
        problem=problem,
    )


def _read_records(spark: SparkSession, files: Sequence[ExportFile]) -> DataFrame:
    small_paths = [file.path for file in files if file.size <= SMALL_FILE_BYTES]
    large_paths = [file.path for file in files if file.size > SMALL_FILE_BYTES]
    readers = (
        (csv_records.read_small_files, small_paths),
        (csv_records.read_large_files, large_paths),
    )
    return union_all(read(spark, paths) for read, paths in readers if paths)


def read_exports(spark: SparkSession, files: Sequence[ExportFile]) -> DataFrame:
    """Read validated files as string columns in first-seen order, followed by `source_file`.

    Short records are padded with nulls. Null tokens and missing columns also become null.
    Files are scanned together by header version rather than individually.
    """
    columns_by_header = _resolve_column_names(file.header for file in files)
    file_groups = defaultdict(list)
    for file in files:
        file_groups[file.header, file.has_line_breaks].append(file)
    df = union_all(
        _read_fields(spark, group).toDF(*columns_by_header[header], "source_file")
        for (header, _), group in file_groups.items()
    )
    return df.select(
        *map(column_named, dict.fromkeys(chain(*columns_by_header.values()))),
        "source_file",
    )


def _read_fields(spark: SparkSession, files: Sequence[ExportFile]) -> DataFrame:
    fields = [f"field_{position}" for position in range(len(files[0].header))]
    schema = ", ".join(f"{field} string" for field in fields)
    if files[0].has_line_breaks:
        records_df = _read_records(spark, files).filter(~F.col("is_header"))
        parsed_df = records_df.withColumn(
            "parsed", F.from_csv("text", schema, _CSV_DIALECT)
        )
        df = parsed_df.select("parsed.*", "source_file")
    else:
        reader = spark.read.schema(schema).options(header=True, **_CSV_DIALECT)
        df = reader.csv([escape_glob_path(file.path) for file in files])
        df = df.withColumn("source_file", csv_records.scanned_file_name())
    # `DataFrame.replace` would generate one comparison per token, making the method too large to JIT-compile.
    null_tokens = ", ".join(f"'{token}'" for token in NULL_TOKENS)
    return df.selectExpr(
        *(
            f"if({field} IN ({null_tokens}), NULL, {field}) AS {field}"
            for field in fields
        ),
        "source_file",
    )


def _resolve_column_names(
    headers: Iterable[tuple[str, ...]],
) -> dict[tuple[str, ...], list[str]]:
    """Map each header to its output column names.

    A name gets a numeric suffix if it is empty, duplicated within its header, reserved for lineage, or
    differs from an earlier name only in case, since Spark resolves columns case-insensitively.
    """
    used_names = {"", *LINEAGE_COLUMNS}
    column_by_field: dict[tuple[str, int], str] = {}
    columns_by_header = {}
    for header in dict.fromkeys(headers):
        fields = [
            (name, header[:position].count(name))
            for position, name in enumerate(header)
        ]
        for name, occurrence in fields:
            if (name, occurrence) not in column_by_field:
                candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
                unique_name = next(
                    candidate
                    for candidate in candidates
                    if candidate.lower() not in used_names
                )
                column_by_field[name, occurrence] = unique_name
                used_names.add(unique_name.lower())
        columns_by_header[header] = [column_by_field[field] for field in fields]
    return columns_by_header


def source_catalog(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Return the source, period, record counts and any rejection reason for each CSV file in a delivery."""
    files = inspect_exports(spark, list_exports(spark, delivery_dir))
    return create_local_dataframe(
        spark,
        [
            (f.name, f.source, f.period, f.record_count, f.overlong_records, f.problem)
            for f in files
        ],
        "file_name string, source string, file_period string, record_count long, overlong_records long, "
        "problem string",
    )


def schema_drift_report(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Return each source's header versions, numbered by first appearance, and the files that use them."""
    headers_df = create_local_dataframe(
        spark,
        [
            (file.source, file.name, file.header)
            for file in list_exports(spark, delivery_dir)
            if file.header
        ],
        "source string, file_name string, column_names array<string>",
    )
    versions_df = headers_df.groupBy("source", "column_names").agg(
        F.count("*").alias("n_files"),
        F.sort_array(F.collect_list("file_name")).alias("files"),
    )
    source_window = Window.partitionBy("source")
    return versions_df.select(
        "source",
        F.row_number().over(source_window.orderBy(F.col("files")[0])).alias("version"),
        F.count("*").over(source_window).cast("int").alias("n_versions"),
        "column_names",
        "n_files",
        "files",
    )

"""Bronze layer: one table of raw strings per source, covering all months, with lineage columns."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import LINEAGE_COLUMNS
from carelake.functions.text import column_named
from carelake.operators.frames import create_local_dataframe, union_all
from carelake.plans.layout import Warehouse
from carelake.plans.logs import (
    PROCESSED,
    REJECTED,
    RunLogEntry,
    describe_error,
    write_run_log,
)
from carelake.session import map_concurrently
from carelake.sources.delivery import (
    PROBLEMS,
    ExportFile,
    inspect_exports,
    list_exports,
    read_exports,
)
from carelake.sources.tables import TableFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BronzeLoad:
    """The result of loading one source. `error` is set if its table could not be written."""

    source: str
    files: Sequence[ExportFile]
    error: str | None = None

    @property
    def is_stored(self) -> bool:
        """Whether the load has no error and at least one valid file, and so produces a Bronze table."""
        return self.error is None and any(file.problem is None for file in self.files)

    def log_entries(self) -> list[RunLogEntry]:
        """Return one run log entry per file."""
        return [
            (
                RunLogEntry(
                    file.name,
                    "Bronze",
                    REJECTED,
                    0,
                    PROBLEMS.get(file.problem, self.error),
                )
                if file.problem or self.error
                else RunLogEntry(
                    file.name, "Bronze", PROCESSED, file.record_count, "Raw file loaded"
                )
            )
            for file in self.files
        ]


def group_files_by_source(files: Sequence[ExportFile]) -> dict[str, list[ExportFile]]:
    """Group files by source, keeping their order."""
    groups = defaultdict(list)
    for file in files:
        groups[file.source].append(file)
    return dict(groups)


def write_bronze_table(
    folder: TableFolder, files: Sequence[ExportFile], run_timestamp: str
) -> BronzeLoad:
    """Overwrite one source's table with the records from its files that passed inspection."""
    load = BronzeLoad(files[0].source, files)
    if load.is_stored:
        records = read_exports(
            folder.spark, [file for file in files if file.problem is None]
        )
        folder.replace(
            load.source, records.withColumn("ingestion_timestamp", F.lit(run_timestamp))
        )
    return load


def load_bronze(
    warehouse: Warehouse, delivery_dir: str, run_timestamp: str
) -> list[BronzeLoad]:
    """Overwrite the Bronze table of each source in a delivery. New sources and columns need no code changes."""
    spark = warehouse.spark

    def load_source(files: list[ExportFile]) -> BronzeLoad:
        try:
            return write_bronze_table(warehouse.bronze, files, run_timestamp)
        except Exception as error:
            logger.exception("Could not load %s into Bronze", files[0].source)
            return BronzeLoad(files[0].source, files, describe_error(error))

    files_by_source = group_files_by_source(
        inspect_exports(spark, list_exports(spark, delivery_dir))
    )
    loads = map_concurrently(spark, load_source, files_by_source.values())
    for source in sorted(
        set(warehouse.bronze.names())
        - {load.source for load in loads if load.is_stored}
    ):
        logger.warning(
            "Nothing was loaded for %s; its tables are those of an earlier run", source
        )
    return loads


def bronze_ingest(
    spark: SparkSession, delivery_dir: str, output_dir: str, run_timestamp: str
) -> DataFrame:
    """Load a delivery into Bronze, log each file, and return every stored record with its column names."""
    warehouse = Warehouse(spark, output_dir)
    loads = load_bronze(warehouse, delivery_dir, run_timestamp)
    write_run_log(
        warehouse,
        run_timestamp,
        [entry for load in loads for entry in load.log_entries()],
    )
    empty_df = create_local_dataframe(
        spark,
        [],
        "source string, source_file string, ingestion_timestamp string, column_names array<string>, "
        "field_values array<string>",
    )
    return union_all(
        [
            empty_df,
            *(
                _as_records(warehouse.bronze, load.source)
                for load in loads
                if load.is_stored
            ),
        ]
    )


def _as_records(bronze: TableFolder, source: str) -> DataFrame:
    df = bronze.read(source)
    data_columns = [name for name in df.columns if name not in LINEAGE_COLUMNS]
    return df.select(
        F.lit(source).alias("source"),
        *LINEAGE_COLUMNS,
        F.lit(data_columns).alias("column_names"),
        F.array(*map(column_named, data_columns)).alias("field_values"),
    )

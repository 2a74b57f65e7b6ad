"""Pipeline audit logs. Paths include the run timestamp, so logs from earlier runs are preserved."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from carelake.operators.frames import create_local_dataframe
from carelake.plans.layout import Warehouse
from carelake.sources.tables import overwrite_csv

PROCESSED = "PROCESSED"
REJECTED = "REJECTED"
WITHDRAWN = "WITHDRAWN"


class RunLogEntry(NamedTuple):
    """Processing result for one Bronze file or Silver table."""

    source_file: str
    layer: str
    status: str
    rows: int
    message: str


class QuarantineLogEntry(NamedTuple):
    """Number of rows in a source that failed a validation rule."""

    source: str
    reason: str
    rows: int


def format_run_timestamp(run_timestamp: str) -> str:
    """Format an ISO timestamp as `YYYYMMDD_HHMMSS`."""
    return datetime.fromisoformat(run_timestamp).strftime("%Y%m%d_%H%M%S")


def describe_error(error: Exception) -> str:
    """Summarize an exception on one line, omitting the JVM stack trace."""
    lines = [
        line.strip() for line in str(error).splitlines() if not line.startswith("\t")
    ]
    return f"{type(error).__name__}: {' '.join(lines[:2])}"


def write_run_log(
    warehouse: Warehouse, run_timestamp: str, entries: Iterable[RunLogEntry]
) -> DataFrame:
    """Write the run log as CSV and return it."""
    schema = (
        "source_file string, layer string, status string, rows long, message string"
    )
    return _write_log(warehouse, "run_log", run_timestamp, entries, schema)


def write_quarantine_log(
    warehouse: Warehouse, run_timestamp: str, entries: Iterable[QuarantineLogEntry]
) -> DataFrame:
    """Write the nonzero violation counts by source and rule as CSV and return them."""
    violations = sorted(entry for entry in entries if entry.rows)
    return _write_log(
        warehouse,
        "quarantine_log",
        run_timestamp,
        violations,
        "source_file string, reason string, rows long",
    )


def _write_log(
    warehouse: Warehouse,
    name: str,
    run_timestamp: str,
    entries: Iterable[tuple],
    schema: str,
) -> DataFrame:
    rows = [(run_timestamp, *entry) for entry in entries]
    log_df = create_local_dataframe(
        warehouse.spark, rows, f"run_timestamp string, {schema}"
    )
    # Logs are small (one row per file or table), so coalesce to a single output file.
    overwrite_csv(
        log_df.coalesce(1),
        f"{warehouse.log_dir}/{name}_{format_run_timestamp(run_timestamp)}",
    )
    return log_df

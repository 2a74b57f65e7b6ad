"""Input conventions and helpers shared by all corpus operators.

A documents table has an integer `doc_id` column and a `text` column. Any value may be null, rows and ids may be
duplicated, and there may be additional columns with arbitrary names.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.text import column_named
from carelake.session import is_local
from carelake.sources.tables import TableFolder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ALLOCATOR_SETTINGS = {
    "ARROW_DEFAULT_MEMORY_POOL": "system",
    "MALLOC_MMAP_THRESHOLD_": str(3 << 20),
    "MALLOC_TRIM_THRESHOLD_": str(16 << 20),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return TableFolder(spark, data_dir).read(name)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in `folder` (default: TOKENIZER_DIR). Only the driver needs access."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def doc_id() -> Column:
    """Return the `doc_id` column cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def split_on_whitespace(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. Inlined in a lambda, it would be evaluated for every element."""
    return F.transform(F.array(value), func)[0]


def wrap_row(df: DataFrame, *placeholders: str) -> Column:
    """Pack all columns into a `row` struct so they pass through a job without name collisions.

    Columns in `placeholders` get a dummy value that preserves their position until `unwrap_rows` fills them in.
    """
    fields = (
        F.lit(False).alias(name) if name.lower() in placeholders else column_named(name)
        for name in df.columns
    )
    return F.struct(*fields).alias("row")


def unwrap_rows(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct into columns and add `result_cols`, replacing any columns of the same name."""
    row = F.col("row")
    for name in result_cols:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def configure_python_workers(spark: SparkSession) -> None:
    """Configure the session for Python workers. These settings do not affect results.

    Unless already configured, Arrow batches are kept small because each has several off-heap copies, and workers
    release large buffers instead of staying at peak memory usage. In local mode, this package is added to the
    workers' PYTHONPATH; on a cluster it must be installed or passed with `--py-files`.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, "4m")
    environment = spark.sparkContext.environment
    environment.update(_ALLOCATOR_SETTINGS | environment)
    if is_local(spark):
        paths = [
            str(Path(__file__).resolve().parents[2]),
            *environment.get("PYTHONPATH", "").split(os.pathsep),
        ]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))

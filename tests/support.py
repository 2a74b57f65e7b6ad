"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from carelake.domain import FEED_COLUMNS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "DATE": "date",
    "BOOLEAN": "boolean",
    "VARCHAR[]": "array<string>",
}


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as "sf0.01"."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def write_feed(path: Path, feed: str, rows: Iterable[Mapping[str, str | None]]) -> None:
    """Write raw rows to one Parquet file. Missing columns are null, and source_file defaults to the January file."""
    schema = pa.schema(
        [(name, pa.string()) for name in (*FEED_COLUMNS[feed], "source_file")]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"source_file": f"{feed}_2025_01.csv", **row} for row in rows], schema
        ),
        path,
    )


def write_feeds(folder: Path, **feeds: Iterable[Mapping[str, str | None]]) -> str:
    """Write all eight feeds to a directory. Omitted feeds are written as empty tables."""
    for feed in FEED_COLUMNS:
        write_feed(folder / f"{feed}.parquet", feed, feeds.get(feed, []))
    return str(folder)


def write_access_lists(
    folder: Path, regional: Sequence[tuple], community: Sequence[tuple]
) -> None:
    """Write the regional and community access lists from (email, scope) pairs."""
    access_lists = (
        ("security_regional", "region", regional),
        ("security_community", "community_id", community),
    )
    for table_name, scope_column, pairs in access_lists:
        schema = pa.schema([("email", pa.string()), (scope_column, pa.string())])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, pair)) for pair in pairs], schema
        )
        pq.write_table(table, folder / f"{table_name}.parquet")


def write_files(folder: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write each file's content, byte for byte, to its relative path under the directory."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return _sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], ordered: bool = False
) -> None:
    """Assert that rows match, ignoring order by default. Floats use a tolerance because summation order can vary."""
    actual, expected = (
        list(rows) if ordered else _sort_rows(rows) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{tuple(actual_row)} != {tuple(expected_row)}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    ordered: bool = False,
) -> int:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query, and return the row count."""
    relation = connection.sql(sql)
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(str(dtype)))
        for name, dtype in zip(relation.columns, relation.types)
    ]
    expected = relation.fetchall()
    assert_same_rows(df.collect(), expected, ordered)
    return len(expected)


def _sort_rows(rows: Iterable[Sequence]) -> list:
    def sort_key(row: Sequence) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [value is None for value in row],
            [value for value in row if isinstance(value, float)],
        )

    return sorted(rows, key=sort_key)


def _values_match(mine: object, expected: object) -> bool:
    if isinstance(mine, float) and isinstance(expected, float):
        return math.isclose(mine, expected, rel_tol=1e-9, abs_tol=1e-9)
    return mine == expected

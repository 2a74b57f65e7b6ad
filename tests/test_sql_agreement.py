"""Test that every query with a reference SQL statement returns the same results as DuckDB."""

from __future__ import annotations

from importlib.resources import files

import pytest

from carelake.catalog import QUERIES
from carelake.session import map_concurrently
from carelake.sql import statement
from tests.support import assert_matches_sql, connect, sample_dir

PACKAGES = (
    "carelake.plans",
    "carelake.semantic",
    "carelake.reports",
    "carelake.audits",
)
SQL_QUERY_PACKAGES = {
    path.name.removesuffix(".sql"): package
    for package in PACKAGES
    for path in (files(package) / "sql").iterdir()
}
SORTED_REPORTS = {"monthly_occupancy", "top_moveout_reasons", "incident_rate_monthly"}


def assert_query_matches_sql(spark, name: str, data_dir: str) -> int:
    sql = statement(SQL_QUERY_PACKAGES[name], name)
    return assert_matches_sql(
        QUERIES[name](spark, data_dir), connect(data_dir), sql, name in SORTED_REPORTS
    )


@pytest.mark.parametrize("name", sorted(SQL_QUERY_PACKAGES))
def test_query_matches_duckdb_on_sample_messy_and_empty_tables(
    spark, name, messy_dir, empty_dir
):
    data_dirs = [sample_dir("sf0.001"), messy_dir, empty_dir]
    assert (
        sum(
            map_concurrently(
                spark,
                lambda data_dir: assert_query_matches_sql(spark, name, data_dir),
                data_dirs,
            )
        )
        > 0
    )


@pytest.mark.parametrize(
    "name",
    ["fact_shift", "fact_resident_month", "monthly_occupancy", "date_format_recovery"],
)
def test_results_do_not_depend_on_ansi_mode(spark, settings, name, messy_dir):
    settings({"spark.sql.ansi.enabled": "false"})
    assert_query_matches_sql(spark, name, messy_dir)


@pytest.mark.parametrize(
    "name",
    [
        "kpi_summary",
        "silver_build",
        "star_filter",
        "unit_turnaround",
        "unit_double_booking",
        "rls_community",
    ],
)
def test_results_do_not_depend_on_broadcast_or_partition_coalescing(
    spark, settings, monkeypatch, name, messy_dir
):
    monkeypatch.setattr("carelake.operators.skew.MAX_BROADCAST_ROWS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    assert_query_matches_sql(spark, name, messy_dir)

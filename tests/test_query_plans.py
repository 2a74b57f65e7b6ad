"""Test physical plan properties that affect performance on large tables."""

from __future__ import annotations

import re
from datetime import date

import pytest

from carelake.catalog import QUERIES
from carelake.domain import Period
from carelake.plans.gold import FACTS, open_star, write_star
from carelake.semantic.selection import Selection
from carelake.sources.tables import TableFolder
from tests.support import collect_sorted_rows


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that captures a DataFrame's physical plan, with auto-broadcast off to simulate large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] not in ("plans", "models")
    ],
)
def test_reports_avoid_python_udfs_and_cross_joins(spark, plan_of, messy_dir, name):
    plan = plan_of(QUERIES[name](spark, messy_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)


def test_distinct_counts_prune_unused_columns(spark, plan_of, messy_dir):
    plan = plan_of(QUERIES["monthly_occupancy"](spark, messy_dir))
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan)) == [
        "resident_id:string,community_id:string,source_file:string",
        "unit_id:string,community_id:string,snapshot_date:string",
    ]


def test_raw_rate_strings_are_excluded_from_shuffle(spark, plan_of, messy_dir):
    shuffles = re.findall(
        r"Exchange hashpartitioning.*",
        plan_of(QUERIES["labor_cost_rollup"](spark, messy_dir)),
    )
    assert shuffles and not any(
        "hourly_rate" in shuffle or "source_file" in shuffle for shuffle in shuffles
    )


def test_deduplication_uses_partial_aggregation_and_single_shuffle(
    spark, plan_of, messy_dir
):
    operators = re.findall(
        r"HashAggregate|Exchange", plan_of(QUERIES["fact_shift"](spark, messy_dir))
    )
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


def test_selection_filters_are_pushed_down_to_fact_table_scan(
    spark, plan_of, messy_dir, tmp_path
):
    star = write_star(
        open_star(spark, messy_dir), TableFolder(spark, str(tmp_path)), ["fact_shift"]
    )
    selection = Selection(
        regions=["Southwest"], period=Period.month_of(date(2025, 3, 1))
    )
    (filters,) = re.findall(
        r"PushedFilters: (.*), ReadSchema",
        plan_of(selection.apply(star).table("fact_shift")),
    )
    assert (
        "In(community_id, [C006,C007,C008,C009])" in filters
        and "LessThanOrEqual(shift_date,2025-03-31)" in filters
    )


def test_fact_table_round_trips_through_parquet_without_extra_columns(
    spark, messy_dir, tmp_path
):
    star = open_star(spark, messy_dir)
    folder = TableFolder(spark, str(tmp_path / "gold"))
    write_star(star, folder, ["fact_lease"])
    stored_df = spark.read.parquet(folder.location("fact_lease"))
    assert tuple(stored_df.columns) == FACTS["fact_lease"].columns
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(
        star.table("fact_lease")
    )
    assert collect_sorted_rows(
        folder.row_counts(["fact_lease"])
    ) == collect_sorted_rows(star.row_counts(["fact_lease"]))


def test_kpi_summary_scans_residents_twice_and_other_feeds_once(
    spark, plan_of, messy_dir
):
    scans = re.findall(
        r"FileScan.*/(\w+)\.parquet", plan_of(QUERIES["kpi_summary"](spark, messy_dir))
    )
    assert sorted(scans) == [
        "pcc_incidents",
        "pcc_residents",
        "pcc_residents",
        "yardi_leases",
        "yardi_units",
    ]


def test_approx_placeholder_ids_preserves_scan_parallelism(spark, plan_of, messy_dir):
    plan = plan_of(QUERIES["approx_placeholder_ids"](spark, messy_dir))
    assert "Coalesce" not in plan and plan.count("FileScan") == 4

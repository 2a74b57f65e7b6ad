from __future__ import annotations

import pytest

from carelake.catalog import QUERIES, STREAMS
from carelake.cli import main
from tests.support import collect_sorted_rows, write_files
from tests.test_rebuild import SOURCE_FILES

# Access entry for a fictional regional director.
ACCESS_LIST = {"security_regional.csv": "email,region\nhead@x.example,Southwest\n"}


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    delivery = write_files(root / "in", SOURCE_FILES | ACCESS_LIST)
    warehouse = str(root / "out")
    assert main(["rebuild", delivery, warehouse]) == 0
    return {"delivery": delivery, "warehouse": warehouse}


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*argv: str):
        output = str(tmp_path_factory.mktemp("result") / "table")
        assert main([*argv, "--output", output]) == 0
        return spark.read.parquet(output)

    return run_cli


def test_query_runs_on_rebuilt_warehouse(folders, result_of):
    occupancy = result_of("query", "monthly_occupancy", folders["warehouse"])
    assert collect_sorted_rows(occupancy, "community_id", "occupancy_rate_pct") == [
        ("C001", 200.0)
    ]


def test_measures_accepts_group_by_and_filters(folders, result_of):
    metrics = result_of(
        "measures",
        folders["warehouse"],
        "--by",
        "region",
        "--care-level",
        "Memory Care",
    )
    assert collect_sorted_rows(
        metrics, "region", "occupied_residents", "resident_days"
    ) == [("Pacific Northwest", 1, 31)]


def test_sql_applies_row_level_security(folders, result_of):
    argv = ("sql", folders["warehouse"], "SELECT community_id FROM dim_community")
    assert collect_sorted_rows(result_of(*argv)) == [("C001",), ("C006",)]
    assert collect_sorted_rows(result_of(*argv, "--user", "Head@x.example")) == [
        ("C006",)
    ]


def test_sql_exposes_bronze_and_silver_only_without_user_option(folders, result_of):
    statement = "SELECT count(*) FROM bronze_roster UNION ALL SELECT count(*) FROM silver_roster"
    argv = ("sql", folders["warehouse"], statement)
    assert collect_sorted_rows(result_of(*argv)) == [(1,), (2,)]
    assert main([*argv, "--user", "head@x.example"]) == 1


def test_sync_replay_and_tables_commands(result_of, tmp_path):
    delivery = write_files(tmp_path / "in", {"t.csv": "community_id\nc1\n"})
    warehouse = str(tmp_path / "out")
    assert collect_sorted_rows(
        result_of("sync", delivery, warehouse), "layer", "rows_added"
    ) == [("Bronze", 1), ("Silver", 0)]
    assert collect_sorted_rows(
        result_of("replay", warehouse, "--correct", "c1", "C001")
    ) == [("t", 1)]
    assert ("silver_t", 1) in collect_sorted_rows(
        result_of("tables", warehouse), "table_name", "row_count"
    )


@pytest.mark.parametrize("command", ["catalog", "drift"])
def test_catalog_and_drift_inspect_delivery(folders, result_of, command):
    assert result_of(command, folders["delivery"]).count() == len(SOURCE_FILES) + 1


def test_stream_processes_available_files(result_of, tmp_path):
    input_dir = write_files(tmp_path / "in", {"t.csv": "a\n1\n"})
    assert collect_sorted_rows(
        result_of("stream", "export_ingest", input_dir, str(tmp_path / "out")),
        "silver_rows",
    ) == [(1,)]


def test_rebuild_fails_when_gold_is_not_built(spark, tmp_path):
    assert (
        main(
            [
                "rebuild",
                write_files(tmp_path / "in", {"t.csv": "a\n1\n"}),
                str(tmp_path / "out"),
            ]
        )
        == 1
    )


def test_user_error_is_reported_on_one_line(spark, tmp_path, capsys):
    assert main(["catalog", str(tmp_path / "missing")]) == 1
    assert (
        capsys.readouterr().err
        == f"carelake: No delivery folder at {tmp_path / 'missing'}\n"
    )


def test_list_prints_one_line_per_job(capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES) + len(STREAMS)

from __future__ import annotations

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from carelake.audits.inventory import layer_inventory, warehouse_catalog
from carelake.catalog import QUERIES
from carelake.domain import FEED_COLUMNS
from carelake.plans import rebuild, silver
from carelake.plans.bronze import bronze_ingest
from carelake.plans.gold import GOLD_TABLES, gold_build
from carelake.plans.rebuild import rebuild_warehouse
from carelake.semantic.dashboard import dashboard_refresh
from carelake.sources.tables import TableFolder
from tests.messy_feeds import generate_messy_rows
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    write_feeds,
    write_files,
)

JUNE = "2025-06-01T06:00:00"
JULY = "2025-07-01T06:00:00"

# Synthetic source files with one example of each type of data quality issue.
SOURCE_FILES = {
    "pcc_residents_2025_01.csv": (
        "resident_id,community_id,care_level,acuity_score,admit_date\n"
        "R1,C001,al,4,2025-01-10\nR1,C001,al,4,2025-01-10\nR2,C001,MC,99,1/5/2025\nR3, C001,IL,0,\n"
    ),
    "pcc_residents_2025_02.csv": "community_id,resident_id,shoe_size\nC001,R1,7\n",
    "pcc_residents_2025_03.csv": "resident_id\nR9,too many\n",
    "pcc_incidents_2025_01.csv": "incident_id,resident_id,community_id,incident_date\nI1,R1,C001,2025-01-12\n",
    "yardi_units_2025_01.csv": "unit_id,community_id,snapshot_date\nU1,C001,2025-01-01\nU2,C999,2025-01-01\n",
    "yardi_leases_2025_01.csv": "lease_id,community_id\n",
    "adp_shifts_2025_01.csv": "shift_id,community_id,role,hours_worked,hourly_rate\nS1,C006,RN,8,{'RN': 40.5}\n",
    "gbp_reviews_2025_01.csv": 'review_id,community_id,review_text\nV1,C001,"one\ntwo"\nV2,HQ,"say ""hi"",\nplease"\n',
    "hubspot_leads_2025_01.csv": "lead_id\nL1\n",
    "roster.csv": "community_id,acuity_score,hourly_rate,a.b\nC002,99,junk,x\nC020,1,5,y\n",
}


def read_csv_folder(folder: Path) -> list[dict[str, str]]:
    rows = []
    for part_path in sorted(folder.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("built")
    return rebuild_warehouse(
        spark, write_files(folder / "in", SOURCE_FILES), str(folder / "out"), JULY
    )


def test_inventory_reports_row_counts_for_all_tables(built):
    counts = {
        (layer, name): row_count
        for layer, name, row_count in built.inventory().collect()
    }
    assert len(counts) == 8 + 8 + 12
    assert [counts[layer, "pcc_residents"] for layer in ("Bronze", "Silver")] == [5, 3]
    assert [
        counts["Gold", name]
        for name in ("fact_resident_month", "dim_resident", "fact_lease")
    ] == [3, 2, 0]
    assert [
        counts["Gold", name] for name in ("dim_community", "dim_date", "dim_care_level")
    ] == [2, 365, 3]


def test_gold_schema_is_complete_regardless_of_source_columns(spark, built, empty_dir):
    for name in set(GOLD_TABLES) & set(QUERIES):
        assert (
            built.warehouse.gold.read(name).dtypes
            == QUERIES[name](spark, empty_dir).dtypes
        )
    assert collect_sorted_rows(
        built.warehouse.gold.read("fact_shift"), "hourly_rate", "labor_cost"
    ) == [(40.5, 324)]


def test_source_specific_rules_do_not_affect_other_sources(built):
    assert collect_sorted_rows(built.warehouse.silver.read("roster")) == [
        ("C002", 99, "junk", "x", "roster.csv", JULY)
    ]


def test_quarantine_stores_full_rows_as_of_validation(built):
    quarantine_dir = Path(built.warehouse.quarantine_dir)
    invalid_rows = read_csv_folder(quarantine_dir / "pcc_residents_invalid_acuity")
    assert sorted(
        (row["resident_id"], row["acuity_score"]) for row in invalid_rows
    ) == [("R2", "99.0"), ("R3", "0.0")]
    (resident,) = read_csv_folder(quarantine_dir / "pcc_residents_invalid_community")
    assert (resident["community_id"], resident["acuity_score"]) == (" C001", "")
    (review,) = read_csv_folder(quarantine_dir / "gbp_reviews_invalid_community")
    assert review["review_text"] == 'say "hi",\nplease'


def test_logs_record_files_tables_and_rule_violations(built):
    log_dir = Path(built.warehouse.log_dir)
    events = {
        row["source_file"]: row
        for row in read_csv_folder(log_dir / "run_log_20250701_060000")
    }
    assert len(events) == len(SOURCE_FILES) + 8
    assert [
        events["pcc_residents_2025_03.csv"][name] for name in ("status", "rows")
    ] == ["REJECTED", "0"]
    assert [events["pcc_residents"][name] for name in ("layer", "rows", "message")] == [
        "Silver",
        "3",
        "Cleaned 5 rows",
    ]
    violations = read_csv_folder(log_dir / "quarantine_log_20250701_060000")
    assert sorted((row["source_file"], row["rows"]) for row in violations) == [
        ("gbp_reviews", "1"),
        ("pcc_residents", "1"),
        ("pcc_residents", "2"),
        ("roster", "1"),
        ("yardi_units", "1"),
    ]


def test_rerun_after_interrupt_matches_fresh_run_and_preserves_other_tables(
    spark, tmp_path, built, monkeypatch
):
    output_dir = str(tmp_path / "out")
    june_files = SOURCE_FILES | {
        "adp_shifts_2024_12.csv": "community_id\nC001\nC777\n",
        "gone.csv": "community_id\nX\nC001\n",
    }
    rebuild_warehouse(
        spark, write_files(tmp_path / "june", june_files), output_dir, JUNE
    )

    july_dir = write_files(tmp_path / "july", SOURCE_FILES)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(rebuild, "load_silver", interrupt)
        rebuild_warehouse(spark, july_dir, output_dir, JULY)
    assert len(read_csv_folder(tmp_path / "out/logs/run_log_20250701_060000")) == len(
        SOURCE_FILES
    )

    rerun = rebuild_warehouse(spark, july_dir, output_dir, JULY)
    assert collect_sorted_rows(rerun.inventory()) == collect_sorted_rows(
        built.inventory()
    )
    assert collect_sorted_rows(rerun.warehouse.silver.read("gone")) == [
        ("C001", "gone.csv", JUNE)
    ]
    for name in ("gone_invalid_community", "adp_shifts_invalid_community"):
        assert read_csv_folder(tmp_path / "out/quarantine" / name) == []
    assert len(list((tmp_path / "out/logs").iterdir())) == 4


def interrupt(*_):
    raise KeyboardInterrupt


def test_silver_table_failure_is_logged_and_blocks_gold_build(
    spark, tmp_path, monkeypatch
):
    original_store_cleaned = silver.store_cleaned

    def fail_for_units(raw, source, *args):
        if source == "yardi_units":
            raise OSError("disk full")
        return original_store_cleaned(raw, source, *args)

    monkeypatch.setattr(silver, "store_cleaned", fail_for_units)
    run = rebuild_warehouse(
        spark, write_files(tmp_path / "in", SOURCE_FILES), str(tmp_path / "out"), JULY
    )
    assert (
        run.missing_sources() == ["yardi_units"]
        and len(run.stored_tables("Silver")) == 7
    )
    assert run.inventory("Gold").isEmpty() and not (tmp_path / "out/gold").exists()
    failures_df = run.run_log.filter("layer = 'Silver' AND status = 'REJECTED'")
    assert collect_sorted_rows(failures_df, "source_file", "rows", "message") == [
        ("yardi_units", 0, "OSError: disk full")
    ]


def test_month_first_dates_are_parsed_when_enabled(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"visits.csv": "admit_date\n1/5/2025\n"})
    run = rebuild_warehouse(
        spark,
        input_dir,
        str(tmp_path / "out"),
        JULY,
        last_layer="Silver",
        month_first=True,
    )
    assert collect_sorted_rows(run.warehouse.silver.read("visits"), "admit_date") == [
        (date(2025, 1, 5),)
    ]


def test_bronze_ingest_returns_each_record_with_its_columns(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"t_2025_01.csv": "a\n1\n1\n", "t_2025_02.csv": "b\nNA\n", "u.csv": ""},
    )
    records_df = bronze_ingest(spark, input_dir, str(tmp_path / "out"), JULY)
    january = ("t", "t_2025_01.csv", JULY, ["a", "b"])
    february = ("t", "t_2025_02.csv", JULY, ["a", "b"])
    assert collect_sorted_rows(records_df) == [
        (*january, ["1", None]),
        (*january, ["1", None]),
        (*february, [None, None]),
    ]


def test_reports_match_between_stored_layers_and_raw_feeds(spark, tmp_path, messy_dir):
    warehouse_dir = str(tmp_path)
    write_feeds(
        tmp_path / "bronze",
        **{feed: generate_messy_rows(feed) for feed in FEED_COLUMNS},
    )
    silver.silver_build(spark, warehouse_dir, warehouse_dir)
    gold_build(spark, warehouse_dir, warehouse_dir)
    assert (
        spark.sql("SELECT count(*) FROM fact_shift").first()[0]
        == QUERIES["fact_shift"](spark, messy_dir).count()
    )

    names = (
        "community_scorecard",
        "incident_care_level_asof",
        "unit_turnaround",
        "overtime_weekly",
        "late_row_audit",
    )
    for name in names:
        report_df = QUERIES[name](spark, warehouse_dir)
        assert not any("/bronze/" in path for path in report_df.inputFiles())
        assert_same_rows(report_df.collect(), QUERIES[name](spark, messy_dir).collect())

    assert dashboard_refresh(spark, warehouse_dir, warehouse_dir).count() == 126
    for name in ("occupancy_trend", "top_reasons_overall", "incident_rate_by_level"):
        panel_df = spark.read.parquet(f"{warehouse_dir}/dashboard/{name}.parquet")
        assert_same_rows(panel_df.collect(), QUERIES[name](spark, messy_dir).collect())


def test_failed_write_leaves_all_tables_unchanged(spark, tmp_path):
    TableFolder(spark, str(tmp_path)).replace_all(
        ["fine", "failing"], lambda _: spark.range(3)
    )
    new_tables = {
        "fine": spark.range(9),
        "failing": spark.range(9).select(F.raise_error("stopped").cast("long")),
    }
    with pytest.raises(Exception, match="stopped"):
        TableFolder(spark, str(tmp_path)).replace_all(new_tables, new_tables.get)
    folder = TableFolder(spark, str(tmp_path))
    assert {name: folder.read(name).count() for name in folder.names()} == {
        "fine": 3,
        "failing": 3,
    }


def test_dashboard_refresh_builds_all_gold_tables_when_missing(spark, tmp_path):
    write_feeds(tmp_path / "bronze", adp_shifts=[{"shift_id": "S1"}])
    dashboard_refresh(spark, str(tmp_path), str(tmp_path))
    assert TableFolder(spark, str(tmp_path / "gold")).names() == sorted(GOLD_TABLES)
    assert collect_sorted_rows(
        QUERIES["fact_shift"](spark, str(tmp_path)), "shift_id"
    ) == [("S1",)]


def test_hidden_files_are_loaded_and_logged_under_original_names(spark, tmp_path):
    names = [".y.csv", "_x_2025_01.csv", "hidden-copy-z.csv"]
    input_dir = write_files(tmp_path / "in", dict.fromkeys(names, "a\n1\n"))
    run = rebuild_warehouse(
        spark, input_dir, str(tmp_path / "out"), JULY, last_layer="Silver"
    )
    assert collect_sorted_rows(
        run.run_log.filter("layer = 'Bronze'"), "source_file", "rows"
    ) == [(name, 1) for name in names]
    assert collect_sorted_rows(run.inventory(), "row_count") == [(1,)] * 6
    silver_tables = TableFolder(spark, str(tmp_path / "out/silver"))
    assert [
        silver_tables.read(table).first().source_file for table in silver_tables.names()
    ] == names


def test_unknown_source_is_discovered_by_silver_build_inventory_and_catalog(
    spark, tmp_path
):
    input_dir = write_files(
        tmp_path / "in",
        {"duty list.csv": "rating,it's\n4,\n4,\nbad,x\n", "wide.csv": "a\n1,2\n"},
    )
    warehouse_dir = str(tmp_path / "out")
    bronze_ingest(spark, input_dir, warehouse_dir, JULY)
    assert collect_sorted_rows(
        silver.silver_build(spark, warehouse_dir, warehouse_dir)
    ) == [("duty list", 3, 1, 0, 0, 2)]
    missing_gold_tables = [("Gold", name, None) for name in GOLD_TABLES]
    stored_tables = [("Bronze", "duty list", 3), ("Silver", "duty list", 2)]
    assert_same_rows(
        layer_inventory(spark, warehouse_dir).collect(),
        stored_tables + missing_gold_tables,
    )

    catalog = collect_sorted_rows(warehouse_catalog(spark, warehouse_dir, input_dir))
    assert len(catalog) == 4 + 4 + 2 + 12
    assert ("Silver", "silver_duty list", "rating", "stored", "double", 2, 1) in catalog
    assert ("Bronze", "bronze_duty list", "it's", "stored", "string", 3, 2) in catalog
    assert ("Bronze", "bronze_wide", None, "absent", None, None, None) in catalog
    assert spark.sql("SELECT sum(rating) FROM `silver_duty list`").first()[0] == 4

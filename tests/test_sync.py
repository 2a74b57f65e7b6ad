"""Tests for in-place warehouse updates: syncing with a delivery and replaying quarantined rows."""

from __future__ import annotations

from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carelake.plans.gold import gold_build
from carelake.plans.layout import Warehouse
from carelake.plans.rebuild import rebuild_warehouse
from carelake.plans.replay import read_quarantine, replay_quarantine
from carelake.plans.silver import silver_build, silver_residents
from carelake.plans.sync import sync_warehouse
from carelake.sources.delivery import compute_checksums, list_exports
from carelake.sources.filesystem import Folder
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    write_feeds,
    write_files,
)
from tests.test_rebuild import SOURCE_FILES, JULY, JUNE, read_csv_folder

# Compared with the corrected delivery, this lacks February's residents and has incorrect shifts and two extra files.
INITIAL_SOURCE_FILES = {
    name: content
    for name, content in SOURCE_FILES.items()
    if name != "pcc_residents_2025_02.csv"
} | {
    "adp_shifts_2025_01.csv": SOURCE_FILES["adp_shifts_2025_01.csv"]
    + "S2,C009\nS2,C009\nS3,HQ\n",
    "yardi_units_2024_12.csv": "unit_id,community_id,floor\nU7,C014,2\n",
    "_gone.csv": "community_id\nX\nC001\n",
}


def read_warehouse_tables(warehouse_dir: Path) -> dict[tuple[str, str], Counter]:
    """Read each table as a multiset of rows, omitting null fields and the ingestion timestamp."""
    return {
        (layer, table.stem): Counter(
            frozenset(
                item
                for item in (row | {"ingestion_timestamp": None}).items()
                if item[1] is not None
            )
            for part_file in table.glob("*.parquet")
            for row in pq.read_table(part_file).to_pylist()
        )
        for layer in ("Bronze", "Silver", "Gold")
        for table in (warehouse_dir / layer.lower()).glob("*.parquet")
    }


def interrupt_during_file_moves(action) -> None:
    original_move, call_counter = Folder.move, count()

    def move_or_interrupt(folder, name, new_name):
        if (
            new_name.startswith(("bronze/", "silver/", "gold/"))
            and next(call_counter) == 2
        ):
            raise KeyboardInterrupt
        original_move(folder, name, new_name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        action()


def test_sync_matches_full_rebuild_and_skips_unchanged_files(spark, tmp_path):
    synced_dir = tmp_path / "synced"
    june_dir = write_files(tmp_path / "june", INITIAL_SOURCE_FILES)
    july_dir = write_files(tmp_path / "july", SOURCE_FILES)
    sync_warehouse(spark, june_dir, str(synced_dir), JUNE)
    before = read_warehouse_tables(synced_dir)
    review_files = sorted(synced_dir.glob("*/*review*/export-*"))

    report = sync_warehouse(spark, july_dir, str(synced_dir), JULY).collect()
    after = read_warehouse_tables(synced_dir)
    rebuild_warehouse(spark, july_dir, str(tmp_path / "rebuilt"), JULY)
    assert after == read_warehouse_tables(tmp_path / "rebuilt")
    assert (
        len(review_files) == 4
        and sorted(synced_dir.glob("*/*review*/export-*")) == review_files
    )
    table_versions = {
        table: (before.get(table, Counter()), after.get(table, Counter()))
        for table in before | after
    }
    expected = [
        (*table, new.total(), (new - old).total(), (old - new).total())
        for table, (old, new) in table_versions.items()
    ]
    assert_same_rows(report, expected)
    assert ("Bronze", "adp_shifts", 1, 0, 3) in report and (
        "Silver",
        "_gone",
        0,
        0,
        1,
    ) in report

    assert collect_sorted_rows(
        silver_residents(spark, str(synced_dir)), "shoe_size"
    ) == [("7",), (None,), (None,)]
    assert read_csv_folder(synced_dir / "quarantine/adp_shifts_invalid_community") == []
    status_counts = Counter(
        row["status"]
        for row in read_csv_folder(synced_dir / "logs/run_log_20250701_060000")
    )
    assert status_counts == {"PROCESSED": 4, "WITHDRAWN": 2}
    assert set(
        collect_sorted_rows(
            sync_warehouse(spark, july_dir, str(synced_dir), JULY),
            "rows_added",
            "rows_removed",
        )
    ) == {(0, 0)}

    interrupt_during_file_moves(
        lambda: sync_warehouse(spark, june_dir, str(synced_dir), JUNE)
    )
    assert read_warehouse_tables(synced_dir).keys() >= after.keys()
    sync_warehouse(spark, june_dir, str(synced_dir), JUNE)
    assert read_warehouse_tables(synced_dir) == before

    files_without_leads = {
        name: content
        for name, content in INITIAL_SOURCE_FILES.items()
        if "leads" not in name
    }
    sync_warehouse(
        spark,
        write_files(tmp_path / "partial", files_without_leads),
        str(synced_dir),
        JULY,
    )
    assert {layer for layer, _ in read_warehouse_tables(synced_dir)} == {
        "Bronze",
        "Silver",
    }
    sync_warehouse(spark, june_dir, str(synced_dir), JUNE)
    assert read_warehouse_tables(synced_dir) == before


def test_checksums_depend_on_line_order_but_not_partitioning(spark, settings, tmp_path):
    lines = [f"{number}\n" for number in range(300)]
    files = list_exports(
        spark,
        write_files(tmp_path, {"a.csv": "".join(lines), "b.csv": "".join(lines[::-1])}),
    )
    unsplit_checksums = compute_checksums(spark, files)
    settings({"spark.sql.files.maxPartitionBytes": "97"})
    assert (
        compute_checksums(spark, files) == unsplit_checksums
        and unsplit_checksums["a.csv"] != unsplit_checksums["b.csv"]
    )


def test_retrying_interrupted_replay_releases_rows_once_and_preserves_text(
    spark, tmp_path
):
    texts = ["", " ", "NA", None, 'say "hi",\r\nplease\n', "a\rb\\", "#1", "祖父"]

    def build_warehouse(name: str, community_id: str) -> str:
        reviews = [
            {"community_id": community_id, "review_text": text, "rating": "4.5"}
            for text in texts
        ]
        reviews += [{"community_id": "C971", "review_text": text} for text in texts]
        residents = [
            {
                "resident_id": "R1",
                "community_id": community_id,
                "dob": "1930-02-01",
                "acuity_score": "99",
            }
        ]
        folder = write_feeds(
            tmp_path / name, gbp_reviews=reviews, pcc_residents=residents
        )
        silver_build(spark, folder, folder)
        gold_build(spark, folder, folder)
        return folder

    warehouse_dir = build_warehouse("wrong", " C007")
    corrections = {" C007": "C007", "C971": "C071"}
    interrupt_during_file_moves(
        lambda: replay_quarantine(spark, warehouse_dir, corrections, JULY)
    )
    assert set(replay_quarantine(spark, warehouse_dir, corrections, JULY).values()) == {
        0
    }

    assert read_warehouse_tables(Path(warehouse_dir)) == read_warehouse_tables(
        Path(build_warehouse("right", "C007"))
    )
    quarantined = read_quarantine(Warehouse(spark, warehouse_dir), "gbp_reviews")
    assert_same_rows(
        collect_sorted_rows(quarantined, "community_id", "review_text"),
        [("C971", text) for text in texts],
    )
    audit_trail = spark.read.parquet(f"{warehouse_dir}/released/pcc_residents.parquet")
    assert collect_sorted_rows(
        audit_trail, "resident_id", "old_community_id", "community_id"
    ) == [("R1", " C007", "C007")]

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.domain import LEASES, RESIDENTS, SHIFTS
from carelake.plans.gold import fact_shift
from carelake.plans.incremental import (
    ShiftLoader,
    get_current_leases,
    open_lease_table,
    merge_leases,
    merge_residents,
)
from carelake.plans.layout import open_bronze
from carelake.plans.silver import open_silver
from carelake.sources.commits import AppendTable, KeyedTable, VersionedTable
from tests.support import collect_sorted_rows

EARLY_FILES_FILTER = "source_file RLIKE '2025_0[12]'"


def test_failed_or_uncommitted_step_leaves_last_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id long")
    assert table.read().isEmpty()
    table.publish(1, spark.range(3))
    table.stage(2, spark.range(50))
    with pytest.raises(Exception, match="stopped"):
        table.publish(
            2, spark.range(1).select(F.raise_error("stopped").cast("long").alias("id"))
        )
    assert table.read().count() == 3
    table.publish(table.next_step(), spark.range(5))
    assert table.read().count() == 5


def test_committed_step_is_immutable(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    for step in (1, 2, 2):
        table.publish(step, spark.range(3))
    assert table.read().count() == 6
    with pytest.raises(ValueError):
        table.stage(2, spark.range(9))
    with pytest.raises(FileExistsError):
        table.commit(2)


def test_shift_files_are_loaded_exactly_once_after_interruption(
    spark, tmp_path, messy_dir
):
    raw_df = open_bronze(spark, messy_dir).read(SHIFTS)
    early_files = ShiftLoader(spark, str(tmp_path)).load(
        raw_df.filter(EARLY_FILES_FILTER)
    )
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}

    interrupted_loader = ShiftLoader(spark, str(tmp_path))
    pending = interrupted_loader.stage(raw_df)
    assert [
        name
        for (name,) in collect_sorted_rows(
            interrupted_loader.totals_by_file(), "source_file"
        )
    ] == early_files

    loader = ShiftLoader(spark, str(tmp_path))
    assert loader.load(raw_df) == pending.files and not set(early_files) & set(
        pending.files
    )
    assert loader.load(raw_df) == []
    assert collect_sorted_rows(
        loader.fact.read().drop("source_file", "load_number")
    ) == collect_sorted_rows(fact_shift(spark, messy_dir))
    assert (
        loader.fact.read().count() + loader.quarantined().count()
        == raw_df.distinct().count()
    )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


def test_lease_merge_is_order_independent_and_idempotent(spark, tmp_path, messy_dir):
    leases = open_silver(spark, messy_dir).table(LEASES)
    for predicate in (
        f"NOT {EARLY_FILES_FILTER}",
        EARLY_FILES_FILTER,
        EARLY_FILES_FILTER,
    ):
        merged_df = merge_leases(
            leases.filter(predicate), str(tmp_path), files_per_step=4
        )
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        get_current_leases(leases)
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "leases_without_id"))
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        leases.filter("lease_id IS NULL")
    )


def test_late_arriving_month_does_not_overwrite_newer_resident_values(
    spark, tmp_path, messy_dir
):
    residents = open_silver(spark, messy_dir).with_repeats(RESIDENTS)
    full_load_df = merge_residents(
        residents, str(tmp_path / "once"), files_per_step=100
    )
    for predicate in (
        f"NOT {EARLY_FILES_FILTER}",
        EARLY_FILES_FILTER,
        EARLY_FILES_FILTER,
    ):
        incremental_df = merge_residents(
            residents.filter(predicate), str(tmp_path / "late"), files_per_step=4
        )
    assert collect_sorted_rows(incremental_df) == collect_sorted_rows(full_load_df)


def test_merge_skips_processed_files_and_writes_only_incoming_keys(
    spark, tmp_path, messy_dir
):
    leases = open_silver(spark, messy_dir).with_repeats(LEASES)
    table = open_lease_table(spark, str(tmp_path))
    for _ in range(2):
        merge_leases(leases, str(tmp_path), files_per_step=100)
    assert table.steps() == [1]

    updated_leases = leases.unionByName(
        table.read()
        .orderBy("lease_id")
        .limit(1)
        .withColumn("source_file", F.lit("z.csv"))
    )
    assert collect_sorted_rows(
        merge_leases(updated_leases, str(tmp_path))
    ) == collect_sorted_rows(get_current_leases(updated_leases))
    assert table.steps() == [1, 2] and table.read_steps([2]).count() == 1


def test_keyed_table_compacts_old_steps_to_allow_expiry(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("carelake.sources.commits.ABSORBED_STEPS", 2)
    table = KeyedTable(spark, str(tmp_path), "id long, version int", ["id"])
    for step in range(1, 7):
        table.publish(
            step, spark.range(step, step + 2).withColumn("version", F.lit(step))
        )
    assert table.live_steps() == [4, 6] and [
        path[-1] for path in table.superseded()
    ] == ["1", "2", "3"]
    assert collect_sorted_rows(table.read()) == [
        (key, min(key, 6)) for key in range(1, 8)
    ]
    assert collect_sorted_rows(table.lookup(spark.range(5, 9), before=6)) == [
        (5, 5),
        (6, 5),
    ]

"""Check that tables too large for one task give the same results without buffering or exploding rows before a shuffle."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from carelake.catalog import QUERIES
from carelake.models import shift_anomalies
from carelake.models.resident_risk import build_cohort_examples
from carelake.operators import dedup, parts
from carelake.operators.dedup import merge_equivalent_ids, drop_duplicate_rows
from carelake.operators.frames import create_local_dataframe
from carelake.plans.gold import FACTS, GOLD_SOURCES, open_star, write_star
from carelake.plans.incremental import ShiftLoader
from carelake.plans.rebuild import rebuild_warehouse
from carelake.plans.silver import open_silver
from carelake.plans.sync import sync_warehouse
from carelake.semantic.dashboard import compute_kpis_for_all_filters
from carelake.sources.tables import TableFolder
from tests.support import assert_same_rows, collect_sorted_rows, write_feed, write_files


@pytest.fixture
def shrink_tasks(monkeypatch):
    """Provide a function that forces the large-table code path and returns a list capturing each write's plan."""

    def force_large_table_mode() -> list[str]:
        plans = []
        original_parquet = DataFrameWriter.parquet

        def capture_plan_and_write(writer, *args, **kwargs):
            plans.append(get_executed_plan(writer._df))
            original_parquet(writer, *args, **kwargs)

        monkeypatch.setattr(
            parts, "task_count", lambda row_count: 4 if row_count else 1
        )
        monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        return plans

    return force_large_table_mode


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_repartitioned_after_scan(plan: str, column: str) -> bool:
    """Return whether a scan starting with `column` reaches a fixed-count repartition before any operator buffers rows."""
    return bool(
        re.search(
            rf"REPARTITION_BY_NUM.*\n(.*(Project|Filter|Union).*\n)*.*FileScan parquet \[{column}",
            plan,
        )
    )


def test_large_feed_is_shuffled_once_before_deduplication(
    spark, messy_dir, shrink_tasks
):
    expected = collect_sorted_rows(QUERIES["fact_shift"](spark, messy_dir))
    shrink_tasks()
    shifts = QUERIES["fact_shift"](spark, messy_dir)
    assert re.findall("HashAggregate|Exchange", get_executed_plan(shifts)) == [
        "HashAggregate",
        "HashAggregate",
        "Exchange",
    ]
    assert collect_sorted_rows(shifts) == expected


def test_skewed_duplicates_are_partially_aggregated_before_shuffle(spark, shrink_tasks):
    shrink_tasks()
    signed_zero = F.when(F.col("id") % 2 == 0, 0.0).otherwise(-0.0)
    deduped_df = drop_duplicate_rows(
        spark.range(1000).select(
            F.when(F.col("id") < 20, F.col("id") % 10).alias("a.b"), signed_zero
        )
    )
    operators = re.findall("HashAggregate|Exchange", get_executed_plan(deduped_df))
    assert operators == [
        "HashAggregate",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert_same_rows(deduped_df.collect(), [(key, 0.0) for key in (None, *range(10))])


def test_rows_per_task_stay_bounded_at_any_scale():
    assert parts.task_count(0) == parts.task_count(parts.ROWS_PER_TASK) == 1
    assert all(
        10**power / parts.task_count(10**power) <= parts.MOST_ROWS_PER_TASK
        for power in range(13)
    )


def test_equivalent_ids_may_differ_in_uncompared_rows_and_explode_without_shuffle(
    spark,
):
    rows = [
        ("a", True, 1, 0),
        ("a", False, 5, 2),
        ("b", True, 1, 0),
        ("b", False, 6, 3),
        ("c", True, 2, 7),
    ]
    df = create_local_dataframe(
        spark, rows, "id string, listed boolean, day int, events long"
    )
    merged_df = merge_equivalent_ids(
        df, "id", ["listed", "day"], ["events"], compared="listed"
    )
    totals = (
        merged_df.withColumn("scope", F.explode(F.lit([1, 2])))
        .groupBy("scope", "id")
        .sum("events")
    )
    assert get_executed_plan(totals).count("Exchange") == get_executed_plan(
        merged_df
    ).count("Exchange")
    assert collect_sorted_rows(totals.drop("id")) == [(1, 5), (1, 7), (2, 5), (2, 7)]


def test_dedup_across_files_repartitions_large_input(spark, messy_dir, shrink_tasks):
    expected = QUERIES["dedup_across_files"](spark, messy_dir).collect()
    shrink_tasks()
    result = QUERIES["dedup_across_files"](spark, messy_dir)
    assert is_repartitioned_after_scan(get_executed_plan(result), "shift_id")
    assert_same_rows(result.collect(), expected)


def test_shift_loader_repartitions_large_input(
    spark, messy_dir, shrink_tasks, tmp_path
):
    expected = QUERIES["fact_shift"](spark, messy_dir)
    loader = ShiftLoader(spark, str(tmp_path))
    plans = shrink_tasks()
    loader.load(spark.read.parquet(f"{messy_dir}/adp_shifts.parquet"))
    assert [is_repartitioned_after_scan(plan, "shift_id") for plan in plans] == [
        True,
        True,
    ]
    assert collect_sorted_rows(
        loader.fact.read(), *expected.columns
    ) == collect_sorted_rows(expected)


def test_stored_silver_is_read_with_one_partition_per_file(spark, tmp_path):
    root = tmp_path / "ware house+[1]%20"
    spark.range(1200, numPartitions=12).write.parquet(f"{root}/silver/visits.parquet")
    visits = open_silver(spark, str(root)).table("visits")
    assert (
        collect_sorted_rows(visits.groupBy(F.spark_partition_id()).count(), "count")
        == [(100,)] * 12
    )
    assert collect_sorted_rows(visits) == collect_sorted_rows(spark.range(1200))


def test_shift_anomaly_scores_are_unchanged_by_repartitioning(
    spark, messy_dir, shrink_tasks
):
    expected = QUERIES["shift_anomaly_scores"](spark, messy_dir).collect()
    plans = shrink_tasks()
    result = QUERIES["shift_anomaly_scores"](spark, messy_dir)
    assert (
        is_repartitioned_after_scan(plans[0], "shift_id")
        and "ShuffledHashJoin" in plans[-1]
    )
    assert_same_rows(result.collect(), expected)


def test_baselines_are_split_only_for_skewed_employee_ids(
    spark, shrink_tasks, monkeypatch
):
    shrink_tasks()
    materialized_dfs = []
    monkeypatch.setattr(
        shift_anomalies, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    shifts = spark.range(2000).selectExpr(
        "id",
        "if(id < 1000, 'agency', string(id % 50)) AS employee_id",
        "'RN' AS role",
        "'C001' AS community_id",
        "8D AS hours_worked",
        "40D AS hourly_rate",
    )
    assert shift_anomalies.score_shifts(shifts).count() == 2000
    baseline_counts = dict(
        materialized_dfs[1].groupBy("post.employee_id").count().collect()
    )
    assert baseline_counts.pop("agency") > 1 and set(baseline_counts.values()) == {1}


def test_silver_build_repartitions_large_input(spark, messy_dir, shrink_tasks):
    expected = QUERIES["silver_build"](spark, messy_dir).collect()
    plans = shrink_tasks()
    result = QUERIES["silver_build"](spark, messy_dir)
    assert any(is_repartitioned_after_scan(plan, "shift_id") for plan in plans)
    assert_same_rows(result.collect(), expected)


def test_acuity_quarantine_repartitions_large_input(spark, messy_dir, shrink_tasks):
    expected = QUERIES["quarantine_invalid_acuity"](spark, messy_dir).collect()
    plans = shrink_tasks()
    result = QUERIES["quarantine_invalid_acuity"](spark, messy_dir)
    assert is_repartitioned_after_scan(plans[0], "resident_id")
    assert_same_rows(result.collect(), expected)


def test_dashboard_avoids_shuffling_by_filter_and_resident(spark, messy_dir):
    plan = get_executed_plan(compute_kpis_for_all_filters(open_star(spark, messy_dir)))
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
    )
    assert (
        "scope_name, period_index" in shuffle_keys
        and "scope_name, period_index, resident_id" not in shuffle_keys
    )


def test_residents_are_repartitioned_before_cohort_expansion(
    spark, messy_dir, shrink_tasks
):
    silver = open_silver(spark, messy_dir)
    cohorts = [date(2025, 1, 1), date(2025, 2, 1)]
    outcomes = silver.with_repeats("pcc_incidents").selectExpr(
        "resident_id", "incident_date AS outcome_date"
    )
    expected = collect_sorted_rows(build_cohort_examples(silver, cohorts, outcomes, 1))
    shrink_tasks()
    examples = build_cohort_examples(silver, cohorts, outcomes, 1)
    assert is_repartitioned_after_scan(get_executed_plan(examples), "resident_id")
    assert expected and collect_sorted_rows(examples) == expected


def test_labor_cost_rollup_repartitions_before_deduplication(
    spark, messy_dir, shrink_tasks
):
    expected = QUERIES["labor_cost_rollup"](spark, messy_dir).collect()
    shrink_tasks()
    result = QUERIES["labor_cost_rollup"](spark, messy_dir)
    assert is_repartitioned_after_scan(get_executed_plan(result), "shift_id")
    assert_same_rows(result.collect(), expected)


def test_sync_repartitions_before_comparing_old_and_new_rows(
    spark, shrink_tasks, tmp_path, monkeypatch
):
    def run_sync(day: int, records: str) -> DataFrame:
        delivery = write_files(
            tmp_path / f"day-{day}",
            {"visits_2025_01.csv": f"visit_id,surplus\n{records}"},
        )
        return sync_warehouse(
            spark, delivery, str(tmp_path / "warehouse"), f"2025-07-0{day}T06:00:00"
        )

    df_class = type(run_sync(1, "1,a\n1,a\n2,\n3,c\n"))
    plans = shrink_tasks()
    original_first = df_class.first
    monkeypatch.setattr(
        df_class,
        "first",
        lambda df: plans.append(get_executed_plan(df)) or original_first(df),
    )
    report = run_sync(2, "1,a\n2,\n3,d\n4,e\n")
    assert [
        is_repartitioned_after_scan(plan, "visit_id")
        for plan in plans
        if "sum(ingestion_timestamp" in plan
    ] == [True, True]
    assert collect_sorted_rows(report, "layer", "rows_added", "rows_removed") == [
        ("Bronze", 2, 2),
        ("Silver", 2, 1),
    ]


def test_rebuild_sorts_each_silver_file_in_separate_task(spark, tmp_path, monkeypatch):
    exports = {f"{source}_2025_01.csv": "community_id\n" for source in GOLD_SOURCES}
    exports["adp_shifts_2025_01.csv"] = "shift_id\n" + "".join(
        f"S{i}\n" for i in range(1200)
    )
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 100)
    delivery = write_files(tmp_path / "exports", exports)
    run = rebuild_warehouse(
        spark, delivery, str(tmp_path / "warehouse"), "2025-07-01T06:00:00"
    )
    silver_counts, gold_counts = (
        collect_sorted_rows(df.groupBy(F.input_file_name()).count(), "count")
        for df in (
            run.warehouse.silver.read("adp_shifts"),
            run.warehouse.gold.read("fact_shift"),
        )
    )
    assert len(silver_counts) == 12 and gold_counts == silver_counts


def test_fact_write_shuffles_only_duplicate_candidates(spark, shrink_tasks, tmp_path):
    for part in range(6):
        shifts = [{"shift_id": f"S{i}", "employee_id": f"E{part}"} for i in range(100)]
        write_feed(
            tmp_path / "adp_shifts.parquet" / f"{part}.parquet",
            "adp_shifts",
            [*shifts, {"shift_id": "S0"}],
        )
    shrink_tasks()
    stored_star = write_star(
        open_star(spark, str(tmp_path)),
        TableFolder(spark, str(tmp_path / "gold")),
        ["fact_shift"],
    )
    counts_by_file = (
        stored_star.table("fact_shift")
        .groupBy(F.input_file_name(), "employee_id")
        .count()
    )
    assert_same_rows(
        collect_sorted_rows(counts_by_file, "employee_id", "count"),
        [(None, 1), *((f"E{part}", 100) for part in range(6))],
    )


def test_hash_deduplicated_facts_match_query_results(
    spark, messy_dir, shrink_tasks, tmp_path
):
    expected = {
        name: collect_sorted_rows(QUERIES[name](spark, messy_dir)) for name in FACTS
    }
    shrink_tasks()
    stored_star = write_star(
        open_star(spark, messy_dir), TableFolder(spark, str(tmp_path)), FACTS
    )
    assert {
        name: collect_sorted_rows(stored_star.table(name)) for name in FACTS
    } == expected


@pytest.mark.parametrize("words, repeated", [(1, 300), (1024, 300), (1024, 0)])
def test_hash_dedup_handles_collisions_and_saturated_filter(
    spark, shrink_tasks, monkeypatch, words, repeated
):
    shrink_tasks()
    monkeypatch.setattr(dedup, "FILTER_WORDS", words)
    # Spark's hash functions skip nulls, so the last two rows collide.
    distinct_rows = [
        (None, None),
        *((str(i), "") for i in range(600)),
        ("x", None),
        (None, "x"),
    ]
    df = create_local_dataframe(
        spark, distinct_rows + distinct_rows[:repeated] * 2, "hash string, `a.b` string"
    )
    deduped_df = dedup.drop_duplicate_rows_by_hash(df)
    assert deduped_df.dtypes == df.dtypes
    assert_same_rows(deduped_df.collect(), distinct_rows)


def test_hash_dedup_falls_back_to_repartition_for_oversized_partitions(
    spark, shrink_tasks, monkeypatch
):
    shrink_tasks()
    monkeypatch.setattr(parts, "MOST_ROWS_PER_TASK", 400)
    deduped_df = dedup.drop_duplicate_rows_by_hash(spark.range(1000, numPartitions=1))
    sizes = [
        size
        for (size,) in collect_sorted_rows(
            deduped_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    assert sum(sizes) == 1000 and max(sizes) <= 400


def test_rebuild_over_existing_silver_sorts_each_new_file_separately(
    spark, tmp_path, monkeypatch
):
    write_feed(
        tmp_path / "warehouse/silver/adp_shifts.parquet/earlier.parquet",
        "adp_shifts",
        [{"shift_id": "S"}],
    )
    exports = {f"{source}_2025_01.csv": "community_id\n" for source in GOLD_SOURCES}
    exports["adp_shifts_2025_06.csv"] = "shift_id\n" + "".join(
        f"S{i}\n" for i in range(1200)
    )
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 100)
    delivery = write_files(tmp_path / "exports", exports)
    run = rebuild_warehouse(
        spark, delivery, str(tmp_path / "warehouse"), "2025-07-01T06:00:00"
    )
    counts_by_file = (
        run.warehouse.gold.read("fact_shift").groupBy(F.input_file_name()).count()
    )
    sizes = [size for (size,) in collect_sorted_rows(counts_by_file, "count")]
    assert sum(sizes) == 1200 and len(sizes) == 12

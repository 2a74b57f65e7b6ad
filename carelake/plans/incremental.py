"""Incremental monthly loads and upserts that keep tables current without a full rebuild."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import FEED_COLUMNS, LEASES, RESIDENTS, SHIFTS
from carelake.operators.dedup import drop_duplicate_rows
from carelake.plans.cleaning import (
    COMMUNITY_RULE,
    apply_types,
    get_invalid_rows,
    get_valid_rows,
)
from carelake.plans.gold import build_fact
from carelake.plans.silver import open_silver
from carelake.session import new_work_folder, run_concurrently
from carelake.sources.commits import AppendTable, KeyedTable

SHIFT_COLUMNS = (
    "shift_id string, community_id string, employee_id string, role string, shift_date date, "
    "hours_worked double, hourly_rate double"
)
_LEASE_SCHEMA = (
    "lease_id string, resident_id string, unit_id string, community_id string, move_in_date date, "
    "move_out_date date, move_out_reason string, monthly_rate double, source_file string"
)
_RESIDENT_ATTRIBUTES = {
    "community_id": "string",
    "first_name": "string",
    "last_name": "string",
    "dob": "date",
    "gender": "string",
}
_RESIDENT_STATE_SCHEMA = ", ".join(
    [
        "resident_id string",
        *(
            f"{name} {dtype}, {name}_file string"
            for name, dtype in _RESIDENT_ATTRIBUTES.items()
        ),
        "admit_date date, discharge_date date, first_file string, last_file string",
    ]
)


def file_names(df: DataFrame) -> list[str]:
    """Collect the sorted, distinct source file names. There is one per month, regardless of row count."""
    return sorted(
        row.source_file for row in df.select("source_file").distinct().collect()
    )


@dataclass(frozen=True)
class StagedShiftLoad:
    """A load whose rows are written but not visible until it is committed."""

    number: int
    files: list[str]


class ShiftLoader:
    """Append-only loader for the shift fact table that ingests each export file exactly once."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        lineage_ddl = "source_file string, load_number int"
        self.fact = AppendTable(
            spark,
            f"{root}/fact_shift",
            f"{SHIFT_COLUMNS}, labor_cost double, {lineage_ddl}",
        )
        self._quarantine = AppendTable(
            spark,
            f"{root}/{COMMUNITY_RULE.quarantine_name(SHIFTS)}",
            f"{SHIFT_COLUMNS}, {lineage_ddl}",
        )

    def load(self, raw_df: DataFrame) -> list[str]:
        """Load raw shifts from unprocessed files and return the names of those files."""
        staged = self.stage(raw_df)
        if staged.files:
            self.fact.commit(staged.number, staged.files)
        return staged.files

    def stage(self, raw_df: DataFrame) -> StagedShiftLoad:
        """Run the first phase of a load: write rows from new files without marking the files as loaded."""
        # Filtering on literal file names enables data skipping using Parquet statistics.
        is_loaded = F.col("source_file").isin(*self.fact.recorded_files())
        staged = StagedShiftLoad(
            self.fact.next_step(), file_names(raw_df.filter(~is_loaded))
        )

        def prepare_shifts(df: DataFrame) -> DataFrame:
            return apply_types(drop_duplicate_rows(df), SHIFTS).withColumn(
                "load_number", F.lit(staged.number)
            )

        if staged.files:
            new_df = raw_df.filter(F.col("source_file").isin(*staged.files))
            fact_df = build_fact(
                "fact_shift",
                get_valid_rows(prepare_shifts(new_df), SHIFTS),
                "source_file",
                "load_number",
            )
            # Filter to invalid rows first so task and output file counts scale with those rows only.
            invalid_df = prepare_shifts(
                get_invalid_rows(new_df, SHIFTS, COMMUNITY_RULE)
            )
            run_concurrently(
                raw_df.sparkSession,
                lambda: self.fact.stage(staged.number, fact_df),
                lambda: self._quarantine.stage(staged.number, invalid_df),
            )
        return staged

    def quarantined(self) -> DataFrame:
        """Return shifts with invalid community IDs. Rows become visible when their fact load commits."""
        return self._quarantine.read_steps(self.fact.steps())

    def totals_by_file(self) -> DataFrame:
        """Aggregate row count, hours and labor cost by source file and load number."""
        return (
            self.fact.read()
            .groupBy("source_file", "load_number")
            .agg(
                F.count("*").alias("shift_rows"),
                F.sum("hours_worked").alias("total_hours"),
                F.sum("labor_cost").alias("labor_cost"),
            )
        )


def get_current_leases(leases_df: DataFrame) -> DataFrame:
    """Return the current record for each lease from a cleaned batch or streaming DataFrame.

    Records with a move-out date take precedence, so a late-arriving record never reopens a lease. Ties are
    broken by the latest source file, then by the remaining columns. The max aggregation makes the result
    independent of input order and duplicates.
    """
    precedence = F.struct(
        F.col("move_out_date").isNotNull().alias("has_ended"),
        "source_file",
        "move_out_date",
        "move_in_date",
        "monthly_rate",
        "resident_id",
        "unit_id",
        "community_id",
        "move_out_reason",
    )
    current_df = (
        leases_df.filter(F.col("lease_id").isNotNull())
        .groupBy("lease_id")
        .agg(F.max(precedence).alias("row"))
    )
    return current_df.select("lease_id", "row.*").select(
        *FEED_COLUMNS[LEASES], "source_file"
    )


def open_current_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current leases from a warehouse or a directory of Bronze tables."""
    return get_current_leases(open_silver(spark, data_dir).with_repeats(LEASES))


def merge_files(
    table: KeyedTable,
    source_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    files_per_step: int = 1,
) -> DataFrame:
    """Upsert rows from unprocessed files into `table` in file name order and return the updated table.

    Each batch reads and writes only the keys in its files and records those files in its commit. After an
    interruption, the last committed version stays readable and the next call resumes from it.
    """
    is_merged = F.col("source_file").isin(*table.recorded_files())
    for files in batched(file_names(source_df.filter(~is_merged)), files_per_step):
        batch_df = source_df.filter(F.col("source_file").isin(*files))
        table.publish(
            table.next_step(), merge_fn(table.lookup(batch_df), batch_df), files
        )
    return table.read()


def open_lease_table(spark: SparkSession, root: str) -> KeyedTable:
    """Open the `current_leases` table under `root`."""
    return KeyedTable(spark, f"{root}/current_leases", _LEASE_SCHEMA, ["lease_id"])


def merge_leases(leases_df: DataFrame, root: str, files_per_step: int = 1) -> DataFrame:
    """Upsert cleaned lease rows into the `current_leases` table under `root` and return the updated table.

    Rows with a null lease ID are written separately, partitioned by source file, so retrying a file after an
    interruption overwrites its partition.
    """
    table = open_lease_table(leases_df.sparkSession, root)
    leases_df = leases_df.select(*table.columns).filter(
        ~F.col("source_file").isin(*table.recorded_files())
    )
    null_key_writer = leases_df.filter(F.col("lease_id").isNull()).write.partitionBy(
        "source_file"
    )
    null_key_writer.option("partitionOverwriteMode", "dynamic").parquet(
        f"{root}/leases_without_id", mode="overwrite"
    )
    return merge_files(
        table,
        leases_df,
        lambda old, new: get_current_leases(old.union(new)),
        files_per_step,
    )


def merge_residents(
    residents_df: DataFrame, root: str, files_per_step: int = 1
) -> DataFrame:
    """Upsert cleaned resident snapshots into the dimension under `root` and return the updated dimension.

    Each attribute takes its latest non-null value. The table tracks the source file of each value so that
    late-arriving snapshots cannot overwrite newer data.
    """
    table = KeyedTable(
        residents_df.sparkSession,
        f"{root}/dim_resident",
        _RESIDENT_STATE_SCHEMA,
        ["resident_id"],
    )
    merged_df = merge_files(table, residents_df, _merge_resident_states, files_per_step)
    return merged_df.drop(*(f"{name}_file" for name in _RESIDENT_ATTRIBUTES))


def _merge_resident_states(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    updates_df = snapshots.filter(F.col("resident_id").isNotNull()).selectExpr(
        *(
            f"source_file AS {name}" if name.endswith("_file") else name
            for name in stored.columns
        )
    )
    merged_df = (
        stored.union(updates_df)
        .groupBy("resident_id")
        .agg(
            *(_latest_value(name) for name in _RESIDENT_ATTRIBUTES),
            F.min("admit_date").alias("admit_date"),
            F.max("discharge_date").alias("discharge_date"),
            F.min("first_file").alias("first_file"),
            F.max("last_file").alias("last_file"),
        )
    )
    return merged_df.select("*", *(f"latest_{name}.*" for name in _RESIDENT_ATTRIBUTES))


def _latest_value(name: str) -> Column:
    return F.expr(
        f"max(struct({name}_file, {name})) FILTER (WHERE {name} IS NOT NULL) AS latest_{name}"
    )


def lease_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the lease change feed, file by file, into a persisted table with one current row per lease."""
    leases_df = open_silver(spark, data_dir).with_repeats(LEASES)
    return merge_leases(leases_df, output_dir or new_work_folder(spark, "leases"))


def dim_resident_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert resident snapshots, file by file, into a persisted dimension with the latest non-null values."""
    residents_df = open_silver(spark, data_dir).with_repeats(RESIDENTS)
    return merge_residents(
        residents_df, output_dir or new_work_folder(spark, "residents")
    )

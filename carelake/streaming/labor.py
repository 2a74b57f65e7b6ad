"""Streaming aggregation of shifts into daily hours and labor cost."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from carelake.domain import SHIFTS
from carelake.operators.dedup import with_fingerprint
from carelake.plans.cleaning import COMMUNITY_RULE, apply_types
from carelake.plans.gold import build_fact
from carelake.plans.incremental import SHIFT_COLUMNS
from carelake.reports.labor import build_shift_aggregates
from carelake.sources.commits import AppendTable, VersionedTable
from carelake.streaming.jobs import (
    StreamingJob,
    update_running_totals,
    deduplicate_stream,
    foreach_batch_with_step,
)

_DAY = ["community_id", "shift_date"]


class ShiftLaborStream(StreamingJob):
    """Maintain totals per community and day. Exact duplicates count once, even across batches and restarts.

    Shifts with an invalid community are quarantined as Parquet. Only those rows are shuffled in full; valid
    rows are pruned to the four columns that the totals need.
    """

    @cached_property
    def totals(self) -> VersionedTable:
        """The table of daily totals."""
        schema = (
            "community_id string, shift_date date, shifts long, unpriced_shifts long, total_hours double, "
            "labor_cost double"
        )
        return VersionedTable(self.spark, f"{self.root}/daily_labor", schema)

    @cached_property
    def quarantine(self) -> AppendTable:
        """The quarantine table for shifts with an invalid community."""
        path = f"{self.root}/quarantine/{COMMUNITY_RULE.quarantine_name(SHIFTS)}"
        return AppendTable(self.spark, path, f"{SHIFT_COLUMNS}, source_file string")

    def writers(self) -> dict[str, DataStreamWriter]:
        typed = apply_types(with_fingerprint(self.read_feed(SHIFTS)), SHIFTS)
        invalid_record = F.when(
            COMMUNITY_RULE.is_broken, F.struct(*self.quarantine.columns)
        )
        shifts = build_fact(
            "fact_shift", typed.withColumn("invalid", invalid_record), "invalid"
        )
        deduplicated = deduplicate_stream(
            shifts, *_DAY, "hours_worked", "labor_cost", "invalid"
        )
        return {"daily_labor": foreach_batch_with_step(deduplicated, self._take)}

    def _take(self, shifts: DataFrame, step: int) -> None:
        is_valid = F.col("invalid").isNull()
        self.quarantine.publish(step, shifts.filter(~is_valid).select("invalid.*"))
        update_running_totals(
            self.totals,
            step,
            shifts.filter(is_valid).groupBy(*_DAY).agg(*build_shift_aggregates()),
            _DAY,
        )

    def result(self) -> DataFrame:
        return self.totals.read()

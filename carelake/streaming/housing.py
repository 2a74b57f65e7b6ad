"""Streaming jobs that update occupancy and lease totals as snapshots and lease changes arrive."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from carelake.domain import LEASES
from carelake.functions.numbers import sum_where
from carelake.operators.dedup import with_fingerprint
from carelake.plans.cleaning import clean
from carelake.plans.incremental import get_current_leases, open_lease_table
from carelake.reports.occupancy import (
    count_occupancy_observations,
    compute_occupancy_rates,
    get_occupancy_observations,
)
from carelake.session import cached
from carelake.sources.commits import VersionedTable
from carelake.streaming.jobs import (
    StreamingJob,
    update_running_totals,
    deduplicate_stream,
    foreach_batch_with_step,
)

_LEASE_TOTALS_SCHEMA = "community_id string, is_running boolean, unit double, leases long, units decimal(38,0)"


class OccupancyStream(StreamingJob):
    """Maintain the monthly occupancy report with exact distinct counts, regardless of feed arrival order."""

    @cached_property
    def occupancy(self) -> VersionedTable:
        """The output table for the monthly occupancy report."""
        schema = (
            "community_id string, month_start date, occupied_residents long, total_units long, "
            "occupancy_rate_pct double"
        )
        return VersionedTable(self.spark, f"{self.root}/monthly_occupancy", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        observations_df = get_occupancy_observations(
            self.read_fact("fact_resident_month"), self.read_fact("fact_unit_snapshot")
        )
        return {
            "monthly_occupancy": foreach_batch_with_step(
                deduplicate_stream(
                    with_fingerprint(observations_df), *observations_df.columns
                ),
                self._take,
            )
        }

    def _take(self, batch_df: DataFrame, step: int) -> None:
        schema = "community_id string, month_start date, occupied_residents long, total_units long, unit_listings long"
        counts_table = VersionedTable(
            self.spark, f"{self.root}/occupancy_counts", schema
        )
        totals_df = update_running_totals(
            counts_table,
            step,
            count_occupancy_observations(batch_df),
            ["community_id", "month_start"],
        )
        self.occupancy.publish(step, compute_occupancy_rates(totals_df))

    def result(self) -> DataFrame:
        return self.occupancy.read()


def compute_lease_totals(leases_df: DataFrame) -> DataFrame:
    """Count active and ended leases per community and sum the rent of the active ones."""
    is_active = F.col("move_out_date").isNull()
    return leases_df.groupBy("community_id").agg(
        F.count_if(is_active).alias("running_leases"),
        F.count_if(~is_active).alias("ended_leases"),
        sum_where(is_active, "monthly_rate").alias("running_rent"),
    )


class LeaseStatusStream(StreamingJob):
    """Maintain lease counts and rent per community, backed by a table of each lease's current record.

    Each micro-batch upserts its leases, retracts their previous contributions from the totals and adds the new ones.
    """

    @cached_property
    def totals(self) -> VersionedTable:
        """The output table for per-community totals."""
        schema = "community_id string, running_leases long, ended_leases long, running_rent double"
        return VersionedTable(self.spark, f"{self.root}/lease_status", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        return {
            "lease_status": foreach_batch_with_step(
                clean(self.read_feed(LEASES), LEASES), self._take
            )
        }

    def _take(self, batch_df: DataFrame, step: int) -> None:
        lease_table = open_lease_table(self.spark, self.root)
        state_table = VersionedTable(
            self.spark, f"{self.root}/lease_tallies", _LEASE_TOTALS_SCHEMA
        )
        with cached(lease_table.lookup(batch_df, step)) as existing_df:
            lease_table.publish(
                step, get_current_leases(existing_df.unionByName(batch_df))
            )
            deltas_df = _compute_lease_deltas(existing_df, -1).union(
                _compute_lease_deltas(lease_table.added_by(step), 1)
            )
            totals_df = update_running_totals(
                state_table, step, deltas_df, ["community_id", "is_running", "unit"]
            )
        is_active = F.col("is_running")
        rent_df = totals_df.filter(F.col("leases") > 0).withColumn(
            "rent", F.col("units") * F.col("unit")
        )
        self.totals.publish(
            step,
            rent_df.groupBy("community_id").agg(
                sum_where(is_active, "leases").alias("running_leases"),
                sum_where(~is_active, "leases").alias("ended_leases"),
                sum_where(is_active, "rent").alias("running_rent"),
            ),
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _compute_lease_deltas(leases_df: DataFrame, sign: int) -> DataFrame:
    """Return each lease's signed delta, encoding its rate as an integer (`units`) times a power of two (`unit`).

    Integer sums are exact, so retracting a rate leaves no floating-point error, even for extreme outliers.
    """
    exponent = F.greatest(F.floor(F.log2(F.abs("monthly_rate"))) - 54, F.lit(-1074))
    return leases_df.withColumn("unit", F.pow(2.0, exponent)).select(
        "community_id",
        F.col("move_out_date").isNull().alias("is_running"),
        "unit",
        F.lit(sign).alias("leases"),
        (sign * F.col("monthly_rate") / F.col("unit")).cast("long").alias("units"),
    )

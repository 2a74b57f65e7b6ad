"""Full-refresh batch job that loads a CSV delivery into Bronze, Silver and Gold, with quarantine and audit logs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import CALENDAR, Period
from carelake.operators.frames import create_local_dataframe, union_all
from carelake.plans.bronze import BronzeLoad, load_bronze
from carelake.plans.gold import GOLD_SOURCES, GOLD_TABLES, derive_star, write_star
from carelake.plans.layout import Warehouse
from carelake.plans.logs import (
    format_run_timestamp,
    write_quarantine_log,
    write_run_log,
)
from carelake.plans.silver import SilverLoad, load_silver, load_stored_silver
from carelake.session import run_concurrently

logger = logging.getLogger(__name__)

LAYERS = ("Bronze", "Silver", "Gold")


@dataclass
class RebuildResult:
    """Result of a rebuild. `run_log` and `quarantine_log` hold the audit logs as written."""

    warehouse: Warehouse
    run_timestamp: str
    bronze: list[BronzeLoad] = field(default_factory=list)
    silver: list[SilverLoad] = field(default_factory=list)
    gold: tuple[str, ...] = ()
    run_log: DataFrame | None = None
    quarantine_log: DataFrame | None = None

    def stored_tables(self, layer: str) -> list[str]:
        """Return the names of the tables this run wrote to `layer`."""
        return {
            "Bronze": [load.source for load in self.bronze if load.is_stored],
            "Silver": [load.source for load in self.silver if load.error is None],
            "Gold": list(self.gold),
        }[layer]

    def missing_sources(self) -> list[str]:
        """Return the sources required by Gold that this run did not load into Silver."""
        return sorted(GOLD_SOURCES - set(self.stored_tables("Silver")))

    def inventory(self, *layers: str) -> DataFrame:
        """Return the row count of each table this run wrote to the given layers (all layers by default)."""
        empty_df = create_local_dataframe(
            self.warehouse.spark, [], "layer string, table_name string, row_count long"
        )
        count_dfs = (
            self.warehouse.layers[layer]
            .row_counts(table_names)
            .withColumn("layer", F.lit(layer))
            for layer in layers or LAYERS
            if (table_names := self.stored_tables(layer))
        )
        return union_all([empty_df, *count_dfs])

    def store_logs(self) -> None:
        """Write the run and quarantine logs for the loads recorded so far."""
        run_entries = [entry for load in self.bronze for entry in load.log_entries()]
        run_entries += [load.log_entry() for load in self.silver]
        violations = [
            entry for load in self.silver for entry in load.quarantine_entries()
        ]
        self.run_log, self.quarantine_log = run_concurrently(
            self.warehouse.spark,
            lambda: write_run_log(self.warehouse, self.run_timestamp, run_entries),
            lambda: write_quarantine_log(
                self.warehouse, self.run_timestamp, violations
            ),
        )


def rebuild_warehouse(
    spark: SparkSession,
    delivery_dir: str,
    output_dir: str,
    run_timestamp: str,
    last_layer: str = "Gold",
    month_first: bool = False,
    calendar: Period = CALENDAR,
) -> RebuildResult:
    """Rebuild the warehouse under `output_dir` from a delivery, up to and including `last_layer`.

    Every table is overwritten and no state is read from earlier runs, so reruns pick up late-arriving files
    without duplicating rows and an interrupted run can be retried without cleanup. A failed file or table is
    logged and processing continues. Existing tables for a source missing from the delivery are retained but
    neither counted nor used; if Gold requires that source, the existing star schema is left unchanged. Logs
    are written even if the run fails. `month_first` also enables parsing of `M/d/yyyy` dates, and `calendar`
    sets the range of the date dimension.
    """
    if last_layer not in LAYERS:
        raise ValueError(f"last_layer must be one of {LAYERS}, not {last_layer!r}")
    logger.info(
        "Run %s rebuilds %s from %s",
        format_run_timestamp(run_timestamp),
        output_dir,
        delivery_dir,
    )
    warehouse = Warehouse(spark, output_dir)
    result = RebuildResult(warehouse, run_timestamp)
    try:
        result.bronze = load_bronze(warehouse, delivery_dir, run_timestamp)
        if last_layer != "Bronze":
            result.silver = load_silver(
                warehouse.bronze, result.stored_tables("Bronze"), warehouse, month_first
            )
        if last_layer == "Gold" and result.missing_sources():
            logger.error(
                "Gold was not built, for lack of %s",
                ", ".join(result.missing_sources()),
            )
        elif last_layer == "Gold":
            write_star(
                derive_star(load_stored_silver(warehouse.silver), calendar),
                warehouse.gold,
            )
            result.gold = GOLD_TABLES
    finally:
        result.store_logs()
    return result

"""Silver layer: deduplicate, cast and validate Bronze tables, and quarantine invalid rows."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.domain import (
    CARE_HISTORY,
    CLOSING_RUN_TIMESTAMP,
    COMMUNITY_FEEDS,
    FEED_COLUMNS,
    RESIDENTS,
)
from carelake.functions.text import column_named
from carelake.operators.dedup import (
    drop_duplicate_rows_by_hash,
    with_fingerprint,
    drop_duplicate_rows,
)
from carelake.operators.frames import create_local_dataframe, union_all
from carelake.operators.parts import aggregate_by_key_partition, task_count
from carelake.plans.cleaning import (
    ACUITY_RULE,
    COMMUNITY_RULE,
    RULES,
    ValidationRule,
    apply_types,
    clean,
    get_invalid_rows,
    get_applicable_rules,
    build_cast_expressions,
    get_valid_rows,
)
from carelake.plans.layout import Layer, DuplicatePolicy, Warehouse, open_bronze
from carelake.plans.logs import (
    PROCESSED,
    REJECTED,
    QuarantineLogEntry,
    RunLogEntry,
    describe_error,
    write_quarantine_log,
    write_run_log,
)
from carelake.session import map_concurrently, materialize, new_work_folder
from carelake.sources.filesystem import Folder
from carelake.sources.tables import TableFolder, feed_schema, overwrite_csv

logger = logging.getLogger(__name__)


def derive_silver(bronze: TableFolder) -> Layer:
    """Return Silver as a lazy view over Bronze. Nothing is written, and only the columns in use are cleaned."""

    @cache
    def load_table(source: str, duplicate_policy: DuplicatePolicy) -> DataFrame:
        if duplicate_policy is DuplicatePolicy.KEPT:
            # Columns outside the feed schema are only needed for deduplication.
            return clean(
                bronze.read(
                    source, feed_schema(source) if source in FEED_COLUMNS else None
                ),
                source,
            )
        raw = bronze.read(source)
        if duplicate_policy is DuplicatePolicy.MARKED:
            return clean(with_fingerprint(raw), source)
        if duplicate_policy is DuplicatePolicy.SIFTED:
            return clean(
                drop_duplicate_rows_by_hash(
                    bronze.read_by_file(source, task_count(raw.count()))
                ),
                source,
            )
        return clean(drop_duplicate_rows(raw), source)

    return Layer(bronze.spark, load_table)


def load_stored_silver(silver: TableFolder) -> Layer:
    """Return a layer backed by the stored Silver tables."""

    def load_table(source: str, duplicate_policy: DuplicatePolicy) -> DataFrame:
        # Full-table reads feed the fact tables, which are sorted within partitions on write.
        return (
            silver.read_by_file(source)
            if duplicate_policy in (DuplicatePolicy.REMOVED, DuplicatePolicy.SIFTED)
            else silver.read(source)
        )

    return Layer(silver.spark, load_table)


def open_silver(spark: SparkSession, data_dir: str) -> Layer:
    """Open the stored Silver layer if it exists, otherwise derive it from the folder's Bronze tables."""
    silver = Warehouse(spark, data_dir).silver
    return (
        load_stored_silver(silver)
        if silver.names()
        else derive_silver(open_bronze(spark, data_dir))
    )


@dataclass(frozen=True)
class SilverLoad:
    """Row counts from loading one Bronze table into Silver. `error` is set if cleaning failed."""

    source: str
    bronze_rows: int = 0
    duplicate_rows: int = 0
    violations: Mapping[ValidationRule, int] = field(default_factory=dict)
    error: str | None = None

    @classmethod
    def total(cls, loads: Sequence[SilverLoad]) -> SilverLoad:
        """Sum the row counts across multiple loads of the same source."""
        violations = {
            rule: sum(load.violations.get(rule, 0) for load in loads) for rule in RULES
        }
        bronze_rows = sum(load.bronze_rows for load in loads)
        duplicate_rows = sum(load.duplicate_rows for load in loads)
        return cls(loads[0].source, bronze_rows, duplicate_rows, violations)

    @property
    def silver_rows(self) -> int:
        """The number of rows written to Silver."""
        dropped_rows = sum(
            row_count for rule, row_count in self.violations.items() if rule.drops_row
        )
        return self.bronze_rows - self.duplicate_rows - dropped_rows

    def log_entry(self) -> RunLogEntry:
        """Return the run log entry for this load."""
        if self.error:
            return RunLogEntry(self.source, "Silver", REJECTED, 0, self.error)
        return RunLogEntry(
            self.source,
            "Silver",
            PROCESSED,
            self.silver_rows,
            f"Cleaned {self.bronze_rows:,} rows",
        )

    def quarantine_entries(self) -> list[QuarantineLogEntry]:
        """Return the quarantine log entries for this load, one per rule."""
        return [
            QuarantineLogEntry(self.source, rule.reason, row_count)
            for rule, row_count in self.violations.items()
        ]


def store_cleaned(
    raw: DataFrame,
    source: str,
    silver: TableFolder,
    quarantine: Callable[[str, DataFrame], None],
    month_first: bool = False,
) -> SilverLoad:
    """Overwrite one Silver table and call `quarantine` with each rule's quarantine name and invalid rows.

    Row counts are observed in the write stage, so they need no extra scan and task retries cannot
    inflate them. Invalid rows are selected before their deduplication shuffle, which is much cheaper
    than caching the whole table to extract them.
    """
    rules = get_applicable_rules(raw, source)
    copy_count = F.count("*").alias("_copies")
    deduplicated = aggregate_by_key_partition(
        raw,
        raw.columns,
        lambda partition: partition.groupBy(*map(column_named, raw.columns)).agg(
            copy_count
        ),
    )
    observation = Observation()
    observed = apply_types(deduplicated, source, month_first).observe(
        observation,
        F.zeroifnull(F.sum("_copies")).alias("raw"),
        F.count("*").alias("distinct"),
        *(F.count_if(rule.is_broken).alias(rule.name) for rule in rules),
    )
    silver.replace(source, get_valid_rows(observed, source).drop("_copies"))
    counts = observation.get

    for rule in rules:
        invalid_rows = _get_quarantine_rows(raw, source, rule, month_first)
        quarantine(
            rule.quarantine_name(source),
            invalid_rows if counts[rule.name] else invalid_rows.limit(0),
        )
    violations = {rule: counts[rule.name] for rule in rules}
    return SilverLoad(
        source, counts["raw"], counts["raw"] - counts["distinct"], violations
    )


def load_silver(
    bronze: TableFolder,
    sources: Iterable[str],
    warehouse: Warehouse,
    month_first: bool = False,
) -> list[SilverLoad]:
    """Overwrite the sources' Silver tables and the quarantine. A failed source does not stop the others."""
    overwritten_names = set()

    def write_quarantine(name: str, df: DataFrame) -> None:
        overwrite_csv(df, f"{warehouse.quarantine_dir}/{name}")
        overwritten_names.add(name)

    def load_source(source: str) -> SilverLoad:
        try:
            return store_cleaned(
                bronze.read(source),
                source,
                warehouse.silver,
                write_quarantine,
                month_first,
            )
        except Exception as error:
            logger.exception("Could not clean %s", source)
            return SilverLoad(source, error=describe_error(error))

    loads = map_concurrently(warehouse.spark, load_source, sources)
    # Clear stale quarantine output so it is not attributed to this run, even if its source no longer exists.
    for name in (
        set(Folder(warehouse.spark, warehouse.quarantine_dir).names())
        - overwritten_names
    ):
        if name.endswith(tuple(rule.quarantine_name("") for rule in RULES)):
            write_quarantine(
                name, create_local_dataframe(warehouse.spark, [], "source_file string")
            )
    return loads


def _get_quarantine_rows(
    raw: DataFrame, source: str, rule: ValidationRule, month_first: bool = False
) -> DataFrame:
    # Filter before deduplicating so that task and file counts scale with the number of invalid rows.
    typed_column = build_cast_expressions(raw, source, month_first).get(
        rule.column, F.col(rule.column)
    )
    deduplicated = drop_duplicate_rows(raw.filter(~rule.accepts(typed_column)))
    return get_invalid_rows(
        apply_types(deduplicated, source, month_first), source, rule
    )


def _write_quarantine_rows(
    bronze: TableFolder, source: str, rule: ValidationRule, warehouse: Warehouse
) -> DataFrame:
    invalid_rows = materialize(_get_quarantine_rows(bronze.read(source), source, rule))
    overwrite_csv(
        invalid_rows, f"{warehouse.quarantine_dir}/{rule.quarantine_name(source)}"
    )
    return invalid_rows


def silver_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_timestamp: str = CLOSING_RUN_TIMESTAMP,
) -> DataFrame:
    """Write Silver and quarantine output for every Bronze table, and return a row count reconciliation.

    If `data_dir` is not a warehouse, the eight feeds are used as the Bronze tables. Tables that fail cleaning
    are omitted from the result, and their errors are recorded in the run log.
    """
    warehouse = Warehouse(spark, output_dir or new_work_folder(spark, "silver"))
    input_warehouse = Warehouse(spark, data_dir)
    tables = (
        input_warehouse.bronze.names()
        if input_warehouse.root.has("bronze")
        else FEED_COLUMNS
    )
    loads = load_silver(open_bronze(spark, data_dir), tables, warehouse)
    write_run_log(warehouse, run_timestamp, [load.log_entry() for load in loads])
    reconciliation_rows = [
        (
            load.source,
            load.bronze_rows,
            load.duplicate_rows,
            load.violations.get(ACUITY_RULE, 0),
            load.violations.get(COMMUNITY_RULE, 0),
            load.silver_rows,
        )
        for load in loads
        if load.error is None
    ]
    return create_local_dataframe(
        spark,
        reconciliation_rows,
        "source string, bronze_rows long, duplicate_rows long, invalid_acuity_rows long, "
        "invalid_community_rows long, silver_rows long",
    )


def silver_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned resident snapshots, including columns present in only some months."""
    return open_silver(spark, data_dir).table(RESIDENTS)


def silver_care_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned care-level changes, which have no table in the star schema."""
    return open_silver(spark, data_dir).table(CARE_HISTORY)


def quarantine_invalid_acuity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return resident rows with an out-of-range acuity score, preserving the invalid score."""
    warehouse = Warehouse(spark, output_dir or new_work_folder(spark, "quarantine"))
    return _write_quarantine_rows(
        open_bronze(spark, data_dir), RESIDENTS, ACUITY_RULE, warehouse
    )


def quarantine_invalid_community(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each feed's full rows with an invalid community ID, and return their identifying columns."""
    warehouse = Warehouse(spark, output_dir or new_work_folder(spark, "quarantine"))
    bronze = open_bronze(spark, data_dir)

    def quarantine_feed(feed: str) -> DataFrame:
        return _write_quarantine_rows(bronze, feed, COMMUNITY_RULE, warehouse).select(
            F.lit(feed).alias("source"),
            F.col(FEED_COLUMNS[feed][0]).alias("row_id"),
            "community_id",
            "source_file",
        )

    return union_all(map_concurrently(spark, quarantine_feed, COMMUNITY_FEEDS))


def quarantine_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_timestamp: str = CLOSING_RUN_TIMESTAMP,
) -> DataFrame:
    """Validate the feeds without writing Silver, and log violation counts per feed and rule."""
    warehouse = Warehouse(spark, output_dir or new_work_folder(spark, "quarantine"))
    bronze = open_bronze(spark, data_dir)

    def count_violations(check: tuple[str, ValidationRule]) -> QuarantineLogEntry:
        feed, rule = check
        return QuarantineLogEntry(
            feed,
            rule.reason,
            _get_quarantine_rows(bronze.read(feed), feed, rule).count(),
        )

    checks = [
        (feed, rule)
        for feed in COMMUNITY_FEEDS
        for rule in RULES
        if rule.source in (None, feed)
    ]
    return write_quarantine_log(
        warehouse, run_timestamp, map_concurrently(spark, count_violations, checks)
    )

"""Warehouse directory layout and the common interface that reports use to read a layer."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import CALENDAR, Period
from carelake.operators.dedup import (
    FINGERPRINT_COLUMNS,
    select_deduplicated,
    drop_duplicate_rows,
)
from carelake.operators.frames import union_all
from carelake.session import map_concurrently
from carelake.sources.filesystem import Folder
from carelake.sources.tables import TableFolder


class Warehouse:
    """Directory layout under a warehouse root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = Folder(spark, root)
        self.bronze = TableFolder(spark, self.root.child("bronze"))
        self.silver = TableFolder(spark, self.root.child("silver"))
        self.gold = TableFolder(spark, self.root.child("gold"))
        self.layers = {"Bronze": self.bronze, "Silver": self.silver, "Gold": self.gold}
        self.dashboard = TableFolder(spark, self.root.child("dashboard"))
        self.quarantine_dir = self.root.child("quarantine")
        self.log_dir = self.root.child("logs")


def open_bronze(spark: SparkSession, data_dir: str) -> TableFolder:
    """Open the Bronze tables in `data_dir`, which is either a warehouse root or a Bronze-only directory."""
    warehouse = Warehouse(spark, data_dir)
    return (
        warehouse.bronze
        if warehouse.root.has("bronze")
        else TableFolder(spark, data_dir)
    )


class DuplicatePolicy(Enum):
    """How to handle duplicate raw rows within a source file on read."""

    REMOVED = auto()
    SIFTED = auto()
    MARKED = auto()
    KEPT = auto()


@dataclass(frozen=True)
class Layer:
    """A set of named tables, either persisted or derived from Bronze on read.

    Dropping exact duplicates is the only cleaning step that shuffles. On a derived layer the accessors
    differ in shuffle cost; on a persisted layer they are all plain scans. For a star schema, `calendar` is
    the range of its date dimension.
    """

    spark: SparkSession
    load: Callable[[str, DuplicatePolicy], DataFrame]
    calendar: Period = CALENDAR

    @classmethod
    def stored(cls, folder: TableFolder, calendar: Period = CALENDAR) -> Layer:
        """Create a layer backed by persisted tables, which are already deduplicated."""
        return cls(folder.spark, lambda name, _: folder.read(name), calendar)

    def table(self, name: str) -> DataFrame:
        """Return the table, deduplicated within each source file."""
        return self.load(name, DuplicatePolicy.REMOVED)

    def sifted(self, name: str) -> DataFrame:
        """Return the same rows as `table` for writing, detecting duplicates first to minimize the shuffle."""
        return self.load(name, DuplicatePolicy.SIFTED)

    def columns(self, name: str, *columns: Column | str) -> DataFrame:
        """Select columns from the deduplicated table, shuffling only those columns."""
        return select_deduplicated(self.load(name, DuplicatePolicy.MARKED), *columns)

    def distinct_rows(self, name: str) -> DataFrame:
        """Return distinct rows in a single shuffle, so an event exported in multiple files counts once."""
        return drop_duplicate_rows(
            self.load(name, DuplicatePolicy.MARKED).drop(*FINGERPRINT_COLUMNS)
        )

    def with_repeats(self, name: str) -> DataFrame:
        """Return the table without deduplicating or shuffling. Suitable for distinct counts and min/max."""
        return self.load(name, DuplicatePolicy.KEPT)

    def restrict(self, transform_fn: Callable[[str, DataFrame], DataFrame]) -> Layer:
        """Return a layer that applies a filter or other row-level transformation to each table."""
        return replace(
            self, load=lambda name, policy: transform_fn(name, self.load(name, policy))
        )

    def stack(
        self, names: Iterable[str], summary_fn: Callable[[str], DataFrame]
    ) -> DataFrame:
        """Call `summary_fn` concurrently for each table name and union the results."""
        return union_all(map_concurrently(self.spark, summary_fn, names))

    def row_counts(self, names: Iterable[str]) -> DataFrame:
        """Return `table_name` and `row_count` for each of the given tables."""
        row_count = F.count("*").alias("row_count")
        return self.stack(
            names,
            lambda name: self.columns(name).select(
                F.lit(name).alias("table_name"), row_count
            ),
        )

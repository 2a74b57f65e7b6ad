"""Gold layer: a star schema with five dimension tables and seven fact tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import domain
from carelake.domain import CALENDAR, FEED_COLUMNS, Period
from carelake.functions.dates import days_of, feed_month, month_start
from carelake.functions.places import region_of, state_of
from carelake.functions.text import quote_identifier
from carelake.operators.dedup import get_fingerprint_columns
from carelake.plans.layout import Layer, DuplicatePolicy, Warehouse
from carelake.plans.silver import open_silver
from carelake.session import map_concurrently, new_work_folder
from carelake.sources.tables import TableFolder

DIMENSION_KEYS = {
    "dim_community": "community_id",
    "dim_date": "date",
    "dim_resident": "resident_id",
    "dim_unit": "unit_id",
    "dim_care_level": "care_level",
}


@dataclass(frozen=True)
class FactSpec:
    """Fact table definition: Silver source, columns, date dimension foreign key and intended grain."""

    source: str
    columns: tuple[str, ...]
    calendar_date: str
    grain: tuple[str, ...]

    @property
    def relationships(self) -> dict[str, str]:
        """Map each related dimension to the fact's foreign key column."""
        foreign_keys = {
            dimension: key
            for dimension, key in DIMENSION_KEYS.items()
            if key in self.columns
        }
        return foreign_keys | {"dim_date": self.calendar_date}


def _build_event_fact_spec(
    source: str, calendar_date: str, *derived_columns: str
) -> FactSpec:
    columns = FEED_COLUMNS[source]
    return FactSpec(
        source, (*columns, *derived_columns), calendar_date, grain=columns[:1]
    )


FACTS = {
    "fact_shift": _build_event_fact_spec(domain.SHIFTS, "shift_date", "labor_cost"),
    "fact_resident_month": FactSpec(
        domain.RESIDENTS,
        (
            "resident_id",
            "community_id",
            "care_level",
            "acuity_score",
            "snapshot_month",
            "snapshot_date",
        ),
        calendar_date="snapshot_date",
        grain=("resident_id", "snapshot_date"),
    ),
    "fact_unit_snapshot": FactSpec(
        domain.UNITS,
        FEED_COLUMNS[domain.UNITS],
        "snapshot_date",
        grain=("unit_id", "snapshot_date"),
    ),
    "fact_incident": _build_event_fact_spec(domain.INCIDENTS, "incident_date"),
    "fact_lease": _build_event_fact_spec(domain.LEASES, "move_out_date"),
    "fact_review": _build_event_fact_spec(domain.REVIEWS, "review_date"),
    "fact_lead": _build_event_fact_spec(domain.LEADS, "created_date"),
}
GOLD_TABLES = (*FACTS, *DIMENSION_KEYS)
DERIVED_DIMENSIONS = ("dim_community", "dim_resident", "dim_unit")
FACT_BY_SOURCE = {fact.source: name for name, fact in FACTS.items()}
GOLD_SOURCES = frozenset(FACT_BY_SOURCE)


def build_fact(name: str, cleaned_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Build a fact table from its cleaned batch or streaming source without adding or dropping rows."""
    spec = FACTS[name]
    df = _with_documented_columns(cleaned_df, spec.source)
    if "snapshot_month" in spec.columns:
        # Resident exports have no snapshot date column, so derive the month from the file name.
        df = df.withColumn("snapshot_date", feed_month(spec.source))
        df = df.withColumn(
            "snapshot_month",
            F.expr("replace(left(string(snapshot_date), 7), '-', '_')"),
        )
    if "labor_cost" in spec.columns:
        df = df.withColumn("labor_cost", F.col("hours_worked") * F.col("hourly_rate"))
    return df.select(
        *spec.columns, *extra_columns, *get_fingerprint_columns(cleaned_df)
    )


def _with_documented_columns(cleaned_df: DataFrame, source: str) -> DataFrame:
    """Add any missing documented columns as typed nulls to keep the Gold schema stable."""
    missing_columns = {
        name: _null_of_type(name)
        for name in FEED_COLUMNS[source]
        if name not in cleaned_df.columns
    }
    return cleaned_df.withColumns(missing_columns) if missing_columns else cleaned_df


def _null_of_type(name: str) -> Column:
    if name in domain.DATE_COLUMNS:
        return F.lit(None).cast("date")
    return F.lit(None).cast(
        "double" if name in domain.NUMBER_COLUMNS | {"hourly_rate"} else "string"
    )


def build_community_dimension(silver: Layer) -> DataFrame:
    """Build one row per community found in any feed, with its state and region."""

    def select_community_ids(feed: str) -> DataFrame:
        return _with_documented_columns(silver.with_repeats(feed), feed).select(
            "community_id"
        )

    community_id = F.col("community_id")
    communities_df = (
        silver.stack(domain.COMMUNITY_FEEDS, select_community_ids).dropna().distinct()
    )
    return communities_df.withColumns(
        {"state": state_of(community_id), "region": region_of(community_id)}
    )


def build_date_dimension(spark: SparkSession, calendar: Period = CALENDAR) -> DataFrame:
    """Build one row per day in `calendar`."""
    return (
        spark.range(1, numPartitions=1)
        .select(F.explode(days_of(calendar)).alias("date"))
        .withColumns(
            {
                "year": F.year("date"),
                "month_number": F.month("date"),
                "month_name": F.date_format("date", "MMMM"),
                "month_start": month_start("date"),
            }
        )
    )


def build_care_level_dimension(spark: SparkSession) -> DataFrame:
    """Build one row per canonical care level."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(domain.CARE_LEVELS))).alias("care_level")
    )


def build_resident_dimension(residents_df: DataFrame) -> DataFrame:
    """Build one row per resident, with the earliest admit date and latest discharge date across snapshots.

    Conflicts in other attributes resolve to the minimum value to keep the result deterministic.
    """
    min_columns = (
        "community_id",
        "first_name",
        "last_name",
        "dob",
        "gender",
        "admit_date",
    )
    return (
        _with_documented_columns(residents_df, domain.RESIDENTS)
        .groupBy("resident_id")
        .agg(
            *(F.min(name).alias(name) for name in min_columns),
            F.max("discharge_date").alias("discharge_date"),
        )
    )


def build_unit_dimension(units_df: DataFrame) -> DataFrame:
    """Build one row per unit, resolving snapshot conflicts to the minimum value for determinism."""
    return (
        _with_documented_columns(units_df, domain.UNITS)
        .groupBy("unit_id")
        .agg(*(F.min(name).alias(name) for name in ("community_id", "unit_type")))
    )


def derive_star(silver: Layer, calendar: Period = CALENDAR) -> Layer:
    """Return the star schema as a lazy view over a Silver layer."""
    dimension_builders = {
        "dim_community": lambda: build_community_dimension(silver),
        "dim_date": lambda: build_date_dimension(silver.spark, calendar),
        "dim_resident": lambda: build_resident_dimension(
            silver.with_repeats(domain.RESIDENTS)
        ),
        "dim_unit": lambda: build_unit_dimension(silver.with_repeats(domain.UNITS)),
        "dim_care_level": lambda: build_care_level_dimension(silver.spark),
    }

    @cache
    def load(name: str, policy: DuplicatePolicy) -> DataFrame:
        return (
            build_fact(name, silver.load(FACTS[name].source, policy))
            if name in FACTS
            else dimension_builders[name]()
        )

    return Layer(silver.spark, load, calendar)


def open_star(spark: SparkSession, data_dir: str) -> Layer:
    """Open the persisted star schema, or derive it from the available layers if there are no Gold tables."""
    gold = Warehouse(spark, data_dir).gold
    if not (table_names := gold.names()):
        return derive_star(open_silver(spark, data_dir))
    date_rows = (
        gold.read("dim_date", "date date").collect()
        if "dim_date" in table_names
        else []
    )
    return Layer.stored(
        gold,
        Period(min(date_rows).date, max(date_rows).date) if date_rows else CALENDAR,
    )


def write_star(
    star: Layer, gold: TableFolder, names: Iterable[str] = GOLD_TABLES
) -> Layer:
    """Atomically overwrite the given Gold tables and return the persisted star schema.

    Facts are sorted by date within partitions. This needs no shuffle and lets date-filtered reports skip
    data using Parquet statistics.
    """

    def prepare_table(name: str) -> DataFrame:
        df = star.sifted(name)
        return (
            df.sortWithinPartitions(FACTS[name].calendar_date) if name in FACTS else df
        )

    gold.replace_all(names, prepare_table)
    return Layer.stored(gold, star.calendar)


def get_or_create_star(spark: SparkSession, data_dir: str, output: Warehouse) -> Layer:
    """Return the star schema persisted in `data_dir`, or derive one and write it to `output` if none exists."""
    star = open_star(spark, data_dir)
    return (
        star
        if Warehouse(spark, data_dir).gold.names()
        else write_star(star, output.gold)
    )


def register_views(star: Layer) -> None:
    """Register each Gold table as a temporary view with the same name."""
    map_concurrently(
        star.spark,
        lambda name: star.table(name).createOrReplaceTempView(name),
        GOLD_TABLES,
    )


def describe_table(name: str, df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null count, along with the table's row count."""
    null_counts_sql = ", ".join(
        f"count_if({quote_identifier(column)} IS NULL)" for column in df.columns
    )
    column_names, data_types = (F.lit(list(values)) for values in zip(*df.dtypes))
    counts_df = df.selectExpr(
        "count(*) AS row_count", f"array({null_counts_sql}) AS nulls"
    )
    return counts_df.select(
        "row_count", F.posexplode("nulls").alias("index", "null_count")
    ).select(
        F.lit(name).alias("table_name"),
        F.get(column_names, "index").alias("column_name"),
        (F.col("index") + 1).alias("column_position"),
        F.get(data_types, "index").alias("data_type"),
        "row_count",
        "null_count",
    )


def gold_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Period = CALENDAR,
) -> DataFrame:
    """Publish the star schema as Parquet tables and SQL views, and return a profile of the persisted columns."""
    warehouse = Warehouse(spark, output_dir or new_work_folder(spark, "gold"))
    star = write_star(
        derive_star(open_silver(spark, data_dir), calendar), warehouse.gold
    )
    register_views(star)
    return star.stack(GOLD_TABLES, lambda name: describe_table(name, star.table(name)))


def dim_community(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid communities found in any feed, with state and region."""
    return open_star(spark, data_dir).table("dim_community")


def dim_resident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per resident, aggregated from the monthly snapshots."""
    return open_star(spark, data_dir).table("dim_resident")


def dim_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit, aggregated from the monthly snapshots."""
    return open_star(spark, data_dir).table("dim_unit")


def fact_resident_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each resident's community, care level and acuity per snapshot month."""
    return open_star(spark, data_dir).table("fact_resident_month")


def fact_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed incident records. Duplicates across export files are retained."""
    return open_star(spark, data_dir).table("fact_incident")


def fact_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every exported version of each lease, covering move-ins, amendments and move-outs."""
    return open_star(spark, data_dir).table("fact_lease")


def fact_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each worked shift with its role's hourly rate and its labor cost."""
    return open_star(spark, data_dir).table("fact_shift")


def fact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return public reviews and their responses, including the full text."""
    return open_star(spark, data_dir).table("fact_review")


def fact_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales leads with their four milestone dates."""
    return open_star(spark, data_dir).table("fact_lead")


def fact_unit_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly snapshots of unit inventory and list rents."""
    return open_star(spark, data_dir).table("fact_unit_snapshot")

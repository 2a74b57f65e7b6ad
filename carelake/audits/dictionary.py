"""Validate feeds against the data dictionary's allowed values and date rules, which cleaning does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake import domain
from carelake.functions.dates import feed_month
from carelake.functions.numbers import sum_where
from carelake.plans.silver import open_silver
from carelake.session import new_work_folder
from carelake.sources.tables import TableFolder

_ALLOWED_VALUES = {
    "gender": ("M", "F"),
    "incident_type": (
        "Fall",
        "Medication Error",
        "Behavioral",
        "Skin Tear",
        "Elopement",
        "Other",
    ),
    "unit_type": ("IL", "AL", "MC"),
    "role": domain.ROLES,
    "status": ("Won", "Lost", "Open"),
    **dict.fromkeys(domain.CARE_LEVEL_COLUMNS, domain.CARE_LEVELS),
}
_EVENT_DATE_COLUMNS = (
    "incident_date",
    "change_date",
    "shift_date",
    "review_date",
    "created_date",
)


def build_violation_conditions(df: DataFrame, feed: str) -> dict[str, Column]:
    """Build a violation condition for each column of a cleaned feed that has a validation rule.

    Nulls are never violations, nor are dates whose comparison date or file month is unknown.
    """

    def column_or_null(name: str, data_type: str) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast(data_type)

    first_day = feed_month(feed)
    last_day = F.last_day(first_day)
    constraints = {
        **{name: F.col(name).isin(*values) for name, values in _ALLOWED_VALUES.items()},
        **{
            name: F.col(name).between(first_day, last_day)
            for name in _EVENT_DATE_COLUMNS
        },
        "severity": F.col("severity").between(*domain.SEVERITY_RANGE),
        "rating": F.col("rating").between(*domain.RATING_RANGE),
        "snapshot_date": F.col("snapshot_date") == first_day,
        "admit_date": F.col("admit_date") <= last_day,
        "discharge_date": F.col("discharge_date") >= first_day,
        "move_out_date": F.col("move_out_date")
        >= column_or_null("move_in_date", "date"),
        "responded_at": F.col("responded_at") >= column_or_null("review_date", "date"),
        "move_out_reason": column_or_null("move_out_date", "date").isNotNull(),
        "lost_reason": column_or_null("status", "string").eqNullSafe("Lost"),
    }
    checked_columns = [
        name
        for name in domain.FEED_COLUMNS[feed]
        if name in constraints and name in df.columns
    ]
    return {
        name: F.col(name).isNotNull() & constraints[name].eqNullSafe(False)
        for name in checked_columns
    }


def find_invalid_rows(df: DataFrame, feed: str) -> DataFrame:
    """Return the rows of a cleaned feed that violate any rule, listing the failing columns in `broken_rules`."""
    failed_columns = F.array(
        *(
            F.when(is_invalid, name)
            for name, is_invalid in build_violation_conditions(df, feed).items()
        )
    )
    flagged_df = df.withColumn(
        "broken_rules", F.array_compact(failed_columns.cast("array<string>"))
    )
    return flagged_df.filter(F.size("broken_rules") > 0)


def data_dictionary_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count checked values and data dictionary violations per feed, file and column.

    Overwrites the tables under `violations` with the invalid rows. Silver is not modified.
    """
    silver = open_silver(spark, data_dir)
    violations = TableFolder(
        spark, f"{output_dir or new_work_folder(spark, 'dictionary')}/violations"
    )
    violations.replace_all(
        domain.FEED_COLUMNS, lambda feed: find_invalid_rows(silver.table(feed), feed)
    )

    def count_validation_results(feed: str) -> DataFrame:
        conditions = build_violation_conditions(silver.table(feed), feed)
        failure_flags = F.array(
            *(
                F.when(F.col(name).isNotNull(), is_invalid)
                for name, is_invalid in conditions.items()
            )
        )
        flags_df = silver.columns(
            feed, "source_file", failure_flags.cast("array<boolean>").alias("fails")
        )
        counts_df = flags_df.groupBy("source_file", "fails").count()
        labeled_df = counts_df.withColumn(
            "column_name", F.lit(list(conditions)).cast("array<string>")
        )
        return labeled_df.select(
            F.lit(feed).alias("source"),
            "source_file",
            "count",
            F.inline(F.arrays_zip("column_name", "fails")),
        )

    return (
        silver.stack(domain.FEED_COLUMNS, count_validation_results)
        .groupBy("source", "source_file", "column_name")
        .agg(
            sum_where(F.col("fails").isNotNull(), "count").alias("checked_rows"),
            sum_where(F.col("fails"), "count").alias("failed_rows"),
        )
    )

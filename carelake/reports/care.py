"""Care-level reports: validity periods, monthly transitions and care mix projections."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import CARE_HISTORY, CARE_LEVELS
from carelake.functions.text import care_level_from_rank, care_rank
from carelake.operators.frames import create_local_dataframe
from carelake.operators.timelines import build_validity_periods
from carelake.plans.gold import open_star
from carelake.plans.silver import open_silver

LEFT = "Left"
CARE_STATES = (*CARE_LEVELS, LEFT)


def build_care_level_periods(history: DataFrame) -> DataFrame:
    """Build each resident's care-level validity periods. For same-day changes, use the latest source file."""
    valid_changes = history.dropna(subset=["resident_id", "change_date", "new_level"])
    daily_levels = valid_changes.groupBy("resident_id", "change_date").agg(
        F.max(F.struct("source_file", "new_level"))["new_level"].alias("care_level")
    )
    periods = build_validity_periods(
        daily_levels, "resident_id", "change_date", "care_level"
    )
    return periods.select("resident_id", "care_level", "valid_from", "valid_to")


def get_monthly_care_levels(snapshots: DataFrame) -> DataFrame:
    """Return one row per resident and month, with the highest canonical care level and minimum community ID."""
    valid_snapshots = snapshots.dropna(subset=["resident_id", "snapshot_date"])
    return valid_snapshots.groupBy("resident_id", "snapshot_date").agg(
        care_level_from_rank(F.max(care_rank("care_level"))).alias("care_level"),
        F.min("community_id").alias("community_id"),
    )


def compute_transition_probabilities(snapshots: DataFrame) -> DataFrame:
    """Compute the probability of moving from each care level to each level, or leaving, in the next calendar month."""
    resident_window = Window.partitionBy("resident_id").orderBy("snapshot_date")
    is_present_next_month = F.lead("snapshot_date").over(
        resident_window
    ) == F.add_months("snapshot_date", 1)
    transitions = get_monthly_care_levels(snapshots).select(
        "snapshot_date",
        F.col("care_level").alias("from_level"),
        F.when(is_present_next_month, F.lead("care_level").over(resident_window))
        .otherwise(LEFT)
        .alias("to_level"),
    )
    observed_transitions = transitions.filter(
        F.col("snapshot_date") < _latest_month(snapshots).scalar()
    ).dropna()
    counts = observed_transitions.groupBy("from_level", "to_level").agg(
        F.count("*").alias("transitions")
    )
    total = F.sum("transitions").over(Window.partitionBy("from_level"))
    return counts.withColumn("probability", F.col("transitions") / total)


def project_care_mix(snapshots: DataFrame, months: int = 12) -> DataFrame:
    """Project the latest month's care mix using observed transition probabilities, assuming no new admissions."""
    latest_levels = get_monthly_care_levels(snapshots).filter(
        F.col("snapshot_date") == _latest_month(snapshots).scalar()
    )
    initial_counts = (
        latest_levels.dropna().groupBy("community_id", "care_level").count()
    )
    state_probabilities = _compute_transition_powers(
        compute_transition_probabilities(snapshots), months
    )
    return (
        initial_counts.join(state_probabilities, "care_level")
        .groupBy("community_id", "months_ahead", "care_state")
        .agg(F.sum(F.col("count") * F.col("share")).alias("expected_residents"))
    )


def find_rising_acuity_residents(
    snapshots: DataFrame, min_increase: float = 2
) -> DataFrame:
    """Find residents whose first-to-last acuity rose by at least `min_increase` with no increase in care level."""
    monthly_assessments = snapshots.groupBy("resident_id", "snapshot_date").agg(
        F.max("acuity_score").alias("acuity"),
        F.max(care_rank("care_level")).alias("level"),
    )
    assessment = F.struct("snapshot_date", "acuity", "level")
    first_and_last = (
        monthly_assessments.dropna()
        .groupBy("resident_id")
        .agg(F.min(assessment).alias("first"), F.max(assessment).alias("last"))
    )
    has_acuity_increase = F.col("last.acuity") - F.col("first.acuity") >= min_increase
    return first_and_last.filter(
        has_acuity_increase & (F.col("last.level") <= F.col("first.level"))
    ).select(
        "resident_id",
        care_level_from_rank("last.level").alias("care_level"),
        F.col("first.snapshot_date").alias("first_month"),
        F.col("last.snapshot_date").alias("last_month"),
        F.col("first.acuity").alias("first_acuity"),
        F.col("last.acuity").alias("last_acuity"),
    )


def _latest_month(snapshots: DataFrame) -> DataFrame:
    return snapshots.filter(F.col("resident_id").isNotNull()).agg(
        F.max("snapshot_date")
    )


def _compute_transition_powers(transitions: DataFrame, months: int) -> DataFrame:
    """Compute powers of the 4 x 4 transition matrix. States with no observed outgoing transitions are absorbing."""
    transition_matrix = np.zeros((len(CARE_STATES), len(CARE_STATES)))
    for row in transitions.collect():
        transition_matrix[
            CARE_STATES.index(row.from_level), CARE_STATES.index(row.to_level)
        ] = row.probability
    transition_matrix += np.diag(transition_matrix.sum(axis=1) == 0)
    state_probabilities = [
        (level, months_ahead, state, float(probability))
        for months_ahead in range(months + 1)
        for level, row in zip(
            CARE_LEVELS, np.linalg.matrix_power(transition_matrix, months_ahead)
        )
        for state, probability in zip(CARE_STATES, row)
    ]
    schema = "care_level string, months_ahead int, care_state string, share double"
    return create_local_dataframe(transitions.sparkSession, state_probabilities, schema)


def care_level_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert care-level change events into contiguous validity periods for each resident."""
    return build_care_level_periods(
        open_silver(spark, data_dir).with_repeats(CARE_HISTORY)
    )


def care_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often residents keep their care level, change it or leave from one month to the next."""
    return compute_transition_probabilities(
        open_star(spark, data_dir).with_repeats("fact_resident_month")
    )


def care_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the care mix of each community's current residents for each of the next twelve months."""
    return project_care_mix(
        open_star(spark, data_dir).with_repeats("fact_resident_month")
    )


def acuity_creep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return residents due for reassessment: acuity rose by at least two points with no increase in care level."""
    return find_rising_acuity_residents(
        open_star(spark, data_dir).with_repeats("fact_resident_month")
    )

"""Fall and move-out risk models for residents.

Both models use point-in-time features, built only from files up to and including the cohort month, so each
score could have been computed at the end of that month.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import (
    INCIDENTS,
    LEASES,
    REPORTING_PERIOD,
    RESIDENTS,
    SEVERE_RANGE,
    UNKNOWN_BIRTH_DATE,
    Period,
)
from carelake.functions.dates import feed_month, months_apart
from carelake.functions.text import care_rank
from carelake.models.training import predict_probability
from carelake.operators.frames import union_all
from carelake.operators.parts import aggregate_by_key_partition
from carelake.plans.layout import Layer
from carelake.plans.silver import open_silver
from carelake.session import materialize

_TYPICAL_ACUITY = 5.0
_TYPICAL_AGE = 82.0
_PLAUSIBLE_AGE_RANGE = (50, 110)


def build_cohort_examples(
    silver: Layer, cohorts: Sequence[date], outcomes: DataFrame, horizon: int
) -> DataFrame:
    """Build one row per resident and cohort month, with `features` and a `label`.

    `outcomes` has `resident_id` and `outcome_date`; the label is true if an outcome occurs in the `horizon`
    calendar months after the cohort month. Snapshots, incidents and outcomes are unioned and aggregated
    instead of joined, so the placeholder resident's rows are partially aggregated before the shuffle. For
    large tables, the other rows are partitioned by resident before being exploded by cohort.
    """
    snapshots = silver.with_repeats(RESIDENTS).select(
        "resident_id",
        feed_month(RESIDENTS).alias("listed"),
        "acuity_score",
        care_rank("care_level").alias("level"),
        F.nullif("dob", F.lit(UNKNOWN_BIRTH_DATE)).alias("dob"),
    )
    incidents = silver.columns(
        INCIDENTS,
        "resident_id",
        feed_month(INCIDENTS).alias("reported"),
        (F.col("incident_type") == "Fall").alias("is_fall"),
        F.col("severity").between(*SEVERE_RANGE).alias("is_severe"),
        "incident_date",
    )
    cohort = F.col("cohort")
    is_listed = F.col("listed") <= cohort
    # Exclude incidents dated after the cohort month, regardless of source file, so misdated rows cannot cause leakage.
    is_known = (F.col("reported") <= cohort) & (
        F.coalesce("incident_date", "reported") <= F.last_day(cohort)
    )
    is_outcome = months_apart(cohort, "outcome_date").between(1, horizon)

    def aggregate_history(df: DataFrame) -> DataFrame:
        cohort_rows = df.withColumn("cohort", F.explode(F.lit(list(cohorts)))).filter(
            is_listed | is_known | is_outcome
        )
        return cohort_rows.groupBy("resident_id", "cohort").agg(
            F.bool_or(F.col("listed") == cohort).alias("is_member"),
            (F.count("outcome_date") > 0).alias("label"),
            F.max(F.when(F.col("listed") == cohort, F.col("acuity_score"))).alias(
                "acuity"
            ),
            F.max("acuity_score").alias("peak_acuity"),
            F.max("level").alias("level"),
            F.max("dob").alias("dob"),
            F.min("listed").alias("first_listed"),
            F.count("reported").alias("incidents"),
            F.count_if("is_fall").alias("falls"),
            F.count_if("is_severe").alias("severe_incidents"),
        )

    records = union_all([snapshots, incidents, outcomes]).filter(
        F.col("resident_id").isNotNull()
    )
    histories = aggregate_by_key_partition(records, ["resident_id"], aggregate_history)
    return histories.filter("is_member").select(
        "resident_id", "cohort", "label", _build_features().alias("features")
    )


def _build_features() -> Column:
    """Build a vector of acuity, age, care level and incident rates, normalized by tenure to compare across cohorts."""
    age = F.datediff("cohort", "dob") / 365.25
    tenure_months = months_apart("first_listed", "cohort") + 1
    return array_to_vector(
        F.array(
            F.coalesce("acuity", "peak_acuity", F.lit(_TYPICAL_ACUITY)),
            F.when(age.between(*_PLAUSIBLE_AGE_RANGE), age).otherwise(_TYPICAL_AGE),
            *(F.col("level").eqNullSafe(level).cast("double") for level in (1, 3)),
            *(
                F.log1p(F.col(count_col) / tenure_months)
                for count_col in ("incidents", "falls", "severe_incidents")
            ),
        )
    )


def score_cohort(
    silver: Layer,
    outcomes: DataFrame,
    horizon: int,
    train_months: Sequence[date],
    score_month: date,
    outcome_col: str,
) -> DataFrame:
    """Train on earlier cohorts and return the `risk` and actual outcome for each resident in `score_month`."""
    if Period.month_of(max(train_months), horizon).start > score_month:
        raise ValueError(
            "The outcomes of the cohorts to learn from must be known by the scored month"
        )
    examples = materialize(
        build_cohort_examples(silver, [*train_months, score_month], outcomes, horizon)
    )
    is_scored = F.col("cohort") == score_month
    score_df = examples.filter(is_scored).withColumnRenamed("label", outcome_col)
    return predict_probability(examples.filter(~is_scored), score_df, "risk").select(
        "resident_id", outcome_col, "risk"
    )


def moveout_risk_model(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Predict two-month move-out risk for the latest cohort in `period` whose outcome is known.

    The model is trained on the period's first cohort.
    """
    silver = open_silver(spark, data_dir)
    months = [month.start for month in period.months()]
    move_outs = silver.with_repeats(LEASES).select(
        "resident_id", F.col("move_out_date").alias("outcome_date")
    )
    return score_cohort(silver, move_outs, 2, months[:1], months[-3], "moved_out")


def fall_risk_model(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Predict fall risk in the last month of `period` for the previous month's residents.

    The model is trained on all earlier cohorts.
    """
    silver = open_silver(spark, data_dir)
    months = [month.start for month in period.months()]
    falls = silver.with_repeats(INCIDENTS).filter(F.col("incident_type") == "Fall")
    outcomes = falls.select("resident_id", F.col("incident_date").alias("outcome_date"))
    return score_cohort(silver, outcomes, 1, months[:-2], months[-2], "fell")

"""Detect shifts that deviate from the employee's or the role's baseline, for payroll review."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.domain import COMMUNITY_IDS, ROLES
from carelake.operators.parts import build_hot_key_condition
from carelake.operators.skew import SALT, broadcast_if_small, build_salt_column
from carelake.plans.gold import open_star
from carelake.session import materialize

# Scores are negative log-likelihood ratios: at 6, a shift is about 400 times rarer than a typical one.
ANOMALY_THRESHOLD = 6.0

# Weight of the role-level prior, as an equivalent number of the employee's own shifts.
_PRIOR_SHIFTS = 3
_DEGREES_OF_FREEDOM = 8
_ASSIGNMENT_KEYS = ("employee_id", "role", "community_id")


@dataclass(frozen=True)
class _ShiftMetric:
    """A numeric shift metric. Its baseline uses only `plausible` values and floors the stddev at `least_spread`."""

    name: str
    column: str
    plausible: tuple[float, float]
    least_spread: float

    def moments(self) -> dict[str, Column]:
        """Return a shift's contribution to the count, sum and sum of squares."""
        indicator = F.coalesce(
            F.col(self.column).between(*self.plausible).cast("double"), F.lit(0.0)
        )
        value = F.when(indicator > 0, F.col(self.column)).otherwise(0.0)
        return {
            f"{self.name}_count": indicator,
            f"{self.name}_sum": value,
            f"{self.name}_squares": value * value,
        }

    def habit(self) -> dict[str, Column]:
        """Return the leave-one-out mean and variance from the baseline moments joined to each shift."""
        count, total, sum_squares = (
            F.col(name) - contribution for name, contribution in self.moments().items()
        )
        mean = F.try_divide(total, count)
        variance = F.greatest(
            F.try_divide(sum_squares, count) - mean * mean, F.lit(self.least_spread**2)
        )
        return {f"usual_{self.name}": mean, f"{self.name}_variance": variance}

    def surprise(self) -> Column:
        """Return the drop in log-density under a Student's t. Out-of-range values always score as anomalies."""
        deviation = F.col(self.column) - F.col(f"usual_{self.name}")
        scaled_variance = F.col(f"{self.name}_variance") * _DEGREES_OF_FREEDOM
        score = F.zeroifnull(
            F.log1p(deviation * deviation / scaled_variance)
            * ((_DEGREES_OF_FREEDOM + 1) / 2)
        )
        return score + F.when(
            ~F.col(self.column).between(*self.plausible), ANOMALY_THRESHOLD
        ).otherwise(0.0)


_HOURS = _ShiftMetric("hours", "hours_worked", plausible=(0.25, 24), least_spread=0.5)
_RATE = _ShiftMetric("rate", "hourly_rate", plausible=(1, 500), least_spread=0.5)


def score_shifts(shifts: DataFrame) -> DataFrame:
    """Add the baseline hours and rate, `anomaly_score` and `main_reason` to each shift.

    The score is the sum of the surprisals for hours, rate, community and role. Each shift is excluded
    from its own baseline, so an outlier cannot mask itself by inflating the variance.
    """
    materialized = materialize(shifts)
    # Salt only hot keys (shared badges). Otherwise there would be nearly as many baseline rows as shifts.
    is_hot_key = build_hot_key_condition(
        materialized, ["employee_id"], materialized.count()
    )
    salt = (
        F.lit(0)
        if is_hot_key is None
        else F.when(
            is_hot_key, build_salt_column(materialized, *materialized.columns)
        ).otherwise(0)
    )
    # A struct join key matches even when some of its fields are null.
    join_key = F.struct(*_ASSIGNMENT_KEYS, salt.alias(SALT))
    # Use a shuffle hash join with the baselines as the build side to avoid sorting the shifts.
    baselines = _compute_baselines(materialized.withColumn("post", join_key)).hint(
        "shuffle_hash"
    )
    with_baselines = materialized.join(
        baselines, join_key == F.col("post")
    ).withColumns(_HOURS.habit() | _RATE.habit())
    surprisals = {
        "hours": _HOURS.surprise(),
        "rate": _RATE.surprise(),
        "place": _categorical_surprisal("shifts_here", len(COMMUNITY_IDS)),
        "role": _categorical_surprisal("shifts_in_role", len(ROLES)),
    }
    # Emit the surprisals through a generator so that a downstream filter does not inline their expressions.
    reasons = {f"{reason}_surprise": reason for reason in surprisals}
    scored = with_baselines.select(
        "*", F.inline(F.array(F.struct(*surprisals.values()))).alias(*reasons)
    )
    return scored.select(
        *shifts.columns,
        "usual_hours",
        "usual_rate",
        (F.rint(sum(map(F.col, reasons)) * 100) / 100).alias("anomaly_score"),
        F.coalesce(
            *(
                F.when(F.col(name) == F.greatest(*reasons), reasons[name])
                for name in reasons
            )
        ).alias("main_reason"),
    )


def _compute_baselines(keyed_shifts: DataFrame) -> DataFrame:
    """Compute the employee's shift counts and per-role moments for each assignment and salt.

    Moments are shrunk toward the role-level prior. The windows process one row per assignment and salt,
    regardless of how many shifts a shared badge has.
    """
    moments = _HOURS.moments() | _RATE.moments()
    assignments = materialize(
        keyed_shifts.groupBy("post").agg(
            F.count("*").alias("shifts"),
            *(
                F.sum(contribution).alias(name)
                for name, contribution in moments.items()
            ),
        )
    )
    assignments = assignments.select("*", "post.*")
    priors = assignments.groupBy("role").agg(
        *(
            (
                _PRIOR_SHIFTS * F.try_divide(F.sum(name), F.sum(f"{metric.name}_count"))
            ).alias(f"prior_{name}")
            for metric in (_HOURS, _RATE)
            for name in metric.moments()
        )
    )

    def sum_by_employee(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy("employee_id", *keys))

    return (
        assignments.join(broadcast_if_small(priors), "role", "left")
        .withColumn("all_shifts", sum_by_employee("shifts"))
        .select(
            "post",
            "all_shifts",
            sum_by_employee("shifts", "community_id").alias("shifts_here"),
            sum_by_employee("shifts", "role").alias("shifts_in_role"),
            *(
                (sum_by_employee(name, "role") + F.zeroifnull(f"prior_{name}")).alias(
                    name
                )
                for name in moments
            ),
        )
    )


def _categorical_surprisal(count_column: str, num_categories: int) -> Column:
    """Return the log of how much rarer than uniform the category is among the employee's other shifts."""
    probability = (F.col(count_column) - 1 + 1 / num_categories) / F.col("all_shifts")
    return F.greatest(-F.log(probability * num_categories), F.lit(0.0))


def rank_anomalies(
    scored: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the shifts that score at least `threshold`, with their `review_rank` within the community.

    Scores have two decimals, so ranks are computed from a small histogram instead of sorting each community's shifts.
    """
    join_key = F.struct("community_id", "anomaly_score").alias("place")
    anomalies = materialize(scored.filter(F.col("anomaly_score") >= threshold))
    rank_window = Window.partitionBy("community_id").orderBy(F.desc("anomaly_score"))
    ranks = (
        anomalies.groupBy("community_id", "anomaly_score")
        .count()
        .select(
            join_key,
            (F.sum("count").over(rank_window) - F.col("count") + 1).alias(
                "review_rank"
            ),
        )
    )
    return (
        anomalies.select("*", join_key)
        .join(broadcast_if_small(ranks), "place", "left")
        .drop("place")
    )


def shift_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return shifts with anomalous hours, rate, community or role, ranked per community for payroll review."""
    return rank_anomalies(
        score_shifts(open_star(spark, data_dir).distinct_rows("fact_shift")), threshold
    )

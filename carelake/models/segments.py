"""Resident segmentation into care profiles by age, acuity and incident count."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.domain import INCIDENTS, REPORTING_PERIOD, RESIDENTS, UNKNOWN_BIRTH_DATE
from carelake.operators.frames import union_all
from carelake.plans.layout import Layer
from carelake.plans.silver import open_silver
from carelake.session import cached, map_concurrently, materialize

SEGMENT_COUNT = 4

_FEATURE_COLUMNS = ("age_years", "avg_acuity", "incidents")
# K-means can converge to a poor local optimum, so fit one model per seed and keep the best.
_SEEDS = (1, 2, 3)


def build_resident_features(
    silver: Layer, as_of: date = REPORTING_PERIOD.end
) -> DataFrame:
    """Compute age, mean acuity and incident count for each resident with a birth date and an acuity score."""
    records = union_all(
        [
            silver.columns(RESIDENTS, "resident_id", "dob", "acuity_score"),
            silver.columns(INCIDENTS, "resident_id").withColumn(
                "is_incident", F.lit(True)
            ),
        ]
    )
    birth_date = F.max(F.nullif("dob", F.lit(UNKNOWN_BIRTH_DATE)))
    return (
        records.groupBy("resident_id")
        .agg(
            (F.datediff(F.lit(as_of), birth_date) / 365.25).alias("age_years"),
            F.avg("acuity_score").alias("avg_acuity"),
            F.count("is_incident").alias("incidents"),
        )
        .dropna()
    )


def assign_segments(
    residents: DataFrame, num_segments: int = SEGMENT_COUNT
) -> DataFrame:
    """Add a `segment` column using k-means on standardized features, numbered from 1 by ascending mean acuity."""
    residents = materialize(residents)
    stats = residents.agg(
        *(F.struct(F.avg(name), F.stddev_pop(name)) for name in _FEATURE_COLUMNS)
    ).first()
    if not any(stddev for _, stddev in stats):
        return residents.withColumn("segment", F.lit(1))

    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(_FEATURE_COLUMNS, stats)
    ]
    vectorized = residents.withColumn("features", array_to_vector(F.array(*scaled)))
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=0.01, solver="row") for seed in _SEEDS
    ]
    with cached(vectorized.select("features")) as features:
        models = map_concurrently(
            residents.sparkSession,
            lambda estimator: estimator.fit(features),
            estimators,
        )
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        vectorized
    )

    acuities = (
        clustered.groupBy("prediction")
        .agg(F.avg("avg_acuity").alias("acuity"))
        .collect()
    )
    cluster_order = [
        row.prediction
        for row in sorted(acuities, key=lambda row: (row.acuity, row.prediction))
    ]
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")).cast("int")
    return clustered.select(*residents.columns, segment.alias("segment"))


def resident_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster residents into four care profiles by age, acuity and incident count."""
    return assign_segments(build_resident_features(open_silver(spark, data_dir)))

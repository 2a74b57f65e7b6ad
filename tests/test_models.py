"""Test the models for holdout accuracy, absence of data leakage, and valid output on edge-case input."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import product

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carelake.domain import (
    FEED_COLUMNS,
    INCIDENTS,
    LEADS,
    LEASES,
    RESIDENTS,
    REVIEWS,
    SHIFTS,
)
from carelake.models.labor_forecast import labor_hours_forecast
from carelake.models.leads import lead_conversion_model
from carelake.models.resident_risk import fall_risk_model, moveout_risk_model
from carelake.models.review_ratings import review_rating_model
from carelake.models.review_themes import review_topics
from carelake.models.segments import resident_segments
from carelake.models.shift_anomalies import score_shifts, shift_anomaly_scores
from carelake.plans import gold
from carelake.plans.silver import silver_residents
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir, write_feeds

FEATURE_COLUMNS = ["age_years", "avg_acuity", "incidents"]


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def write_modified_sample(folder, **update_fns) -> str:
    """Write a copy of the smallest sample, applying an update function to each row of the named feeds."""
    feeds = {
        feed: pq.read_table(f"{sample_dir('sf0.001')}/{feed}.parquet").to_pylist()
        for feed in FEED_COLUMNS
    }
    for feed, update_fn in update_fns.items():
        feeds[feed] = [row | update_fn(row) for row in feeds[feed]]
    return write_feeds(folder, **feeds)


def assert_same_predictions(spark, model, modified_dir: str, label_col: str) -> None:
    baseline_df = model(spark, sample_dir("sf0.001"))
    modified_df = model(spark, modified_dir)
    assert collect_sorted_rows(baseline_df, label_col) != collect_sorted_rows(
        modified_df, label_col
    )
    assert_same_rows(
        baseline_df.drop(label_col).collect(), modified_df.drop(label_col).collect()
    )


@pytest.mark.parametrize(
    ("model", "score", "outcome", "least"),
    [
        (moveout_risk_model, "risk", "moved_out", 0.60),
        (fall_risk_model, "risk", "fell", 0.63),
        (lead_conversion_model, "win_probability", "won", 0.65),
    ],
)
def test_classifiers_meet_minimum_holdout_auc(spark, model, score, outcome, least):
    predictions = model(spark, sample_dir("sf0.01")).dropna(subset=[outcome]).toPandas()
    assert (
        compute_roc_auc(predictions[score], predictions[outcome].astype(bool)) >= least
    )


def test_rating_model_beats_mean_baseline(spark):
    data_dir = sample_dir("sf0.01")
    train_df = gold.fact_review(spark, data_dir).where(
        "review_date < '2025-05-01' AND rating BETWEEN 1 AND 5"
    )
    mean_rating = train_df.agg(F.avg("rating")).first()[0]
    scored = review_rating_model(spark, data_dir).dropna(subset=["rating"]).toPandas()
    assert (scored.rating - scored.predicted_rating).abs().sum() <= 0.8 * (
        scored.rating - mean_rating
    ).abs().sum()


def test_labor_forecast_beats_community_mean_baseline(spark):
    data_dir = sample_dir("sf0.01")
    train_df = gold.fact_shift(spark, data_dir).where(
        "shift_date BETWEEN '2025-01-01' AND '2025-05-31'"
    )
    mean_daily_hours = dict(
        train_df.groupBy("community_id").agg(F.sum("hours_worked") / 151).collect()
    )
    forecast = labor_hours_forecast(spark, data_dir).toPandas()
    assert len(forecast) == 14 * 30
    baseline_error = (
        (forecast.actual_hours - forecast.community_id.map(mean_daily_hours))
        .abs()
        .sum()
    )
    assert (
        forecast.actual_hours - forecast.forecast_hours
    ).abs().sum() <= 0.95 * baseline_error


def test_segments_are_compact_and_ordered_by_acuity(spark):
    residents = resident_segments(spark, sample_dir("sf0.01")).toPandas()
    scaled = (
        residents[FEATURE_COLUMNS] - residents[FEATURE_COLUMNS].mean()
    ) / residents[FEATURE_COLUMNS].std(ddof=0)
    residuals = scaled - scaled.groupby(residents.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.55 * (scaled**2).sum().sum()
    mean_acuity = residents.groupby("segment").avg_acuity.mean()
    assert (
        list(mean_acuity.index) == [1, 2, 3, 4] and mean_acuity.is_monotonic_increasing
    )


def test_moveout_risk_ignores_later_files_discharges_and_labels(spark, tmp_path):
    def updates_after_april(row, updates):
        return updates if row["source_file"].endswith(("_05.csv", "_06.csv")) else {}

    modified_dir = write_modified_sample(
        tmp_path,
        **{
            LEASES: lambda row: (
                {"move_out_date": "2025-06-15"} if row["move_out_date"] is None else {}
            ),
            RESIDENTS: lambda row: {"discharge_date": None}
            | updates_after_april(row, {"acuity_score": "9"}),
            INCIDENTS: lambda row: updates_after_april(
                row, {"incident_date": "2025-01-15"}
            ),
        },
    )
    assert_same_predictions(spark, moveout_risk_model, modified_dir, "moved_out")


def test_fall_risk_ignores_target_month_incidents(spark, tmp_path):
    def backdate_june(row):
        is_june = (row["incident_date"] or "").startswith("2025-06-1")
        return (
            {"incident_type": "Fall", "source_file": "pcc_incidents_2025_02.csv"}
            if is_june
            else {}
        )

    assert_same_predictions(
        spark,
        fall_risk_model,
        write_modified_sample(tmp_path, **{INCIDENTS: backdate_june}),
        "fell",
    )


@pytest.mark.parametrize(
    ("model", "feed", "day", "since", "change", "outcome"),
    [
        (
            lead_conversion_model,
            LEADS,
            "created_date",
            "2025-05-01",
            {"status": "Won"},
            "won",
        ),
        (
            review_rating_model,
            REVIEWS,
            "review_date",
            "2025-05-01",
            {"rating": "1"},
            "rating",
        ),
        (
            labor_hours_forecast,
            SHIFTS,
            "shift_date",
            "2025-06-01",
            {"hours_worked": "99"},
            "actual_hours",
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, tmp_path, model, feed, day, since, change, outcome
):
    modified_dir = write_modified_sample(
        tmp_path, **{feed: lambda row: change if (row[day] or "") >= since else {}}
    )
    assert_same_predictions(spark, model, modified_dir, outcome)


@pytest.mark.parametrize(
    ("model", "cohort", "fact", "happened"),
    [
        (
            moveout_risk_model,
            "2025_04",
            gold.fact_lease,
            "move_out_date BETWEEN '2025-05-01' AND '2025-06-30'",
        ),
        (
            fall_risk_model,
            "2025_05",
            gold.fact_incident,
            "incident_type = 'Fall' AND incident_date LIKE '2025-06-%'",
        ),
    ],
)
def test_every_cohort_member_has_risk_score_and_correct_label(
    spark, messy_dir, model, cohort, fact, happened
):
    for data_dir in (sample_dir("sf0.001"), messy_dir):
        cohort_rows = (
            gold.fact_resident_month(spark, data_dir)
            .where(F.col("snapshot_month") == cohort)
            .collect()
        )
        positive_ids = {
            row.resident_id for row in fact(spark, data_dir).where(happened).collect()
        }
        predictions = model(spark, data_dir).collect()
        cohort_ids = {row.resident_id for row in cohort_rows} - {None}
        assert_same_rows(
            [row[:2] for row in predictions],
            [(member, member in positive_ids) for member in cohort_ids],
        )
        assert all(0 <= row.risk <= 1 for row in predictions)


def test_messy_leads_and_reviews_are_all_scored(spark, messy_dir):
    leads = lead_conversion_model(spark, messy_dir).collect()
    assert (
        len(leads)
        == gold.fact_lead(spark, messy_dir)
        .where("created_date >= '2025-05-01'")
        .distinct()
        .count()
    )
    assert all(0 <= row.win_probability <= 1 for row in leads)

    holdout_df = gold.fact_review(spark, messy_dir).where(
        "review_date >= '2025-05-01' AND review_text IS NOT NULL"
    )
    ratings = [
        row.predicted_rating for row in review_rating_model(spark, messy_dir).collect()
    ]
    assert len(ratings) == holdout_df.distinct().count() and all(
        1 <= rating <= 5 for rating in ratings
    )
    assert len(set(ratings)) <= holdout_df.select("review_text").distinct().count()


def test_segment_features_match_source_data(spark, messy_dir):
    incident_counts = dict(
        gold.fact_incident(spark, messy_dir).groupBy("resident_id").count().collect()
    )
    valid_dob = F.max(F.when(F.col("dob") != "1900-01-01", F.col("dob")))
    residents = (
        silver_residents(spark, messy_dir)
        .groupBy("resident_id")
        .agg(valid_dob, F.avg("acuity_score"))
        .dropna()
    )
    expected = [
        (
            resident_id,
            (date(2025, 6, 30) - dob).days / 365.25,
            acuity,
            incident_counts.get(resident_id, 0),
        )
        for resident_id, dob, acuity in residents.collect()
    ]
    assert_same_rows(
        resident_segments(spark, messy_dir).drop("segment").collect(), expected
    )


@pytest.mark.parametrize("count", [1, 2, 3])
def test_fewer_residents_than_segments(spark, tmp_path, count):
    residents = [
        {"resident_id": f"R{n}", "dob": "1940-01-01", "acuity_score": str(n)}
        for n in range(1, count + 1)
    ]
    segments_df = resident_segments(
        spark, write_feeds(tmp_path, pcc_residents=residents)
    )
    assert collect_sorted_rows(segments_df, "avg_acuity", "segment") == [
        (n, n) for n in range(1, count + 1)
    ]


@pytest.mark.parametrize(
    "model",
    [
        moveout_risk_model,
        fall_risk_model,
        lead_conversion_model,
        review_rating_model,
        labor_hours_forecast,
        resident_segments,
        review_topics,
        shift_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


def test_predictions_fall_back_to_constant_without_usable_training_data(
    spark, tmp_path
):
    data_dir = write_feeds(
        tmp_path,
        hubspot_leads=[{"created_date": "2025-05-02"}],
        gbp_reviews=[
            {"review_date": "2025-01-05", "review_text": "!", "rating": "2"},
            {"review_date": "2025-01-06", "review_text": "?", "rating": "5"},
            {"review_date": "2025-06-05", "review_text": "unseen words"},
        ],
    )
    assert collect_sorted_rows(
        lead_conversion_model(spark, data_dir), "win_probability"
    ) == [(0.5,)]
    assert_same_rows(
        collect_sorted_rows(review_rating_model(spark, data_dir), "predicted_rating"),
        [(3.5,)],
    )


def test_constant_weekly_pattern_is_forecast_exactly(spark, tmp_path):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(151)]
    workdays = [day for day in days if day.weekday() < 5]
    shifts = [
        {"community_id": "C001", "shift_date": str(day), "hours_worked": "8"}
        for day in workdays
    ]
    shifts += [
        {"community_id": "C002", "shift_date": "2025-02-03"},
        {"community_id": "C003", "shift_date": "2025-06-03", "hours_worked": "8"},
    ]
    june_days = [date(2025, 6, day_of_month) for day_of_month in range(1, 31)]
    expected = [("C001", day, 0.0, 8.0 * (day.weekday() < 5)) for day in june_days]
    expected += [("C002", day, 0.0, 0.0) for day in june_days]
    assert_same_rows(
        labor_hours_forecast(spark, write_feeds(tmp_path, adp_shifts=shifts)).collect(),
        expected,
    )


def test_topic_model_recovers_synthetic_topics_and_top_concern_per_community(
    spark, tmp_path
):
    # Synthetic reviews: each sentence is sampled from a single topic's vocabulary.
    topic_terms = [
        {"soup", "lunch", "menu", "chef"},
        {"bill", "fee", "invoice", "refund"},
        {"nurse", "aide", "bell", "pills"},
    ]
    top_concerns = {"C001": topic_terms[0], "C002": topic_terms[1]}
    rng, reviews = random.Random(8), []
    for i in range(400):
        community, sampled_topics = rng.choice(list(top_concerns)), rng.sample(
            topic_terms, rng.randint(1, 2)
        )
        text = " ".join(
            "The " + " and ".join(rng.sample(sorted(terms), 3)) + "."
            for terms in sampled_topics
        )
        rating = "1" if top_concerns[community] in sampled_topics else "5"
        reviews.append(
            {
                "review_id": str(i),
                "community_id": community,
                "rating": rating,
                "review_text": text,
            }
        )

    topics = review_topics(
        spark, write_feeds(tmp_path, gbp_reviews=reviews), count=3
    ).collect()
    assert {frozenset(row.top_terms.split(", ")) for row in topics} == set(
        map(frozenset, topic_terms)
    )
    assert {
        row.community_id: set(row.top_terms.split(", "))
        for row in topics
        if row.concern_rank == 1
    } == top_concerns


def test_topic_model_counts_all_reviews_for_community_with_only_rare_words(
    spark, tmp_path
):
    # Synthetic reviews built from 1,331 common words and a few rare ones.
    rng = random.Random(9)
    common_words = [
        "x" + "".join(letters) for letters in product("abcdefghijk", repeat=3)
    ]
    reviews = [
        ("C001", "5", " ".join(rng.sample(common_words, 100))) for _ in range(200)
    ]
    reviews += [
        ("C002", "1", text)
        for text in ("Bedbugs everywhere.", "Mould!", "It is what it is", None)
    ]
    columns = ("review_id", "community_id", "rating", "review_text")
    rows = [dict(zip(columns, (str(i), *review))) for i, review in enumerate(reviews)]
    topics = review_topics(
        spark, write_feeds(tmp_path, gbp_reviews=rows), count=3
    ).collect()
    assert {(row.community_id, row.community_reviews) for row in topics} == {
        ("C001", 200),
        ("C002", 4),
    }
    assert sum(row.low_reviews for row in topics if row.community_id == "C002") == 4


def test_injected_shift_anomalies_are_flagged_with_correct_reason(spark, tmp_path):
    def make_shift(
        shift_id, employee="E1", community="C001", role="RN", hours="8", rate="40"
    ):
        columns = (
            "shift_id",
            "employee_id",
            "community_id",
            "role",
            "hours_worked",
            "hourly_rate",
        )
        return dict(zip(columns, (shift_id, employee, community, role, hours, rate)))

    normal_shifts = [make_shift(f"S{n}", hours=str(8 + n % 3 / 4)) for n in range(200)]
    normal_shifts += [
        make_shift(f"T{n}", "E2", "C002", hours="12", rate="55") for n in range(200)
    ]
    anomalies = [
        make_shift("hours", hours="12"),
        make_shift("rate", rate="55"),
        make_shift("place", community="C002"),
        make_shift("role", role="Dining"),
        make_shift("negative", "E3", hours="-8"),
    ]
    flagged_df = shift_anomaly_scores(
        spark, write_feeds(tmp_path, adp_shifts=normal_shifts + anomalies), threshold=4
    )
    assert dict(collect_sorted_rows(flagged_df, "shift_id", "main_reason")) == {
        "hours": "hours",
        "rate": "rate",
        "place": "place",
        "role": "role",
        "negative": "hours",
    }


def test_every_messy_shift_is_scored_and_ranks_follow_scores(spark, messy_dir):
    shifts_df = gold.fact_shift(spark, messy_dir).distinct()
    scored = score_shifts(shifts_df).toPandas()
    assert (
        len(scored) == shifts_df.count() and scored.anomaly_score.between(0, 1000).all()
    )
    flagged = shift_anomaly_scores(spark, messy_dir).toPandas()
    expected_ranks = flagged.groupby("community_id", dropna=False).anomaly_score.rank(
        method="min", ascending=False
    )
    assert (
        len(flagged) == (scored.anomaly_score >= 6).sum()
        and (flagged.review_rank == expected_ranks).all()
    )

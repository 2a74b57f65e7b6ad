from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.llm import quality
from carelake.llm.queries import quality_scores
from carelake.operators.frames import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int, count: int) -> str:
    """Generate low-quality text by uppercasing synthetic prose and inserting punctuation."""
    return prose(seed, count).upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model() -> quality.QualityModel:
    texts = [generate(seed, 50) for seed in range(20) for generate in (junk, prose)]
    return quality.fit(pa.array(texts), np.arange(40) % 2)


def test_classifies_holdout_documents_without_label_leakage(spark, tmp_path):
    data_dir = Path(sample_dir("sf0.01"))
    labels = pq.read_table(data_dir / "labels.parquet")
    true_labels = {row["doc_id"]: row["quality"] for row in labels.to_pylist()}
    scores = collect_sorted_rows(quality_scores(spark, str(data_dir)))
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_holdout, _, _ in scores
    )
    assert all(predicted == (score >= 0.3) for _, _, score, predicted in scores)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in scores
                    if row[1] and true_labels.get(row[0]) == label
                ]
            )
            >= 0.9
        )

    holdout_ids = {row[0] for row in scores if row[1]}
    flipped_labels = pa.array(
        [label ^ (doc_id in holdout_ids) for doc_id, label in true_labels.items()],
        pa.int32(),
    )
    pq.write_table(
        labels.set_column(1, "quality", flipped_labels), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(data_dir / "documents.parquet"), tmp_path / "documents.parquet"
    )
    assert collect_sorted_rows(quality_scores(spark, str(tmp_path))) == scores


def test_edge_case_scores_depend_only_on_text(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "one"), (50, "one"), (50, "one")]
    scored_rows = quality.score(
        with_conflicting_columns(documents(spark, rows), "score"), model
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert (
            0 <= row.score <= 1
            and row.score == model.probabilities(pa.array([row.text or ""]))[0]
        )


def test_long_text_is_scored_without_truncation(model):
    clean, corrupted = model.probabilities(
        pa.array([prose(1, 30_000), f"{prose(1, 30_000)} {junk(2, 150_000)}"])
    )
    assert clean > 0.9 and corrupted < 0.1


def test_model_learns_to_detect_repetition_of_ordinary_words():
    def repeat_words(seed: int, count: int) -> str:
        return " ".join(f"{word} {word}" for word in prose(seed, count // 2).split())

    texts = [
        generate(2 * seed + label, 60)
        for seed in range(60)
        for label, generate in enumerate((repeat_words, prose))
    ]
    scores = quality.fit(pa.array(texts[:80]), np.arange(80) % 2).probabilities(
        pa.array(texts[80:])
    )
    assert ((scores >= quality.THRESHOLD) == np.arange(40) % 2).all()


def test_filter_returns_high_quality_rows_unchanged(spark, model):
    df = with_conflicting_columns(
        documents(spark, [(1, prose(90, 80)), (2, junk(91, 80))]), "score", "predicted"
    )
    assert (
        quality.filter_by_quality(df, model).collect()
        == df.filter("doc_id = 1").collect()
    )


def test_training_ignores_null_and_conflicting_labels(spark):
    df = documents(spark, [(1, "a"), (2, "b"), (None, "c"), (4, None)])
    labels_df = create_local_dataframe(
        spark, [(1, None), (2, 0), (2, 1), (None, 0), (3, 0), (4, 7)], LABEL_SCHEMA
    )
    assert {
        row.score
        for row in quality.score(
            df, quality.train_quality_model(df, labels_df)
        ).collect()
    } == {0.5}


@pytest.mark.parametrize(
    ("bounds", "examples"), [({}, 11), ({"max_examples": 4}, 4), ({"max_bytes": 12}, 3)]
)
def test_training_sample_is_bounded_and_deduplicated(
    spark, monkeypatch, bounds, examples
):
    monkeypatch.setattr(quality, "fit", lambda texts, *_: texts)
    df = with_conflicting_columns(
        documents(spark, [*enumerate(["text"] * 10 + ["long " * 100])] * 2)
    )
    labels_df = create_local_dataframe(
        spark, [(doc_id, 1) for doc_id in range(11)] * 2, LABEL_SCHEMA
    )
    assert len(quality.train_quality_model(df, labels_df, **bounds)) == examples


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert (
        quality.score(
            empty_df,
            quality.train_quality_model(
                empty_df, create_local_dataframe(spark, [], LABEL_SCHEMA)
            ),
        ).collect()
        == []
    )

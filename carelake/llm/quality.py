"""A document quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is represented by the mean
of its embeddings, which a softmax layer maps to class probabilities. Both are trained by stochastic gradient descent
(Joulin, Grave, Bojanowski and Mikolov, "Bag of Tricks for Efficient Text Classification", 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import TokenizedTexts, split_ngrams_by_text, ngram_hashes
from carelake.llm.blocks import rebatch
from carelake.llm.corpus import (
    doc_id,
    configure_python_workers,
    unwrap_rows,
    sanitized_text,
    wrap_row,
)
from carelake.operators.frames import create_local_dataframe

BUCKET_BITS = 18
DIMENSIONS = 8
CHARACTER_NGRAMS = (1, 2, 4)
WORD_NGRAMS = (1, 2)
THRESHOLD = 0.3

# Mean-pooled n-grams capture neither text length nor repetition, so four marker features are added: end of text,
# a word equal to the previous word, a word seen earlier in the text, and a phrase seen earlier in the text.
_MARKER_FEATURE_IDS = np.arange(
    1 << BUCKET_BITS, (1 << BUCKET_BITS) + 4, dtype=np.int32
)
_PHRASE_WORDS = 4
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """The embedding table and softmax layer weights. Class 1 is good quality."""

    embeddings: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of good quality. The layer is linear, so it is applied before pooling."""
        margins = self.embeddings.astype(float) @ (self.output[1] - self.output[0])
        logits = np.array(
            [margins[features].mean() for features in _extract_features(texts)]
        )
        return np.exp(-np.logaddexp(0, -logits))


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_bytes: int = 32 << 20,
    epochs: int = 5,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the documents labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    The training sample is bounded: whole labelled documents are selected in order of hashed id, up to `max_examples`
    and as long as they fit in `max_bytes`. Null and conflicting labels are ignored, and duplicate rows count once.
    With no training examples, the model scores every text 0.5.
    """
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("label"))
    )
    texts = documents.select(doc_id(), sanitized_text().alias("text")).withColumn(
        "digest", F.xxhash64("text")
    )
    sizes = texts.select(
        "doc_id", "digest", F.octet_length("text").alias("bytes")
    ).distinct()
    labelled = sizes.join(mean_labels.filter(F.col("label").isin(0, 1)), "doc_id")
    sample_rows, remaining_bytes = [], max_bytes
    for row in (
        labelled.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "digest")
        .limit(max_examples)
        .collect()
    ):
        if row.bytes <= remaining_bytes:
            sample_rows.append((row.doc_id, row.digest, int(row.label)))
            remaining_bytes -= row.bytes
    sample = create_local_dataframe(
        documents.sparkSession, sample_rows, "doc_id long, digest long, label int"
    )
    examples = (
        texts.join(F.broadcast(sample), ["doc_id", "digest"]).distinct().toArrow()
    )
    examples = examples.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    return fit(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), epochs, seed
    )


def fit(
    texts: pa.Array,
    labels: np.ndarray,
    epochs: int = 5,
    seed: int = 0,
    rate: float = 0.2,
    min_steps: int = 5000,
) -> QualityModel:
    """Minimize cross-entropy by per-example SGD, decaying the learning rate to zero. Small datasets get more epochs."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((_MARKER_FEATURE_IDS[-1] + 1, DIMENSIONS), np.float32)
    output = rng.normal(0, DIMENSIONS**-0.5, (2, DIMENSIONS)).astype(np.float32)
    feature_bags = []
    for features in _extract_features(texts):
        feature_ids, counts = np.unique(features, return_counts=True)
        feature_bags.append((feature_ids, (counts / len(features)).astype(np.float32)))
    if not feature_bags:
        return QualityModel(embeddings, output)

    # Mean pooling scales each embedding's gradient by its relative frequency, so use a larger step to compensate.
    step_scale = 1 / np.median(
        [frequencies @ frequencies for _, frequencies in feature_bags]
    )
    order = np.concatenate(
        [
            rng.permutation(len(feature_bags))
            for _ in range(max(epochs, min_steps // len(feature_bags)))
        ]
    )
    for example_index, step_size in zip(
        order, np.linspace(rate, 0, len(order), dtype=np.float32)
    ):
        feature_ids, frequencies = feature_bags[example_index]
        vectors = embeddings.take(feature_ids, axis=0)
        hidden = frequencies @ vectors
        logits = output @ hidden
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example_index]] -= 1
        embeddings[feature_ids] = vectors - np.outer(
            frequencies, step_size * step_scale * (error @ output)
        )
        output -= step_size * np.outer(error, hidden)
    return QualityModel(embeddings, output)


def score(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or overwrite the columns `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`).

    The score depends only on the text, which is never truncated. Null text is scored as an empty string. No rows are
    dropped: duplicate rows get equal scores and empty input produces empty output. There is no shuffle, and the
    broadcast model has a fixed size of 8 MB.
    """
    configure_python_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(broadcast_model.value.probabilities(texts), pa.float64())

    # The UDF is marked nondeterministic only to stop a downstream filter on the score from evaluating it twice.
    scored = documents.withColumn(
        "score", predict_probability.asNondeterministic()(sanitized_text())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    scored = score(documents.select(wrap_row(documents), "text"), model, threshold)
    return unwrap_rows(scored.filter(F.col("predicted") == 1))


def _extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's feature ids, which index the embedding table. Character n-grams are over UTF-8 bytes."""
    for batch in rebatch([pa.record_batch({"text": texts})], _SLICE_BYTES):
        words = TokenizedTexts.of(batch["text"])
        hashes = words.hashes()
        ngram_features = [
            split_ngrams_by_text(
                (ngram_hashes(values, width) >> (64 - BUCKET_BITS)).astype(np.int32),
                offsets,
                width,
            )
            for values, offsets, widths in (
                (words.data, words.text_offsets, CHARACTER_NGRAMS),
                (hashes, words.first_words, WORD_NGRAMS),
            )
            for width in widths
        ]
        phrases = split_ngrams_by_text(
            ngram_hashes(hashes, _PHRASE_WORDS), words.first_words, _PHRASE_WORDS
        )
        for doc_words, doc_phrases, *bucket_ids in zip(
            split_ngrams_by_text(hashes, words.first_words, 1), phrases, *ngram_features
        ):
            sequences = (doc_words, np.sort(doc_words), np.sort(doc_phrases))
            repeat_counts = [
                np.count_nonzero(values[1:] == values[:-1]) for values in sequences
            ]
            yield np.concatenate(
                [*bucket_ids, np.repeat(_MARKER_FEATURE_IDS, [1, *repeat_counts])]
            )

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm import bpe
from carelake.llm.corpus import tokenizer_file
from carelake.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, bpe_round_trip
from carelake.llm.vocabulary import Vocabulary, token_to_bytes
from carelake.operators.frames import create_local_dataframe
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    prose,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_file(BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(BYTE_VOCABULARY)))


def test_edge_cases_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, library
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (50, "twice"),
        (50, "twice"),
        (50, "same id"),
    ]
    rows += [(60, prose(1, 60_000)), (61, "x" * 100_000 + " " * 100_000 + "y")]
    encoded = bpe.encode(
        with_conflicting_columns(documents(spark, rows), "token_ids"),
        vocabulary,
        block_words=20,
    )
    result = bpe.decode(encoded.withColumn("ids", F.col("token_ids")), vocabulary)

    expected = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids, text or "")
        for doc_id, text in rows
    ]
    expected_with_bytes = [
        (*row, np.array(row[1], "<u4").tobytes()) for row in expected
    ]
    assert_same_rows(
        result.select("doc_id", "ids", "text", "token_bytes").collect(),
        expected_with_bytes,
    )


def test_long_word_among_many_short_words_uses_linear_time_and_memory(
    spark, vocabulary
):
    encoded = bpe.encode(
        documents(spark, [(1, "a" * 1_000_000 + " so" * 1_000_000)]), vocabulary
    )
    decoded = bpe.decode(encoded, vocabulary).selectExpr(
        "length(text)", "length(token_bytes) div 4"
    )
    assert decoded.collect() == [(4_000_000, 250_000 + 1_000_000)]


def test_pre_tokenization_matches_reference_tokenizer_across_unicode(
    spark, vocabulary, library
):
    code_points = [
        *range(0xD800),
        *range(0xF800, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [
        "".join(f"a{chr(code_point)}1" for code_point in code_points[i : i + 2000])
        for i in range(0, len(code_points), 2000)
    ]
    texts.append("".join(f"!{chr(code_point)}" for code_point in range(0x3100)))
    pre_tokenized = documents(spark, enumerate(texts)).select(
        "doc_id", bpe.split_words(F.col("text"), vocabulary)
    )
    for doc_id, actual in pre_tokenized.collect():
        assert actual == [
            token_to_bytes(word).decode()
            for word, _ in library.pre_tokenizer.pre_tokenize_str(texts[doc_id])
        ]


def test_decode_matches_reference_tokenizer_on_arbitrary_ids_and_preserves_columns(
    spark, vocabulary, library
):
    rng = np.random.default_rng(0)
    id_lists = [rng.integers(0, 300, size).tolist() for size in range(40)] + [
        [50256, 10**6, 5]
    ]
    df = create_local_dataframe(
        spark,
        enumerate([*id_lists, None, [None, 64]]),
        "number int, token_ids array<int>",
    )
    decoded = bpe.decode(with_conflicting_columns(df), vocabulary)
    assert decoded.columns == ["number", *CONFLICTING_COLUMN_NAMES, "text"]
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "a",
    ]
    assert_same_rows(decoded.select("number", "text").collect(), enumerate(expected))


def test_decode_uses_broadcast_join_without_shuffle(spark, vocabulary, capsys):
    plan = get_query_plan(
        bpe.decode(
            create_local_dataframe(spark, [([1],)], "token_ids array<int>"), vocabulary
        ),
        capsys,
    )
    assert "BroadcastHashJoin" in plan and "Exchange hash" not in plan


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_encode_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []), Vocabulary.load(tokenizer_file(WORD_VOCABULARY))
        )


def test_sample_corpus_digests_match_reference_tokenizer(spark, library):
    def compute_digests(text: str | None) -> tuple:
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        return (
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(decoded).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in load_sample_documents("sf0.001")
    ]
    assert_same_rows(bpe_round_trip(spark, sample_dir("sf0.001")).collect(), expected)

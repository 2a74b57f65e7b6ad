from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from carelake.llm.corpus import tokenizer_file
from carelake.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY, token_counts
from carelake.llm.token_counts import TokenCounter, count_tokens
from carelake.llm.transducer import CHUNK_BYTES, WINDOW_CHUNKS, Transducer
from carelake.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    prose,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, sample_dir

FRAGMENTS = [*"'stmdrevl AIé1!\ń", "ing", "tion", "the", "<|endoftext|>", "🙂", "祖"]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(tokenizer_file(WORD_VOCABULARY))


@pytest.fixture(scope="module")
def counter(vocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_VOCABULARY)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=120).map("".join),
        max_size=8,
    )
)
def test_arbitrary_text_counts_match_reference_tokenizer(counter, library_count, texts):
    assert counter.count(texts) == [library_count(text) for text in texts]


@pytest.mark.parametrize("unit", ["a", "ha", "abc", "!", "-", "🙂", "international"])
def test_counts_tokens_in_word_spanning_chunks_and_windows(
    counter, library_count, unit
):
    text = "b" + unit * (CHUNK_BYTES * (WINDOW_CHUNKS + 100) // len(unit.encode()))
    assert counter.count(["first", text, "last"]) == [1, library_count(text), 1]


def test_counts_match_reference_tokenizer_across_unicode_scripts(
    counter, library_count
):
    code_points = [*range(0x3400), *range(0xA000, 0xAC80), *range(0xF900, 0x20000, 3)]
    texts = [
        "".join(f"a{chr(cp)}!" for cp in code_points[i : i + 50])
        for i in range(0, len(code_points), 50)
    ]
    assert counter.count(texts) == [library_count(text) for text in texts]


def test_state_maps_compose_for_non_synchronizing_transducer_with_table_overflow():
    def transition(state: int, byte: int) -> tuple[int, int]:
        return (state + byte) % 5, (state + byte) // 5

    data = np.random.default_rng(0).integers(
        0, 7, CHUNK_BYTES * (2 * WINDOW_CHUNKS + 3), np.uint8
    )
    assert Transducer(0, transition, table_bits=6).totals_before(
        data, np.array([0])
    ).tolist() == [0, int(data.sum()) // 5]


def test_edge_case_rows_preserve_columns_and_require_no_shuffle(
    spark, vocabulary, library_count, capsys
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a b c"),
        (50, "a b c d"),
        (50, "a b c d"),
        (60, prose(1, 200_000)),
    ]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, rows), "n_tokens"),
        vocabulary,
        limit=3,
    )
    counts = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    expected = [(*row, row[2] > 3, "mine") for row in counts]
    assert_same_rows(
        counts_df.select(
            "doc_id", "n_bytes", "n_tokens", "over_limit", "row"
        ).collect(),
        expected,
    )
    plan = get_query_plan(counts_df, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert count_tokens(documents(spark, []), vocabulary).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="word ends"):
        count_tokens(
            documents(spark, []), Vocabulary.load(tokenizer_file(BYTE_VOCABULARY))
        )


def test_sample_corpus_counts_match_reference_tokenizer(spark, library_count):
    counts = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in load_sample_documents("sf0.001")
    ]
    assert_same_rows(
        token_counts(spark, sample_dir("sf0.001")).collect(),
        [(*row, row[2] > 2048) for row in counts],
    )

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from carelake.llm.blocks import pack_messages, unpack_messages
from carelake.llm.queries import repeated_passages
from carelake.llm.repeats import remove_repeats
from carelake.llm.suffix_trees import (
    LEAVES_SCHEMA,
    REPEATS_SCHEMA,
    SuffixPartitioner,
    prefix_keys,
    find_subtree_repeats,
)
from carelake.operators.frames import create_local_dataframe
from carelake.sql import load_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
    reference_substring_dedup,
)
from tests.support import assert_matches_sql, assert_same_rows, connect, sample_dir


def test_edge_case_rows_preserve_columns_and_remaining_whitespace(spark):
    cases = [
        (1, "a b c d e", "a b c d e", []),
        (2, "x\n a\tb c  d y\n\nc d e z", "x\n y\n\nz", [(1, 4), (6, 3)]),
        (3, "A b c", "A b c", []),
        (4, "a b", "a b", []),
        (5, "a b", "a b", []),
        (6, "p q r p q r", "p q r p q r", []),
        (6, "p q r", "p q r", []),
        (7, "a b c d e", "", [(0, 5)]),
        (7, "a b c d e", "", [(0, 5)]),
        (8, "d y c", "", [(0, 3)]),
        (None, "a b c k l m", "a b c k l m", []),
        (9, "k l m", "k l m", []),
        (10, None, None, []),
        (11, "", "", []),
    ]
    df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "n_words"
    )
    deduped_df = remove_repeats(df, window=3)
    assert deduped_df.columns == [*df.columns, "n_removed", "repeats"]
    expected = [
        (
            doc_id,
            expected_text,
            len(words(text)),
            sum(count for _, count in spans),
            spans,
            "mine",
        )
        for doc_id, text, expected_text, spans in cases
    ]
    assert_same_rows(
        deduped_df.select(
            "doc_id", "text", "n_words", "n_removed", "repeats", "row"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 20_000), (6, 5), (13, 2)])
def test_small_blocks_and_subtrees_match_brute_force(spark, window, vocabulary):
    passage = prose(0, 40)
    texts = [
        f"{prose(seed, seed % 70, vocabulary)} {passage * (seed % 3 == 0)}"
        for seed in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "so " * 3000,
        "so " * 20,
        prose(1, 50_000),
        f"{prose(1, 5_000)} end",
    ]
    rows = [(i * 7919 % 140 - 70, text) for i, text in enumerate(texts)]
    deduped_df = remove_repeats(
        documents(spark, rows), window, block_bytes=4000, subtree_leaves=500
    )
    expected = zip(
        [doc_id for doc_id, _ in rows], reference_substring_dedup(rows, window)
    )
    assert_same_rows(
        [(row.doc_id, words(row.text)) for row in deduped_df.collect()], expected
    )


def test_skewed_prefix_is_split_across_subtrees(spark):
    hashes = np.random.default_rng(0).integers(10, 1 << 60, 6000, np.uint64)
    hashes[0::3], hashes[1::3] = 1, 2
    starts = np.arange(len(hashes) - 4)
    keys = prefix_keys(hashes, starts, 5).astype(np.int64).tolist()
    samples_df = create_local_dataframe(
        spark,
        [(prefixes, b"") for prefixes in keys],
        "prefixes array<long>, words binary",
    )
    partitioner = SuffixPartitioner.measure(samples_df, 200, 5)
    assert len(partitioner.crowded) == 3
    assert np.bincount(partitioner.subtree_of(hashes, starts)).max() < 300


def test_keeps_earliest_document_when_batches_arrive_out_of_order(monkeypatch):
    monkeypatch.setattr("carelake.llm.suffix_trees._PARCEL_BYTES", 1)
    batches = [
        pack_messages(
            pa.table([[b"a b"], [id_], [0], [id_], [0]], schema=LEAVES_SCHEMA),
            np.zeros(1),
        )
        for id_ in (5, 9, 3, 1)
    ]
    repeat_starts = [
        unpack_messages(batch, REPEATS_SCHEMA)["start"].to_pylist()
        for batch in find_subtree_repeats(iter(batches))
    ]
    assert repeat_starts == [[], [9], [5], [3]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_sample_corpus_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    sql = load_sql("carelake.llm", "repeated_passages")
    assert (
        assert_matches_sql(repeated_passages(spark, data_dir), connect(data_dir), sql)
        > 0
    )

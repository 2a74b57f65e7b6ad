from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from carelake.llm.corpus import read_table, tokenizer_file
from carelake.llm.queries import BYTE_VOCABULARY
from carelake.operators.frames import create_local_dataframe
from carelake.session import materialize
from tests.llm.support import documents, prose, with_conflicting_columns, words
from tests.support import assert_same_rows

PASSAGE = prose(1000, 60)

# Synthetic documents: clean and low-quality text, an exact and a near duplicate, a shared passage, and edge cases.
TEXTS = {
    **{doc_id: prose(doc_id, 120) for doc_id in range(30)},
    **{
        doc_id: prose(doc_id, 120).upper().replace(" ", "!! ")
        for doc_id in range(30, 40)
    },
    50: prose(1, 120),
    51: f"{prose(2, 120)} w1",
    60: f"{prose(60, 120)}\n{PASSAGE}",
    61: f"{PASSAGE}\n{prose(61, 120)}",
    62: PASSAGE,
    70: prose(70, 20_000),
    None: prose(80, 120),
}


def write_corpus(spark, folder, rows, labels) -> str:
    document_rows = [
        (doc_id, text, None, source, text and len(text) or 0)
        for doc_id, text, source in rows
    ]
    df = with_conflicting_columns(
        documents(spark, document_rows, ", lang string, source string, n_chars long"),
        "n_words",
    )
    df.write.parquet(f"{folder}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def collect_stage_results(spark, folder: str) -> list[list]:
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs[1:]]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list[list]:
    rows = [
        (doc_id, text, "long" if doc_id == 70 else None)
        for doc_id, text in [*TEXTS.items(), (3, TEXTS[3])]
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(40)]
    return collect_stage_results(
        spark, write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)
    )


def test_filters_low_quality_documents_then_deduplicates(results):
    high_quality_ids = set(TEXTS) - set(range(30, 40))
    assert Counter(row.doc_id for row in results[0]) == Counter([*high_quality_ids, 3])
    assert_same_rows(
        [row[:2] for row in results[1]],
        [(doc_id, TEXTS[doc_id]) for doc_id in high_quality_ids - {50, 51}],
    )


def test_repeated_passage_is_kept_only_in_first_document(results):
    expected = {row.doc_id: row.text for row in results[1] if row.doc_id != 62} | {
        61: prose(61, 120)
    }
    assert {row.doc_id: row.text for row in results[2]} == expected
    assert all(
        row.n_chars == len(row.text) and row.n_words == "mine"
        for row in results[2] + results[3]
    )


def test_mixing_upsamples_small_source_and_downsamples_large_source(results):
    before, after = (
        Counter(row.source for row in rows for _ in words(row.text))
        for rows in results[2:4]
    )
    assert after.total() == before.total() and after[None] == 3 * before[None]


def test_every_mixed_row_is_encoded(results):
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_VOCABULARY)))
    encoded = [
        (row.doc_id, tokenizer.encode(row.text).ids, row.text.encode())
        for row in results[3]
    ]
    expected = [
        (doc_id, len(ids), ids, hashlib.sha256(text).hexdigest())
        for doc_id, ids, text in encoded
    ]
    assert_same_rows(results[4], expected)


def test_unlabeled_corpus_retains_null_and_empty_texts_until_mixing(spark, tmp_path):
    rows = [(1, None, None), (2, "", "a"), (None, None, None), (3, "word", "a")]
    results = collect_stage_results(spark, write_corpus(spark, tmp_path, rows, []))
    assert [len(rows) for rows in results] == [4, 4, 4, 1, 1]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus_pipeline.main(
        [write_corpus(spark, tmp_path, [], []), str(tmp_path / "encoded")]
    )
    assert spark.read.parquet(str(tmp_path / "encoded")).collect() == []

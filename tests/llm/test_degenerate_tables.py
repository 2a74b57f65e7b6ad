"""Tests for every query on degenerate tables: all nulls, invalid UTF-8 or unusual column types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carelake.llm import bpe, queries
from carelake.llm.corpus import tokenizer_file
from carelake.llm.mixing import plan_mix
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.repeats import remove_repeats
from carelake.llm.sharding import assign_shards, document_size
from carelake.llm.vocabulary import Vocabulary
from carelake.operators.frames import create_local_dataframe
from carelake.session import map_concurrently
from tests.llm.support import documents

PER_DOCUMENT_QUERIES = (
    queries.bpe_round_trip,
    queries.token_counts,
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.balanced_shards,
    queries.repeated_passages,
    queries.source_mix,
)


@pytest.mark.parametrize(
    "rows",
    [
        pytest.param([(None, None)] * 3, id="nulls"),
        # These texts are intentionally invalid UTF-8.
        pytest.param(
            [(1, b"caf\xe9 " * 20), (2, b"caf\xe9 " * 20), (3, b"\xff")], id="not UTF-8"
        ),
    ],
)
def test_queries_return_a_result_for_every_row(spark, tmp_path, rows):
    documents = create_local_dataframe(spark, rows, "doc_id int, text binary")
    documents = documents.withColumns(
        {"text": F.col("text").cast("string"), "source": F.lit(None).cast("string")}
    )
    tables = {
        "documents": documents,
        "labels": documents.select("doc_id", (F.col("doc_id") % 2).alias("quality")),
        "embeddings": create_local_dataframe(
            spark, [(None, None), (0, None)], "vec_id int, embedding array<double>"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    other_queries = (queries.training_order, queries.nearest_vectors)
    results = map_concurrently(
        spark,
        lambda query: query(spark, str(tmp_path)).collect(),
        PER_DOCUMENT_QUERIES + other_queries,
    )
    *per_document, sequences, neighbors = results
    assert [len(result) for result in per_document] == [3] * len(PER_DOCUMENT_QUERIES)
    assert sum(len(sequence.doc_ids) for sequence in sequences) == 3 and neighbors == []


def test_extra_columns_of_any_type_pass_through(spark):
    input_df = documents(spark, [(1, "a")]).selectExpr(
        "*",
        "'web' AS source",
        "timestamp'2025-03-09 03:30:00' AS fetched",
        "timestamp_ntz'2025-03-09' AS written",
        "map('k', array(1.50)) AS tags",
        "named_struct('day', date'2025-01-01') AS meta",
        "NULL AS nothing",
    )
    vocabulary = Vocabulary.load(tokenizer_file(queries.BYTE_VOCABULARY))
    operators = [
        remove_repeats,
        drop_near_duplicates,
        lambda df: plan_mix(df, {"web": 1}).documents(),
        lambda df: assign_shards(df, 2, document_size(), F.col("doc_id")),
        lambda df: bpe.decode(df.withColumn("token_ids", F.lit([64])), vocabulary),
    ]
    results = map_concurrently(
        spark,
        lambda operator: operator(input_df).select(input_df.columns).collect(),
        operators,
    )
    assert results == [input_df.collect()] * len(operators)

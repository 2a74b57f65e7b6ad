from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from carelake.llm.queries import nearest_vectors
from carelake.llm.search import quantize, top_k
from carelake.operators.frames import create_local_dataframe
from carelake.sql import load_sql
from tests.llm.support import get_query_plan, with_conflicting_columns
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted_rows,
    sample_dir,
)


def create_vectors_df(spark, rows):
    return create_local_dataframe(spark, rows, "vec_id long, vector array<long>")


@pytest.mark.parametrize("density", [0.05, 1.0])
def test_top_k_across_blocks_and_segments_matches_matrix_product(
    spark, capsys, density
):
    rng = np.random.default_rng(0)
    matrix = rng.integers(-2, 3, (300, 20)) * (rng.random((300, 20)) < density)
    matrix[200:] = matrix[0]
    df = create_vectors_df(spark, enumerate(matrix.tolist()))
    expected = [
        (query_id, rank, neighbor_id, -neg_score)
        for query_id, scores in enumerate((matrix[:90] @ matrix.T).tolist())
        for rank, (neg_score, neighbor_id) in enumerate(
            sorted((-score, i) for i, score in enumerate(scores) if i != query_id)[:7],
            1,
        )
    ]
    result_df = top_k(df.filter("vec_id < 90"), df, 7, segment_components=800)
    assert "Join" not in get_query_plan(result_df, capsys)
    assert_same_rows(result_df.collect(), expected)


def test_top_k_handles_edge_case_rows(spark):
    large = 2**30 + 1
    queries_df = create_vectors_df(
        spark,
        [
            (1, [1, 1]),
            (1, [1, 1]),
            (1, [2, 0]),
            (None, [1]),
            (8, None),
            (9, [0, 0, large]),
        ],
    )
    candidates_df = create_vectors_df(
        spark,
        [
            (1, [9, 9]),
            (2, [3]),
            (2, [3]),
            (3, []),
            (4, [-1, 0, large]),
            (5, [7, None]),
            (6, None),
            (None, [9, 9]),
        ],
    )
    assert collect_sorted_rows(
        top_k(queries_df, with_conflicting_columns(candidates_df, "copies", "score"), 4)
    ) == [
        (1, 1, 2, 3),
        (1, 2, 2, 3),
        (1, 3, 3, 0),
        (1, 4, 4, -1),
        (9, 1, 4, large * large),
        (9, 2, 1, 0),
        (9, 3, 2, 0),
        (9, 4, 2, 0),
    ]


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_local_dataframe(
        spark,
        [([0.5, -0.0001, float("nan"), float("-inf"), None],)],
        "embedding array<float>",
    )
    assert df.select(quantize(F.col("embedding"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
    ]


def test_score_overflow_raises(spark):
    df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(PythonException, match="fit a long"):
        top_k(df, df).collect()


def test_returns_no_rows_without_queries_or_other_candidates(spark):
    single_df = create_vectors_df(spark, [(1, [1])])
    empty_df = create_vectors_df(spark, [])
    assert (
        top_k(single_df, empty_df).collect()
        == top_k(empty_df, single_df).collect()
        == top_k(single_df, single_df).collect()
        == []
    )


def test_sample_embeddings_match_reference_sql(spark):
    data_dir = sample_dir("sf0.1")
    sql = load_sql("carelake.llm", "nearest_vectors")
    assert (
        assert_matches_sql(nearest_vectors(spark, data_dir), connect(data_dir), sql) > 0
    )

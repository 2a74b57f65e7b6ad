"""Exact top-k inner product search with term-at-a-time scoring.

Candidates are hash-partitioned into segments and queries into blocks, both of bounded size. Each task scores one
block against one segment. It builds an inverted index of the segment with one posting list per term (non-zero
component), then scatter-adds the weighted postings into the dense score array of every query containing the term.
Each task selects its local top k per query, and Spark merges the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.arrays import run_start_mask
from carelake.llm.corpus import configure_python_workers
from carelake.session import materialize

SEGMENT_COMPONENTS = 1 << 20
SCORE_CELLS = 1 << 18

_NO_SCORE = np.iinfo(np.int64).min
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x) as a long. Null and non-finite components become null."""

    def quantize_component(value: Column) -> Column:
        return F.when(
            F.abs(value) < float("inf"), F.floor(value.cast("double") * scale)
        )

    return F.transform(vector, quantize_component)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    segment_components: int = SEGMENT_COMPONENTS,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, one-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by lowest id, and
    a candidate with the query's own id is skipped. Rows with a null id, vector or component are dropped. Shorter
    vectors are treated as zero-padded. Duplicate candidates are returned once per occurrence, while queries are
    deduplicated by id, keeping the minimum vector. The result is empty if either input is empty. Raises an error if
    the vectors are large enough that a score could overflow a long.
    """
    configure_python_workers(queries.sparkSession)
    unique_queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    unique_candidates = materialize(
        _filter_valid_vectors(candidates)
        .groupBy("vec_id", "vector")
        .agg(F.count("*").alias("copies"))
    )
    num_blocks, num_segments = (
        _parts(df, segment_components) for df in (unique_queries, unique_candidates)
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        num_partitions: int,
        replica_col: str,
        num_replicas: int,
    ):
        partition_id = F.pmod(
            F.xxhash64("vec_id", "vector"), F.lit(num_partitions)
        ).cast("int")
        replica_id = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        return df.select(
            "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
        ).groupBy("block", "segment")

    cogrouped = partition_and_replicate(
        unique_queries, "block", num_blocks, "segment", num_segments
    ).cogroup(
        partition_and_replicate(
            unique_candidates, "segment", num_segments, "block", num_blocks
        )
    )
    hits = cogrouped.applyInArrow(
        lambda block, segment: pa.Table.from_batches(
            _search_segment(block, segment, k), _HITS_SCHEMA
        ),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )


def _parts(df: DataFrame, components_per_partition: int) -> int:
    return ceil(
        (df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1) / components_per_partition
    )


def _build_postings(
    vectors: pa.ChunkedArray,
) -> tuple[dict[int, tuple[np.ndarray, np.ndarray]], float]:
    """Return an inverted index of term to (row indices, weights), and the maximum L2 norm of the vectors."""
    vectors = vectors.combine_chunks()
    weights, rows = (
        pc.list_flatten(vectors).to_numpy(),
        pc.list_parent_indices(vectors).to_numpy(),
    )
    max_norm = np.sqrt(np.bincount(rows, weights.astype(float) ** 2).max(initial=0))
    terms = np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(vectors)))[rows]
    order = np.flatnonzero(weights)
    order = order[np.argsort(terms[order], kind="stable")]
    terms, rows, weights = terms[order], rows[order], weights[order]
    bounds = np.append(np.flatnonzero(run_start_mask(terms)), len(terms))
    return {
        int(terms[start]): (rows[start:stop], weights[start:stop])
        for start, stop in pairwise(bounds)
    }, max_norm


def _search_segment(
    block: pa.Table, segment: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(segment):
        return
    segment = segment.sort_by("vec_id")
    ids = segment["vec_id"].to_numpy()
    counts = np.minimum(segment["copies"].to_numpy(), k)
    index, max_candidate_norm = _build_postings(segment["vector"])
    for term, (rows, weights) in index.items():
        # A posting list that covers much of the segment is faster to accumulate as a dense array.
        if 8 * len(rows) > len(ids):
            index[term] = None, np.zeros(len(ids), np.int64)
            index[term][1][rows] = weights

    batch_size = max(SCORE_CELLS // len(ids), 1)
    for start in range(0, len(block), batch_size):
        queries = block.take(np.arange(start, min(start + batch_size, len(block))))
        query_postings, max_query_norm = _build_postings(queries["vector"])
        if max_candidate_norm * max_query_norm >= 2.0**63:
            raise OverflowError(
                "Inner products of these vectors might not fit a long; quantize them more coarsely"
            )
        scores = np.zeros((len(queries), len(ids)), np.int64)
        for term in query_postings.keys() & index.keys():
            (query_rows, query_weights), (rows, weights) = (
                query_postings[term],
                index[term],
            )
            scores[
                query_rows if rows is None else np.ix_(query_rows, rows)
            ] += np.outer(query_weights, weights)
        for query_id, query_scores in zip(queries["vec_id"].to_numpy(), scores):
            query_scores[ids == query_id] = _NO_SCORE
            top_indices = _top_k_indices(query_scores, k)
            top_indices = np.repeat(top_indices, counts[top_indices])[:k]
            yield pa.record_batch(
                [
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    query_scores[top_indices],
                ],
                schema=_HITS_SCHEMA,
            )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, breaking ties by lowest index."""
    kth = max(len(scores) - k, 0)
    indices = np.flatnonzero(
        scores >= max(np.partition(scores, kth)[kth], _NO_SCORE + 1)
    )
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]

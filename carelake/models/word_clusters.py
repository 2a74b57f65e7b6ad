"""Distributed spectral clustering of a weighted word graph, with one row per word.

The graph is regularised, which keeps rare boilerplate phrases from forming clusters (Qin and Rohe, "Regularized
Spectral Clustering under the Degree-Corrected Stochastic Blockmodel", 2013). Its leading eigenvectors are computed by
subspace iteration, so only matrices with a few dozen rows and columns are collected to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.session import materialize

_ITERATIONS = 3
_STEPS_PER_ITERATION = 3
_REFINEMENTS = 10

# A word is left unclustered if its embedding's squared norm is below this fraction of a typical member's.
_MIN_MEMBERSHIP = 0.01


def cluster_words(edges: DataFrame, k: int) -> DataFrame:
    """Assign each `term` to one of at most `k` clusters, given symmetric edges (`term`, `other`, `weight`)."""
    degrees = materialize(edges.groupBy("term").agg(F.sum("weight").alias("degree")))
    mean_degree, total_degree = degrees.agg(F.avg("degree"), F.sum("degree")).first()
    if total_degree is None:
        return degrees.select("term", F.lit(0).alias("cluster"))
    scales = degrees.select(
        "term", F.sqrt(F.col("degree") + mean_degree).alias("scale")
    )
    with_scales = edges.join(scales, "term").join(
        scales.toDF("other", "other_scale"), "other"
    )
    graph = materialize(
        with_scales.selectExpr(
            "term", "other", "weight / scale / other_scale AS weight"
        )
    )

    expected_squared_norm = (
        F.col("degree")
        / total_degree
        * F.col("degree")
        / (F.col("degree") + mean_degree)
    )
    embeddings = _compute_eigenvectors(graph, degrees.select("term"), k).join(
        degrees, "term"
    )
    embeddings = materialize(
        embeddings.filter(
            _squared_norm(F.col("vector")) > _MIN_MEMBERSHIP * expected_squared_norm
        )
    )
    return embeddings.select(
        "term", _nearest_centroid(_fit_centroids(embeddings)).alias("cluster")
    )


def _compute_eigenvectors(graph: DataFrame, terms: DataFrame, k: int) -> DataFrame:
    """Return each term's `vector` of components in the `k` eigenvectors with the largest eigenvalues."""
    # Oversampling speeds up convergence, and self-loops shift the spectrum so that positive eigenvalues dominate.
    shifted_graph = graph.union(terms.select("term", "term", F.lit(0.3)))
    random_vector = F.transform(
        F.sequence(F.lit(1), F.lit(3 * k)),
        lambda index: F.xxhash64(index, "term") / 2.0**63,
    )
    basis = terms.withColumn("vector", random_vector)
    for _ in range(_ITERATIONS):
        for _ in range(_STEPS_PER_ITERATION):
            basis = _multiply_by_adjacency(shifted_graph, basis, 3 * k)
        basis = materialize(basis)
        eigenvalues, eigenvectors = np.linalg.eigh(
            _sum_outer_products(basis.withColumn("image", F.col("vector")), 3 * k)
        )
        norms = np.sqrt(
            np.where(eigenvalues > 1e-13 * eigenvalues[-1], eigenvalues, np.inf)
        )
        basis = basis.withColumn("vector", _multiply_by_matrix(eigenvectors / norms))
    images = _multiply_by_adjacency(shifted_graph, basis, 3 * k).toDF("term", "image")
    eigenvectors = np.linalg.eigh(
        _sum_outer_products(basis.join(images, "term"), 3 * k)
    ).eigenvectors
    return basis.withColumn("vector", _multiply_by_matrix(eigenvectors[:, -k:]))


def _fit_centroids(embeddings: DataFrame) -> np.ndarray:
    """Fit spherical k-means. Initial centroids are chosen by largest orthogonal residual, so no seed is needed."""
    centroids = []
    projector = np.eye(len(embeddings.first().vector))
    for _ in range(len(projector)):
        squared_residual, vector = embeddings.agg(
            F.max(F.struct(_squared_norm(_multiply_by_matrix(projector)), "vector"))
        ).first()[0]
        if squared_residual < 1e-18:
            break
        centroids.append(vector)
        projector -= np.outer(vector @ projector, vector @ projector) / squared_residual
    for _ in range(_REFINEMENTS):
        sums = (
            embeddings.groupBy(_nearest_centroid(np.array(centroids)))
            .agg(_weighted_vector_sum("vector", "1", len(projector)))
            .collect()
        )
        previous = centroids
        centroids = [total for _, total in sorted(sums)]
        if len(previous) == len(centroids) and np.allclose(previous, centroids):
            break
    return np.array(centroids)


def _multiply_by_adjacency(graph: DataFrame, vectors: DataFrame, dim: int) -> DataFrame:
    neighbors = graph.join(vectors.withColumnRenamed("term", "other"), "other")
    return neighbors.groupBy("term").agg(
        _weighted_vector_sum("vector", "weight", dim).alias("vector")
    )


def _sum_outer_products(df: DataFrame, dim: int) -> np.ndarray:
    """Sum the outer products of each row's `vector` and `image`."""
    entries = df.select("image", F.posexplode("vector").alias("index", "entry"))
    sums = (
        entries.groupBy("index")
        .agg(_weighted_vector_sum("image", "entry", dim))
        .collect()
    )
    return np.array([total for _, total in sorted(sums)])


def _weighted_vector_sum(vector_column: str, weight_expr: str, dim: int) -> Column:
    return F.expr(
        f"array({', '.join(f'sum({vector_column}[{index}] * {weight_expr})' for index in range(dim))})"
    )


def _multiply_by_matrix(matrix: np.ndarray) -> Column:
    """Right-multiply the `vector` column by `matrix`."""
    columns = F.from_json(F.lit(str(matrix.T.tolist())), "array<array<double>>")
    return F.transform(
        columns,
        lambda column: _array_sum(F.zip_with("vector", column, lambda x, y: x * y)),
    )


def _squared_norm(vector: Column) -> Column:
    return _array_sum(F.transform(vector, lambda x: x * x))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: np.ndarray) -> Column:
    similarities = _multiply_by_matrix(centroids.T / np.linalg.norm(centroids, axis=1))
    return F.array_max(
        F.transform(
            similarities, lambda score, index: F.struct(score, index.alias("index"))
        )
    )["index"]

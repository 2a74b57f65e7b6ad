"""MinHash signatures and near-duplicate candidate generation with an LSH forest.

Each tree encodes a document as a label of MinHash values and is stored as a sorted list of labels. A document's
candidates are the neighbours that share the longest prefix with it. The required prefix length adapts to each
region: only the root in sparse regions, longer in dense ones (Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning
Indexes for Similarity Search", 2005).

Two sets with Jaccard similarity s share a root in at least one tree with probability 1 - (1 - s^4)^32. At 0.8, one
pair in twenty million is missed. Two documents made up mostly of content common to their whole cluster have no
distinguishing prefix to match on, so each dense region's representative is also a candidate for all its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import flatten_strings, ngram_hashes, run_start_mask, mix64
from carelake.llm.blocks import rebatch, text_bytes, weightless
from carelake.llm.graphs import find_local_components
from carelake.llm.shingles import shingle_sets
from carelake.llm.storage import shuffle_partitions

NUM_TREES = 32
ROOT_DEPTH = 4
PATH_DEPTH = 8
REGION_ROWS = 8

# Discard neighbours whose one-bit sketch estimate is more than this far below the threshold (six standard errors).
SKETCH_MARGIN = 0.2

_DEPTH = ROOT_DEPTH + PATH_DEPTH
_NUM_HASHES = NUM_TREES * _DEPTH
_FACTORS, _TERMS = (
    mix64(np.arange(2 * _NUM_HASHES)).astype(np.uint32).reshape(2, -1) | 1
)

# A region split across tasks or batches loses candidates in that tree, so both are kept large to make splits rare.
_MIN_ROWS_PER_TASK = 20_000
_SLICE_ROWS = 200_000
_SLICE_BYTES = 2 << 20
_SLICE_SHINGLES = 256


def compute_signatures(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's `doc_id`, `text_hash`, sizes, shingle set `digest`, tree labels and one-bit `sketch`.

    A label consists of a root (the hash of its first MinHash values) and a path (one byte per remaining value).
    """
    return texts.mapInArrow(
        lambda batches: (
            _compute_signature_batch(batch, shingle_words)
            for batch in rebatch(batches, _SLICE_BYTES, _signature_cost)
        ),
        "doc_id long, text_hash long, n_bytes int, n_shingles long, digest binary, roots array<long>, "
        "paths array<long>, sketch binary",
    )


def find_candidate_edges(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return edges (`node`, `parent`) that connect all candidates among the distinct shingle sets.

    Each set is identified by its minimum `serial`. A node's `depth`, summed over its rows, is highest at the centre
    of a dense cluster. The trees are range-partitioned evenly, so even a very large region is spread across tasks.
    """
    signature_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "roots", "paths", "sketch")
    )
    distinct_sets = signatures.groupBy("digest").agg(
        F.min("serial").alias("node"), *signature_aggs
    )
    label = F.inline(F.arrays_zip("roots", "paths")).alias("root", "path")
    sort_keys = ["root", "path", "n_shingles", "node"]
    num_partitions = min(
        signatures.count() * NUM_TREES // _MIN_ROWS_PER_TASK + 1,
        shuffle_partitions(signatures),
    )
    forest = distinct_sets.select(
        "node", "n_shingles", "sketch", label
    ).repartitionByRange(num_partitions, *sort_keys)
    return (
        forest.sortWithinPartitions(*sort_keys)
        .drop("n_shingles")
        .mapInArrow(
            lambda batches: (
                _build_neighbour_edges(batch, threshold)
                for batch in rebatch(batches, _SLICE_ROWS, weightless)
            ),
            "node long, parent long, depth long",
        )
    )


def _signature_cost(batch: pa.RecordBatch) -> np.ndarray:
    return text_bytes(batch) + _NUM_HASHES


def _compute_signature_batch(batch: pa.Table, shingle_words: int) -> pa.RecordBatch:
    doc_shingles = list(shingle_sets(batch["text"], shingle_words))
    minhashes = np.full(
        (len(doc_shingles), _NUM_HASHES), np.iinfo(np.uint32).max, np.uint32
    )
    for doc_minhashes, shingles in zip(minhashes, doc_shingles):
        for start in range(0, len(shingles), _SLICE_SHINGLES):
            permuted = (
                shingles[start : start + _SLICE_SHINGLES, None].astype(np.uint32)
                * _FACTORS
            )
            permuted += _TERMS
            np.minimum(doc_minhashes, permuted.min(axis=0), out=doc_minhashes)
    hashes = mix64(minhashes + (np.arange(_NUM_HASHES) << 32))
    roots = ngram_hashes(hashes.ravel(), ROOT_DEPTH)[::_DEPTH].astype(np.int64)
    paths = (
        np.ascontiguousarray(hashes.reshape(-1, _DEPTH)[:, ROOT_DEPTH:], np.uint8)
        .view(">i8")
        .astype(np.int64)
    )
    offsets = np.arange(len(doc_shingles) + 1) * NUM_TREES
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].combine_chunks(),
            "text_hash": batch["text_hash"].combine_chunks(),
            "n_bytes": text_bytes(batch).astype(np.int32),
            "n_shingles": [len(shingles) for shingles in doc_shingles],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles],
            "roots": pa.ListArray.from_arrays(offsets, roots),
            "paths": pa.ListArray.from_arrays(offsets, paths.ravel()),
            "sketch": [bits.tobytes() for bits in np.packbits(hashes >> 63, axis=1)],
        }
    )


def common_prefix_lengths(roots: np.ndarray, paths: np.ndarray) -> np.ndarray:
    """Return the common prefix length of adjacent labels: 0 if the roots differ, else 1 plus the shared path bytes."""
    differences = (paths[1:] ^ paths[:-1]).astype(np.uint64)
    shared_bytes = sum(
        differences >> shift == 0 for shift in range(0, 8 * PATH_DEPTH, 8)
    )
    return np.where(roots[1:] == roots[:-1], 1 + shared_bytes, 0).astype(np.int8)


def region_depths(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix that each label shares with `REGION_ROWS` others, or 0 if none."""
    window_minima = sliding_window_view(
        np.pad(prefix_lengths, REGION_ROWS), REGION_ROWS
    ).min(axis=1)
    return sliding_window_view(window_minima, REGION_ROWS + 1).max(axis=1)


def _build_neighbour_edges(batch: pa.Table, threshold: float) -> pa.RecordBatch:
    ids = batch["node"].to_numpy()
    roots = batch["root"].to_numpy()
    sketches = flatten_strings(batch["sketch"])[0].view(np.uint64).reshape(len(ids), -1)
    prefix_lengths = common_prefix_lengths(roots, batch["path"].to_numpy())
    depths = region_depths(prefix_lengths)

    def filter_similar_pairs(
        left: np.ndarray, right: np.ndarray, margin: float
    ) -> np.ndarray:
        estimates = (
            1 - 2 * _hamming_distances(sketches[left], sketches[right]) / _NUM_HASHES
        )
        return np.stack([left, right])[:, estimates >= threshold - margin]

    pairs = [
        filter_similar_pairs(*neighbours, SKETCH_MARGIN)
        for neighbours in _find_neighbour_pairs(prefix_lengths, depths)
    ]
    # Halve the margin: the full one would pull entire dense regions into a neighbourhood via their representative.
    pairs.append(
        filter_similar_pairs(
            *_pair_with_representatives(roots, sketches, depths), SKETCH_MARGIN / 2
        )
    )
    nodes, parents = find_local_components(*ids[np.concatenate(pairs, axis=1)])
    has_edge = np.isin(ids, nodes)
    total_depths = np.bincount(
        np.searchsorted(nodes, ids[has_edge]), depths[has_edge], len(nodes)
    )
    return pa.record_batch(
        {"node": nodes, "parent": parents, "depth": total_depths.astype(np.int64)}
    )


def _find_neighbour_pairs(
    prefix_lengths: np.ndarray, depths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of nearby rows whose common prefix is at least as long as either row's region depth."""
    shared_lengths = prefix_lengths
    for distance in range(1, REGION_ROWS + 1):
        left_indexes = np.flatnonzero(
            shared_lengths >= np.minimum(depths[:-distance], depths[distance:]).clip(1)
        )
        yield left_indexes, left_indexes + distance
        shared_lengths = np.minimum(shared_lengths[:-1], prefix_lengths[distance:])


def _pair_with_representatives(
    roots: np.ndarray, sketches: np.ndarray, depths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row under a dense root with that root's representative, the row closest to the majority sketch."""
    dense_rows = np.flatnonzero(depths)
    representatives = np.empty_like(dense_rows)
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(roots[dense_rows])), len(dense_rows)]
    ):
        region_sketches = sketches[dense_rows[start:stop]]
        sampled_bits = np.unpackbits(
            region_sketches[:: len(region_sketches) // 256 + 1].view(np.uint8), axis=1
        )
        majority_sketch = np.packbits(sampled_bits.mean(axis=0) > 0.5).view(np.uint64)
        representatives[start:stop] = dense_rows[
            start + _hamming_distances(region_sketches, majority_sketch).argmin()
        ]
    return dense_rows, representatives


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=1)

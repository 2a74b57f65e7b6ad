"""Near-duplicate detection: generate candidates with an LSH forest, then verify them on full shingle sets.

Among thousands of similar documents, a document's nearest neighbours in the forest may not be its true matches.
Candidates therefore only define a neighbourhood, within which all matches are found by exact Jaccard similarity.
Each task handles a partition of bounded size and returns one edge per document rather than all matching pairs.

When a neighbourhood spans several partitions, its most central document (the hub) is replicated to all of them,
which connects a large cluster of near-duplicates in linear time. Documents left unconnected to the hub (flagged
`stray`) are compared with all other partitions, unless they have too many unique shingles to match anything.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import run_start_mask
from carelake.llm.blocks import rebatch
from carelake.llm.corpus import (
    doc_id,
    configure_python_workers,
    unwrap_rows,
    sanitized_text,
    wrap_row,
)
from carelake.llm.graphs import find_connected_components, find_component_roots
from carelake.llm.lsh_forest import find_candidate_edges, compute_signatures
from carelake.llm.ordering import store_with_row_ids
from carelake.llm.shingles import shingle_sets
from carelake.llm.storage import materialize_lookup
from carelake.session import materialize

PART_BYTES = 4 << 20
MIN_SIMILARITY_PERCENT = 70

# Fixed overhead added to each document's size in bytes, which limits a partition to about a thousand documents.
_DOCUMENT_BYTES = 4096
_MATRIX_CELLS = 1 << 21


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept` for every row.

    Two documents match if the Jaccard similarity of their full-text shingle sets is at least `percent`. A text that
    is null or has no words has an empty set and matches nothing. Rows that share an id are treated as one document
    with all their matches, and each gets an output row. A row with a null id matches nothing, has no component and
    is kept. Other columns are ignored, and empty input produces empty output.
    """
    if not MIN_SIMILARITY_PERCENT <= percent <= 100:
        raise ValueError(
            f"The forest is sized for similarities from {MIN_SIMILARITY_PERCENT} to 100 percent"
        )
    configure_python_workers(documents.sparkSession)
    texts = documents.select(
        doc_id(), sanitized_text().alias("text"), F.xxhash64("text").alias("text_hash")
    )
    signatures = store_with_row_ids(compute_signatures(texts, shingle_words))
    valid_signatures = signatures.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )

    members = _build_neighbourhoods(
        valid_signatures,
        materialize(find_candidate_edges(valid_signatures, percent / 100)),
        part_bytes,
    )
    member_texts = materialize(texts.join(members, ["doc_id", "text_hash"]).distinct())
    edges = (
        _ExactJaccardMatcher(shingle_words, percent, part_bytes)
        .among(member_texts)
        .union(_link_identical_sets(valid_signatures))
    )

    roots = materialize_lookup(
        find_connected_components(edges).withColumnRenamed("node", "doc_id")
    )
    return signatures.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each component, breaking ties by minimum text. Columns are unchanged."""
    id_counts = (
        find_near_duplicates(documents, shingle_words, percent)
        .groupBy("doc_id", "kept")
        .count()
    )
    affected_ids = materialize_lookup(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    wrapped = documents.select(
        wrap_row(documents), doc_id(), sanitized_text().alias("text")
    )
    deduplicated = wrapped.join(affected_ids, "doc_id", "left_anti").select("row")
    duplicate_ids = affected_ids.filter("kept")
    if not duplicate_ids.isEmpty():
        deduplicated = deduplicated.union(
            wrapped.join(duplicate_ids, "doc_id")
            .groupBy("doc_id")
            .agg(F.min_by("row", "text"))
            .drop("doc_id")
        )
    return unwrap_rows(deduplicated)


def _link_identical_sets(signatures: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to their minimum id, since the forest indexes each set only once."""
    id_ranges = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("parent"), F.max("doc_id").alias("last")
    )
    duplicate_sets = materialize_lookup(
        id_ranges.filter(F.col("parent") < F.col("last"))
    )
    return signatures.join(duplicate_sets, "digest").select(
        F.col("doc_id").alias("node"), "parent"
    )


def _build_neighbourhoods(
    signatures: DataFrame, candidates: DataFrame, part_bytes: int
) -> DataFrame:
    """Return each row (`node`) that has candidates, with its `weight` and its neighbourhood's `root` and statistics."""
    depths = candidates.groupBy("node").agg(F.sum("depth").alias("depth"))
    weight = (F.col("n_bytes").cast("long") + _DOCUMENT_BYTES).alias("weight")
    nodes = signatures.select(
        F.col("serial").alias("node"), "doc_id", "text_hash", "n_shingles", weight
    )
    members = depths.join(nodes, "node").join(
        find_connected_components(candidates), "node", "left"
    )
    members = materialize(members.withColumn("root", F.coalesce("root", "node")))
    neighbourhood_stats = members.groupBy("root").agg(
        _count_parts(part_bytes).alias("parts"),
        F.max_by("node", F.struct("depth", "node")).alias("hub"),
        F.min("n_shingles").alias("smallest"),
    )
    return materialize_lookup(
        members.drop("depth").join(materialize_lookup(neighbourhood_stats), "root")
    )


def _count_parts(part_bytes: int) -> Column:
    """Return an aggregate for a group's partition count, capped at one per two documents regardless of their size."""
    return F.ceil(F.least(F.sum("weight") / part_bytes, F.count("*") / 2))


def _hashed_part_id(count_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("node"), F.col(count_col)))


def _all_part_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


@dataclass(frozen=True)
class _ExactJaccardMatcher:
    """Finds all matches within each neighbourhood by exact Jaccard similarity of its members' texts."""

    shingle_words: int
    percent: int
    part_bytes: int

    def among(self, members: DataFrame) -> DataFrame:
        """Return edges (`node`, `parent`) between document ids that give the same components as all matching pairs."""
        part_ids = F.when(
            F.col("node") == F.col("hub"), _all_part_ids("parts")
        ).otherwise(_hashed_part_id("parts"))
        local_edges = materialize(self._in_tiles(members, part_ids, F.array(F.lit(0))))
        unmatched = local_edges.filter("stray").select("node")
        edges = (
            local_edges
            if unmatched.isEmpty()
            else local_edges.union(self._across_parts(members, unmatched))
        )
        return edges.select(F.col("doc_id").alias("node"), "parent").filter(
            F.col("node") != F.col("parent")
        )

    def _across_parts(self, members: DataFrame, unmatched: DataFrame) -> DataFrame:
        """Bucket nodes not connected to the hub and compare each bucket with every partition of its neighbourhood."""
        multi_part_members = members.filter(F.col("parts") > 1)
        unmatched = multi_part_members.join(unmatched, "node", "left_semi").join(
            self._unlinkable(multi_part_members), "node", "left_anti"
        )
        unmatched = materialize(unmatched).withColumn("visiting", F.lit(True))
        bucket_counts = unmatched.groupBy("root").agg(
            _count_parts(self.part_bytes).alias("lots")
        )
        combined = unmatched.unionByName(
            multi_part_members.withColumn("visiting", F.lit(False))
        ).join(materialize_lookup(bucket_counts), "root")
        return self._in_tiles(
            combined,
            F.when(F.col("visiting"), _all_part_ids("parts")).otherwise(
                _hashed_part_id("parts")
            ),
            F.when(F.col("visiting"), _hashed_part_id("lots")).otherwise(
                _all_part_ids("lots")
            ),
        )

    def _in_tiles(
        self, members: DataFrame, part_ids: Column, bucket_ids: Column
    ) -> DataFrame:
        tiles = members.withColumn("part", F.explode(part_ids)).withColumn(
            "lot", F.explode(bucket_ids)
        )
        tiles = tiles.select(
            "root", "part", "lot", "parts", "hub", "node", "doc_id", "text"
        )
        return tiles.groupBy("root", "part", "lot").applyInArrow(
            lambda tile: self._link_tile(tile),
            "node long, doc_id long, parent long, stray boolean",
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_shingles = list(shingle_sets(tile["text"], self.shingle_words))
        sizes = np.array([len(shingles) for shingles in doc_shingles])
        adjacency = (100 + self.percent) * _intersection_sizes(
            doc_shingles
        ) >= self.percent * np.add.outer(sizes, sizes)
        roots = find_component_roots(len(tile), np.argwhere(np.triu(adjacency)).T)
        connected_to_hub = np.isin(
            roots, roots[tile["node"].to_numpy() == tile["hub"].to_numpy()]
        )
        return pa.table(
            {
                "node": tile["node"],
                "doc_id": tile["doc_id"],
                "parent": tile["doc_id"].take(roots),
                "stray": ~connected_to_hub & (tile["parts"].to_numpy() > 1),
            }
        )

    def _unlinkable(self, members: DataFrame) -> DataFrame:
        """Return each `node` that would miss the threshold even if one other document had all its shared shingles."""

        def extract_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch(batches, self.part_bytes):
                doc_shingles = [
                    shingles.view(np.int64)
                    for shingles in shingle_sets(batch["text"], self.shingle_words)
                ]
                with_shingles = batch.drop_columns("text").append_column(
                    "shingles", pa.array(doc_shingles, pa.list_(pa.int64()))
                )
                yield from with_shingles.to_batches()

        node_cols = ["node", "smallest", "size"]
        node_shingles = (
            members.withColumnRenamed("n_shingles", "size")
            .select(*node_cols, "text")
            .mapInArrow(
                extract_shingles,
                "node long, smallest long, size long, shingles array<long>",
            )
        )
        by_shingle = node_shingles.select(
            *node_cols, F.explode("shingles").alias("shingle")
        ).groupBy("shingle")
        doc_frequencies = by_shingle.agg(
            F.count("*").alias("holders"),
            *(F.min(name).alias(name) for name in node_cols),
        )
        unique_counts = (
            doc_frequencies.filter(F.col("holders") == 1).groupBy(*node_cols).count()
        )
        max_intersection = F.col("size") - F.col("count")
        min_union = (
            F.col("size") + F.greatest(max_intersection, "smallest") - max_intersection
        )
        return unique_counts.filter(
            100 * max_intersection < self.percent * min_union
        ).select("node")


def _intersection_sizes(doc_shingles: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices. Only off-diagonal entries are valid."""
    shingles = np.concatenate(doc_shingles)
    order = np.argsort(shingles)
    doc_indexes = np.repeat(
        np.arange(len(doc_shingles)), [len(shingle_set) for shingle_set in doc_shingles]
    )[order]
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    doc_indexes = doc_indexes[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(doc_shingles), len(doc_shingles)), np.int64)
    if len(columns):
        width = min(_MATRIX_CELLS // len(doc_shingles), columns[-1]) + 1
        for start, stop in pairwise(
            np.searchsorted(columns, np.arange(0, columns[-1] + width + 1, width))
        ):
            incidence = np.zeros((len(doc_shingles), width), np.float32)
            incidence[doc_indexes[start:stop], columns[start:stop] % width] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections

"""A depth-limited, word-level suffix tree of a corpus, partitioned by prefix into subtrees that each fit in a task.

Suffixes are partitioned by their first word. A hot prefix, one shared by too many suffixes, is extended one word
at a time to spread its suffixes over many subtrees (Mansour, Allam, Skiadopoulos and Kalnis, "ERA:
Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings", 2011). A subtree is represented by
its leaves in sorted order, so the leaves under each internal node are contiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import mix64
from carelake.llm.blocks import pack_messages, parcel_bytes, rebatch, unpack_messages
from carelake.llm.storage import shuffle_partitions

# Cap the broadcast at 32 MB of prefixes and 1 MB of compression dictionary phrases.
MAX_HOT_PREFIXES = 4_000_000
MAX_PHRASES, MAX_PHRASE_BYTES = 8192, 128

# Marks the suffix at `start` in a block as a repeat. If `behind` is non-zero, it is a repeat only if the suffix
# `behind` words earlier is.
REPEATS_SCHEMA = pa.schema({"start": pa.int32(), "behind": pa.int32()})
# A leaf stores a suffix's words up to the tree depth. Leaves with empty `words` are forwarded back to their block.
LEAVES_SCHEMA = pa.schema(
    [
        ("words", pa.large_binary()),
        ("doc_id", pa.int64()),
        ("block", pa.int64()),
        *REPEATS_SCHEMA,
    ]
)

_PARCEL_BYTES = 8 << 20


@dataclass(frozen=True)
class SuffixPartitioner:
    """Maps suffixes to subtrees and holds the leaf compression dictionary (`phrases`). Neither affects the result."""

    crowded: np.ndarray
    subtrees: int
    depth: int
    phrases: bytes

    @classmethod
    def measure(
        cls, samples: DataFrame, samples_per_subtree: int, depth: int
    ) -> SuffixPartitioner:
        """Build a partitioner from evenly sampled suffixes. A prefix is hot if it would fill over half a subtree."""
        prefix_counts = (
            samples.select(F.explode("prefixes").alias("prefix"))
            .groupBy("prefix")
            .count()
        )
        hot_prefixes = prefix_counts.filter(
            2 * F.col("count") > samples_per_subtree
        ).orderBy(F.desc("count"))
        hot_keys = (
            hot_prefixes.limit(MAX_HOT_PREFIXES)
            .toArrow()["prefix"]
            .to_numpy()
            .astype(np.uint64)
        )
        num_subtrees = max(
            ceil(samples.count() / samples_per_subtree), shuffle_partitions(samples)
        )
        phrases = samples.select(
            F.substring("words", 1, MAX_PHRASE_BYTES).alias("words")
        )
        sampled_phrases = (
            phrases.orderBy(F.xxhash64("words")).limit(MAX_PHRASES).collect()
        )
        return cls(
            np.sort(hot_keys),
            num_subtrees,
            depth,
            b" ".join(row.words for row in sampled_phrases),
        )

    def subtree_of(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return each suffix's subtree id by hashing its shortest prefix that is not hot."""
        keys = mix64(word_hashes[starts])
        active_indices = np.arange(len(starts))
        for length in range(1, self.depth if len(self.crowded) else 0):
            nearest_hot_keys = self.crowded.take(
                np.searchsorted(self.crowded, keys[active_indices]), mode="clip"
            )
            active_indices = active_indices[nearest_hot_keys == keys[active_indices]]
            keys[active_indices] = mix64(
                keys[active_indices] ^ word_hashes[starts[active_indices] + length]
            )
        return (keys % self.subtrees).astype(np.int64)


def prefix_keys(word_hashes: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the hash keys of each suffix's prefixes of 1 to `depth` words."""
    keys = [mix64(word_hashes[starts])]
    for length in range(1, depth):
        keys.append(mix64(keys[-1] ^ word_hashes[starts + length]))
    return np.stack(keys, axis=1)


def sort_leaves(leaves: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Sort leaves by `words` and `doc_id`, and return for each the index of the first leaf with the same words."""
    leaves = leaves.combine_chunks().sort_by(
        [("words", "ascending"), ("doc_id", "ascending")]
    )
    words = leaves["words"]
    is_node_start = np.ones(len(leaves), bool)
    is_node_start[1:] = pc.not_equal(words[1:], words[:-1]).to_numpy()
    return leaves, np.flatnonzero(is_node_start)[np.cumsum(is_node_start) - 1]


def has_earlier_document(leaves: pa.Table, first_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted leaves whose words also occur in a document with a lower id."""
    doc_ids = leaves["doc_id"].to_numpy()
    return doc_ids > doc_ids[first_indices]


def find_subtree_repeats(
    batches: Iterator[pa.RecordBatch], compression_dict: bytes = b""
) -> Iterator[pa.RecordBatch]:
    """Build a subtree from leaf messages and yield the start positions of repeats as messages to their blocks.

    Leaves are emitted and pruned as soon as their node has an earlier document, so only one document's leaves per
    node stay in memory, regardless of how many documents share the passage.
    """
    tree = LEAVES_SCHEMA.empty_table()
    for messages in rebatch(batches, _PARCEL_BYTES, parcel_bytes):
        new_leaves = unpack_messages(messages, LEAVES_SCHEMA, compression_dict)
        is_passthrough = pc.equal(new_leaves["words"], b"")
        tree, first_indices = sort_leaves(
            pa.concat_tables([tree, new_leaves.filter(pc.invert(is_passthrough))])
        )
        is_repeat = has_earlier_document(tree, first_indices)
        repeats = pa.concat_tables(
            [new_leaves.filter(is_passthrough), tree.filter(is_repeat)]
        )
        yield pack_messages(
            repeats.select(REPEATS_SCHEMA.names), repeats["block"].to_numpy()
        )
        tree = tree.filter(~is_repeat)

"""Exact substring deduplication: remove passages that already occur in an earlier document.

The deep internal nodes of the corpus's suffix tree are the word sequences that occur more than once. Their leaves
in later documents are removed, and leaves at consecutive positions merge into maximal repeats. Suffixes are
compared by their actual words, not by hash.

Each leaf stores a full window of words, which would inflate the corpus by a factor of the window length. Two
prefilters therefore skip suffixes whose outcome is already known. First, later exact duplicates of a text are
detected by SHA-256 and removed in full. Second, identical windows have the same seed (the minimum hash of their
shorter n-grams), so a suffix whose seed occurs in no other document cannot be under a deep node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.llm.arrays import (
    TokenizedTexts,
    unflatten_strings,
    ngram_hashes,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)
from carelake.llm.blocks import (
    MESSAGE_SCHEMA,
    generate_block_ids,
    cogroup_blocks,
    pack_messages,
    prefetch_batches,
    rebatch,
    store_blocks,
    unpack_messages,
)
from carelake.llm.corpus import doc_id, configure_python_workers, unwrap_rows, wrap_row
from carelake.llm.storage import materialize_lookup, shuffle_partitions
from carelake.llm.suffix_trees import (
    LEAVES_SCHEMA,
    REPEATS_SCHEMA,
    SuffixPartitioner,
    has_earlier_document,
    prefix_keys,
    find_subtree_repeats,
    sort_leaves,
)
from carelake.session import materialize

WINDOW_WORDS = 13
BLOCK_BYTES = 4 << 20
SUBTREE_LEAVES = 200_000

_SEED_BUCKET_BYTES = 32 << 20
_PROBES_PER_SUBTREE = 64
_PROBE_SCHEMA = "prefixes array<long>, words binary"
_SEEDS_SCHEMA = pa.schema({"seed": pa.uint32(), "block": pa.int64()})
_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start:long,words:long>>"


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    subtree_leaves: int = SUBTREE_LEAVES,
) -> DataFrame:
    """Remove from `text` every sequence of `window` words that also occurs in a document with a lower `doc_id`.

    Matching uses the original input and ignores whitespace differences. Each word is removed with its trailing
    whitespace. Adds or replaces the columns `n_words`, `n_removed` and `repeats`, which lists the maximal removed
    spans (zero-based `start` and length in `words`).

    All rows are preserved. Null texts stay null, and texts shorter than a window are unchanged. A long text gets
    its own block. Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Empty input returns an empty DataFrame.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    configure_python_workers(documents.sparkSession)
    blocks = _assign_blocks(documents, block_bytes)
    texts = blocks.select("block", "place", "doc_id", "text")
    duplicates = materialize(_find_duplicate_texts(blocks))

    def map_blocks(
        rows: DataFrame, messages: DataFrame, func: Callable[[_Block], pa.Table], schema
    ) -> DataFrame:
        return cogroup_blocks(
            rows,
            messages,
            lambda block, received: func(_Block(block, received, window)),
            schema,
        )

    def union_duplicates(messages: DataFrame) -> DataFrame:
        return messages.unionByName(duplicates, allowMissingColumns=True)

    num_buckets = max(
        ceil((blocks.agg(F.sum("bytes")).first()[0] or 0) / _SEED_BUCKET_BYTES),
        shuffle_partitions(blocks),
    )
    seeds = map_blocks(
        texts, duplicates, lambda block: block.seed_parcels(num_buckets), MESSAGE_SCHEMA
    )
    prefilters = union_duplicates(
        materialize(
            seeds.groupBy("address").applyInArrow(_find_shared_seeds, MESSAGE_SCHEMA)
        )
    )

    stride = ceil(subtree_leaves / _PROBES_PER_SUBTREE)
    samples = materialize(
        map_blocks(texts, prefilters, lambda block: block.probes(stride), _PROBE_SCHEMA)
    )
    partitioner = documents.sparkSession.sparkContext.broadcast(
        SuffixPartitioner.measure(samples, _PROBES_PER_SUBTREE, window)
    )
    leaves = map_blocks(
        texts,
        prefilters,
        lambda block: block.leaf_parcels(partitioner.value, subtree_leaves),
        MESSAGE_SCHEMA,
    )

    def build_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return find_subtree_repeats(batches, partitioner.value.phrases)

    repeats = leaves.groupBy("address").applyInArrow(build_subtree, MESSAGE_SCHEMA)
    result_fields = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([blocks.schema["row"], *result_fields])
    deduped_df = map_blocks(
        blocks.select(*texts.columns, "row"),
        union_duplicates(repeats),
        _Block.without_repeats,
        schema,
    )
    return unwrap_rows(deduped_df, *result_fields.names)


def _assign_blocks(documents: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each row a `block` id and an index within it (`place`), materialized so the assignment is stable."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, block in zip(
            generate_block_ids(), rebatch(prefetch_batches(batches), block_bytes)
        ):
            block = block.append_column("block", [np.full(len(block), block_id)])
            yield from block.append_column(
                "place", [np.arange(len(block))]
            ).to_batches()

    wrapped_df = documents.select(
        wrap_row(documents, "text"), doc_id(), F.make_valid_utf8("text").alias("text")
    )
    blocks = wrapped_df.mapInArrow(
        split_into_blocks,
        StructType([*wrapped_df.schema]).add("block", "long").add("place", "long"),
    )
    hashed_df = blocks.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "bytes": F.octet_length("text")}
    )
    return store_blocks(hashed_df)


def _find_duplicate_texts(blocks: DataFrame) -> DataFrame:
    """Return the block (`address`) and row index (`copy`) of each exact duplicate of a document with a lower id."""
    id_ranges = blocks.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    joined_df = blocks.join(
        materialize_lookup(id_ranges.filter(F.col("first") < F.col("last"))), "digest"
    )
    duplicates = joined_df.filter(F.col("doc_id") > F.col("first"))
    return duplicates.select(
        F.col("block").alias("address"), F.col("place").alias("copy")
    )


def _find_shared_seeds(messages: pa.Table) -> pa.Table:
    """Return the seeds that occur more than once, as messages to their source blocks."""
    seeds = unpack_messages(messages, _SEEDS_SCHEMA).sort_by("seed")
    is_run_start = run_start_mask(seeds["seed"].to_numpy())
    shared_seeds = seeds.filter(~(is_run_start & np.append(is_run_start[1:], True)))
    return pa.table(pack_messages(shared_seeds, shared_seeds["block"].to_numpy()))


class _Block:
    """One block's documents and incoming messages. A suffix is identified by the index of its first word."""

    def __init__(self, rows: pa.Table, messages: pa.Table, window: int) -> None:
        self._rows = rows.sort_by("place")
        self._received = messages
        self._window = window
        self._number = rows["block"][0].as_py()
        self._ids = self._rows["doc_id"].fill_null(0).to_numpy()
        self._words = TokenizedTexts.of(self._rows["text"])
        self._owners = self._words.owners()
        self._is_copy = np.isin(
            np.arange(len(rows)), messages["copy"].drop_null().to_numpy()
        )

    def seed_parcels(self, num_buckets: int) -> pa.Table:
        """Emit each seed to its hash bucket: once if one document in the block contains it, twice if several do."""
        starts, seeds = self._seeded_suffixes()
        doc_ids = self._ids[self._owners[starts]]
        run_starts = np.flatnonzero(run_start_mask(seeds, doc_ids))
        run_starts = run_starts[np.argsort(seeds[run_starts])]
        seeds = seeds[
            run_starts[run_start_mask(seeds[run_starts], doc_ids[run_starts])]
        ]
        seeds = np.concatenate([seeds[:2], seeds[2:][seeds[2:] != seeds[:-2]]])
        seed_table = pa.table(
            [seeds.astype(np.uint32), np.full(len(seeds), self._number)],
            schema=_SEEDS_SCHEMA,
        )
        return pa.table(pack_messages(seed_table, mix64(seeds) % num_buckets))

    def probes(self, stride: int) -> pa.Table:
        """Sample one in every `stride` candidate suffixes and return their prefix keys and words."""
        starts = self._open_suffixes()[
            np.random.default_rng(self._number).integers(stride) :: stride
        ]
        keys = prefix_keys(self._hashes, starts, self._window).astype(np.int64)
        words = self._window_words(starts).cast(pa.binary())
        return pa.table(
            {"prefixes": pa.array(list(keys), pa.list_(pa.int64())), "words": words}
        )

    def leaf_parcels(self, partitioner: SuffixPartitioner, batch_size: int) -> pa.Table:
        """Route leaves to subtrees. Only the first of identical suffixes has words; the rest can go to any subtree."""
        suffixes, messages = self._open_suffixes(), []
        for starts in np.array_split(suffixes, len(suffixes) // batch_size + 1):
            block_ids = np.full(len(starts), self._number)
            columns = [
                self._window_words(starts),
                self._ids[self._owners[starts]],
                block_ids,
                starts.astype(np.int32),
            ]
            leaves, first_indices = sort_leaves(
                pa.table(columns, names=LEAVES_SCHEMA.names[:-1])
            )
            starts = leaves["start"].to_numpy()
            is_first = first_indices == np.arange(len(first_indices))
            back_offsets = np.where(
                has_earlier_document(leaves, first_indices),
                0,
                starts - starts[first_indices],
            )
            leaves = leaves.set_column(
                0, "words", pc.if_else(is_first, leaves["words"], b"")
            )
            subtree_ids = np.where(
                is_first,
                partitioner.subtree_of(self._hashes, starts),
                starts % partitioner.subtrees,
            )
            messages.append(
                pack_messages(
                    leaves.append_column("behind", [back_offsets]),
                    subtree_ids,
                    partitioner.phrases,
                )
            )
        return pa.Table.from_batches(messages)

    def without_repeats(self) -> pa.Table:
        """Return the block's rows after removing the windows at the received start positions."""
        words, row_indices = self._words, self._owners
        starts, back_offsets = (
            column.to_numpy()
            for column in unpack_messages(self._received, REPEATS_SCHEMA).columns
        )
        starts = starts[np.isin(starts - back_offsets, starts[back_offsets == 0])]
        is_removed = _coverage_mask(starts, starts + self._window, len(row_indices))
        is_removed |= (self._is_copy & (words.counts() >= self._window))[row_indices]

        bounds = np.append(
            np.flatnonzero(run_start_mask(is_removed, row_indices)), len(row_indices)
        )
        span_starts = bounds[:-1][is_removed[bounds[:-1]]]
        span_stops = bounds[1:][is_removed[bounds[:-1]]]
        span_offsets = np.searchsorted(span_starts, words.first_words)
        spans = pa.record_batch(
            {
                "start": span_starts - words.first_words[row_indices[span_starts]],
                "words": span_stops - span_starts,
            }
        )

        byte_starts = words.starts[span_starts]
        byte_stops = np.minimum(
            np.append(words.starts, len(words.data))[span_stops],
            words.text_offsets[row_indices[span_starts] + 1],
        )
        remaining_bytes = words.data[
            ~_coverage_mask(byte_starts, byte_stops, len(words.data))
        ]
        texts = unflatten_strings(
            remaining_bytes,
            words.text_offsets
            - lengths_to_offsets(byte_stops - byte_starts)[span_offsets],
        )
        return pa.table(
            {
                "row": self._rows["row"],
                "text": pc.if_else(
                    self._rows["text"].is_valid(), texts.cast(pa.string()), None
                ),
                "n_words": words.counts(),
                "n_removed": np.diff(
                    lengths_to_offsets(span_stops - span_starts)[span_offsets]
                ),
                "repeats": pa.ListArray.from_arrays(
                    span_offsets, spans.to_struct_array()
                ),
            }
        )

    @cached_property
    def _hashes(self) -> np.ndarray:
        return self._words.hashes()

    def _window_words(self, starts: np.ndarray) -> pa.Array:
        window = (
            self._words.strings.take(starts + offset) for offset in range(self._window)
        )
        return pc.binary_join_element_wise(*window, pa.scalar(b" ", pa.large_binary()))

    def _seeded_suffixes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and seeds of suffixes at least one window long in eligible documents."""
        num_windows = max(len(self._owners) - self._window + 1, 0)
        ngram_size = (self._window + 1) // 2
        is_eligible = self._rows["doc_id"].is_valid().to_numpy() & ~self._is_copy
        row_indices = self._owners[:num_windows]
        starts = np.flatnonzero(
            (row_indices == self._owners[self._window - 1 :]) & is_eligible[row_indices]
        )
        hashes = ngram_hashes(self._hashes, ngram_size)
        min_hashes = reduce(
            np.minimum,
            (
                hashes[offset : offset + num_windows]
                for offset in range(self._window - ngram_size + 1)
            ),
        )
        return starts, min_hashes[starts]

    def _open_suffixes(self) -> np.ndarray:
        """Return the candidate suffixes: those whose seed also occurs in another document."""
        starts, seeds = self._seeded_suffixes()
        shared_seeds = unpack_messages(self._received, _SEEDS_SCHEMA)[
            "seed"
        ].combine_chunks()
        return starts[
            pc.is_in(pa.array(seeds.astype(np.uint32)), shared_seeds).to_numpy(False)
        ]


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions covered by any [start, stop) range. No two ranges may share a start or a stop."""
    deltas = np.zeros(length + 1, np.int32)
    deltas[starts] += 1
    deltas[stops] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0

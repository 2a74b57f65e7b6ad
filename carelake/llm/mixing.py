"""Mix sources according to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many of its slots
each source fills. A source's n-th sample overall is mapped to a block index by a pseudorandom permutation specific
to that source and epoch, and slots are joined to blocks on that index. As a result, a source is read in full before
any of it repeats, and planning needs only word counts; texts are joined in only when a caller requests them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.arrays import lengths_to_offsets, mix64
from carelake.llm.corpus import (
    doc_id,
    configure_python_workers,
    unwrap_rows,
    bind_once,
    sanitized_text,
    split_on_whitespace,
    wrap_row,
)
from carelake.llm.ordering import (
    with_running_totals,
    store_range_partitioned,
    store_with_row_ids,
)
from carelake.llm.permutation import permute
from carelake.llm.storage import shuffle_partitions
from carelake.operators.dedup import fingerprint
from carelake.operators.frames import create_local_dataframe
from carelake.operators.skew import salted_join

MAX_SOURCES = 100_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

_CONTENT_HASH_COLUMNS = ["content_high", "content_low"]
_COPY_COUNT_THRESHOLD = 1000
_SLOT_SCHEMA = (
    "shard long, slot long, stream long, epoch long, block long, block_length long"
)


@dataclass(frozen=True)
class MixPlan:
    """A data mixing plan. `spans` maps each slot of each shard to word ranges in the rows of `placed`."""

    corpus: DataFrame
    placed: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's `doc_id`, `size`, `source_size`, source `target` and sampled word count (`taken`)."""
        sampled_counts = self.spans.groupBy("serial").agg(
            F.sum("length").alias("taken")
        )
        joined = self.placed.join(sampled_counts, "serial", "left")
        return joined.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return the input columns, with one row per document for each epoch that samples any of its words.

        Fully sampled texts are unchanged. Otherwise `text` holds the sampled words, joined by spaces. Rows with the
        same id, source and text all take their other columns from an arbitrary one of those rows.
        """
        doc_spans = self.spans.groupBy(
            "serial", "epoch", *_CONTENT_HASH_COLUMNS, "size"
        ).agg(
            F.sum("length").alias("taken"),
            F.sort_array(F.collect_list(F.struct("skip", "length"))).alias("spans"),
        )
        with_texts = self._with_texts(doc_spans).withColumn(
            "cuts", F.when(F.col("taken") < F.col("size"), _extract_span_texts())
        )
        return unwrap_rows(
            with_texts.withColumn(
                "text", F.coalesce(F.array_join("cuts", " "), "text")
            ),
            "text",
        )

    def blocks(self) -> DataFrame:
        """Return one row per block: `shard` and `slot` (the training order), `source` and its words as `text`."""
        span = F.struct("shard", "slot", "begin", "skip", "length")
        doc_spans = self.spans.groupBy("serial", *_CONTENT_HASH_COLUMNS).agg(
            F.collect_list(span).alias("spans")
        )
        with_texts = self._with_texts(doc_spans).withColumn(
            "cuts", _extract_span_texts()
        )
        span_texts = with_texts.select(
            "row.source", F.inline(F.arrays_zip("spans", "cuts"))
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("spans.begin", "cuts")))
        return span_texts.groupBy("spans.shard", "spans.slot", "source").agg(
            F.array_join(sorted_spans.cuts, " ").alias("text")
        )

    def _with_texts(self, doc_spans: DataFrame) -> DataFrame:
        """Join texts on the content hash. Salting shuffles them twice, so it is used only when a key is skewed."""
        hashed_docs = self.corpus.select(
            wrap_row(self.corpus, "text"),
            sanitized_text().alias("text"),
            *_content_hash(),
        )
        texts = hashed_docs.dropDuplicates(_CONTENT_HASH_COLUMNS)
        skewed_keys = (
            self.placed.groupBy(*_CONTENT_HASH_COLUMNS)
            .count()
            .filter(F.col("count") > _COPY_COUNT_THRESHOLD)
        )
        return (
            doc_spans.join(texts, _CONTENT_HASH_COLUMNS)
            if skewed_keys.isEmpty()
            else salted_join(doc_spans, texts, _CONTENT_HASH_COLUMNS, "inner")
        )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `budget_fraction` times the total word count, allocated across `source` values by `weights`.

    `weights` is either a mapping, where missing sources have weight 0, or a function that builds one from the
    sources (sorted by code point, nulls last). No source is read more than `max_epochs` times; see
    `allocate_capped_targets`. Each source contributes its target, rounded to whole words: only the last block of
    each epoch and the last block sampled can be partial.

    A null source is treated like any other. Null or empty texts have no words and are never sampled, and long texts
    span multiple blocks. Duplicate rows and rows with null ids count as separate documents, other columns are
    ignored, and empty input produces an empty mix. The plan depends on the rows and the seed, not on row order or
    partitioning.
    """
    spark = documents.sparkSession
    configure_python_workers(spark)
    word_count = F.size(split_on_whitespace(sanitized_text())).cast("long")
    doc_sizes = store_with_row_ids(
        documents.select(
            doc_id(),
            F.col("source").cast("string"),
            word_count.alias("size"),
            *_content_hash(),
        )
    )
    source_totals = (
        doc_sizes.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"A mix weighs at most {MAX_SOURCES} sources; group them more coarsely"
        )
    sizes = dict(
        sorted(source_totals, key=lambda row: (row.source is None, row.source or ""))
    )
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = allocate_capped_targets(
        sizes, weights, Fraction(budget_fraction) * sum(sizes.values()), max_epochs
    )

    offsets = lengths_to_offsets(np.array(list(sizes.values()), np.int64)).tolist()
    source_rows = [
        (name, index, offsets[index], sizes[name], targets[name])
        for index, name in enumerate(sizes)
    ]
    sources = create_local_dataframe(
        spark,
        source_rows,
        "name string, stream long, origin long, source_size long, target double",
    )
    joined = doc_sizes.join(
        F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))
    ).drop("name", "source")
    sort_keys = ["stream", *_CONTENT_HASH_COLUMNS, "serial"]
    doc_offsets = with_running_totals(
        store_range_partitioned(joined, sort_keys), sort_keys, "size"
    )

    sizes_and_targets = np.array(
        [(sizes[name], round(targets[name])) for name in sizes], np.int64
    ).reshape(-1, 2)
    sampler = _BlockSampler(
        sizes_and_targets[:, 0],
        sizes_and_targets[:, 1],
        block_words,
        shard_blocks,
        seed,
    )
    shards = spark.range(
        sampler.shards,
        numPartitions=max(min(sampler.shards, shuffle_partitions(documents)), 1),
    )
    slots = shards.mapInArrow(lambda batches: sampler.slots(batches), _SLOT_SCHEMA)
    return MixPlan(
        documents, doc_offsets, _build_spans(doc_offsets, slots, block_words)
    )


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: Fraction | int,
    max_epochs: int,
) -> dict[Source, float]:
    """Allocate a budget by weight, capping each source at `max_epochs` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights must not be negative")
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_weight = sum(active_weights.values())
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        target = min(
            budget * active_weights[name] / remaining_weight, max_epochs * sizes[name]
        )
        targets[name], budget, remaining_weight = (
            float(target),
            budget - target,
            remaining_weight - active_weights[name],
        )
    return targets


class _BlockSampler:
    """Assigns a block to each slot. Any task can compute any shard without computing the preceding ones."""

    def __init__(
        self,
        sizes: np.ndarray,
        targets: np.ndarray,
        block_words: int,
        shard_blocks: int,
        seed: int,
    ) -> None:
        self._sizes, self._targets = sizes, targets
        self._block_words = block_words
        self._shard_blocks = shard_blocks
        self._seed = seed
        self._blocks = -(-sizes // block_words)
        full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
        self._quotas = full_epochs * self._blocks - (-remainder // block_words)
        self.shards = ceil(self._quotas.sum() / shard_blocks)

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slot assignments for each shard number in the `id` column."""
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            prior_counts, counts = self.source_counts(shard)
            stream = np.repeat(np.arange(len(counts)), counts)
            sample_index = (
                np.arange(len(stream))
                + (prior_counts - lengths_to_offsets(counts)[:-1])[stream]
            )
            epoch, block = np.divmod(sample_index, self._blocks[stream])
            remaining_words = (
                self._targets[stream]
                - epoch * self._sizes[stream]
                - block * self._block_words
            )
            # Permute only full blocks, so a source's trailing partial block stays last in every epoch.
            full_blocks = self._sizes[stream] // self._block_words
            is_full = block < full_blocks
            keys = mix64(
                mix64(np.full(len(stream), self._seed))
                ^ (stream << 32 | epoch).astype(np.uint64)
            )
            block[is_full] = permute(
                block[is_full], full_blocks[is_full], keys[is_full]
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(stream), shard),
                    "slot": np.random.default_rng(
                        [self._seed, shard, shard + 1]
                    ).permutation(len(stream)),
                    "stream": stream,
                    "epoch": epoch,
                    "block": block,
                    "block_length": np.minimum(remaining_words, self._block_words),
                }
            )

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards combined and for this shard.

        The quotas are recursively split between the two halves of the shard range until this shard is reached. Each
        split is a seeded multinomial sample, in which any excess over a source's quota is resampled.
        """
        start = 0
        stop = self.shards
        prior_counts = np.zeros_like(self._quotas)
        counts = self._quotas
        while stop - start > 1:
            middle = (start + stop) // 2
            left_counts = np.zeros_like(counts)
            rng = np.random.default_rng([self._seed, start, stop])
            while (
                unfilled_slots := (middle - start) * self._shard_blocks
                - left_counts.sum()
            ):
                remaining = counts - left_counts
                left_counts += np.minimum(
                    rng.multinomial(unfilled_slots, remaining / remaining.sum()),
                    remaining,
                )
            if shard < middle:
                stop, counts = middle, left_counts
            else:
                start = middle
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
        return prior_counts, counts


def _content_hash() -> list[Column]:
    return fingerprint(["doc_id", "source", "text"], _CONTENT_HASH_COLUMNS)


def _build_spans(
    doc_offsets: DataFrame, slots: DataFrame, block_words: int
) -> DataFrame:
    """Join slots to the documents that overlap their blocks. A span covers `length` words from word offset `skip`."""
    non_empty_docs = doc_offsets.filter(F.col("size") > 0).withColumn(
        "offset", F.col("start") - F.col("origin")
    )
    block_ids = F.expr(
        f"sequence(offset div {block_words}, (offset + size - 1) div {block_words})"
    )
    doc_blocks = non_empty_docs.select(
        "serial",
        *_CONTENT_HASH_COLUMNS,
        "size",
        "offset",
        "stream",
        F.explode(block_ids).alias("block"),
    )
    begin = F.greatest("offset", F.col("block") * block_words)
    end = F.least(
        F.col("offset") + F.col("size"),
        F.col("block") * block_words + F.col("block_length"),
    )
    # Force a sort-merge join: the planner estimates the size of `slots` from the shard count and would broadcast it.
    spans = doc_blocks.join(slots.hint("merge"), ["stream", "block"]).filter(
        end > begin
    )
    return spans.withColumns(
        {"begin": begin, "skip": begin - F.col("offset"), "length": end - begin}
    )


def _extract_span_texts() -> Column:
    """Return an array with the words of `text` covered by each of the row's `spans`, one string per span."""

    def extract_span(words: Column, span: Column) -> Column:
        indexes = F.sequence(span.skip, span.skip + span.length - 1)
        return F.array_join(F.transform(indexes, lambda index: words[index]), " ")

    return bind_once(
        split_on_whitespace(F.col("text")),
        lambda words: F.transform("spans", lambda span: extract_span(words, span)),
    )

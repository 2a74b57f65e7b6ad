from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from carelake.llm.queries import balanced_shards
from carelake.llm.sharding import assign_shards, document_size, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    prose,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir

MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "7",
}


def assert_balanced(rows: list, num_shards: int) -> None:
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - sizes.total() / num_shards) <= max(row.size for row in rows)
        for shard in range(num_shards)
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )


def test_written_shards_match_even_split_of_cumulative_size(spark, settings, tmp_path):
    settings(MULTI_PARTITION_SETTINGS)
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, seed % 50) for seed in range(300))]
    write_shards(
        documents(spark, list(enumerate(texts))[::-1]), 5, str(tmp_path / "shards")
    )

    sizes = [len((text or "").encode()) + 8 for text in texts]
    offset, counts, expected = 0, Counter(), []
    for doc_id, size in enumerate(sizes):
        shard = (2 * offset + size) * 5 // (2 * sum(sizes))
        expected.append((doc_id, texts[doc_id], size, shard, counts[shard]))
        offset, counts[shard] = offset + size, counts[shard] + 1
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("doc_id", "text", "size", "shard", "slot").collect(), expected
    )


def test_splits_hot_key_across_shards_and_keeps_small_groups_together(spark, settings):
    settings(MULTI_PARTITION_SETTINGS)
    rows = [(7, "the same row again")] * 200 + [
        (doc_id, prose(doc_id // 3, 3)) for doc_id in range(400)
    ]
    df = with_conflicting_columns(
        documents(spark, [*rows, (None, None), (None, prose(0, 15))]), "shard", "slot"
    )
    sharded_df = assign_shards(df, 12, document_size(), F.col("text"))
    assert sharded_df.columns == df.columns
    actual = sharded_df.collect()
    assert len(actual) == 602
    assert_balanced(actual, 12)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in actual}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "the same row again"
    ]


def test_oversized_document_leaves_some_shards_empty(spark):
    df = documents(spark, [(1, "a"), (2, "x" * 2_000_000), (3, "b")])
    assert collect_sorted_rows(
        assign_shards(df, 9, document_size(), F.col("doc_id")), "shard"
    ) == [(0,), (4,), (8,)]


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            documents(spark, []), 3, document_size(), F.col("doc_id")
        ).collect()
        == []
    )


def test_sample_corpus_is_balanced_without_python_udfs_or_single_partition(
    spark, capsys
):
    sharded_df = balanced_shards(spark, sample_dir("sf0.01"))
    assert not any(
        keyword in get_query_plan(sharded_df, capsys)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    actual = sharded_df.collect()
    assert_balanced(actual, 24)
    encoded = [
        (doc_id, text.encode()) for doc_id, text in load_sample_documents("sf0.01")
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    ]
    assert_same_rows([(*row[:4], row.grown_shard) for row in actual], expected)

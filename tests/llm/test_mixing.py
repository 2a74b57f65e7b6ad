from __future__ import annotations

from collections import Counter

import pytest

from carelake.llm.corpus import read_table
from carelake.llm.mixing import MixPlan, allocate_capped_targets, plan_mix
from carelake.llm.queries import rotating_weights, source_mix
from tests.llm.support import (
    documents,
    load_sample_documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir

# Each synthetic word encodes its document ID and its position in that document.
SIZES = {
    "big": [37] * 50 + [1150],
    "small": [13, 27],
    "é": [50] * 10,
    None: [45] * 8,
    "unwanted": [100],
}
WEIGHTS = {"big": 1, "small": 3, "é": 1, None: 1}
ROWS = [
    (doc_id, "\n".join(f"{doc_id}:{position}" for position in range(size)), source)
    for doc_id, (source, size) in enumerate(
        (source, size) for source in SIZES for size in SIZES[source]
    )
]
TARGETS = {"big": 1400, "small": 120, "é": 1400, None: 1080, "unwanted": 0}


def corpus(spark, rows):
    return documents(spark, rows, ", source string")


@pytest.fixture(scope="module")
def mix(spark) -> MixPlan:
    return plan_mix(
        with_conflicting_columns(corpus(spark, ROWS), "taken"),
        WEIGHTS,
        block_words=16,
        shard_blocks=40,
    )


def test_targets_are_capped_and_excess_is_redistributed():
    assert (
        allocate_capped_targets(
            {source: sum(sizes) for source, sizes in SIZES.items()}, WEIGHTS, 4000, 3
        )
        == TARGETS
    )
    assert allocate_capped_targets({"a": 0, "b": 5}, {"a": 9, "b": 1}, 100, 3) == {
        "a": 0,
        "b": 15,
    }
    with pytest.raises(ValueError, match="negative"):
        allocate_capped_targets({"a": 1}, {"a": -1}, 1, 3)


def test_sources_meet_targets_and_complete_each_epoch_before_repeating(mix):
    sampled_by_source = Counter()
    for row in mix.usage().collect():
        source = ROWS[row.doc_id][2]
        sampled_by_source[source] += row.taken
        assert (row.source_size, row.target) == (sum(SIZES[source]), TARGETS[source])
        epochs = row.target // row.source_size
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
    assert dict(sampled_by_source) == TARGETS


def test_blocks_and_documents_contain_exactly_the_sampled_words(mix):
    blocks = mix.blocks().collect()
    rows = mix.documents().collect()
    block_word_counts = Counter(word for block in blocks for word in words(block.text))
    assert block_word_counts == Counter(
        word for row in rows for word in words(row.text)
    )
    doc_word_counts = Counter(
        int(word.partition(":")[0]) for word in block_word_counts.elements()
    )
    assert doc_word_counts == Counter(
        {row.doc_id: row.taken for row in mix.usage().collect()}
    )

    assert sorted(block.shard * 40 + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert sum(len(words(block.text)) != 16 for block in blocks) <= 3 * len(WEIGHTS)
    assert len({block.source for block in blocks if block.shard == 2}) >= 3
    assert mix.documents().columns == mix.corpus.columns and {
        row.taken for row in rows
    } == {"mine"}
    assert sorted(row.text for row in rows if row.source == "small") == sorted(
        [ROWS[51][1], ROWS[52][1]] * 3
    )


def test_plan_depends_on_seed_but_not_on_partitioning(spark, settings, mix):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "5",
        }
    )
    same_seed, other_seed = (
        plan_mix(
            corpus(spark, ROWS[::-1]),
            WEIGHTS,
            block_words=16,
            shard_blocks=40,
            seed=seed,
        )
        for seed in (0, 1)
    )
    assert (
        collect_sorted_rows(same_seed.usage())
        == collect_sorted_rows(mix.usage())
        != collect_sorted_rows(other_seed.usage())
    )


def test_edge_case_rows_count_as_separate_documents(spark):
    rows = [
        (1, None, "a"),
        (2, " ", "empty"),
        (None, "x y", "a"),
        (3, "z", "a"),
        (3, "z", "a"),
    ]
    rows.append((4, "w " * 200_000, "a"))
    mix = plan_mix(corpus(spark, rows), rotating_weights)
    sizes = [(doc_id, len(words(text)), len(words(text))) for doc_id, text, _ in rows]
    assert_same_rows(mix.usage().select("doc_id", "size", "taken").collect(), sizes)
    assert_same_rows(mix.documents().collect(), rows[2:])


def test_duplicate_rows_do_not_skew_the_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    mixed_df = plan_mix(
        corpus(spark, [(1, "a b c", "one")] * 4000), rotating_weights
    ).documents()
    partition_counts = Counter(
        mixed_df.selectExpr("spark_partition_id()", "text").collect()
    )
    assert partition_counts.total() == 4000 and max(partition_counts.values()) < 2000


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(corpus(spark, []), rotating_weights)
    assert (
        mix.usage().collect()
        == mix.documents().collect()
        == mix.blocks().collect()
        == []
    )


def test_sample_corpus_mix_matches_rotating_weights(spark):
    data_dir = sample_dir("sf0.01")
    usage_df = source_mix(spark, data_dir)
    sizes = [
        (doc_id, len(words(text))) for doc_id, text in load_sample_documents("sf0.01")
    ]
    rows = usage_df.join(
        read_table(spark, data_dir, "documents").select("doc_id", "source"), "doc_id"
    ).collect()
    assert_same_rows([row[:2] for row in rows], sizes)
    assert all(row.taken <= 3 * row.size for row in rows)
    weights = rotating_weights(sorted({row.source for row in rows}))
    for source, weight in weights.items():
        target = sum(size for _, size in sizes) * weight / sum(weights.values())
        assert sum(row.taken for row in rows if row.source == source) == round(target)

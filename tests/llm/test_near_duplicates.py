from __future__ import annotations

import random
from itertools import pairwise

import numpy as np
import pytest

from carelake.llm.graphs import find_connected_components, find_local_components
from carelake.llm.lsh_forest import REGION_ROWS, common_prefix_lengths, region_depths
from carelake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from carelake.llm.queries import near_duplicate_groups
from carelake.operators.frames import create_local_dataframe
from carelake.sql import load_sql
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_duplicate_groups,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    collect_sorted_rows,
    sample_dir,
)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_edge_case_rows_and_similarity_threshold_boundary(spark):
    base_words = prose(1, 103).split()
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, ""),
        (22, " ONE\n"),
        (23, "É x"),
        (24, "é x"),
        (25, "one one"),
    ]
    rows += [
        (30, " ".join(base_words)),
        (31, " ".join(base_words[:83])),
        (32, " ".join(base_words[21:])),
    ]
    rows += [
        (None, "one"),
        (40, "a b"),
        (40, "a b"),
        (40, "c d"),
        (41, "c d"),
        (-5, "a b"),
    ]
    rows += [
        (50, prose(2, 100_000)),
        (51, apply_random_edits(prose(2, 100_000), 0, 1000)),
    ]
    actual = find_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept"), shingle_words=4
    ).collect()
    assert_same_rows(actual, brute_force_duplicate_groups(rows, 4))
    assert {row.doc_id: row.component_id for row in actual if not row.kept} == {
        22: 4,
        31: 30,
        40: -5,
        41: -5,
        51: 50,
    }


def test_large_clusters_across_partitions_match_brute_force(spark):
    base = prose(3, 200)
    template = prose(4, 150)
    sliding_words = prose(5, 500).split()
    texts = [apply_random_edits(base, seed, seed % 9) for seed in range(250)]
    texts += [f"{template} {prose(1000 + seed, 15 + seed % 40)}" for seed in range(120)]
    texts += [
        " ".join(sliding_words[start : start + 100]) for start in range(0, 400, 8)
    ]
    texts += [
        apply_random_edits(apply_random_edits(base, 500 + seed // 2, 8), seed, 1)
        for seed in range(40)
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(documents(spark, rows), part_bytes=200_000)
    assert_same_rows(result_df.collect(), brute_force_duplicate_groups(rows, 5))


def test_finds_pair_sharing_only_a_high_frequency_passage(spark):
    passage = prose(0, 84)
    rows = [
        (seed, f"{passage} {prose(seed, 10 if seed < 3 else 100)}")
        for seed in range(1, 5000)
    ]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows)).filter("NOT kept")
    ) == [(2, 90, 1, False)]


def test_skewed_doc_id_retains_matches_from_all_its_rows(spark):
    rows = [(500, prose(seed, 60)) for seed in range(100)]
    rows += [
        (seed + 400, apply_random_edits(prose(seed, 60), seed, 1))
        for seed in range(200)
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)).collect(),
        brute_force_duplicate_groups(rows, 5),
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = prose(6, 200)
    rows = [
        (3, text),
        *[(2, apply_random_edits(text, 0, 1))] * 2,
        (4, "other"),
        (5, None),
        (6, None),
        (None, text),
    ]
    df = with_conflicting_columns(documents(spark, rows), "kept")
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "kept") == [
        (2, "mine"),
        (4, "mine"),
        (5, "mine"),
        (6, "mine"),
        (None, "mine"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_similarity_threshold_too_low_for_lsh_forest(spark):
    with pytest.raises(ValueError, match="70 to 100"):
        find_near_duplicates(documents(spark, []), percent=50)


def test_depth_increases_only_for_oversized_regions():
    oversized_count = REGION_ROWS + 1
    roots = np.array([1, 1, *[2] * (oversized_count + 1), 3])
    paths = np.array(
        [0, 0, *[0x0101 << 48 | i << 40 for i in range(oversized_count)], 0x02 << 56, 0]
    )
    prefix_lengths = common_prefix_lengths(roots, paths)
    assert prefix_lengths.tolist() == [9, 0, *[3] * REGION_ROWS, 1, 0]
    assert region_depths(prefix_lengths).tolist() == [
        0,
        0,
        *[3] * oversized_count,
        1,
        0,
    ]


def test_shuffled_chain_forms_a_single_component():
    chain = np.random.default_rng(0).permutation(1000) - 500
    nodes, roots = find_local_components(chain[1:], chain[:-1])
    assert len(nodes) == 1000 and set(roots) == {-500}


def test_finds_connected_components_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    shuffled = random.Random(0).sample(range(2000), 2000)
    edges = [
        *pairwise(shuffled),
        *pairwise(range(3000, 5000)),
        *((9000, leaf) for leaf in range(6000, 8000)),
        (1, 1),
    ]
    expected = [(node, 0) for node in range(1, 2000)] + [
        (node, 3000) for node in range(3001, 5000)
    ]
    expected += [(node, 6000) for node in (*range(6001, 8000), 9000)]
    assert_same_rows(
        find_connected_components(
            create_local_dataframe(spark, edges, "node long, parent long")
        ).collect(),
        expected,
    )


def test_sample_corpus_matches_all_pairs_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    sql = load_sql("carelake.llm", "near_duplicate_groups")
    assert (
        assert_matches_sql(
            near_duplicate_groups(spark, data_dir), connect(data_dir), sql
        )
        > 0
    )

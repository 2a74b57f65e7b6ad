"""Test the generic operators against brute-force results, with null keys and a hot key in a third of the rows."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from carelake.operators.components import connected_components, build_group_edges
from carelake.operators.dedup import select_deduplicated, with_fingerprint
from carelake.operators.frames import create_local_dataframe, full_outer_join_all
from carelake.operators.frequency import find_frequent_values
from carelake.operators.ranking import with_median
from carelake.operators.skew import salted_join
from carelake.operators.timelines import (
    asof_join,
    count_overlaps,
    trailing_sums,
    build_validity_periods,
)
from tests.support import assert_same_rows, collect_sorted_rows

SKEWED_KEYS = ["hot"] * 4 + ["a", "b", "c", "d", "e", "f", "g", None]


def date_from_offset(days: int) -> date:
    return date(2025, 1, 1) + timedelta(days)


@pytest.fixture(scope="module")
def events():
    rng = random.Random(2)
    return [
        (
            i,
            rng.choice(SKEWED_KEYS),
            date_from_offset(rng.randrange(40)) if i % 17 else None,
        )
        for i in range(300)
    ]


@pytest.fixture(scope="module")
def timeline():
    rng = random.Random(3)
    rows = [
        (key, date_from_offset(offset), rng.randrange(9))
        for key in ("hot", "a", "b", None)
        for offset in range(5, 35, 4)
    ]
    return [*rows, ("hot", None, 99)]


def make_input_dataframes(spark, events, timeline):
    return (
        create_local_dataframe(spark, events, "id int, key string, day date"),
        create_local_dataframe(spark, timeline, "key string, since date, value long"),
    )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_nearest_record(spark, events, timeline, forward):
    def find_nearest(key, day):
        candidates = [
            (abs(since - day), value)
            for right_key, since, value in timeline
            if key
            and day
            and since
            and right_key == key
            and (since >= day if forward else since <= day)
        ]
        return min(candidates)[1] if candidates else None

    joined_df = asof_join(
        *make_input_dataframes(spark, events, timeline), "key", "day", "since", forward
    )
    assert_same_rows(
        joined_df.collect(),
        [(row_id, key, day, find_nearest(key, day)) for row_id, key, day in events],
    )


def test_trailing_sums_include_both_window_bounds(spark, events, timeline):
    def sum_window(key, day):
        return sum(
            value
            for right_key, since, value in timeline
            if key
            and day
            and since
            and right_key == key
            and 0 <= (day - since).days <= 8
        )

    result_df = trailing_sums(
        *make_input_dataframes(spark, events, timeline), "key", "day", "since", days=9
    )
    assert_same_rows(
        result_df.collect(),
        [(row_id, key, day, sum_window(key, day)) for row_id, key, day in events],
    )


def test_count_overlaps_excludes_self_overlap(spark):
    rng = random.Random(4)
    offsets = [rng.randrange(60) for _ in range(200)]
    intervals = [
        (
            rng.choice(SKEWED_KEYS[:-1]),
            date_from_offset(n),
            rng.choice([None, date_from_offset(n + 1), date_from_offset(n + 9)]),
        )
        for n in offsets
    ]
    expected = [
        (
            key,
            start,
            end,
            sum(
                k == key and s < (end or date.max) and start < (e or date.max)
                for k, s, e in intervals
            )
            - 1,
        )
        for key, start, end in intervals
    ]
    result_df = count_overlaps(
        create_local_dataframe(spark, intervals, "key string, a date, b date"),
        "key",
        "a",
        "b",
        "others",
    )
    assert_same_rows(result_df.collect(), expected)


def test_reverting_to_earlier_value_starts_new_validity_period(spark):
    history_df = create_local_dataframe(
        spark,
        [
            ("u", date_from_offset(0), 5),
            ("u", date_from_offset(3), 5),
            ("u", date_from_offset(4), 6),
            ("u", date_from_offset(9), 5),
        ],
        "key string, day date, v int",
    )
    assert collect_sorted_rows(
        build_validity_periods(history_df, "key", "day", "v")
    ) == [
        ("u", 1, 5, date_from_offset(0), date_from_offset(4), 2),
        ("u", 2, 6, date_from_offset(4), date_from_offset(9), 1),
        ("u", 3, 5, date_from_offset(9), None, 1),
    ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, events, how):
    df = create_local_dataframe(
        spark, events + events[:20], "id int, key string, day date"
    ).select("key", "id", "day")
    lookup_df = create_local_dataframe(
        spark, [("hot", 1), ("a", 2), ("unused", 3), (None, 4)], "key string, value int"
    )
    assert collect_sorted_rows(
        salted_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "key", how))


def test_hot_key_is_distributed_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000).select(
        "id", skewed_key, F.lit(date_from_offset(1)).alias("day")
    )
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"),
        F.lit(date_from_offset(0)).alias("since"),
        F.lit(1).alias("value"),
    )
    for joined_df in (
        salted_join(df, lookup_df, ["key"]),
        asof_join(df, lookup_df, "key", "day", "since"),
    ):
        partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.sum("value").alias("matches")
        )
        partition_sizes = [row.matches for row in partition_counts_df.collect()]
        assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_fingerprints_distinguish_nulls_empty_strings_and_column_boundaries(spark):
    distinct_rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        ("", ""),
    ]
    df = with_fingerprint(
        create_local_dataframe(spark, distinct_rows * 3, "`x.1` string, y string")
    )
    assert collect_sorted_rows(select_deduplicated(df, F.lit(1))) == [(1,)] * len(
        distinct_rows
    )


def test_full_outer_join_all_matches_null_keys(spark):
    left = create_local_dataframe(spark, [("a", 1), (None, 2)], "key string, x int")
    right = create_local_dataframe(spark, [(None, 3), ("b", 4)], "key string, y int")
    assert_same_rows(
        full_outer_join_all([left, right], ["key"]).collect(),
        [("a", 1, None), (None, 2, 3), ("b", None, 4)],
    )


def test_histogram_medians_are_exact(spark):
    rng = random.Random(5)
    groups = {size: [rng.randrange(6) for _ in range(size)] for size in range(12)}
    histogram = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter([*values, None]).items()
    ]
    medians_df = with_median(
        create_local_dataframe(spark, histogram, "key int, value int, n int"),
        ["key"],
        "value",
        "n",
        "median",
    )
    assert dict(collect_sorted_rows(medians_df, "key", "median")) == {
        key: statistics.median(values) if values else None
        for key, values in groups.items()
    }


def test_frequent_values_are_found_regardless_of_partition_distribution(spark):
    row_id = F.col("id")
    value = (
        F.when(row_id < 100, "early")
        .when(row_id % 50 == 1, "spread")
        .when(row_id.between(200, 290), "rare")
    )
    df = spark.range(12_000, numPartitions=40).select(
        F.when(row_id < 10_000, value.otherwise(row_id.cast("string"))).alias("badge")
    )
    assert collect_sorted_rows(find_frequent_values(df, "badge", 0.01)) == [
        ("early", 100, 10_000),
        ("spread", 198, 10_000),
    ]


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(6).sample(range(300), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
    ]
    edges += [(3001, 3002), (3002, 3003), (3003, 3001), (3001, 3002), (4000, 4000)]
    expected = {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(1001, 1200), 2000], 1000),
    }
    components_df = connected_components(
        create_local_dataframe(spark, edges, "node int, parent int")
    )
    assert_same_rows(
        components_df.collect(), (expected | {3002: 3001, 3003: 3001}).items()
    )


def test_group_edge_count_is_linear_in_group_size(spark):
    members_df = spark.range(5_000).select((F.col("id") % 2).alias("side"), "id")
    edges_df = build_group_edges(members_df, ["side"], "id")
    assert edges_df.count() == 4_998
    assert collect_sorted_rows(
        connected_components(edges_df).groupBy("root").count()
    ) == [(0, 2_499), (1, 2_499)]

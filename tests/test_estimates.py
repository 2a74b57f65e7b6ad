"""Check that approximate queries match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import pyarrow.parquet as pq
import pytest

from carelake.audits.values import (
    SHARED_ID_COLUMNS,
    approx_column_profile,
    approx_placeholder_ids,
)
from carelake.domain import FEED_COLUMNS, REGIONS, REPORTING_PERIOD
from carelake.plans.gold import fact_resident_month, fact_shift
from carelake.reports.census import approx_distinct_residents
from carelake.reports.labor import COST_QUANTILES, approx_shift_cost_quantiles
from tests.support import assert_same_rows, sample_dir


@pytest.fixture(params=["sample", "messy_dir", "empty_dir"])
def data_dir(request):
    return (
        sample_dir("sf0.01")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_residents_for_each_scope_and_date_range(spark, data_dir):
    region_by_community = {
        community: region.name for region in REGIONS for community in region.communities
    }
    date_ranges = [
        (first.start, last.start)
        for first, last in combinations_with_replacement(REPORTING_PERIOD.months(), 2)
    ]
    exact = defaultdict(list)
    snapshots = fact_resident_month(spark, data_dir).select(
        "resident_id", "community_id", "snapshot_date"
    )
    for row in snapshots.dropna().collect():
        for first, last in date_ranges:
            if first <= row.snapshot_date <= last:
                for scope in (
                    "All",
                    region_by_community[row.community_id],
                    row.community_id,
                ):
                    exact[scope, first, last].append(row.resident_id)

    estimates = approx_distinct_residents(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in estimates], [(*key, len(ids)) for key, ids in exact.items()]
    )
    assert all(
        is_within_tolerance(row.approx_residents, len(set(exact[row[:3]])))
        for row in estimates
    )


def test_cost_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = defaultdict(list)
    for row in fact_shift(spark, data_dir).filter("labor_cost IS NOT NULL").collect():
        exact[row.community_id, row.role].append(row.labor_cost)

    estimates = approx_shift_cost_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:5] for row in estimates],
        [(*key, len(c), min(c), max(c)) for key, c in exact.items()],
    )
    for row in estimates:
        costs = sorted(exact[row[:2]])
        for column, quantile in COST_QUANTILES.items():
            min_rank = bisect_left(costs, row[column]) + 1
            max_rank = bisect_right(costs, row[column])
            tolerance = 0.005 * len(costs) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(costs)
                <= max_rank + tolerance
            )


def test_column_profiles(spark, data_dir):
    exact = defaultdict(list)
    for feed, columns in FEED_COLUMNS.items():
        for row in pq.read_table(f"{data_dir}/{feed}.parquet").to_pylist():
            for column in columns:
                exact[feed, row["source_file"], column].append(row[column])

    profiles = approx_column_profile(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in profiles], exact)
    for row in profiles:
        values = exact[row[:3]]
        lengths = [len(value) for value in values if value is not None]
        assert row[3:7] == (
            len(values),
            values.count(None),
            min(lengths, default=None),
            max(lengths, default=None),
        )
        assert is_within_tolerance(row.approx_distinct, len(set(values) - {None})) and (
            lengths or row.approx_distinct == 0
        )


def test_placeholder_ids(spark, data_dir):
    expected = []
    for feed, column in SHARED_ID_COLUMNS:
        counts = Counter(
            pq.read_table(f"{data_dir}/{feed}.parquet")[column].drop_null().to_pylist()
        )
        non_null_count = counts.total()
        expected += [
            (feed, column, value, non_null_count, n)
            for value, n in counts.items()
            if n * 200 >= non_null_count
        ]
    assert_same_rows(approx_placeholder_ids(spark, data_dir).collect(), expected)

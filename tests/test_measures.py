"""Test the measures against a star schema small enough to verify by hand."""

from __future__ import annotations

from datetime import date

import pytest

from carelake.domain import Period
from carelake.plans.gold import gold_build, open_star
from carelake.semantic import measures
from carelake.semantic.cube import measure_cube
from carelake.semantic.dashboard import compute_kpis, occupancy_trend
from carelake.semantic.headlines import compute_overall_kpis
from carelake.semantic.selection import Selection
from tests.support import assert_same_rows, collect_sorted_rows, write_feeds


def month(month_num: int) -> Period:
    return Period.month_of(date(2025, month_num, 1))


def make_resident_snapshot(
    resident_id: str,
    month_num: int,
    care_level: str = "AL",
    community_id: str = "C001",
    **overrides,
) -> dict:
    source_file = f"pcc_residents_2025_0{month_num}.csv"
    return {
        "resident_id": resident_id,
        "community_id": community_id,
        "care_level": care_level,
        "source_file": source_file,
        **overrides,
    }


def build_star_schema(spark, folder, last_move_out: str):
    residents = [
        *(
            make_resident_snapshot("R1", month_num, gender="F", admit_date="2025-01-31")
            for month_num in (1, 4, 5)
        ),
        make_resident_snapshot("R1", 6, "MC"),
        make_resident_snapshot(
            "R2", 4, gender="M", admit_date="2025-04-10", discharge_date="2025-04-20"
        ),
        make_resident_snapshot("R3", 4, "IL", "C010"),
        make_resident_snapshot("R4", 4, "IL", "C010", discharge_date="2025-04-01"),
    ]
    units = [
        {
            "unit_id": f"U{i}",
            "community_id": "C001",
            "unit_type": unit_type,
            "snapshot_date": f"2025-0{month_num}-01",
        }
        for i, unit_type in enumerate(["AL", "AL", "AL", "MC", "MC"])
        for month_num in (1, 4, 5, 6)
    ]
    incidents = [
        {
            "incident_id": resident_id,
            "resident_id": resident_id,
            "community_id": "C001",
            "incident_date": "2025-04-15",
        }
        for resident_id in ("R1", "unknown", None)
    ]
    leases = [
        {
            "lease_id": "L1",
            "resident_id": "R1",
            "community_id": "C001",
            "unit_id": "U0",
        },
        {
            "lease_id": "L2",
            "resident_id": "R2",
            "community_id": "C001",
            "move_out_date": "2025-04-01",
        },
        {
            "lease_id": "L3",
            "resident_id": "R3",
            "community_id": "C010",
            "move_out_date": last_move_out,
        },
    ]
    feeds = {
        "pcc_residents": residents,
        "yardi_units": units,
        "pcc_incidents": incidents,
        "yardi_leases": leases,
    }
    return open_star(spark, write_feeds(folder, **feeds))


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    return build_star_schema(spark, tmp_path_factory.mktemp("star"), "2025-06-29")


def test_distinct_residents_are_non_additive_across_months(star):
    assert collect_sorted_rows(measures.occupancy(star)) == [(4, 5, 0.8)]
    assert collect_sorted_rows(measures.occupied_residents(star, ["month_number"])) == [
        (1, 1),
        (4, 4),
        (5, 1),
        (6, 1),
    ]
    assert collect_sorted_rows(measures.avg_occupied_residents(star)) == [(7 / 4,)]


def test_care_level_filters_residents_but_not_units(star):
    assert collect_sorted_rows(
        measures.occupancy(star, selection=Selection(care_levels=["Memory Care"]))
    ) == [(1, 5, 0.2)]


def test_resident_with_care_level_change_counts_in_both_levels(star):
    rates_by_level = measures.incident_rate(star, ["care_level"])
    assert collect_sorted_rows(
        rates_by_level, "care_level", "resident_days", "incident_count"
    ) == [
        ("Assisted Living", 1 + 30 + 31 + 10, 1),
        ("Independent Living", 30 + 0, None),
        ("Memory Care", 30, 1),
    ]
    assert_same_rows(measures.incident_rate(star).collect(), [(132, 1, 100 / 132)])


def test_moveout_rate_at_trailing_window_boundary(spark, tmp_path, star):
    assert collect_sorted_rows(measures.moveout_rate(star)) == [
        (date(2025, 6, 29), 2, (4 + 1 + 1) / 3, 1.0)
    ]
    next_day_star = build_star_schema(spark, tmp_path, "2025-06-30")
    assert collect_sorted_rows(measures.moveout_rate(next_day_star)) == [
        (date(2025, 6, 30), 1, (1 + 1) / 2, 1.0)
    ]


def test_latest_move_out_date_ignores_selection(star):
    oregon_df = measures.moveout_rate(
        star, selection=Selection(states=["Oregon"], period=month(6))
    )
    assert_same_rows(oregon_df.collect(), [(date(2025, 6, 29), 1, 4 / 3, 0.75)])


def test_occupancy_change_is_null_after_missing_month(star):
    changes = measures.occupancy_change(star, ["month_start"]).select(
        "month_start", "occupancy_mom"
    )
    expected = {1: None, 4: None, 5: -0.6, 6: 0.0}
    assert_same_rows(
        changes.collect(),
        [(month(month_num).start, change) for month_num, change in expected.items()],
    )


@pytest.mark.parametrize("by", [[], ["month_start"], ["month_name"], ["year", "date"]])
def test_occupancy_change_uses_previous_month_outside_selection(star, by):
    change = measures.occupancy_change(star, by, Selection(period=month(5)))
    assert_same_rows(change.drop(*by).collect(), [(0.2, 0.8, -0.6)])


def test_resident_and_unit_attributes_group_only_related_facts(star):
    assert collect_sorted_rows(
        measures.incident_rate(star, ["gender"]), "gender", "resident_days"
    ) == [("F", 92), ("M", 10)]
    assert collect_sorted_rows(measures.total_units(star, ["unit_type"])) == [
        ("AL", 3),
        ("MC", 2),
    ]
    assert collect_sorted_rows(measures.move_outs(star, ["gender"])) == [("M", 1)]
    with pytest.raises(ValueError, match="does not reach"):
        measures.total_units(star, ["gender"])


def test_null_keys_are_excluded_only_by_related_dimension_filters(star):
    assert (
        Selection(regions=["South", "Pacific Northwest"])
        .apply(star)
        .table("fact_lease")
        .count()
        == 3
    )
    filtered_star = Selection(units="unit_type = 'AL'").apply(star)
    assert collect_sorted_rows(filtered_star.table("fact_lease"), "lease_id") == [
        ("L1",)
    ]
    assert (
        filtered_star.table("fact_unit_snapshot").count(),
        filtered_star.table("fact_incident").count(),
    ) == (12, 3)


@pytest.mark.parametrize(
    "selection",
    [
        Selection(regions=["South"], communities=["C001"]),
        Selection(regions=["Southwest"], period=month(2)),
    ],
)
def test_selection_with_no_matches_returns_one_null_row(star, selection):
    assert collect_sorted_rows(compute_kpis(star, selection=selection)) == [(None,) * 7]


def test_invalid_arguments_are_rejected(star):
    with pytest.raises(TypeError):
        Selection(regions="South")
    with pytest.raises(ValueError, match="Cannot group by"):
        measures.occupancy(star, ["colour"])


def test_period_outside_calendar_raises_unless_calendar_is_extended(spark, tmp_path):
    months = ("2025-12", "2026-01")
    folder = write_feeds(
        tmp_path,
        pcc_residents=[
            {"resident_id": "R1", "source_file": f"r_{month.replace('-', '_')}.csv"}
            for month in months
        ],
        yardi_units=[
            {"unit_id": "U1", "snapshot_date": f"{month}-01"} for month in months
        ],
    )
    january = Period.month_of(date(2026, 1, 1))
    extended_calendar = Period(date(2025, 1, 1), date(2026, 12, 31))
    with pytest.raises(ValueError, match="2026-01-31 reaches outside the calendar"):
        occupancy_trend(spark, folder, Selection(period=january))
    trend = occupancy_trend(
        spark, folder, Selection(period=january, calendar=extended_calendar)
    )
    assert collect_sorted_rows(trend) == [(january.start, 1, 1, 1.0)]

    gold_build(spark, folder, folder, extended_calendar)
    change = measures.occupancy_change(
        open_star(spark, folder), selection=Selection(period=january)
    )
    assert collect_sorted_rows(change) == [(1.0, 1.0, 0.0)]

    cross_year_period = Period(date(2025, 12, 1), january.end)
    cube = measure_cube(spark, folder, periods=[cross_year_period]).filter(
        "scope_name = 'All' AND care_level = 'All'"
    )
    assert collect_sorted_rows(
        cube, "occupied_residents", "resident_days", "occupancy_mom"
    ) == [(1, 62, 0.0)]
    with pytest.raises(ValueError, match="outside the calendar"):
        measure_cube(spark, folder, periods=[cross_year_period], calendar=january)


@pytest.mark.parametrize(
    "selection",
    [
        Selection(),
        Selection(
            regions=["Pacific Northwest"], period=month(3), care_levels=["Memory Care"]
        ),
        Selection(
            period=Period(date(2025, 2, 2), date(2025, 2, 20)), residents="gender = 'F'"
        ),
    ],
)
def test_single_pass_overall_kpis_match_individual_measures(
    spark, messy_dir, selection
):
    messy_star = open_star(spark, messy_dir)
    expected = compute_kpis(messy_star, selection=selection).collect()
    assert_same_rows(compute_overall_kpis(messy_star, selection).collect(), expected)

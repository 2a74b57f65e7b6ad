"""Tests for reports and audits using small synthetic datasets and hand-calculated expected results.

Tables are written as inline CSV. An empty field is null, `03-09` means 2025-03-09, and the `file` column is the
month of the row's source export (January by default).
"""

from __future__ import annotations

import re
from datetime import date
from fractions import Fraction

import pytest

from carelake.catalog import QUERIES
from tests.support import assert_same_rows, collect_sorted_rows, write_feeds


def fields(text: str) -> list[list[str | None]]:
    lines = (line.split(",") for line in text.strip().splitlines())
    return [
        [re.sub(r"^(?=\d\d-\d\d$)", "2025-", field.strip()) or None for field in line]
        for line in lines
    ]


def parse_feed_rows(feed: str, text: str) -> list[dict]:
    header, *records = fields(text)
    rows = [dict(zip(header, record, strict=True)) for record in records]
    return [
        row | {"source_file": f"{feed}_2025_{int(row.get('file', 1)):02d}.csv"}
        for row in rows
    ]


def assert_rows(df, expected: str, ordered: bool = False) -> None:
    parsers = {
        "date": date.fromisoformat,
        "string": str,
        "boolean": "true".__eq__,
        "int": int,
        "bigint": int,
    }
    parsers["double"] = lambda text: float(Fraction(text))
    expected_rows = [
        [
            field and parsers[dtype](field)
            for field, (_, dtype) in zip(record, df.dtypes, strict=True)
        ]
        for record in fields(expected)
    ]
    assert_same_rows(df.collect(), expected_rows, ordered)


@pytest.fixture
def given(spark, tmp_path):
    """Provide a factory that writes input feeds and returns a function to run a named query on them."""

    def make_query_runner(**feeds: str):
        folder = write_feeds(
            tmp_path,
            **{feed: parse_feed_rows(feed, text) for feed, text in feeds.items()},
        )
        return lambda name, **options: QUERIES[name](spark, folder, **options)

    return make_query_runner


def test_move_out_reasons_count_rows_and_break_ties_by_name_with_nulls_last(given):
    run = given(yardi_leases="""
        lease_id, community_id, move_out_date, move_out_reason, file
        L1, C001, 01-05,      Moved, 1
        L1, C001, 01-05,      Moved, 1
        L1, C001, 01-05,      Moved, 2
        L2, C001, 2019-01-01, cost,  1
        L3, C001, 01-05,      Death, 1
        L4, C001, 01-05,      ,      1
        L5, C001, 01-05,      Cost,  1
        L6, C001, ,           Cost,  1
        L7, C002, 01-05,      ,      1
        L8, C002, 01-05,      Other, 1
        L9,     , 01-05,      Other, 1
    """)
    expected = """
        C001, 1, Moved, 2, 6, 33.33
        C001, 2, Cost,  1, 6, 16.67
        C001, 3, Death, 1, 6, 16.67
        C002, 1, Other, 1, 2, 50
        C002, 2,      , 1, 2, 50
    """
    assert_rows(run("top_moveout_reasons"), expected, ordered=True)


def test_monthly_incident_rate_includes_admit_day_and_excludes_discharge_day(given):
    run = given(
        pcc_residents="""
            resident_id, community_id, care_level, admit_date, discharge_date, acuity_score, file
            R1, C001, AL, 01-29, ,      3, 1
            R1, C001, al, 01-29, ,      4, 1
            R1, C001, MC, 01-29, 02-01, 4, 2
            R2, C001,   , 01-10, 01-20, 1, 1
            R3, C001, AL,      , ,      1, 1
            R4, C001, IL, 02-01, ,      1, 1
        """,
        pcc_incidents="""
            resident_id, community_id, incident_date
            R1, C001, 01-31
            R1, C002, 01-31
            R1, C001, 02-01
            R2, C001, 01-15
        """,
    )
    expected = """
        C001, Assisted Living, 01-01, 2, 3,  66.67
        C001,                , 01-01, 0, 10, 0
        C001, Memory Care,     02-01, 1, 0,
    """
    assert_rows(run("incident_rate_monthly"), expected, ordered=True)


def test_reporter_audit_assigns_one_category_per_incident_with_date_and_community(
    given,
):
    run = given(
        pcc_incidents="""
            reported_by, community_id, incident_date
            here,  C001, 01-05
            here,  C001, 01-06
            away,  C001, 01-05
            blank, C001, 01-05
            idle,  C001, 01-05
                 , C001, 01-05
            here,      , 01-05
            here,  C001,
        """,
        adp_shifts="""
            employee_id, community_id, shift_date, hours_worked
            here,  C001, 01-05, 8
            here,      , 01-05, 8
            away,  C002, 01-05, 8
            blank, C002, 01-05, 4
            blank,     , 01-05, 4
            idle,  C001, 01-05, 0
        """,
    )
    assert_rows(run("incident_reporter_audit"), "C001, 01-01, 6, 1, 1, 1, 2, 1")


def test_readmissions_parse_month_first_dates_and_are_flagged_early_within_30_days(
    given,
):
    run = given(pcc_residents="""
        resident_id, admit_date, discharge_date, file
        R1, 1/2/2025, 3/7/2025, 3
        R1, 05-01,    ,         5
        R2, 01-02,    01-10,    1
        R2, 02-09,    ,         2
        R3, 01-02,    03-01,    3
        R3, 02-01,    ,         2
          , 01-02,    01-03,    1
          , 02-02,    ,         2
    """)
    assert_rows(
        run("readmissions"), "R1, 03-07, 05-01, 55, false \n R2, 01-10, 02-09, 30, true"
    )


def test_stays_resolve_outlier_year_by_majority_and_flag_inconsistent_rows(
    spark, given, tmp_path
):
    run = given(pcc_residents="""
        resident_id, admit_date, discharge_date, file
        R1, 01-02,      ,         1
        R1, 2024-01-02, ,         2
        R1, 1/2/2025,   3/7/2025, 3
        R1, 05-01,      03-07,    5
        R1, 2026-05-01, ,         6
        R2, ,           ,         1
        R2, 02-03,      02-10,    2
        R2, 02-10,      ,         2
        R2, 03-01,      ,         3
    """)
    assert_rows(
        run("resident_stays", output_dir=str(tmp_path)),
        """
        R1, 1, 01-02, 03-07,   , 3
        R1, 2, 05-01,      , 55, 2
        R2, 1, 02-03, 02-10,   , 1
        R2, 2, 02-10,      , 0,  2
    """,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "doubtful_stay_rows.parquet")),
        "resident_id",
        "problems",
    ) == [
        ("R1", ["admitted after the month"]),
        ("R1", ["discharged before the admission", "discharged before the month"]),
        ("R2", ["no known admission"]),
    ]


def test_acuity_creep_requires_two_point_rise_without_care_level_increase(given):
    run = given(pcc_residents="""
        resident_id, care_level, acuity_score, file
        R1, AL, 3,   1
        R1, AL, 5,   3
        R1, MC, 99,  4
        R2, AL, 3,   1
        R2, AL, 4.9, 2
        R3, AL, 3,   1
        R3, MC, 8,   2
    """)
    assert_rows(run("acuity_creep"), "R1, Assisted Living, 01-01, 03-01, 3, 5")


def test_work_streak_requires_seven_consecutive_worked_days_across_communities(given):
    days = ["01-28", "01-29", "01-30", "01-31", "02-01", "02-02", "02-03"]
    shifts = [
        f"{employee_id}, C00{1 + day_index % 2}, {day}, {0 if (employee_id, day_index) == ('E2', 6) else 8}"
        for employee_id in ("E1", "E2", "")
        for day_index, day in enumerate(days)
    ]
    run = given(
        adp_shifts="\n".join(
            ["employee_id, community_id, shift_date, hours_worked", *shifts]
        )
    )
    assert_rows(run("work_streaks"), "E1, 01-28, 02-03, 7")


def test_occupancy_reports_regional_measures_and_layer_inventory(given):
    run = given(
        pcc_residents="""
            resident_id, community_id, care_level, admit_date, file
            R1, C001, AL,      01-22, 1
            R2, C001, MC,      01-22, 1
            R3, C001, respite, 01-27, 1
            R1, C002, AL,      01-22, 2
        """,
        yardi_units="""
            unit_id, community_id, unit_type, snapshot_date
            U1, C001, AL, 01-01
            U1, C001, AL, 01-01
            U2, C001, al, 01-01
            U3, C002, IL, 02-01
            U4, C999, IL, 02-01
        """,
        pcc_incidents="resident_id, community_id, incident_date \n R1, C001, 01-25 \n R9, C001, 01-25",
        yardi_leases="resident_id, community_id, move_out_date \n R2, C001, 02-01",
    )
    assert_rows(
        run("occupancy_by_unit_type"),
        """
        C001, 01-01, Assisted Living,    1, 2, 1,  50
        C001, 01-01, Memory Care,        1, 0, -1,
        C002, 02-01, Assisted Living,    1, 0, -1,
        C002, 02-01, Independent Living, 0, 1, 1,  0
    """,
    )
    assert_rows(run("occupancy_anomalies"), "C001, 01-01, 3, 2, 1, 150")
    # The trailing window stops at the latest move-out, so the later months repeat February's rate.
    assert_rows(
        run("regional_measures"),
        """
        Pacific Northwest, 01-01, 3, 2, 1.5, 25, 1, 4,    ,  , 3,
        Pacific Northwest, 02-01, 1, 1, 1,   28,  ,  , 0.5, 1, 1, -0.5
        Pacific Northwest, 03-01,  ,  ,    ,   ,  ,  , 0.5,  ,  ,
        Pacific Northwest, 04-01,  ,  ,    ,   ,  ,  , 0.5,  ,  ,
        Pacific Northwest, 05-01,  ,  ,    ,   ,  ,  , 0.5,  ,  ,
        Pacific Northwest, 06-01,  ,  ,    ,   ,  ,  , 0.5,  ,  ,
    """,
    )
    assert_rows(
        run("layer_inventory").filter(
            "table_name LIKE '%\\_unit%' OR table_name = 'fact_lead'"
        ),
        """
        Bronze, yardi_units,        5
        Silver, yardi_units,        3
        Gold,   fact_unit_snapshot, 3
        Gold,   dim_unit,           3
        Gold,   fact_lead,          0
    """,
    )


def test_export_volume_audit_tolerates_25_percent_deviation_from_median(given):
    months = [1] * 4 + [2] * 5 + [3] * 6 + [4] * 3 + [5] * 2 + [13] * 4
    run = given(hubspot_leads="\n".join(["file", *map(str, months)]))
    assert_rows(
        run("export_volume_audit").filter("source = 'hubspot_leads'").drop("source"),
        """
        01-01, 1, 4, 4, usual
        02-01, 1, 5, 4, usual
        03-01, 1, 6, 4, swollen
        04-01, 1, 3, 4, usual
        05-01, 1, 2, 4, thin
        06-01, 0, 0, 4, missing
             , 1, 4, 4, undated
    """,
    )


def test_data_dictionary_audit_skips_nulls_and_writes_violations(
    spark, given, tmp_path
):
    run = given(yardi_leases="""
        lease_id, move_in_date, move_out_date, move_out_reason
        L1, 01-05, 01-05, Moved
        L2, 01-05, 01-04,
        L3,      , 01-04,
        L4, 01-05, never, Moved
    """)
    audit = run("data_dictionary_audit", output_dir=str(tmp_path))
    assert_rows(
        audit.drop("source", "source_file"),
        "move_out_date, 3, 1 \n move_out_reason, 2, 1",
    )
    violations = spark.read.parquet(str(tmp_path / "violations/yardi_leases.parquet"))
    assert collect_sorted_rows(violations, "lease_id", "broken_rules") == [
        ("L2", ["move_out_date"]),
        ("L4", ["move_out_reason"]),
    ]


def test_rent_revenue_and_unit_utilization_reports(given):
    run = given(
        yardi_units="""
            unit_id, snapshot_date, monthly_rent
            U1, 01-01, 3000
            U1, 01-01, 3100
            U1, 03-01, 3100
            U1, 04-01,
            U1, 05-01, 4000
            U1, 06-01, 3100
        """,
        yardi_leases="""
            lease_id, unit_id, move_in_date, move_out_date, monthly_rate
            L1, U1, 05-22, 06-01, 3100
            L2, U1, 06-01, 06-16, 3200
            L3, U1, 06-01, 06-01, 3100
            L4, U1, 06-15,      ,
        """,
    )
    assert_rows(
        run("unit_rent_history"),
        """
        U1, 1, 3100, 01-01, 05-01, 2
        U1, 2, 4000, 05-01, 06-01, 1
        U1, 3, 3100, 06-01,      , 1
    """,
    )
    assert_rows(
        run("lease_revenue_monthly"),
        ", 05-01, 1, 10, 0, 1000 \n , 06-01, 2, 31, 1, 1600",
    )
    assert_rows(
        run("lease_rate_vs_list_rent"),
        ", 05-01, 1, 1, 3100, 4000, 31/40 \n , 06-01, 2, 0, 6300, 6200, 63/62",
    )
    assert_rows(
        run("unit_turnaround"),
        "L1, U1, 06-01, L2, 0, 100 \n L2, U1, 06-16, , , \n L3, U1, 06-01, L2, 0, 100",
    )
    assert_rows(
        run("unit_double_booking"), "L2, U1, 06-01, 06-16, 1 \n L4, U1, 06-15, , 1"
    )


def test_census_tracks_admissions_transfers_and_care_level_changes(given):
    run = given(pcc_residents="""
        resident_id, community_id, care_level, admit_date, discharge_date, file
        R1, C001, IL, 01-30, ,      1
        R1, C002, IL, 01-30, 02-02, 2
        R1, C002, AL, 01-30, 02-02, 2
        R2, C001, IL, 01-31, ,      1
        R3, C001, IL, ,      ,      2
    """)
    assert_rows(
        run("daily_census"),
        "C001, 01-30, 1, 1 \n C001, 01-31, 2, 1 \n C002, 02-01, 1, 0",
    )
    assert_rows(
        run("census_roll_forward"),
        "C001, 02-01, 2, 1, 0, 1, 1, 1 \n C002, 02-01, 0, 0, 1, 0, 0, 1",
    )
    assert_rows(
        run("care_level_transitions"),
        """
        Independent Living, Assisted Living, 1, 0.5
        Independent Living, Left,            1, 0.5
    """,
    )


def test_incident_care_level_uses_asof_history_with_monthly_snapshot_fallback(given):
    run = given(
        pcc_care_history="""
            resident_id, change_date, new_level, file
            R1, 01-10, IL, 1
            R1, 01-15, il, 1
            R1, 01-20, MC, 1
            R1, 01-20, AL, 2
        """,
        pcc_residents="resident_id, care_level \n R1, IL \n R1, MC",
        pcc_incidents="incident_id, resident_id, incident_date \n I1, R1, 01-09 \n I2, R1, 01-20 \n I3, , 01-20",
    )
    assert_rows(
        run("care_level_intervals"),
        "R1, Independent Living, 01-10, 01-20 \n R1, Assisted Living, 01-20,",
    )
    assert_rows(
        run("incident_care_level_asof"),
        """
        I1, R1, , 01-09, Memory Care,     snapshot,
        I2, R1, , 01-20, Assisted Living, history,  01-20
        I3,   , , 01-20,                , ,
    """,
    )


def test_incidents_before_move_out_length_of_stay_and_discharge_reconciliation(given):
    run = given(
        yardi_leases="""
            lease_id, resident_id, community_id, move_in_date, move_out_date
            L1, R1, C001, 01-20, 01-30
            L2, R2, C001, 01-10, 01-30
            L3, R3, C001, 06-20, 07-01
        """,
        pcc_incidents="""
            resident_id, incident_date, severity
            R1, 2024-12-31, 5
            R1, 01-01,      3
            R1, 01-30,      9
            R2, 01-31,      5
        """,
        pcc_residents="resident_id, discharge_date \n R1, 01-30 \n R2, 02-01 \n R4, 01-30 \n R5,",
    )
    assert_rows(run("incidents_before_moveout"), "C001, , 3, 1, 0, 2, 1/3")
    assert_rows(run("length_of_stay_curve"), "C001, 10, 3, 1, 2/3 \n C001, 20, 1, 1, 0")
    assert_rows(
        run("discharge_lease_reconciliation"),
        """
        R1, 01-30, 01-30, 0,  match
        R2, 02-01, 01-30, -2, dates_differ
        R3,      , 07-01,   , no_discharge
        R4, 01-30,      ,   , no_move_out
    """,
    )


def test_overtime_coverage_retention_and_labor_cost_reports(given):
    run = given(
        adp_shifts="""
            employee_id, community_id, role, shift_date, hours_worked, hourly_rate
            E1, C006, RN,    05-05, 20, 10
            E1, C006, RN,    05-06, 20, 10
            E1, C006, LPN,   05-11, 2,
            E1, C006, RN,    05-12, 0,  10
            E2, C006, Admin, 05-05, 40, 1
            E2, C006, Admin, 06-02, 1,  1
        """,
        pcc_residents="resident_id, community_id, admit_date, file \n R1, C006, 05-30, 5",
    )
    assert_rows(run("overtime_weekly"), "E1, 05-05, 42, 2, 05-11, 3, 1")
    assert_rows(
        run("nurse_coverage_gaps"),
        "C006, 01-01, 05-04, 124, 0 \n C006, 05-07, 06-30, 55, 2",
    )
    assert_rows(
        run("staff_retention_cohorts"),
        "C006, 05-01, 0, 2, 2, 1 \n C006, 05-01, 1, 2, 1, 0.5",
    )
    assert_rows(run("labor_per_resident_day"), "C006, 05-01, 2, 42, 440, 21, 220")
    assert_rows(
        run("labor_cost_rollup")
        .filter("month_start = '2025-05-01'")
        .drop("month_start"),
        """
        role,      Southwest, C006, RN,    3, 0, 1, 40, 400
        role,      Southwest, C006, LPN,   1, 1, 1, 2,
        role,      Southwest, C006, Admin, 1, 0, 1, 40, 40
        community, Southwest, C006,      , 5, 1, 2, 82, 440
        region,    Southwest,     ,      , 5, 1, 2, 82, 440
        total,              ,     ,      , 5, 1, 2, 82, 440
    """,
    )


def test_audits_detect_duplicate_late_orphaned_and_unparseable_shifts(given):
    run = given(adp_shifts="""
        shift_id, shift_date, hours_worked, file
        S1, 01-05,      8h, 1
        S1, 01-05,      8h, 1
        S1, 01-05,      8h, 3
        S2, 2024-12-31, 8,  1
        S2,           ,   , 1
    """)
    duplicate_counts = run("dedup_across_files").select(
        "shift_id", "copies", "file_count"
    )
    assert_rows(duplicate_counts, "S1, 3, 2 \n S2, 1, 1 \n S2, 1, 1")
    assert_rows(
        run("repeated_key_audit"), "fact_shift, S1, , 2, 1 \n fact_shift, S2, , 2, 2"
    )
    assert_rows(
        run("orphan_key_audit").filter("fact_rows > 0"),
        """
        fact_shift, dim_community, 4, 4, 0, 0
        fact_shift, dim_date,      4, 1, 1, 1
    """,
    )
    assert_rows(
        run("late_row_audit").drop("source"),
        """
        2024-12-01, 01-01, 1, 1, 1, 1
        01-01,      01-01, 0, 1, 1, 0.5
        01-01,      03-01, 2, 1, 2, 1
    """,
    )
    assert_rows(
        run("coercion_loss_audit")
        .filter("row_count = 4")
        .drop("source", "source_file"),
        """
        shift_date,   4, 3, 0, 0,
        hours_worked, 4, 3, 2, 2/3, 8h
        hourly_rate,  4, 0, 0,    ,
    """,
    )


def test_lead_funnel_and_review_scorecard(given):
    run = given(
        hubspot_leads="""
            created_date, tour_date, move_in_date, status, lost_reason
            01-01,      01-02, 01-11, Won,
            01-01,           , 01-04, Won,
            01-09,           , 01-04, Won,
            01-01,           ,      , Lost, Price
            01-01,           ,      , Lost, Distance
            01-01,           ,      , won,
            2024-12-31,      ,      , Lost, Price
        """,
        gbp_reviews="""
            community_id, review_date, rating, responded_at
            C001, 01-10, 2,
            C001, 01-10, 5, 01-13
            C001, 03-10, 5, 03-09
            C001, 04-10, 0,
        """,
    )
    assert_rows(run("lead_funnel"), ", , 6, 1, 0, 3, 2, 0.6, 6.5, Distance")
    assert_rows(
        run("review_scorecard"),
        """
        C001, 01-01, 2, 3.5, 3.5, 0.5, 3, 1
        C001, 03-01, 1, 5,   4,   1,    , 0
        C001, 04-01, 1,    , 5,   0,    , 0
    """,
    )

from __future__ import annotations

import pytest

from carelake.plans.gold import GOLD_TABLES, open_star
from carelake.semantic.dashboard import KPI_COLUMNS, compute_kpis
from carelake.semantic.security import (
    COMMUNITY_DIRECTOR,
    REGIONAL_DIRECTOR,
    SECURED_TABLES,
    ConflictingAccessError,
    read_users,
    rls_region,
    apply_row_level_security,
    secured_kpis,
)
from tests.support import assert_same_rows, collect_sorted_rows


@pytest.fixture
def view(spark, messy_dir):
    def open_secured_star(role, email):
        return apply_row_level_security(
            open_star(spark, messy_dir), read_users(spark, messy_dir, role), role, email
        )

    return open_secured_star


def test_regional_director_row_counts_match_access_review(spark, messy_dir, view):
    visible_counts_df = view(REGIONAL_DIRECTOR, "A@x.EXAMPLE").row_counts(
        SECURED_TABLES
    )
    access_review_df = rls_region(spark, messy_dir).filter("email = 'a@x.example'")
    assert collect_sorted_rows(visible_counts_df) == collect_sorted_rows(
        access_review_df, "table_name", "visible_rows"
    )


def test_community_director_sees_only_residents_with_records_in_own_community(view):
    star = view(COMMUNITY_DIRECTOR, "g@x.example")
    facts = [
        star.table(name).collect()
        for name in ("fact_resident_month", "fact_incident", "fact_lease")
    ]
    assert {row.community_id for rows in facts for row in rows} == {"C010"}
    resident_ids = {row.resident_id for row in star.table("dim_resident").collect()}
    assert resident_ids and resident_ids <= {
        row.resident_id for rows in facts for row in rows
    } - {None}


@pytest.mark.parametrize(
    ("role", "email"),
    [(REGIONAL_DIRECTOR, "a@x.example"), (COMMUNITY_DIRECTOR, "g@x.example")],
)
def test_single_user_kpis_match_secured_kpis_report(
    spark, messy_dir, view, role, email
):
    user_kpis_df = compute_kpis(view(role, email)).select(*KPI_COLUMNS)
    report_df = secured_kpis(spark, messy_dir).filter(
        f"email = '{email}' AND access_role = '{role.name}'"
    )
    assert_same_rows(
        user_kpis_df.collect(), collect_sorted_rows(report_df, *KPI_COLUMNS)
    )


@pytest.mark.parametrize(
    "email",
    ["stranger@x.example", "c@x.example", "d@x.example", "e@x.example", "f@x.example"],
)
def test_unknown_user_or_region_returns_no_secured_rows(view, email):
    counts_df = view(REGIONAL_DIRECTOR, email).row_counts(GOLD_TABLES)
    assert collect_sorted_rows(counts_df.filter("row_count > 0")) == [
        ("dim_care_level", 3),
        ("dim_date", 365),
    ]


@pytest.mark.parametrize(
    ("role", "email"),
    [(REGIONAL_DIRECTOR, "b@x.example"), (COMMUNITY_DIRECTOR, "i@x.example")],
)
def test_conflicting_access_mappings_raise_error(view, role, email):
    with pytest.raises(ConflictingAccessError):
        view(role, email)

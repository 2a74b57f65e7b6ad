from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from carelake.audits.identity import resident_identity_clusters
from carelake.domain import UNKNOWN_BIRTH_DATE
from carelake.plans.silver import silver_residents
from tests.support import assert_same_rows, collect_sorted_rows, sample_dir, write_feeds


def match_residents_brute_force(residents) -> list[tuple]:
    def normalize_name(name):
        return (name or "").strip().lower() or None

    def normalize_dob(dob):
        return None if dob == UNKNOWN_BIRTH_DATE else dob

    records = {
        (
            row.resident_id,
            normalize_name(row.first_name),
            normalize_name(row.last_name),
            normalize_dob(row.dob),
            row.admit_date,
        )
        for row in residents
        if row.resident_id is not None
    }
    cluster_by_id = {record[0]: record[0] for record in records}
    for left, right in combinations(records, 2):
        if sum(a is not None and a == b for a, b in zip(left[1:], right[1:])) >= 3:
            target_cluster, source_cluster = sorted(
                [cluster_by_id[left[0]], cluster_by_id[right[0]]]
            )
            cluster_by_id = {
                key: target_cluster if value == source_cluster else value
                for key, value in cluster_by_id.items()
            }
    cluster_sizes = Counter(cluster_by_id.values())
    return [(key, value, cluster_sizes[value]) for key, value in cluster_by_id.items()]


@pytest.mark.parametrize("tables", ["sample", "messy_dir", "empty_dir"])
def test_clusters_match_brute_force_pairwise_comparison(spark, request, tables):
    data_dir = (
        sample_dir("sf0.001") if tables == "sample" else request.getfixturevalue(tables)
    )
    expected = match_residents_brute_force(silver_residents(spark, data_dir).collect())
    assert_same_rows(resident_identity_clusters(spark, data_dir).collect(), expected)


def test_transitive_matches_form_one_cluster(spark, tmp_path):
    # The names and dates are synthetic.
    residents = [
        ("R5", "Ada", "Oak", "1940-01-01", "2025-01-01"),
        ("R2", "Ida", " OAK", "1940-01-01", "2025-01-01"),
        ("R4", "ida", "Elm", "1940-01-01", "2025-01-01"),
        ("R1", "Ida", "Elm", "1941-01-01", "2025-01-01"),
        ("R3", "Ida", "Elm", "1941-01-01", "2025-02-02"),
        ("R6", "Bo", "Fir", "1900-01-01", None),
        ("R7", "Bo", "Fir", "1900-01-01", None),
        ("R8", " ", "Zoë", "1950-01-01", "2025-03-03"),
        ("R9", " ", "Zoe", "1950-01-01", "2025-03-03"),
    ]
    columns = ("resident_id", "first_name", "last_name", "dob", "admit_date")
    data_dir = write_feeds(
        tmp_path, pcc_residents=[dict(zip(columns, resident)) for resident in residents]
    )
    linked_rows = [(f"R{i}", "R1", 5) for i in range(1, 6)]
    singleton_rows = [(f"R{i}", f"R{i}", 1) for i in range(6, 10)]
    assert (
        collect_sorted_rows(resident_identity_clusters(spark, data_dir))
        == linked_rows + singleton_rows
    )

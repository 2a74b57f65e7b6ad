from __future__ import annotations

import os
import re
import time
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from carelake.domain import INCIDENTS, LEASES, RESIDENTS, SHIFTS, UNITS
from carelake.plans import gold
from carelake.plans.incremental import open_current_leases
from carelake.plans.silver import silver_residents
from carelake.reports.labor import build_shift_aggregates
from carelake.reports.occupancy import monthly_occupancy
from carelake.sources.filesystem import Folder
from carelake.streaming.housing import (
    LeaseStatusStream,
    OccupancyStream,
    compute_lease_totals,
)
from carelake.streaming.incidents import (
    FallEpisodeStream,
    IncidentCareLevelStream,
    IncidentWindowStream,
)
from carelake.streaming.ingest import ExportIngestStream
from carelake.streaming.labor import ShiftLaborStream
from tests.messy_feeds import generate_messy_rows
from tests.support import assert_same_rows, collect_sorted_rows, write_feed, write_files


class StreamingJobHarness:
    """Writes input files for a streaming job and recreates the job on each run to simulate a restart."""

    def __init__(self, spark, folder, job_type):
        self.inbox = folder / "inbox"
        self.job = lambda: job_type(spark, str(self.inbox), str(folder / "out"))
        self._files = 0

    def arrive(self, feed, rows):
        """Write an input file with an older modification time than the previous one, to simulate a late export."""
        self._files += 1
        temp_path = self.inbox / feed / ".upload"
        write_feed(temp_path, feed, rows)
        mtime = time.time() - self._files * 30 * 86_400
        os.utime(temp_path, (mtime, mtime))
        temp_path.rename(temp_path.with_name(f"{self._files}.parquet"))
        return self

    def run(self):
        self.job().catch_up()
        return self.job().result()

    def crash(self, moment: str):
        """Run the job and inject a failure just "before" or "after" the first table commit."""
        original_create = Folder.create

        def failing_create(folder, name, text):
            if moment == "after":
                original_create(folder, name, text)
            raise OSError("power cut")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Folder, "create", failing_create)
            self.job().catch_up()
        return self


@pytest.fixture
def harness(spark, tmp_path, monkeypatch):
    """Return a harness factory, with keyed tables compacting from the second step so short tests cover compaction."""
    monkeypatch.setattr("carelake.sources.commits.ABSORBED_STEPS", 2)
    return lambda job_type: StreamingJobHarness(spark, tmp_path, job_type)


def make_incident(
    incident_id: str, incident_date: str, severity: str = "1", **overrides
) -> dict:
    defaults = {"resident_id": "R1", "community_id": "C001", "incident_type": "Fall"}
    return (
        defaults
        | {
            "incident_id": incident_id,
            "incident_date": incident_date,
            "severity": severity,
        }
        | overrides
    )


@pytest.mark.parametrize("moment", ["before", "after"])
def test_daily_labor_recovers_from_crash_and_deduplicates_across_batches(
    spark, harness, messy_dir, moment
):
    rows = generate_messy_rows(SHIFTS)
    stream = harness(ShiftLaborStream)
    stream.arrive(SHIFTS, rows[:1000]).run()
    totals = (
        stream.arrive(SHIFTS, rows[900:2000])
        .crash(moment)
        .arrive(SHIFTS, rows[1500:])
        .run()
    )
    shifts = gold.fact_shift(spark, messy_dir)
    assert_same_rows(
        totals.collect(),
        shifts.groupBy("community_id", "shift_date")
        .agg(*build_shift_aggregates())
        .collect(),
    )
    quarantined_count = stream.job().quarantine.read().count()
    assert quarantined_count + shifts.count() == len(
        {tuple(row.values()) for row in rows}
    )


@pytest.mark.parametrize("feeds", [(RESIDENTS, UNITS), (UNITS, RESIDENTS)])
def test_occupancy_is_independent_of_feed_arrival_order(
    spark, harness, messy_dir, feeds
):
    first, second = feeds
    stream = harness(OccupancyStream)
    stream.arrive(first, generate_messy_rows(first)[:300]).run()
    rates = (
        stream.arrive(second, generate_messy_rows(second))
        .arrive(first, generate_messy_rows(first)[200:])
        .run()
    )
    assert_same_rows(rates.collect(), monthly_occupancy(spark, messy_dir).collect())


def test_lease_transfer_or_move_out_retracts_previous_contribution(harness):
    def make_lease(month: int, community_id: str, move_out: str | None = None) -> dict:
        row = {
            "lease_id": "L1",
            "community_id": community_id,
            "monthly_rate": "100",
            "move_out_date": move_out,
        }
        return row | {"source_file": f"yardi_leases_2025_0{month}.csv"}

    stream = harness(LeaseStatusStream)
    assert collect_sorted_rows(
        stream.arrive(LEASES, [make_lease(1, "C001")]).run()
    ) == [("C001", 1, 0, 100)]
    assert collect_sorted_rows(
        stream.arrive(LEASES, [make_lease(2, "C002", "2025-02-09")]).run()
    ) == [("C002", 0, 1, 0)]
    assert collect_sorted_rows(
        stream.arrive(LEASES, [make_lease(3, "C003")]).run()
    ) == [("C002", 0, 1, 0)]


def test_streaming_lease_totals_match_batch_totals(spark, harness, messy_dir):
    rows = generate_messy_rows(LEASES)
    stream = harness(LeaseStatusStream)
    totals = (
        stream.arrive(LEASES, rows[200:])
        .crash("after")
        .arrive(LEASES, rows[:200])
        .run()
    )
    assert_same_rows(
        totals.collect(),
        compute_lease_totals(open_current_leases(spark, messy_dir)).collect(),
    )


def test_each_incident_is_counted_in_seven_sliding_windows(harness):
    stream = harness(IncidentWindowStream)
    stream.arrive(
        INCIDENTS,
        [make_incident("I1", "2025-03-09", "5"), make_incident("I2", "never")],
    ).run()
    duplicate = make_incident(
        "I1", "2025-03-09", "5.0", source_file="pcc_incidents_2025_04.csv"
    )
    windows = stream.arrive(
        INCIDENTS, [duplicate, make_incident("I3", "2025-03-03")]
    ).run()
    assert windows.count() == 13 and windows.agg(
        F.sum("incidents"), F.sum("severe_incidents")
    ).first() == (14, 7)
    assert collect_sorted_rows(windows.filter("incidents = 2")) == [
        ("C001", "Fall", date(2025, 3, 3), date(2025, 3, 9), 2, 1)
    ]


def test_late_arriving_fall_merges_two_episodes(harness):
    stream = harness(FallEpisodeStream)
    falls = [
        make_incident("I1", "2025-03-01", "9"),
        make_incident("I2", "2025-03-01", "0"),
        make_incident("I3", "2025-03-29", "2"),
        make_incident("I4", "2025-04-12"),
        make_incident("I5", "2025-04-27"),
        make_incident("I6", "2025-04-20", incident_type="fall"),
    ]
    assert collect_sorted_rows(stream.arrive(INCIDENTS, falls).run()) == [
        ("R1", date(2025, 3, 1), date(2025, 3, 1), 2, None),
        ("R1", date(2025, 3, 29), date(2025, 4, 12), 2, 2),
    ]
    late_rows = [falls[0], make_incident("I7", "2025-03-15", "4", community_id="C002")]
    assert collect_sorted_rows(
        stream.arrive(INCIDENTS, late_rows).crash("before").run()
    ) == [("R1", date(2025, 3, 1), date(2025, 4, 12), 5, 4)]


@pytest.mark.parametrize("moment", ["before", "after"])
def test_incidents_join_to_snapshots_exactly_once(spark, harness, messy_dir, moment):
    incidents = generate_messy_rows(INCIDENTS)
    residents = generate_messy_rows(RESIDENTS)
    stream = harness(IncidentCareLevelStream)
    assert stream.arrive(INCIDENTS, incidents[:250]).run().isEmpty()
    stream.arrive(RESIDENTS, residents[:300]).crash(moment)
    actual = (
        stream.arrive(INCIDENTS, incidents[200:])
        .arrive(RESIDENTS, residents[250:])
        .run()
    )

    incidents_with_month = gold.fact_incident(spark, messy_dir).withColumn(
        "snapshot_date", F.trunc("incident_date", "month")
    )
    expected = incidents_with_month.join(
        gold.fact_resident_month(spark, messy_dir),
        ["resident_id", "community_id", "snapshot_date"],
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected, *actual.columns)


def test_exports_are_ingested_into_silver_exactly_once(harness):
    stream = harness(ExportIngestStream)
    write_files(
        stream.inbox,
        {
            "bad.csv": "a\n1,2\n",
            "zero.csv": "",
            "old/units.csv": "a\n1\n",
            "a.txt": "a\n",
        },
    )
    assert collect_sorted_rows(stream.run()) == [
        ("bad.csv", "bad", "REJECTED", 0, 0, 0)
    ]

    write_files(
        stream.inbox,
        {"units_2025_02.csv": "unit_id,community_id\nU1,C001\nU1,C001\nU2,HQ\nU2,HQ\n"},
    )
    stream.crash("before")
    write_files(
        stream.inbox,
        {
            "units_2025_01.csv": 'monthly_rent,note,unit_id\n4e3,"a\nb",U3\n',
            "units_2025_03.csv": "unit_id\n",
            "my list [1].csv": "a\n1\n",
        },
    )
    assert collect_sorted_rows(stream.run()) == [
        ("bad.csv", "bad", "REJECTED", 0, 0, 0),
        ("my list [1].csv", "my list [1]", "PROCESSED", 1, 0, 1),
        ("units_2025_01.csv", "units", "PROCESSED", 1, 0, 1),
        ("units_2025_02.csv", "units", "PROCESSED", 4, 1, 1),
        ("units_2025_03.csv", "units", "PROCESSED", 0, 0, 0),
    ]
    silver = stream.job().table("silver", "units")
    assert collect_sorted_rows(
        silver, "unit_id", "community_id", "monthly_rent", "note"
    ) == [
        ("U1", "C001", None, None),
        ("U3", None, 4000, "a\nb"),
    ]


def test_reports_handle_schema_evolution_across_batches(spark, harness):
    stream = harness(ExportIngestStream)
    for month, content in enumerate(
        ["resident_id\nR1\n", "acuity_score,resident_id,mobility_status\n7,R2,Cane\n"],
        1,
    ):
        write_files(stream.inbox, {f"pcc_residents_2025_0{month}.csv": content})
        stream.run()
    residents = silver_residents(spark, stream.job().root)
    assert collect_sorted_rows(
        residents.drop("source_file", "ingestion_timestamp")
    ) == [("R1", None, None), ("R2", 7, "Cane")]
    resident_months = gold.fact_resident_month(spark, stream.job().root)
    assert collect_sorted_rows(resident_months, "resident_id", "acuity_score") == [
        ("R1", None),
        ("R2", 7),
    ]


def test_hidden_files_are_ingested_exactly_once(harness):
    stream = harness(ExportIngestStream)
    write_files(stream.inbox, {"_x_2025_01.csv": "a\n1\n"})
    stream.run()
    write_files(stream.inbox, {"_x_2025_02.csv": "a\n1\n2\n", "y.csv": "a\n1\n"})
    assert collect_sorted_rows(stream.run(), "file_name", "silver_rows") == [
        ("_x_2025_01.csv", 1),
        ("_x_2025_02.csv", 2),
        ("y.csv", 1),
    ]


def test_polling_job_processes_files_as_they_arrive(harness):
    stream = harness(LeaseStatusStream)
    (query,) = stream.job().start("100 milliseconds")
    try:
        for count in (1, 2):
            stream.arrive(LEASES, [{"lease_id": f"L{count}", "community_id": "C001"}])
            deadline = time.monotonic() + 60
            while (
                len(stream.job().totals.steps()) < count and time.monotonic() < deadline
            ):
                query.processAllAvailable()
            assert collect_sorted_rows(stream.job().result(), "running_leases") == [
                (count,)
            ]
    finally:
        query.stop()


def test_duplicates_are_partially_aggregated_in_jvm_before_state_store(harness, capsys):
    stream = harness(IncidentWindowStream).arrive(
        INCIDENTS, [make_incident("I1", "2025-03-09")] * 30_000
    )
    (query,) = stream.job().start()
    query.awaitTermination()
    query.explain()
    operators = re.findall(
        r"Exchange|partial_min|InArrow|Python|FileScan", capsys.readouterr().out
    )
    assert operators == ["Exchange", "partial_min", "FileScan"]
    assert collect_sorted_rows(stream.job().result(), "incidents") == [(1,)] * 7


def get_parquet_row_counts(folder) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")]


@pytest.mark.parametrize(
    ("job_type", "feed"),
    [
        (FallEpisodeStream, INCIDENTS),
        (LeaseStatusStream, LEASES),
        (IncidentCareLevelStream, INCIDENTS),
    ],
)
def test_single_row_batch_has_bounded_write_amplification(
    spark, tmp_path, job_type, feed
):
    rows = [
        make_incident(
            f"I{n}", "2025-03-09", resident_id=f"R{n % 1000}", lease_id=f"L{n % 1000}"
        )
        for n in range(2001)
    ]
    stream = StreamingJobHarness(spark, tmp_path, job_type)
    stream.arrive(feed, rows[1:]).run()
    initial_row_count = sum(get_parquet_row_counts(tmp_path / "out"))
    stream.arrive(feed, rows[:1]).run()
    assert (
        initial_row_count >= 1000
        and 0 < sum(get_parquet_row_counts(tmp_path / "out")) - initial_row_count <= 3
    )


def test_skewed_resident_join_is_distributed_across_tasks(harness, tmp_path, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    snapshots = [
        {"resident_id": "R1", "community_id": "C001", "first_name": str(n)}
        for n in range(200)
    ]
    stream = harness(IncidentCareLevelStream).arrive(RESIDENTS, snapshots)
    stream.arrive(
        INCIDENTS, [make_incident(f"I{n}", "2025-01-09") for n in range(1000)]
    ).run()
    rows_per_task = get_parquet_row_counts(tmp_path / "out/incident_care_level")
    assert (
        sum(rows_per_task) == 200_000
        and max(rows_per_task) < 100_000
        and sum(get_parquet_row_counts(tmp_path / "out/seen_snapshots")) == 1
    )


def test_correcting_extreme_rate_causes_no_precision_loss(harness):
    rates = {"L1": "4150.25", "L2": "1e300", "L3": "-5e-324", "L4": "0"}
    stream = harness(LeaseStatusStream)
    stream.arrive(
        LEASES,
        [
            {"lease_id": lease_id, "monthly_rate": rate}
            for lease_id, rate in rates.items()
        ],
    ).run()
    correction = {
        "lease_id": "L2",
        "monthly_rate": "100",
        "source_file": "yardi_leases_2025_02.csv",
    }
    assert collect_sorted_rows(stream.arrive(LEASES, [correction]).run()) == [
        (None, 4, 0, 4250.25)
    ]


def test_job_preserves_session_config(spark, harness):
    original_conf = spark.conf.getAll
    assert harness(LeaseStatusStream).run().isEmpty()
    assert spark.conf.getAll == original_conf and not spark.streams.active

"""Streaming jobs for incident monitoring."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from carelake.domain import SEVERE_RANGE, SEVERITY_RANGE
from carelake.functions.dates import month_start
from carelake.functions.numbers import null_if_out_of_range
from carelake.operators.dedup import with_fingerprint
from carelake.operators.frames import union_all
from carelake.operators.skew import salted_join
from carelake.sources.commits import AppendTable, KeyedLog, KeyedTable, VersionedTable
from carelake.streaming.jobs import (
    StreamingJob,
    update_running_totals,
    deduplicate_stream,
    foreach_batch_with_step,
)

WINDOW_DAYS = 7
EPISODE_GAP_DAYS = 14

_MAX_EXPLODE_SIZE = 10_000
_MATCH_COLUMNS = "resident_id string, community_id string, snapshot_date date"
_MATCH_KEYS = ["resident_id", "community_id", "snapshot_date"]


def aggregate_sliding_windows(
    daily_counts: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Sum daily incident counts over sliding windows of `days` days with a one-day slide."""
    return (
        daily_counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(
            "community_id",
            "incident_type",
            F.date_sub("incident_date", "age").alias("window_start"),
        )
        .agg(
            F.sum("incidents").alias("incidents"),
            F.sum("severe_incidents").alias("severe_incidents"),
        )
        .withColumn("window_end", F.date_add("window_start", days - 1))
    )


class IncidentWindowStream(StreamingJob):
    """Count distinct incidents in sliding seven-day windows, by community and type.

    Each micro-batch is pre-aggregated by day, so only the daily counts are exploded into their seven windows.
    """

    @cached_property
    def windows(self) -> VersionedTable:
        """The table of incident counts per window."""
        schema = (
            "community_id string, incident_type string, window_start date, window_end date, incidents long, "
            "severe_incidents long"
        )
        return VersionedTable(self.spark, f"{self.root}/incident_windows", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        valid_incidents = self.read_fact("fact_incident").dropna(
            subset=["community_id", "incident_date"]
        )
        deduplicated = deduplicate_stream(
            with_fingerprint(valid_incidents),
            "community_id",
            "incident_type",
            "incident_date",
            "severity",
        )
        return {"incident_windows": foreach_batch_with_step(deduplicated, self._take)}

    def _take(self, incidents: DataFrame, step: int) -> None:
        keys = ["community_id", "incident_type"]
        daily_counts = incidents.groupBy(*keys, "incident_date").agg(
            F.count("*").alias("incidents"),
            F.count_if(F.col("severity").between(*SEVERE_RANGE)).alias(
                "severe_incidents"
            ),
        )
        update_running_totals(
            self.windows,
            step,
            aggregate_sliding_windows(daily_counts),
            [*keys, "window_start", "window_end"],
        )

    def result(self) -> DataFrame:
        return self.windows.read()


def merge_fall_episodes(intervals: DataFrame) -> DataFrame:
    """Merge each resident's fall intervals that overlap or are at most 14 days apart. Expects at most one per day."""
    resident_window = Window.partitionBy("resident_id").orderBy(
        "first_fall", "last_fall"
    )
    max_previous_end = F.max("last_fall").over(
        resident_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "opens", F.datediff("first_fall", max_previous_end) > EPISODE_GAP_DAYS
    )
    return (
        flagged.withColumn("episode", F.count_if("opens").over(resident_window))
        .groupBy("resident_id", "episode")
        .agg(
            F.min("first_fall").alias("first_fall"),
            F.max("last_fall").alias("last_fall"),
            F.sum("falls").alias("falls"),
            F.max("max_severity").alias("max_severity"),
        )
    )


class FallEpisodeStream(StreamingJob):
    """Sessionize each resident's falls into episodes of two or more falls with gaps of at most 14 days.

    Each micro-batch is aggregated by day and merged with the stored episodes of the affected residents only, so a
    late-arriving fall can extend an episode or merge two. Each episode is stored as a summary row, not a list of falls.
    """

    @cached_property
    def episodes(self) -> KeyedTable:
        """The episode table, including episodes with only one fall so far."""
        schema = "resident_id string, first_fall date, last_fall date, falls long, max_severity double"
        return KeyedTable(
            self.spark, f"{self.root}/fall_episodes", schema, ["resident_id"]
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        reported_falls = self.read_fact("fact_incident").filter(
            F.col("incident_type") == "Fall"
        )
        valid_falls = reported_falls.dropna(subset=["resident_id", "incident_date"])
        falls = deduplicate_stream(
            with_fingerprint(valid_falls), "resident_id", "incident_date", "severity"
        )
        return {"fall_episodes": foreach_batch_with_step(falls, self._take)}

    def _take(self, falls: DataFrame, step: int) -> None:
        daily_falls = falls.groupBy(
            "resident_id", F.col("incident_date").alias("first_fall")
        ).agg(
            F.count("*").alias("falls"),
            F.max(null_if_out_of_range("severity", SEVERITY_RANGE)).alias(
                "max_severity"
            ),
        )
        intervals = self.episodes.lookup(falls, step).unionByName(
            daily_falls.withColumn("last_fall", F.col("first_fall"))
        )
        self.episodes.publish(step, merge_fall_episodes(intervals))

    def result(self) -> DataFrame:
        return self.episodes.read().filter(F.col("falls") > 1)


class IncidentCareLevelStream(StreamingJob):
    """Join each incident to the snapshots for the same resident, community and month.

    Either side may arrive arbitrarily late. A stream-stream join would skew state by concentrating all rows
    for the placeholder resident in a few tasks. Instead, both sides are stored as Parquet, and each
    micro-batch is matched to the stored rows for its keys with a salted join.
    """

    @cached_property
    def incidents(self) -> KeyedLog:
        """The incidents seen so far."""
        schema = (
            f"{_MATCH_COLUMNS}, incident_id string, incident_date date, severity double"
        )
        return KeyedLog(self.spark, f"{self.root}/seen_incidents", schema, _MATCH_KEYS)

    @cached_property
    def snapshots(self) -> KeyedLog:
        """The snapshots seen so far, with a row count (`copies`) per care level and acuity score."""
        schema = (
            f"{_MATCH_COLUMNS}, care_level string, acuity_score double, copies long"
        )
        return KeyedLog(self.spark, f"{self.root}/seen_snapshots", schema, _MATCH_KEYS)

    @cached_property
    def matches(self) -> AppendTable:
        """The table of joined incident-snapshot pairs."""
        schema = (
            "incident_id string, resident_id string, community_id string, incident_date date, "
            "severity double, care_level string, acuity_score double"
        )
        return AppendTable(self.spark, f"{self.root}/incident_care_level", schema)

    def writers(self) -> dict[str, DataStreamWriter]:
        incidents = self.read_fact("fact_incident", fingerprinted=True)
        snapshots = self.read_fact("fact_resident_month", fingerprinted=True)
        combined = union_all(
            [
                incidents.withColumn("snapshot_date", month_start("incident_date")),
                snapshots,
            ]
        )
        deduplicated = deduplicate_stream(
            combined.dropna(subset=_MATCH_KEYS),
            *self.incidents.columns,
            "care_level",
            "acuity_score",
        )
        return {
            "incident_care_level": foreach_batch_with_step(deduplicated, self._take)
        }

    def _take(self, batch_df: DataFrame, step: int) -> None:
        is_incident = F.col("incident_date").isNotNull()
        self.incidents.publish(step, batch_df.filter(is_incident))
        self.snapshots.publish(
            step,
            _aggregate_snapshot_counts(
                batch_df.filter(~is_incident).withColumn("copies", F.lit(1))
            ),
        )

        incidents = self.incidents.added_by(step)
        snapshots = self.snapshots.added_by(step)
        new_incident_matches = _join_incidents_to_snapshots(
            incidents,
            _aggregate_snapshot_counts(self.snapshots.lookup(incidents, step + 1)),
        )
        self.matches.publish(
            step,
            new_incident_matches.union(
                _join_incidents_to_snapshots(
                    self.incidents.near(snapshots, step), snapshots
                )
            ),
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def _aggregate_snapshot_counts(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(*_MATCH_KEYS, "care_level", "acuity_score").agg(
        F.sum("copies").alias("copies")
    )


def _join_incidents_to_snapshots(
    incidents: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return one row per incident and snapshot copy. Copies are exploded after the join, in bounded chunks."""
    joined = salted_join(incidents, snapshots, _MATCH_KEYS, "inner")
    chunks = joined.withColumn(
        "left", F.explode(F.sequence("copies", F.lit(1), F.lit(-_MAX_EXPLODE_SIZE)))
    )
    return chunks.withColumn(
        "copy",
        F.explode(F.sequence(F.lit(1), F.least("left", F.lit(_MAX_EXPLODE_SIZE)))),
    )

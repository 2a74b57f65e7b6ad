"""Parquet tables with atomic, numbered commits (steps), for jobs that may be interrupted at any time.

Each step writes its own data directory and then a commit marker. Readers only load committed steps,
so they never see partial writes, and a restarted job simply rewrites the uncommitted step. Each table
supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.operators.frames import create_local_dataframe
from carelake.sources.filesystem import Folder, escape_glob_path

# Compaction factor for keyed tables: every 16th step compacts the last 16, every 256th the last 256, and so on.
ABSORBED_STEPS = 16

_NUM_HASH_BUCKETS = 4096
_MAX_BUCKETS_IN_FILTER = 512


class _SteppedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._markers = Folder(spark, f"{self.path}/_commits")

    def steps(self) -> list[int]:
        """Return the committed step numbers in ascending order."""
        return sorted(int(name) for name in self._markers.names() if name.isdigit())

    def next_step(self) -> int:
        """Return the next step number, starting at 1."""
        return max(self.steps(), default=0) + 1

    def is_committed(self, step: int) -> bool:
        """Return whether the step has a commit marker."""
        return self._markers.has(str(step))

    def stage(self, step: int, df: DataFrame) -> None:
        """Write a step's rows without committing them, overwriting any output from an interrupted attempt."""
        if self.is_committed(step):
            raise ValueError(f"Step {step} of {self.path} is already committed")
        self._write(step, df)

    def commit(self, step: int, files: Sequence[str] = ()) -> None:
        """Make a staged step visible to readers and record the export files it ingested."""
        self._markers.create(str(step), json.dumps({"files": list(files)}))

    def publish(self, step: int, df: DataFrame, files: Sequence[str] = ()) -> None:
        """Stage and commit a step idempotently. Replaying a committed step is a no-op."""
        if not self.is_committed(step):
            self.stage(step, df)
            self.commit(step, files)

    def live_steps(self, before: int | None = None) -> list[int]:
        """Return the steps in the current snapshot, or in the snapshot preceding step `before`."""
        return [step for step in self.steps() if before is None or step < before]

    def superseded(self) -> list[str]:
        """Return directories that are safe to expire: not needed to read the table or replay its last step."""
        steps = self.steps()
        retained_steps = {*self.live_steps(), *self.live_steps(max(steps, default=0))}
        return [self._location(step) for step in steps if step not in retained_steps]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding step `before`. It is empty before the first commit."""
        return self.read_steps(self.live_steps(before))

    def recorded_files(self) -> set[str]:
        """Return the export files ingested by the committed steps."""
        files: set[str] = set()
        for step in self.steps():
            with self._markers.open_lines(str(step)) as lines:
                files.update(json.loads(next(lines))["files"])
        return files

    def read_steps(self, steps: Sequence[int]) -> DataFrame:
        """Read the rows stored in the given steps."""
        if not steps:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = [escape_glob_path(self._location(step)) for step in steps]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, step: int, df: DataFrame) -> None:
        df.select(*self.columns).write.mode("overwrite").parquet(self._location(step))

    def _location(self, step: int) -> str:
        return f"{self.path}/step-{step:08d}"


class VersionedTable(_SteppedTable):
    """A table where each step is a full snapshot. Older versions remain readable."""

    def live_steps(self, before: int | None = None) -> list[int]:
        return super().live_steps(before)[-1:]


class AppendTable(_SteppedTable):
    """An append-only table. Committed rows are never rewritten."""


class KeyedLog(_SteppedTable):
    """An append-only table that supports selective key lookups without a full scan.

    Rows are sorted by hash bucket (`_slice`), so Parquet page statistics can prune the other buckets. Step numbers
    must be consecutive. Periodic compaction keeps the number of live directories logarithmic in the step count.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, path, f"{schema}, _step int, _slice int")
        self.columns = self.columns[:-2]
        self.keys = list(keys)

    def live_steps(self, before: int | None = None) -> list[int]:
        step = max(super().live_steps(before), default=0)
        steps = []
        while step > 0:
            steps.insert(0, step)
            step -= _count_covered_steps(step)
        return steps

    def read(self, before: int | None = None) -> DataFrame:
        return self._current(super().read(before)).select(*self.columns)

    def added_by(self, step: int) -> DataFrame:
        """Return the rows added by a step, excluding those compacted from earlier steps."""
        return (
            self.read_steps([step]).filter(F.col("_step") == step).select(*self.columns)
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows whose keys appear in `keys_df`."""
        matched_df = self._in_slices_of(keys_df, before).join(
            keys_df.select(*self.keys).distinct(), self.keys, "left_semi"
        )
        return self._current(matched_df).select(*self.columns)

    def near(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return a superset of `lookup` by bucket pruning alone. With no join, a key may have any number of rows."""
        return self._current(self._in_slices_of(keys_df, before)).select(*self.columns)

    def _in_slices_of(self, keys_df: DataFrame, before: int | None) -> DataFrame:
        stored_df = super().read(before)
        if self.live_steps(before):
            buckets = keys_df.select(self._slice()).distinct().collect()
            if len(buckets) <= _MAX_BUCKETS_IN_FILTER:
                stored_df = stored_df.filter(
                    F.col("_slice").isin([bucket_id for (bucket_id,) in buckets])
                )
        return stored_df

    def _write(self, step: int, df: DataFrame) -> None:
        df = df.select(
            *self.columns, F.lit(step).alias("_step"), self._slice().alias("_slice")
        )
        if steps_to_compact := [
            prior
            for prior in self.live_steps(step)
            if prior > step - _count_covered_steps(step)
        ]:
            df = self._current(df.union(self.read_steps(steps_to_compact)))
        writer = df.sortWithinPartitions("_slice").write.option(
            "parquet.page.row.count.limit", 500
        )
        writer.mode("overwrite").parquet(self._location(step))

    def _slice(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(_NUM_HASH_BUCKETS)).cast("int")

    def _current(self, stored_df: DataFrame) -> DataFrame:
        return stored_df


class KeyedTable(KeyedLog):
    """A keyed log with upsert semantics: a step writes only changed keys, replacing all their earlier rows."""

    def _current(self, stored_df: DataFrame) -> DataFrame:
        last_step = F.max("_step").over(Window.partitionBy(*self.keys))
        return (
            stored_df.withColumn("_last", last_step)
            .filter(F.col("_step") == F.col("_last"))
            .drop("_last")
        )


def _count_covered_steps(step: int) -> int:
    """Return how many steps a keyed table's step covers after compaction, including itself."""
    return (
        ABSORBED_STEPS * _count_covered_steps(step // ABSORBED_STEPS)
        if step % ABSORBED_STEPS == 0
        else 1
    )

"""Shared sources, checkpointing, triggers and state store settings for the streaming jobs.

Exports can arrive or be redelivered months late, so the jobs set no watermark and never drop late rows.
State therefore grows with the data. To keep it small, it holds fingerprints instead of full rows, and it is
stored on disk in RocksDB, backed by the checkpoint folder, rather than on the executor heap.
Each micro-batch touches only the state and stored rows for its own keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from carelake.operators.dedup import FINGERPRINT_COLUMNS, with_fingerprint
from carelake.plans.cleaning import clean
from carelake.plans.gold import FACTS, build_fact
from carelake.session import cached, is_local
from carelake.sources.commits import VersionedTable
from carelake.sources.filesystem import Folder, escape_glob_path
from carelake.sources.tables import feed_schema

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """Base class for jobs that stream files from `inbox_dir` and write tables and checkpoints under `root`.

    A new instance with the same two folders resumes from the checkpoint. Commit steps are derived from
    the checkpoint's batch ids, so use a new `root` to start from scratch.
    """

    def __init__(
        self,
        spark: SparkSession,
        inbox_dir: str,
        root: str,
        max_files_per_batch: int = 1000,
    ) -> None:
        self.spark = spark
        self.inbox_dir = str(inbox_dir).rstrip("/")
        self.root = str(root).rstrip("/")
        self.max_files_per_batch = max_files_per_batch

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries, triggering every `interval` (e.g. "5 minutes"). If omitted, they stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        defaults = dict(_STATE_DEFAULTS)
        if is_local(self.spark):
            # Every shuffle partition opens a state store, and Spark's default of 200 overloads a single machine.
            defaults["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with _default_settings(self.spark, defaults):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.root}/checkpoints/{name}"
                )
                for name, writer in self.writers().items()
            ]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        queries = self.start()
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def file_reader(self, schema: str) -> DataStreamReader:
        """Return a file stream reader. Overrides `maxFileAge`, whose default skips files a week older than the newest."""
        reader = self.spark.readStream.schema(schema)
        return reader.options(
            maxFilesPerTrigger=self.max_files_per_batch, maxFileAge="36500d"
        )

    def read_feed(self, feed: str) -> DataFrame:
        """Stream raw rows from the Parquet files under `{inbox_dir}/{feed}`, recursively."""
        folder = Folder(self.spark, f"{self.inbox_dir}/{feed}")
        folder.ensure()
        return self.file_reader(feed_schema(feed)).parquet(
            escape_glob_path(folder.path), recursiveFileLookup=True
        )

    def read_fact(self, name: str, fingerprinted: bool = False) -> DataFrame:
        """Stream a fact table without deduplication. If `fingerprinted`, include each raw row's fingerprint."""
        source = FACTS[name].source
        raw = self.read_feed(source)
        return build_fact(
            name, clean(with_fingerprint(raw) if fingerprinted else raw, source)
        )


def deduplicate_stream(fingerprinted: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a stream by fingerprint, emitting `columns` in the first micro-batch that contains each row.

    Streaming `dropDuplicates` shuffles every duplicate of a row to one task, whereas an aggregation combines
    them map-side. A row is new if all its occurrences have the same batch timestamp.
    """
    timestamped = fingerprinted.select(
        *columns, *FINGERPRINT_COLUMNS, F.current_timestamp().alias("_batch_time")
    )
    flagged = timestamped.groupBy(*columns, *FINGERPRINT_COLUMNS).agg(
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    )
    return flagged.filter("_is_new").select(*columns)


def foreach_batch_with_step(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that caches each micro-batch and passes it to `process_batch` with its commit step.

    The step is derived from the batch id, so replays after a restart are idempotent. Spark commits a batch's
    state only when its rows are consumed, so the batch is always evaluated, even if no table needs it again.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            cached_df.count()
            process_batch(cached_df, batch_id + 1)

    return stream.writeStream.outputMode("update").foreachBatch(handle_batch)


def update_running_totals(
    totals: VersionedTable, step: int, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a micro-batch's increments to a small table of running totals, then commit and return the result."""
    sums = (F.sum(name).alias(name) for name in totals.columns if name not in keys)
    totals.publish(
        step, totals.read(step).unionByName(increments).groupBy(*keys).agg(*sums)
    )
    return totals.read_steps([step])


@contextmanager
def _default_settings(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them when it starts."""
    unset = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset:
            spark.conf.unset(name)

"""Bucketed storage for blocks of documents, and message passing that avoids reshuffling them.

Shuffling one row per word would move many times the corpus size. Instead, documents are stored once in blocks of
bounded size. Each block sends lookup requests to the tasks responsible for them, and the responses are cogrouped
with the stored block. All records from one sender to one address are packed into one compressed row, a message.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache
from itertools import count, pairwise
from threading import Event, Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    lengths_to_offsets,
    run_start_mask,
)
from carelake.llm.storage import shuffle_partitions, store_bucketed_table

MESSAGE_SCHEMA = "address long, parcel array<binary>"

_READ_AHEAD_BYTES = 8 << 20


def generate_block_ids() -> Iterator[int]:
    """Generate block ids for the current task that are unique across the tasks of its stage."""
    return count(TaskContext.get().partitionId() << 32)


def text_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the size in bytes of each row's `text`."""
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy()


def parcel_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the compressed size in bytes of each message payload (the `parcel` column)."""
    stream_sizes = pc.binary_length(pc.list_flatten(batch["parcel"]))
    return np.bincount(
        pc.list_parent_indices(batch["parcel"]), stream_sizes, len(batch)
    ).astype(int)


def weightless(batch: pa.RecordBatch) -> np.ndarray:
    """Return a size of zero for each row, so `rebatch` splits by row count alone."""
    return np.zeros(len(batch), int)


def rebatch(
    batches: Iterable[pa.RecordBatch],
    limit: int,
    size_fn: Callable[[pa.RecordBatch], np.ndarray] = text_bytes,
) -> Iterator[pa.Table]:
    """Yield the rows in order, in tables that exceed `limit` by at most one row. A row counts as its size plus 1."""
    buffered, remaining = [], limit
    for batch in batches:
        cumulative_sizes = lengths_to_offsets(size_fn(batch) + 1)
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        cumulative_sizes, cumulative_sizes[start] + remaining
                    )
                ),
                len(batch),
            )
            buffered.append(batch[start:stop])
            remaining -= cumulative_sizes[stop] - cumulative_sizes[start]
            start = stop
            if remaining <= 0:
                yield pa.Table.from_batches(buffered)
                buffered, remaining = [], limit
    if buffered:
        yield pa.Table.from_batches(buffered)
    pa.system_memory_pool().release_unused()


def prefetch_batches(
    batches: Iterator[pa.RecordBatch], patience: float = 2.0
) -> Iterator[pa.RecordBatch]:
    """Yield the batches unchanged, prefetching in a background thread when none is requested for `patience` seconds.

    A worker that writes as much as it reads can fill its socket buffers in both directions. Some kernels then drop
    the acknowledgements it is waiting for, and the task hangs until the worker reads again.
    """
    prefetched = deque()
    read_lock = Lock()
    requested = Event()
    finished = Event()

    def prefetch_when_idle() -> None:
        while not finished.wait(patience):
            with read_lock:
                remaining_bytes = 0 if requested.is_set() else _READ_AHEAD_BYTES
                while (
                    remaining_bytes > 0 and (batch := next(batches, None)) is not None
                ):
                    prefetched.append(batch)
                    remaining_bytes -= batch.nbytes
                requested.clear()

    def get_next_batch() -> pa.RecordBatch | None:
        with read_lock:
            requested.set()
            return prefetched.popleft() if prefetched else next(batches, None)

    with ThreadPoolExecutor(1) as pool:
        prefetch_future = pool.submit(prefetch_when_idle)
        try:
            while (batch := get_next_batch()) is not None:
                yield batch
        finally:
            finished.set()
        prefetch_future.result()


def store_blocks(df: DataFrame) -> DataFrame:
    """Store rows bucketed by `block`. Using several buckets per shuffle partition keeps each task to a few blocks."""
    return store_bucketed_table(df, "block", 4 * shuffle_partitions(df))


def cogroup_blocks(
    blocks: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each block with the messages addressed to it and apply `func` to the two tables."""
    # Timestamps arrive in the session's time zone, but must be returned in UTC.
    output_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
        result = func(block, block_messages).cast(output_schema)
        pa.system_memory_pool().release_unused()
        return result

    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("address"))
        .applyInArrow(process_block, schema)
    )


def pack_messages(
    records: pa.Table, addresses: np.ndarray, dict_bytes: bytes = b""
) -> pa.RecordBatch:
    """Pack records into one compressed message per address, preserving order. Columns must be numeric or binary.

    More addresses mean smaller messages, which compress less well. To compensate, pass common phrases in
    `dict_bytes` as a compression dictionary. The receiver must use the same dictionary.
    """
    order = np.argsort(addresses, kind="stable")
    addresses = addresses[order].astype(np.int64)
    bounds = np.append(np.flatnonzero(run_start_mask(addresses)), len(addresses))
    plain_codec = zstandard.ZstdCompressor()
    dict_codec = zstandard.ZstdCompressor(dict_data=_build_compression_dict(dict_bytes))
    streams = []
    for column in records.take(order).columns:
        if pa.types.is_large_binary(column.type):
            data, offsets = flatten_strings(column)
            streams += [
                (plain_codec, np.diff(offsets).astype(np.int32), bounds),
                (dict_codec, data, offsets[bounds]),
            ]
        else:
            streams.append((plain_codec, column.to_numpy(), bounds))
    compressed = [
        [codec.compress(values[start:stop]) for start, stop in pairwise(splits)]
        for codec, values, splits in streams
    ]
    payloads = pa.array(list(zip(*compressed)), pa.list_(pa.binary()))
    return pa.record_batch({"address": addresses[bounds[:-1]], "parcel": payloads})


def unpack_messages(
    messages: pa.Table | pa.RecordBatch, schema: pa.Schema, dict_bytes: bytes = b""
) -> pa.Table:
    """Decompress all message payloads into a single table of records."""
    payloads = messages["parcel"].drop_null().to_pylist()
    decompress = zstandard.ZstdDecompressor(
        _build_compression_dict(dict_bytes)
    ).decompress
    streams = (
        b"".join(decompress(payload[stream_index]) for payload in payloads)
        for stream_index in count()
    )
    columns = []
    for data_type in schema.types:
        if pa.types.is_large_binary(data_type):
            offsets = lengths_to_offsets(np.frombuffer(next(streams), np.int32))
            columns.append(
                unflatten_strings(np.frombuffer(next(streams), np.uint8), offsets)
            )
        else:
            columns.append(np.frombuffer(next(streams), data_type.to_pandas_dtype()))
    return pa.table(columns, schema=schema)


@lru_cache(maxsize=2)
def _build_compression_dict(dict_bytes: bytes) -> zstandard.ZstdCompressionDict | None:
    if not dict_bytes:
        return None
    dictionary = zstandard.ZstdCompressionDict(
        dict_bytes, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=5)
    return dictionary

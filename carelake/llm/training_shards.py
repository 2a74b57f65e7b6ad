"""Write token ids as binary shards in training order, for sequential reads that can resume from any position.

Documents are tokenized and packed into fixed-length sequences. A keyed permutation assigns each sequence a global
slot, and each range of slots is written by one task as one file. Slot s is in shard s // shard_sequences at byte
offset (s % shard_sequences) * stride, so a single integer identifies a position in training.

The output folder contains `shard-NNNNNN.bin` (little-endian ids, no header), `index.parquet` (per-slot metadata) and
`manifest.json`, which is written last as the completion marker. Executors write the shards through `pyarrow.fs`,
so the folder must be on a file system accessible to both PyArrow and Spark.
"""

from __future__ import annotations

import base64
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache, partial
from itertools import accumulate, batched
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.blocks import prefetch_batches, rebatch
from carelake.llm.corpus import doc_id, configure_python_workers, sanitized_text
from carelake.llm.permutation import permute
from carelake.operators.frames import create_local_dataframe
from carelake.session import materialize, short_lived_shuffles
from carelake.sources.filesystem import Folder, escape_glob_path

MANIFEST = "manifest.json"

# Maximum number of write passes over the packed sequences. Only one pass's shuffle files are on disk at a time.
PASSES = 4

# Pre-tokenization pattern that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LONG_TEXT_THRESHOLD = 500_000
_SLICE_BYTES = 4 << 20
_SEQUENCE_SCHEMA = (
    "task int, ordinal long, n_tokens int, doc_ids array<long>, tokens binary"
)
_INDEX_SCHEMA = (
    "slot long, shard int, sequence long, n_tokens int, doc_ids array<long>, crc32 long"
)


@dataclass(frozen=True)
class Manifest:
    """Metadata a data loader needs to read a folder of shards."""

    sequences: int
    sequence_length: int
    shard_sequences: int
    dtype: str
    end_of_text: int
    key: int

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return ceil(self.sequences / self.shard_sequences)


def write_training_shards(
    documents: DataFrame,
    ranks_file: str | Path,
    folder: str,
    sequence_length: int = 2048,
    shard_sequences: int = 16_384,
    key: int = 0,
) -> DataFrame:
    """Write all documents as shards to a new `folder` and return the index, with one row per sequence.

    The index columns are `slot`, `shard`, `sequence` (position before permutation), `n_tokens` (excluding padding),
    `doc_ids` (source documents) and `crc32` (checksum of the sequence bytes). `ranks_file` is a `tiktoken` vocabulary.

    An end-of-text id is appended to every text, so a null or empty text produces only that id. Long texts span
    multiple sequences. Each input partition is packed in row order and its last sequence is padded with the same
    id. Duplicate rows and null ids are preserved, and other columns are ignored. Empty input produces a manifest
    and no shards. Writes are idempotent: a retried task replaces its file with an identical one.
    """
    spark = documents.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    configure_python_workers(spark)
    ranks = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())
    sequences = materialize(
        documents.select(doc_id(), sanitized_text().alias("text")).mapInArrow(
            lambda batches: _pack_sequences(
                batches, _get_tokenizer(ranks.value), sequence_length
            ),
            _SEQUENCE_SCHEMA,
        )
    )

    counts = dict(sorted(sequences.groupBy("task").count().collect()))
    offsets = create_local_dataframe(
        spark,
        zip(counts, accumulate(counts.values(), initial=0)),
        "task int, first long",
    )
    tokenizer = _get_tokenizer(ranks.value)
    manifest = Manifest(
        sum(counts.values()),
        sequence_length,
        shard_sequences,
        tokenizer.dtype,
        tokenizer.end,
        key,
    )

    @F.arrow_udf("long")
    def assign_slot(sequence: pa.Array) -> pa.Array:
        return pa.array(permute(sequence.to_numpy(), manifest.sequences, key))

    numbered = sequences.join(F.broadcast(offsets), "task").withColumn(
        "sequence", F.col("first") + F.col("ordinal")
    )
    with_slots = numbered.withColumn("slot", assign_slot("sequence"))
    with_slots = with_slots.withColumn(
        "shard", F.expr(f"int(slot div {shard_sequences})")
    )
    target.ensure()
    shards = range(max(manifest.shards, 1))
    for shard_ids in batched(shards, ceil(len(shards) / PASSES)):
        pass_df = with_slots.filter(F.col("shard").between(shard_ids[0], shard_ids[-1]))
        sorted_df = pass_df.repartitionById(
            len(shard_ids), F.col("shard") - shard_ids[0]
        ).sortWithinPartitions("slot")
        write = partial(
            _write_shard,
            folder=target.uri(),
            manifest=manifest,
            first_shard=shard_ids[0],
        )
        with short_lived_shuffles(spark):
            sorted_df.mapInArrow(write, _INDEX_SCHEMA).write.parquet(
                target.child("index.parquet"), mode="append"
            )
    target.create(MANIFEST, json.dumps(asdict(manifest)))
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        escape_glob_path(target.child("index.parquet"))
    )


def read_sequences(folder: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield a completed folder's sequences in training order, starting at `first_slot`. Does not require Spark."""
    fs, root = _resolve_file_system(folder)
    with fs.open_input_stream(f"{root}/{MANIFEST}") as stream:
        manifest = Manifest(**json.loads(stream.read()))
    for shard in range(first_slot // manifest.shard_sequences, manifest.shards):
        with fs.open_input_file(f"{root}/{_shard_name(shard)}") as file:
            file.seek(
                min(
                    max(first_slot - shard * manifest.shard_sequences, 0)
                    * manifest.stride,
                    file.size(),
                )
            )
            while sequence := file.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.dtype)


class _Tokenizer:
    """Byte-level BPE tokenizer built from `tiktoken` ranks. The end-of-text id is the highest rank plus one."""

    def __init__(self, ranks: bytes) -> None:
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks.splitlines())
        }
        self.end = max(self._ranks.values()) + 1
        self.dtype = "<u2" if self.end < 1 << 16 else "<u4"

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of `text`, followed by the end-of-text id."""
        if len(text) < _LONG_TEXT_THRESHOLD:
            ids = self._splitting.encode_to_numpy(text, disallowed_special=())
        else:
            # Pre-tokenize here because tiktoken's regex engine fails on runs of about a million characters.
            ids = [
                id_
                for word in regex.finditer(_SPLIT_PATTERN, text)
                for id_ in self._unsplit.encode_ordinary(word[0])
            ]
        return np.append(ids, self.end).astype(self.dtype)

    @cached_property
    def _splitting(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "splitting",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "unsplit", pat_str=r"(?s).+", mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=1)
def _get_tokenizer(ranks: bytes) -> _Tokenizer:
    return _Tokenizer(ranks)


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], tokenizer: _Tokenizer, length: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's tokens into fixed-length sequences, which stay compressed until they are written."""
    schema = pa.schema(
        {
            "task": pa.int32(),
            "ordinal": pa.int64(),
            "n_tokens": pa.int32(),
            "doc_ids": pa.list_(pa.int64()),
            "tokens": pa.binary(),
        }
    )
    partition_id = TaskContext.get().partitionId()
    compress = zstandard.ZstdCompressor().compress
    rows = (
        (partition_id, ordinal, n_tokens, doc_ids, compress(tokens))
        for ordinal, (n_tokens, doc_ids, tokens) in enumerate(
            _iter_sequences(batches, tokenizer, length)
        )
    )
    for row_batch in batched(rows, 1024):
        yield pa.record_batch(list(zip(*row_batch)), schema=schema)


def _iter_sequences(
    batches: Iterator[pa.RecordBatch], tokenizer: _Tokenizer, length: int
) -> Iterator[tuple[int, list[int | None], np.ndarray]]:
    n_tokens = 0
    doc_ids = []
    tokens = np.full(length, tokenizer.end, tokenizer.dtype)
    for documents in rebatch(prefetch_batches(batches), _SLICE_BYTES):
        for document in documents.to_pylist():
            ids = tokenizer.encode(document["text"])
            while len(ids):
                chunk = ids[: length - n_tokens]
                ids = ids[length - n_tokens :]
                tokens[n_tokens : n_tokens + len(chunk)] = chunk
                n_tokens += len(chunk)
                doc_ids.append(document["doc_id"])
                if n_tokens == length:
                    yield n_tokens, doc_ids, tokens
                    n_tokens = 0
                    doc_ids = []
                    tokens = np.full_like(tokens, tokenizer.end)
    if n_tokens:
        yield n_tokens, doc_ids, tokens


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, manifest: Manifest, first_shard: int
) -> Iterator[pa.RecordBatch]:
    """Write this task's shard to a temporary file, yielding its index rows, and rename the file on completion."""
    if not manifest.shards:
        return
    fs, root = _resolve_file_system(folder)
    name = _shard_name(first_shard + TaskContext.get().partitionId())
    decompress = zstandard.ZstdDecompressor().decompress
    temp_path = f"{root}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as file:
        for batch in batches:
            checksums = []
            for sequence in map(decompress, batch["tokens"].to_pylist()):
                file.write(sequence)
                checksums.append(zlib.crc32(sequence))
            index_batch = batch.select(
                ["slot", "shard", "sequence", "n_tokens", "doc_ids"]
            )
            yield index_batch.append_column("crc32", pa.array(checksums, pa.int64()))
    fs.move(temp_path, f"{root}/{name}")


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        folder.replace("s3a://", "s3://", 1)
        if ":/" in folder
        else os.path.abspath(folder)
    )

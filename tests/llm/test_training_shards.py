from __future__ import annotations

import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from carelake.llm.corpus import tokenizer_file
from carelake.llm.permutation import permute
from carelake.llm.queries import BYTE_VOCABULARY, training_order
from carelake.llm.training_shards import read_sequences, write_training_shards
from tests.llm.support import (
    documents,
    prose,
    load_sample_documents,
    with_conflicting_columns,
)
from tests.support import sample_dir

END_OF_TEXT_TOKEN_ID = 50256


def write(df, folder, **options) -> list:
    index_df = write_training_shards(
        df, tokenizer_file("byte_bpe_50k.tiktoken"), str(folder), **options
    )
    return index_df.orderBy("slot").collect()


def read_unshuffled_tokens(index: list, folder) -> list[int]:
    sequences = list(read_sequences(str(folder)))
    sorted_index = sorted(index, key=lambda row: row.sequence)
    return np.concatenate(
        [sequences[row.slot][: row.n_tokens] for row in sorted_index]
    ).tolist()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(BYTE_VOCABULARY)))
    tokenizer.encode_special_tokens = True
    return tokenizer


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permute_is_a_bijection_for_each_key(size):
    for key in range(3):
        assert sorted(permute(np.arange(size), size, key)) == list(range(size))


def test_permutations_are_uncorrelated_and_support_large_ranges():
    first, second = (permute(np.arange(5000), 5000, key) for key in (1, 2))
    assert (
        np.abs(np.corrcoef([np.arange(5000), first, second]) - np.eye(3)).max() < 0.05
    )
    assert 10**12 < permute(np.arange(100), 10**13, 0).max() < 10**13
    with pytest.raises(ValueError, match="outside"):
        permute(np.array([3]), 3, 0)


def test_shards_store_all_tokens_at_fixed_stride_and_reads_resume_from_any_slot(
    spark, library, tmp_path
):
    rows = [
        (1, None),
        (2, ""),
        (None, "é 🙂 <|endoftext|>"),
        (3, "twice"),
        (3, "twice"),
        (4, prose(0, 500)),
    ]
    rows += [(10 + seed, prose(seed, seed)) for seed in range(30)]
    df = with_conflicting_columns(documents(spark, rows), "tokens", "slot")
    index = write(df, tmp_path / "é 1", sequence_length=32, shard_sequences=10)
    expected = [
        token_id
        for _, text in rows
        for token_id in (*library.encode(text or "").ids, END_OF_TEXT_TOKEN_ID)
    ]
    assert read_unshuffled_tokens(index, tmp_path / "é 1") == expected

    assert (
        [row.slot for row in index]
        == sorted(row.sequence for row in index)
        != [row.sequence for row in index]
    )
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in rows
    }
    for row in index:
        sequence = (tmp_path / "é 1" / f"shard-{row.slot // 10:06d}.bin").read_bytes()[
            row.slot % 10 * 64 :
        ][:64]
        assert zlib.crc32(sequence) == row.crc32 and set(
            np.frombuffer(sequence, "<u2")[row.n_tokens :]
        ) <= {END_OF_TEXT_TOKEN_ID}
    for slot in (7, 10, len(index) - 1, len(index), len(index) + 50):
        resumed = read_sequences(str(tmp_path / "é 1"), slot)
        assert [zlib.crc32(sequence) for sequence in resumed] == [
            row.crc32 for row in index[slot:]
        ]

    assert write(df, tmp_path / "same", sequence_length=32, shard_sequences=10) == index
    assert (
        write(df, tmp_path / "other", sequence_length=32, shard_sequences=10, key=1)
        != index
    )


def test_each_write_pass_cleans_up_its_shuffle_files(spark, tmp_path, monkeypatch):
    original_parquet = DataFrameWriter.parquet
    progress = []
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for folder in local_dirs
            for file in Path(folder).glob("*/shuffle_*.data")
        }

    def write_and_record_progress(writer, path, **options):
        files_before = list_shuffle_files()
        deadline = time.monotonic() + 20
        original_parquet(writer, path, **options)
        if path.endswith("index.parquet"):
            while list_shuffle_files() - files_before and time.monotonic() < deadline:
                time.sleep(0.05)
            progress.append(
                (
                    len(list(tmp_path.glob("shard-*"))),
                    len(list_shuffle_files() - files_before),
                )
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_progress)
    index = write(
        documents(spark, [(n, "") for n in range(70)]),
        tmp_path,
        sequence_length=1,
        shard_sequences=10,
    )
    assert progress == [(2, 0), (4, 0), (6, 0), (7, 0)]
    assert [(row.slot, row.shard) for row in index] == [
        (slot, slot // 10) for slot in range(70)
    ]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_long_whitespace_run_is_fully_encoded(spark, library, tmp_path):
    text = "It's" + " " * 1_100_000 + "over"
    index = write(documents(spark, [(1, text)]), tmp_path)
    assert read_unshuffled_tokens(index, tmp_path) == [
        *library.encode(text).ids,
        END_OF_TEXT_TOKEN_ID,
    ]


def test_empty_input_writes_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        write(documents(spark, []), tmp_path)
        == list(read_sequences(str(tmp_path)))
        == []
    )
    with pytest.raises(FileExistsError):
        write(documents(spark, []), tmp_path)


def test_index_covers_every_sample_document(spark):
    index = training_order(spark, sample_dir("sf0.001")).collect()
    assert sorted(row.slot for row in index) == list(range(len(index)))
    assert {doc_id for row in index for doc_id in row.doc_ids} == {
        doc_id for doc_id, _ in load_sample_documents("sf0.001")
    }

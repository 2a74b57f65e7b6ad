"""Synthetic test documents and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.frames import create_local_dataframe
from tests.support import sample_dir

Document = tuple[int | None, str | None]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "block",
    "address",
    "place",
    "digest",
    "serial",
    "range",
    "start",
    "size",
    "key",
    "words",
    "word",
    "id",
    "position",
    "root",
    "node",
    "count",
    "label",
    "stream",
    "spans",
    "odd.`name`",
)

# Synthetic texts covering unusual whitespace, contractions, special tokens, combining marks and recent Unicode.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  It's  we'll I'M don't 'r 're 'rx ''s x'l 'll've \n\n end  ",
    "a<|endoftext|>b  <|endoftext|><|startoftext|> <|ENDOFTEXT|> <|endoftext|",
    "Café İSTANBUL ΟΔΟΣ ǅ ﬁ Å ́ <|endoftext|≯",
    "12 345.6 ²³ ½ ٣ Ⅻ x1y",
    "祖父の話です。한국어 🙂👩‍👩‍👧 \U0001e4d0\U0001e4f1\U00031350a",
    "no break em line\x85next᠎​zero\x1c\x00\x7f﻿",
    "</w> a</w>b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, count: int, vocabulary: int = 5000) -> str:
    """Generate a reproducible text of `count` random synthetic words."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=count)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    return create_local_dataframe(
        spark, rows, f"doc_id long, text string{extra_schema}"
    )


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*CONFLICTING_COLUMN_NAMES, *extra_names)
        ),
    )


def load_sample_documents(scale: str) -> list[Document]:
    table = pq.read_table(Path(sample_dir(scale)) / "documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def shingles(text: str | None, width: int) -> set[tuple[bytes, ...]]:
    tokens = [word.encode().lower() for word in words(text)]
    return (
        {tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))}
        if tokens
        else set()
    )


def brute_force_duplicate_groups(
    rows: Sequence[Document], width: int, threshold_percent: int = 80
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, width)) for doc_id, text in rows]
    group_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if (
            None not in (left_id, right_id)
            and overlap
            and 100 * overlap >= threshold_percent * (len(left) + len(right) - overlap)
        ):
            low, high = sorted((group_ids[left_id], group_ids[right_id]))
            if low != high:
                group_ids = {
                    doc_id: low if root == high else root
                    for doc_id, root in group_ids.items()
                }
    return [
        (doc_id, len(doc_shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def reference_substring_dedup(rows: Sequence[Document], window: int) -> list[list[str]]:
    def get_ngrams(doc_id: int | None, tokens: list[str]) -> list[tuple[str, ...]]:
        return (
            []
            if doc_id is None
            else [
                tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1)
            ]
        )

    tokenized = [(doc_id, words(text)) for doc_id, text in rows]
    first_doc_by_ngram: dict[tuple[str, ...], int] = {}
    for doc_id, tokens in tokenized:
        for ngram in get_ngrams(doc_id, tokens):
            first_doc_by_ngram[ngram] = min(
                first_doc_by_ngram.get(ngram, doc_id), doc_id
            )
    deduplicated = []
    for doc_id, tokens in tokenized:
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(doc_id, tokens))
            if first_doc_by_ngram[ngram] < doc_id
        ]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        deduplicated.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
    return deduplicated

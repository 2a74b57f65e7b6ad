from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carelake.llm.fingerprints import (
    CHARACTER_PATTERN,
    NUM_ENTRIES,
    fingerprint_similarity,
    order_minhash,
    with_fingerprints,
)
from carelake.operators.frames import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    get_query_plan,
    prose,
    with_conflicting_columns,
)


def chained_hash(*parts: bytes) -> int:
    """Return the upper 32 bits of Spark's `xxhash64` over `parts`."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value >> 32


def reference_fingerprint(symbols: list[str], k: int, picks: int) -> str:
    occurrences, kmers = Counter(), []
    for i in range(max(len(symbols) - k + 1, 1)):
        kmer = chained_hash(*(symbol.encode() for symbol in symbols[i : i + k]))
        kmers.append(
            (
                i,
                chained_hash(
                    kmer.to_bytes(8, "little"), occurrences[kmer].to_bytes(4, "little")
                ),
            )
        )
        occurrences[kmer] += 1
    entries = []
    for offset in range(0, 1 << 32, (1 << 32) // NUM_ENTRIES):
        min_kmers = (
            sorted(kmers, key=lambda kmer: (kmer[1] - offset) % (1 << 32)) * picks
        )[:picks]
        entries.append(
            chained_hash(
                *(value.to_bytes(8, "little") for _, value in sorted(min_kmers))
            )
        )
    return "".join(f"{entry:08x}" for entry in entries)


def mean_similarity(spark, pairs: list[tuple[str, str]]) -> float:
    df = create_local_dataframe(spark, pairs, "one string, other string")
    fingerprinted = df.select(
        *(order_minhash(F.col(name)).alias(name) for name in df.columns)
    )
    return np.mean(
        fingerprinted.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    )


@pytest.mark.parametrize(("k", "picks"), [(1, 1), (2, 2), (3, 4)])
def test_fingerprints_match_reference_order_minhash(spark, k, picks):
    texts = [
        prose(count, count, vocab_size)
        for count in (0, 1, 2, 3, 9, 70, 900)
        for vocab_size in (1, 4, 5000)
    ]
    df = documents(spark, enumerate(texts))
    for row in with_fingerprints(df, k, picks).collect():
        assert row.fingerprint == reference_fingerprint(row.text.split(), k, picks)
    for row in with_fingerprints(df, k, picks, CHARACTER_PATTERN).collect():
        assert row.fingerprint == reference_fingerprint(list(row.text), k, picks)


def test_similarity_decreases_as_more_words_are_replaced(spark):
    def make_pairs(num_replaced: int) -> list[tuple[str, str]]:
        return [
            (
                prose(seed, 400),
                f"{prose(seed, 400 - num_replaced)} {prose(seed + 100, num_replaced)}",
            )
            for seed in range(10)
        ]

    none_replaced, few_replaced, half_replaced, all_replaced = (
        mean_similarity(spark, make_pairs(count)) for count in (0, 20, 200, 400)
    )
    assert (
        none_replaced == 1
        and 0.7 < few_replaced < 0.95
        and 0.05 < half_replaced < 0.2
        and all_replaced == 0
    )


def test_similarity_is_sensitive_to_kmer_order_and_repetition(spark):
    halves = [(prose(seed, 200), prose(seed + 100, 200)) for seed in range(10)]
    assert (
        0.35
        < mean_similarity(
            spark,
            [(f"{first} {second}", f"{second} {first}") for first, second in halves],
        )
        < 0.65
    )
    assert (
        mean_similarity(spark, [(first, " ".join([first] * 4)) for first, _ in halves])
        < 0.2
    )


def test_edge_cases_are_fingerprinted_without_python_udf_or_shuffle(
    spark, tmp_path, capsys
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (50, "one"),
        (50, "one"),
        (60, "so " * 200_000),
    ]
    with_conflicting_columns(documents(spark, rows), "fingerprint").write.parquet(
        str(tmp_path / "rows")
    )
    fingerprinted = with_fingerprints(spark.read.parquet(str(tmp_path / "rows")))
    assert not any(
        keyword in get_query_plan(fingerprinted, capsys)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    fingerprint_counts = Counter(row.fingerprint for row in fingerprinted.collect())
    assert sorted(fingerprint_counts.values()) == [*[1] * 8, 4, 4] and {
        len(fingerprint) for fingerprint in fingerprint_counts
    } == {512}


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []

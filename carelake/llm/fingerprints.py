"""Order MinHash fingerprints, whose similarity decreases as the edit distance between two texts grows.

Each k-mer (k consecutive symbols) is tagged with its occurrence number, making the fingerprint sensitive to
repetition. Each entry selects the few smallest tagged k-mers under its own permutation, sorts them by text position
and hashes that tuple, making it sensitive to order too (Marçais, DeBlasio, Pandey and Kingsford,
"Locality-sensitive hashing for the edit distance", 2019).

The permutations are rotations of a single hash ring. Each is uniformly random, and they all share one sort.
The implementation uses only column expressions and requires no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.corpus import bind_once, sanitized_text

# Patterns that match one symbol. Code points from U+2E80 upward are treated as scripts written without spaces.
WORD_PATTERN = r"[^\s\x{2E80}-\x{10FFFF}]+|\S"
CHARACTER_PATTERN = r"(?s)."

ENTRY_BITS = 6
NUM_ENTRIES = 1 << ENTRY_BITS
ENTRY_DIGITS = 8

# Each k-mer is packed into a long: a 32-bit hash in the high bits and its text position in the low bits.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def with_fingerprints(
    documents: DataFrame,
    k: int = 2,
    kmers_per_entry: int = 2,
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Add a `fingerprint` column computed from each full text, replacing any existing column of that name.

    Null text is treated as empty, and all texts without symbols share one fingerprint. All rows are preserved, so
    duplicates get identical fingerprints and empty input gives empty output. Runs in O(n log n) in the text length.
    """
    return documents.withColumn(
        "fingerprint", order_minhash(sanitized_text(), k, kmers_per_entry, pattern)
    )


def order_minhash(
    text: Column, k: int = 2, kmers_per_entry: int = 2, pattern: str = WORD_PATTERN
) -> Column:
    """Compute a fingerprint of 64 entries, 8 hex digits each. Text with fewer than `k` symbols forms one k-mer."""
    kmers = bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda symbols: _extract_kmers(symbols, k),
    )
    ring = bind_once(F.sort_array(kmers), _rehash_by_occurrence)
    candidates = bind_once(
        F.sort_array(ring), lambda ring: _first_kmers_per_sector(ring, kmers_per_entry)
    )
    return bind_once(
        candidates,
        lambda ring: bind_once(
            _sector_starts(ring),
            lambda starts: _encode_entries(ring, starts, kmers_per_entry),
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of entries that match between two fingerprints, from 0 to 1."""

    def get_entry(fingerprint: Column, index: Column) -> Column:
        return F.substring(
            fingerprint.cast("binary"), index * ENTRY_DIGITS + 1, ENTRY_DIGITS
        )

    return (
        F.size(
            F.filter(
                _numbers(NUM_ENTRIES),
                lambda i: get_entry(left, i) == get_entry(right, i),
            )
        )
        / NUM_ENTRIES
    )


def _numbers(count: Column | int) -> Column:
    return F.sequence(F.lit(0), F.lit(count) - 1)


def _pack_kmer(hash_value: Column, position: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hash_value, 32), _POSITION_BITS).bitwiseOR(
        position
    )


def _kmer_hash(kmer: Column) -> Column:
    return F.shiftright(kmer, _POSITION_BITS)


def _kmer_sector(kmer: Column) -> Column:
    return F.shiftright(kmer, 63 - ENTRY_BITS)


def _extract_kmers(symbols: Column, k: int) -> Column:
    positions = _numbers(F.greatest(F.size(symbols) - k + 1, F.lit(1)))
    return F.transform(
        positions,
        lambda pos: _pack_kmer(
            F.xxhash64(*(F.get(symbols, pos + n) for n in range(k))), pos
        ),
    )


def _rehash_by_occurrence(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number among identical k-mers. The input must be sorted."""

    def is_run_start(index: Column) -> Column:
        return ~_kmer_hash(F.get(kmers, index)).eqNullSafe(
            _kmer_hash(F.get(kmers, index - 1))
        )

    def expand_run_starts(starts: Column) -> Column:
        stops = F.array_append(F.slice(starts, 2, F.size(starts)), F.size(kmers))
        return F.flatten(
            F.zip_with(
                starts, stops, lambda start, stop: F.array_repeat(start, stop - start)
            )
        )

    def rehash(run_start: Column, index: Column) -> Column:
        kmer = F.get(kmers, index)
        return _pack_kmer(
            F.xxhash64(_kmer_hash(kmer), index - run_start),
            kmer.bitwiseAND(_POSITION_MASK),
        )

    return F.transform(
        bind_once(F.filter(_numbers(F.size(kmers)), is_run_start), expand_run_starts),
        rehash,
    )


def _first_kmers_per_sector(ring: Column, limit: int) -> Column:
    """Keep the first `limit` k-mers per sector. Permutations start at sector boundaries, so the rest are never used."""
    return F.filter(
        ring,
        lambda kmer, index: ~_kmer_sector(kmer).eqNullSafe(
            _kmer_sector(F.get(ring, index - limit))
        ),
    )


def _sector_starts(ring: Column) -> Column:
    """Return the index of the first k-mer in or after each sector, up to the last non-empty sector."""

    def repeat_for_new_sectors(kmer: Column, index: Column) -> Column:
        previous_sector = F.coalesce(_kmer_sector(F.get(ring, index - 1)), F.lit(-1))
        return F.array_repeat(index, (_kmer_sector(kmer) - previous_sector).cast("int"))

    return F.flatten(F.transform(ring, repeat_for_new_sectors))


def _encode_entries(ring: Column, starts: Column, kmers_per_entry: int) -> Column:
    def to_position_sort_key(kmer: Column) -> Column:
        return F.shiftleft(kmer.bitwiseAND(_POSITION_MASK), 32).bitwiseOR(
            _kmer_hash(kmer)
        )

    def encode_entry(sector: Column) -> Column:
        start = F.coalesce(F.get(starts, sector), F.lit(0))
        smallest_kmers = F.array(
            *(
                F.get(ring, (start + rank) % F.size(ring))
                for rank in range(kmers_per_entry)
            )
        )
        in_text_order = F.sort_array(F.transform(smallest_kmers, to_position_sort_key))
        hash_value = F.xxhash64(
            F.transform(in_text_order, lambda kmer: kmer.bitwiseAND(0xFFFFFFFF))
        )
        return F.lpad(
            F.hex(F.shiftrightunsigned(hash_value, 64 - 4 * ENTRY_DIGITS)),
            ENTRY_DIGITS,
            "0",
        )

    return F.lower(F.array_join(F.transform(_numbers(NUM_ENTRIES), encode_entry), ""))

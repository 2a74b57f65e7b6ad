"""NumPy and Arrow helpers used inside tasks: hashing, run detection and batch tokenization."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each output bit depends on every input bit."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngram_hashes(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of `ngram_size` values."""
    num_ngrams = max(len(values) - ngram_size + 1, 0)
    hashes = np.full(num_ngrams, ngram_size, np.uint64)
    for shift in range(ngram_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + num_ngrams]
    return mix64(hashes)


def split_ngrams_by_text(
    ngrams: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> list[np.ndarray]:
    """Split the n-grams of concatenated texts into one array per text, dropping those that cross a text boundary."""
    return [
        ngrams[start : max(start, stop - ngram_size + 1)]
        for start, stop in pairwise(offsets.tolist())
    ]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and their offsets into it. Nulls are treated as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets. Inverse of `flatten_strings`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace. Words are indexed across the whole batch."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    strings: pa.Array
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
        """Tokenize texts. Word i starts at byte `starts[i]` of `data`, and text j at word `first_words[j]`."""
        data, text_offsets = flatten_strings(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        strings = unflatten_strings(
            data[in_word], lengths_to_offsets(ends + 1 - starts)
        )
        return cls(
            data, text_offsets, starts, strings, np.searchsorted(starts, text_offsets)
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first_words)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(
            np.arange(len(self.first_words) - 1, dtype=np.int32), self.counts()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        dict_encoded = self.strings.dictionary_encode()
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, dict_encoded.dictionary.to_numpy(False)),
            np.uint64,
        )
        return distinct_hashes[dict_encoded.indices.to_numpy()]

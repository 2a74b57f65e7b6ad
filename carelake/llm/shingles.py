"""Word shingling for text similarity comparison."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carelake.llm.arrays import (
    TokenizedTexts,
    split_ngrams_by_text,
    ngram_hashes,
    run_start_mask,
)


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, ngram_size: int
) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct word n-grams, after ASCII lowercasing.

    A text with fewer than `ngram_size` words yields a single shingle, and a text with no words yields an empty set.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    ngrams_by_text = split_ngrams_by_text(
        ngram_hashes(hashes, ngram_size), words.first_words, ngram_size
    )
    for word_hashes, shingles in zip(
        split_ngrams_by_text(hashes, words.first_words, 1), ngrams_by_text
    ):
        shingles = (
            ngram_hashes(word_hashes, len(word_hashes))
            if 0 < len(word_hashes) < ngram_size
            else np.sort(shingles)
        )
        yield shingles[run_start_mask(shingles)]

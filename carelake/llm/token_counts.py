"""Count tokens with a tokenizer compiled to a finite-state transducer.

Lowercasing, pre-tokenization and BPE merges are combined into one deterministic state machine over UTF-8 bytes. The
state is the suffix of the current word whose tokens are not yet final, and each transition outputs the number of
tokens it finalizes. Tokens are never materialized, and no shuffle is needed.
"""

from __future__ import annotations

import codecs
import re
import unicodedata
from collections.abc import Iterator
from enum import IntEnum
from functools import lru_cache
from itertools import accumulate, pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from carelake.llm.arrays import lengths_to_offsets
from carelake.llm.blocks import rebatch
from carelake.llm.corpus import configure_python_workers, sanitized_text
from carelake.llm.transducer import CHUNK_BYTES, Transducer
from carelake.llm.vocabulary import Vocabulary, token_to_bytes

CONTEXT_TOKENS = 2048

# The normalizers and pre-tokenizer pattern that the transducer implements, as they appear in tokenizer files.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Sentinel bytes that never occur in UTF-8 mark a special token in a text and the end of a word in a token.
_SPECIAL, _WORD_END = b"\xff", b"\xfe"
_SLICE_BYTES = 4 << 20


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add or replace the columns `n_bytes`, `n_tokens` and `over_limit` (more than `limit` tokens).

    Counts match the `tokenizers` library for a lowercasing BPE with an end-of-word suffix, without added BOS or EOS
    tokens. A special token inside a text counts as one token, and null text is treated as empty. All rows are
    preserved, so duplicates get equal counts and empty input stays empty. Long texts are processed in windows.
    """
    _require_word_level_bpe(vocabulary)
    configure_python_workers(documents.sparkSession)
    vocab_broadcast = documents.sparkSession.sparkContext.broadcast(vocabulary.source)

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _get_token_counter(vocab_broadcast.value)
        for texts in batches:
            slices = rebatch([pa.record_batch({"text": texts})], _SLICE_BYTES)
            yield pa.array(
                [
                    count
                    for rows in slices
                    for count in counter.count(rows["text"].to_pylist())
                ],
                pa.int64(),
            )

    size_cols = {
        "n_bytes": F.octet_length(sanitized_text()).cast("long"),
        "n_tokens": count_tokens_udf(sanitized_text()),
    }
    return documents.withColumns(size_cols).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


class Kind(IntEnum):
    """The class of a character, or of the word the transducer is currently reading."""

    SPACE, LETTER, NUMBER, SYMBOL, CONTRACTION = range(5)


# The current word's kind, its bytes whose tokens are not yet final, and the bytes of an incomplete UTF-8 character.
State = tuple[Kind, bytes, bytes]
_BETWEEN_WORDS: State = (Kind.SPACE, b"", b"")


class TokenCounter:
    """Counts tokens by implementing a tokenizer's rules as the transition function of a transducer."""

    def __init__(self, vocabulary: Vocabulary, table_bits: int = 22) -> None:
        suffix = vocabulary.model["end_of_word_suffix"]

        def to_bytes(token: str) -> bytes:
            return token_to_bytes(
                token.removesuffix(suffix)
            ) + _WORD_END * token.endswith(suffix)

        self._ranks = {
            (to_bytes(left), to_bytes(right)): rank
            for rank, (left, right) in enumerate(vocabulary.merges())
        }
        tokens = map(to_bytes, vocabulary.model["vocab"])
        self._token_starts = {
            token[: end + 1]
            for token in tokens
            for end in range(len(token.rstrip(_WORD_END)))
        }
        self._special = re.compile(
            "|".join(map(re.escape, vocabulary.special_ids)) or r"(?!)"
        )
        self._token_ends = lru_cache(1 << 16)(self._merge)
        self._machine = Transducer(_BETWEEN_WORDS, self._step, table_bits)

    def count(self, texts: list[str]) -> list[int]:
        """Return each text's token count. Texts are space-padded to whole chunks, which also resets the transducer."""
        streams = [
            _SPECIAL.join(map(_to_nfc_bytes, self._special.split(text)))
            for text in texts
        ]
        padded = [
            stream + b" " * (CHUNK_BYTES - len(stream) % CHUNK_BYTES)
            for stream in streams
        ]
        chunk_offsets = lengths_to_offsets(
            np.array([len(stream) // CHUNK_BYTES for stream in padded])
        )[:-1]
        return np.diff(
            self._machine.totals_before(
                np.frombuffer(b"".join(padded), np.uint8), chunk_offsets
            )
        ).tolist()

    def _step(self, state: State, byte: int) -> tuple[State, int]:
        kind, pending, partial_char = state
        if byte in _SPECIAL:
            return _BETWEEN_WORDS, self._read(kind, pending, " ")[2] + 1
        partial_char += bytes([byte])
        char, bytes_consumed = codecs.utf_8_decode(partial_char, "ignore", False)
        kind, pending, count = self._read(kind, pending, _lower(char))
        return (kind, pending, partial_char[bytes_consumed:]), count

    def _read(self, kind: Kind, pending: bytes, chars: str) -> tuple[Kind, bytes, int]:
        """Pre-tokenize lowercase characters into contractions, letter runs, single digits and symbol runs."""
        total = 0
        for char in chars:
            extended = pending + char.encode()
            if (
                kind != Kind.CONTRACTION
                and kind == _classify_char(char)
                and kind in (Kind.LETTER, Kind.SYMBOL)
            ):
                pending, count = self._settle(extended)
            elif kind != Kind.CONTRACTION:
                count = len(self._token_ends(pending, True))
                kind = Kind.CONTRACTION if char == "'" else _classify_char(char)
                pending = b"" if kind == Kind.SPACE else char.encode()
            elif extended in _CONTRACTIONS:
                kind = Kind.SPACE
                pending = b""
                count = len(self._token_ends(extended, True))
            elif any(contraction.startswith(extended) for contraction in _CONTRACTIONS):
                pending, count = extended, 0
            else:
                kind, pending, count = self._read(
                    Kind.SYMBOL, b"'", extended[1:].decode()
                )
            total += count
        return kind, pending, total

    def _settle(self, pending: bytes) -> tuple[bytes, int]:
        """Consume the leading tokens of an incomplete word that no further input can change.

        The token containing the last byte must start at an offset where the remaining bytes are a prefix of some
        token, and the bytes before it merge independently. A boundary shared by all such candidates is final.
        """
        starts = (
            start
            for start in range(len(pending))
            if pending[start:] in self._token_starts
        )
        ends = self._token_ends(pending[: next(starts)], False)
        for start in starts if ends else ():
            candidate_ends = self._token_ends(pending[:start], False)
            ends = [end for end in ends if end in candidate_ends]
        return (pending[ends[-1] :], len(ends)) if ends else (pending, 0)

    def _merge(self, word: bytes, is_complete: bool) -> tuple[int, ...]:
        """Apply BPE merges, lowest rank first, and return the end offset of each token."""
        tokens = [word[i : i + 1] for i in range(len(word))]
        if tokens and is_complete:
            tokens[-1] += _WORD_END
        while len(tokens) > 1:
            ranks = [self._ranks.get(pair, inf) for pair in pairwise(tokens)]
            if (min_rank := min(ranks)) == inf:
                break
            i = ranks.index(min_rank)
            tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
        return tuple(accumulate(map(len, tokens)))


@lru_cache(maxsize=1)
def _get_token_counter(source: str) -> TokenCounter:
    """Return a cached counter so each Python worker reuses its compiled transitions across tasks."""
    return TokenCounter(Vocabulary(source))


def _require_word_level_bpe(vocabulary: Vocabulary) -> None:
    normalizer, pre_tokenizer = (
        vocabulary.settings[key] or {} for key in ("normalizer", "pre_tokenizer")
    )
    patterns = [step.get("pattern") for step in pre_tokenizer.get("pretokenizers", [])]
    vocabulary.require(bool(vocabulary.model["end_of_word_suffix"]), "word ends")
    vocabulary.require(
        normalizer.get("normalizers") == _NORMALIZERS, "NFC and lower case"
    )
    vocabulary.require(
        patterns == [{"Regex": _SPLIT_PATTERN}, None], f"the split {_SPLIT_PATTERN}"
    )


# Python's Unicode version may differ from the tokenizer's, so these helpers delegate to the `tokenizers` library.
def _to_nfc_bytes(text: str) -> bytes:
    return (
        text
        if unicodedata.is_normalized("NFC", text)
        else normalizers.NFC().normalize_str(text)
    ).encode()


@lru_cache(1 << 16)
def _lower(char: str) -> str:
    return normalizers.Lowercase().normalize_str(char)


@lru_cache(1 << 16)
def _classify_char(char: str) -> Kind:
    for kind, pattern in (
        (Kind.SPACE, r"\s"),
        (Kind.LETTER, r"\p{L}"),
        (Kind.NUMBER, r"\p{N}"),
    ):
        if not pre_tokenizers.Split(Regex(pattern), "removed").pre_tokenize_str(char):
            return kind
    return Kind.SYMBOL

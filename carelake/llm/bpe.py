"""Byte-level BPE encoding over deduplicated words, and decoding via a broadcast join with the vocabulary.

Applying merges is the expensive part of BPE, and a corpus has far fewer distinct words than total words. Spark
splits the texts into words, and each block of documents is stored dictionary-encoded: a list of distinct words plus
an index into that list for each position. The dictionaries are shuffled by word, so each distinct word in the corpus
is encoded once, and even a hot key that makes up a third of the corpus is sent only once per block. The token ids
are then sent back to the blocks and joined to the word positions.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, pre_tokenizers

from carelake.llm.arrays import unflatten_strings, flatten_strings, lengths_to_offsets
from carelake.llm.blocks import (
    MESSAGE_SCHEMA,
    generate_block_ids,
    cogroup_blocks,
    pack_messages,
    prefetch_batches,
    rebatch,
    store_blocks,
    unpack_messages,
)
from carelake.llm.corpus import (
    doc_id,
    configure_python_workers,
    unwrap_rows,
    sanitized_text,
    wrap_row,
)
from carelake.llm.storage import shuffle_partitions
from carelake.llm.vocabulary import Vocabulary, bytes_to_token, token_to_bytes
from carelake.operators.frames import create_local_dataframe

BLOCK_WORDS = 2_000_000

# The word table uses one bucket per shuffle partition, capped so that messages do not shrink to a word or two.
# If a bucket has more distinct words than fit in a task's cache, some of them are encoded more than once.
_MAX_BUCKETS = 8192
_WORDS_PER_BUCKET = 1_000_000
_IDS_PER_ROW = 8
_BLOCK_SCHEMA = "block long, doc_id long, numbers array<int>, words array<struct<address:long,parcel:array<binary>>>"
_WORDS_SCHEMA = pa.schema({"block": pa.int64(), "word": pa.large_binary()})
_WORD_IDS_SCHEMA = pa.schema({"bucket": pa.int32(), "ids": pa.large_binary()})


def encode(
    documents: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, matching the `tokenizers` library's encoding of the full text.

    `token_bytes` contains the same ids as little-endian 32-bit integers. No special tokens are added, but any that
    appear in the text are mapped to their ids.

    Null or empty text produces no tokens. Duplicate rows and null ids are preserved, other columns are ignored, and
    empty input gives empty output. A task holds one block in memory: `block_words` words or one longer text.
    """
    _require_byte_level(vocabulary)
    spark = documents.sparkSession
    num_buckets = min(shuffle_partitions(documents), _MAX_BUCKETS)
    configure_python_workers(spark)
    tokenizer_json = spark.sparkContext.broadcast(vocabulary.source)

    def encode_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _encode_words(
            _WordEncoder(tokenizer_json.value), key[0].as_py(), batches
        )

    pretokenized = documents.select(
        doc_id(), split_words(sanitized_text(), vocabulary).alias("words")
    )
    dict_encoded = pretokenized.mapInArrow(
        lambda batches: _dictionary_encode_blocks(batches, block_words, num_buckets),
        _BLOCK_SCHEMA,
    )
    blocks = store_blocks(dict_encoded)
    word_token_ids = (
        blocks.select(F.inline("words"))
        .groupBy("address")
        .applyInArrow(encode_bucket, MESSAGE_SCHEMA)
    )
    return cogroup_blocks(
        blocks.drop("words"),
        word_token_ids,
        _join_token_ids,
        "doc_id long, token_ids array<int>, token_bytes binary",
    )


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the `token_ids` column with the decoded `text`, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters. All rows and all other
    columns are preserved. The vocabulary is broadcast, so there is no shuffle and the chunks of each text remain
    contiguous and in order after the join.
    """
    _require_byte_level(vocabulary)
    configure_python_workers(rows.sparkSession)
    bytes_by_id = {
        token_id: token_to_bytes(token)
        for token, token_id in vocabulary.model["vocab"].items()
    }
    bytes_by_id |= {
        token_id: token.encode() for token, token_id in vocabulary.special_ids.items()
    }
    token_lookup = create_local_dataframe(
        rows.sparkSession, bytes_by_id.items(), "id int, piece binary"
    )

    # Rows cost far more than lookups, so each holds a chunk of ids. Only a text's first chunk has the input columns.
    def build_chunk(start: Column) -> Column:
        ids = (F.get("token_ids", start + offset) for offset in range(_IDS_PER_ROW))
        return F.struct(F.when(start == 0, wrap_row(rows, "token_ids", "text")), *ids)

    id_cols = [f"id_{offset}" for offset in range(_IDS_PER_ROW)]
    chunk_starts = F.sequence(
        F.lit(0), F.greatest(F.size("token_ids") - 1, F.lit(0)), F.lit(_IDS_PER_ROW)
    )
    joined = rows.select(
        F.inline_outer(F.transform(chunk_starts, build_chunk)).alias("row", *id_cols)
    )
    for id_col in id_cols:
        joined = joined.join(
            F.broadcast(token_lookup.toDF(id_col, f"{id_col}_piece")), id_col, "left"
        )
    joined = joined.select(
        "row",
        F.concat(
            *(F.coalesce(f"{id_col}_piece", F.lit(b"")) for id_col in id_cols)
        ).alias("piece"),
    )
    texts = joined.mapInArrow(
        _concatenate_chunks, StructType([joined.schema["row"]]).add("text", "string")
    )
    return unwrap_rows(texts, "text").drop("token_ids")


def split_words(text: Column, vocabulary: Vocabulary) -> Column:
    """Pre-tokenize text into special tokens, words, numbers, punctuation and whitespace. BPE merges within each."""
    letter = _unicode_class("L")
    number = _unicode_class("N")
    space = r"\p{IsWhite_Space}"
    pattern = F.lit(
        rf" ?[{letter}]+|'(?:s|t|re|ve|m|ll|d)| ?[{number}]+| ?[^{space}{letter}{number}]+"
        rf"|{space}+(?![^{space}])|{space}+"
    )
    words = F.regexp_extract_all(text, pattern, 0)
    if not vocabulary.special_ids:
        return words
    special_pattern = F.lit(
        "|".join(
            "".join(rf"\x{{{ord(char):X}}}" for char in name)
            for name in vocabulary.special_ids
        )
    )
    segment_words = F.zip_with(
        F.split(text, special_pattern),
        F.regexp_extract_all(text, special_pattern, 0),
        lambda segment, token: F.array_append(
            F.regexp_extract_all(segment, pattern, 0), token
        ),
    )
    return F.when(
        F.rlike(text, special_pattern), F.array_compact(F.flatten(segment_words))
    ).otherwise(words)


@cache
def _unicode_class(category: str) -> str:
    """Build a regex class for a Unicode category, adding characters the tokenizer supports but the JVM does not yet."""
    all_chars = "".join(
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if not 0xD800 <= codepoint <= 0xDFFF
    )
    matcher = pre_tokenizers.Split(Regex(rf"\p{{{category}}}+"), "removed", invert=True)
    planes = (
        all_chars[start : start + 0x10000]
        for start in range(0, len(all_chars), 0x10000)
    )
    ranges = "".join(
        f"{run[0]}-{run[-1]}"
        for plane in planes
        for run, _ in matcher.pre_tokenize_str(plane)
    )
    return rf"\p{{{category}}}[\p{{Cn}}&&[{ranges}]]"


def _require_byte_level(vocabulary: Vocabulary) -> None:
    pre_tokenizer = vocabulary.settings["pre_tokenizer"] or {}
    is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    vocabulary.require(
        is_standard and not pre_tokenizer["add_prefix_space"],
        "the standard byte-level split",
    )
    vocabulary.require(vocabulary.settings["normalizer"] is None, "no normalizer")


def _word_counts(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return pc.list_value_length(rows["words"]).to_numpy()


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split rows into dictionary-encoded blocks. Each block's first row stores its dictionary, sorted by bucket."""
    for block_id, rows in zip(
        generate_block_ids(),
        rebatch(prefetch_batches(batches), block_words, _word_counts),
    ):
        dict_encoded = (
            pc.list_flatten(rows["words"]).combine_chunks().dictionary_encode()
        )
        dictionary = dict_encoded.dictionary.cast(pa.large_binary())
        bucket_ids = (
            np.fromiter(
                map(xxhash.xxh32_intdigest, dictionary.to_numpy(False)), np.int64
            )
            % num_buckets
        )
        order = pc.sort_indices(dictionary).to_numpy()
        order = order[np.argsort(bucket_ids[order], kind="stable")]
        word_indices = np.argsort(order).astype(np.int32)[
            dict_encoded.indices.to_numpy()
        ]
        messages = pack_messages(
            pa.table(
                [np.full(len(order), block_id), dictionary.take(order)],
                schema=_WORDS_SCHEMA,
            ),
            bucket_ids[order],
        )
        yield pa.record_batch(
            {
                "block": np.full(len(rows), block_id),
                "doc_id": rows["doc_id"].combine_chunks(),
                "numbers": pa.ListArray.from_arrays(
                    lengths_to_offsets(_word_counts(rows)), word_indices
                ),
                "words": pa.ListArray.from_arrays(
                    [0] + [len(messages)] * len(rows), messages.to_struct_array()
                ),
            }
        )


class _WordEncoder:
    """BPE encoder for a single word that returns its token ids as little-endian int32 bytes."""

    def __init__(self, source: str) -> None:
        tokenizer = Tokenizer.from_str(source)
        self._model = tokenizer.model
        self._special = {
            token.content.encode(): [id_]
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }

    def __call__(self, word: bytes) -> bytes:
        ids = self._special.get(word) or [
            token.id for token in self._model.tokenize(bytes_to_token(word))
        ]
        return np.array(ids, "<i4").tobytes()


def _encode_words(
    encoder: _WordEncoder, bucket: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode one bucket of the word table. Each block receives its words' token ids in request order."""
    encode_cached = lru_cache(_WORDS_PER_BUCKET)(encoder)
    for batch in batches:
        requests = unpack_messages(batch, _WORDS_SCHEMA)
        dict_encoded = requests["word"].combine_chunks().dictionary_encode()
        ids = np.fromiter(
            map(encode_cached, dict_encoded.dictionary.to_numpy(False)), object
        )[dict_encoded.indices.to_numpy()]
        responses = pa.table(
            [np.full(len(requests), bucket, np.int32), ids], schema=_WORD_IDS_SCHEMA
        )
        yield pack_messages(responses, requests["block"].to_numpy())


def _join_token_ids(block: pa.Table, messages: pa.Table) -> pa.Table:
    data, offsets = flatten_strings(
        unpack_messages(messages, _WORD_IDS_SCHEMA).sort_by("bucket")["ids"]
    )
    # Use a list array: `take` on binary preallocates the mean word size per position, and one word may be huge.
    ids_by_word = pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))
    ids_by_position = ids_by_word.take(pc.list_flatten(block["numbers"]).to_numpy())
    doc_offsets = ids_by_position.offsets.to_numpy()[
        lengths_to_offsets(pc.list_value_length(block["numbers"]).to_numpy())
    ]
    ids = ids_by_position.values.to_numpy()
    encoded = pa.table(
        {
            "doc_id": block["doc_id"],
            "token_ids": pa.ListArray.from_arrays(doc_offsets, ids),
            "token_bytes": unflatten_strings(
                ids.view(np.uint8), 4 * doc_offsets.astype(np.int64)
            ).cast(pa.binary()),
        }
    )
    return pa.Table.from_batches(encoded.to_batches(len(encoded) // 16 + 1))


def _concatenate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive chunks into texts. A text starts at each non-null `row` and may span batches."""

    def build_output_batch(rows: pa.Array, texts: list[bytearray]) -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pa.record_batch({"row": rows, "text": decoded})

    rows, texts = None, [bytearray()]
    for batch in prefetch_batches(batches):
        data, offsets = flatten_strings(batch["piece"])
        text_starts = pc.indices_nonzero(batch["row"].is_valid())
        continuation, *new_texts = np.split(data, offsets[text_starts.to_numpy()])
        texts[-1] += continuation.tobytes()
        if new_texts:
            new_rows = batch["row"].take(text_starts)
            rows = new_rows if rows is None else pa.concat_arrays([rows, new_rows])
            texts = [*texts, *map(bytearray, new_texts)][-len(rows) :]
            yield build_output_batch(rows[:-1], texts[:-1])
            rows, texts = rows[-1:], texts[-1:]
    if rows is not None:
        yield build_output_batch(rows, texts)

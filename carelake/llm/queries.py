"""Queries that run the operators on a corpus directory and return metrics and hashes per document or result."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, quality
from carelake.llm.corpus import read_table, tokenizer_file, sanitized_text
from carelake.llm.mixing import Source, plan_mix
from carelake.llm.near_duplicates import find_near_duplicates
from carelake.llm.repeats import remove_repeats
from carelake.llm.search import quantize, top_k
from carelake.llm.sharding import assign_shards, document_size
from carelake.llm.token_counts import count_tokens
from carelake.llm.training_shards import write_training_shards
from carelake.llm.vocabulary import Vocabulary
from carelake.session import new_work_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 hashes of its token ids and decoded text."""
    vocabulary = Vocabulary.load(tokenizer_file(BYTE_VOCABULARY, tokenizer_dir))
    encoded_df = bpe.encode(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2("token_bytes", 256).alias("ids_sha256"),
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    return decoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    vocabulary = Vocabulary.load(tokenizer_file(WORD_VOCABULARY, tokenizer_dir))
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and an 80% similarity threshold."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the 20% holdout set."""
    documents = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        documents, read_table(spark, data_dir, "labels").filter(~is_holdout())
    )
    return quality.score(documents, model).select(
        "doc_id", is_holdout().alias("held_out"), "score", "predicted"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 size-balanced shards, keeping identical texts adjacent."""
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(sanitized_text()).alias("text_crc32"),
        F.xxhash64(sanitized_text()).alias("text_hash"),
    )
    sharded_df = assign_shards(metadata_df, 24, F.col("size"), F.col("text_hash"))
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in an earlier document and return word counts and a hash of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace(sanitized_text(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduped_df = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix weighted by `rotating_weights`."""
    return plan_mix(read_table(spark, data_dir, "documents"), rotating_weights).usage()


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors of every 100th embedding by fixed-point inner product."""
    vector = quantize(F.col("embedding"), 1024).alias("vector")
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k(vectors_df.filter(F.col("vec_id") % 100 == 0), vectors_df, 10)


def training_order(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary shards in the shared work directory and return a manifest of their slots."""
    ranks_file = tokenizer_file(MULTILINGUAL_RANKS, tokenizer_dir)
    out_dir = new_work_folder(spark, "training-shards")
    return write_training_shards(
        read_table(spark, data_dir, "documents"), ranks_file, out_dir
    )


def is_holdout() -> Column:
    """Return whether a document is in the 20% holdout set reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))

"""From raw documents to token ids: filter by quality, remove duplicates and repeats, mix the sources, encode.

Each stage takes the Spark session, the previous stage's output and the corpus folder. Its result is materialized
as Parquet in the shared folder, so losing an executor never causes an earlier stage to be recomputed.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm import bpe, quality
from carelake.llm.corpus import read_table, tokenizer_file, unwrap_rows, wrap_row
from carelake.llm.mixing import plan_mix
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.queries import BYTE_VOCABULARY, is_holdout, rotating_weights
from carelake.llm.repeats import remove_repeats
from carelake.llm.vocabulary import Vocabulary
from carelake.session import build_session, local_session, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the `labels` table. Without labels, keep all rows.

    Null text is scored as an empty string, and duplicate rows get the same prediction.
    """
    return quality.filter_by_quality(
        docs,
        quality.train_quality_model(
            docs, read_table(spark, sf_dir, "labels").filter(~is_holdout())
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group (80% similarity of five-word shingles).

    Exact duplicates collapse to one row. Rows with no words or a null id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and drop documents left empty.

    Rows with null or empty text or a null id pass through unchanged.
    """
    deduplicated = remove_repeats(docs.select(wrap_row(docs, "text"), "doc_id", "text"))
    return _update_char_counts(
        unwrap_rows(
            deduplicated.filter(
                (F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0)
            ),
            "text",
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight. A document may be dropped, truncated or emitted up to three times with the same id.

    A null source is weighted like any other, and rows without words are never sampled.
    """
    return _update_char_counts(plan_mix(docs, rotating_weights).documents())


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `token_ids` and the SHA-256 of the decoded text for each row, including duplicates.

    Null or empty text produces no tokens.
    """
    vocabulary = Vocabulary.load(tokenizer_file(BYTE_VOCABULARY))
    encoded = bpe.encode(docs, vocabulary).select(
        "doc_id", "token_ids", F.col("token_ids").alias("ids")
    )
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.col("ids").alias("token_ids"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the full texts in the `documents` table. Extra columns pass through all but the last stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    args = parser.parse_args(argv)
    run(
        local_session(args.cores) if args.cores else build_session(), args.corpus
    ).write.parquet(args.output)


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", F.coalesce(length, "n_chars"))


if __name__ == "__main__":
    main()

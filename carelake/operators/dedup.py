"""Row deduplication with bounded task sizes, regardless of table size or duplicate skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import column_named, quote_identifier
from carelake.operators.parts import is_well_partitioned, aggregate_by_key_partition
from carelake.session import materialize

FINGERPRINT_COLUMNS = ("_fingerprint_high", "_fingerprint_low")

# Maximum number of 64-bit words in the Bloom filter of duplicate rows, which also caps the broadcast row count.
FILTER_WORDS = 1 << 19


def fingerprint(
    columns: Sequence[str], names: Sequence[str] = FINGERPRINT_COLUMNS
) -> list[Column]:
    """Return a 128-bit hash of the columns as two long columns.

    The probability of any collision among a trillion distinct rows is about 1 in 10^15. Spark's
    hashes skip nulls, so the positions of the nulls are hashed too.
    """
    quoted = [quote_identifier(name) for name in columns]
    hash_args = ", ".join([*quoted, *(f"isnull({name})" for name in quoted)])
    return [
        F.expr(f"xxhash64({seed}, {hash_args})").alias(name)
        for seed, name in enumerate(names)
    ]


def with_fingerprint(rows: DataFrame) -> DataFrame:
    """Add a hash of all columns to each row, so that `select_deduplicated` can identify duplicates later."""
    return rows.select("*", *fingerprint(rows.columns))


def get_fingerprint_columns(rows: DataFrame) -> list[str]:
    """Return the fingerprint columns present in `rows`. A table without them is assumed to be deduplicated."""
    return [name for name in FINGERPRINT_COLUMNS if name in rows.columns]


def drop_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate a table of mostly unique rows by comparing all columns."""
    return aggregate_by_key_partition(rows, rows.columns, lambda df: df.distinct())


def drop_duplicate_rows_by_hash(rows: DataFrame) -> DataFrame:
    """Deduplicate like `drop_duplicate_rows`, for a table that is cheap to rescan. Scans for duplicates eagerly.

    Only row hashes are shuffled, and the repeated hashes populate a Bloom filter. Rows that the filter rules out are
    unique and skip the shuffle. The rest are compared on all columns, so false positives cost time but never lose
    data. Small tables and tables with oversized partitions fall back to `drop_duplicate_rows`.
    """
    if not is_well_partitioned(rows):
        return drop_duplicate_rows(rows)
    hashed = rows.select(
        F.xxhash64(*map(column_named, rows.columns)).alias("hash"),
        F.struct("*").alias("row"),
    )
    counts = aggregate_by_key_partition(
        hashed.select("hash"), ["hash"], lambda df: df.groupBy("hash").count()
    )
    word_index = F.pmod(F.shiftright("hash", 18), F.lit(FILTER_WORDS))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom_filter = materialize(
        counts.filter("count > 1")
        .groupBy(word_index.alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
    )

    probed = hashed.join(F.broadcast(bloom_filter), word_index == F.col("word"), "left")
    is_candidate = F.zeroifnull("bits").bitwiseAND(bitmask) == bitmask
    candidates = materialize(probed.filter(is_candidate).select("row.*"))
    return (
        probed.filter(~is_candidate)
        .select("row.*")
        .union(drop_duplicate_rows(candidates))
    )


def select_deduplicated(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns, deduplicating by row fingerprint if one is present.

    Comparing full rows would shuffle every column, including long text, for a report that needs only two
    or three. This shuffles just the selected columns and the 16-byte fingerprint.
    """
    hash_columns = get_fingerprint_columns(rows)
    if not hash_columns:
        return rows.select(*columns)
    return aggregate_by_key_partition(
        rows.select(*columns, *hash_columns), hash_columns, lambda df: df.distinct()
    ).drop(*hash_columns)


def deduplicate_across_files(rows: DataFrame, content: Sequence[str]) -> DataFrame:
    """Deduplicate on the `content` columns, adding `first_file`, the number of `copies` and `file_count`."""
    # The set has at most one entry per file, and it avoids the second shuffle of a distinct count.
    aggregations = F.collect_set("source_file").alias("files"), F.count("*").alias(
        "copies"
    )
    deduplicated = aggregate_by_key_partition(
        rows, content, lambda df: df.groupBy(*content).agg(*aggregations)
    )
    return deduplicated.select(
        *content,
        F.array_min("files").alias("first_file"),
        "copies",
        F.size("files").cast("long").alias("file_count"),
    )


def merge_equivalent_ids(
    rows: DataFrame,
    id_column: str,
    dimensions: Sequence[str],
    measures: Sequence[str] = (),
    compared: str | None = None,
) -> DataFrame:
    """Replace IDs that occur in exactly the same cells (combinations of `dimensions` values) with one surrogate ID.

    Returns one row per surrogate ID and cell, with the number of `ids` it represents and the summed `measures`.
    With measures, `rows` must have one row per ID and cell. A distinct count over any set of cells is then a
    sum of `ids`. Use low-cardinality dimensions, such as community and month: this bounds each ID's set of
    cells, and most IDs share their set with many others. If `compared` names a boolean dimension, IDs only
    need to match on the cells where it is true.

    The result is partitioned by surrogate ID, so it can be exploded and grouped by that ID without a shuffle.
    """
    entry = F.struct(F.struct(*dimensions).alias("cell"), *measures)
    entries_by_id = rows.groupBy(id_column).agg(
        F.sort_array(F.collect_set(entry)).alias("entries")
    )
    id_counts = (
        entries_by_id.withColumn("count", F.lit(1))
        if measures
        else entries_by_id.groupBy("entries").count()
    )
    cells = (
        F.filter("entries.cell", lambda cell: cell[compared])
        if compared
        else F.col("entries.cell")
    )
    surrogates = id_counts.select(
        F.sha2(F.to_json(cells), 256).alias(id_column),
        F.col("count").alias("ids"),
        "entries",
    )
    exploded = surrogates.select(id_column, "ids", F.inline("entries"))
    grouped = exploded.groupBy(id_column, *(f"cell.{name}" for name in dimensions))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return grouped.agg(
        *(F.sum(name).alias(name) for name in ("ids", *measures))
    ).repartition(num_partitions, id_column)

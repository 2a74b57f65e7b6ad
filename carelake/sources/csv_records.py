"""Split multiline CSV files into records in parallel.

Spark's CSV reader can either split a file across tasks or allow line breaks inside quotes, not both.
Each source delivers a single file per month, so large files are read as splittable text and grouped into
chunks. Each chunk is speculatively parsed as starting both inside and outside quotes, and the results are
chained to resolve its actual starting state, as in Ge et al., "Speculative Distributed CSV Data Parsing
for Big Data Analytics" (2019). Field parsing is delegated to Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.filesystem import decode_path, escape_glob_path

CHUNK_LINES = 5000

# Spark skips files whose names start with `_` or `.`, so they are read through copies with this prefix.
COPY_PREFIX = "hidden-copy-"

# A quote is an opening quote only at the start of a field; elsewhere, as in `5" pipe`, it is a literal.
# Outside quotes, both CR and LF terminate a record, matching Spark's built-in readers.
_OPENING_QUOTE = r'"(?<![^,\r\n]")'
_ORDINARY_QUOTE = r'"(?<=[^,\r\n]")'
_QUOTED_TEXT = r'[^"]*(?:""[^"]*)*+'
_ALL_QUOTES_CLOSED = (
    rf'\A(?>[^"]*)(?:(?:{_OPENING_QUOTE}{_QUOTED_TEXT}"|{_ORDINARY_QUOTE})[^"]*)*+\z'
)
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*'
_NON_BLANK_RECORD = rf"(?![ \t]*(?:[\r\n]|\z)){_FIELD}(?:,{_FIELD})*+"

_CHUNK_KEY = ["chunk", "split", "source_file"]


def scanned_file_name() -> Column:
    """Return each row's source file name, stripping `COPY_PREFIX` if present."""
    name = F.col("_metadata.file_name")
    return decode_path(
        F.substr(
            name,
            F.when(name.startswith(COPY_PREFIX), len(COPY_PREFIX) + 1).otherwise(1),
        )
    )


def mask_quoted_fields(text: Column) -> Column:
    """Replace each complete quoted field with a placeholder so that the remaining commas are delimiters."""
    return F.when(
        text.contains('"'),
        F.regexp_replace(text, f'{_OPENING_QUOTE}{_QUOTED_TEXT}"', "q"),
    ).otherwise(text)


def field_count(masked: Column) -> Column:
    """Count the fields in a masked record."""
    return F.octet_length(masked) - F.octet_length(F.replace(masked, F.lit(","))) + 1


def leaves_quote_open(masked: Column) -> Column:
    """Return whether a masked record ends inside a quoted field."""
    return masked.startswith('"') | masked.contains(',"')


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read non-blank lines, including headers, as (`source_file`, `text`)."""
    return (
        _read_text(spark, paths)
        .filter(~F.col("text").rlike(r"\A[ \t]*\z"))
        .drop("split")
    )


def compute_split_checksums(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compute the line count, hash sum and line-number-weighted hash sum for each file split."""
    lines_df = _read_text(spark, paths, lineSep="\n").withColumns(
        {
            "line": F.monotonically_increasing_id() % (1 << 33),
            "hash": F.xxhash64("text").cast("decimal(19,0)"),
        }
    )
    weighted_sum = F.sum(F.col("hash") * F.col("line")) - F.min("line") * F.sum("hash")
    return lines_df.groupBy("source_file", "split").agg(
        F.count("*"), F.sum("hash"), weighted_sum
    )


def read_small_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read non-blank records as (`source_file`, `text`, `is_header`). Each file must fit in a single task."""
    records = _extract_records(F.ltrim("text", F.lit("\ufeff")))
    records_df = _read_text(spark, paths, wholetext=True).select(
        "source_file", F.posexplode(records).alias("index", "text")
    )
    return _select_record_columns(
        records_df.withColumn("is_header", F.col("index") == 0)
    )


def read_large_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the same records as `read_small_files` from files of any size.

    A file with an unclosed quote yields no rows, since its last record could span the rest of the file.
    """
    chunks_df = _read_chunks(spark, paths)
    resolved_df = chunks_df.join(_compute_quote_states(chunks_df), _CHUNK_KEY)
    is_partial = F.col("starts_inside") | F.col("ends_inside")
    complete_df = _split_into_fragments(resolved_df).filter(~is_partial)
    merged_df = _merge_fragments(
        _split_into_fragments(resolved_df.filter(is_partial)).filter(is_partial)
    )
    return _select_record_columns(complete_df).union(_select_record_columns(merged_df))


def _read_text(
    spark: SparkSession, paths: Sequence[str], **options: object
) -> DataFrame:
    return spark.read.text(
        [escape_glob_path(path) for path in paths], **options
    ).select(
        scanned_file_name().alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
    )


def _read_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read `text` in chunks of up to `CHUNK_LINES` lines. Line numbering is deterministic across task retries."""
    lines_df = _read_text(spark, paths, lineSep="\n").withColumn(
        "line", F.monotonically_increasing_id()
    )
    chunked_df = lines_df.withColumn("chunk", F.expr(f"line div {CHUNK_LINES}"))
    return chunked_df.groupBy(*_CHUNK_KEY).agg(_concat_ordered_text("line"))


def _compute_quote_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's quote state (`starts_inside`, `ends_inside`) and `has_header` flag.

    A chunk either resets the state to a fixed value, toggles it, or leaves it unchanged. Its ending state is
    therefore the value of the most recent reset with all subsequent toggles applied.
    """
    transitions_df = chunks_df.select(
        *_CHUNK_KEY,
        (~F.col("text").rlike(_ALL_QUOTES_CLOSED)).alias("from_outside"),
        (~_prepend_quote("text").rlike(_ALL_QUOTES_CLOSED)).alias("from_inside"),
        F.col("text").rlike(r"[^ \t\r\n]").alias("is_filled"),
    )
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    running_window = Window.partitionBy("source_file").orderBy("split", "chunk")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside.cast("int") + F.col("flips")),
        ignorenulls=True,
    )
    states_df = (
        transitions_df.withColumn(
            "flips", F.count_if(from_outside & ~from_inside).over(running_window)
        )
        .withColumn(
            "ends_inside",
            (F.zeroifnull(last_reset.over(running_window)) + F.col("flips")) % 2 == 1,
        )
        .withColumns(
            {
                "starts_inside": F.lag("ends_inside", default=False).over(
                    running_window
                ),
                "has_header": F.count_if("is_filled").over(running_window) == 1,
                "is_unclosed": F.last("ends_inside").over(file_window),
            }
        )
    )
    return states_df.filter(~F.col("is_unclosed")).select(
        *_CHUNK_KEY, "starts_inside", "ends_inside", "has_header"
    )


def _split_into_fragments(chunks_df: DataFrame) -> DataFrame:
    """Split each chunk into records. The first and last may be partial."""
    text = F.when(F.col("starts_inside"), _prepend_quote("text")).otherwise(
        F.col("text")
    )
    is_first = F.col("index") == 0
    return (
        chunks_df.withColumn("records", _extract_records(text))
        .withColumn("last_index", F.size("records") - 1)
        .select("*", F.posexplode_outer("records").alias("index", "record"))
        .withColumns(
            {
                "text": F.when(
                    is_first & F.col("starts_inside"), F.substr("record", F.lit(2))
                ).otherwise(F.col("record")),
                "starts_inside": is_first & F.col("starts_inside"),
                "ends_inside": (F.col("index") == F.col("last_index"))
                & F.col("ends_inside"),
                "is_header": is_first & F.col("has_header"),
            }
        )
        .filter(F.col("index").isNotNull())
    )


def _merge_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span chunk boundaries. Each chunk contributes at most two fragments."""
    order_cols = ["split", "chunk", "index"]
    record_id = F.count_if(~F.col("starts_inside")).over(
        Window.partitionBy("source_file").orderBy(*order_cols)
    )
    return (
        fragments_df.withColumn("beginning", record_id)
        .groupBy("source_file", "beginning")
        .agg(
            _concat_ordered_text(*order_cols), F.bool_or("is_header").alias("is_header")
        )
    )


def _extract_records(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_NON_BLANK_RECORD), 0)


def _prepend_quote(text: str) -> Column:
    return F.concat(F.lit('"'), text)


def _concat_ordered_text(*order_cols: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_cols, "text")))["text"], "\n"
    ).alias("text")


def _select_record_columns(records: DataFrame) -> DataFrame:
    return records.select("source_file", "text", "is_header")

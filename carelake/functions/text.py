"""String helpers for labels, column names and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.domain import CARE_LEVEL_SPELLINGS, CARE_LEVELS

_OUTER_WHITE_SPACE = r"(?U)\A\s+|(?<!\s)\s+\z"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier. CSV headers may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quote_identifier(name))


def strip_lower(text: Column) -> Column:
    """Strip surrounding Unicode whitespace and lowercase. `trim` would leave tabs and non-breaking spaces."""
    return F.lower(F.regexp_replace(text, _OUTER_WHITE_SPACE, ""))


def words(text: Column | str) -> Column:
    """Tokenize text in any script into lowercase words, preserving apostrophes inside words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+(?:'\p{L}+)?"), 0)


def split_sentences(text: Column | str) -> Column:
    """Split text on line breaks and on Latin and full-width sentence terminators."""
    return F.split(text, r"[.!?\n。！？]+")


def normalize_care_level(text: Column) -> Column:
    """Map a known care level spelling to its canonical name. Any other value is stripped and lowercased."""
    level_by_spelling = F.create_map(
        *(
            F.lit(item)
            for level, spellings in CARE_LEVEL_SPELLINGS.items()
            for spelling in spellings
            for item in (spelling, level)
        )
    )
    spelling = strip_lower(text)
    # The first lookup is a fast path that skips the regex for values without surrounding whitespace.
    return F.coalesce(
        F.try_element_at(level_by_spelling, F.lower(text)),
        F.try_element_at(level_by_spelling, spelling),
        spelling,
    )


def care_rank(level: Column | str) -> Column:
    """Rank a canonical care level from 1 (lowest) to 3 (highest); null for other values."""
    return F.nullifzero(
        F.array_position(F.lit(list(CARE_LEVELS)), _to_column(level))
    ).cast("int")


def care_level_from_rank(rank: Column | str) -> Column:
    """Return the canonical care level for a rank. Inverse of `care_rank`."""
    return F.get(F.lit(list(CARE_LEVELS)), _to_column(rank) - 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

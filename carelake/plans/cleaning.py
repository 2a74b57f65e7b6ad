"""Bronze-to-Silver cleaning: cast columns by name, then apply the validation rules."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake import domain
from carelake.functions.parsing import parse_date, parse_hourly_rate, parse_number
from carelake.functions.text import normalize_care_level


@dataclass(frozen=True)
class ValidationRule:
    """A constraint on the non-null values of a column. Rows that violate it are copied to quarantine.

    They are then either dropped or kept with the value set to null. Without a `source`, the rule applies
    to every table that has the column.
    """

    name: str
    reason: str
    column: str
    accepts: Callable[[Column], Column]
    drops_row: bool
    source: str | None = None

    @cached_property
    def is_kept(self) -> Column:
        """True for rows that pass the rule. Like `is_broken`, it is written to allow Parquet predicate pushdown."""
        return F.col(self.column).isNull() | self.accepts(F.col(self.column))

    @cached_property
    def is_broken(self) -> Column:
        """True for rows that violate the rule."""
        return ~self.accepts(F.col(self.column))

    def enforce(self, df: DataFrame) -> DataFrame:
        """Drop invalid rows or set their invalid values to null, depending on `drops_row`."""
        if self.drops_row:
            return df.filter(self.is_kept)
        return df.withColumn(self.column, F.when(~self.is_broken, F.col(self.column)))

    def quarantine_name(self, source: str) -> str:
        """Return the quarantine table name for a source's invalid rows."""
        return f"{source}_invalid_{self.name}"


ACUITY_RULE = ValidationRule(
    name="acuity",
    reason="Acuity score outside documented 1-10 range",
    column="acuity_score",
    accepts=lambda score: score.between(*domain.ACUITY_RANGE),
    drops_row=False,
    source=domain.RESIDENTS,
)
COMMUNITY_RULE = ValidationRule(
    name="community",
    reason="Community ID outside C001-C014",
    column="community_id",
    accepts=lambda community_id: community_id.isin(*domain.COMMUNITY_IDS),
    drops_row=True,
)
RULES = (ACUITY_RULE, COMMUNITY_RULE)


def get_applicable_rules(df: DataFrame, source: str) -> list[ValidationRule]:
    """Return the rules that apply to a table, in enforcement order."""
    return [
        rule
        for rule in RULES
        if rule.source in (None, source) and rule.column in df.columns
    ]


def build_cast_expressions(
    raw_df: DataFrame, source: str, month_first: bool = False
) -> dict[str, Column]:
    """Build the Silver cast expression for each date, number and rate column in a Bronze table."""
    typed_columns = domain.DATE_COLUMNS | domain.NUMBER_COLUMNS
    casts = {
        name: _parse_column(name, month_first)
        for name in raw_df.columns
        if name in typed_columns
    }
    if source == domain.SHIFTS and "hourly_rate" in raw_df.columns:
        casts["hourly_rate"] = _hourly_rate_expr("role" in raw_df.columns)
    return casts


def apply_types(raw_df: DataFrame, source: str, month_first: bool = False) -> DataFrame:
    """Normalise care levels and cast dates, numbers and rates. Unparseable values become null."""
    care_levels = {
        name: _care_level_expr(name)
        for name in raw_df.columns
        if name in domain.CARE_LEVEL_COLUMNS
    }
    return raw_df.withColumns(
        build_cast_expressions(raw_df, source, month_first) | care_levels
    )


def get_valid_rows(typed_df: DataFrame, source: str) -> DataFrame:
    """Return the typed rows after enforcing all applicable rules."""
    for rule in get_applicable_rules(typed_df, source):
        typed_df = rule.enforce(typed_df)
    return typed_df


def get_invalid_rows(
    typed_df: DataFrame, source: str, rule: ValidationRule
) -> DataFrame:
    """Return the typed rows that violate `rule` after the preceding rules have been enforced."""
    rules = get_applicable_rules(typed_df, source)
    for preceding_rule in rules[: rules.index(rule)]:
        typed_df = preceding_rule.enforce(typed_df)
    return typed_df.filter(rule.is_broken)


def clean(raw_df: DataFrame, source: str, month_first: bool = False) -> DataFrame:
    """Cast and validate a batch or streaming DataFrame row by row. Deduplication is left to the caller."""
    return get_valid_rows(apply_types(raw_df, source, month_first), source)


# Cache these expressions: building one takes many JVM calls, and every table and micro-batch uses the same few.
@cache
def _parse_column(name: str, month_first: bool) -> Column:
    return (
        parse_date(F.col(name), month_first)
        if name in domain.DATE_COLUMNS
        else parse_number(F.col(name))
    )


@cache
def _care_level_expr(name: str) -> Column:
    return normalize_care_level(F.col(name))


@cache
def _hourly_rate_expr(has_role: bool) -> Column:
    return parse_hourly_rate(
        F.col("hourly_rate"), F.col("role") if has_role else F.lit(None).cast("string")
    )

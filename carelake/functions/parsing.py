"""Strict parsers for raw strings. Malformed values become null regardless of ANSI mode."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_MONTH_FIRST_DATE = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})\z"
_DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"

# The canonical rate dictionary format in payroll exports: {'RN': 43.60, 'LPN': 30.20}
_CANONICAL_RATES_PATTERN = r"\A\{'[^']*': \d+\.\d+(?:, '[^']*': \d+\.\d+)*+\}\z"
# Within this string length, a number without an exponent cannot overflow a double.
_MAX_CANONICAL_LENGTH = 300

# Matches a role, a NUL separator and any well-formed rate dictionary. Group 2 captures the role's last value.
_QUOTED = "'[^']*'|\"[^\"]*\""
_RATE_VALUE = f"{_DECIMAL}|{_QUOTED}|None"
_ROLE_ENTRY = rf"""(?:'\1'|"\1")\s*:\s*({_RATE_VALUE})"""
_OTHER_ENTRY = rf"(?:{_QUOTED})\s*:\s*(?:{_RATE_VALUE})"
_ROLE_AND_RATES = rf"\A([^\x00]*)\x00\s*\{{(?:\s*(?:{_ROLE_ENTRY}|{_OTHER_ENTRY})\s*(?:,|(?=\}})))*+\s*\}}\s*\z"


def parse_date(text: Column, month_first: bool = False) -> Column:
    """Parse a valid `yyyy-MM-dd` date, also accepting `M/d/yyyy` if `month_first` is set.

    The patterns reject values that a plain cast would accept, such as `2025` or `2025-03-07 noon`.
    """
    parsed = F.when(text.rlike(_ISO_DATE), text.try_cast("date"))
    if month_first:
        reordered = F.regexp_replace(text, _MONTH_FIRST_DATE, "$3-$1-$2")
        parsed = parsed.when(text.rlike(_MONTH_FIRST_DATE), reordered.try_cast("date"))
    return parsed


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a plain cast, this rejects `8f`, `NaN` and `Infinity`."""
    return F.when(
        text.rlike(rf"\A *{_DECIMAL} *\z"), _null_if_infinite(text.try_cast("double"))
    )


def parse_hourly_rate(text: Column, role: Column) -> Column:
    """Parse an hourly rate from either a positive number or the `role` entry of a role-to-rate dictionary.

    Dictionaries may contain single or double quotes, quoted numbers, `None` values and a trailing comma.
    Most use the canonical format, where substring extraction is several times cheaper than the general
    regex or a JSON parser. This fast path matters because shifts are by far the largest feed.
    """
    after_role = F.call_function(
        "substring_index", text, F.concat(F.lit("'"), role, F.lit("': ")), F.lit(-1)
    )
    fast_path_rate = F.substring_index(F.substring_index(after_role, ",", 1), "}", 1)
    role_value = F.regexp_extract(F.concat(role, F.lit("\0"), text), _ROLE_AND_RATES, 2)
    is_canonical = (
        (F.octet_length(text) < _MAX_CANONICAL_LENGTH)
        & text.rlike(_CANONICAL_RATES_PATTERN)
        & ~role.contains(":")
    )
    fallback_rate = F.regexp_extract(
        role_value, rf"""\A['"]? *({_DECIMAL}) *['"]?\z""", 1
    )
    return (
        F.when(is_canonical, fast_path_rate.try_cast("double"))
        .when(parse_number(text) > 0, text.try_cast("double"))
        .otherwise(_null_if_infinite(fallback_rate.try_cast("double")))
    )


def _null_if_infinite(value: Column) -> Column:
    """Replace infinite values with null. `value` is referenced once because Spark may evaluate each reference.

    Modulo infinity leaves finite numbers unchanged and turns infinite ones into NaN.
    """
    return F.nanvl(value % math.inf, F.lit(None))

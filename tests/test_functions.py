from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.domain import Period
from carelake.functions.dates import overlap_days_in_month, feed_month, file_month
from carelake.functions.numbers import percentage
from carelake.functions.parsing import parse_date, parse_hourly_rate, parse_number
from carelake.functions.text import normalize_care_level, split_sentences, words
from carelake.operators.frames import create_local_dataframe


def evaluate(spark, expression, inputs, schema="text string") -> dict:
    """Evaluate a column expression and map each input (a scalar or tuple) to its result."""
    df = create_local_dataframe(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in inputs],
        schema,
    )
    return dict(
        zip(inputs, (row[0] for row in df.coalesce(1).select(expression).collect()))
    )


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid_dates = [
        "2025-02-30",
        "2025-3-5",
        "2025",
        "2025-03-05 ",
        "2025-03-05\n",
        "2025-03-05T10",
        "0000-01-01",
    ]
    expected = {
        "2025-03-05": date(2025, 3, 5),
        "2024-02-29": date(2024, 2, 29),
        "3/5/2025": None,
        None: None,
    }
    expected |= dict.fromkeys(invalid_dates)
    assert evaluate(spark, parse_date(F.col("text")), expected) == expected


def test_month_first_dates_are_never_parsed_day_first(spark):
    expected = dict.fromkeys(["3/5/2025", "03/05/2025", "2025-03-05"], date(2025, 3, 5))
    expected |= dict.fromkeys(["13/5/2025", "2/30/2025", "3/5/25", " 3/5/2025"])
    assert (
        evaluate(spark, parse_date(F.col("text"), month_first=True), expected)
        == expected
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    expected = {
        "1e2": 100,
        " 8.0 ": 8,
        "+.5": 0.5,
        "-3.": -3,
        "1.7e308": 1.7e308,
        "1E-2": 0.01,
    }
    expected |= dict.fromkeys(
        [
            "1,000",
            "$5",
            "1d",
            "8f",
            "NaN",
            "Infinity",
            "1e999",
            "0x10",
            "",
            ".",
            "\t4",
            "４",
        ]
    )
    assert evaluate(spark, parse_number(F.col("text")), expected) == expected


def test_normalize_care_level_trims_whitespace_and_lowercases_unknown_values(spark):
    expected = {
        "\tAL": "Assisted Living",
        "MEMORY": "Memory Care",
        "\xa0independent living ": "Independent Living",
        "Respite ": "respite",
        "Assisted  Living": "assisted  living",
        " ": "",
        None: None,
    }
    assert evaluate(spark, normalize_care_level(F.col("text")), expected) == expected


def test_parse_hourly_rate(spark):
    expected = {
        "18.5": 18.5,
        "{'RN': 41.5}": 41.5,
        "{'RN': '41.5'}": 41.5,
        '{"LPN": None, "RN": 4e1,}': 40,
        "{'RN': -3}": -3,
        "{'RN': 0}": 0,
        " { 'RN' :7 } ": 7,
        "{'RN': 1.5, 'RN': 2.5}": 2.5,
        "{'RN': 5, 'Lead': 'RN'}": 5,
        "{'Lead RN': 9.5, 'RN': 5.5, 'RN II': 7.5}": 5.5,
    }
    expected |= dict.fromkeys(
        [
            "0",
            "-4",
            "junk",
            "{}",
            "{,}",
            "{'rn': 9.5}",
            "{'RN': None}",
            "{'RN': 4, 'RN': None}",
            "{'RN': 41.5",
            "{'RN': 41.5, junk}",
            "{'RN': '8f'}",
            "{'RN': 1e999}",
            "[41.5]",
            "{'RN': 4.5}{'RN': 4.5}",
            None,
        ]
    )
    assert (
        evaluate(spark, parse_hourly_rate(F.col("text"), F.lit("RN")), expected)
        == expected
    )


def test_scalar_hourly_rate_does_not_require_role(spark):
    expected = {"18.5": 18.5, "{'RN': 41.5}": None}
    assert (
        evaluate(
            spark,
            parse_hourly_rate(F.col("text"), F.lit(None).cast("string")),
            expected,
        )
        == expected
    )


def test_hourly_rates_round_trip_through_dict_repr(spark):
    rng = random.Random(1)
    roles = [
        "RN",
        "LPN",
        "Med Tech",
        "R.N",
        "a: b",
        "x, y",
        "(",
        "RN}",
        "Chef's aide",
        "護士",
    ]
    expected = {}
    for _ in range(500):
        rates = {
            role: rng.choice([21.5, 30.25, 44.0, 17, -2.5, "19.5", None])
            for role in rng.sample(roles, 3)
        }
        role = rng.choice(roles)
        expected[repr(rates), role] = (
            None if rates.get(role) is None else float(rates[role])
        )
    large_rate_map = {f"role {i}": i + 0.5 for i in range(5000)}
    expected[repr(large_rate_map), "role 4321"] = 4321.5
    rate = parse_hourly_rate(F.col("text"), F.col("role"))
    assert evaluate(spark, rate, expected, "text string, role string") == expected


def test_file_month_uses_first_match_in_file_name(spark):
    expected = {"a_2025_03.csv": date(2025, 3, 1), "a_2031_03.csv": date(2031, 3, 1)}
    expected["a_2024_12_2025_01"] = date(2024, 12, 1)
    expected |= dict.fromkeys(
        ["a_2025_13_2025_01.csv", "a_0000_01.csv", "a2025_01.csv", "a.csv"]
    )
    for month_expr in (file_month(), feed_month("a")):
        assert evaluate(spark, month_expr, expected, "source_file string") == expected


def test_percentage_rounds_half_up(spark):
    pairs = [
        (part, total) for total in (3, 160, 800, 20_000) for part in range(210)
    ] + [(66, 65), (2**53, 2**60)]
    expected = {
        (part, total): float(
            (Decimal(100 * part) / total).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        for part, total in pairs
    }
    expected[5, 0] = None
    assert (
        evaluate(spark, percentage("part", "whole"), expected, "part long, whole long")
        == expected
    )


def test_overlap_days_in_month_matches_brute_force_count(spark):
    february = [date(2024, 2, 1) + timedelta(offset) for offset in range(29)]
    bounds = [
        None,
        date(2024, 1, 31),
        *february[:2],
        february[14],
        february[-1],
        date(2024, 3, 1),
        date(2024, 3, 2),
    ]
    expected = {
        (start, end, february[0]): sum(
            (start or date.min) <= day < (end or date.max) for day in february
        )
        for start in bounds
        for end in bounds
    }
    assert (
        evaluate(
            spark,
            overlap_days_in_month("a", "b", "month"),
            expected,
            "a date, b date, month date",
        )
        == expected
    )


def test_text_is_tokenized_into_sentences_and_words(spark):
    text = "Mum's café, 2nd floor!\nTÍA vive aquí。Yes"
    result = evaluate(
        spark,
        F.transform(split_sentences("text"), lambda sentence: words(sentence)),
        [text],
    )
    assert result[text] == [
        ["mum's", "café", "nd", "floor"],
        ["tía", "vive", "aquí"],
        ["yes"],
    ]


@given(st.dates(date(2000, 1, 1), date(2100, 1, 1)), st.integers(0, 500))
def test_months_cover_period_without_gaps(start, num_days):
    period = Period(start, start + timedelta(num_days))
    months = period.months()
    assert (
        months[0].start <= period.start <= months[0].end
        and months[-1].start <= period.end <= months[-1].end
    )
    assert all(
        previous.end + timedelta(1) == current.start
        for previous, current in zip(months, months[1:])
    )


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError):
        Period(date(2025, 2, 1), date(2025, 1, 31))

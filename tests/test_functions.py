"""Tests for column expressions and reporting periods."""

import math
from contextlib import suppress
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vergence.functions.dates import parse_date, parse_timestamp, lag_by_period
from vergence.functions.geo import distance_km
from vergence.functions.numbers import decimal_divide, safe_divide, round_scaled
from vergence.functions.stats import correlation_p_value, pearson, slope
from vergence.functions.text import normalise_text, to_folder_name
from vergence.model import periods
from vergence.model.periods import Period


def evaluate(spark, expression, values, schema="x string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    nonexistent_dates = ["2023-02-29", "0000-01-01"]
    invalid_inputs = [
        *nonexistent_dates,
        "2024-2-9",
        "2024",
        "2024-02-29\n",
        "2024-02-29 x",
        "",
        None,
    ]
    assert evaluate(spark, parse_date("x"), ["2024-02-29"]) == [date(2024, 2, 29)]
    assert evaluate(spark, parse_date("x"), invalid_inputs) == [None] * len(
        invalid_inputs
    )


def test_parse_timestamp_preserves_local_time_in_dst_gap(spark):
    timestamps = [
        "2025-03-30 02:30:00",
        "2025-03-30 24:00:00",
        "2025-03-30T02:30:00",
        "2025-03-30",
    ]
    expected = [datetime(2025, 3, 30, 2, 30), None, None, None]
    assert evaluate(spark, parse_timestamp("x"), timestamps) == expected


def test_parse_timestamp_rejects_malformed_input_despite_lenient_cast(spark):
    # Generate synthetic inputs by replacing or dropping up to two characters of a valid timestamp.
    valid = "2024-02-29 10:20:30"
    replacements = "09 -:.+TZ\t\x00ż"
    mutations = {
        valid[:i] + a + valid[i + 1 : j] + b + valid[j + 1 :]
        for i, j in combinations(range(len(valid) + 1), 2)
        for a, b in product([*replacements, "", valid[i]], [*replacements, ""])
    }

    def validate_timestamp(text):
        with suppress(ValueError):
            parsed = datetime.fromisoformat(text)
            return (
                text
                if parsed.isoformat(" ") == text and len(text) == len(valid)
                else None
            )

    actual = evaluate(spark, parse_timestamp("x").cast("string"), sorted(mutations))
    assert actual == [validate_timestamp(text) for text in sorted(mutations)]


def test_spelling_variants_normalise_equally_but_get_distinct_folder_names(spark):
    names = ["ŻÓŁĆ gęślą", "zolc GESLA"]
    assert evaluate(spark, normalise_text("x"), names) == ["zolc gesla"] * 2
    first, second = evaluate(spark, to_folder_name("x"), names)
    assert first != second and first.isascii() and first.startswith("zolc-gesla-")


def test_round_scaled_matches_numpy(spark):
    pairs = [
        (numerator, denominator)
        for denominator in range(1, 170)
        for numerator in range(denominator + 1)
    ]
    rounded = evaluate(
        spark, round_scaled(safe_divide("a", "b"), 4), pairs, "a int, b int"
    )
    assert rounded == [
        np.round(numerator / denominator, 4) for numerator, denominator in pairs
    ]


def test_decimal_divide_distinguishes_rounding_ties_from_near_ties(spark):
    denominator = 2 * 10**12
    pairs = [
        (denominator // 200, denominator),
        (denominator // 200 - 1, denominator),
        (-1, 8),
        (1, 0),
    ]
    rounded = evaluate(
        spark, F.round(decimal_divide("a", "b"), 2), pairs, "a long, b long"
    )
    assert rounded == [Decimal("0.01"), Decimal("0.00"), Decimal("-0.13"), None]


def test_lag_by_period_returns_null_for_missing_period(spark):
    series = [("a", 1, 10), ("a", 2, 20), ("a", 4, 40)]
    lagged = evaluate(
        spark, lag_by_period("v", 1, "t", "k"), series, "k string, t int, v int"
    )
    assert lagged == [None, 10, None]


def test_correlation_is_null_for_constant_series(spark):
    points = [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0)]
    schema = "x double, y double"
    assert evaluate(spark, pearson("x", "y"), points, schema) == [None]
    assert evaluate(spark, slope("x", "y"), points, schema) == [None]
    assert evaluate(spark, slope("y", "x"), points, schema) == [pytest.approx(0)]


@pytest.mark.parametrize(
    ("degrees", "t"),
    [(1, 12.7062), (2, 4.3027), (3, 3.1824), (9, 2.2622), (36, 2.0281)],
)
def test_p_values_match_students_t_five_percent_critical_values(spark, degrees, t):
    r = t / math.sqrt(t * t + degrees)
    actual = evaluate(
        spark, correlation_p_value("x", degrees), [r, -r, 0.0, 1.0], "x double"
    )
    assert actual == pytest.approx([0.05, 0.05, 1, 0], abs=1e-5)


def test_great_circle_distances(spark):
    coordinates = [
        (0.0, 0.0, 90.0, 0.0),
        (0.0, 179.5, 0.0, -179.5),
        (52.0, 21.0, 52.0, 21.0),
    ]
    schema = "a double, b double, c double, d double"
    actual = evaluate(spark, distance_km("a", "b", "c", "d"), coordinates, schema)
    assert actual == pytest.approx([10_007.543, 111.195, 0], abs=1e-3)


def test_quick_periods_are_whole_months():
    assert periods.quick_periods(date(2026, 4, 12)) == {
        "3M": Period(date(2026, 1, 1), date(2026, 3, 31)),
        "6M": Period(date(2025, 10, 1), date(2026, 3, 31)),
        "12M": Period(date(2025, 4, 1), date(2026, 3, 31)),
        "YTD": Period(date(2026, 1, 1), date(2026, 4, 30)),
        "2025": Period(date(2025, 1, 1), date(2025, 12, 31)),
    }


@given(st.dates(date(2000, 1, 1), date(2100, 1, 1)), st.integers(1, 60))
def test_last_months_end_before_current_month(as_of, n_months):
    period = periods.last_months(as_of, n_months)
    assert period.month_count == period.year_earlier().month_count == n_months
    assert (as_of - period.last).days == as_of.day


def test_period_rejects_start_after_end():
    with pytest.raises(ValueError, match="cannot start"):
        periods.history(date(2023, 1, 15))

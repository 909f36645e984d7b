"""Tests comparing column expressions with Python's exact arithmetic and string handling."""

from datetime import date, datetime, timezone
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from fractions import Fraction
from math import inf, nan
from random import Random

from pyspark.sql import functions as F

from shelfcast.functions import bands, exact, hourly, text
from shelfcast.functions.dates import iso_weekday, utc_date
from tests.builders import make_df
from tests.support import column, collect_tuples


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return column(df.select(expression.alias("result")), "result")


def test_percentages_round_exact_halves_away_from_zero(spark):
    cases = [
        (part, total) for total in (3, 7, 160, 800, 20_000) for part in range(-40, 41)
    ]
    df = make_df(spark, "part bigint, total bigint", [*cases, (1, 0)])
    actual = column(
        df.select(exact.percentage(F.col("part"), F.col("total")).alias("p")), "p"
    )
    two_places = Decimal("0.01")
    expected = [
        float((Decimal(100 * a) / b).quantize(two_places, ROUND_HALF_UP))
        for a, b in cases
    ]
    assert actual == [*expected, None]


def test_half_even_ratios_are_exact_for_products_of_large_counts(spark):
    rng, magnitude = Random(1), 10**25
    cases = [
        (odd * magnitude + offset, 2 * 10**6 * magnitude)
        for odd in (1, 3, -1, -3)
        for offset in (-1, 0, 1)
    ]
    cases += [
        (rng.randrange(-magnitude, magnitude), rng.randrange(10**22, magnitude))
        for _ in range(200)
    ]
    df = make_df(spark, "a decimal(38,0), b decimal(38,0)", [*cases, (1, 0)])
    actual = column(
        df.select(exact.ratio_half_even(F.col("a"), F.col("b"), 6).alias("r")), "r"
    )
    assert actual == [*(float(round(Fraction(a, b), 6)) for a, b in cases), None]


def test_correlation_with_constant_is_null_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).selectExpr(
        "id", "-3 * id AS falling", "0.1D AS flat"
    )
    actual_df = df.agg(
        exact.correlation("id", "falling"), exact.correlation("id", "flat")
    )
    assert collect_tuples(actual_df) == [(-1.0, None)]


def test_parse_number_preserves_comparison_and_rounding_for_long_inputs(spark):
    zeros = "0" * 60
    inputs = [
        "0.005",
        f"0.005{zeros}",
        f"0.005{zeros}1",
        "0.015",
        f"{zeros}7",
        f"-0.{zeros}1",
    ]
    inputs += [f"100.{zeros}1", f"99.{'9' * 60}", "+1.25", " 3 ", "-0"]
    number = text.parse_number("x")
    result_col = F.struct(
        F.bround(number, 2).alias("cents"),
        (number < 0).alias("low"),
        (number > 100).alias("high"),
    )
    assert evaluate(spark, "string", inputs, result_col) == [
        {
            "cents": d.quantize(Decimal("0.01"), ROUND_HALF_EVEN),
            "low": d < 0,
            "high": d > 100,
        }
        for d in map(Decimal, inputs)
    ]


def test_only_plain_numbers_and_valid_iso_dates_parse(spark):
    # Synthetic, deliberately malformed input.
    numbers = [
        "1e3",
        "1.",
        ".1",
        "1,5",
        "1\n",
        "\t1",
        "--1",
        "NaN",
        chr(0x663),
        "9" * 40,
        "",
        None,
    ]
    assert set(evaluate(spark, "string", numbers, text.parse_number("x"))) == {None}
    dates = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02-29\n",
        "0000-01-01",
        "2024",
        None,
    ]
    parsed = evaluate(spark, "string", dates, text.parse_iso_date("x"))
    assert parsed == [date(2024, 2, 29)] + [None] * 6


def test_strip_removes_exactly_unicode_whitespace(spark):
    characters = [chr(code) for code in range(1, 0x3100)]
    stripped = evaluate(
        spark, "string", [f"{c}a b{c}" for c in characters], text.strip("x")
    )
    removed = {c for c, result in zip(characters, stripped) if result == "a b"}
    information_separators = set(map(chr, range(0x1C, 0x20)))
    assert removed == {c for c in characters if c.isspace()} - information_separators


def test_contains_any_matches_phrases_literally(spark):
    has_match = text.contains_any("x", ["a.b", "it's", "c\\"])
    texts = ["-a.b-", "axb", "it's", "its", "c\\", "c"]
    assert evaluate(spark, "string", texts, has_match) == [True, False] * 3


def test_format_count_pluralizes_and_adds_thousands_separator(spark):
    formatted = evaluate(spark, "long", [1, 1200], text.format_count("x", "unit"))
    assert formatted == ["1 unit", "1,200 units"]


def test_hourly_metrics_skip_missing_and_non_finite_values(spark):
    df = make_df(
        spark,
        "hours_sale array<double>, hours_stock_status array<int>",
        [
            ([0.1, 0.2, None, nan, inf], [1] * 24),
            ([], [0] * 6 + [None, 2, 1]),
            (None, [0, None]),
            ([0.0] * 24, None),
        ],
    )
    actual_df = df.select(
        hourly.hourly_sales_sum(),
        hourly.daytime_status_sum(),
        hourly.stockout_hours(),
        hourly.has_unknown_status(),
        hourly.has_unusable_status(),
        hourly.has_all_hours(hourly.SALES),
    )
    assert collect_tuples(actual_df) == [
        (0.3, 16, 24, False, False, False),
        (0.0, 3, 1, True, True, False),
        (0.0, 0, 0, False, True, False),
        (0.0, 0, 0, False, False, True),
    ]


def test_band_boundaries(spark):
    x = F.col("x")
    rain_bands = evaluate(
        spark, "double", [0.0, -1.0, 2.0, 5.0, 5.1], bands.rain_band(x)
    )
    assert rain_bands == [
        "No Rain",
        "Light Rain",
        "Light Rain",
        "Moderate Rain",
        "Heavy Rain",
    ]
    levels = evaluate(spark, "double", [19.99, 20.0, 50.0], bands.level(x, 50, 20))
    assert levels == ["LOW", "MEDIUM", "HIGH"]


def test_date_functions_ignore_session_time_zone(spark):
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999, timezone.utc) for year in (1969, 2023)
    ]
    assert evaluate(spark, "timestamp", timestamps, utc_date("x")) == [
        t.date() for t in timestamps
    ]
    sunday_and_monday = [date(2024, 3, 31), date(2024, 4, 1)]
    assert evaluate(spark, "date", sunday_and_monday, iso_weekday("x")) == [7, 1]

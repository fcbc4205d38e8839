import csv
import io
import math
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from swipesift.functions import moments
from swipesift.functions.cells import parse_decimal, parse_integer, split_cells
from swipesift.functions.clock import (
    to_absolute_seconds,
    is_invalid_hhmmss,
    floor_to_period,
    zero_pad,
)
from swipesift.functions.metrics import confusion_aggregates, majority_vote
from swipesift.functions.numbers import build_round_sql, truncate_to_long
from swipesift.sources.tables import create_local_df


def assert_maps(spark, data_type: str, expression: Column, expected: dict) -> None:
    """Assert that the expression maps each key of ``expected``, given as column ``x``, to its value."""
    actual = (
        create_local_df(spark, zip(expected), f"x {data_type}")
        .select("x", expression)
        .collect()
    )
    assert dict(actual) == expected


def test_zero_pad_does_not_truncate(spark):
    expected = {
        5: "000005",
        235959: "235959",
        1234567: "1234567",
        -1: "-00001",
        None: None,
    }
    assert_maps(spark, "long", zero_pad(col("x")), expected)


def test_to_absolute_seconds_uses_first_six_digits_without_validation(spark):
    expected = {
        5: 86405,
        10203: 90123,
        236100: 172860,
        12345678: 131696,
        -1: None,
        None: None,
    }
    assert_maps(spark, "long", to_absolute_seconds(lit(1), col("x")), expected)


def test_to_absolute_seconds_returns_null_on_overflow(spark):
    assert_maps(
        spark, "long", to_absolute_seconds(col("x"), lit(0)), {2**62: None, -1: -86400}
    )


def test_is_invalid_hhmmss_flags_out_of_range_times(spark):
    expected = {0: False, 235959: False, 60: True, 6000: True, 240000: True, -1: True}
    assert_maps(spark, "long", is_invalid_hhmmss(col("x")), expected)


def test_floor_to_period_rounds_negative_times_down(spark):
    assert_maps(
        spark, "long", floor_to_period(col("x"), 3600), {3599: 0, 3600: 3600, -1: -3600}
    )


def test_truncate_to_long_rounds_towards_zero(spark):
    expected = {
        5.0: 5,
        2.9: 2,
        -2.9: -2,
        2.0**63: None,
        -(2.0**63): -(2**63),
        -1e30: None,
    }
    assert_maps(spark, "double", truncate_to_long("x"), expected)


def test_rounds_half_away_from_zero_and_normalizes_negative_zero(spark):
    rounded = expr(build_round_sql("x", 2))
    assert_maps(
        spark, "double", rounded, {0.125: 0.13, -0.125: -0.13, 1e308: 1e308, None: None}
    )
    assert_maps(spark, "double", rounded.cast("string"), {-0.001: "0.0"})


def test_parse_integer_accepts_only_sign_and_ascii_digits(spark):
    # The malformed values are synthetic test data.
    expected = {" +7 ": 7, "-0": 0} | dict.fromkeys(
        ["5.0", "１２", "9" * 19, "\t4", "4\u2028"]
    )
    assert_maps(spark, "string", parse_integer(col("x")), expected)


def test_parse_decimal_accepts_only_finite_numbers(spark):
    expected = {"1e2": 100.0, " .5": 0.5, "5.": 5.0}
    expected |= dict.fromkeys(
        ["NaN", "Infinity", "1e999", "1,234.50", "5d", "0x1p3", ".", ""]
    )
    assert_maps(spark, "string", parse_decimal(col("x")), expected)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    st.lists(st.lists(st.text(' ,"\\aé\uffff', max_size=6), min_size=2), min_size=20)
)
def test_split_cells_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines_df = create_local_df(
        spark, zip(buffer.getvalue().split("\r\n")[:-1]), "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_cells(col("line"))).collect()
    ] == records


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1e9 + 0.1, 1e9 + 0.2], [1e9 + 0.4]),
        ([None], [1.0, 4.0]),
        ([2.0, None], [-7.0, 1e6]),
        ([1e200, 1.0], [2.0]),
        ([1e308, 1.1e308], [-1e308]),
    ],
)
def test_merged_moments_match_stats_of_combined_amounts(spark, first, second):
    rows = [(x, None) for x in first] + [(None, x) for x in second]
    partial_stats_df = create_local_df(spark, rows, "a double, b double").agg(
        moments.summarise("a").alias("a"), moments.summarise("b").alias("b")
    )
    merged_df = partial_stats_df.select(moments.merge(col("a"), col("b")).alias("both"))
    n, mean, std = merged_df.select(
        "both.n", "both.mean", moments.std(col("both"))
    ).first()
    amounts = [x for x in first + second if x is not None]
    assert n == len(amounts)
    assert math.isclose(mean, statistics.mean(amounts))
    assert math.isclose(std, statistics.stdev(amounts), rel_tol=1e-6)


def test_constant_amounts_have_exact_mean_and_zero_std(spark):
    df = spark.range(0, 1000, numPartitions=7).select(lit(0.1).alias("x"))
    assert tuple(df.agg(moments.stable_mean("x"), moments.stable_std("x")).first()) == (
        0.1,
        0.0,
    )


def test_majority_vote_treats_tie_as_not_fraud(spark):
    votes_df = create_local_df(
        spark, [(1, 2), (2, 3), (1, 3), (0, 0)], "fraud long, cast long"
    )
    predictions = votes_df.select(majority_vote(col("fraud"), col("cast"))).collect()
    assert [row[0] for row in predictions] == [0, 1, 0, None]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1), (1, 0), (0, 1), (0, 0)], (1, 1, 1, 1, 0.5)),
        ([(0, 0)], (0, 0, 0, 1, 0.0)),
    ],
)
def test_f1_uses_fraud_as_positive_class(spark, pairs, expected):
    metrics_df = create_local_df(spark, pairs, "label long, pred long").agg(
        *confusion_aggregates(col("pred") == 1)
    )
    assert tuple(metrics_df.first()) == expected

"""Test correlations, approximate statistics and feature selection against reference computations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from swipesift.features.screening import (
    assign_tiers,
    select_by_correlation,
    select_nonredundant,
)
from swipesift.operators.distribution import QUANTILES
from swipesift.operators.rank_correlation import correlate_with_label
from swipesift.operators.sketches import (
    approx_distinct,
    approx_label_correlation,
    approx_quantiles,
)
from swipesift.queries import screening
from swipesift.queries.groups import approx_distinct_counts
from swipesift.queries.workspace import read_train_features
from swipesift.sources.scratch import materialize
from swipesift.sources.splits import read_splits
from swipesift.sources.tables import read_table, create_local_df, write_table
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_ranges")

COLUMNS = "signal near_copy ties far_off constant gappy flat_beside_gappy blank".split()


@pytest.fixture(scope="module")
def frame() -> pd.DataFrame:
    rng, n = np.random.default_rng(3), 300
    label = (rng.random(n) < 0.3).astype(float)
    signal = rng.normal(size=n) + label
    is_missing = rng.random(n) < 0.3
    columns = {
        "signal": signal,
        "near_copy": -signal + rng.normal(size=n) / 10,
        "ties": rng.integers(0, 3, n) + label,
        "far_off": 1e9 + np.round(4 * rng.normal(size=n) - 2 * label) / 4,
        "constant": 0.1,
        "gappy": np.where(is_missing, np.nan, rng.normal(size=n)),
        "flat_beside_gappy": np.where(is_missing, 1e8 * rng.normal(size=n), 0.7),
        "blank": np.nan,
        "label": np.where(rng.random(n) < 0.05, np.nan, label),
    }
    return pd.DataFrame({"split": "train", "seq": range(n), **columns}).round(6)


@pytest.fixture(scope="module")
def table(spark, frame) -> DataFrame:
    df = spark.createDataFrame(pa.Table.from_pandas(frame))
    return materialize(df.withColumn("label", df.label.cast("long")).repartition(5))


@pytest.fixture(scope="module")
def awkward_features(spark, awkward_dir) -> pd.DataFrame:
    return read_train_features(spark, awkward_dir).toArrow().to_pandas().round(6)


def reference_tau_b(x: np.ndarray, y: np.ndarray) -> float:
    dx = np.sign(x[:, None] - x)
    dy = np.sign(y[:, None] - y)
    denominator = np.sqrt(np.abs(dx).sum() * np.abs(dy).sum())
    return (dx * dy).sum() / denominator if denominator else np.nan


def pearson(pair: pd.DataFrame) -> float:
    return pair.corr().iloc[0, 1] if (pair.nunique() > 1).all() else np.nan


def approx_or_none(value: float, tolerance: float = 1e-9):
    return None if np.isnan(value) else pytest.approx(value, abs=tolerance)


def test_spearman_and_kendall_match_reference(table, frame):
    scores = correlate_with_label(table, COLUMNS, 6).collect()
    assert {row.feature for row in scores} == set(COLUMNS)
    for row in scores:
        pair = frame[[row.feature, "label"]].dropna()
        assert row.n_values == len(pair)
        assert row.spearman == approx_or_none(pearson(pair.rank()))
        assert row.tau_b == approx_or_none(reference_tau_b(*pair.to_numpy().T))


@pytest.mark.parametrize("bits", [13, 4])
def test_approx_spearman_is_within_tolerance_for_fine_and_coarse_bins(table, bits):
    exact_df = correlate_with_label(table, COLUMNS, 6).drop("tau_b")
    assert_same_rows(
        approx_label_correlation(table, COLUMNS, 6, bits=bits), exact_df, 0.001
    )


def test_approx_screening_matches_exact_screening(spark, tiny_dir):
    exact = dict(
        screening.spearman_vs_label(spark, tiny_dir).drop("n_values").collect()
    )
    estimates = screening.approx_spearman_screening(spark, tiny_dir).collect()
    assert len(estimates) == 270
    for row in estimates:
        assert row.spearman == pytest.approx(exact[row.feature], abs=0.002)
        assert row.kept == (abs(row.spearman or 0) > 0.02)


def test_approx_quantiles_have_bounded_rank_error(spark):
    n = 50_000
    exprs = [f"id * 7919 % {n} AS shuffled", "CAST(NULL AS DOUBLE) AS blank"]
    df = spark.range(0, n, numPartitions=7).selectExpr(*exprs)
    blank, shuffled = sorted(approx_quantiles(df, ["shuffled", "blank"]).collect())
    assert tuple(blank) == ("blank", 0, None, None, None, None, None)
    for name, fraction in QUANTILES.items():
        assert abs(shuffled[name] - fraction * n) <= 0.001 * n


def test_overall_distinct_count_deduplicates_across_splits(spark):
    df = spark.range(90_000).selectExpr(
        "IF(id < 50000, 'a', 'b') AS split", "id % 60000 AS key"
    )
    actual = dict(
        approx_distinct(df, ["key"], "abc").select("split", "n_distinct").collect()
    )
    assert actual == pytest.approx(
        {"a": 50_000, "b": 40_000, "c": 0, "all": 60_000}, rel=0.03
    )


def test_low_cardinality_distinct_counts_are_exact_including_empty_strings(
    spark, awkward_dir
):
    pdf = read_splits(spark, awkward_dir).toPandas()
    for row in approx_distinct_counts(spark, awkward_dir).collect():
        values = pdf[(pdf.split == row.split) | (row.split == "all")][row.column_name]
        assert (row.n_values, row.n_distinct) == (values.count(), values.nunique())


def test_tiers_use_absolute_correlation_with_inclusive_upper_bounds(spark):
    expected = {None: 1, 0.0: 1, -0.005: 2, 0.01: 2, 0.02: 3, 0.0201: 0, -0.3: 0}
    tiered_rows = assign_tiers(
        create_local_df(spark, zip(expected), "spearman double")
    ).collect()
    assert {row.spearman: row.tier for row in tiered_rows} == expected
    assert all(row.kept == (row.tier == 0) for row in tiered_rows)


def test_screening_drops_weak_columns_and_keeps_unscored_ones(table):
    scores_df = assign_tiers(
        correlate_with_label(table, ["signal", "constant", "blank"], 6)
    )
    selected_df = select_by_correlation(table, scores_df)
    assert set(table.columns) - set(selected_df.columns) == {"constant", "blank"}


def test_only_selected_features_make_others_redundant(spark):
    rng = np.random.default_rng(4)
    base, noise1, noise2 = rng.normal(size=(3, 2000))
    features = {
        "a": base,
        "b": base + 0.27 * noise1,
        "c": base + 0.27 * (noise1 + noise2),
        "d": base,
    }
    score_rows = [
        ("a", -0.5, True),
        ("b", 0.4, True),
        ("c", 0.3, True),
        ("d", 0.5000001, True),
    ]
    scores_df = create_local_df(
        spark,
        [*score_rows, ("e", 0.0, False)],
        "feature string, spearman double, kept boolean",
    )
    selection = select_nonredundant(
        spark.createDataFrame(pa.table(features)), scores_df
    ).collect()
    assert [
        (row.feature, row.rank_no, row.selected, row.covered_by) for row in selection
    ] == [
        ("a", 1, True, None),
        ("d", 2, False, "a"),
        ("b", 3, False, "a"),
        ("c", 4, True, None),
    ]


def test_covered_by_is_highest_ranked_correlated_feature(
    spark, awkward_dir, awkward_features
):
    selection = screening.select_nonredundant_features(spark, awkward_dir).collect()
    is_correlated = (
        awkward_features[[row.feature for row in selection]].corr().abs() > 0.95
    )
    assert {row.selected for row in selection} == {True, False}
    for rank, row in enumerate(selection):
        higher_ranked = (other.feature for other in selection[:rank] if other.selected)
        assert row.covered_by == next(
            (f for f in higher_ranked if is_correlated.loc[f, row.feature]), None
        )

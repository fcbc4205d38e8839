"""Tests for histograms computed directly from rows: bin ranges and edge-case values."""

import pytest

from swipesift.operators import distribution
from swipesift.operators.distribution import (
    histograms_from_counts,
    compute_histograms,
    value_counts,
)
from tests.compare import physical_plan


def test_columns_are_exploded_only_for_bin_counts(spark, monkeypatch):
    input_df = spark.range(100).selectExpr("id AS a", "id / 7 AS b", "id % 2 AS label")
    plans = []
    original_collect = type(input_df).collect

    def collect_spy(df):
        plans.append(physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(input_df), "collect", collect_spy)
    bins = compute_histograms(input_df, ["a", "b"], 4, 6).collect()
    assert [(row.n_rows, row.n_fraud > 0) for row in bins] == [(25, True)] * 8
    assert sum("posexplode" in plan for plan in plans) == 1


@pytest.mark.parametrize("decimals", [None, 2])
@pytest.mark.parametrize("n_rows", [0, 90])
def test_edge_case_bins_match_histograms_from_counts(
    spark, monkeypatch, n_rows, decimals
):
    monkeypatch.setattr(distribution, "COLUMNS_PER_SCAN", 4)
    edge_cases = "array(0D, -0D, NULL, DOUBLE('NaN'), DOUBLE('inf'), DOUBLE('-inf'), 1e18, -.126D, .125D)"
    df = spark.range(0, n_rows, 1, 3).selectExpr(
        *(
            f"{edge_cases}[INT(id % 9)] AS odd",
            "id % 4 AS tied",
            "FLOAT(id / 7) AS single",
        ),
        *("DOUBLE(NULL) AS empty", "DOUBLE('inf') AS endless", "7L AS constant"),
        *(
            "1 + id / 1e5 AS nearly_constant",
            "array(0, 1, NULL, 2)[INT(id % 4)] AS label",
        ),
    )
    columns = df.columns[:-1]
    actual = compute_histograms(df, columns, 5, decimals).collect()
    expected = histograms_from_counts(
        value_counts(df, columns, decimals), columns, 5
    ).collect()
    assert sorted(actual) == sorted(expected)
    expected_features = set(columns) - {"empty", "endless"} if n_rows else set()
    assert {row.feature for row in actual} == expected_features

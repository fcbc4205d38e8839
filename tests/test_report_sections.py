"""Tests for report sections computed from aggregates rather than raw values."""

from swipesift.operators.distribution import histograms_from_counts, value_counts


def test_histograms_from_counts_weight_values_by_row_count(spark):
    df = spark.range(10).selectExpr(
        "nullif(id % 5, 1) AS a", "nullif(id % 3, 2) AS label"
    )
    bins = histograms_from_counts(value_counts(df, ["a"]), ["a"], n_bins=2).collect()
    assert sorted(bins) == [("a", 0, 0, 2, 2, 0), ("a", 1, 2, 4, 6, 2)]

"""Test blockwise value counts against plain per-value aggregation."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from swipesift.operators import block_counts
from swipesift.operators.distribution import value_counts
from swipesift.operators.rank_correlation import (
    correlate_with_label,
    label_correlations_from_counts,
)
from swipesift.sources.scratch import materialize
from tests.support import counting_work


@pytest.mark.parametrize("decimals", [None, 2])
def test_blockwise_counts_and_correlations_match_plain_aggregation(
    spark, monkeypatch, decimals
):
    monkeypatch.setattr(block_counts, "BLOCK_ROWS", 300)
    monkeypatch.setattr(block_counts, "RANGE_VALUES", 200)
    edge_cases = "array(0D, -0D, NULL, DOUBLE('NaN'), DOUBLE('inf'), DOUBLE('-inf'), 1e308, -.001D, .125D)"
    df = spark.range(0, 2000, 1, 3).selectExpr(
        *(
            "hash(id) / 1e8 AS spread",
            f"{edge_cases}[INT(id % 9)] AS odd",
            "id % 4 AS tied",
        ),
        *(
            "DOUBLE(NULL) AS empty",
            "array(0, 0, 1, NULL, 2)[pmod(hash(id, 1), 5)] AS label",
        ),
    )
    columns = df.columns[:-1]
    blockwise_df = materialize(value_counts(df, columns, decimals))
    expected_df = materialize(
        value_counts(df.withColumn("one", lit(1)), columns, decimals, ["one"])
    )
    assert blockwise_df.select("_range").distinct().count() > 5

    def collect_counts(counts_df) -> Counter:
        return Counter(map(repr, counts_df.select(*expected_df.columns[1:]).collect()))

    def collect_correlations(counts_df) -> list:
        return [
            value
            for row in sorted(
                label_correlations_from_counts(counts_df, columns).collect()
            )
            for value in row
        ]

    assert collect_counts(blockwise_df) == collect_counts(expected_df)
    assert collect_correlations(blockwise_df) == pytest.approx(
        collect_correlations(expected_df), abs=1e-12
    )


def test_correlation_avoids_shuffling_one_row_per_value(spark):
    df = spark.range(0, 20_000, 1, 2).selectExpr(
        "id / 7 AS a", "BIGINT(id >= 10000) AS label"
    )
    with counting_work(spark) as metrics:
        (result,) = correlate_with_label(df, ["a"]).collect()
    assert result.tau_b == pytest.approx((10_000 / 19_999) ** 0.5)
    assert metrics["shuffled_rows"] < 100

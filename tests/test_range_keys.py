"""Tests that range assignment evaluates each row's sort key only once."""

from pyspark.sql.functions import monotonically_increasing_id

from swipesift.operators.ordering import RANGE_ID, assign_range_ids


def test_stateful_sort_key_produces_balanced_ranges(spark, many_ranges):
    ranged_df = assign_range_ids(
        spark.range(0, 800, 1, 1), [], [monotonically_increasing_id()]
    )
    assert [row[RANGE_ID] for row in ranged_df.collect()] == [
        row_index // 100 for row_index in range(800)
    ]

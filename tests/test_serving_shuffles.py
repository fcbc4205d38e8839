"""Tests for how often historical rows are shuffled when training a serving model."""

from swipesift.model.boosting import Boosting
from swipesift.streaming.scoring import SERVING_KEYS, prepare_serving
from tests.support import counting_work


def test_stats_are_joined_once_for_training(spark, as_if_huge, tmp_path):
    history_df = spark.range(0, 20_000, 1, 2).selectExpr(
        *("'train' AS split", "id AS seq", "string(id) AS txkey", "id / 3 AS conam"),
        *(f"id % 12 AS {key}" for key in SERVING_KEYS),
        "id % 2 AS label",
    )
    with counting_work(spark) as metrics:
        prepare_serving(history_df, str(tmp_path), Boosting(n_rounds=1, max_depth=1))
    # Rows are shuffled twice: once for the statistics join and once as bin codes.
    assert metrics["shuffled_rows"] < 2.5 * 20_000

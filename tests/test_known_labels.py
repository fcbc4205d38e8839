"""Tests for the shuffle cost of computing fraud history per ID."""

from swipesift.operators.known_labels import add_known_fraud_history
from swipesift.schema import LABEL_RELEASES_SCHEMA
from tests.support import counting_work


def test_daily_counts_per_id_are_summed_in_one_extra_shuffle(spark):
    df = spark.range(0, 2000, 1, 2).selectExpr(
        *("'train' AS split", "id AS seq", "string(id) AS txkey", "1L AS label"),
        *("id % 40 AS locdt", "string(id DIV 40) AS chid"),
    )
    releases_df = spark.createDataFrame([], LABEL_RELEASES_SCHEMA)
    with counting_work(spark) as metrics:
        actual = add_known_fraud_history(df, releases_df, ["chid"]).collect()
    known_label_counts = {row.seq: row.chid_known for row in actual}
    assert known_label_counts == {seq: max(0, seq % 40 - 30) for seq in range(2000)}
    # Expect one shuffled row per (key, day), plus two for each of the 70 days of the 50 IDs.
    assert metrics["shuffled_rows"] < 1.1 * (2000 + 2 * 70 * 50)

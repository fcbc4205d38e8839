"""Tests for reusing one encoded training matrix across successively smaller feature subsets."""

import pytest

from swipesift.model.boosting import Boosting, TrainingMatrix

BOOSTING_PARAMS = Boosting(n_rounds=1, max_depth=2, max_bins=8)


@pytest.fixture(scope="module")
def rows(spark):
    return spark.range(0, 500, 1, 1).selectExpr(
        *("'train' AS split", "id AS seq", "string(id) AS txkey", "hash(id) AS noise"),
        *(
            "IF(id % 3 > 0, id % 50, NULL) AS amount",
            "string(id % 23) AS stscd",
            "id % 5 AS pace",
        ),
        "BIGINT(id % 5 = 0) AS label",
    )


def test_narrowed_matrix_matches_matrix_prepared_from_feature_subset(rows):
    feature_cols = ["stscd", "pace", "amount"]
    actual = TrainingMatrix.prepare(rows, BOOSTING_PARAMS).narrowed(feature_cols)
    expected = TrainingMatrix.prepare(rows, BOOSTING_PARAMS, feature_cols)
    assert actual.layout.slots == expected.layout.slots
    assert list(map(list, actual.bins.borders)) == list(
        map(list, expected.bins.borders)
    )
    assert actual.vectors.collect() == expected.vectors.collect()

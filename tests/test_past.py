"""Tests for point-in-time features when rows with the same key, or even timestamp, span ranges."""

from statistics import fmean, stdev

import pytest

from swipesift.operators.history import add_point_in_time_features
from tests.support import counting_work


def test_history_excludes_tied_timestamps_and_shuffles_rows_twice(spark, as_if_huge):
    df = spark.range(0, 600, 1, 2).selectExpr(
        "'train' AS split",
        "id DIV 2 AS seq",
        "IF(id % 10 < 7, NULL, string(id % 10)) AS chid",
        "CASE WHEN id < 9 THEN NULL WHEN id BETWEEN 150 AND 450 THEN 300 ELSE id END AS t",
        "IF(id % 13 = 0, NULL, DOUBLE(id * id % 97)) AS conam",
    )
    rows, expected = df.collect(), []
    for row in rows:
        prior_rows = [
            r for r in rows if r.chid == row.chid and r.t and row.t and r.t < row.t
        ]
        amounts = [r.conam for r in prior_rows if r.conam is not None]
        mean = fmean(amounts) if amounts else None
        has_z_score = len(set(amounts)) > 1 and row.conam is not None
        z_score = (row.conam - mean) / stdev(amounts) if has_z_score else None
        expected.append(("train", row.seq, row.t, len(prior_rows), mean, z_score))

    def sort_key(row: tuple) -> tuple:
        return tuple(round(value or 0, 6) for value in row[1:])

    with counting_work(spark) as metrics:
        actual = sorted(
            map(tuple, add_point_in_time_features(df, ["chid"]).collect()), key=sort_key
        )
    assert actual == [
        pytest.approx(row, abs=1e-9) for row in sorted(expected, key=sort_key)
    ]
    assert metrics["shuffled_rows"] < 3.3 * len(rows)

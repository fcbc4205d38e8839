"""Tests for exact quantiles of columns that span many range partitions."""

import numpy as np
import pytest

from swipesift.operators.distribution import QUANTILES, compute_quantiles
from swipesift.session import session_settings
from tests.support import counting_work


def test_only_values_near_a_quantile_are_shuffled(spark, many_ranges):
    counts_df = spark.range(0, 4000, 1, 1).selectExpr(
        "0 AS column_no", "nullif(DOUBLE(id * id), 49) AS value", "id % 5 + 1 AS n_rows"
    )
    values = [
        r.value
        for r in counts_df.collect()
        for _ in range(r.n_rows)
        if r.value is not None
    ]
    shuffle_override = session_settings(spark, {"spark.sql.shuffle.partitions": 30})
    with shuffle_override, counting_work(spark) as metrics:
        blank_row, square_row = sorted(
            compute_quantiles(counts_df, ["square", "blank"]).collect()
        )
    assert square_row[1:] == pytest.approx(
        (len(values), *np.quantile(values, list(QUANTILES.values())))
    )
    assert blank_row[1:] == (0, *[None] * len(QUANTILES))
    assert metrics["shuffled_rows"] < 2000

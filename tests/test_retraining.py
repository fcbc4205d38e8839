"""Tests for the training data that retraining passes to the model."""

import pytest

from swipesift.model.boosting import Member
from swipesift.plans.scoring import retrain_and_score
from swipesift.sources.tables import write_table
from tests.compare import physical_plan
from tests.support import SimulatedCrash


def test_fit_reads_relabelled_rows_without_recomputing_join(
    spark, tmp_path, monkeypatch
):
    base_dir = str(tmp_path)
    key_expr = "string(id) AS txkey"
    train_exprs = (
        "'train' AS split",
        "id AS seq",
        key_expr,
        "id * 2 AS amount",
        "0L AS label",
    )
    write_table(spark.range(3).selectExpr(*train_exprs), base_dir, "table")
    release_exprs = "id AS release_id", key_expr, "1L AS label", "1L AS release_day"
    write_table(spark.range(1).selectExpr(*release_exprs), base_dir, "releases")

    def fake_fit(train_df, *_):
        assert "Join" not in physical_plan(train_df)
        assert sorted(train_df.select("amount", "label").collect()) == [
            (0, 1),
            (2, 0),
            (4, 0),
        ]
        raise SimulatedCrash

    monkeypatch.setattr(Member, "fit", fake_fit)
    with pytest.raises(SimulatedCrash):
        retrain_and_score(
            spark, f"{base_dir}/table", f"{base_dir}/releases", base_dir, base_dir
        )

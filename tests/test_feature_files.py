"""Test the file layout of feature tables."""

import pyarrow.parquet as pq

from swipesift.sources.feature_tables import write_features


def test_write_partitions_by_split_without_sorting_and_uses_zstd(spark, tmp_path):
    split_expr = "elt(INT(id % 4) + 1, 'train', 'valid', 'valid2', 'test') AS split"
    df = spark.range(0, 100, 1, 1).selectExpr(split_expr, "id AS seq")
    original_conf = spark.conf.getAll
    stored_df = write_features(df, str(tmp_path), "features")

    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    chunks = (
        pq.read_metadata(path).row_group(0).column(0)
        for path in tmp_path.rglob("*.parquet")
    )
    assert [chunk.compression for chunk in chunks] == ["ZSTD"] * 4
    assert sorted(stored_df.collect()) == sorted(df.collect())
    assert spark.conf.getAll == original_conf

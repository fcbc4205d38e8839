"""Tests for the number of files that each micro-batch writes to the output table."""

from swipesift.session import shuffle_partitions
from swipesift.streaming.aggregates import track_group_stats
from swipesift.streaming.feeds import FileSource


def test_micro_batch_writes_one_file_per_bucket(spark, tmp_path):
    df = spark.range(2000).selectExpr("id AS seq", "string(id) AS chid", "1D AS conam")
    df.write.parquet(f"{tmp_path}/feed")
    job = track_group_stats(
        spark, FileSource(f"{tmp_path}/feed"), str(tmp_path), ["chid"]
    )
    assert job.result().count() == 2000
    assert len(list((tmp_path / "table").rglob("*.parquet"))) == shuffle_partitions(
        spark
    )

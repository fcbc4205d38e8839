"""Tests for writing a table as ordered files to replay through a streaming source."""

import pyarrow.parquet as pq
from pyspark.sql.functions import expr, udf

from swipesift.streaming.feeds import write_replay_source


def test_full_rows_are_read_once_and_written_in_order(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @udf("long")
    def counted(value):
        rows_read.add(1)
        return value

    df = spark.range(0, 1000, 1, 2).select(expr("id * 7 % 1000 AS seq"), counted("id"))
    write_replay_source(df, "seq", f"{tmp_path}/feed")
    files_by_mtime = sorted(
        tmp_path.glob("feed/part-*"), key=lambda path: path.stat().st_mtime
    )
    seqs_per_file = [pq.read_table(path)["seq"].to_pylist() for path in files_by_mtime]
    assert [seq for seqs in seqs_per_file for seq in seqs] == list(range(1000))
    assert len(seqs_per_file) == 3 * spark.sparkContext.defaultParallelism
    assert rows_read.value == 1000

"""Shared streaming utilities: file sources, triggers and idempotent sinks."""

import math
import time
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_list,
    format_string,
    isnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from swipesift.session import session_settings
from swipesift.sources import files
from swipesift.sources.scratch import short_lived_scratch
from swipesift.sources.tables import read_with_schema

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
_ROCKSDB_CONF = {
    _STATE_STORE_SETTING: f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count costs a lookup before every write and is only used for a metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SAMPLES_PER_FILE = 100


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in this block, unless a state store is already configured."""
    return session_settings(
        spark, {} if spark.conf.get(_STATE_STORE_SETTING, None) else _ROCKSDB_CONF
    )


@dataclass(frozen=True)
class FileSource:
    """A landing directory to stream from, with its rate limit and trigger interval.

    Without an ``interval``, such as ``"1 minute"``, a query processes available files and stops.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # The default maxFileAge skips late files that are over a week older than the newest file.
        reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
        if self.files_per_batch is None:
            return reader
        return reader.option("maxFilesPerTrigger", self.files_per_batch)

    def rows(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return self.reader(spark).schema(schema).parquet(self.folder)

    def writer(self, stream_df: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).trigger(**trigger)

    def for_each_batch(
        self,
        stream_df: DataFrame,
        out_dir: str,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query checkpointed under ``out_dir``, deleting scratch files after each batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(batch_df.sparkSession):
                batch_handler(batch_df, batch_id)

        writer = self.writer(stream_df, f"{out_dir}/checkpoint").outputMode(output_mode)
        with use_rocksdb_state_store(stream_df.sparkSession):
            return writer.foreachBatch(process_batch).start()


@dataclass(frozen=True)
class RunningJob:
    """A job's started streaming queries and a function that reads their output so far."""

    streams: tuple[StreamingQuery, ...]
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for all queries to terminate and read the output. If one fails, stop them all."""
        try:
            active_queries = self.streams
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in self.streams:
                query.stop()
        return self.read()


def create_batched_source(
    spark: SparkSession, source_dir: str, n_batches: int = 3
) -> FileSource:
    """Create a source that reads the directory's current files in about ``n_batches`` batches."""
    n_files = (
        spark.read.format("binaryFile")
        .load(source_dir, recursiveFileLookup=True)
        .count()
    )
    return FileSource(source_dir, max(1, math.ceil(n_files / n_batches)))


def _count_boundaries_below(
    key: Column, boundaries: Sequence, offset: int = 0
) -> Column:
    """Count the sorted boundaries less than ``key`` by binary search. A null key yields zero."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_count = _count_boundaries_below(key, boundaries[mid + 1 :], offset + mid + 1)
    return when(key > boundaries[mid], upper_count).otherwise(
        _count_boundaries_below(key, boundaries[:mid], offset)
    )


def _range_partition_id(df: DataFrame, order_col: str, n_files: int) -> Column:
    """Return a partition ID expression that splits ``order_col`` into roughly equal-sized ranges.

    Only that column is sampled, whereas ``repartitionByRange`` would read entire rows.
    """
    keys_df = df.select(order_col)
    fraction = min(1.0, _SAMPLES_PER_FILE * n_files / max(keys_df.count(), 1))
    (samples,) = (
        keys_df.sample(fraction, seed=0)
        .agg(sort_array(collect_list(order_col)))
        .first()
    )
    boundaries = (
        [samples[len(samples) * i // n_files] for i in range(1, n_files)]
        if samples
        else []
    )
    return _count_boundaries_below(col(order_col), boundaries)


def write_replay_source(
    df: DataFrame, order_col: str, replay_dir: str, n_batches: int = 3
) -> FileSource:
    """Write ``df`` to a new directory for streaming in ``order_col`` order, as in a backfill."""
    spark = df.sparkSession
    n_files = n_batches * spark.sparkContext.defaultParallelism
    partitioned_df = df.repartitionById(
        n_files, _range_partition_id(df, order_col, n_files)
    )
    partitioned_df.sortWithinPartitions(order_col).write.parquet(replay_dir)
    # File sources read the oldest files first, but tasks finish in any order, so set the
    # modification times to match partition order.
    part_files = files.list_names(spark, replay_dir, "part-*")
    start_time = int(time.time()) - len(part_files)
    for i, name in enumerate(
        sorted(part_files, key=lambda part: int(part.split("-")[1]))
    ):
        files.set_modification_time(
            spark, f"{replay_dir}/{name}", 1000 * (start_time + i)
        )
    return FileSource(replay_dir, max(1, math.ceil(len(part_files) / n_batches)))


class BatchTable:
    """An append-only Parquet table with one partition per micro-batch.

    Writes are atomic and idempotent: a batch whose partition already exists is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, ddl: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(ddl)

    def put(self, df: DataFrame, batch_id: int, *partition_by: str) -> None:
        partition_path = f"{self._path}/batch_no={batch_id}"
        if not files.exists(self._spark, partition_path):
            temp_path = files.temp_sibling_path(partition_path)
            df.select(*self._schema.names).write.partitionBy(*partition_by).parquet(
                temp_path
            )
            files.atomic_rename(self._spark, temp_path, partition_path)

    def read(self) -> DataFrame:
        if not files.exists(self._spark, self._path):
            return self._spark.createDataFrame([], self._schema)
        return read_with_schema(self._spark, self._path, self._schema)


def require_increasing_seq(df: DataFrame) -> DataFrame:
    """Fail the batch if a group's ``first_seq`` is not greater than its ``stored.last_seq``.

    Out-of-order rows would otherwise silently corrupt order-dependent results.
    """
    in_order = isnull("stored") | (col("first_seq") > col("stored.last_seq"))
    error_msg = format_string(
        "row %d arrived after a later row of its cardholder", "first_seq"
    )
    return df.filter(isnull(assert_true(in_order, error_msg)))

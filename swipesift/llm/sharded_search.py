"""Search the shards of an index and merge their top-k hits exactly.

An index is a stored table with one row per ``shard``. Shards are searched in waves that grow
eightfold. Each wave uses every query's current k-th hit as a score threshold (its *floor*) and
returns only hits that beat it. Rows are hash-partitioned across shards, so a wave yields about
7 * k hits per query regardless of its size, and the rising thresholds let shards prune more work.

Queries are neither broadcast nor replicated per shard. Each task streams them from shared storage,
so there is no limit on their number.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, pmod, row_number, xxhash64

from swipesift.llm.shared_files import open_file
from swipesift.sources.files import read_json, write_record
from swipesift.sources.scratch import materialize, short_lived_scratch
from swipesift.sources.tables import (
    get_current_snapshot,
    commit_snapshot,
    next_snapshot_path,
    read_with_schema,
    create_local_df,
)

_HITS_SCHEMA = "query_id long, item_id long, score double"
_METADATA_FILE = "_index.json"
_WAVE_GROWTH = 8
_QUERIES_PER_BATCH = 512


class ShardSearcher(Protocol):
    def search(
        self, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query row indices, item ids and scores of the top hits meeting ``floor_score``."""


def partition_by_shard(df: DataFrame, key_col: str, n_shards: int) -> DataFrame:
    """Add a ``shard`` column by hashing the key, and repartition to one partition per shard."""
    sharded_df = df.withColumn(
        "shard", pmod(xxhash64(key_col), lit(n_shards)).cast("int")
    )
    return sharded_df.repartitionById(n_shards, col("shard"))


def build_shard_row(shard_id: int, **arrays: np.ndarray) -> pa.RecordBatch:
    """Build an index row containing the shard id and its flattened arrays."""
    list_columns = {
        name: pa.ListArray.from_arrays([0, array.size], array.ravel())
        for name, array in arrays.items()
    }
    return pa.record_batch({"shard": pa.array([shard_id], pa.int32()), **list_columns})


def save_shards(shards: DataFrame, metadata: dict, path: str) -> None:
    """Write the shards and index metadata as a new table snapshot and commit it."""
    spark = shards.sparkSession
    snapshot = next_snapshot_path(spark, path)
    shards.write.parquet(snapshot, compression="zstd")
    write_record(spark, f"{snapshot}/{_METADATA_FILE}", metadata)
    commit_snapshot(spark, snapshot, shards.schema)


def load_shards(spark: SparkSession, path: str) -> tuple[DataFrame, dict]:
    """Load the shards and index metadata from the latest committed snapshot."""
    snapshot, schema = get_current_snapshot(spark, path)
    if schema is None:
        raise FileNotFoundError(f"{path} holds no index")
    metadata = read_json(spark, f"{snapshot}/{_METADATA_FILE}")
    return read_with_schema(spark, snapshot, schema), metadata


def _search_wave(
    shards: DataFrame,
    query_files: Sequence[str],
    open_shard: Callable[..., ShardSearcher],
) -> DataFrame:
    def search_query_batch(
        searcher: ShardSearcher, queries: pa.RecordBatch
    ) -> pa.RecordBatch:
        rows, ids, scores = searcher.search(queries)
        hit_queries = queries.select(["query_id", "floor_score", "floor_id"]).take(rows)
        floors = hit_queries["floor_score"].to_numpy()
        floor_ids = hit_queries["floor_id"].to_numpy()
        hits = pa.record_batch(
            {"query_id": hit_queries["query_id"], "item_id": ids, "score": scores}
        )
        return hits.filter(
            (scores > floors) | ((scores == floors) & (ids <= floor_ids))
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                arrays = {
                    name: batch[name][row].values.to_numpy()
                    for name in batch.column_names
                }
                searcher = open_shard(**arrays)
                for path in query_files:
                    with pq.ParquetFile(open_file(path)) as reader:
                        for queries in reader.iter_batches(
                            _QUERIES_PER_BATCH, use_threads=False
                        ):
                            yield search_query_batch(searcher, queries)

    return shards.drop("shard").mapInArrow(search_partition, _HITS_SCHEMA)


def search_shards(
    index: DataFrame,
    n_shards: int,
    queries: DataFrame,
    open_shard: Callable[..., ShardSearcher],
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` hits as ``query_id``, ``rank``, ``item_id`` and ``score``.

    Ties are broken by the smaller id. ``query_id`` must be unique in ``queries``. ``open_shard``
    receives a shard's arrays as keyword arguments.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = index.sparkSession
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "item_id")
    )
    top_k = create_local_df(spark, [], f"{_HITS_SCHEMA}, rank int")
    start = 0
    end = _WAVE_GROWTH
    with short_lived_scratch(spark) as persist_result:
        while start < n_shards:
            queries_with_floors = queries.join(
                top_k.filter(col("rank") == k), "query_id", "left"
            ).select(
                *queries.columns,
                coalesce("score", lit(-np.inf)).alias("floor_score"),
                coalesce("item_id", lit(2**63 - 1)).alias("floor_id"),
            )
            wave_shards = index.filter(col("shard").between(start, end - 1))
            hits = _search_wave(
                wave_shards, materialize(queries_with_floors).inputFiles(), open_shard
            )
            ranked = top_k.drop("rank").union(hits).withColumn("rank", rank)
            merged = ranked.filter(col("rank") <= k)
            top_k = materialize(merged) if end < n_shards else persist_result(merged)
            start, end = end, end * _WAVE_GROWTH
    return top_k.select("query_id", "rank", "item_id", "score")

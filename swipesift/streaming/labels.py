"""Stream-stream join of transactions with their fraud labels."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    try_element_at,
    try_subtract,
)

from swipesift.schema import LABEL_RELEASES_SCHEMA, UNLABELLED_SCHEMA, has_label
from swipesift.session import shuffle_partitions
from swipesift.sources import files
from swipesift.streaming.feeds import FileSource, RunningJob, use_rocksdb_state_store


def _find_hot_keys(spark: SparkSession, transaction_feed: FileSource) -> dict[str, int]:
    """Map each key with more than one task's share of the current rows to the tasks it needs."""
    reader = spark.read.schema("txkey string")
    keys_df = reader.parquet(transaction_feed.folder, recursiveFileLookup=True)
    rows_per_task = keys_df.count() // shuffle_partitions(spark) + 1
    task_counts_df = (
        keys_df.dropna()
        .groupBy("txkey")
        .agg(ceil(count("*") / rows_per_task).alias("n_tasks"))
    )
    return dict(task_counts_df.filter("n_tasks > 1").collect())


def join_labels(
    spark: SparkSession,
    transaction_feed: FileSource,
    label_feed: FileSource,
    out_dir: str,
    max_delay_days: int = 30,
    salt_overrides: Mapping[str, int] | None = None,
) -> RunningJob:
    """Join transactions to labels released within ``max_delay_days`` and append to table ``pairs``.

    Either side may arrive first and there is no watermark, so both stay in the join state, on disk.
    Hot join keys are salted, and only their labels are replicated across salt values. Hot keys are
    detected on the first run and merged with the per-key salt counts in ``salt_overrides``. The
    join state depends on these counts, so they are persisted and reused on every restart.
    """
    salt_counts_path = f"{out_dir}/slices.json"
    if not files.exists(spark, salt_counts_path):
        files.write_record(
            spark,
            salt_counts_path,
            _find_hot_keys(spark, transaction_feed) | dict(salt_overrides or {}),
        )
    salt_counts = files.read_json(spark, salt_counts_path)
    salt_map = create_map(
        *(lit(item) for entry in salt_counts.items() for item in entry)
    )
    n_salts = coalesce(
        try_element_at(salt_map.cast("map<string, int>"), "txkey"), lit(1)
    )

    transactions_df = transaction_feed.rows(spark, UNLABELLED_SCHEMA).select(
        "seq", "txkey", "conam", "locdt", pmod(F.hash("seq"), n_salts).alias("salt")
    )
    labels_df = (
        label_feed.rows(spark, LABEL_RELEASES_SCHEMA)
        .filter(has_label() & isnotnull("release_day"))
        .withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    )
    joined_df = (
        transactions_df.filter(isnotnull("locdt"))
        .join(labels_df, ["txkey", "salt"])
        .withColumn("delay_days", try_subtract("release_day", "locdt"))
        .filter(col("delay_days").between(0, max_delay_days))
        .select("seq", "release_id", "txkey", "conam", "label", "delay_days")
    )
    path = f"{out_dir}/pairs"
    with use_rocksdb_state_store(spark):
        query = transaction_feed.writer(joined_df, f"{out_dir}/checkpoint").start(
            path, "parquet"
        )
    return RunningJob(
        (query,), lambda: spark.read.schema(joined_df.schema).parquet(path)
    )

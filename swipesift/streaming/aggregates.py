"""Streaming aggregations over transactions that may arrive out of order.

These use Spark's built-in streaming aggregates, where partial aggregation before the shuffle
prevents skew from hot keys. No watermark is set because late rows are never dropped, so the state
is kept on disk.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull

from swipesift.functions import moments
from swipesift.functions.clock import HOUR, floor_to_period, with_time
from swipesift.operators.group_stats import (
    GROUP,
    count_aggregates,
    compute_mergeable_stats,
    finalise_stats,
)
from swipesift.schema import IDS, UNLABELLED_SCHEMA
from swipesift.sources.splits import cast_code_columns
from swipesift.sources.versioned import VersionedTable
from swipesift.streaming.feeds import FileSource, RunningJob


def _start_upsert_stream(
    agg_df: DataFrame, keys: Sequence[str], feed: FileSource, out_dir: str
) -> RunningJob:
    """Start a query that upserts each micro-batch's updated aggregates into a versioned table."""
    table = VersionedTable(agg_df.sparkSession, f"{out_dir}/table", keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(f"batch {batch_id}"):
            # The batch is already committed, but it must be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, f"batch {batch_id}")

    query = feed.for_each_batch(agg_df, out_dir, upsert_batch, output_mode="update")
    return RunningJob((query,), lambda: table.read(agg_df.schema))


def track_group_stats(
    spark: SparkSession, feed: FileSource, out_dir: str, keys: Sequence[str] = IDS
) -> RunningJob:
    """Maintain row counts, amount statistics, missing counts and flag totals per key value."""
    transactions_df = cast_code_columns(feed.rows(spark, UNLABELLED_SCHEMA))
    return _start_upsert_stream(
        finalise_stats(compute_mergeable_stats(transactions_df, keys)),
        GROUP,
        feed,
        out_dir,
    )


def aggregate_merchant_hours(
    spark: SparkSession, feed: FileSource, out_dir: str
) -> RunningJob:
    """Aggregate transactions by merchant and event-time hour. Late rows update their own hour.

    Rows with a null event time cannot be assigned an hour and are appended to table ``untimed``.
    """
    transactions_df = with_time(feed.rows(spark, UNLABELLED_SCHEMA))
    count_exprs = count_aggregates(nullable=(), flags=("ecfg", "ovrlt"))
    agg_exprs = {
        "n_rows": count_exprs.pop("n_rows"),
        "conam_mean": moments.stable_mean("conam"),
        **count_exprs,
    }
    hourly_df = (
        transactions_df.filter(isnotnull("t"))
        .groupBy("mchno", floor_to_period(col("t"), HOUR).alias("hour_start"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    hourly_job = _start_upsert_stream(hourly_df, ["mchno", "hour_start"], feed, out_dir)
    untimed_writer = feed.writer(
        transactions_df.filter(isnull("t")).drop("t"), f"{out_dir}/untimed_checkpoint"
    )
    untimed_query = untimed_writer.start(f"{out_dir}/untimed", "parquet")
    return RunningJob((*hourly_job.streams, untimed_query), hourly_job.read)

"""Per-cardholder streaming jobs that depend on transaction order.

Spark's keyed-state operators send all of a key's rows in a micro-batch to one task, so a hot
cardholder would cause skew. Instead, each micro-batch is aggregated with the range-partitioned
batch operators, and state is kept in a table with one summary row per cardholder. Micro-batches
must arrive in ``seq`` order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct
from pyspark.sql.types import StructType

from swipesift.functions import moments
from swipesift.functions.clock import with_time
from swipesift.functions.numbers import zscore
from swipesift.operators.history import add_prior_stats
from swipesift.operators.lookup import Lookup, attach
from swipesift.operators.timeline import (
    SEGMENT_COLUMNS,
    merge_segments,
    aggregate_entity_segments,
    compute_timeline_stats,
)
from swipesift.schema import UNLABELLED_SCHEMA
from swipesift.sources.scratch import materialize
from swipesift.sources.versioned import VersionedTable
from swipesift.streaming.feeds import (
    BatchTable,
    FileSource,
    RunningJob,
    require_increasing_seq,
)

_SEGMENT_SCHEMA = "chid string, " + ", ".join(
    f"{name} bigint" for name in SEGMENT_COLUMNS
)
_ALERT_SCHEMA = (
    "seq bigint, txkey string, chid string, conam double, "
    "n_past bigint, past_mean double, past_std double, zscore double"
)


def track_timelines(spark: SparkSession, feed: FileSource, out_dir: str) -> RunningJob:
    """Maintain each cardholder's first and last transaction time, last gap and mean gap."""
    segments_table = VersionedTable(spark, f"{out_dir}/table", ["chid"])

    def upsert_segments(batch_df: DataFrame, batch_id: int) -> None:
        if segments_table.has_applied(f"batch {batch_id}"):
            return
        with_state_df = require_increasing_seq(
            segments_table.with_stored(
                aggregate_entity_segments(batch_df, "chid", ["seq"])
            )
        )
        segments = array_compact(array("stored", struct(*SEGMENT_COLUMNS)))
        merged_df = merge_segments(
            with_state_df.select("chid", inline(segments)), ["chid"], ["first_seq"]
        )
        segments_table.upsert(merged_df, f"batch {batch_id}")

    def read_timelines() -> DataFrame:
        return compute_timeline_stats(
            segments_table.read(StructType.fromDDL(_SEGMENT_SCHEMA)), "chid"
        )

    transactions_df = with_time(feed.rows(spark, UNLABELLED_SCHEMA)).select(
        "seq", "chid", "t"
    )
    return RunningJob(
        (feed.for_each_batch(transactions_df, out_dir, upsert_segments),),
        read_timelines,
    )


def _score_against_history(df: DataFrame, history_stats: Column) -> DataFrame:
    past = col("past")
    return df.withColumn("past", history_stats).withColumns(
        {
            "n_past": past["n"],
            "past_mean": past["mean"],
            "past_std": moments.std(past),
            "zscore": zscore(col("conam"), past["mean"], moments.std(past)),
        }
    )


def alert_on_amounts(
    spark: SparkSession,
    feed: FileSource,
    out_dir: str,
    sigmas: float = 3.0,
    min_history: int = 5,
) -> RunningJob:
    """Append amounts that are z-score outliers in their cardholder's history to table ``alerts``.

    An alert requires at least ``min_history`` prior amounts with non-zero variance.
    """
    history_table = VersionedTable(spark, f"{out_dir}/histories", ["chid"])
    alerts_table = BatchTable(spark, f"{out_dir}/alerts", _ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # History is committed last, so an applied batch has already had its alerts written.
        if history_table.has_applied(f"batch {batch_id}"):
            return
        batch_stats_df = batch_df.groupBy("chid").agg(
            moments.summarise("conam").alias("amounts"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        with_state_df = materialize(
            require_increasing_seq(history_table.with_stored(batch_stats_df))
        )
        history_lookup = Lookup.measure(
            with_state_df.selectExpr("chid", "stored.amounts AS before"), "chid"
        )

        row_stats_df = batch_df.withColumns(
            {"amounts": moments.summarise_value(col("conam")), "n_rows": lit(1)}
        )
        enriched_df = attach(
            add_prior_stats(row_stats_df, ["chid"], ["seq"]),
            history_lookup,
            spread_by=["seq"],
        )
        scored_df = _score_against_history(
            enriched_df, moments.merge(col("before"), col("past"))
        )
        is_outlier = (col("n_past") >= min_history) & (F.abs("zscore") > sigmas)
        alerts_table.put(scored_df.filter(is_outlier), batch_id)

        merged_stats = moments.merge(col("stored.amounts"), col("amounts"))
        history_table.upsert(
            with_state_df.withColumn("amounts", merged_stats).drop("stored"),
            f"batch {batch_id}",
        )

    transactions_df = feed.rows(spark, UNLABELLED_SCHEMA).select(
        "seq", "txkey", "chid", "conam"
    )
    query = feed.for_each_batch(
        transactions_df.dropna(subset="conam"), out_dir, process_batch
    )
    return RunningJob((query,), alerts_table.read)

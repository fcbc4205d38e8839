"""Streaming transaction scoring with a saved model and precomputed statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from swipesift.features.frozen import with_frozen_features
from swipesift.model.boosting import LIGHT_BOOSTING, Boosting, Member
from swipesift.model.ensemble import load_ensemble, publish, predict_by_majority_vote
from swipesift.plans.features import build_frozen_stats_features, load_frozen_stats
from swipesift.schema import IDS, UNLABELLED_SCHEMA, has_label
from swipesift.sources.files import generate_unique_name
from swipesift.sources.scratch import materialize, short_lived_scratch
from swipesift.sources.splits import cast_code_columns
from swipesift.streaming.feeds import BatchTable, FileSource, RunningJob

SERVING_KEYS = (*IDS, "mcc", "stocn")


def prepare_serving(
    history_df: DataFrame, model_dir: str, settings: Boosting = LIGHT_BOOSTING
) -> int:
    """Save historical statistics and a model trained on them, and return the model version.

    The model uses only a row's own columns and frozen features, so rows are scored independently.
    """
    spark = history_df.sparkSession
    member_dir = f"{model_dir}/members/{generate_unique_name()}"
    train_df = build_frozen_stats_features(
        history_df, history_df.filter(has_label()), SERVING_KEYS, member_dir
    )
    with short_lived_scratch(spark):
        # Training scans its input several times, so materialize it to join the statistics once.
        member = Member.fit(
            materialize(train_df.drop("txkey", *IDS)), member_dir, settings
        )
        member.save(spark)
    return publish(spark, model_dir, [member])


def score_arrivals(
    spark: SparkSession, feed: FileSource, model_dir: str, out_dir: str
) -> RunningJob:
    """Append a prediction for each incoming row to table ``predictions``. Labels are not read."""
    members = load_ensemble(spark, model_dir)
    stats = load_frozen_stats(spark, members[0].folder)
    predictions_table = BatchTable(
        spark,
        f"{out_dir}/predictions",
        "seq bigint, txkey string, probability double, pred bigint",
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        features_df = with_frozen_features(batch_df, stats, SERVING_KEYS)
        predictions_table.put(
            predict_by_majority_vote(members, features_df, ["seq", "txkey"]), batch_id
        )

    transactions_df = cast_code_columns(feed.rows(spark, UNLABELLED_SCHEMA))
    query = feed.for_each_batch(
        transactions_df.withColumn("split", lit("stream")), out_dir, score_batch
    )
    return RunningJob((query,), predictions_table.read)

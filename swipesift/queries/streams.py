"""Queries that replay stored tables through the streaming jobs and return their output."""

from pyspark.sql import DataFrame, SparkSession

from swipesift.queries.common_sql import (
    WITH_POOLED,
    stack_keys_sql,
    mean_sql,
    std_sql,
    timeline_sql,
)
from swipesift.queries.deliveries import INGEST_CSV_SPLITS_SQL
from swipesift.queries.groups import GROUP_AGGREGATES_SQL
from swipesift.queries.workspace import read_raw_split, read_auxiliary_table
from swipesift.schema import IDS, TRAINING_SPLITS
from swipesift.sources.deliveries import lay_out
from swipesift.sources.scratch import new_scratch_dir
from swipesift.sources.splits import read_splits
from swipesift.streaming.aggregates import track_group_stats, aggregate_merchant_hours
from swipesift.streaming.cardholders import alert_on_amounts, track_timelines
from swipesift.streaming.feeds import (
    FileSource,
    create_batched_source,
    write_replay_source,
)
from swipesift.streaming.ingest import ingest_files
from swipesift.streaming.labels import join_labels
from swipesift.streaming.scoring import prepare_serving, score_arrivals

_WITH_TRAIN = f"{WITH_POOLED}, train AS (FROM timed WHERE split = 'train')"


def _replay_split(spark: SparkSession, data_dir: str, split: str) -> FileSource:
    return write_replay_source(
        read_raw_split(spark, data_dir, split), "seq", new_scratch_dir(spark, "feed")
    )


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV files in micro-batches and return the typed table."""
    landing_dir = new_scratch_dir(spark, "delivery")
    lay_out(read_auxiliary_table(spark, data_dir, "txn_csv_lines"), landing_dir)
    return ingest_files(
        spark,
        create_batched_source(spark, landing_dir),
        new_scratch_dir(spark, "ingest"),
    ).result()


STREAM_INGEST_CSV_SQL = f"SELECT * EXCLUDE (row_no) FROM ({INGEST_CSV_SPLITS_SQL})"


def stream_group_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the train split and return the final statistics for each ID value."""
    source = _replay_split(spark, data_dir, "train")
    return track_group_stats(
        spark, source, new_scratch_dir(spark, "group-stats")
    ).result()


STREAM_GROUP_STATS_SQL = f"""{_WITH_TRAIN}
SELECT {GROUP_AGGREGATES_SQL} FROM ({stack_keys_sql("train", IDS)}) GROUP BY key_name, key_value"""


def stream_cardholder_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the train split and return each cardholder's active period and transaction gaps."""
    source = _replay_split(spark, data_dir, "train")
    return track_timelines(spark, source, new_scratch_dir(spark, "timelines")).result()


STREAM_CARDHOLDER_TIMELINE_SQL = f"""{_WITH_TRAIN}
SELECT chid, count(*) AS n_rows, first_time, last_time, rel_last_time, prev_loctm, loctm_span
FROM ({timeline_sql("train")}) GROUP BY ALL"""


def stream_amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for amounts that are outliers against the cardholder's prior transactions."""
    source = _replay_split(spark, data_dir, "train")
    return alert_on_amounts(spark, source, new_scratch_dir(spark, "alerts")).result()


STREAM_AMOUNT_ALERTS_SQL = f"""
SELECT seq, txkey, chid, conam, count(conam) OVER past AS n_past,
    {mean_sql("conam", "OVER past")} AS past_mean, {std_sql("conam", "OVER past")} AS past_std,
    (conam - past_mean) / nullif(past_std, 0) AS zscore
FROM txn_train
WINDOW past AS (PARTITION BY chid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY n_past >= 5 AND abs(zscore) > 3"""


def stream_hourly_merchant_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by merchant and event-time hour, including late-arriving rows."""
    source = _replay_split(spark, data_dir, "train")
    return aggregate_merchant_hours(
        spark, source, new_scratch_dir(spark, "merchant-hours")
    ).result()


STREAM_HOURLY_MERCHANT_STATS_SQL = f"""{_WITH_TRAIN}
SELECT mchno, 3600 * floor(t / 3600)::BIGINT AS hour_start, count(*) AS n_rows,
    avg(conam) AS conam_mean, coalesce(sum(ecfg), 0)::BIGINT AS ecfg_sum,
    coalesce(sum(ovrlt), 0)::BIGINT AS ovrlt_sum
FROM train WHERE t IS NOT NULL GROUP BY mchno, hour_start"""


def stream_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join test transactions to the labels released within 30 days of the transaction."""
    releases_df = read_auxiliary_table(spark, data_dir, "label_releases")
    return join_labels(
        spark,
        _replay_split(spark, data_dir, "test"),
        write_replay_source(releases_df, "release_id", new_scratch_dir(spark, "feed")),
        new_scratch_dir(spark, "verdicts"),
    ).result()


STREAM_LABEL_JOIN_SQL = """
SELECT seq, release_id, txkey, conam, label, release_day - locdt AS delay_days
FROM txn_test JOIN label_releases USING (txkey)
WHERE label IN (0, 1) AND delay_days BETWEEN 0 AND 30"""


def stream_score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid2 as a stream, using a model and statistics saved from earlier splits."""
    model_dir = new_scratch_dir(spark, "serving")
    prepare_serving(read_splits(spark, data_dir, TRAINING_SPLITS), model_dir)
    source = _replay_split(spark, data_dir, "valid2")
    return score_arrivals(
        spark, source, model_dir, new_scratch_dir(spark, "scores")
    ).result()

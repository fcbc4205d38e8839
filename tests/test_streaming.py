"""Tests that streams restarted after an interruption produce the same tables as uninterrupted runs."""

import json
import os
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from swipesift.features.frozen import with_frozen_features
from swipesift.model.boosting import Boosting
from swipesift.model.ensemble import load_ensemble, predict_by_majority_vote
from swipesift.model.evaluation import evaluate_predictions
from swipesift.plans.features import load_frozen_stats
from swipesift.queries import streams
from swipesift.queries.workspace import read_raw_split
from swipesift.sources.splits import read_splits
from swipesift.sources.versioned import VersionedTable
from swipesift.streaming.aggregates import track_group_stats, aggregate_merchant_hours
from swipesift.streaming.cardholders import alert_on_amounts, track_timelines
from swipesift.streaming.feeds import BatchTable, FileSource, write_replay_source
from swipesift.streaming.labels import join_labels
from swipesift.streaming.scoring import SERVING_KEYS, prepare_serving, score_arrivals
from tests.compare import assert_same_rows, run_sql
from tests.support import SimulatedCrash


def crash_after_second_write(start_job, sink_cls: type, method_name: str) -> None:
    """Run a job and crash it after its second micro-batch is written but before it is committed."""
    original_write = getattr(sink_cls, method_name)
    calls = []

    def write_then_crash(*args):
        original_write(*args)
        calls.append(args)
        if len(calls) == 2:
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sink_cls, method_name, write_then_crash)
        start_job().result()
    assert len(calls) == 2


def land_table_half(
    data_dir: str, table_name: str, sort_col: str, half: int, source_dir: Path
) -> FileSource:
    """Write the first (0) or second (1) half of a sorted table to a streaming source directory."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(sort_col)
    source_dir.mkdir(exist_ok=True)
    midpoint = len(table) // 2
    pq.write_table(
        table[midpoint:] if half else table[:midpoint], source_dir / f"{half}.parquet"
    )
    return FileSource(str(source_dir))


@pytest.mark.parametrize(
    ("job", "sql", "sink", "method"),
    [
        (track_group_stats, streams.STREAM_GROUP_STATS_SQL, VersionedTable, "upsert"),
        (
            track_timelines,
            streams.STREAM_CARDHOLDER_TIMELINE_SQL,
            VersionedTable,
            "upsert",
        ),
        (alert_on_amounts, streams.STREAM_AMOUNT_ALERTS_SQL, VersionedTable, "upsert"),
        (alert_on_amounts, streams.STREAM_AMOUNT_ALERTS_SQL, BatchTable, "put"),
    ],
    ids=[
        "group stats",
        "timelines",
        "alerts after the histories",
        "alerts before the histories",
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, awkward_dir, tmp_path, job, sql, sink, method
):
    source = write_replay_source(
        read_raw_split(spark, awkward_dir, "train"), "seq", f"{tmp_path}/feed"
    )
    crash_after_second_write(lambda: job(spark, source, str(tmp_path)), sink, method)
    assert_same_rows(
        job(spark, source, str(tmp_path)).result(), run_sql(sql, awkward_dir)
    )


def test_late_rows_update_hourly_stats_and_rows_without_time_are_quarantined(
    spark, awkward_dir, tmp_path
):
    for half in (1, 0):
        source = land_table_half(
            awkward_dir, "txn_train", "seq", half, tmp_path / "feed"
        )
        # Give the file that arrives last a modification time years earlier than the other's.
        os.utime(tmp_path / "feed" / f"{half}.parquet", (0, 1e9 + half * 1e8))
        hourly_stats = (
            aggregate_merchant_hours(spark, source, str(tmp_path)).result().toArrow()
        )
    assert_same_rows(
        hourly_stats, run_sql(streams.STREAM_HOURLY_MERCHANT_STATS_SQL, awkward_dir)
    )
    n_missing_time = spark.read.parquet(f"{tmp_path}/untimed").count()
    assert n_missing_time == 420 - sum(hourly_stats["n_rows"].to_pylist()) > 0


def test_label_join_matches_regardless_of_arrival_order(spark, awkward_dir, tmp_path):
    for half in (0, 1):
        txn_source = land_table_half(
            awkward_dir, "txn_test", "seq", half, tmp_path / "purchases"
        )
        label_source = land_table_half(
            awkward_dir, "label_releases", "release_id", half, tmp_path / "verdicts"
        )
        joined_df = join_labels(spark, txn_source, label_source, str(tmp_path)).result()
    assert_same_rows(joined_df, run_sql(streams.STREAM_LABEL_JOIN_SQL, awkward_dir))
    assert list(json.loads((tmp_path / "slices.json").read_text())) == ["hot"]
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()


def test_order_dependent_job_fails_on_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    source = land_table_half(awkward_dir, "txn_train", "seq", 1, tmp_path / "feed")
    track_timelines(spark, source, str(tmp_path)).result()
    land_table_half(awkward_dir, "txn_train", "seq", 0, tmp_path / "feed")
    with pytest.raises(StreamingQueryException, match="arrived after a later row"):
        track_timelines(spark, source, str(tmp_path)).result()


def test_streaming_scores_match_batch_scores_and_detect_fraud(
    spark, small_dir, tmp_path
):
    model_dir = f"{tmp_path}/model"
    config = Boosting(n_rounds=5, max_depth=4, min_leaf_rows=5, input_share=1.0)
    prepare_serving(
        read_splits(spark, small_dir, ["train", "valid"]), model_dir, config
    )
    source = write_replay_source(
        read_raw_split(spark, small_dir, "valid2"), "seq", f"{tmp_path}/feed"
    )
    start_job = partial(score_arrivals, spark, source, model_dir, str(tmp_path))
    crash_after_second_write(start_job, BatchTable, "put")
    streamed_df = start_job().result()

    members = load_ensemble(spark, model_dir)
    valid_df = read_splits(spark, small_dir, ["valid2"])
    stats = load_frozen_stats(spark, members[0].folder)
    features_df = with_frozen_features(valid_df, stats, SERVING_KEYS)
    assert_same_rows(
        streamed_df,
        predict_by_majority_vote(members, features_df, ["seq", "txkey"]).drop("vote_0"),
    )
    assert evaluate_predictions(streamed_df.join(valid_df, "seq")).first().f1 > 0.4

"""Test helpers for simulating job failures and collecting Spark job and shuffle metrics."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from swipesift.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at_record(path_ending: str) -> Iterator[None]:
    """Inject and expect a crash just before writing a record whose path ends with ``path_ending``."""
    write_record = files.write_record

    def write_or_crash(spark: SparkSession, path: str, record: object) -> None:
        if path.endswith(path_ending):
            raise SimulatedCrash
        write_record(spark, path, record)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_record", write_or_crash)
        yield


@contextmanager
def counting_work(spark: SparkSession) -> Iterator[Counter]:
    """Collect the block's Spark ``jobs``, ``shuffled_rows`` and ``shuffled_bytes`` metrics.

    The yielded counter is only populated after the block exits.
    """
    sc = spark.sparkContext
    job_group = files.generate_unique_name()
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    job_ids = tracker.getJobIdsForGroup(job_group)
    metrics["jobs"] = len(job_ids)
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()

"""Tests that simulated executor loss (killed tasks, lost shuffle output) does not change results."""

import gc
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession
from swipesift.llm import queries

KILLED_TASK_STRIDE = 3
# Spark aborts a job after four consecutive shuffle output losses, so inject at most one per job.
DATA_LOSS_JOB_STRIDE = 2


@contextmanager
def losing_work(spark: SparkSession) -> Iterator[set[int]]:
    """Kill some task attempts and drop some jobs' shuffle output. Yield the killed attempt IDs."""
    context = spark.sparkContext._jsc.sc()
    finished = Event()
    killed_tasks = set()
    affected_jobs = set()
    started = Event()

    def inject_faults() -> None:
        # The first kill targets any running task, so queries with a few short tasks lose one too.
        while not finished.wait(0.05 if killed_tasks else 0.005):
            latest_id = context.taskScheduler().nextTaskId() - 1
            # The latest task may be empty and finish long before the others launched with it.
            recent_ids = range(latest_id, latest_id - context.defaultParallelism(), -1)
            for task_id in (
                [latest_id - latest_id % KILLED_TASK_STRIDE]
                if killed_tasks
                else recent_ids
            ):
                if task_id not in killed_tasks and context.killTaskAttempt(
                    task_id, False, "lost"
                ):
                    killed_tasks.add(task_id)
                    break
            for job_id in (
                set(spark.sparkContext.statusTracker().getActiveJobsIds())
                - affected_jobs
            ):
                if job_id % DATA_LOSS_JOB_STRIDE == 0:
                    context.env().mapOutputTracker().removeOutputsOnExecutor(
                        executor_id
                    )
                    affected_jobs.add(job_id)
            started.set()

    executor_id = context.env().executorId()
    # Collect now: releasing earlier tests' JVM objects could block the thread for a whole short query.
    gc.collect()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_faults)
        try:
            assert started.wait(120)
            yield killed_tasks
        finally:
            finished.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_file_round_trip,
        queries.nearest_embeddings,
        queries.best_matching_documents,
    ],
)
def test_results_are_unchanged_after_task_and_shuffle_loss(spark, tiny_dir, query):
    expected = Counter(map(repr, query(spark, tiny_dir).collect()))
    with losing_work(spark) as killed_tasks:
        actual = Counter(map(repr, query(spark, tiny_dir).collect()))
    assert killed_tasks and expected
    assert actual == expected

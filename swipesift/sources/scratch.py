"""Scratch storage for intermediate results, in a shared directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from swipesift.session import session_settings
from swipesift.sources.files import get_filesystem_and_path, generate_unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_temp_paths: ContextVar[list[str] | None] = ContextVar("copies", default=None)
_conf_lock = Lock()


def resolve_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, setting it on the SparkContext if none is set yet.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="swipesift-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch root under the shared checkpoint directory."""
    return (
        f"{resolve_checkpoint_dir(spark)}/swipesift-{spark.sparkContext.applicationId}"
    )


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for a new scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{generate_unique_name()}"


def scoped_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a ``new_scratch_dir`` path that the enclosing ``short_lived_scratch`` cleans up."""
    path = new_scratch_dir(spark, prefix)
    if (temp_paths := _scoped_temp_paths.get()) is not None:
        temp_paths.append(path)
    return path


def _delete_paths(spark: SparkSession, paths: list[str]) -> None:
    while paths:
        fs, hadoop_path = get_filesystem_and_path(spark, paths.pop())
        fs.delete(hadoop_path, True)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup to free executor disk space once a result is written.

    The session is shared across threads, so only one at a time sets and restores the config.
    """
    if not _conf_lock.acquire(blocking=False):
        yield
        return
    try:
        with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
            yield
    finally:
        _conf_lock.release()


def _checkpoint_to_parquet(df: DataFrame, temp_paths: list[str] | None) -> DataFrame:
    spark = df.sparkSession
    path = new_scratch_dir(spark, "rows")
    with _shuffle_cleanup_enabled(spark):
        df.write.parquet(path, compression="zstd")
    if temp_paths is not None:
        temp_paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and scans can be pruned."""
    return _checkpoint_to_parquet(df, _scoped_temp_paths.get())


@contextmanager
def short_lived_scratch(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the files that ``materialize`` and ``checkpoint`` wrote within the block.

    Use this when results are persisted elsewhere before exit, as in a streaming micro-batch.
    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    temp_paths: list[str] = []
    outer_temp_paths = _scoped_temp_paths.get()
    token = _scoped_temp_paths.set(temp_paths)
    try:
        yield lambda df: _checkpoint_to_parquet(df, outer_temp_paths)
    finally:
        _scoped_temp_paths.reset(token)
        _delete_paths(spark, temp_paths)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    resolve_checkpoint_dir(df.sparkSession)
    with _shuffle_cleanup_enabled(df.sparkSession):
        # A DataFrame captures the cleanup config at creation, so create a new one here.
        checkpointed_df = df.select("*").checkpoint()
    if (temp_paths := _scoped_temp_paths.get()) is not None:
        temp_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def rolling_checkpoints(spark: SparkSession) -> Iterator[Callable[[RDD], None]]:
    """Yield a function to checkpoint a cached RDD in a loop, keeping only the latest checkpoint."""
    resolve_checkpoint_dir(spark)
    checkpoint_paths: list[str] = []

    def truncate_lineage(rdd: RDD) -> None:
        rdd.checkpoint()
        rdd.count()
        _delete_paths(spark, checkpoint_paths)
        checkpoint_paths.append(rdd.getCheckpointFile())

    try:
        yield truncate_lineage
    finally:
        _delete_paths(spark, checkpoint_paths)

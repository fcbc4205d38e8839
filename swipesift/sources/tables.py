"""Snapshot-based Parquet tables for passing data between jobs.

A table is a directory of numbered snapshots, and readers see the latest committed one. A rerun
therefore replaces the table atomically, creates no duplicates, and leaves the previous snapshot
readable if it fails. Old snapshots are never deleted here; retention is up to the directory owner.
"""

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from swipesift.functions.cells import CSV_DIALECT
from swipesift.sources import files

_SNAPSHOT_NAME_FORMAT = "snapshot-{:06d}"
# Written last, so it also serves as the snapshot's commit marker.
_SCHEMA_FILE = "_schema.json"


def _list_snapshots(spark: SparkSession, path: str) -> list[str]:
    return files.list_names(spark, path, "snapshot-[0-9]*")


def next_snapshot_path(spark: SparkSession, path: str) -> str:
    """Return the next unused snapshot path for the table at ``path``."""
    snapshot_ids = (
        int(re.search(r"\d+", name)[0]) for name in _list_snapshots(spark, path)
    )
    return f"{path}/{_SNAPSHOT_NAME_FORMAT.format(max(snapshot_ids, default=0) + 1)}"


def commit_snapshot(
    spark: SparkSession, snapshot_path: str, schema: StructType
) -> None:
    """Commit a fully written snapshot, making it the current version of its table."""
    files.write_record(spark, f"{snapshot_path}/{_SCHEMA_FILE}", schema.jsonValue())


def get_current_snapshot(
    spark: SparkSession, path: str
) -> tuple[str, StructType | None]:
    """Return the path and schema of the latest committed snapshot.

    Returns ``(path, None)`` if the path contains no snapshots.
    """
    snapshot_paths = [f"{path}/{name}" for name in _list_snapshots(spark, path)]
    if not snapshot_paths:
        return path, None
    for snapshot_path in reversed(snapshot_paths):
        if files.exists(spark, schema_path := f"{snapshot_path}/{_SCHEMA_FILE}"):
            return snapshot_path, StructType.fromJson(
                files.read_json(spark, schema_path)
            )
    raise FileNotFoundError(f"{path} has no finished snapshot")


def write_table(
    df: DataFrame, out_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as a new snapshot of table ``name`` in ``out_dir`` and read it back.

    The schema is saved too, because a partitioned table loses its column order and an empty one
    loses its schema entirely.
    """
    spark = df.sparkSession
    snapshot_path = next_snapshot_path(spark, f"{out_dir}/{name}")
    df.write.partitionBy(*partition_by).parquet(snapshot_path)
    commit_snapshot(spark, snapshot_path, df.schema)
    return read_with_schema(spark, snapshot_path, df.schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output table, including the CSV submission, or any plain Parquet table."""
    snapshot_path, schema = get_current_snapshot(spark, path)
    if schema is None:
        return spark.read.parquet(path)
    if snapshot_path.endswith(".csv"):
        return spark.read.csv(
            snapshot_path, schema, header=True, multiLine=True, **CSV_DIALECT
        )
    return read_with_schema(spark, snapshot_path, schema)


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read exactly the columns of ``schema``, in schema order, regardless of partitioning."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.to(schema.toNullable())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame from tuples, such as names or metrics, without launching tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

"""File system utilities and JSON metadata I/O built on the Hadoop FileSystem API."""

import json
import posixpath
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def _hadoop_fs_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = _hadoop_fs_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name() -> str:
    """Generate a file or directory name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves identically on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Return the sorted entry names matching ``glob``, or an empty list if ``folder`` is absent."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path, _hadoop_fs_class(spark, "GlobFilter")(glob))
    return sorted(status.getPath().getName() for status in statuses)


def atomic_rename(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename the temporary path ``draft`` to ``path``, which must not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    if not fs.rename(_hadoop_fs_class(spark, "Path")(draft), hadoop_path):
        raise OSError(f"could not publish {path}")


def temp_sibling_path(path: str) -> str:
    """Return a unique temporary path in the same directory, hidden from Spark readers."""
    return f"{posixpath.dirname(path)}/.draft-{generate_unique_name()}"


def set_modification_time(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_millis, -1)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, path: str, record: Any) -> None:
    """Atomically write a record to a new JSON file."""
    temp_path = temp_sibling_path(path)
    fs, hadoop_path = get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()
    atomic_rename(spark, temp_path, path)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the names, sizes and modification times of all files under the given paths.

    The fingerprint changes when a file is added, removed or rewritten. File contents are not read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    n_files, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"

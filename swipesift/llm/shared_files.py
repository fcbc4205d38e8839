"""Reaching the cluster's shared folders from inside a task."""

import posixpath
import re

import pyarrow as pa
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and Arrow name the same object store differently.
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_file(uri: str) -> pa.NativeFile:
    """The file for random access, mapped into memory where its folder is mounted."""
    system, path = _resolve_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        return pa.memory_map(path)
    return system.open_input_file(path)


def create_file(uri: str) -> pa.NativeFile:
    system, path = _resolve_uri(uri)
    system.create_dir(posixpath.dirname(path))
    return system.open_output_stream(path)

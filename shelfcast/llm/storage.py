"""Read and write files on shared storage directly from Spark tasks."""

from __future__ import annotations

import hashlib
import os
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


@contextmanager
def create(location: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that writes the file atomically, so a task can safely run twice."""
    file_system, path = _resolve(location)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    file_system.move(temp_path, path)


def open_stream(location: str) -> pa.NativeFile:
    """Open an input stream, decompressing it according to the file extension."""
    file_system, path = _resolve(location)
    return file_system.open_input_stream(path)


def memory_map(location: str) -> pa.MemoryMappedFile:
    """Memory-map a file. Remote files are first downloaded to the executor's Spark file cache."""
    file_system, path = _resolve(location)
    if not isinstance(file_system, fs.LocalFileSystem):
        path = SparkFiles.get(hashlib.sha256(location.encode()).hexdigest())
        if not os.path.exists(path):
            with open_stream(location) as source, create(path) as destination:
                shutil.copyfileobj(source, destination)
    return pa.memory_map(path)


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location)

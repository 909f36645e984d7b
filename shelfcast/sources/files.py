"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _get_apache_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.{class_name}")


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _get_apache_class(spark, "hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location outside Spark."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def require_paths_exist(spark: SparkSession, paths: list[str]) -> None:
    """Raise ``FileNotFoundError`` listing every path that doesn't exist."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    file_system, hadoop_path = _resolve(spark, directory)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    if len(entries) == 0:
        return []
    # Fetch a single "{path,path}" string, as one JVM call per entry is slow for large directories.
    paths = _get_apache_class(spark, "hadoop.fs.FileUtil").stat2Paths(entries)
    listing = _get_apache_class(spark, "commons.lang3.ArrayUtils").toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])


def total_bytes(spark: SparkSession, uris: list[str]) -> int:
    """Return the total size of the files at ``uris``, as returned by ``DataFrame.inputFiles``."""
    resolved_paths = (_resolve(spark, unquote(uri)) for uri in uris)
    return sum(
        file_system.getFileStatus(path).getLen() for file_system, path in resolved_paths
    )


def parse_byte_size(spark: SparkSession, size: str) -> int:
    """Convert a Spark size string, such as ``64m``, to bytes."""
    return _get_apache_class(spark, "spark.network.util.JavaUtils").byteStringAsBytes(
        size
    )


def read_text(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    file_system, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def create_temp_dir(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted on application exit."""
    temp_dir = f"{parent}/temporary-{uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, temp_dir)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return temp_dir


@contextmanager
def passing_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a directory from ``create_temp_dir`` and delete it when the context exits."""
    temp_dir = create_temp_dir(spark, parent)
    try:
        yield temp_dir
    finally:
        file_system, hadoop_path = _resolve(spark, temp_dir)
        file_system.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the metadata of all files under ``paths`` to detect changes. No content is read."""
    files_df = spark.read.load(
        list(paths), format="binaryFile", recursiveFileLookup=True
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(F.zeroifnull(digest))).first()[0]

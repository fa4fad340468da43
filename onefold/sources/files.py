"""File helpers built on the Hadoop FileSystem API, so they work on any file system Spark is configured for."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI (scheme and absolute path), which resolves the same way in every process."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def signature(spark: SparkSession, location: str) -> str:
    """Return a fingerprint (path, size, modification time) that changes when the file or directory is rewritten."""
    fs, path = _get_fs_and_path(spark, location)
    modified_at = fs.getFileStatus(path).getModificationTime()
    return f"{fs.makeQualified(path).toString()}:{fs.getContentSummary(path).getLength()}:{modified_at}"


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file. Raise ``FileExistsError`` if it already exists."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(path) or not fs.rename(temp_path, path):
        fs.delete(temp_path, False)
        raise FileExistsError(location)


class TemporaryFolder:
    """A randomly named directory under ``parent``, deleted by ``remove`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/onefold-{uuid4().hex}"
        self._system, self._path = _get_fs_and_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)

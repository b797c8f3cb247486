"""File utilities for any Hadoop-compatible file system that Spark can access."""

import re
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def find_last_matching_name(
    spark: SparkSession, folder: str, pattern: str
) -> str | None:
    """Return the last name in a folder, in sort order, that matches a glob pattern, or None.

    Only that name is transferred from the JVM.
    """
    escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
    file_system, hadoop_path = _locate(spark, f"{escaped_folder}/{pattern}")
    sorted_matches = file_system.globStatus(hadoop_path)
    return sorted_matches[-1].getPath().getName() if sorted_matches else None


def file_size(spark: SparkSession, path: str) -> int:
    """Return a file's size in bytes, or 0 for a folder."""
    file_system, hadoop_path = _locate(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else 0


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in milliseconds since the epoch."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. The destination must not already exist."""
    file_system, source = _locate(spark, path)
    _, target = _locate(spark, new_path)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(new_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the content of a small UTF-8 file."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. The path must not already exist."""
    file_system, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


class TemporaryFolder:
    """A new folder under ``parent`` that is deleted when the Spark application ends.

    When used as a context manager, it is deleted on exit from the ``with`` block.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/tieout-{uuid4().hex}"
        self._file_system, self._location = _locate(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._file_system.delete(self._location, True)

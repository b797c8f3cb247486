"""Read and write individual files on shared storage from within Spark tasks."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import chain, groupby, islice
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.sources.files import qualify_path

# Pickle this module's functions by value, so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BUFFER_BYTES = 2**16
_BATCH_BYTES = 2**24
_ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = pa.schema({"path": pa.string(), "is_file": pa.bool_()})
_FILE_SCHEMA = pa.schema(
    {"path": pa.string(), "millis": pa.int64(), "content": pa.binary()}
)


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def whole_file(uri: str) -> Iterator[pa.NativeFile]:
    """Open an output stream that writes a file atomically.

    Each task attempt writes its own hidden temporary file and then renames it, so a failed or
    retried attempt never leaves a partial file at the final path.
    """
    file_system, path = resolve_uri(uri)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, path)


def write_text_files(chunks_df: DataFrame, folder: str) -> None:
    """Write one UTF-8 file per ``path`` under a new folder, ordering its ``text`` by ``position``.

    Spark's built-in writers do not allow custom file names. Output is streamed, so files can be
    of any size.
    """
    folder = qualify_path(chunks_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        for path, file_rows in groupby(rows, lambda row: row["path"]):
            with whole_file(f"{folder}/{path}") as stream:
                stream.writelines(row["text"].encode() for row in file_rows)
        yield from ()

    sorted_df = chunks_df.repartition("path").sortWithinPartitions("path", "position")
    sorted_df.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def read_mounted_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``path``, ``modificationTime`` and ``content`` of all non-hidden files under a mount.

    Unlike Spark's reader, this returns rows for empty files, and no process holds the full listing:
    tasks list the folders, and entries are repartitioned after each of the top directory levels.
    """
    entries_df = spark.range(1).select(
        F.lit(qualify_path(spark, folder)).alias("path"), F.lit(False).alias("is_file")
    )
    for depth in (1, 1, sys.maxsize):
        listing_df = entries_df.mapInArrow(
            partial(_list_folders, depth=depth), entries_df.schema
        )
        entries_df = listing_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return entries_df.mapInArrow(
        _read_files, "path string, millis long, content binary"
    ).select("path", F.timestamp_millis("millis").alias("modificationTime"), "content")


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _walk_entries(path: str, is_file: bool, depth: int) -> Iterator[dict]:
    if is_file or not depth:
        yield {"path": path, "is_file": is_file}
        return
    file_system, folder = resolve_uri(path)
    for entry in file_system.get_file_info(fs.FileSelector(folder)):
        name = entry.base_name
        if entry.type in (fs.FileType.File, fs.FileType.Directory) and not _is_hidden(
            name
        ):
            yield from _walk_entries(f"{path}/{name}", entry.is_file, depth - 1)


def _list_folders(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    entries = chain.from_iterable(_walk_entries(**row, depth=depth) for row in rows)
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, n_bytes = [], 0
        for uri in batch["path"].to_pylist():
            file_system, path = resolve_uri(uri)
            info = file_system.get_file_info(path)
            if rows and n_bytes + info.size > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)
                rows, n_bytes = [], 0
            with file_system.open_input_file(path) as file:
                rows.append(
                    {
                        "path": uri,
                        "millis": info.mtime_ns // 10**6,
                        "content": file.read(),
                    }
                )
            n_bytes += info.size
        yield pa.RecordBatch.from_pylist(rows, _FILE_SCHEMA)

"""Read, stream and export delivered files in a file system folder."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns, union_by_name
from tieout.schemas import TEXT, TIMESTAMP
from tieout.sources import files
from tieout.sources.task_files import read_mounted_files, write_text_files

# Subfolders allow file listing to be parallelized across tasks.
_NUM_EXPORT_SUBFOLDERS = 64
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_delivery_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder as ``feed_files`` rows, with their relative ``path``.

    ``received_at`` is the file's modification time. Empty files are included; hidden files, whose
    names start with a dot or an underscore, are skipped. Invalid UTF-8 bytes become replacement
    characters. A mounted folder is listed and read entirely on the executors; other storage uses
    Spark's reader, which has the required connectors and credentials.
    """
    _require_folder(spark, folder)
    if files.qualify_path(spark, folder).startswith("file:"):
        return _to_feed_files(read_mounted_files(spark, folder), folder)
    binary_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return _to_feed_files(
        union_by_name([binary_df, _list_empty_files(binary_df)]), folder
    )


def stream_delivery_folder(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the rows of ``read_delivery_folder``, reading each path once.

    Files must be complete when they appear. A zero-byte file triggers a micro-batch but produces
    no row, so it must be read with ``read_empty_deliveries``.
    """
    _require_folder(spark, folder)
    reader = spark.readStream.schema(_BINARY_FILE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip late-arriving files over a week older than the newest file.
    binary_df = reader.load(
        folder, "binaryFile", recursiveFileLookup=True, maxFileAge="36500d"
    )
    return _to_feed_files(binary_df, folder)


def read_empty_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``read_delivery_folder`` rows for zero-byte files, without reading any content."""
    binary_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return _to_feed_files(_list_empty_files(binary_df), folder)


def export_deliveries(feed_files_df: DataFrame, folder: str) -> None:
    """Write each row's content, unchanged, to ``<subfolder>/<file_id>/<file_name>``.

    File names are URL-encoded, and prefixed with ``~`` if they would be hidden or empty.
    """
    encoded_name = F.url_encode("file_name")
    safe_name = F.when(
        encoded_name.rlike(r"^[._]|^$"), F.concat(F.lit("~"), encoded_name)
    ).otherwise(encoded_name)
    path = F.concat_ws(
        "/", F.pmod("file_id", F.lit(_NUM_EXPORT_SUBFOLDERS)), "file_id", safe_name
    )
    write_text_files(
        feed_files_df.select(
            *alias_columns(path=path, position=F.lit(0), text=F.col("content"))
        ),
        folder,
    )


def parse_export_path() -> dict[str, Column]:
    """Extract ``file_id`` and ``file_name`` from a ``path`` written by ``export_deliveries``."""
    parts = F.split("path", "/")
    file_name = F.url_decode(F.btrim(parts[2], F.lit("~")))
    return {"file_id": parts[1].cast("long"), "file_name": file_name}


def _require_folder(spark: SparkSession, folder: str) -> None:
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"there is no folder of deliveries at {folder}")


def _to_feed_files(binary_df: DataFrame, folder: str) -> DataFrame:
    prefix_length = len(files.qualify_path(binary_df.sparkSession, folder))
    return binary_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").cast(TIMESTAMP).alias("received_at"),
        F.make_valid_utf8(F.col("content").cast(TEXT)).alias("content"),
        F.substr("path", F.lit(prefix_length + 2)).alias("path"),
    )


def _list_empty_files(binary_df: DataFrame) -> DataFrame:
    """Return the zero-byte files, which Spark lists as input files but produces no rows for."""
    spark = binary_df.sparkSession
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in binary_df.inputFiles()]
    paths_df = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    empty_paths = [
        path for (path,) in paths_df.join(binary_df, "path", "left_anti").collect()
    ]
    mtimes_ms = [files.get_modification_time_ms(spark, path) for path in empty_paths]
    file_metadata = pa.table(
        {
            "path": pa.array(empty_paths, pa.string()),
            "millis": pa.array(mtimes_ms, pa.int64()),
        }
    )
    return spark.createDataFrame(file_metadata).select(
        "path",
        *alias_columns(
            modificationTime=F.timestamp_millis("millis"), content=F.lit(b"")
        ),
    )

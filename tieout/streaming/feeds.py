"""Streaming sources for input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from tieout.schemas import Table


def stream_parquet_folder(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in a folder, using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The default maxFileAge would skip late-arriving files over a week older than the newest file.
    return reader.option("maxFileAge", "36500d").parquet(folder)


def replay_as_stream(
    df: DataFrame, table: Table, folder: str, n_batches: int = 3
) -> DataFrame:
    """Replay a static table as a stream of several micro-batches, to backfill or test a job.

    A file cannot span micro-batches, so the rows are first written to ``folder`` as multiple files.
    """
    spark = df.sparkSession
    landing_path = f"{folder}/{table.name}"
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
        landing_path
    )
    n_files = len(spark.read.schema(table.schema).parquet(landing_path).inputFiles())
    return stream_parquet_folder(
        spark, landing_path, table, max(math.ceil(n_files / n_batches), 1)
    )

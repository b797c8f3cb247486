"""Split a large CSV file with multiline fields into part files that can be read in parallel.

A line break is a record boundary only if an even number of quotes precedes it, which a task cannot
determine from its own block. Each task therefore reports its block's quote count and its first
record boundary for both parities. The driver uses the cumulative count to pick the correct one.
"""

import sys
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tieout.sources import files
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.task_files import resolve_uri, whole_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An opening quote may follow a delimiter, a line break, a quote, or the last byte of a UTF-8 BOM.
_VALID_BYTES_BEFORE_QUOTE = list(b',\r\n"\xbf')
_EXECUTOR_READABLE_SCHEMES = ("file:", "hdfs:", "s3a:", "gs:")


def split_into_parts(spark: SparkSession, path: str, part_bytes: int) -> str:
    """Split a CSV file into ordered part files, each with the header, and return their scratch folder.

    Returns ``path`` unchanged if it is not a single uncompressed ``.csv`` file larger than
    ``part_bytes``, or if a quote inside an unquoted field makes quote parity unreliable.
    """
    source_uri = files.qualify_path(spark, path)
    size = files.file_size(spark, source_uri)
    if size <= part_bytes or not (
        source_uri.startswith(_EXECUTOR_READABLE_SCHEMES)
        and source_uri.endswith(".csv")
    ):
        return path

    @F.arrow_udf("n_quotes long, first_end array<long>, well_quoted array<boolean>")
    def scan_blocks(offsets: pa.Array) -> pa.Array:
        return pa.array(
            [
                _scan_block(source_uri, start, part_bytes)
                for start in offsets.to_pylist()
            ]
        )

    blocks_df = spark.range(0, size, part_bytes, numPartitions=-(-size // part_bytes))
    split_offsets, n_quotes = {size}, 0
    for _, block in sorted(blocks_df.select("id", scan_blocks("id")).collect()):
        if not block.well_quoted[n_quotes % 2]:
            return path
        split_offsets.add(block.first_end[n_quotes % 2] or size)
        n_quotes += block.n_quotes
    return (
        _copy_parts(spark, source_uri, sorted(split_offsets))
        if len(split_offsets) > 2
        else path
    )


def _read_byte_range(source_uri: str, start: int, end: int) -> bytes:
    file_system, path = resolve_uri(source_uri)
    with file_system.open_input_file(path) as file:
        return file.read_at(min(end, file.size()) - start, start)


def _scan_block(source_uri: str, start: int, n_bytes: int) -> dict:
    """Scan a block for both start states, outside and inside quotes. ``first_end`` is 0 if no record ends."""
    prev_byte = _read_byte_range(source_uri, start - 1, start) if start else b"\n"
    data = np.frombuffer(
        prev_byte + _read_byte_range(source_uri, start, start + n_bytes), np.uint8
    )
    quote_offsets, newline_offsets = (
        np.flatnonzero(data[1:] == ord(char)) for char in '"\n'
    )
    parities = quote_offsets.searchsorted(newline_offsets) % 2
    return {
        "n_quotes": len(quote_offsets),
        "first_end": [
            int(next(iter(start + 1 + newline_offsets[parities == parity]), 0))
            for parity in (0, 1)
        ],
        "well_quoted": [
            bool(
                np.isin(data[quote_offsets[parity::2]], _VALID_BYTES_BEFORE_QUOTE).all()
            )
            for parity in (0, 1)
        ],
    }


def _copy_parts(spark: SparkSession, source_uri: str, split_offsets: list[int]) -> str:
    """Write one part file per byte range. The first split offset marks the end of the header."""
    output_dir = files.qualify_path(spark, create_scratch_folder(spark).path)
    header_end = split_offsets[0]

    def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, end in chain.from_iterable(
            batch["edges"].to_pylist() for batch in batches
        ):
            with whole_file(f"{output_dir}/part-{start:020d}.csv") as part_file:
                part_file.writelines(
                    [
                        _read_byte_range(source_uri, 0, header_end),
                        _read_byte_range(source_uri, start, end),
                    ]
                )
        yield from ()

    ranges_df = spark.createDataFrame(
        pa.table({"edges": list(pairwise(split_offsets))})
    ).repartition(len(split_offsets))
    ranges_df.mapInArrow(write_parts, "edges array<long>").write.format("noop").mode(
        "append"
    ).save()
    return output_dir

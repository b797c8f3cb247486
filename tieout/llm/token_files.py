"""Read and write a corpus as one stream of token ids in bit-packed files, ordered by ``doc_id``.

Each task sorts, tokenizes and packs one ``doc_id`` range into a single ``token_format`` file, so
text is shuffled once and token ids are never shuffled. A manifest, which Spark commits last, lists
the files.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tieout.llm.expressions import coalesce_empty
from tieout.llm.pieces import (
    LibraryEncoder,
    build_id_lists,
    ids_to_bytes,
    read_tokenizer,
    slice_by_size,
    build_worker_encoder,
)
from tieout.llm.token_format import TokenFile, bits_per_id, write_token_file
from tieout.sources import files
from tieout.sources.task_files import resolve_uri, whole_file

_MANIFEST_FIELDS = ("part", "first_doc_id", "last_doc_id", "n_documents", "n_tokens")
_MANIFEST_SCHEMA = ", ".join(f"{name} long" for name in _MANIFEST_FIELDS)
_READ_BATCH_IDS = 2**19


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = 65_536,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the ids to a new or empty folder.

    Ids use the minimum bit width for the vocabulary, and readers can seek to any block of
    ``block_ids`` ids. Null or empty text produces only the end id. Rows with a null ``doc_id``
    come first; rows with the same ``doc_id`` are all written, ordered by text hash. Other columns
    are ignored. Empty input produces an empty manifest and no token files.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.list_names(spark, folder):
        raise FileExistsError(folder)
    tokenizer_json = read_tokenizer(tokenizer_file)
    bits = bits_per_id(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    encode = build_worker_encoder(spark, tokenizer_json, LibraryEncoder)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids in encode(batch["text"]):
                offsets = ids.offsets.to_numpy()
                terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
                yield doc_ids[: len(ids)], build_id_lists(
                    offsets + np.arange(len(offsets)), terminated_ids
                )
                doc_ids = doc_ids[len(ids) :]

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        part = TaskContext.get().partitionId()
        with whole_file(_part_path(folder, part)) as stream:
            doc_table = write_token_file(
                stream, encode_batches(chain([first_batch], batches)), bits, block_ids
            )
        doc_ids = doc_table["doc_id"][doc_table["has_id"]].tolist() or [None]
        entry = (
            part,
            doc_ids[0],
            doc_ids[-1],
            len(doc_table),
            int(doc_table["end"][-1]),
        )
        yield pa.record_batch(
            [pa.array([value], pa.int64()) for value in entry], _MANIFEST_FIELDS
        )

    sort_keys = ["doc_id", F.xxhash64("text")]
    (
        docs.select(F.col("doc_id").cast("long"), coalesce_empty("text").alias("text"))
        # Break ties by input partition id so that many exact duplicates spread over several files.
        .repartitionByRange(*sort_keys, F.spark_partition_id())
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_part, _MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file: its ``part``, id range, counts and global ``start`` offset."""
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("part"))
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest.withColumn("start", cumulative_tokens - F.col("n_tokens"))


def read_token_files(
    spark: SparkSession,
    folder: str,
    between: tuple[int, int] | None = None,
    raw: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset and ``token_ids``.

    ``between`` restricts the result to an inclusive ``doc_id`` range, and only the files and blocks
    in that range are read. With ``raw``, token ids are returned as the bytes of little-endian
    32-bit integers instead of as an array, so a training data loader can use them directly.
    """
    folder = files.qualify_path(spark, folder)
    manifest = read_manifest(spark, folder)
    if between:
        low, high = between
        manifest = manifest.filter(
            (F.col("first_doc_id") <= high) & (F.col("last_doc_id") >= low)
        )

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = resolve_uri(_part_path(folder, entry["part"]))
            with file_system.open_input_file(path) as source:
                yield from _read_document_batches(
                    TokenFile(source), entry["start"], between, raw
                )

    one_file_per_task = manifest.repartition(max(1, manifest.count()))
    id_type = "binary" if raw else "array<int>"
    return one_file_per_task.mapInArrow(
        read_parts, f"doc_id long, start long, token_ids {id_type}"
    )


def _part_path(folder: str, part: int) -> str:
    return f"{folder}/tokens-{part:06d}.bin"


def _read_document_batches(
    file: TokenFile, file_start: int, between: tuple[int, int] | None, raw: bool
) -> Iterator[pa.RecordBatch]:
    row_indices = np.arange(len(file.doc_ids))
    if between:
        low, high = between
        in_range = pc.and_(
            pc.greater_equal(file.doc_ids, low), pc.less_equal(file.doc_ids, high)
        )
        row_indices = np.flatnonzero(in_range.fill_null(False))
    for batch_indices in slice_by_size(
        row_indices, np.diff(file.edges)[row_indices], _READ_BATCH_IDS
    ):
        offsets = file.edges[batch_indices[0] : batch_indices[-1] + 2]
        ids = build_id_lists(offsets - offsets[0], file.read(offsets[0], offsets[-1]))
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids.take(batch_indices),
                "start": file_start + offsets[:-1],
                "token_ids": ids_to_bytes(ids) if raw else ids,
            }
        )

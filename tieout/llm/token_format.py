"""Random-access file format for bit-packed token ids. This code runs on executors.

All numbers are little-endian. The file layout is:

1. blocks of ``block_ids`` ids, ``bits`` bits per id, lowest bit first; the last may be shorter;
2. per block, its end offset in bytes (int64) and its CRC-32 (uint32);
3. per document, its id (int64), a validity flag (byte), and its end offset in tokens (int64);
4. the block and document counts (int64), ``block_ids`` and ``bits`` (int32), and ``MAGIC``.
"""

import struct
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

MAGIC = b"TOKPACK1"

_BLOCK_DTYPE = np.dtype([("end", "<i8"), ("crc", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])
_TRAILER_FORMAT = "<qqii8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
# A group of eight ids is always byte-aligned, so each id has a fixed bit offset within its group.
_LANES = 8


def bits_per_id(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids into ``bits`` bits each (at most 32). Raise ``ValueError`` if an id does not fit."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"an id does not fit into {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _LANES)).reshape(-1, _LANES)
    packed = np.zeros((len(groups), bits), np.uint8)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        shifted = groups[:, lane].astype(np.int64) << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_ids(packed: bytes, bits: int, n_ids: int) -> np.ndarray:
    """Unpack the first ``n_ids`` ids from the output of ``pack_ids``."""
    n_groups = -(-n_ids // _LANES)
    padded = packed.ljust((n_groups + 1) * bits + 8, b"\0")
    groups = np.empty((n_groups, _LANES), np.uint32)
    for lane in range(_LANES):
        byte_offset, shift = divmod(lane * bits, 8)
        words = np.ndarray(n_groups, "<i8", padded, byte_offset, (bits,))
        groups[:, lane] = words >> shift & (1 << bits) - 1
    return groups.reshape(-1)[:n_ids]


def write_token_file(
    stream: pa.NativeFile,
    batches: Iterable[tuple[pa.Array, pa.ListArray]],
    bits: int,
    block_ids: int,
) -> np.ndarray:
    """Write batches of document ids and token ids, and return the file's document table."""
    blocks = []
    doc_tables = [np.zeros(0, _DOCUMENT_DTYPE)]
    buffer, n_ids = np.zeros(0, np.int32), 0

    def write_block(ids: np.ndarray) -> None:
        packed = pack_ids(ids, bits)
        stream.write(packed)
        blocks.append((stream.tell(), zlib.crc32(packed)))

    for doc_ids, token_ids in batches:
        doc_table = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        doc_table["doc_id"], doc_table["has_id"] = (
            doc_ids.fill_null(0),
            doc_ids.is_valid(),
        )
        doc_table["end"] = n_ids + np.cumsum(token_ids.value_lengths(), dtype=np.int64)
        doc_tables.append(doc_table)
        flat_ids = token_ids.flatten().to_numpy()
        buffer = np.concatenate([buffer, flat_ids])
        n_ids = n_ids + len(flat_ids)
        while len(buffer) >= block_ids:
            write_block(buffer[:block_ids])
            buffer = buffer[block_ids:]
    if len(buffer):
        write_block(buffer)

    documents = np.concatenate(doc_tables)
    stream.write(np.array(blocks, _BLOCK_DTYPE).tobytes() + documents.tobytes())
    stream.write(
        struct.pack(
            _TRAILER_FORMAT, len(blocks), len(documents), block_ids, bits, MAGIC
        )
    )
    return documents


class TokenFile:
    """Token file reader. Document ``n`` spans the token offsets ``[edges[n], edges[n + 1])``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        tables_end = source.size() - _TRAILER_BYTES
        trailer = source.read_at(_TRAILER_BYTES, tables_end) if tables_end >= 0 else b""
        if not trailer.endswith(MAGIC):
            raise ValueError("this is not a complete token file")
        n_blocks, n_documents, self._block_ids, self.bits, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        tables_size = (
            n_blocks * _BLOCK_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        tables = source.read_at(tables_size, tables_end - tables_size)
        self._blocks = np.frombuffer(tables, _BLOCK_DTYPE, n_blocks)
        documents = np.frombuffer(
            tables, _DOCUMENT_DTYPE, n_documents, self._blocks.nbytes
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        self.edges = np.concatenate([[0], documents["end"]])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at offsets ``[start, stop)``, reading only the blocks that hold them."""
        if not 0 <= start <= stop <= self.edges[-1]:
            raise IndexError(f"the file has {self.edges[-1]} ids")
        block_indices = range(start // self._block_ids, -(-stop // self._block_ids))
        ids = np.concatenate(
            [np.zeros(0, np.uint32), *map(self._read_block, block_indices)]
        )
        return ids[start % self._block_ids :][: stop - start]

    def _read_block(self, block_index: int) -> np.ndarray:
        offset = self._blocks["end"][block_index - 1] if block_index else 0
        packed = self._source.read_at(self._blocks["end"][block_index] - offset, offset)
        if zlib.crc32(packed) != self._blocks["crc"][block_index]:
            raise ValueError(f"block {block_index} is damaged")
        n_ids = min(
            self._block_ids, int(self.edges[-1]) - block_index * self._block_ids
        )
        return unpack_ids(packed, self.bits, n_ids)

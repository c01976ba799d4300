"""A file format for token ids, bit-packed to the minimum width the vocabulary requires.

All numbers are little-endian::

    blocks            up to BLOCK_IDS ids each, packed at a fixed width, least significant bit first
    block offsets     int64: the byte offset of each block, then the end of the last
    block checksums   int64: the CRC-32 of each block
    document ids      int64, ascending
    document bounds   int64: the token offset of each document, then the end of the last
    trailer           TRAILER: magic, bits per id, ids per block, block count, document count

Reading a range of token ids requires only numpy and the blocks that contain the range.
"""

import struct
import zlib
from typing import BinaryIO

import numpy as np

MAGIC = b"FGTOKEN1"
TRAILER = struct.Struct("<8s4q")
BLOCK_IDS = 16_384


def pack_bits(ids: np.ndarray, bit_width: int) -> bytes:
    """Pack ``ids`` into fields of ``bit_width`` bits (1 to 32)."""
    if ids.size and not 0 <= int(ids.min()) <= int(ids.max()) < 2**bit_width:
        raise ValueError(f"An id does not fit into {bit_width} bits.")
    bit_matrix = np.unpackbits(
        ids.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    return np.packbits(bit_matrix[:, :bit_width], bitorder="little").tobytes()


def unpack_bits(packed: bytes, bit_width: int, start: int, end: int) -> np.ndarray:
    """Unpack fields ``[start, end)``, extracting each from the 64-bit window at its first byte."""
    windows = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=(1,))
    bit_offsets = np.arange(start, end) * bit_width
    fields = windows[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint64)
    return (fields & np.uint64(2**bit_width - 1)).astype(np.uint32)


class ShardWriter:
    """Writes documents to a stream incrementally. Document ids must be in ascending order."""

    def __init__(self, stream: BinaryIO, bit_width: int):
        self.doc_ids: list[int] = []
        self.n_ids = 0
        self._stream, self._bits = stream, bit_width
        self._bounds = [0]
        self._offsets = [0]
        self._checksums = []
        self._waiting = np.empty(0, np.int32)

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        self.doc_ids += doc_ids.tolist()
        self._bounds += (self.n_ids + doc_offsets[1:]).tolist()
        self.n_ids += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= BLOCK_IDS:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        for table in (self._offsets, self._checksums, self.doc_ids, self._bounds):
            self._stream.write(np.array(table, "<i8").tobytes())
        counts = len(self._checksums), len(self.doc_ids)
        self._stream.write(TRAILER.pack(MAGIC, self._bits, BLOCK_IDS, *counts))

    def _write_block(self) -> None:
        block = pack_bits(self._waiting[:BLOCK_IDS], self._bits)
        self._waiting = self._waiting[BLOCK_IDS:]
        self._stream.write(block)
        self._offsets.append(self._offsets[-1] + len(block))
        self._checksums.append(zlib.crc32(block))


class ShardReader:
    """Random-access reader for a shard in a seekable stream. Raises ``ValueError`` on corruption."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        tables_end = stream.seek(0, 2) - TRAILER.size
        trailer = self._bytes(max(0, tables_end), TRAILER.size)
        if tables_end < 0 or not trailer.startswith(MAGIC):
            raise ValueError("This is not a complete token shard.")
        _, self.bits, self._block_ids, n_blocks, n_documents = TRAILER.unpack(trailer)
        sizes = [n_blocks + 1, n_blocks, n_documents, n_documents + 1]
        tables = np.frombuffer(
            self._bytes(tables_end - 8 * sum(sizes), 8 * sum(sizes)), "<i8"
        )
        self._offsets, self._checksums, self.doc_ids, self.bounds = np.split(
            tables, np.cumsum(sizes[:-1])
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions ``[start, end)``."""
        if not 0 <= start <= end <= self.bounds[-1]:
            raise IndexError(f"The shard has no ids {start} to {end}.")
        chunks = [np.empty(0, np.uint32)]
        for block_start in range(start - start % self._block_ids, end, self._block_ids):
            block_idx = block_start // self._block_ids
            packed = self._bytes(
                self._offsets[block_idx],
                self._offsets[block_idx + 1] - self._offsets[block_idx],
            )
            if zlib.crc32(packed) != self._checksums[block_idx]:
                raise ValueError(f"Block {block_idx} of the shard is damaged.")
            range_in_block = max(start - block_start, 0), min(
                end - block_start, self._block_ids
            )
            chunks.append(unpack_bits(packed, self.bits, *range_in_block))
        return np.concatenate(chunks)

    def document(self, doc_id: int) -> np.ndarray:
        doc_idx = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[doc_idx : doc_idx + 1]:
            raise KeyError(doc_id)
        return self.ids(self.bounds[doc_idx], self.bounds[doc_idx + 1])

    def _bytes(self, offset: int, count: int) -> bytes:
        self._stream.seek(int(offset))
        return self._stream.read(int(count))

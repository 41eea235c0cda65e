"""A compressed file format for token IDs that supports random access.

The high bytes of adjacent IDs are similar while the low bytes are not, so they compress better
separately. IDs are split into fixed-size blocks, each block is transposed into byte planes or bit
planes, and each plane is stored as a Zstandard frame. The layout is little-endian::

    chunks   per block, the frames of its planes, least significant plane first
    index    per block, uint32s: ID count, CRC-32 of the IDs, and the byte size of each frame
    trailer  uint32s: block count, IDs per block, bytes per ID, bits per plane; then "IDPLANE1"
"""

import struct
import zlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import zstandard

from acquaint.llm.batches import lengths_to_offsets

MAGIC = b"IDPLANE1"
TRAILER = struct.Struct("<4I8s")
IDS_PER_BLOCK = 1 << 16


@dataclass(frozen=True)
class PlaneFormat:
    block_ids: int = IDS_PER_BLOCK
    id_bytes: int = 2
    plane_bits: int = 8

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.id_bytes not in (2, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(
                "blocks have 1 id or more, ids 2 or 4 bytes, and planes 1 or 8 bits"
            )

    @property
    def id_type(self) -> np.dtype:
        return np.dtype(f"<u{self.id_bytes}")

    @property
    def planes(self) -> int:
        return 8 * self.id_bytes // self.plane_bits


def to_planes(values: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Transpose ``values`` into byte planes or bit planes, least significant first."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, 0, bitorder="little"), 1, bitorder="little"
        )
    return [plane.tobytes() for plane in planes]


def from_planes(
    data: bytes, count: int, dtype: np.dtype, plane_bits: int = 8
) -> np.ndarray:
    """Reconstruct ``count`` values from the concatenated planes in ``data``."""
    planes = np.frombuffer(data, np.uint8).reshape(8 * dtype.itemsize // plane_bits, -1)
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, 1, count, "little"), 0, bitorder="little"
        )
    return np.stack(list(planes), axis=1).view(dtype).ravel()


class PlaneWriter:
    """Writes token IDs to a stream, buffering at most one block."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneFormat):
        self.stream = stream
        self.layout = layout
        self.count = 0
        self._pending = np.empty(0, layout.id_type)
        self._index: list[Sequence[int]] = []
        self._compressor = zstandard.ZstdCompressor()

    def write(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        pending = np.concatenate([self._pending, ids.astype(self.layout.id_type)])
        flush_count = len(pending) - len(pending) % self.layout.block_ids
        for block in pending[:flush_count].reshape(-1, self.layout.block_ids):
            self._write_block(block)
        self._pending = pending[flush_count:].copy()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block(self._pending)
        self.stream.write(np.array(self._index, "<u4").tobytes())
        self.stream.write(TRAILER.pack(len(self._index), *astuple(self.layout), MAGIC))

    def _write_block(self, ids: np.ndarray) -> None:
        frames = [
            self._compressor.compress(p) for p in to_planes(ids, self.layout.plane_bits)
        ]
        self.stream.write(b"".join(frames))
        self._index.append([len(ids), zlib.crc32(ids), *map(len, frames)])


class PlaneReader:
    """Reads any range of token IDs from a file, fetching only the chunks that contain it."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        index_end = file.size() - TRAILER.size
        if index_end < 0 or not (
            trailer := file.read_at(TRAILER.size, index_end)
        ).endswith(MAGIC):
            raise ValueError("this is no complete file of token planes")
        num_blocks, *layout, _ = TRAILER.unpack(trailer)
        self.layout = PlaneFormat(*layout)
        num_columns = 2 + self.layout.planes
        index = file.read_at(
            4 * num_columns * num_blocks, index_end - 4 * num_columns * num_blocks
        )
        self._index = np.frombuffer(index, "<u4").reshape(num_blocks, num_columns)
        self._offsets = lengths_to_offsets(self._index[:, 2:].sum(axis=1))
        self.count = int(self._index[:, 0].sum())
        self._decompressor = zstandard.ZstdDecompressor()
        self._held: dict[int, np.ndarray] = {}

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"ids {start} to {start + count} of a file with {self.count}"
            )
        parts = [np.empty(0, self.layout.id_type)]
        while count:
            block_index, offset = divmod(start, self.layout.block_ids)
            if block_index not in self._held:
                self._held = {block_index: self._read_block(block_index)}
            parts.append(part := self._held[block_index][offset : offset + count])
            start = start + len(part)
            count = count - len(part)
        return np.concatenate(parts)

    def _read_block(self, block_index: int) -> np.ndarray:
        count, checksum, *frame_sizes = self._index[block_index].tolist()
        chunk = pa.BufferReader(
            self.file.read_at(sum(frame_sizes), self._offsets[block_index])
        )
        planes = b"".join(
            self._decompressor.decompress(chunk.read(size)) for size in frame_sizes
        )
        ids = from_planes(planes, count, self.layout.id_type, self.layout.plane_bits)
        if zlib.crc32(ids) != checksum:
            raise ValueError(f"block {block_index} is damaged")
        return ids

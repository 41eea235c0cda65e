"""Vectorized bit packing for sequences of unsigned integers.

A general-purpose compressor needs one call and one code table per sequence, and that overhead
dominates for short ones. This exponential-Golomb variant needs neither, and handles thousands of
sequences at a time. A packed sequence has three sections, each padded to a byte boundary:

1. A header with the code *order* and the size of the second section.
2. Unary prefixes: the number of bits by which each value's bit length exceeds the order.
3. Payloads: ``order`` bits per value, or all but the leading 1 bit if the value is longer.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from acquaint.llm.batches import lengths_to_offsets, ranges

WORD_DTYPE = np.dtype("<u8")
WORD_BITS = 64
HEADER_BYTES = 5
# Process about this many values (or packed bytes) at a time so that the data fits in the CPU cache.
CHUNK_SIZE = 1 << 16


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into sequences of the given ``lengths`` and pack each into a binary value."""
    offsets, packed = lengths_to_offsets(lengths), []
    for start, end in _chunk_ranges(lengths):
        packed += _pack_chunk(
            values[offsets[start] : offsets[end]].astype(WORD_DTYPE), lengths[start:end]
        )
    return pa.array(packed, pa.binary())


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and lengths of packed sequences, which may come from different ``pack`` calls."""
    sequences = packed.to_pylist()
    chunks = [
        _unpack_chunk(sequences[start:end])
        for start, end in _chunk_ranges([len(seq) for seq in sequences])
    ]
    values, lengths = map(np.concatenate, zip(*chunks))
    return values, lengths


def _pack_chunk(values: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    # Clear the bit after the leading 1 so that float conversion cannot round up to a power of two.
    bit_lengths = np.frexp(values & ~(values >> 1))[1]
    order = _choose_code_order(bit_lengths)
    excess_bits = np.maximum(bit_lengths - order, 0)
    widths = _bit_widths(order, excess_bits)
    unary_bytes = _bytes_needed(excess_bits + 1, lengths)
    offsets = lengths_to_offsets(
        HEADER_BYTES + unary_bytes + _bytes_needed(widths, lengths)
    )
    body_offsets = offsets[:-1] + HEADER_BYTES

    words = np.zeros(offsets[-1] // WORD_DTYPE.itemsize + 2, WORD_DTYPE)
    _write_bits(
        words, 8 * offsets[:-1], (unary_bytes * WORD_BITS + order).astype(WORD_DTYPE)
    )
    _write_bits(
        words,
        _places(body_offsets, excess_bits + 1, lengths) + excess_bits,
        WORD_DTYPE.type(1),
    )
    _write_bits(
        words,
        _places(body_offsets + unary_bytes, widths, lengths),
        values & _bit_masks(widths),
    )
    data = words.tobytes()
    return [data[start:end] for start, end in pairwise(offsets.tolist())]


def _unpack_chunk(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    offsets = lengths_to_offsets([len(seq) for seq in sequences])
    data = b"".join([*sequences, bytes(2 * WORD_DTYPE.itemsize)])
    words = np.frombuffer(data, WORD_DTYPE, len(data) // WORD_DTYPE.itemsize)
    headers = _read_bits(words, 8 * offsets[:-1]) % (1 << 8 * HEADER_BYTES)
    unary_bytes, orders = np.divmod(headers.astype(np.int64), WORD_BITS)
    body_offsets = offsets[:-1] + HEADER_BYTES

    unary_bits = np.unpackbits(
        words.view(np.uint8)[ranges(body_offsets, unary_bytes)], bitorder="little"
    )
    stop_bits = np.flatnonzero(unary_bits.view(bool))
    unary_offsets = 8 * lengths_to_offsets(unary_bytes)
    lengths = np.diff(stop_bits.searchsorted(unary_offsets))
    excess_bits = np.minimum(
        np.diff(stop_bits, prepend=-1) - 1,
        stop_bits - unary_offsets[:-1].repeat(lengths),
    )
    widths = _bit_widths(orders.repeat(lengths), excess_bits)
    masks = _bit_masks(widths)
    values = (
        _read_bits(words, _places(body_offsets + unary_bytes, widths, lengths)) & masks
    )
    return values + (masks + 1) * (excess_bits > 0), lengths


def _chunk_ranges(sizes: np.ndarray | list[int]) -> Iterator[tuple[int, int]]:
    return pairwise(
        [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_SIZE)) + 1), len(sizes)]
    )


def _choose_code_order(bit_lengths: np.ndarray) -> int:
    """Return the code order that minimizes the encoded size of values with these bit lengths."""
    counts = np.bincount(bit_lengths)
    orders = np.arange(WORD_BITS)[:, None]
    excess_bits = np.maximum(np.arange(len(counts)) - orders, 0)
    return int(np.argmin((excess_bits + _bit_widths(orders, excess_bits)) @ counts))


def _bit_widths(order: np.ndarray | int, excess_bits: np.ndarray) -> np.ndarray:
    return order + np.maximum(excess_bits - 1, 0)


def _bit_masks(widths: np.ndarray) -> np.ndarray:
    return (1 << widths.astype(WORD_DTYPE)) - 1


def _bytes_needed(widths: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (np.diff(lengths_to_offsets(widths)[lengths_to_offsets(lengths)]) + 7) // 8


def _places(
    byte_offsets: np.ndarray, widths: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each field's bit offset, laying out each sequence contiguously from its byte offset."""
    bit_offsets = lengths_to_offsets(widths)
    return bit_offsets[:-1] + (
        8 * byte_offsets - bit_offsets[lengths_to_offsets(lengths)[:-1]]
    ).repeat(lengths)


def _write_bits(words: np.ndarray, places: np.ndarray, values: np.ndarray) -> None:
    word_index = places >> 6
    shift = (places & 63).astype(WORD_DTYPE)
    np.add.at(words, word_index, values << shift)
    np.add.at(words[1:], word_index, values >> 1 >> (63 - shift))


def _read_bits(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Read 64 bits starting at each bit offset in ``places``."""
    word_index = places >> 6
    shift = (places & 63).astype(WORD_DTYPE)
    return words[word_index] >> shift | words[1:][word_index] << 1 << (63 - shift)

"""Helpers for processing Arrow batches in a task, with memory use independent of partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from acquaint.session import add_package_to_worker_path

BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Batches],
    schema: str,
    max_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` to non-empty batches of about ``max_bytes``."""
    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(resize_batches(batches, max_bytes)), schema
    )


def resize_batches(batches: Iterable[pa.RecordBatch], max_bytes: int) -> Batches:
    """Regroup rows into batches of at most ``max_bytes``. An oversized row gets its own batch."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for chunk in _split_oversized_batch(batch, max_bytes // 8):
            if buffer and buffered_bytes + chunk.nbytes > max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace, and return the flattened words and the word count per text."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    return word_lists.flatten(), word_lists.value_lengths().fill_null(
        0
    ).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to start offsets, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def _split_oversized_batch(batch: pa.RecordBatch, max_bytes: int) -> Batches:
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from _split_oversized_batch(batch[: batch.num_rows // 2], max_bytes)
        yield from _split_oversized_batch(batch[batch.num_rows // 2 :], max_bytes)
    elif batch.num_rows:
        yield batch

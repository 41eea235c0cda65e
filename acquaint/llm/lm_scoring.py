"""Score texts with a distributed n-gram language model too large to fit on one machine.

The model is never pruned or materialised in one place. Texts are packed into fixed-size batches,
and each batch receives only the part of the automaton it can reach:

1. Each batch sends its distinct n-gram keys, with their counts in its training texts, to the
   reducers that own those keys (see ``tallies``). An n-gram is sent once per batch regardless of
   its frequency.
2. Each reducer sums the counts and responds to each batch with the totals for that batch's keys.
3. Each batch builds states and arcs from the totals and scores its texts with that automaton.
"""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from acquaint.llm.automaton import BackoffAutomaton, Smoothing
from acquaint.llm.batches import Batches, lengths_to_offsets, map_batches
from acquaint.llm.documents import select_id_and_text
from acquaint.llm.ngrams import NGramTrie
from acquaint.llm.tallies import (
    MAX_FAN_OUT,
    MAX_TASKS,
    REQUEST_SCHEMA,
    Level,
    resolve_count_requests,
    decode_totals,
)
from acquaint.sources.workspace import stage_as_parquet

NGRAM_ORDER = 3
BATCH_BYTES = 6 << 20
# A batch ID is the partition ID followed by this many bits for the index within the partition.
BATCH_INDEX_BITS = 33
SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)
# Each serialised batch is one large, already compressed row. By default, Parquet buffers 100 rows
# before its first size check.
LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}


def score_texts(
    docs: DataFrame,
    held_out: Column,
    *,
    order: int = NGRAM_ORDER,
    smoothing: Smoothing = Smoothing(),
    batch_bytes: int = BATCH_BYTES,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Train an n-gram model on the rows that are not ``held_out``, then score all rows with it.

    The result has ``doc_id``, ``held_out``, ``n_tokens`` (words plus one end token), ``n_known``
    (tokens seen in training), ``train_tokens`` and two log10 probabilities: ``base_score`` from
    unigrams only, and ``score`` from n-grams of up to ``order`` tokens. N-grams are identified by
    63-bit hashes. ``batch_bytes`` and ``max_fan_out`` tune execution and do not affect the result.

    A null or empty text consists of just the end token, and texts are never truncated. Duplicate
    rows each contribute to training and each produce an output row. A null ``held_out`` is treated
    as false, and null ``doc_id`` values are preserved. With no training rows, every token is unknown
    and all scores are 0. Empty input produces an empty result, and other columns are ignored.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts_df = select_id_and_text(
        docs, coalesce(held_out, lit(False)).alias("held_out")
    )
    serialized_df = map_batches(
        texts_df, _serialize_texts, "texts binary, bytes bigint", batch_bytes
    )
    batches_df = stage_as_parquet(
        serialized_df.withColumn("batch", monotonically_increasing_id()),
        LARGE_ROW_WRITE_OPTIONS,
    )
    stats = batches_df.agg(
        F.sum("bytes"), F.count("*"), F.max(_batch_index_in_partition("batch")) + 1
    ).first()
    total_bytes, n_batches, max_partition_batches = (value or 1 for value in stats)
    level = Level.first(math.ceil(total_bytes / batch_bytes), max_fan_out)
    bucketed_df = batches_df.withColumn(
        "crowd", pmod(xxhash64("batch"), lit(level.crowds))
    )
    requests_df = map_batches(
        bucketed_df, partial(_build_count_requests, order, level), REQUEST_SCHEMA
    )
    responses_df, train_tokens, vocab_size = resolve_count_requests(requests_df, level)

    def score_group(batch: pa.Table, responses: pa.Table) -> pa.Table:
        return _score_batch(
            batch, responses, order, train_tokens, vocab_size, smoothing
        )

    group_by_batch = partial(
        _group_by_batch, n_batches=n_batches, places=max_partition_batches
    )
    cogrouped = group_by_batch(batches_df, "batch").cogroup(
        group_by_batch(responses_df, "asker")
    )
    return cogrouped.applyInArrow(score_group, SCORE_SCHEMA)


def _batch_index_in_partition(batch: str) -> Column:
    return col(batch) % (1 << BATCH_INDEX_BITS)


def _group_by_batch(
    rows: DataFrame, batch: str, n_batches: int, places: int
) -> GroupedData:
    """Group by batch, partitioning round-robin so a larger corpus gets more tasks, not longer ones.

    ``places`` is the maximum number of batches per input partition. The task count is chosen to be
    coprime with it; otherwise batches from small partitions would be skewed onto a few tasks.
    """
    n_tasks = next(
        n for n in count(min(n_batches, MAX_TASKS)) if math.gcd(n, places) == 1
    )
    global_index = shiftright(
        batch, BATCH_INDEX_BITS
    ) * places + _batch_index_in_partition(batch)
    assigned_df = rows.withColumn("task", (global_index % n_tasks).cast("int"))
    return assigned_df.repartitionById(n_tasks, "task").groupBy("task", batch)


def _build_count_requests(order: int, level: Level, batches: Batches) -> Batches:
    for row in (row for record_batch in batches for row in record_batch.to_pylist()):
        trie = _build_trie(_deserialize_texts(row["texts"]), order)
        keys, key_indices = np.unique(trie.keys, return_inverse=True)
        yield level.ask(
            row["batch"], row["crowd"], keys, np.bincount(key_indices, trie.counts)
        )


def _score_batch(
    batch: pa.Table,
    responses: pa.Table,
    order: int,
    train_tokens: int,
    vocab_size: int,
    smoothing: Smoothing,
) -> pa.Table:
    texts = _deserialize_texts(batch["texts"][0].as_py())
    trie = _build_trie(texts, order)
    counts = decode_totals(responses)[np.unique(trie.keys, return_inverse=True)[1]]
    automaton = BackoffAutomaton(trie, counts, train_tokens, vocab_size, smoothing)
    token_ids = trie.tokens[1:]
    text_starts = lengths_to_offsets(trie.text_tokens)[:-1]
    return pa.table(
        {
            "doc_id": texts["doc_id"],
            "held_out": texts["held_out"],
            "n_tokens": trie.text_tokens,
            "n_known": np.add.reduceat(
                counts[token_ids] > 0, text_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(text_starts), train_tokens, np.int64),
            "base_score": np.add.reduceat(
                automaton.root_weight[token_ids], text_starts
            ),
            "score": np.add.reduceat(automaton.traverse(token_ids), text_starts),
        }
    )


def _build_trie(texts: pa.RecordBatch, order: int) -> NGramTrie:
    return NGramTrie(
        texts["text"], ~texts["held_out"].to_numpy(zero_copy_only=False), order
    )


def _serialize_texts(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        yield pa.record_batch(
            {"texts": [sink.getvalue().to_pybytes()], "bytes": [batch.nbytes]}
        )


def _deserialize_texts(payload: bytes) -> pa.RecordBatch:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload, options=options).read_next_batch()

"""Look up the corpus-wide count of every n-gram in each batch of texts.

Shuffling one row per n-gram would move several times the size of the corpus. Instead, each batch
(the ``asker``) sorts its keys and sends each key range as one packed request to the reducer (the
``tally``) that owns the range. The reducer sums the counts in its requests and responds to each
with only the totals, in the order of the requested keys.

A reducer holds about as many keys as a batch, so a larger corpus has more reducers and smaller
requests. To keep requests from getting too small, batches are split into groups (``crowds``) with
their own reducers, which merge their requests and forward them to the next level of an aggregation
tree.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from acquaint.llm.batches import lengths_to_offsets
from acquaint.llm.ngrams import UNIGRAM_BIT
from acquaint.llm.packing import pack, unpack
from acquaint.sources.workspace import stage_as_parquet

# Maximum requests per requester, which leaves about a hundred keys per request.
MAX_FAN_OUT = 1 << 14
# With more reducers than this, each task processes several sequentially.
MAX_TASKS = 200_000
REQUEST_SCHEMA = "tally int, asker bigint, keys binary, counts binary"
RESPONSE_SCHEMA = "tally int, asker bigint, counts binary, tokens bigint, kinds bigint"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Level:
    """An aggregation tree level: ``crowds`` groups, each with a reducer per equal key range."""

    crowds: int
    ranges: int
    fan_out: int

    @classmethod
    def first(cls, batches: int, max_fan_out: int = MAX_FAN_OUT) -> "Level":
        depth = max(1, math.ceil(math.log(batches, max_fan_out)))
        fan_out = math.ceil(batches ** (1 / depth))
        return cls(fan_out ** (depth - 1), fan_out, fan_out)

    def above(self) -> "Level":
        return Level(
            self.crowds // self.fan_out, self.ranges * self.fan_out, self.fan_out
        )

    def ask(
        self, asker: int, group_id: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build the requests for sorted, distinct keys, which are delta-encoded to save space."""
        range_ids, starts = np.unique(
            (keys >> 32) * np.uint64(self.ranges) >> 32, return_index=True
        )
        lengths = np.diff(starts, append=len(keys))
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        return pa.record_batch(
            {
                "tally": group_id * self.ranges + range_ids.astype(np.int32),
                "asker": np.full(len(range_ids), asker, np.int64),
                "keys": pack(deltas, lengths),
                "counts": pack(_swap_0_and_1(counts), lengths),
            }
        )


def resolve_count_requests(
    requests_df: DataFrame, level: Level
) -> tuple[DataFrame, int, int]:
    """Return the responses to a level's requests, the corpus token count and vocabulary size."""
    if level.crowds == 1:
        by_reducer = requests_df.repartitionById(
            min(level.ranges, MAX_TASKS), "tally"
        ).groupBy("tally")
        with _shuffle_cleanup_enabled(requests_df.sparkSession):
            responses = stage_as_parquet(
                by_reducer.applyInArrow(
                    lambda requests: KeyCounts(requests).answers(), RESPONSE_SCHEMA
                )
            )
        return responses, *responses.agg(F.sum("tokens"), F.sum("kinds")).first()

    def forward_requests(requests: pa.Table) -> pa.Table:
        key_counts = KeyCounts(requests)
        reducer_id = requests["tally"][0].as_py()
        group_id = reducer_id // level.ranges // level.fan_out
        return pa.table(
            level.above().ask(reducer_id, group_id, key_counts.keys, key_counts.totals)
        )

    def relay_responses(requests: pa.Table, parent_responses: pa.Table) -> pa.Table:
        key_counts = KeyCounts(requests)
        key_counts.totals = decode_totals(parent_responses)
        return key_counts.answers()

    by_reducer = stage_as_parquet(requests_df).groupBy("tally")
    parent_responses_df, token_count, vocab_size = resolve_count_requests(
        by_reducer.applyInArrow(forward_requests, REQUEST_SCHEMA), level.above()
    )
    responses = by_reducer.cogroup(
        parent_responses_df.groupBy(col("asker").cast("int").alias("number"))
    )
    return (
        stage_as_parquet(responses.applyInArrow(relay_responses, RESPONSE_SCHEMA)),
        token_count,
        vocab_size,
    )


def decode_totals(responses: pa.Table) -> np.ndarray:
    """Decode the totals returned to one requester, in the order of its keys."""
    return _decode_counts(responses.sort_by("tally"))


class KeyCounts:
    """The distinct ``keys`` in a set of requests, and the ``totals`` of their counts."""

    def __init__(self, requests: pa.Table):
        requested_keys, self._lengths = _decode_keys(requests)
        self.keys, self._places = np.unique(requested_keys, return_inverse=True)
        self.totals = np.bincount(self._places, _decode_counts(requests))
        self._questions = requests

    def answers(self) -> pa.Table:
        """Build the responses. The first also holds the range's total and distinct token counts."""
        unigram_counts = self.totals[self.keys & UNIGRAM_BIT == UNIGRAM_BIT]
        is_first = np.arange(len(self._lengths)) == 0
        return pa.table(
            {
                "tally": self._questions["tally"],
                "asker": self._questions["asker"],
                "counts": pack(_swap_0_and_1(self.totals)[self._places], self._lengths),
                "tokens": is_first * np.int64(unigram_counts.sum()),
                "kinds": is_first * np.int64(np.count_nonzero(unigram_counts)),
            }
        )


def _decode_keys(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return all keys and the number of keys per request. Sums of deltas wrap around at 2 ** 64."""
    deltas, lengths = unpack(requests["keys"])
    starts = lengths_to_offsets(lengths)[:-1]
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    return np.cumsum(deltas, out=deltas), lengths


def _decode_counts(messages: pa.Table) -> np.ndarray:
    return _swap_0_and_1(unpack(messages["counts"])[0])


def _swap_0_and_1(counts: np.ndarray) -> np.ndarray:
    """Flip the lowest bit, since most n-grams occur once and 0 has the shortest encoding."""
    return counts.astype(np.uint64, copy=False) ^ 1


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    The requests are the job's largest dataset, and Spark would otherwise keep them for a while.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)

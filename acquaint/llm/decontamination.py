"""Benchmark decontamination: detect training documents that leak test items."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, concat_ws, expr, octet_length, size

from acquaint.llm.batches import Batches, lengths_to_offsets, map_batches, ranges
from acquaint.llm.bm25 import split_terms, compute_item_weights
from acquaint.llm.documents import (
    select_id_and_text,
    text_or_empty,
    exclude_doc_ids,
    extract_words,
)
from acquaint.llm.lookups import create_lookup_table
from acquaint.llm.wand import InvertedIndex
from acquaint.operators.frames import union_by_name
from acquaint.operators.ordered import with_running_totals
from acquaint.sources.workspace import stage_as_parquet

# Maximum amount of test item text to index and broadcast at a time.
MAX_INDEX_BYTES = 8 << 20
LEAK_SCORE_COLUMNS = {
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
}


@dataclass(frozen=True)
class LeakRule:
    """Thresholds that determine whether a document leaks a test item.

    A passage retrieves an item if its BM25 score is at least ``min_score`` times that of an exact
    copy of one of the item's segments. Passages are ``2 * segment_terms`` terms long and overlap by
    half, so a copied segment is always fully contained in one of them.

    Question and answer overlap are the fractions of their terms covered by n-grams of length
    ``run_terms`` that also occur near those passages. At least one overlap must reach
    ``min_overlap``, and at least ``min_terms`` terms must match in total (all terms, for a shorter
    item).
    """

    segment_terms: int = 32
    min_score: float = 0.5
    run_terms: int = 3
    min_overlap: float = 0.5
    min_terms: int = 8

    def __post_init__(self):
        if self.segment_terms < 1 or self.run_terms < 1 or not 0 < self.min_score <= 1:
            raise ValueError(
                "lengths must be positive, and min_score above 0 and at most 1"
            )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return one row per (document, test item) pair that is a leak according to ``rule``.

    ``items`` must have ``item_id``, ``question`` and ``answer``. The result has ``doc_id``,
    ``item_id``, the best passage's ``score``, ``question_overlap`` and ``answer_overlap``. Matching
    ignores case and punctuation.

    Every passage is queried against the index map-side, so document text is never shuffled. Items
    exceeding ``index_bytes`` are split across additional index shards. Each shard costs one scan of
    the documents, and sharding does not affect the result.

    Null or empty texts never match. A null or empty question or answer has a null overlap, and an
    item with neither never matches. Duplicate items are deduplicated, while duplicate documents each
    produce their own rows. Null IDs are preserved. If either input is empty, the result is empty.
    Other columns are ignored.
    """
    item_bytes = octet_length(concat_ws(" ", "question", "answer"))
    weighted_df = stage_as_parquet(
        compute_item_weights(items, rule.segment_terms).withColumn("bytes", item_bytes)
    )
    shard_col = expr(f"(running_total - bytes) div {index_bytes}").alias("part")
    sharded_df = stage_as_parquet(
        with_running_totals(weighted_df, ["item"], "bytes").select(
            *weighted_df.columns, shard_col
        )
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    column_types = {"doc_id": "bigint", "item_id": id_type, **LEAK_SCORE_COLUMNS}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())

    spark = docs.sparkSession
    leak_dfs = [create_lookup_table(spark, [], schema)]
    for (shard_id,) in sharded_df.select("part").distinct().collect():
        broadcast_items = spark.sparkContext.broadcast(
            sharded_df.filter(f"part = {shard_id}").toArrow()
        )
        search_shard = partial(_find_leaks_in_batches, broadcast_items, rule)
        leak_dfs.append(
            stage_as_parquet(
                map_batches(select_id_and_text(docs), search_shard, schema)
            )
        )
        broadcast_items.destroy()
    return union_by_name(leak_dfs)


def drop_leaks(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by ``find_leaks``, preserving all columns."""
    return exclude_doc_ids(docs, find_leaks(docs, items, rule))


def to_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question (first half) and an answer (second half)."""
    words = extract_words(text_or_empty(benchmark))
    midpoint = ceil(size(words) / 2).cast("int")
    return benchmark.select(
        "item_id",
        concat_ws(" ", F.slice(words, 1, midpoint)).alias("question"),
        concat_ws(" ", F.slice(words, midpoint + 1, midpoint)).alias("answer"),
    )


class LeakFinder:
    """Retrieves candidates from an inverted index of BM25-weighted items and verifies them."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self.items = items
        self.rule = rule
        postings = items["postings"].combine_chunks()
        segments, terms, weights = postings.flatten().flatten()
        encoded_terms = terms.dictionary_encode()
        self.vocabulary = encoded_terms.dictionary
        item_rows = np.repeat(
            np.arange(len(postings)), postings.value_lengths().to_numpy()
        )
        segment_keys, entry_ids = np.unique(
            item_rows << 32 | segments.to_numpy(), return_inverse=True
        )
        self.item_of_entry = segment_keys >> 32
        self.index = InvertedIndex(
            encoded_terms.indices.to_numpy(),
            entry_ids,
            weights.to_numpy(),
            rule.min_score,
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield (text row, item row, score, question overlap, answer overlap) for each leak."""
        terms, term_counts = split_terms(texts)
        offsets = lengths_to_offsets(term_counts)
        passages, text_rows, starts = self._passages(terms, term_counts)
        hits = defaultdict(list)
        for passage_id, entry_id, score in self.index.search(passages):
            hits[text_rows[passage_id], self.item_of_entry[entry_id]].append(
                (starts[passage_id], score)
            )
        for (text_row, item_row), pair_hits in hits.items():
            hit_starts, scores = zip(*pair_hits)
            if overlaps := self._verify(
                terms[offsets[text_row] : offsets[text_row + 1]], hit_starts, item_row
            ):
                yield text_row, item_row, round(max(scores), 9), *overlaps

    def _passages(
        self, terms: pa.Array, term_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the passages as rows of term IDs, with each one's text row and start offset."""
        stride = self.rule.segment_terms
        oov_id = self.index.n_terms
        block_counts = np.maximum(-(-term_counts // stride), 2)
        block_offsets = lengths_to_offsets(block_counts)
        blocks = np.full((block_offsets[-1], stride), oov_id, np.int32)
        term_ids = pc.index_in(terms, self.vocabulary).fill_null(oov_id).to_numpy()
        blocks.ravel()[ranges(block_offsets[:-1] * stride, term_counts)] = term_ids
        start_blocks = ranges(block_offsets[:-1], block_counts - 1)
        text_rows = np.repeat(np.arange(len(term_counts)), block_counts - 1)
        return (
            np.hstack([blocks[start_blocks], blocks[start_blocks + 1]]),
            text_rows,
            (start_blocks - block_offsets[text_rows]) * stride,
        )

    def _verify(
        self, terms: pa.Array, starts: tuple[int, ...], item_row: int
    ) -> list | None:
        """Return the question and answer overlaps near the passages, or None if not a leak."""
        fields = [self.items[name][item_row].as_py() for name in ("question", "answer")]
        item_length = sum(map(len, fields))
        context, end = [], 0
        for start in starts:
            if start - item_length > end:
                context.append(None)
            begin = max(start - item_length, end)
            end = start + 2 * self.rule.segment_terms + item_length
            context += terms[begin:end].to_pylist()
        match_counts = [
            _count_overlapping_terms(field, context, self.rule.run_terms)
            for field in fields
        ]
        overlaps = [
            count / len(field) if field else None
            for count, field in zip(match_counts, fields)
        ]
        meets_min_terms = sum(match_counts) >= min(self.rule.min_terms, item_length)
        meets_min_overlap = (
            max(overlap or 0 for overlap in overlaps) >= self.rule.min_overlap
        )
        return overlaps if meets_min_terms and meets_min_overlap else None


def _count_overlapping_terms(
    item_terms: list[str], context: list[str | None], ngram_size: int
) -> int:
    """Count the terms in ``item_terms`` covered by an n-gram that also occurs in ``context``."""
    n = min(ngram_size, len(item_terms))
    context_ngrams = set(zip(*(context[offset:] for offset in range(n))))
    item_ngrams = enumerate(zip(*(item_terms[offset:] for offset in range(n))))
    return len(
        {
            start + offset
            for start, ngram in item_ngrams
            if ngram in context_ngrams
            for offset in range(n)
        }
    )


def _find_leaks_in_batches(
    items: Broadcast, rule: LeakRule, batches: Batches
) -> Batches:
    finder = LeakFinder(items.value, rule)
    for batch in batches:
        if leaks := list(finder.leaks(batch["text"])):
            text_rows, item_rows, *metrics = map(list, zip(*leaks))
            id_columns = [
                batch["doc_id"].take(text_rows),
                finder.items["item_id"].take(item_rows),
            ]
            columns = id_columns + [
                pa.array(values, pa.float64()) for values in metrics
            ]
            yield from pa.table(
                columns, names=["doc_id", "item_id", *LEAK_SCORE_COLUMNS]
            ).to_batches()

"""Convert conversations to training examples with formatted text, token IDs and a loss mask."""

from collections.abc import Collection
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer, processors

from acquaint.llm.batches import Batches, map_batches
from acquaint.llm.chat_template import END, MARKS, Span, Turn, escape, render
from acquaint.llm.documents import text_or_empty
from acquaint.llm.offsets import OffsetEncoder, create_offset_encoder
from acquaint.llm.tokenizing import load_tokenizer
from acquaint.operators.frames import union_by_name
from acquaint.operators.ordered import with_running_totals
from acquaint.operators.salting import salted_join
from acquaint.sources.workspace import stage_as_parquet

MAX_TURNS = 2048
EXAMPLE_SCHEMA = (
    "conv_id bigint, part bigint, n_parts bigint,"
    " formatted string, input_ids array<int>, loss_mask array<boolean>"
)
BATCH_BYTES = 1 << 20


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    *,
    loss_roles: Collection[str] = ("assistant",),
    learn_end_mark: bool = True,
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Return ``conv_id``, ``formatted``, ``input_ids`` and ``loss_mask`` for each conversation.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text`` columns. Each conversation is
    rendered in full and tokenized once. The loss mask is true for tokens that overlap the text of a
    turn whose role is in ``loss_roles``. With ``learn_end_mark``, it also covers that turn's
    end-of-turn token, which teaches the model to stop.

    A conversation with more than ``max_turns`` rows is split into ``n_parts`` output rows, indexed
    by ``part`` from 0, so no task holds all of it in memory. Concatenating the parts gives the
    unsplit result.

    Null roles and texts become empty strings, and text is never truncated. Duplicate turns are
    kept. Turns are ordered by ``turn`` with nulls last, then by role and text. Rows with a null
    ``conv_id`` form a single conversation. Empty input yields no rows; extra columns are ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    for token in chat_tokenizer(definition).get_added_tokens_decoder().values():
        if token.special and escape(token.content) == token.content:
            raise ValueError(
                f"the template cannot escape the control token {token.content}"
            )
    turn_struct = struct(
        turns["turn"].isNull().alias("last"),
        turns["turn"],
        coalesce(turns["role"].cast("string"), lit("")).alias("role"),
        text_or_empty(turns).alias("text"),
    )
    # Wrap the ID in a struct to make the join key null-safe.
    join_key = struct(turns["conv_id"].cast("bigint").alias("conv_id"))
    conversations_df = (
        _split_into_parts(
            turns.select(join_key.alias("key"), turn_struct.alias("entry")), max_turns
        )
        .groupBy("key", "part", "n_parts")
        .agg(sort_array(collect_list("entry")).alias("turns"))
        .select("key.conv_id", "part", "n_parts", "turns")
    )
    broadcast_definition = turns.sparkSession.sparkContext.broadcast(definition)
    encode = partial(
        _encode_conversations,
        broadcast_definition,
        frozenset(loss_roles),
        len(END) if learn_end_mark else 0,
    )
    return map_batches(conversations_df, encode, EXAMPLE_SCHEMA, BATCH_BYTES)


@lru_cache(maxsize=1)
def chat_tokenizer(definition: str) -> Tokenizer:
    """Load the tokenizer with the template's special tokens and offsets that include whitespace."""
    tokenizer = load_tokenizer(definition)
    tokenizer.add_special_tokens(list(MARKS))
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


@lru_cache(maxsize=1)
def chat_encoder(definition: str) -> OffsetEncoder:
    """Return a cached encoder shared by all tasks in a Python worker."""
    return create_offset_encoder(chat_tokenizer(definition))


def overlap_mask(starts: np.ndarray, ends: np.ndarray, spans: list[Span]) -> np.ndarray:
    """Return a mask of tokens that overlap any span, using binary search on the sorted offsets."""
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        if start < end:
            mask[ends.searchsorted(start, "right") : starts.searchsorted(end)] = True
    return mask


def _split_into_parts(df: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` and ``n_parts``. Only conversations over ``max_turns`` need row numbering."""
    single_part_cols = {"part": lit(0).cast("bigint"), "n_parts": lit(1).cast("bigint")}
    oversized_df = stage_as_parquet(
        df.groupBy("key").count().filter(col("count") > max_turns)
    )
    if oversized_df.isEmpty():
        return df.withColumns(single_part_cols)
    offsets_df = with_running_totals(oversized_df, ["key"], "count").select(
        "key",
        (col("running_total") - col("count")).alias("before"),
        ceil(col("count") / max_turns).alias("n_parts"),
    )
    oversized_turns_df = df.join(oversized_df, "key", "left_semi").withColumn(
        "one", lit(1)
    )
    numbered_df = with_running_totals(
        oversized_turns_df, ["key", "entry"], "one"
    ).select("key", "entry", "position")
    part = expr(f"(position - before - 1) div {max_turns}").alias("part")
    split_df = salted_join(numbered_df, offsets_df, ["key"]).select(
        "key", "entry", part, "n_parts"
    )
    return union_by_name(
        [
            df.join(oversized_df, "key", "left_anti").withColumns(single_part_cols),
            split_df,
        ]
    )


def _encode_conversations(
    definition: Broadcast, roles: frozenset[str], tail: int, batches: Batches
) -> Batches:
    for batch in batches:
        encoder = chat_encoder(definition.value)
        texts, input_ids, loss_masks = [], [], []
        for entries in batch["turns"].to_pylist():
            turns = [Turn(entry["role"], entry["text"]) for entry in entries]
            text, spans = render(turns)
            tokens = encoder.encode(text)
            loss_spans = [
                (start, end + tail)
                for turn, (start, end) in zip(turns, spans)
                if turn.role in roles
            ]
            texts.append(text)
            input_ids.append(tokens.ids)
            loss_masks.append(overlap_mask(tokens.starts, tokens.ends, loss_spans))
        key_cols = {name: batch[name] for name in ("conv_id", "part", "n_parts")}
        yield pa.record_batch(
            {
                **key_cols,
                "formatted": texts,
                "input_ids": input_ids,
                "loss_mask": loss_masks,
            }
        )

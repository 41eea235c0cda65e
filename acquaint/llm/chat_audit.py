"""Decode formatted conversations so they can be validated against their source before training."""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from acquaint.llm.batches import Batches, map_batches
from acquaint.llm.chat import chat_encoder
from acquaint.llm.chat_template import parse, unescape
from acquaint.sources.workspace import stage_as_parquet

DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 binary,"
    " loss_chars bigint, loss_sha256 binary, formatted_chars bigint, n_tokens bigint"
)
PART_DIGEST_SCHEMA = (
    f"{DIGEST_SCHEMA}, part bigint, n_parts bigint, turns string, loss string"
)
COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens")


def audit_examples(examples_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Compute counts and digests per conversation using only ``format_conversations`` output.

    ``n_turns`` and ``turns_sha256`` come from parsing the formatted text; the digest covers each
    turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256`` describe
    the decoded, unescaped text of the tokens selected by the loss mask, or the empty string if
    there are none.

    Digests are staged as Parquet, so losing an executor doesn't trigger re-tokenization. Only
    multipart conversations are shuffled: SHA-256 must consume the parts in order, so they are
    streamed through a single task one batch at a time.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = examples_df.sparkSession.sparkContext.broadcast(definition)
    parts_df = stage_as_parquet(
        map_batches(
            examples_df,
            partial(_digest_parts, broadcast_definition),
            PART_DIGEST_SCHEMA,
        )
    )
    multipart_df = (
        parts_df.filter("n_parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    merged_df = map_batches(multipart_df, _merge_part_batches, DIGEST_SCHEMA)
    digests_df = (
        parts_df.filter("n_parts = 1").select(merged_df.columns).union(merged_df)
    )
    return digests_df.withColumns(
        {n: lower(F.hex(n)) for n in ("turns_sha256", "loss_sha256")}
    )


def _digest_parts(definition: Broadcast, batches: Batches) -> Batches:
    """Hash each part, keeping its text only when the digest must span multiple parts."""
    for batch in batches:
        encoder = chat_encoder(definition.value)
        rows = batch.select(["conv_id", "part", "n_parts", "formatted"]).to_pylist()
        for row, ids, mask in zip(rows, batch["input_ids"], batch["loss_mask"]):
            ids = ids.values.to_numpy()
            mask = mask.values.to_numpy(zero_copy_only=False)
            loss_runs = np.split(ids, np.flatnonzero(np.diff(mask, prepend=False)))[
                1::2
            ]
            turns = parse(formatted := row.pop("formatted"))
            texts = {
                "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
                "loss": "".join(unescape(encoder.decode(run)) for run in loss_runs),
            }
            row.update(
                zip(COUNT_COLUMNS, map(len, (turns, texts["loss"], formatted, ids)))
            )
            for name, text in texts.items():
                row[f"{name}_sha256"] = sha256(text.encode()).digest()
                row[name] = text if row["n_parts"] > 1 else ""
        yield _to_record_batch(rows, PART_DIGEST_SCHEMA)


def _merge_part_batches(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    merged_rows = (
        _merge_part_digests(parts) for _, parts in groupby(rows, itemgetter("conv_id"))
    )
    while chunk := list(islice(merged_rows, 10_000)):
        yield _to_record_batch(chunk, DIGEST_SCHEMA)


def _merge_part_digests(parts: Iterator[dict]) -> dict:
    merged = next(parts)
    hashers = {name: sha256(merged[name].encode()) for name in ("turns", "loss")}
    for part in parts:
        merged.update({name: merged[name] + part[name] for name in COUNT_COLUMNS})
        for name, hasher in hashers.items():
            hasher.update(part[name].encode())
            merged[f"{name}_sha256"] = hasher.digest()
    return merged


def _to_record_batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    arrow_types = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [
        (name, arrow_types[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))

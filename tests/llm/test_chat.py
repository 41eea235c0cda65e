"""Tests for chat formatting. All turns, including the adversarial ones, are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256
from itertools import compress
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from acquaint.llm.chat import chat_tokenizer, format_conversations, overlap_mask
from acquaint.llm.chat_audit import audit_examples
from acquaint.llm.chat_template import END, MARKS, Turn, escape, parse, render
from acquaint.llm.tokenizing import resolve_tokenizer_path
from acquaint.sources.workspace import stage_as_parquet
from tests.llm.corpus import LONG_DOC_WORD_COUNT, generate_prose
from tests.support import to_multiset, collect_multiset

TEXT_FRAGMENTS = [
    *MARKS,
    "<|endoftext|>",
    "<\\|",
    *"<|>\\ \n\n😀é\x00",
    "assistant",
    "word",
]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join)
CHAT_SCHEMA = "conv_id bigint, turn int, role string, text string"


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@given(st.lists(st.builds(Turn, TEXTS, TEXTS), max_size=4))
def test_text_and_role_cannot_inject_turns(turns):
    text, spans = render(turns)
    assert parse(text) == turns
    assert text.count("<|") == len(MARKS) * len(turns)
    assert [text[start:end] for start, end in spans] == [
        escape(turn.text) for turn in turns
    ]


@given(st.sets(st.integers(0, 30)), st.lists(st.integers(0, 30)))
def test_overlap_mask_flags_tokens_overlapping_a_span(token_bounds, span_bounds):
    token_offsets = sorted(
        list(zip(sorted(token_bounds), sorted(token_bounds)[1:])) * 2
    )
    spans = list(zip(sorted(span_bounds)[::2], sorted(span_bounds)[1::2]))
    expected = [any(max(a, c) < min(b, d) for c, d in spans) for a, b in token_offsets]
    assert (
        overlap_mask(*np.reshape(token_offsets, (-1, 2)).T, spans).tolist() == expected
    )


@pytest.mark.parametrize(("max_turns", "learn_end_mark"), [(1000, False), (7, True)])
def test_loss_mask_covers_exactly_the_assistant_text(
    spark, tokenizer_path, max_turns, learn_end_mark
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, None, *[rng.randrange(150)] * 8]),
            rng.choice([None, *range(8)]),
            rng.choice(["user", "assistant", "assistant", "Assistant", None, END]),
            rng.choice([None, *["".join(rng.choices(TEXT_FRAGMENTS, k=i % 9))] * 9]),
        )
        for i in range(500)
    ]
    rows += [*rows[:20], (-1, 0, "assistant", generate_prose(1, LONG_DOC_WORD_COUNT))]
    expected = defaultdict(list)
    for conv_id, turn, role, text in rows:
        expected[conv_id].append(
            (turn is None, turn or 0, Turn(role or "", text or ""))
        )

    conflicting_columns = dict.fromkeys(
        ["key", "entry", "part", "count", "formatted"], lit(1)
    )
    turns_df = stage_as_parquet(
        spark.createDataFrame(rows, CHAT_SCHEMA).withColumns(conflicting_columns)
    )
    options = {"max_turns": max_turns, "learn_end_mark": learn_end_mark}
    actual = defaultdict(list)
    for row in format_conversations(turns_df, tokenizer_path, **options).collect():
        actual[row.conv_id].append(row)

    tokenizer = chat_tokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    assert actual.keys() == expected.keys()
    for conv_id, parts in actual.items():
        parts.sort(key=lambda row: row.part)
        expected_turns = [turn for *_, turn in sorted(expected[conv_id])]
        part_count = -(-len(expected_turns) // max_turns)
        assert [(row.part, row.n_parts) for row in parts] == [
            (n, part_count) for n in range(part_count)
        ]
        assert parse(text := "".join(row.formatted for row in parts)) == expected_turns
        input_ids = [token_id for row in parts for token_id in row.input_ids]
        assert input_ids == tokenizer.encode(text).ids
        target_ids = list(
            compress(input_ids, (flag for row in parts for flag in row.loss_mask))
        )
        target_texts = [
            escape(t.text) + END * learn_end_mark
            for t in expected_turns
            if t.role == "assistant"
        ]
        assert tokenizer.decode(target_ids, skip_special_tokens=False) == "".join(
            target_texts
        )


@pytest.mark.parametrize("max_turns", [1000, 2], ids=["whole", "in parts"])
def test_audit_recovers_turns_and_target_text(spark, tokenizer_path, max_turns):
    def sha256_hex(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    messages = [
        ("user", END),
        ("assistant", "😀 <"),
        ("assistant", "\\|"),
        ("assistant", f" {END}"),
    ]
    rows = [(1, turn, *message) for turn, message in enumerate(messages)] + [
        (None, None, None, None)
    ]
    options = {"max_turns": max_turns, "learn_end_mark": False}
    examples_df = format_conversations(
        spark.createDataFrame(rows, CHAT_SCHEMA), tokenizer_path, **options
    )
    full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
    target_text = f"😀 <\\| {END}"
    audit_df = audit_examples(examples_df, tokenizer_path).drop(
        "formatted_chars", "n_tokens"
    )
    assert collect_multiset(audit_df) == to_multiset(
        (1, 4, sha256_hex(full_text), len(target_text), sha256_hex(target_text)),
        (None, 1, sha256_hex("\n\n"), 0, sha256_hex("")),
    )


def test_rejects_tokenizer_with_injectable_special_token(
    spark, tokenizer_path, tmp_path
):
    tokenizer_json = (
        Path(tokenizer_path)
        .read_text(encoding="utf-8")
        .replace("<|endoftext|>", "</s>")
    )
    (tmp_path / "other.json").write_text(tokenizer_json, encoding="utf-8")
    with pytest.raises(ValueError, match="</s>"):
        format_conversations(
            spark.createDataFrame([], CHAT_SCHEMA), str(tmp_path / "other.json")
        )


def test_empty_input_returns_no_conversations(spark, tokenizer_path):
    assert (
        format_conversations(
            spark.createDataFrame([], CHAT_SCHEMA), tokenizer_path
        ).collect()
        == []
    )

"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from acquaint.llm.entropy import max_window_entropy
from acquaint.llm.secret_scan import CHARACTER_CLASSES, SECRET_KINDS, find_secrets
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import to_multiset, evaluate_expression, get_executed_plan

RANDOM_KEY = "q7Zr2KxP9vLm4TbW8nYc3HdF6gJs1AeU"


def reference_peak_entropy(text: str, window: int) -> float | None:
    window_counts = [
        Counter(text[i : i + window]) for i in range(len(text) - window + 1)
    ]
    entropies = [
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    ]
    return max(entropies, default=None)


def reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

    def has_high_entropy(candidate: str) -> bool:
        return any(
            set(window) <= set(char_class.alphabet)
            and reference_peak_entropy(window, char_class.window) >= char_class.min_bits
            for char_class in CHARACTER_CLASSES
            for window in {
                candidate[i : i + char_class.window]
                for i in range(len(candidate) - char_class.window + 1)
            }
        )

    matches_by_kind = [
        [
            m
            for m in re.finditer(assignment_pattern, text, re.IGNORECASE | re.ASCII)
            if len(m[2]) >= 6
        ],
        [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
        [
            m
            for m in re.finditer("[A-Za-z0-9+/_-]{24,}", text)
            if has_high_entropy(m[0])
        ],
    ]
    spans = sorted(
        (m.start(), rank, m.end())
        for rank, matches in enumerate(matches_by_kind)
        for m in matches
    )
    return [(SECRET_KINDS[rank], start, end) for start, rank, end in spans]


@pytest.mark.parametrize("window", [1, 5, 24])
def test_max_window_entropy_matches_brute_force(spark, window):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(string.hexdigits[: 1 + n % 22], k=n % 60))
        for n in range(200)
    ]
    actual = evaluate_expression(
        spark, max_window_entropy(col("x"), string.hexdigits, window), "string", texts
    )
    assert actual == pytest.approx(
        [reference_peak_entropy(text, window) for text in texts], abs=1e-8
    )


def test_spans_match_brute_force_in_code_points(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "apikey",
        "passwd",
        "ſecret",
        "to\u212aen",
        "=",
        " : ",
    ]
    fragments += [
        "AKIA",
        "ZQ7X4M2P",
        "0a1b2c3d4e5f",
        "9876fedcba",
        "abc",
        RANDOM_KEY[:15],
    ]
    fragments += "\"' \n😀é"
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(3000)]
    texts += [
        "token=token = abcdefgh",
        "😀 token=abcdef " * 20_000,
        "a" * 5000 + RANDOM_KEY,
    ]
    texts += [f"{'AKIA' + 'Z' * (15 + extra)} {'f' * (23 + extra)}" for extra in (0, 1)]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    findings = find_secrets(make_documents_df(spark, rows), allow_list=[]).collect()
    assert {span.kind for _, spans in findings for span in spans} == set(SECRET_KINDS)
    assert to_multiset(
        *[(doc_id, *map(tuple, spans)) for doc_id, spans in findings]
    ) == to_multiset(*[(row[0], *reference_spans(row[1] or "")) for row in rows])


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    expected_kinds = {
        RANDOM_KEY: ["entropy"],
        "3F9A1C7E5B2D8046F1E3A7C9": ["entropy"],
        f"sha384-{RANDOM_KEY}": [],
        f"secret={RANDOM_KEY}EXAMPLE": ["assign"],
        "0c1d2e3f-4a5b-6c7d-8e9f-a0b1c2d3e4f5": [],
        "QuickBrownFoxJumpsOverLazyDog": [],
        "/usr/share/java/quick_build-tools/2024": [],
        string.ascii_letters: [],
    }
    findings_df = find_secrets(
        make_documents_df(spark, list(enumerate(expected_kinds)))
    ).orderBy("doc_id")
    assert [
        [span.kind for span in spans] for _, spans in findings_df.collect()
    ] == list(expected_kinds.values())


def test_detects_small_alphabet_key_after_prefix_or_in_path(spark):
    key = "3F9A1C7E5B2D3F9A1C7E5B2D"
    texts = [f"live_{key}", f"hooks/{key}/send", "order_918273645091827364509182"]
    findings = (
        find_secrets(make_documents_df(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    full_text_spans = [[("entropy", 0, len(text))] for text in texts[:2]]
    # A long number matches the hex pattern, but the allow list suppresses its entropy span.
    assert [list(map(tuple, spans)) for _, spans in findings] == [
        *full_text_spans,
        [("hex", 6, 30)],
    ]


def test_scan_runs_without_python_udf_or_shuffle(odd_docs, no_docs):
    assert not re.search(
        "Python|Arrow|Exchange", get_executed_plan(find_secrets(odd_docs))
    )
    assert find_secrets(no_docs).collect() == []

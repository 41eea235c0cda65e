"""Detect credentials in text by regex patterns and entropy, using only built-in Spark functions."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from acquaint.functions.arrays import eval_once, prefix_sums
from acquaint.llm.documents import select_id_and_text
from acquaint.llm.entropy import max_window_entropy

# Known patterns: a value assigned to a sensitive name, a cloud access key id, a long hex string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
LONG_HEX_PATTERN = "[0-9a-f]{24,}"
PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "entropy")


@dataclass(frozen=True)
class CharacterClass:
    """A string over ``alphabet`` is high-entropy if any ``window`` of it reaches ``min_bits``."""

    alphabet: str
    window: int
    min_bits: float


# Hex, base32 and base64, narrowest first. Each threshold is about two standard deviations below
# the entropy of one random window over that alphabet.
CHARACTER_CLASSES = (
    CharacterClass(string.hexdigits, window=24, min_bits=3.1),
    CharacterClass(string.ascii_uppercase + string.digits, window=24, min_bits=3.6),
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-", window=24, min_bits=4.0
    ),
)

# High-entropy strings that are known false positives.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",  # UUIDs
    r"^\d+$",  # numbers
    r"^sha(1|256|384|512)-",  # checksums of web resources and packages
    r"(?i)example|placeholder|dummy|changeme",  # placeholders in documentation
    r"(?i)abcdefghij|0123456789",  # sequential letters or digits
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?=[_/-]|$)|[_/-]\d*+)++$",  # words, identifiers and paths
)


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: structs of ``kind``, ``start``, ``end``.

    Offsets are zero-based code points, and ends are exclusive. Spans are sorted by start, then in
    ``SECRET_KINDS`` order; spans of different kinds may overlap. Matches of ``PATTERN_KINDS`` are
    always reported. An ``entropy`` span is a maximal run of characters from ``char_classes`` that
    contains a single-class run reaching that class's entropy threshold, so a key is still detected
    behind a prefix or inside a path. Either run is ignored if it matches an ``allow_list`` pattern.

    Null or empty text has no spans, and text is never truncated. Duplicate rows and null ``doc_id``
    values are preserved. Empty input returns no rows, and other columns are ignored. No shuffle is
    required.
    """
    text = col("text")

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def to_ranked_spans(matches: Column, rank: int) -> Column:
        return transform(
            matches,
            lambda m: struct(
                m["start"].alias("start"),
                lit(rank).alias("rank"),
                m["end"].alias("end"),
            ),
        )

    def label_span(span: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    matches_by_kind = [
        F.filter(
            find_matches_with_offsets(text, ASSIGNMENT_PATTERN), has_min_value_length
        ),
        find_matches_with_offsets(text, ACCESS_KEY_PATTERN),
        find_matches_with_offsets(text, LONG_HEX_PATTERN),
    ]
    if char_classes:
        matches_by_kind.append(_find_high_entropy_runs(text, char_classes, allow_list))
    spans = sort_array(
        concat(
            *[
                to_ranked_spans(matches, rank)
                for rank, matches in enumerate(matches_by_kind)
            ]
        )
    )
    return select_id_and_text(docs).select(
        "doc_id", transform(spans, label_span).alias("spans")
    )


def find_matches_with_offsets(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as structs of ``text``, ``start`` and ``end``.

    Spark does not report match offsets, so they are computed as prefix sums of the lengths of the
    matches and the gaps between them. The pattern must not match the empty string.
    """

    def with_span(match: Column, end: Column) -> Column:
        start = end - length(match)
        return struct(match.alias("text"), start.alias("start"), end.alias("end"))

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        spans = zip_with(matches, prefix_sums(end_deltas), with_span)
        return when(size(matches) > 0, spans).otherwise(array())

    return eval_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _find_high_entropy_runs(
    text: Column, char_classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    def apply_allow_list(run: Column, is_flagged: Column) -> Column:
        is_allowed = run.rlike(
            "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"
        )
        return when(is_allowed, False).otherwise(is_flagged)

    def has_high_entropy_run(candidate: Column, char_class: CharacterClass) -> Column:
        def is_high_entropy(run: Column) -> Column:
            entropy = max_window_entropy(run, char_class.alphabet, char_class.window)
            return apply_allow_list(run, entropy >= char_class.min_bits)

        runs = regexp_extract_all(
            candidate,
            lit(_build_run_pattern(char_class.alphabet, char_class.window)),
            0,
        )
        return exists(runs, is_high_entropy)

    def is_secret(candidate: Column) -> Column:
        class_checks = [
            has_high_entropy_run(candidate["text"], char_class)
            for char_class in char_classes
        ]
        return apply_allow_list(candidate["text"], reduce(or_, class_checks))

    alphabet = "".join(char_class.alphabet for char_class in char_classes)
    min_length = min(char_class.window for char_class in char_classes)
    return F.filter(
        find_matches_with_offsets(text, _build_run_pattern(alphabet, min_length)),
        is_secret,
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}+"

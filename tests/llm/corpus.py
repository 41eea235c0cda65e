"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

LONG_DOC_WORD_COUNT = 60_000
# Column names the operators use internally, plus one that SQL would parse as a nested field.
CONFLICTING_COLUMNS = [
    "fingerprint",
    "row",
    "size",
    "copies",
    "id",
    "unwanted_id",
    "uri",
    "index",
    "blocks",
]
CONFLICTING_COLUMNS += [
    "shard",
    "spans",
    "measures",
    "verdict",
    "held_out",
    "key",
    "col",
    "_metadata",
    "a.b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_prose(seed, word_count: int) -> str:
    """Generate deterministic text from a few frequent stop words and many rare synthetic words."""
    rng = random.Random(seed)
    syllables = [
        "an",
        "ble",
        "co",
        "dé",
        "er",
        "fi",
        "gu",
        "ho",
        "ist",
        "ja",
        "ße",
        "tion",
    ]

    def random_word() -> str:
        rare_word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return rng.choice(
            [rare_word, rare_word, rng.choice(["the", "of", "and", "a", "in", "To"])]
        )

    return "".join(
        random_word() + rng.choice([*"      ", ", ", ".\n"]) for _ in range(word_count)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return ``(doc_id, text, source)`` rows with nulls, boundary values, ties and duplicates."""
    duplicate_row = (7, generate_prose("repeated", 40), "a")
    return [
        (1, None, "a"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", ""),
        (4, "One", "é"),
        (
            5,
            "\nÉCOLE\u00a0École\x1cx\x85y 😀 e\u0301 İ K\x00 <|endoftext|> it's 'S.\r\n",
            "b",
        ),
        (6, generate_prose("long", LONG_DOC_WORD_COUNT), "b"),
        duplicate_row,
        duplicate_row,
        (8, generate_prose("tie", 30), "a"),
        (8, generate_prose("other tie", 30), "a"),
        (9, "x" * 200_000, "Z"),
        (None, generate_prose("no id", 25), None),
        (-(2**63), generate_prose("lowest", 20), "😀"),
        (2**63 - 1, generate_prose("highest", 20), "\uffff"),
    ]


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, plus ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, "a")[:3] + tuple(CONFLICTING_COLUMNS) for row in rows]
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    df = spark.createDataFrame(
        padded_rows, f"doc_id bigint, text string, source string, {extra_columns_ddl}"
    )
    return df.coalesce(3)

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, raise_error, repeat, sha2, size

from acquaint.llm.cascade import (
    Rule,
    RuleProfile,
    rank_by_rejections_per_cost,
    first_rejection,
    plan_cascade,
)
from acquaint.llm.quality import RULES, assess_quality, drop_low_quality
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import (
    to_multiset,
    evaluate_expression,
    get_executed_plan,
    collect_multiset,
)

WORDS = split_words(generate_prose("junk", 100))
# Synthetic low-quality texts, keyed by the first rule that rejects each one.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:9]),
    "repeated_words": " ".join(WORDS + WORDS[:20]),
    "symbols": " | ".join(WORDS),
    "repeated_lines": "\nmenu\nmenu\n".join(
        " ".join(WORDS[n : n + 20]) for n in range(0, 99, 20)
    ),
    "word_length": " ".join(f"{word}abcde" * 5 for word in WORDS),
    "few_letters": " ".join(f"{word} {n}1 {n}2" for n, word in enumerate(WORDS)),
    "capitals": " ".join(WORDS).upper(),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
}


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_words = len(
        {i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(5)}
    )
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated_words,
        failed,
    )


def test_metrics_match_brute_force_and_filter_matches_assessment(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "cd ", "😀 ", "ef\n", "\n", "\r\n", " \n", "#", "&> "]
    texts = ["".join(rng.choices(fragments[: 2 + n % 9], k=n % 80)) for n in range(500)]
    texts += [" ".join(WORDS[:count] + WORDS[:5]) for count in (44, 45)] + list(
        LOW_QUALITY_TEXTS.values()
    )
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    assessed_df = assess_quality(docs := make_documents_df(spark, rows))
    assert collect_multiset(assessed_df.drop("kept")) == to_multiset(
        *[(r[0], *reference_metrics(r[1])) for r in rows]
    )
    assert collect_multiset(assessed_df.filter("kept"), "doc_id") == collect_multiset(
        drop_low_quality(docs), "doc_id"
    )


def test_each_rule_rejects_its_example_and_clean_prose_passes(spark):
    clean_texts = [generate_prose(i, 10 + i) for i in range(200)]
    clean_texts.append(
        "The price of A&B rose by 5% to $20 in 2024, said ann@example.org (#3)."
    )
    actual = evaluate_expression(
        spark,
        first_rejection(col("x"), RULES),
        "string",
        [*LOW_QUALITY_TEXTS.values(), *clean_texts],
    )
    assert actual == [*LOW_QUALITY_TEXTS, *[None] * len(clean_texts)]


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = Rule("trap", lambda text, words: raise_error(text).isNull())
    assert evaluate_expression(
        spark, first_rejection(col("x"), [RULES[0], raising_rule]), "string", ["a"]
    ) == ["too_short"]
    with pytest.raises(Exception, match="sprung"):
        evaluate_expression(
            spark,
            first_rejection(col("x"), [raising_rule, RULES[0]]),
            "string",
            ["sprung"],
        )


def test_ranking_ignores_rows_rejected_by_earlier_rules():
    costs = {"idle": 1, "slow": 1000, "twin": 11, "best": 10, "other": 20}
    outcomes = {("best", "twin"): 50, ("other",): 10, ("slow",): 90, (): 100}
    profile = RuleProfile(
        costs,
        Counter({frozenset(names): row_count for names, row_count in outcomes.items()}),
    )
    assert rank_by_rejections_per_cost(profile) == [
        "best",
        "other",
        "slow",
        "idle",
        "twin",
    ]


def test_plan_cascade_puts_cheap_selective_rule_first(spark):
    rules = [
        Rule("useless", lambda text, words: size(words) < 0),
        Rule("costly", lambda text, words: sha2(repeat(text, 20_000), 512) < "8"),
        Rule("cheap", lambda text, words: size(words) % 2 == 0),
    ]
    docs = make_documents_df(
        spark, [(i, generate_prose(i, 10 + i % 2)) for i in range(2000)]
    )
    assert plan_cascade(docs, rules, sample_rows=200) == rules[::-1]


def test_filter_preserves_columns_without_python_udf_or_shuffle(odd_docs):
    filtered_df = drop_low_quality(odd_docs)
    is_short = col("doc_id").isin(1, 2, 3, 4, 5, 9).eqNullSafe(True)
    assert collect_multiset(filtered_df) == collect_multiset(odd_docs.filter(~is_short))
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(filtered_df))


def test_empty_table_returns_no_rows(no_docs):
    assert (
        drop_low_quality(no_docs).collect() == assess_quality(no_docs).collect() == []
    )

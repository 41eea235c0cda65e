"""Cost-based ordering of rejection rules to minimize evaluation time per document."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    expr,
    java_method,
    lit,
    struct,
    when,
)

from acquaint.functions.arrays import eval_once
from acquaint.llm.documents import text_or_empty, extract_words

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named rejection predicate.

    ``rejects`` takes a text and its words, both non-null. A null result counts as a pass.
    """

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleProfile:
    """Each rule's runtime on a sample, and row counts for each combination of rejecting rules."""

    nanoseconds: dict[str, int]
    outcomes: Counter[frozenset[str]]


def plan_cascade(
    docs_df: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Order the rules by profiling them on a random sample of about ``sample_rows`` documents.

    The sample only affects the evaluation order, which never changes which documents pass.
    """
    rules_by_name = {rule.name: rule for rule in rules}
    if len(rules_by_name) < len(rules):
        raise ValueError("rules must have different names")
    if len(rules) < 2:
        return list(rules)
    ranked_names = rank_by_rejections_per_cost(
        profile_rules(docs_df, rules, sample_rows)
    )
    logger.info("rules run in the order %s", ", ".join(ranked_names))
    return [rules_by_name[name] for name in ranked_names]


def first_rejection(
    text: Column, rules: Sequence[Rule], words: Column | None = None
) -> Column:
    """Return the name of the first rule to reject the text, or null. Later rules are skipped."""
    if words is None:
        return eval_once(
            extract_words(text),
            lambda text_words: first_rejection(text, rules, text_words),
        )
    rejections = [when(rule.rejects(text, words), rule.name) for rule in rules]
    return coalesce(*rejections, lit(None).cast("string"))


def profile_rules(
    docs_df: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS
) -> RuleProfile:
    """Evaluate every rule on a sample in a single job, timing each with ``System.nanoTime``."""
    fraction = min(1.0, sample_rows / max(docs_df.count(), 1))
    sample_df = docs_df.select(text_or_empty(docs_df).alias("text")).sample(
        fraction, seed=0
    )
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")

    def time_rule(rule: Rule, words: Column) -> Column:
        rejection = when(rule.rejects(sample_df["text"], words), rule.name)
        return struct(
            nano_time.alias("began"),
            rejection.alias("rejection"),
            nano_time.alias("ended"),
        )

    runs = eval_once(
        extract_words(sample_df["text"]),
        lambda words: array([time_rule(r, words) for r in rules]),
    )
    duration_cols = [
        expr(f"sum(runs[{i}].ended - runs[{i}].began)") for i in range(len(rules))
    ]
    outcome_stats = (
        sample_df.select(runs.alias("runs"))
        .groupBy(array_compact("runs.rejection"))
        .agg(count("*"), array(duration_cols))
        .collect()
    )
    return RuleProfile(
        {
            r.name: sum(durations[i] for _, _, durations in outcome_stats)
            for i, r in enumerate(rules)
        },
        Counter({frozenset(names): row_count for names, row_count, _ in outcome_stats}),
    )


def rank_by_rejections_per_cost(profile: RuleProfile) -> list[str]:
    """Greedily rank rules by the number of remaining rows they reject per unit of runtime.

    Rows already rejected by an earlier rule don't count toward later rules. Ties go to the cheaper
    rule.
    """
    costs, remaining, order = dict(profile.nanoseconds), dict(profile.outcomes), []

    def score_rule(name: str) -> tuple[float, int]:
        rejected_count = sum(
            row_count for names, row_count in remaining.items() if name in names
        )
        return rejected_count / max(costs[name], 1), -costs[name]

    while costs:
        order.append(best := max(costs, key=score_rule))
        del costs[best]
        remaining = {
            names: row_count
            for names, row_count in remaining.items()
            if best not in names
        }
    return order

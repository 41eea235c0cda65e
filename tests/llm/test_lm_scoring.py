import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod, spark_partition_id

from acquaint.llm import tallies
from acquaint.llm.automaton import BackoffAutomaton, Smoothing
from acquaint.llm.lm_scoring import score_texts
from acquaint.llm.ngrams import ROOT, NGramTrie
from tests.llm.corpus import (
    make_documents_df,
    lower_ascii,
    make_edge_case_rows,
    generate_prose,
    split_words,
)
from tests.support import to_multiset, collect_multiset

START, END = object(), object()


def reference_scores(rows: list[tuple], order: int) -> list[tuple]:
    """Compute expected scores from the model's formula, using raw n-gram counts and no automaton."""

    def iter_ngrams(text):
        tokens = [START, *split_words(lower_ascii(text)), END]
        for end in range(2, len(tokens) + 1):
            yield [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]

    train_texts = [text for _, text, held_out in rows if not held_out]
    counts = Counter(
        ngram
        for text in train_texts
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    context_counts = Counter()
    for ngram, count in counts.items():
        context_counts[ngram[:-1]] += count
    vocab_size = sum(len(ngram) == 1 for ngram in counts)
    results = []
    for doc_id, text, held_out in rows:
        in_vocab = []
        unigram_log_probs = []
        ngram_log_probs = []
        for unigram, *higher_order_ngrams in iter_ngrams(text):
            in_vocab.append(counts[unigram] > 0)
            probability = (counts[unigram] + 0.5) / (
                context_counts[()] + 0.5 * (vocab_size + 1)
            )
            unigram_log_probs.append(math.log10(probability))
            for ngram in higher_order_ngrams:
                if context_count := context_counts[ngram[:-1]]:
                    backoff_mass = 2 * context_count**0.85
                    probability = (counts[ngram] + backoff_mass * probability) / (
                        context_count + backoff_mass
                    )
            ngram_log_probs.append(math.log10(probability))
        results.append(
            (
                doc_id,
                held_out,
                len(in_vocab),
                sum(in_vocab),
                context_counts[()],
                sum(unigram_log_probs),
                sum(ngram_log_probs),
            )
        )
    return results


@pytest.mark.parametrize(
    ("order", "shape"),
    [
        (1, {}),
        (3, {"batch_bytes": 20_000}),
        (4, {"batch_bytes": 50_000, "max_fan_out": 3}),
    ],
    ids=["one tally", "many tallies", "three levels of tallies"],
)
@pytest.mark.usefixtures("many_partitions")
def test_scores_match_reference_regardless_of_batching(
    spark, monkeypatch, order, shape
):
    monkeypatch.setattr(tallies, "MAX_TASKS", 5)
    rows = make_edge_case_rows() + [
        (100 + n, generate_prose(n % 150, n)) for n in range(200)
    ]
    held_out = pmod("doc_id", lit(4)) == 1
    scores_df = score_texts(
        make_documents_df(spark, rows), held_out, order=order, **shape
    )
    flagged_rows = [(row[0], row[1], (row[0] or 0) % 4 == 1) for row in rows]
    assert collect_multiset(scores_df) == to_multiset(
        *reference_scores(flagged_rows, order)
    )


def test_each_batch_is_scored_in_its_own_partition(spark):
    texts_df = spark.range(0, 20, 1, 4).select(
        col("id").alias("doc_id"), lit("a b").alias("text")
    )
    scores_df = score_texts(texts_df, lit(False), batch_bytes=16)
    assert (
        sorted(collect_multiset(scores_df.select(spark_partition_id())).values())
        == [1] * 20
    )


def test_transition_probabilities_sum_to_one_for_every_state():
    texts = pa.array([generate_prose(seed, 30) for seed in range(20)] + ["unseen"])
    trie = NGramTrie(texts, np.arange(21) < 20, order=3)
    unigram_counts = trie.counts[trie.levels[0]]
    automaton = BackoffAutomaton(
        trie, trie.counts, unigram_counts.sum(), len(unigram_counts) - 1, Smoothing()
    )
    tokens = np.arange(1, trie.end + 1)
    has_continuation = (trie.counts > 0) & (trie.label != trie.end)
    for state in [
        ROOT,
        trie.end,
        *np.flatnonzero(has_continuation[: trie.levels[-1].start]),
    ]:
        _, log_probs = automaton.step(np.full(len(tokens), state), tokens)
        assert (10**log_probs).sum() == pytest.approx(1)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(1)
    transitions = {word: rng.sample(range(200), 4) for word in range(200)}

    def sample_markov_chain() -> list[str]:
        word = 0
        return [f"w{(word := rng.choice(transitions[word]))}" for _ in range(100)]

    fluent = sample_markov_chain()
    rows = [(-1, " ".join(fluent)), (-2, " ".join(rng.sample(fluent, 100)))]
    rows += [(doc_id, " ".join(sample_markov_chain())) for doc_id in range(300)]
    scores_df = score_texts(make_documents_df(spark, rows), col("doc_id") < 0).filter(
        "held_out"
    )
    shuffled, fluent = sorted(scores_df.collect())
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < fluent.base_score < 2 * fluent.score


def test_empty_training_set_yields_zero_counts_and_scores(odd_docs, no_docs):
    scores_df = score_texts(odd_docs, lit(True))
    assert set(
        collect_multiset(scores_df, "n_known", "train_tokens", "base_score", "score")
    ) == {(0, 0, 0, 0)}
    assert score_texts(no_docs, lit(False)).collect() == []

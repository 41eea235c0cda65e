"""Rules that tell prose from junk, in built-in functions alone and without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from acquaint.functions.arrays import array_sum, eval_once
from acquaint.llm.cascade import SAMPLE_ROWS, Rule, first_rejection, plan_cascade
from acquaint.llm.documents import (
    WORD_PATTERN,
    select_id_and_text,
    text_or_empty,
    extract_words,
)

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"


def count_word_chars(words: Column) -> Column:
    return length(concat_ws("", words))


def count_symbols(text: Column) -> Column:
    return regexp_count(text, lit(SYMBOL_PATTERN))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word are equal to an earlier line."""
    return eval_once(_non_blank_lines(text), _count_duplicates)


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of five that the text has twice or more.

    Hashes show which windows may be repeats, and in most texts that is none. Only those are spelt
    out and compared.
    """

    def spelt_out(start: Column) -> Column:
        return _window_struct(
            concat_ws(" ", *[words[start + n] for n in range(WINDOW_WORDS)]), start
        )

    def covered(starts: Column) -> Column:
        def until_next(start: Column, at: Column) -> Column:
            return least(get(starts, at + 1) - start, lit(WINDOW_WORDS))

        return array_sum(transform(starts, until_next))

    def count(hashes: Column) -> Column:
        suspects = _find_duplicate_window_starts(transform(hashes, _window_struct))
        starts = sort_array(
            _find_duplicate_window_starts(transform(suspects, spelt_out))
        )
        return when(
            _count_duplicates(hashes) > 0, eval_once(starts, covered)
        ).otherwise(0)

    return eval_once(_window_hashes(words, WINDOW_WORDS), count)


def _window_struct(content: Column, start: Column) -> Column:
    return struct(content.alias("content"), start.alias("start"))


def _window_hashes(words: Column, width: int) -> Column:
    """A hash of every ``width`` words in a row, from those of two windows half as wide."""
    if width == 1:
        return words
    half = (width + 1) // 2

    def in_pairs(halves: Column) -> Column:
        count = greatest(size(halves) - (width - half), lit(0))
        left = F.slice(halves, 1, count)
        right = F.slice(halves, 1 + width - half, count)
        return zip_with(left, right, lambda first, second: xxhash64(first, second))

    return eval_once(_window_hashes(words, half), in_pairs)


def _find_duplicate_window_starts(windows: Column) -> Column:
    """The starts of the windows whose content another one has too."""

    def among_neighbours(ordered: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            before, after = (get(ordered, at + step)["content"] for step in (-1, 1))
            return (window["content"] == before) | (window["content"] == after)

        return F.filter(ordered, has_twin)["start"]

    return eval_once(sort_array(windows), among_neighbours)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _is_too_repetitive(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words.cast("bigint")


def _has_too_many_symbols(text: Column, words: Column) -> Column:
    """Over one symbol in ten words, and more than the few that a price or an address brings."""
    return count_symbols(text) > greatest(size(words) / 10, lit(4))


def _has_mostly_repeated_lines(text: Column, words: Column) -> Column:
    return eval_once(
        _non_blank_lines(text), lambda lines: _count_duplicates(lines) > size(lines) / 2
    )


def _has_abnormal_word_length(text: Column, words: Column) -> Column:
    return eval_once(
        try_divide(count_word_chars(words), size(words)),
        lambda mean: ~mean.between(2, 20),
    )


def _is_mostly_non_alphabetic(text: Column, words: Column) -> Column:
    return size(F.filter(words, lambda word: word.rlike(r"\p{L}"))) < size(words) / 2


def _is_mostly_uppercase(text: Column, words: Column) -> Column:
    return regexp_count(text, lit(r"\p{Lu}")) > count_word_chars(words) / 2


def _has_excessive_consecutive_repeats(text: Column, words: Column) -> Column:
    """Over a third of the words only repeat the word before."""
    echoes = F.filter(words, lambda word, at: word == get(words, at - 1))
    return size(echoes) > size(words) / 3


BASE_RULES = (
    Rule("too_short", lambda _, words: size(words) < MIN_WORDS),
    Rule(
        "repeated_words",
        lambda _, words: _is_too_repetitive(repeated_words(words), size(words)),
    ),
)
EXTRA_RULES = (
    Rule("symbols", _has_too_many_symbols),
    Rule("repeated_lines", _has_mostly_repeated_lines),
    Rule("word_length", _has_abnormal_word_length),
    Rule("few_letters", _is_mostly_non_alphabetic),
    Rule("capitals", _is_mostly_uppercase),
    Rule("stutter", _has_excessive_consecutive_repeats),
)
RULES = BASE_RULES + EXTRA_RULES


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, *, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The rows, with all their columns, whose text no rule rejects.

    The rules run as a cascade that stops at a text's first rejection, in an order learned from
    about ``sample_rows`` rows. Every row is judged on its own whole text, so repeated rows stay or
    go together and other columns play no part. A null text is empty, and so too short. An empty
    table gives no rows.
    """
    cascade = plan_cascade(docs, rules, sample_rows)
    return docs.filter(first_rejection(text_or_empty(docs), cascade).isNull())


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = EXTRA_RULES,
    *,
    sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Each row's ``doc_id``, its measures, and whether it would be ``kept``.

    The measures are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; all are 0 for a null or empty text. ``base_failed`` marks a text that is too
    short or too repetitive. Only the others go through the cascade of ``rules``. Odd input is
    treated as in ``drop_low_quality``.
    """
    text = col("text")
    cascade = plan_cascade(docs, rules, sample_rows)

    def assess(words: Column) -> Column:
        def with_repeats(n_repeat_words: Column) -> Column:
            measures = {
                "n_words": size(words),
                "word_chars": count_word_chars(words),
                "n_symbols": count_symbols(text),
                "n_dup_lines": repeated_lines(text),
                "n_repeat_words": n_repeat_words,
            }
            failed = (size(words) < MIN_WORDS) | _is_too_repetitive(
                n_repeat_words, size(words)
            )
            passes = first_rejection(text, cascade, words).isNull()
            return struct(
                *[value.cast("bigint").alias(name) for name, value in measures.items()],
                failed.alias("base_failed"),
                when(failed, False).otherwise(passes).alias("kept"),
            )

        return eval_once(repeated_words(words), with_repeats)

    assessed = select_id_and_text(docs).select(
        "doc_id", eval_once(extract_words(text), assess).alias("verdict")
    )
    return assessed.select("doc_id", "verdict.*")

"""Recognising licences sentence by sentence, in built-in functions alone.

Wording, line breaks and comment marks vary from copy to copy, but a licence's sentences and their
order don't. So each legal sentence is replaced by an identifier, and rules are held against the
sequence of identifiers (German, Manabe and Inoue, 2010).
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    exists,
    flatten,
    get,
    lit,
    lower,
    regexp_instr,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from acquaint.functions.arrays import eval_once
from acquaint.llm.documents import select_id_and_text
from acquaint.llm.licence_rules import (
    CATEGORIES,
    LEGAL_KEYWORDS,
    PREAMBLE_SENTENCE_ID,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)

UNKNOWN = "unknown"
# A full stop, except in "v. 2.0", or a line that holds nothing but comment marks.
SENTENCE_END_PATTERN = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;-]*+\n"
# A sentence that no pattern knows is worth a look if it has one of these.
LICENSING_TERMS_PATTERN = (
    " (license[ds]?|permission|redistribut[a-z]+|(must|may|shall) not|shall be used) "
)
# Applied in this order to a lower-case sentence.
NORMALIZATION_REPLACEMENTS = {
    "licenc": "licens",
    r"[^a-z0-9.]++|(?<!\d)\.|\.(?!\d)": " ",
    r"(version|v) *+(?=\d)": " ",
    r"(?<=\d)\.0(?!\d)": "",
    " {2,}": " ",
}


def find_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    legal_words: Sequence[str] = LEGAL_KEYWORDS,
) -> DataFrame:
    """Each row's ``doc_id``, ``licences``, ``category`` and ``sentence_ids``.

    ``sentence_ids`` lists the text's legal sentences in order. One that speaks of licensing but
    isn't among the known ``sentences`` is ``unknown``; it breaks a rule, so a licence with an added
    condition doesn't pass for the original. ``licences`` are in the order of the ``rules``, and
    ``category`` is the strictest one's. Without a licence it is ``unknown`` if there are legal
    sentences, and otherwise ``none``, as for a null or empty text.

    Texts of any length are scanned whole. Repeated rows each get a row, and a null ``doc_id`` is
    passed on. An empty table gives no rows, and other columns are ignored. Nothing is shuffled.
    """

    def verdict(ids: Column) -> Column:
        def describe(matched: Column) -> Column:
            strictest = get(lit(list(CATEGORIES)), array_max(matched["strictness"]))
            otherwise = when(size(ids) > 0, UNKNOWN).otherwise("none")
            return struct(
                array_distinct(matched["licence"]).alias("licences"),
                coalesce(strictest, otherwise).alias("category"),
                ids.alias("sentence_ids"),
            )

        return eval_once(_match_rules(ids, rules), describe)

    legal = _extract_legal_sentences(col("text"), legal_words)
    ids = flatten(
        transform(legal, lambda sentence: _match_sentence_ids(sentence, sentences))
    )
    judged = select_id_and_text(docs).select(
        "doc_id", eval_once(ids, verdict).alias("verdict")
    )
    return judged.select("doc_id", "verdict.*")


def _extract_legal_sentences(text: Column, legal_words: Sequence[str]) -> Column:
    """The normalised sentences that have a legal word, each with a space at both ends."""

    def is_legal(lowered: Column) -> Column:
        return exists(lit(list(legal_words)), lambda word: contains(lowered, word))

    def normalise(sentence: Column) -> Column:
        sentence = concat(lit(" "), sentence, lit(" "))
        for pattern, replacement in NORMALIZATION_REPLACEMENTS.items():
            sentence = regexp_replace(sentence, pattern, replacement)
        return sentence

    def split(lowered: Column) -> Column:
        legal = transform(
            F.filter(F.split(lowered, SENTENCE_END_PATTERN), is_legal), normalise
        )
        return when(is_legal(lowered), legal).otherwise(array())

    return eval_once(lower(text), split)


def _match_sentence_ids(sentence: Column, sentences: Mapping[str, str]) -> Column:
    """A sentence's identifiers in order: several where lines without full stops run together."""
    places = array(
        [regexp_instr(sentence, lit(f" ({p}) ")) for p in sentences.values()]
    )
    placed = zip_with(
        places,
        lit(list(sentences)),
        lambda at, name: struct(at.alias("at"), name.alias("id")),
    )
    known = sort_array(F.filter(placed, lambda entry: entry["at"] > 0))["id"]

    def or_unknown(ids: Column) -> Column:
        is_unknown = (size(ids) == 0) & sentence.rlike(LICENSING_TERMS_PATTERN)
        return when(is_unknown, lit([UNKNOWN])).otherwise(ids)

    return eval_once(known, or_unknown)


def _match_rules(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """The rules whose sentences stand in a row. Each uses up its sentences before the next."""

    def as_struct(rule: LicenceRule) -> Column:
        sequence = "".join(f"<{re.escape(name)}>" for name in rule.sentences)
        return struct(
            lit(f"(<{PREAMBLE_SENTENCE_ID}>)?{sequence}").alias("pattern"),
            lit(rule.licence).alias("licence"),
            lit(CATEGORIES.index(rule.category)).alias("strictness"),
        )

    def state(rest: Column, matched: Column) -> Column:
        return struct(rest.alias("rest"), matched.alias("matched"))

    def apply(before: Column, rule: Column) -> Column:
        rest = regexp_replace(before["rest"], rule["pattern"], "|")
        after = state(rest, array_append(before["matched"], rule))
        return when(regexp_like(before["rest"], rule["pattern"]), after).otherwise(
            before
        )

    table = array([as_struct(rule) for rule in rules])
    nothing = F.slice(table, 1, 0)
    start = state(concat(lit("<"), concat_ws("><", ids), lit(">")), nothing)
    return when(size(ids) > 0, aggregate(table, start, apply)["matched"]).otherwise(
        nothing
    )

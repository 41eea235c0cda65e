"""Strict parsing of JSON objects whose schema isn't known in advance.

Input is valid only if the entire string is a single standard JSON object. None of Spark's JSON
parsers is sufficient on its own: all of them ignore trailing text after the first value,
``parse_json`` rejects duplicate keys, and ``from_json`` into a map of strings cannot distinguish
``1`` from ``"1"``. Two preprocessing steps make ``from_json`` work:

* A marker space is inserted after every unescaped quote. After a closing quote it is ignored;
  after an opening quote it prefixes the string, so a value's first character identifies its type.
* The input is wrapped in an array, followed by a sentinel object with an unmarked key, which the
  input itself cannot contain. The sentinel is parsed as the second element only if the input is
  exactly one value.

Spark's parser is limited to 1,000 nesting levels, 1,000 digits and keys of 50,000 characters. The
few inputs that could approach those limits fall back to ``json_scanner``, so validity never
depends on size.
"""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from acquaint.functions.arrays import eval_once
from acquaint.functions.json_scanner import decode_string, scan_top_level_fields
from acquaint.session import add_package_to_worker_path

_STRING_MARKER = " "
_SENTINEL_KEY = "end"
# Order matters: escapes are rewritten as Unicode escapes first, so any quote left delimits a string.
_MARKER_REPLACEMENTS = {"\\\\": "\\u005c", '\\"': "\\u0022", '"': '"' + _STRING_MARKER}
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps a parsed value's first character to its JSON type; any other character starts a number.
_JSON_TYPE_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}

# Characters and escape sequences allowed in a JSON string.
_UNESCAPED_CHAR_PATTERN = r'[^"\\\x00-\x1f]'
_ESCAPE_PATTERN = r'\\["\\/bfnrt]|\\u\p{XDigit}{4}'


def get_field_types(text: Column | str) -> Column:
    """Return ``(field_name, json_type)`` for each top-level field in order, including duplicates.

    Returns null if the input is not a valid JSON object.
    """

    def to_field_type(entry: Column) -> Column:
        value = entry["value"]
        json_type = when(value.isNull(), "null")
        for prefix, type_name in _JSON_TYPE_BY_PREFIX.items():
            json_type = json_type.when(value.startswith(prefix), type_name)
        return struct(
            _strip_marker(entry["key"]).alias("field_name"),
            json_type.otherwise("number").alias("json_type"),
        )

    return transform(_extract_marked_entries(text), to_field_type)


def extract_string_field(text: Column | str, field_name: str) -> Column:
    """Extract a top-level string field as a struct of ``is_object`` and ``value``.

    ``value`` is null unless the field is a JSON string. For duplicate keys, the last value is used.
    Most payloads are simple enough to validate and extract with a single regex, which is several
    times faster than the parser; only the rest fall back to parsing.
    """

    def get_last_if_string(entries: Column) -> Column:
        value = try_element_at(entries, lit(-1))["value"]
        return when(value.startswith(_STRING_MARKER), value).when(
            entries.isNotNull(), ""
        )

    def find_field(entries: Column) -> Column:
        return eval_once(
            F.filter(
                entries, lambda entry: entry["key"] == _STRING_MARKER + field_name
            ),
            get_last_if_string,
        )

    # Both paths return null if they don't recognize an object, the value with a one-character
    # prefix if the field is a string, and an empty string otherwise.
    regex_match = get(
        regexp_extract_all(text, lit(_build_simple_object_pattern(field_name)), 1), 0
    )
    return eval_once(
        coalesce(regex_match, find_field(_extract_marked_entries(text))),
        lambda marked_value: struct(
            marked_value.isNotNull().alias("is_object"),
            when(marked_value != "", _strip_marker(marked_value)).alias("value"),
        ),
    )


def outline(text: Column | str) -> Column:
    """Reduce JSON text to its structure by emptying string values and shortening numbers.

    Keys, types and syntax errors are preserved. Inputs that differ only in their values collapse
    to a few distinct outlines, which can be parsed instead of the originals.
    """
    # Capture groups are kept and the rest of each match is dropped.
    valid_string_value = (
        rf'(")(?:{_UNESCAPED_CHAR_PATTERN}++|{_ESCAPE_PATTERN})*+(")(?!\s*+:)'
    )
    other_string = r'("(?:[^"\\]++|\\.)*+"?)'
    digit_run = r"([1-9])\d++"
    pattern = f"{valid_string_value}|{other_string}|{digit_run}"
    return regexp_replace(text, pattern, "$1$2$3$4")


def _extract_marked_entries(text: Column | str) -> Column:
    """Return top-level entries with keys and strings marked, or null if not a valid JSON object."""
    add_package_to_worker_path(SparkSession.active())
    scan_udf = arrow_udf(_scan_entries, "array<struct<key: string, value: string>>")
    needs_fallback = _may_exceed_parser_limits(text)
    fallback_text = when(needs_fallback, col(text) if isinstance(text, str) else text)
    return when(needs_fallback, scan_udf(fallback_text)).otherwise(_parse_entries(text))


def _may_exceed_parser_limits(text: Column | str) -> Column:
    """Check whether the input could exceed the limits of Spark's JSON parser.

    The thresholds are conservative: a number has up to three digit runs, and the array wrapper and
    string markers add some overhead.
    """
    may_be_too_deep = regexp_count(text, lit(r"[\[{]")) > 990
    has_long_number = regexp_like(text, lit(r"(?<!\d)\d{330}"))
    return (octet_length(text) > 990) & (
        (octet_length(text) > 49_000) | may_be_too_deep | has_long_number
    )


def _scan_entries(texts: pa.Array) -> pa.Array:
    def to_marked_value(token: str) -> str | None:
        if token.startswith('"'):
            return _STRING_MARKER + decode_string(token)
        return None if token == "null" else token

    def to_entries(text: str | None) -> list[tuple] | None:
        fields = None if text is None else scan_top_level_fields(text)
        return fields and [
            (_STRING_MARKER + name, to_marked_value(token)) for name, token in fields
        ]

    arrow_type = pa.list_(pa.struct({"key": pa.string(), "value": pa.string()}))
    if texts.null_count == len(texts):
        return pa.nulls(len(texts), arrow_type)
    return pa.array(map(to_entries, texts.to_pylist()), arrow_type)


def _parse_entries(text: Column | str) -> Column:
    for old, new in _MARKER_REPLACEMENTS.items():
        text = replace(text, lit(old), lit(new))
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL_KEY}":0}}]'))
    return eval_once(
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        lambda values: when(
            get(values, 1)[_SENTINEL_KEY].isNotNull(), map_entries(get(values, 0))
        ),
    )


def _build_simple_object_pattern(field_name: str) -> str:
    """Build a regex that matches valid JSON objects without escapes or deep nesting.

    The capture group holds the field's string value with its opening quote but not its closing
    quote, or is empty for any other type.
    """

    def container_pattern(opening: str, item: str, closing: str) -> str:
        return rf"\{opening} *+(?:(?:{item}) *+(?:, *+(?!\{closing})|(?=\{closing})))*+\{closing}"

    string = f'"{_UNESCAPED_CHAR_PATTERN}*+"'
    key = f"{string} *+: *+"
    scalar = rf"{string}|-?(?:0|[1-9]\d*+)(?:\.\d++)?+|true|false|null"
    value = "|".join(
        [
            scalar,
            container_pattern("[", scalar, "]"),
            container_pattern("{", f"{key}(?:{scalar})", "}"),
        ]
    )
    capture = rf'(?:(?="\Q{field_name}\E" *+: *+("[^"]*+|))|)'
    return r"\A" + container_pattern("{", f"{capture}{key}(?:{value})", "}") + r"\z"


def _strip_marker(text: Column) -> Column:
    return substr(text, lit(2))

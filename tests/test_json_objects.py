"""Compare the strict JSON parser with Python's. All inputs, including malformed ones, are synthetic."""

import json
import random

import pytest

from acquaint.functions.json_objects import (
    get_field_types,
    outline,
    extract_string_field,
)
from acquaint.functions.json_scanner import scan_top_level_fields
from acquaint.jobs.activity_clean_load import activity_clean_load
from acquaint.plans.profiling.payload_field_census import payload_field_census
from tests.support import (
    add_rows,
    to_multiset,
    evaluate_expression,
    make_event,
    collect_multiset,
)

TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    tuple: "object",
}
# Valid JSON values below and above the limits of Spark's built-in parser.
EXTREME_VALUES = [
    *["[" * depth + "]" * depth for depth in (985, 998, 1100)],
    '{"a":' * 1100 + "null" + "}" * 1100,
    *["7" * digits for digits in (329, 1001, 1200)],
    *[f"{'7' * digits}.{'7' * digits}e-{'7' * digits}" for digits in (329, 400)],
    *[f'true,"{letter * size}":"x"' for letter, size in [("n", 48_900), ("n", 60_000)]],
    f'false,"{"😀" * 26_000}":null',
]
EDGE_CASE_PAYLOADS = [
    *[
        f'{{"app":"1{escape}","n":{value}}}'
        for value in EXTREME_VALUES
        for escape in ("", "\\n")
    ],
    *[
        f'{{"app":"1","n":{value}{bad_suffix}'
        for value in EXTREME_VALUES
        for bad_suffix in ("", ",}", "}]")
    ],
    "",
    "{}",
    "null",
    '"{}"',
    "[{}]",
    ' \t\r\n{"app":"1"} \n',
    '{"req":"a1", "app" : "3.7","tags":["app", -0.5],"screen":{"app":"x","w":null}}',
    '{"tags":[],"screen":{"app":"inner"}}',
    '{"app":"first","n":1,"app":"last"}',
    '{"app":1,"app":"1"}',
    '{"app":"1","app":1}',
    '{"app":"","":" "," app":"x"}',
    '{"app":"true","a":"{","b":"[","c":"null","d":true,"e":false,"f":null}',
    '{"\\u0061pp":"\\ud83d\\ude00 \\" \\\\ \\/ \\\\\\" \\n"}',
    '{"app":"ends in a backslash\\\\","n12":-120.50e+10}',
    '{"nested":{"a":1,"a":2},"list":[1,{"app":"x"}]}',
    '{"big":1e999,"small":-1e999,"long":' + "9" * 100 + "}",
    '{"app":"' + 'x\\"' * 50_000 + '"}',
    '{"app":"' + 'x\\"' * 50_000,
    '{"a":1} x',
    '{"a":1}}',
    '{"a":1}]',
    '{"a":1},{"b":2}',
    '{"a":1},{"end":0}]',
    '{"a":1},{"\\u0065nd":0}',
    '{"a":1},null',
    '{"a":[1',
    '{"a":1,}',
    '{"a":01}',
    '{"a":+1}',
    '{"a":1.}',
    '{"a":NaN}',
    '{"a":-Infinity}',
    '{"a":"tab\there"}',
    '{"a":"\\x"}',
    '{"a":"\\u12"}',
    '{"a":/* no */1}',
    "{'a':1}",
    "{a:1}",
    '\ufeff{"a":1}',
    '{"a":1}\x0c',
]


def refuse(constant):
    raise ValueError(constant)


def reference_json_fields(text: str) -> tuple | None:
    try:
        parsed = json.loads(text, object_pairs_hook=tuple, parse_constant=refuse)
    except ValueError:
        return None
    return parsed if isinstance(parsed, tuple) else None


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return the edge-case payloads plus fuzzed variants made by randomly mutating the short ones."""
    rng = random.Random(1)
    tokens = [
        *'{}[]",:\\ 019.e-tu\n\x00é',
        "",
        "",
        '"app"',
        "null",
        ',"app":2',
        '\\"',
        "{}",
    ]
    short_payloads = [
        text for text in EDGE_CASE_PAYLOADS if len(text) < 100 and "\\ud" not in text
    ]
    fuzzed_payloads = []
    for text in rng.choices(short_payloads, k=30_000):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(tokens)
                + text[position + rng.randint(0, 1) :]
            )
        fuzzed_payloads.append(text)
    return EDGE_CASE_PAYLOADS + fuzzed_payloads


@pytest.mark.parametrize("prepare", [str, outline], ids=["whole", "outline"])
def test_validity_field_names_and_types_match_python_json(spark, texts, prepare):
    actual = evaluate_expression(spark, get_field_types(prepare("x")), "string", texts)
    assert sum(fields is not None for fields in actual) > 1000
    for text, fields in zip(texts, actual, strict=True):
        expected = reference_json_fields(text)
        if expected is not None:
            expected = [
                (name, TYPE_NAMES.get(type(value), "number"))
                for name, value in expected
            ]
        assert fields == expected, text


def test_extract_string_field_matches_python_json(spark, texts):
    actual = evaluate_expression(
        spark, extract_string_field("x", "app"), "string", texts
    )
    for text, (is_object, value) in zip(texts, actual, strict=True):
        fields = reference_json_fields(text)
        expected = dict(fields or ()).get("app")
        assert is_object == (fields is not None), text
        assert value == (expected if isinstance(expected, str) else None), text


def test_scanner_matches_python_json(texts):
    for text in texts:
        actual, expected = scan_top_level_fields(text), reference_json_fields(text)
        assert (actual is None) == (expected is None), text
        assert [name for name, _ in actual or ()] == [
            name for name, _ in expected or ()
        ], text


def test_clean_load_and_field_census_accept_extreme_payloads(spark, data_dir):
    valid_payloads = EDGE_CASE_PAYLOADS[: 2 * len(EXTREME_VALUES)]
    add_rows(
        data_dir,
        activity_log=[
            make_event(n, payload=text) for n, text in enumerate(valid_payloads)
        ],
    )
    loaded_rows = collect_multiset(
        activity_clean_load(spark, data_dir), "outcome", "app_version"
    )
    assert loaded_rows == to_multiset(
        *[("ok", "1"), ("ok", "1\n")] * len(EXTREME_VALUES)
    )
    field_counts = collect_multiset(
        payload_field_census(spark, data_dir), "field_name", "event_count"
    )
    assert {("app", len(valid_payloads)), ("n" * 60_000, 2)} <= set(field_counts)


def test_outline_strips_values_and_preserves_field_names(spark):
    text = '{"id42":"abc","n":1234,"tags":["x","y"]}'
    assert evaluate_expression(spark, outline("x"), "string", [text]) == [
        '{"id42":"","n":1,"tags":["",""]}'
    ]

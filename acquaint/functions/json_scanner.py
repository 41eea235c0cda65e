"""Fallback JSON object validator with no depth or size limit, for input Spark's parser rejects."""

import json
import re

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+ (?:
        (?P<string> "(?:[^"\\\x00-\x1f]++ | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4})*+" )
      | (?P<scalar> -?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? | true | false | null )
      | (?P<mark> . | \Z )
    )""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_END_OF_INPUT = ""


def scan_top_level_fields(text: str) -> list[tuple[str, str]] | None:
    """Return each top-level field's name and the first token of its value.

    Returns ``None`` unless the input is exactly one valid JSON object.
    """
    fields = []
    stack = [_END_OF_INPUT]
    expected = {"{"}
    name = ""
    for match in _TOKEN_PATTERN.finditer(text):
        token = match[match.lastgroup]
        token_type = token if match.lastgroup == "mark" else match.lastgroup
        if token_type == "string" and "name" in expected:
            name, expected = token, {":"}
            continue
        if token_type not in expected:
            return None
        if token_type in _VALUE_START_TOKENS and len(stack) == 2:
            fields.append((decode_string(name), token))
        if token_type == _END_OF_INPUT:
            return fields
        if token_type in _CLOSING_BRACKETS:
            stack.append(_CLOSING_BRACKETS[token_type])
            expected = {stack[-1]} | (
                {"name"} if token_type == "{" else _VALUE_START_TOKENS
            )
        elif token_type in (",", ":"):
            expected = (
                {"name"}
                if (token_type, stack[-1]) == (",", "}")
                else _VALUE_START_TOKENS
            )
        else:
            if token_type == stack[-1]:
                stack.pop()
            expected = {stack[-1], ","} if len(stack) > 1 else {_END_OF_INPUT}
    return None


def decode_string(token: str) -> str:
    """Decode a JSON string token. Unpaired surrogates become question marks, as in Spark."""
    return json.loads(token).encode("utf-8", "replace").decode("utf-8")

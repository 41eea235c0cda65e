"""Split a SQL script into statements. Parsing each statement is left to Spark."""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TOKEN = re.compile(
    r"""
      (?P<blank> \s+ | --(?:\\\n|[^\r\n])* )
    | (?P<comment> /\*(?!\+) )
    | (?P<end> ; )
    | [rR]'[^']*' | [rR]"[^"]*"
    | '(?:[^'\\]|\\.)*'? | "(?:[^"\\]|\\.)*"? | `[^`]*`?
    | \w+ | .
    """,
    re.VERBOSE | re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*(?!\+)|\*/")
_BLOCK_START = re.compile(r"BEGIN\b", re.IGNORECASE)
_BLOCK_END = re.compile(r"END\b(?!\s+(IF|CASE|WHILE|LOOP|REPEAT|FOR)\b)", re.IGNORECASE)


class Statement(NamedTuple):
    """A SQL statement with its 1-based index and starting line number in the script."""

    number: int
    line: int
    text: str


def split_statements(script: str) -> list[Statement]:
    """Split a script on semicolons, ignoring those inside quotes or comments.

    Quotes and comments follow Spark's rules: a backslash escapes in regular strings but not in
    raw strings, and block comments nest. Segments without any code are skipped. A ``BEGIN`` ...
    ``END`` block is returned as a single compound statement, which Spark executes as a whole.
    """
    spans, block_depth = [], 0
    for start, stop in _iter_statement_spans(script):
        if block_depth:
            spans[-1] = (spans[-1][0], stop)
        else:
            spans.append((start, stop))
        if block_depth or _BLOCK_START.match(script, start):
            tokens = [
                token[0].upper() for token in _TOKEN.finditer(script, start, stop)
            ]
            block_depth += tokens.count("BEGIN") - bool(_BLOCK_END.match(script, start))
    return [
        Statement(number, script.count("\n", 0, start) + 1, script[start:stop].rstrip())
        for number, (start, stop) in enumerate(spans, 1)
    ]


def _iter_statement_spans(script: str) -> Iterator[tuple[int, int]]:
    start, position = None, 0
    while token := _TOKEN.match(script, position):
        token_type = token.lastgroup
        position = token.end()
        if token_type == "comment":
            position = _find_comment_end(script, position)
            if position is None:
                # Treat an unterminated comment as code so that Spark reports the error.
                token_type, position = None, len(script)
        if token_type is None and start is None:
            start = token.start()
        elif token_type == "end" and start is not None:
            yield start, token.start()
            start = None
    if start is not None:
        yield start, len(script)


def _find_comment_end(script: str, position: int) -> int | None:
    depth = 1
    for delimiter in _COMMENT_DELIMITER.finditer(script, position):
        depth += -1 if delimiter[0] == "*/" else 1
        if depth == 0:
            return delimiter.end()
    return None

"""Chat template that renders a conversation as one string, escaped to prevent token injection."""

import re
from collections.abc import Iterable
from typing import NamedTuple

START, SEPARATOR, END = MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
_TURN_PATTERN = re.compile("(.*?)".join(map(re.escape, MARKS)), re.DOTALL)

Span = tuple[int, int]


class Turn(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    r"""Escape every ``<|`` as ``<\|``, adding another backslash if it is already escaped."""
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def render(turns: Iterable[Turn]) -> tuple[str, list[Span]]:
    """Return the formatted conversation and the character span of each turn's text within it."""
    chunks, spans, offset = [], [], 0
    for role, text in turns:
        header = START + escape(role) + SEPARATOR
        body = escape(text)
        chunks += [header, body, END]
        spans.append((offset + len(header), offset + len(header) + len(body)))
        offset += len(header) + len(body) + len(END)
    return "".join(chunks), spans


def parse(formatted: str) -> list[Turn]:
    """Parse the text produced by ``render`` back into its turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]

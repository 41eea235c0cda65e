"""Helpers for reports that take a configurable list of columns."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from acquaint.functions.names import quoted
from acquaint.operators.frames import fan_out


def group_columns_by_table(qualified_names: Iterable[str]) -> dict[str, list[str]]:
    """Group ``table.column`` names by table, so that each table needs only one scan."""
    columns_by_table: dict[str, list[str]] = {}
    for name in dict.fromkeys(qualified_names):
        table, _, column = name.partition(".")
        if not (table and column):
            raise ValueError(f"expected table.column, not {name!r}")
        columns_by_table.setdefault(table, []).append(column)
    return columns_by_table


def unpivot_columns(table_name: str, columns: Iterable[str]) -> Column:
    """Build a ``select`` expression that unpivots to ``source_column`` and ``value_text`` rows."""
    rows = [
        (f"{table_name}.{name}", col(quoted(name)).cast("string")) for name in columns
    ]
    return fan_out(["source_column", "value_text"], rows)


def parse_key(key: str) -> tuple[str, list[str]]:
    """Parse a key of the form ``table(column,column)`` into its table name and column names."""
    match = re.fullmatch(r"([^()]+)\(([^()]+)\)", key)
    if not match:
        raise ValueError(f"expected table(column,...), not {key!r}")
    return match[1].strip(), [column.strip() for column in match[2].split(",")]


def fingerprint(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns, to shuffle instead of their full values.

    Fingerprints are only compared within a key, never across a table, so the chance of a collision
    hiding a difference between a key's rows is 1 in 2 ** 64 regardless of table size.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (null, 1) from (1, null).
    hash_args = [f"{name} IS NULL, {name}" for name in map(quoted, columns)]
    return expr(f"xxhash64({', '.join(hash_args)})")

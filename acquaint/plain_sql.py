"""Load the reference SQL implementation stored alongside a report."""

from collections.abc import Callable
from importlib import resources


def get_reference_sql(report: Callable) -> str | None:
    """Return the DuckDB query for a report's default output; ``None`` for estimates and models."""
    package = report.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{report.__name__}.duckdb.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None

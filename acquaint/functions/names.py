"""Quoting for identifiers that come from the data and may contain any character."""


def quoted(name: str) -> str:
    """Quote a name as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"

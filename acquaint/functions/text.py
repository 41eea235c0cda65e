"""Normalization of manually entered codes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, translate, trim


def normalize_code(code: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, returning null if the result is empty.

    Non-ASCII letters are unchanged, so the result doesn't depend on the Unicode version or locale.
    """
    return nullif(translate(trim(code), ascii_uppercase, ascii_lowercase), lit(""))

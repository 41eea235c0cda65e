"""Document schema and word tokenisation helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract_all

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(docs["text"].cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``, dropping all other columns."""
    return docs.select(
        docs["doc_id"].cast("bigint"), text_or_empty(docs).alias("text"), *extra_cols
    )


def exclude_doc_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` appears in ``excluded_df``, using a null-safe anti join.

    If the ID set is small enough, Spark broadcasts it and no text is shuffled.
    """
    excluded_ids = excluded_df.select(col("doc_id").alias("unwanted_id")).distinct()
    return docs.join(
        excluded_ids, col("doc_id").eqNullSafe(excluded_ids["unwanted_id"]), "left_anti"
    )


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name

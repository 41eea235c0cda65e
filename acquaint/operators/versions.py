"""Select the latest version of each record for deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_cols``. Rows that tie must be exact duplicates.

    With multiple version columns, nulls are allowed and sort lowest. A single version column must
    not contain nulls.

    Uses an aggregation rather than a window, so partial aggregation before the shuffle prevents
    skew from keys with many versions. Each column has its own aggregate, which lets Spark prune
    the columns that the caller does not use.
    """
    version = struct(*version_cols) if len(version_cols) > 1 else col(version_cols[0])
    aggregations = [
        max_by(name, version).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregations)


def get_rows_to_upsert(
    current_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return the rows of ``changes_df`` that are missing from or newer than ``current_df``.

    Keys must be unique in each input. Columns missing from ``changes_df`` are filled in from
    ``current_df``. A null version is treated as the oldest.
    """
    missing_cols = [
        name for name in current_df.columns if name not in changes_df.columns
    ]
    existing_df = current_df.select(
        *keys, *missing_cols, struct(*version_cols).alias("_held")
    )
    is_newer = col("_held").isNull() | (struct(*version_cols) > col("_held"))
    return (
        changes_df.join(existing_df, list(keys), "left")
        .filter(is_newer)
        .select(current_df.columns)
    )

"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

ROWS_PER_SALT_BUCKET = 50_000
# Spark's default limit on the rows per key that a window processes without a spillable buffer.
WINDOW_ROWS_IN_MEMORY = 4096
# Expected number of sampled rows for a key that is right at the hot key threshold.
HOT_KEY_SAMPLE_HITS = 100
# Caps the hot key broadcast at a few megabytes. A key that misses the list holds less than
# 1 / MAX_HOT_KEYS of the rows and is treated as a regular key.
MAX_HOT_KEYS = 100_000
MAX_SALT_BUCKETS = 100_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_slice: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return keys with over ``rows_per_slice`` rows and their salt bucket count, ``_slices``."""
    num_buckets = least(ceil(col("_rows") / rows_per_slice), lit(MAX_SALT_BUCKETS))
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("_rows"))
        .filter(col("_rows") > rows_per_slice)
        .orderBy(desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, num_buckets.alias("_slices"))
    )


def split_hot_keys(
    df: DataFrame, key: str, hot_key_threshold: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular-key rows and hot-key rows (``None`` if there are no hot keys).

    A key is hot above roughly ``hot_key_threshold`` rows. Every row is in exactly one output. Hot
    keys are detected from a sample of the key column to avoid shuffling all keys.
    """
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / hot_key_threshold)
    sample_df = df.select(col(key).alias("_hot")).sample(fraction, seed=0)
    # Collect once so that both outputs use the same hot keys. There are at most MAX_HOT_KEYS rows.
    hot_keys = find_hot_keys(
        sample_df, ["_hot"], round(fraction * hot_key_threshold)
    ).toArrow()
    if not hot_keys.num_rows:
        return df, None
    hot_keys_df = broadcast(df.sparkSession.createDataFrame(hot_keys))
    is_hot = col(key).eqNullSafe(col("_hot"))
    return df.join(hot_keys_df, is_hot, "left_anti"), df.join(
        hot_keys_df, is_hot, "left_semi"
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    *,
    row_count: int | None = None,
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df`` many-to-one, salting hot keys across multiple tasks.

    The salt is a hash of each ``skewed_df`` row, so it is deterministic across task retries. A hot
    key's ``lookup_df`` row is replicated to every salt bucket; other keys are not replicated.
    ``how`` is ``inner`` or ``left``. Pass the ``row_count`` of ``skewed_df`` if known: hot key
    detection is skipped when all rows fit in one bucket.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a salted join is 'inner' or 'left', not {how!r}")
    if row_count is not None and row_count <= rows_per_slice:
        return skewed_df.join(lookup_df, list(keys), how)
    hot_keys_df = broadcast(find_hot_keys(skewed_df, keys, rows_per_slice))
    num_buckets = coalesce("_slices", lit(1))
    salted_df = skewed_df.join(hot_keys_df, list(keys), "left").select(
        *skewed_df.columns,
        pmod(xxhash64(*skewed_df.columns), num_buckets).alias("_salt"),
    )
    replicated_df = lookup_df.join(hot_keys_df, list(keys), "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_salt")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")

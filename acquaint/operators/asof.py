"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from acquaint.operators.frames import union_by_name
from acquaint.operators.ordered import with_preceding_max


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    *,
    key: str,
    at: str,
    history_order: Sequence[str],
    into: str,
) -> DataFrame:
    """Join each row to the latest ``history_df`` entry for its key at or before the time ``at``.

    ``history_order`` lists the history's timestamp column, followed by any tiebreakers. The match
    is added as the struct column ``into``, which is null if there is none. All rows are preserved.

    Both inputs are unioned into one timeline and the latest entry is forward-filled, so the cost
    grows with the sum of their sizes rather than the product, even for a single key.
    """
    time_col = history_order[0]
    value_cols = [
        name for name in history_df.columns if name != key and name not in history_order
    ]
    entries_df = history_df.dropna(subset=[key, time_col]).select(
        key,
        col(time_col).alias("_time"),
        lit(False).alias("_is_lookup"),
        xxhash64(*history_order).alias("_spread"),
        struct(*history_order, *value_cols).alias("_entry"),
    )
    lookups_df = df.withColumns(
        {"_time": col(at), "_is_lookup": lit(True), "_spread": xxhash64(*df.columns)}
    )
    # Entries sort before lookups at the same time. The hash spreads a hot timestamp across tasks.
    order_by = ["_time", "_is_lookup", "_spread"]
    timeline_df = with_preceding_max(
        union_by_name([entries_df, lookups_df]), key, order_by, col("_entry"), into
    )
    return timeline_df.filter("_is_lookup").select(*df.columns, into)

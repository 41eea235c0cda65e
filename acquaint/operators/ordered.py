"""Running aggregates over more rows than a single task can sort.

A window function sends all rows of a window partition to one task. These operators instead
range-partition the rows by sort order into roughly equal parts, so a hot key simply spans more
ranges. Each range is processed independently, starting from a one-row summary of the preceding
ranges. There is one summary per shuffle partition, few enough to process in one task and broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from acquaint.operators.frames import union_by_name
from acquaint.operators.salting import WINDOW_ROWS_IN_MEMORY, split_hot_keys
from acquaint.sources.workspace import checkpoint_dataframe


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add a global row number and a running total of ``value_col``. ``order_by`` must have no ties.

    Adds ``position`` (1-based), ``running_total``, ``row_count`` and ``grand_total``.
    """
    ranged_df = _assign_range_ids(df, order_by)
    preceding_window = _preceding_rows_frame(Window.orderBy("_range"))
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    summaries_df = (
        ranged_df.groupBy("_range")
        .agg(count("*").alias("_rows"), F.sum(value_col).alias("_sum"))
        .select(
            "_range",
            zeroifnull(F.sum("_rows").over(preceding_window)).alias("_rows_before"),
            zeroifnull(F.sum("_sum").over(preceding_window)).alias("_sum_before"),
            F.sum("_rows").over(full_window).alias("row_count"),
            F.sum("_sum").over(full_window).alias("grand_total"),
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets_df = _repartition_by_range_id(ranged_df).join(
        broadcast(summaries_df), "_range"
    )
    return with_offsets_df.select(
        *df.columns,
        (col("_rows_before") + row_number().over(running_window)).alias("position"),
        (col("_sum_before") + zeroifnull(F.sum(value_col).over(running_window))).alias(
            "running_total"
        ),
        "row_count",
        "grand_total",
    )


def with_preceding_max(
    df: DataFrame, key: str, order_by: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over the preceding rows of the same key, or null if there is none.

    Rows that tie on ``order_by`` land in the same range, so it should be nearly unique.
    """
    ranged_df = _assign_range_ids(df, [key, *order_by])
    # Only the last key of the preceding ranges can continue into the current range.
    summaries_df = (
        ranged_df.groupBy("_range")
        .agg(F.max(struct(col(key).alias("key"), value.alias("value"))).alias("_last"))
        .select(
            "_range",
            F.max("_last")
            .over(_preceding_rows_frame(Window.orderBy("_range")))
            .alias("_carry"),
        )
    )
    local_max = F.max(value).over(
        _preceding_rows_frame(Window.partitionBy(key, "_range").orderBy(*order_by))
    )
    carried_max = when(col("_carry.key").eqNullSafe(col(key)), col("_carry.value"))
    return (
        _repartition_by_range_id(ranged_df)
        .withColumn("_in_range", local_max)
        .join(broadcast(summaries_df), "_range")
        .select(*df.columns, greatest("_in_range", carried_max).alias(output_col))
    )


def with_previous_row(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot_key_threshold: int = WINDOW_ROWS_IN_MEMORY,
) -> DataFrame:
    """Deduplicate rows and add the previous row of the same key as the struct ``previous``.

    Distinct rows of a key must not tie on ``order_by``. Regular keys need one shuffle, which also
    serves deduplication. Only keys above roughly ``hot_key_threshold`` rows are range-partitioned.
    """
    row_struct = struct(
        *order_by,
        *[name for name in df.columns if name != key and name not in order_by],
    )
    regular_df, hot_df = split_hot_keys(df, key, hot_key_threshold)
    previous_row = lag(row_struct).over(Window.partitionBy(key).orderBy(*order_by))
    result_dfs = [
        regular_df.repartition(key).distinct().withColumn("previous", previous_row)
    ]
    if hot_df is not None:
        result_dfs.append(
            with_preceding_max(hot_df.distinct(), key, order_by, row_struct, "previous")
        )
    return union_by_name(result_dfs)


def _assign_range_ids(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add the partition ID ``_range``. Range boundaries can vary, so a checkpoint pins them."""
    ranged_df = df.repartitionByRange(*order_by).withColumn(
        "_range", spark_partition_id()
    )
    return checkpoint_dataframe(ranged_df)


def _repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Give each range its own partition; a window's hash partitioning would place them unevenly."""
    return ranged_df.repartitionById(max(ranged_df.rdd.getNumPartitions(), 1), "_range")


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

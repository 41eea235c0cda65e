"""Derive validity periods from timestamped state updates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lag, struct, when

from acquaint.operators.frames import union_by_name
from acquaint.operators.ordered import with_preceding_max, with_running_totals
from acquaint.operators.salting import WINDOW_ROWS_IN_MEMORY, split_hot_keys

PERIOD_COLUMNS = ("period_number", "valid_to")


def mark_periods(
    df: DataFrame,
    key: str,
    time_col: str,
    state_col: str,
    hot_key_threshold: int = WINDOW_ROWS_IN_MEMORY,
) -> DataFrame:
    """Add ``period_number`` and ``valid_to`` to each row that starts a period of constant state.

    Timestamps must be unique per key, and a null timestamp sorts first. A row that repeats the
    previous state does not start a period, and a null state closes a period without starting one.
    Periods are numbered from 1 per key, and ``valid_to`` is null for an open-ended period.

    Regular keys need one shuffle. Keys above roughly ``hot_key_threshold`` rows are
    range-partitioned across multiple tasks.
    """
    regular_df, hot_df = split_hot_keys(df, key, hot_key_threshold)
    marked_dfs = [_mark_periods_by_window(regular_df, key, time_col, state_col)]
    if hot_df is not None:
        marked_dfs.append(_mark_periods_by_range(hot_df, key, time_col, state_col))
    return union_by_name(
        _with_period_markers(marked_df, df.columns) for marked_df in marked_dfs
    )


def _mark_periods_by_window(
    df: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    time_window = Window.partitionBy(key).orderBy(time_col)
    following_window = (
        Window.partitionBy(key)
        .orderBy(desc(time_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumns(_change_flags(state_col, lag(state_col).over(time_window)))
        .withColumn("period_number", F.sum("_begins").over(time_window))
        .withColumn(
            "valid_to",
            F.min(when(col("_changes"), col(time_col))).over(following_window),
        )
    )


def _mark_periods_by_range(
    df: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    lagged_df = with_preceding_max(
        df, key, [time_col], struct(time_col, state_col), "_previous"
    )
    flagged_df = lagged_df.withColumns(
        _change_flags(state_col, col("_previous")[state_col])
    ).drop("_previous")
    totals_df = with_running_totals(flagged_df, [key, time_col], "_begins")
    # Safe to broadcast: one row per hot key, and the number of hot keys is capped.
    offsets_df = totals_df.groupBy(key).agg(
        expr("min(running_total - _begins) AS _base")
    )
    numbered_df = totals_df.join(broadcast(offsets_df), key).withColumns(
        {
            "period_number": col("running_total") - col("_base"),
            "_back": -col("position"),
        }
    )
    state_change = when(col("_changes"), struct("_back", time_col))
    next_change_df = with_preceding_max(
        numbered_df, key, ["_back"], state_change, "_next"
    )
    return next_change_df.withColumn("valid_to", col("_next")[time_col])


def _change_flags(state_col: str, previous_state: Column) -> dict[str, Column]:
    has_changed = ~col(state_col).eqNullSafe(previous_state)
    return {
        "_changes": has_changed,
        "_begins": (has_changed & col(state_col).isNotNull()).cast("int"),
    }


def _with_period_markers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_period_start = col("_begins") == 1
    return df.select(
        *columns,
        *[when(is_period_start, col(name)).alias(name) for name in PERIOD_COLUMNS]
    )

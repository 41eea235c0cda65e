"""Sessionization that scales to any number of events per key or session."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from acquaint.functions.times import time_bucket
from acquaint.operators.frames import union_by_name
from acquaint.operators.salting import (
    WINDOW_ROWS_IN_MEMORY,
    salted_join,
    split_hot_keys,
)
from acquaint.sources.workspace import stage_as_parquet


def summarise_sessions(
    events_df: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    aggregations: Sequence[Column],
    hot_key_threshold: int = WINDOW_ROWS_IN_MEMORY,
) -> DataFrame:
    """Return one row per session, with ``key``, ``session_start`` and the given ``aggregations``.

    A session ends after more than ``gap`` of inactivity. Rows are deduplicated, and rows with a
    null key or timestamp are dropped.

    Regular keys need one shuffle by key, which all later steps reuse. Keys above roughly
    ``hot_key_threshold`` rows are staged once and sessionized by time bucket, which takes more
    steps but never sends all of a key's events to one task.
    """
    events_df = events_df.filter(col(key).isNotNull() & col(time_col).isNotNull())
    regular_df, hot_df = split_hot_keys(events_df, key, hot_key_threshold)
    session_start = _session_start(key, time_col, time_col, gap)
    sessionized_dfs = [
        regular_df.repartition(key)
        .distinct()
        .withColumn("session_start", session_start)
    ]
    if hot_df is not None:
        sessionized_dfs.append(
            _assign_sessions_by_time_bucket(
                stage_as_parquet(hot_df.distinct()), key, time_col, gap
            )
        )
    return union_by_name(
        df.groupBy(key, "session_start").agg(*aggregations) for df in sessionized_dfs
    )


def _session_start(key: str, start_col: str, end_col: str, gap: timedelta) -> Column:
    """Return the session start time for each interval. A key's intervals must not overlap."""
    window = Window.partitionBy(key).orderBy(start_col)
    idle_time = col(start_col) - lag(end_col).over(window)
    return F.max(when(idle_time <= gap, None).otherwise(col(start_col))).over(window)


def _assign_sessions_by_time_bucket(
    events_df: DataFrame, key: str, time_col: str, gap: timedelta
) -> DataFrame:
    """Add ``session_start`` using time buckets of width ``gap``.

    All of a key's events in one bucket share a session, so sessions can be derived from each
    bucket's first and last timestamps. Only the buckets are sorted per key, and their number is
    bounded by the time range.
    """
    bucketed_df = events_df.withColumn("_slot", time_bucket(time_col, gap))
    sessions_df = (
        bucketed_df.groupBy(key, "_slot")
        .agg(F.min(time_col).alias("_first"), F.max(time_col).alias("_last"))
        .select(
            key,
            "_slot",
            _session_start(key, "_first", "_last", gap).alias("session_start"),
        )
    )
    return salted_join(bucketed_df, sessions_df, [key, "_slot"]).drop("_slot")

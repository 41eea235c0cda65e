"""Sessionize account activity."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct

from acquaint.operators.sessions import summarise_sessions
from acquaint.sources.tables import read_table


def activity_sessions(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Return each account's sessions, with their first and last events and activity counts.

    A session ends after more than ``gap_minutes`` of inactivity in event time (the device clock)
    and has no maximum length. Timestamp ties are broken by event ID. Events with a null account or
    timestamp are excluded.
    """
    events_df = read_table(spark, data_dir, "activity_log").select(
        "event_id", "account_id", "occurred_at", "event_name", "product_id"
    )
    event_struct = struct("occurred_at", "event_id", "event_name")
    first_event = F.min(event_struct)
    last_event = F.max(event_struct)
    aggregations = [
        last_event["occurred_at"].alias("session_end"),
        first_event["event_name"].alias("first_event_name"),
        last_event["event_name"].alias("last_event_name"),
        count("*").alias("event_count"),
        count_distinct("product_id").alias("product_count"),
    ]
    gap = timedelta(minutes=gap_minutes)
    return summarise_sessions(events_df, "account_id", "occurred_at", gap, aggregations)

"""Event-to-event transitions for user path analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from acquaint.operators.ordered import with_previous_row
from acquaint.sources.tables import read_table


def event_transitions(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Count transitions between consecutive events within a session.

    Sessions are defined as in ``activity_sessions``. ``share`` is the fraction of transitions from
    ``from_event`` that lead to ``to_event``. A null event name is treated as its own category.
    """
    activity_log_df = read_table(spark, data_dir, "activity_log")
    valid_df = activity_log_df.filter(
        "account_id IS NOT NULL AND occurred_at IS NOT NULL"
    )
    events_df = valid_df.select("event_id", "account_id", "occurred_at", "event_name")
    idle_time = col("occurred_at") - col("previous.occurred_at")
    total_outgoing = F.sum("step_count").over(Window.partitionBy("from_event"))
    return (
        with_previous_row(events_df, "account_id", ["occurred_at", "event_id"])
        .filter(idle_time <= timedelta(minutes=gap_minutes))
        .groupBy(
            expr("previous.event_name AS from_event"), expr("event_name AS to_event")
        )
        .agg(count("*").alias("step_count"))
        .withColumn("share", col("step_count") / total_outgoing)
    )

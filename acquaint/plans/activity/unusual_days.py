"""Detect anomalies in daily event counts, such as outages, campaigns and faulty releases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    lit,
    median,
    sequence,
    sort_array,
    unix_date,
    zeroifnull,
)

from acquaint.functions.times import truncate_to_day
from acquaint.operators.frames import union_by_name
from acquaint.sources.feeds import deduplicate_events
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import checkpoint_dataframe

# Scales the median absolute deviation (MAD) to a standard deviation for normally distributed data.
MAD_TO_SIGMA = 1.4826


def unusual_days(
    spark: SparkSession, data_dir: str, *, threshold: float = 3.5
) -> DataFrame:
    """Score each event's daily count against the same weekday in previous weeks.

    Days are based on ``received_at``, and a day without the event counts as 0. ``expected_count``
    is the median of the previous three weeks, so the log's first three weeks produce no rows.
    ``score`` is the residual divided by the event's scaled MAD (floored at 1). Both use medians, so
    an outlier neither masks another nor causes a false positive the following week. ``is_unusual``
    is true when the absolute score exceeds ``threshold``.
    """
    event_window = Window.partitionBy("event_name").orderBy("day")
    lagged_counts = [
        lag("event_count", 7 * weeks).over(event_window) for weeks in (1, 2, 3)
    ]
    residual = col("event_count") - col("expected_count")
    sigma = MAD_TO_SIGMA * median(F.abs(residual)).over(
        Window.partitionBy("event_name")
    )
    return (
        _daily_counts(read_table(spark, data_dir, "activity_log"))
        .withColumn("earlier", sort_array(array(*lagged_counts)))
        .filter("earlier[0] IS NOT NULL")
        .select(
            date_from_unix_date("day").alias("report_day"),
            "event_name",
            "event_count",
            col("earlier")[1].alias("expected_count"),
        )
        .withColumn("score", residual / greatest(sigma, lit(1)))
        .withColumn("is_unusual", F.abs("score") > threshold)
    )


def _daily_counts(activity_log: DataFrame) -> DataFrame:
    """Count events per name and day (days since the Unix epoch), filling missing days with 0."""
    counts = checkpoint_dataframe(
        deduplicate_events(
            activity_log,
            "event_name",
            unix_date(truncate_to_day("received_at")).alias("day"),
        )
        .groupBy("event_name", "day")
        .count()
    )
    min_day, max_day = (
        lit(day).cast("int") for day in counts.agg(F.min("day"), F.max("day")).first()
    )
    event_names = counts.select("event_name").distinct()
    return (
        union_by_name(
            [counts, event_names.withColumn("day", explode(sequence(min_day, max_day)))]
        )
        .groupBy("event_name", "day")
        .agg(zeroifnull(F.sum("count")).alias("event_count"))
    )

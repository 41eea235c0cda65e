"""Event arrival delay, for deciding how long to wait for late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from acquaint.functions.text import normalize_code
from acquaint.functions.times import interval_to_microseconds
from acquaint.sources.feeds import deduplicate_events
from acquaint.sources.tables import read_table

PERCENTILES = (50, 90, 99)


def approx_arrival_delay(
    spark: SparkSession, data_dir: str, *, sketch_size: int = 16_384
) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of event arrival delay per platform.

    The delay is ``received_at - occurred_at`` in microseconds. Delays caused by clock skew are
    included; events with a null ``occurred_at`` are excluded.

    Each task builds one KLL sketch per platform, and only the sketches are merged. Every estimate
    is an observed delay, with a rank error of at most about 0.02% by default.
    """
    events_df = read_table(spark, data_dir, "activity_log").filter(
        "occurred_at IS NOT NULL"
    )
    delay = interval_to_microseconds(col("received_at") - col("occurred_at"))
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100)).alias(
            f"p{percentile}_us"
        )
        for percentile in PERCENTILES
    ]
    return (
        deduplicate_events(
            events_df,
            normalize_code("platform").alias("platform_name"),
            delay.alias("delay"),
        )
        .groupBy("platform_name")
        .agg(
            count("*").alias("event_count"),
            kll_sketch_agg_bigint("delay", sketch_size).alias("sketch"),
        )
        .select("platform_name", "event_count", *estimates)
    )

"""Profile the fields in JSON event payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, posexplode_outer

from acquaint.functions.json_objects import get_field_types, outline
from acquaint.sources.feeds import deduplicate_events
from acquaint.sources.tables import read_table


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event counts and first and last seen times per top-level payload field and JSON type.

    Events are deduplicated, and only payloads that are a single valid JSON object are included. If
    an object has duplicate keys, the last value is used.

    Each payload is reduced to its structural outline before any shuffle. Events are then counted
    per outline, so each distinct outline is parsed only once.
    """
    events = read_table(spark, data_dir, "activity_log").filter("payload IS NOT NULL")
    outline_stats = (
        deduplicate_events(events, "received_at", outline("payload").alias("outline"))
        .groupBy("outline")
        .agg(
            F.min("event_id").alias("outline_id"),
            count("*").alias("events"),
            F.min("received_at").alias("first"),
            F.max("received_at").alias("last"),
        )
    )
    # With a non-outer explode, Spark would parse every payload at the scan to filter empty arrays.
    exploded_fields = posexplode_outer(get_field_types("outline")).alias(
        "place", "field"
    )
    stat_columns = ["outline_id", "events", "first", "last"]
    fields = (
        outline_stats.select(*stat_columns, exploded_fields)
        .filter("place IS NOT NULL")
        .groupBy(*stat_columns, "field.field_name")
        .agg(max_by("field.json_type", "place").alias("json_type"))
    )
    return fields.groupBy("field_name", "json_type").agg(
        F.sum("events").alias("event_count"),
        F.min("first").alias("first_received_at"),
        F.max("last").alias("last_received_at"),
    )

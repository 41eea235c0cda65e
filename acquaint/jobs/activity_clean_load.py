"""Load the raw event log into a clean table partitioned by day, quarantining invalid events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    unix_date,
    when,
    xxhash64,
)

from acquaint.functions.json_objects import extract_string_field
from acquaint.functions.text import normalize_code
from acquaint.functions.times import truncate_to_day
from acquaint.operators.frames import union_by_name
from acquaint.operators.salting import (
    ROWS_PER_SALT_BUCKET,
    HOT_KEY_SAMPLE_HITS,
    find_hot_keys,
)
from acquaint.sources.schemas import SCHEMAS
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import new_scratch_path, stage_as_parquet

MAX_CLOCK_LEAD = timedelta(minutes=5)
MAX_CLOCK_LAG = timedelta(days=30)
EVENTS_PER_FILE = 500_000

DERIVED_COLUMNS = {
    "event_day": "date",
    "platform_name": "string",
    "app_version": "string",
}
COLUMNS = {
    **SCHEMAS["activity_log"],
    "outcome": "string",
    **DERIVED_COLUMNS,
    "output": "string",
}


def activity_clean_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate events, write valid ones to a table partitioned by day, and quarantine the rest.

    Returns every event's outcome, read back from both outputs. See ``classify_events`` for the
    validation rules. Each event is classified once: a single write produces the ``output=clean``
    and ``output=quarantine`` partitions, and a single commit publishes both atomically. An event
    is therefore always in exactly one of them, even if the load is interrupted or rerun.
    """
    output_dir = output_dir or new_scratch_path(spark, "clean-activity")
    events = classify_events(
        _deduplicate_and_partition_by_day(read_table(spark, data_dir, "activity_log"))
    )
    output_partition = when(col("outcome") == "ok", "clean").otherwise("quarantine")
    _get_output_table(spark, output_dir).replace(
        events.withColumn("output", output_partition)
    )
    all_events = union_by_name(
        [
            read_clean_events(spark, output_dir),
            read_quarantined_events(spark, output_dir),
        ]
    )
    return all_events.select("event_id", "outcome", "account_id", *DERIVED_COLUMNS)


def read_clean_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read valid events with raw and derived columns. Filters on ``event_day`` prune partitions."""
    return _get_output_table(spark, output_dir).read(["clean"]).drop("output")


def read_quarantined_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read invalid events with their raw columns and the rejection reason in ``outcome``."""
    return (
        _get_output_table(spark, output_dir)
        .read(["quarantine"])
        .drop("output", *DERIVED_COLUMNS)
    )


def classify_events(events: DataFrame) -> DataFrame:
    """Add each event's validation ``outcome`` and, if it is ``ok``, populate the derived columns.

    The first failed check determines the outcome: ``no_name``, ``no_time``, ``bad_clock`` if the
    clock skew between device and server is too large, or ``bad_payload`` if a non-null payload is
    not a single JSON object.
    """
    delay = col("received_at") - col("occurred_at")
    outcome = (
        when(col("event_name").isNull() | (col("event_name") == ""), "no_name")
        .when(col("occurred_at").isNull(), "no_time")
        .when(~delay.between(-MAX_CLOCK_LEAD, MAX_CLOCK_LAG), "bad_clock")
        .when(col("payload").isNotNull() & ~col("_app.is_object"), "bad_payload")
        .otherwise("ok")
    )
    derived_cols = {
        "event_day": truncate_to_day("occurred_at"),
        "platform_name": normalize_code("platform"),
        "app_version": col("_app.value"),
    }
    is_valid = col("outcome") == "ok"
    return (
        events.withColumn("_app", extract_string_field("payload", "app"))
        .withColumn("outcome", outcome)
        .withColumns(
            {name: when(is_valid, value) for name, value in derived_cols.items()}
        )
        .drop("_app")
    )


def _deduplicate_and_partition_by_day(activity_log: DataFrame) -> DataFrame:
    """Deduplicate events and repartition them by day and salt bucket, one output file per bucket.

    A single shuffle of the payloads does both, since duplicates hash to the same bucket. A sample
    of two narrow columns estimates how many buckets each day needs and finds events with enough
    duplicates to skew their bucket. Those hot keys are deduplicated before the repartition.
    """
    events = activity_log.withColumn(
        "_day", coalesce(unix_date(truncate_to_day("occurred_at")), lit(0))
    )
    sample_fraction = HOT_KEY_SAMPLE_HITS / ROWS_PER_SALT_BUCKET
    sample = stage_as_parquet(
        events.select("event_id", "_day").sample(sample_fraction, seed=0)
    )
    hot_event_ids = broadcast(find_hot_keys(sample, ["event_id"], HOT_KEY_SAMPLE_HITS))
    hot_days = broadcast(
        find_hot_keys(sample, ["_day"], round(sample_fraction * EVENTS_PER_FILE))
    )
    split_dfs = [
        events.join(hot_event_ids, "event_id", "left_anti"),
        events.join(hot_event_ids, "event_id", "left_semi").distinct(),
    ]
    return (
        (events if hot_event_ids.isEmpty() else union_by_name(split_dfs))
        .join(hot_days, "_day", "left")
        .withColumn("_slice", pmod(xxhash64("event_id"), coalesce("_slices", lit(1))))
        .repartition("_day", "_slice")
        .distinct()
        .select(activity_log.columns)
    )


def _get_output_table(spark: SparkSession, output_dir: str) -> TransactionalTable:
    return TransactionalTable(spark, output_dir, COLUMNS, ["output", "event_day"])

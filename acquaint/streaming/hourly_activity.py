"""Exact hourly event and account counts over a stream with late and duplicate events.

A watermark would drop late events, and without one Spark's state store would retain every event ID
indefinitely. Seen events are instead persisted in a narrow table partitioned by day. A duplicate
has the same timestamp as its original, so each micro-batch only needs to read the hours it covers.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, pmod, struct, unix_date

from acquaint.functions.times import truncate_to_day, truncate_to_hour
from acquaint.operators.frames import union_by_name
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.tables import FILES_PER_BATCH, stream_table
from acquaint.sources.workspace import new_scratch_path, stage_as_parquet
from acquaint.streaming.runner import run_stream

LATE_THRESHOLD = timedelta(hours=1)
# Days are partitioned modulo this value, so bad device clocks cannot create an unbounded number of
# partition directories. The value is part of the on-disk layout.
DAY_PARTITION_COUNT = 512

SEEN_EVENT_COLUMNS = {
    "event_id": "bigint",
    "hour_start": "timestamp_ntz",
    "event_name": "string",
    "account_id": "bigint",
    "is_late": "boolean",
    # hour_start as an integer, because Spark's data skipping works on integers but not timestamps.
    "hour_number": "bigint",
    "day_slot": "int",
}
METRIC_COLUMNS = {
    "hour_start": "timestamp_ntz",
    "event_name": "string",
    "event_count": "bigint",
    "account_count": "bigint",
    "late_count": "bigint",
    "day_slot": "int",
}
GROUP_KEYS = ["day_slot", "hour_start", "event_name"]
COUNT_COLUMNS = ["event_count", "account_count", "late_count"]


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally count events, distinct accounts and late events per hour and event name.

    Hours are based on event time from the device clock, even if it is wrong; only events with a
    null timestamp are dropped. Returns the stored metrics once all available files are processed
    or, if ``poll_seconds`` is set, once the query is stopped.
    """
    output_dir = output_dir or new_scratch_path(spark, "hourly-activity")
    job = HourlyActivityJob(spark, output_dir)
    # Select columns here, because Spark does not prune columns across foreachBatch.
    events_df = (
        stream_table(spark, data_dir, "activity_log", files_per_batch)
        .filter("occurred_at IS NOT NULL")
        .select(
            "event_id",
            truncate_to_hour("occurred_at").alias("hour_start"),
            "event_name",
            "account_id",
            (col("received_at") - col("occurred_at") > LATE_THRESHOLD).alias("is_late"),
        )
    )
    run_stream(events_df, job.apply, output_dir, poll_seconds)
    return job.figures.read().drop("day_slot")


class HourlyActivityJob:
    """Maintains the seen-events table and the hourly metrics aggregated from it."""

    def __init__(self, spark: SparkSession, output_dir: str):
        def make_partitioned_table(
            name: str, columns: dict[str, str], *cluster_by: str
        ) -> TransactionalTable:
            path = f"{output_dir}/{name}"
            return TransactionalTable(
                spark, path, columns, ["day_slot"], cluster_by=cluster_by
            )

        self.seen = make_partitioned_table(
            "seen_events", SEEN_EVENT_COLUMNS, "hour_number", "event_id"
        )
        self.figures = make_partitioned_table(
            "hourly_figures", METRIC_COLUMNS, "hour_start"
        )

    def apply(self, events_df: DataFrame) -> None:
        """Add the batch's new events to the affected metric partitions, then record them as seen.

        This is idempotent: the metrics table records the seen-events version it was computed
        against. A batch replayed before that version advances is already counted, and one replayed
        afterwards contains no new events.
        """
        day = unix_date(truncate_to_day("hour_start"))
        hour = F.hour("hour_start")
        layout_columns = {
            "hour_number": day * 24 + hour,
            "day_slot": pmod(day, DAY_PARTITION_COUNT),
        }
        batch_df = stage_as_parquet(events_df.distinct().withColumns(layout_columns))
        hour_ranges = (
            batch_df.groupBy("day_slot")
            .agg(F.min("hour_number"), F.max("hour_number"))
            .collect()
        )
        if not hour_ranges:
            return
        # Duplicates share their hour, event name and account, so a single semi join finds both the
        # previously seen events and the accounts that are already counted.
        join_key = struct("hour_start", "event_name", "account_id")
        keys_df = batch_df.select(join_key.alias("visitor")).distinct()
        candidates_df = self.seen.read_spans("hour_number", hour_ranges)
        seen_df = stage_as_parquet(
            candidates_df.join(keys_df, join_key == keys_df["visitor"], "left_semi")
        )
        new_df = batch_df.join(seen_df, "event_id", "left_anti")

        progress = {"counted_against": self.seen.commit().version}
        if self.figures.commit().progress != progress:
            partitions = [row.day_slot for row in hour_ranges]
            grouped = union_by_name(
                [self.figures.read(partitions), _compute_count_deltas(new_df, seen_df)]
            ).groupBy(GROUP_KEYS)
            self.figures.replace(
                grouped.agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS]),
                partitions,
                progress,
            )
        self.seen.append(new_df)


def _compute_count_deltas(new_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Compute count deltas per hour, event name and account.

    An account adds to ``account_count`` only if all of its events in the group are new.
    """
    is_first_seen = col("account_id").isNotNull() & (count("is_new") == count("*"))
    return (
        union_by_name([new_df.withColumn("is_new", lit(True)), seen_df])
        .groupBy(*GROUP_KEYS, "account_id")
        .agg(
            count("is_new").alias("event_count"),
            is_first_seen.cast("bigint").alias("account_count"),
            count_if(col("is_new") & col("is_late")).alias("late_count"),
        )
    )

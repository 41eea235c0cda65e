"""Incremental batch ingestion of the account updates feed."""

from collections.abc import Iterator, Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from acquaint.functions.times import truncate_to_day
from acquaint.sources.tables import read_table


def iter_pending_updates(
    spark: SparkSession, data_dir: str, progress: Mapping[str, int], batches: int
) -> Iterator[tuple[DataFrame, dict[str, int]]]:
    """Iterate over pending updates in up to ``batches`` batches of whole ``received_at`` days.

    Each batch is paired with its row counts per day, which the caller commits as ``progress``. A
    day is pending if its count is missing from ``progress`` or has changed. This lets a job resume
    after an interruption and pick up late-arriving files.
    """
    if batches < 1:
        raise ValueError("batches is at least 1")
    updates_df = read_table(spark, data_dir, "account_updates")
    received_day = truncate_to_day("received_at").cast("string")
    pending_counts = sorted(
        set(updates_df.groupBy(received_day).count().collect()) - set(progress.items())
    )
    boundaries = sorted(
        {len(pending_counts) * i // batches for i in range(batches + 1)}
    )
    batch_counts = [
        dict(pending_counts[start:stop]) for start, stop in pairwise(boundaries)
    ]
    return (
        (updates_df.filter(received_day.isin(*day_counts)), day_counts)
        for day_counts in batch_counts
    )

"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from acquaint.sources.workspace import tidy_step


def run_stream(
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame], None],
    output_dir: str,
    poll_seconds: int | None = None,
) -> None:
    """Call ``apply_batch`` on each micro-batch and block until the query terminates.

    The query ends once all available data is processed or, if ``poll_seconds`` is set, polls for
    new files until it is stopped. Checkpoints are written under ``output_dir``. On restart Spark
    replays the unfinished batch, so ``apply_batch`` must be idempotent.
    """

    def apply_with_cleanup(batch_df: DataFrame, _: int) -> None:
        with tidy_step(stream_df.sparkSession):
            apply_batch(batch_df)

    writer = stream_df.writeStream.foreachBatch(apply_with_cleanup)
    if poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    query = writer.start(checkpointLocation=f"{output_dir}/progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Maintain the latest payment state and daily totals per status from a stream of revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from acquaint.functions.money import REVENUE_TYPE, sum_revenue
from acquaint.functions.times import truncate_to_day
from acquaint.operators.frames import union_by_name
from acquaint.sources.keyed import UpsertTable
from acquaint.sources.schemas import SCHEMAS
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.tables import FILES_PER_BATCH, stream_table
from acquaint.sources.workspace import new_scratch_path
from acquaint.streaming.runner import run_stream

TOTAL_COLUMNS = {
    "created_day": "date",
    "pay_status": "string",
    "payment_count": "bigint",
    "total_amount": REVENUE_TYPE,
}


def stream_payment_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally aggregate payment counts and amounts per day and status.

    Each payment is counted once, at its highest revision so far; late data is never dropped.
    Returns the stored totals once all available files are processed or, if ``poll_seconds`` is
    set, once the query is stopped.
    """
    output_dir = output_dir or new_scratch_path(spark, "payment-totals")
    job = PaymentTotalsJob(spark, output_dir)
    revisions_df = stream_table(spark, data_dir, "payments", files_per_batch)
    run_stream(revisions_df, job.apply, output_dir, poll_seconds)
    return job.totals.read()


class PaymentTotalsJob:
    """Maintains the current-payments table and the daily totals aggregated from it."""

    def __init__(self, spark: SparkSession, output_dir: str):
        self.payments = UpsertTable(
            spark,
            f"{output_dir}/current_payments",
            SCHEMAS["payments"],
            "payment_id",
            ["revision"],
        )
        self.totals = TransactionalTable(
            spark,
            f"{output_dir}/daily_totals",
            TOTAL_COLUMNS,
            cluster_by=["created_day"],
        )

    def apply(self, revisions_df: DataFrame) -> None:
        """Upsert the batch's payments, then update the totals."""
        self.payments.merge(revisions_df)
        self._catch_up()

    def _catch_up(self) -> None:
        """Update the totals by retracting changed payments' old values and adding their new ones.

        The totals table records the payments version it reflects, so each change is applied exactly
        once, even if the job stops between the two table commits or a batch is replayed.
        """
        applied_version = self.totals.commit().progress.get("payments_version", 0)
        latest_commit = self.payments.commit()
        before_df, after_df = self.payments.changes_since(applied_version)
        dfs = [
            self.totals.read(),
            _compute_signed_totals(before_df, sign=-1),
            _compute_signed_totals(after_df, sign=1),
        ]
        totals_df = (
            union_by_name(dfs)
            .groupBy("created_day", "pay_status")
            .agg(
                F.sum("payment_count").alias("payment_count"),
                sum_revenue("total_amount").alias("total_amount"),
            )
            .filter("payment_count > 0")
        )
        self.totals.replace(
            totals_df, progress={"payments_version": latest_commit.version}
        )


def _compute_signed_totals(payments_df: DataFrame, sign: int) -> DataFrame:
    return payments_df.groupBy(
        truncate_to_day("created_at").alias("created_day"), "pay_status"
    ).agg(
        (sign * count("*")).alias("payment_count"),
        (sign * F.sum("amount")).alias("total_amount"),
    )

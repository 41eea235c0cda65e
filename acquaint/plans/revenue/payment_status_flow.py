"""Payment status transitions across revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from acquaint.operators.ordered import with_previous_row
from acquaint.sources.tables import read_table


def payment_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payment status transitions, including revision gaps and out-of-order arrivals.

    Each revision is paired with the nearest lower revision received; ``from_status`` is null for a
    payment's lowest revision. ``with_gap`` counts transitions that skip a revision number,
    ``out_of_order`` those received before the preceding revision, and ``with_new_amount`` those
    that change the amount.
    """
    revisions = read_table(spark, data_dir, "payments").select(
        "payment_id", "revision", "pay_status", "amount", "received_at"
    )
    return (
        with_previous_row(revisions, "payment_id", ["revision"])
        .groupBy(
            expr("previous.pay_status AS from_status"), expr("pay_status AS to_status")
        )
        .agg(
            count("*").alias("step_count"),
            expr("count_if(revision > coalesce(previous.revision, 0) + 1) AS with_gap"),
            expr("count_if(received_at < previous.received_at) AS out_of_order"),
            count_if(
                expr("previous IS NOT NULL AND NOT amount <=> previous.amount")
            ).alias("with_new_amount"),
        )
    )

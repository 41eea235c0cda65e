"""Reconcile payments against checkout events in the activity log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, when

from acquaint.functions.money import sum_revenue
from acquaint.functions.times import truncate_to_month
from acquaint.operators.asof import as_of_join
from acquaint.operators.frames import union_by_name
from acquaint.sources.feeds import deduplicate_events, read_paid_payments
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import stage_as_parquet


def checkout_reconciliation(
    spark: SparkSession, data_dir: str, *, within_minutes: int = 30
) -> DataFrame:
    """Aggregate paid payments and revenue by month and checkout match status.

    Only the account's checkouts up to ``within_minutes`` before the payment are considered.
    ``finding`` is ``matched`` if any of them is for the payment's product. Otherwise the latest
    checkout is used: the result is ``other_product`` if both product IDs are set, and ``matched``
    if either is null. Payments with no such checkout are ``no_checkout``, and those with no account
    are ``anonymous``. Unmatched revenue does not appear in event-based funnels.
    """
    payments = read_paid_payments(spark, data_dir).select(
        "payment_id", "account_id", "product_id", "created_at", "amount"
    )
    activity_log = read_table(spark, data_dir, "activity_log")
    events = activity_log.filter("event_name = 'checkout' AND account_id IS NOT NULL")
    checkouts = stage_as_parquet(
        deduplicate_events(events, "account_id", "occurred_at", "product_id")
    )

    def join_latest_checkout(df: DataFrame, *join_keys: str) -> DataFrame:
        """Add the latest ``checkout`` that matches on ``join_keys`` within the lookback window."""
        keyed_dfs = [
            side.withColumn("same", struct(*join_keys)) for side in (df, checkouts)
        ]
        order_by = ["occurred_at", "event_id"]
        joined = as_of_join(
            *keyed_dfs,
            key="same",
            at="created_at",
            history_order=order_by,
            into="latest"
        )
        elapsed = col("created_at") - col("latest.occurred_at")
        recent_checkout = when(
            elapsed <= timedelta(minutes=within_minutes), col("latest")
        )
        return joined.select(*payments.columns, recent_checkout.alias("checkout"))

    by_product = join_latest_checkout(payments, "account_id", "product_id")
    by_account = join_latest_checkout(
        by_product.filter("checkout IS NULL").drop("checkout"), "account_id"
    )
    match_status = (
        when(col("account_id").isNull(), "anonymous")
        .when(col("checkout").isNull(), "no_checkout")
        .when(col("product_id") != col("checkout.product_id"), "other_product")
        .otherwise("matched")
    )
    return (
        union_by_name([by_product.filter("checkout IS NOT NULL"), by_account])
        .groupBy(
            truncate_to_month("created_at").alias("month_start"),
            match_status.alias("finding"),
        )
        .agg(count("*").alias("payment_count"), sum_revenue("amount").alias("revenue"))
    )

"""Readers and deduplication for raw feeds, which contain duplicate and revised records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from acquaint.functions.money import sum_revenue
from acquaint.functions.times import truncate_to_month
from acquaint.operators.versions import latest_per_key
from acquaint.sources.tables import read_table


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with ``event_id`` and the given columns.

    Redelivered events are exact duplicates, so columns can be pruned before deduplicating, which
    avoids shuffling the payload.
    """
    return events.select("event_id", *columns).distinct()


def read_paid_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each payment, if its status is ``paid``."""
    revisions = read_table(spark, data_dir, "payments")
    # Replacing the status string with a boolean allows hash instead of sort-based aggregation.
    flagged = revisions.withColumn("is_paid", col("pay_status") == "paid").drop(
        "pay_status"
    )
    return (
        latest_per_key(flagged, ["payment_id"], ["revision"])
        .filter("is_paid")
        .drop("is_paid")
    )


def get_monthly_account_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the paid ``amount`` per account and month, leaving few rows even for hot accounts.

    Payments without an account are summed under a null ``account_id``.
    """
    return (
        read_paid_payments(spark, data_dir)
        .groupBy("account_id", truncate_to_month("created_at").alias("month_start"))
        .agg(sum_revenue("amount").alias("amount"))
    )


def read_plan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account updates, including duplicates, with the new ``plan_code`` (null on delete)."""
    plan = when(col("change_kind") != "delete", col("plan_code")).alias("plan_code")
    updates = read_table(spark, data_dir, "account_updates")
    return updates.select("account_id", "changed_at", "update_id", plan)

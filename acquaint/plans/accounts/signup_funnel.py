"""Conversion funnel from signup to first payment."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from acquaint.functions.times import TimestampLike, timestamp_literal
from acquaint.operators.frames import union_by_name
from acquaint.operators.salting import salted_join
from acquaint.sources.feeds import read_paid_payments
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import stage_as_parquet


def signup_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    since: TimestampLike = "2024-01-01",
    limit_days: int = 14
) -> DataFrame:
    """Count the new accounts that view, then check out, then pay, per signup channel.

    Covers accounts created at or after ``since``. The conversion window runs from signup up to but
    excluding ``limit_days`` later. Steps with equal timestamps count as being in order.

    Uses min/max aggregations to avoid sorting each account's events. An account has checked out if
    any checkout is at or after its first view, and has paid if the earliest such checkout is at or
    before its last payment.
    """
    signups_df = (
        read_table(spark, data_dir, "accounts")
        .filter(col("created_at") >= timestamp_literal(since))
        .select("account_id", "channel_id", col("created_at").alias("signup"))
    )
    events_df = read_table(spark, data_dir, "activity_log").filter(
        col("account_id").isNotNull() & (col("occurred_at") >= timestamp_literal(since))
    )
    payments_df = (
        read_paid_payments(spark, data_dir)
        .filter(
            col("account_id").isNotNull()
            & (col("created_at") >= timestamp_literal(since))
        )
        .select("account_id", col("created_at").alias("at"))
        .distinct()
    )
    is_before_deadline = col("at") < col("signup") + timedelta(days=limit_days)

    views_and_payments_df = union_by_name(
        [
            _get_event_times(events_df, "view").withColumn("is_view", lit(True)),
            payments_df,
        ]
    )
    viewers_df = stage_as_parquet(
        salted_join(views_and_payments_df, signups_df, ["account_id"])
        .filter((col("at") >= col("signup")) & is_before_deadline)
        .groupBy(*signups_df.columns)
        .agg(
            F.min(when(col("is_view"), col("at"))).alias("first_view"),
            F.max(when(col("is_view").isNull(), col("at"))).alias("last_payment"),
        )
        .filter("first_view IS NOT NULL")
    )
    checkout_accounts_df = (
        salted_join(_get_event_times(events_df, "checkout"), viewers_df, ["account_id"])
        .filter((col("at") >= col("first_view")) & is_before_deadline)
        .groupBy("account_id", "channel_id")
        .agg(bool_or(col("at") <= col("last_payment")).alias("paid"))
    )
    funnel_step_dfs = [
        signups_df.select("channel_id", lit(True).alias("signed_up")),
        viewers_df.select("channel_id", lit(True).alias("viewed")),
        checkout_accounts_df.select(
            "channel_id", lit(True).alias("checked_out"), "paid"
        ),
    ]
    return (
        union_by_name(funnel_step_dfs)
        .groupBy("channel_id")
        .agg(
            count_if("signed_up").alias("signups"),
            count_if("viewed").alias("viewed_accounts"),
            count_if("checked_out").alias("checkout_accounts"),
            count_if("paid").alias("paid_accounts"),
        )
    )


def _get_event_times(events_df: DataFrame, event_name: str) -> DataFrame:
    matching_df = events_df.filter(col("event_name") == event_name)
    return matching_df.select("account_id", col("occurred_at").alias("at")).distinct()

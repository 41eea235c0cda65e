"""Per-account summary of acquisition channel, activity and purchases, for downstream SQL."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, struct, unix_date, when

from acquaint.functions.money import REVENUE_TYPE, sum_revenue
from acquaint.functions.names import quoted
from acquaint.functions.times import truncate_to_day
from acquaint.sources.feeds import deduplicate_events, read_paid_payments
from acquaint.sources.stored import TransactionalTable
from acquaint.sources.tables import read_table
from acquaint.sources.workspace import new_scratch_path

COLUMNS = {
    "account_id": "bigint",
    "is_listed": "boolean",
    "channel_name": "string",
    "event_count": "bigint",
    "first_day": "date",
    "last_day": "date",
    "longest_streak": "int",
    "paid_count": "bigint",
    "last_paid_at": "timestamp_ntz",
    "revenue": REVENUE_TYPE,
    "top_category": "string",
}


def account_overview(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    view: str = "account_overview",
) -> DataFrame:
    """Write a summary table of each account's channel, activity and purchases, and return it.

    An account is included if it is in ``accounts``, has an event or has a paid payment. Events are
    dated by ``received_at``, and ``longest_streak`` is the longest run of consecutive active days.
    ``top_category`` is the category with the highest revenue, with ties broken by code point order.

    A rerun overwrites the table atomically. It is registered in the Spark catalog as ``view``.
    """
    overview = (
        _get_account_channels(spark, data_dir)
        .join(_aggregate_activity(spark, data_dir), "account_id", "full")
        .join(_aggregate_purchases(spark, data_dir), "account_id", "full")
        .fillna(0)
        .fillna(False)
    )
    table = TransactionalTable(
        spark, output_dir or new_scratch_path(spark, "account-overview"), COLUMNS
    )
    table.replace(overview)
    (folder,) = table.commit().folders()
    quoted_path = quoted(table.root.full_path(folder))
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(view)} AS SELECT * FROM parquet.{quoted_path}"
    )
    return table.read()


def _get_account_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts, channels = (
        read_table(spark, data_dir, name) for name in ("accounts", "channels")
    )
    account_channels = accounts.join(channels, "channel_id", "left")
    return account_channels.select(
        "account_id", lit(True).alias("is_listed"), "channel_name"
    )


def _aggregate_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's event count, first and last active day, and longest streak.

    The window runs over daily aggregates rather than raw events. Streaks use gaps-and-islands:
    consecutive days have the same value of day minus row number.
    """
    activity_log = read_table(spark, data_dir, "activity_log").filter(
        "account_id IS NOT NULL"
    )
    row_number = F.row_number().over(Window.partitionBy("account_id").orderBy("day"))
    return (
        deduplicate_events(
            activity_log, "account_id", truncate_to_day("received_at").alias("day")
        )
        .groupBy("account_id", "day")
        .count()
        .withColumn("streak", unix_date("day") - row_number)
        .groupBy("account_id", "streak")
        .agg(
            F.sum("count").alias("count"),
            F.min("day").alias("first"),
            F.max("day").alias("last"),
        )
        .groupBy("account_id")
        .agg(
            F.sum("count").alias("event_count"),
            F.min("first").alias("first_day"),
            F.max("last").alias("last_day"),
            F.max(datediff("last", "first") + 1).alias("longest_streak"),
        )
    )


def _aggregate_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    category_sort_key = when(
        col("category").isNotNull(), struct(-col("amount"), "category")
    )
    return (
        read_paid_payments(spark, data_dir)
        .filter("account_id IS NOT NULL")
        .join(read_table(spark, data_dir, "products"), "product_id", "left")
        .groupBy("account_id", "category")
        .agg(
            count("*").alias("payments"),
            F.max("created_at").alias("last"),
            sum_revenue("amount").alias("amount"),
        )
        .groupBy("account_id")
        .agg(
            F.sum("payments").alias("paid_count"),
            F.max("last").alias("last_paid_at"),
            sum_revenue("amount").alias("revenue"),
            F.min(category_sort_key)["category"].alias("top_category"),
        )
    )

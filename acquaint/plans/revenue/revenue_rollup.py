"""Revenue rollup by product category and acquisition channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, when

from acquaint.functions.money import sum_revenue
from acquaint.sources.feeds import read_paid_payments
from acquaint.sources.tables import read_table


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and payers by product category and signup channel kind, with all subtotals.

    ``breakdown`` is ``both``, ``category``, ``channel_kind`` or ``total``. It distinguishes a
    subtotal's null from the null of an unknown category or channel kind.

    An account has one channel kind but may buy in many categories. Payments are therefore
    pre-aggregated per account, with and without the category, so payers can be counted without a
    distinct count.
    """
    products = read_table(spark, data_dir, "products").select("product_id", "category")
    accounts = read_table(spark, data_dir, "accounts").select(
        "account_id", "channel_id"
    )
    channels = read_table(spark, data_dir, "channels").select(
        "channel_id", "channel_kind"
    )

    payer_keys = ["account_id", "category"]
    payer_totals = (
        read_paid_payments(spark, data_dir)
        .join(products, "product_id", "left")
        .groupingSets([payer_keys, payer_keys[:-1]], *payer_keys)
        .agg(
            (grouping("category") == 0).alias("by_category"),
            count("*").alias("payments"),
            F.sum("amount").alias("amount"),
        )
    )

    rollup_keys = ["by_category", "category", "channel_kind"]
    by_category = col("by_category")
    by_channel_kind = grouping("channel_kind") == 0
    breakdown = (
        when(by_category & by_channel_kind, "both")
        .when(by_category, "category")
        .when(by_channel_kind, "channel_kind")
        .otherwise("total")
    )
    return (
        payer_totals.join(accounts, "account_id", "left")
        .join(channels, "channel_id", "left")
        .groupingSets([rollup_keys, rollup_keys[:-1]], *rollup_keys)
        .agg(
            breakdown.alias("breakdown"),
            F.sum("payments").alias("payment_count"),
            count("account_id").alias("payer_count"),
            sum_revenue("amount").alias("revenue"),
        )
        .select(
            "breakdown",
            "category",
            "channel_kind",
            "payment_count",
            "payer_count",
            "revenue",
        )
    )

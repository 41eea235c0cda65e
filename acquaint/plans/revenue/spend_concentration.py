"""Revenue concentration among the top-paying accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from acquaint.functions.money import sum_revenue
from acquaint.operators.ordered import with_running_totals
from acquaint.sources.feeds import read_paid_payments


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank paying accounts by revenue, with their decile and cumulative revenue share.

    Only accounts with a positive total of paid payments are included. Ties are broken by ascending
    account ID.
    """
    payers = (
        read_paid_payments(spark, data_dir)
        .filter("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(sum_revenue("amount").alias("revenue"))
        .filter("revenue > 0")
    )
    share = col("running_total").cast("double") / col("grand_total").cast("double")
    return with_running_totals(
        payers, [desc("revenue"), "account_id"], "revenue"
    ).select(
        "account_id",
        "revenue",
        col("position").alias("spend_rank"),
        expr("(10 * position + row_count - 1) div row_count")
        .cast("int")
        .alias("spend_decile"),
        share.alias("cumulative_share"),
    )

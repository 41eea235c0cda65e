"""Per-customer order totals, used as the base for geographic reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from acquaint.functions.money import round_to_cents, sum_order_value
from acquaint.sources.tables import read_table


def get_buyers_with_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per buyer with a known nation, with ``order_count`` and ``order_value``.

    Orders are aggregated per customer before the join, so a customer with many orders cannot
    skew it.
    """
    customer_totals = (
        read_table(spark, data_dir, "orders")
        .groupBy(col("o_custkey").alias("c_custkey"))
        .agg(
            count("*").alias("order_count"),
            sum_order_value(round_to_cents("o_totalprice")).alias("order_value"),
        )
    )
    customers = read_table(spark, data_dir, "customer")
    nations = read_table(spark, data_dir, "nation")
    return customer_totals.join(customers, "c_custkey").join(
        nations, col("c_nationkey") == col("n_nationkey")
    )

"""Order totals by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from acquaint.functions.money import sum_order_value
from acquaint.plans.orders.buyers import get_buyers_with_nation
from acquaint.sources.tables import read_table


def orders_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, buyer count and order value per region.

    An order is attributed to the region of its customer's nation. Orders with no matching customer,
    nation or region are excluded, as are regions without orders.
    """
    regions = read_table(spark, data_dir, "region")
    return (
        get_buyers_with_nation(spark, data_dir)
        .join(regions, col("n_regionkey") == col("r_regionkey"))
        .groupBy("r_name")
        .agg(
            F.sum("order_count").alias("order_count"),
            count("*").alias("buyer_count"),
            sum_order_value("order_value").alias("order_value"),
        )
    )

"""Monthly order trends by market segment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag

from acquaint.functions.money import ORDER_VALUE_TYPE, round_to_cents, sum_order_value
from acquaint.functions.times import truncate_to_month
from acquaint.sources.tables import read_table


def monthly_order_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and value per market segment and month, with month-over-month changes.

    Months without orders have no row, so changes are relative to the segment's previous month with
    orders. A null segment forms its own group. Orders without a date or a matching customer are
    excluded.
    """
    # Pre-aggregate per customer and month so that a customer with many orders can't skew the join.
    customer_months = (
        read_table(spark, data_dir, "orders")
        .filter("o_orderdate IS NOT NULL")
        .groupBy("o_custkey", truncate_to_month("o_orderdate").alias("month_start"))
        .agg(
            count("*").alias("orders"),
            F.sum(round_to_cents("o_totalprice")).alias("value"),
        )
    )
    customers = read_table(spark, data_dir, "customer")
    return (
        customer_months.join(customers, col("o_custkey") == col("c_custkey"))
        .groupBy("c_mktsegment", "month_start")
        .agg(
            F.sum("orders").alias("order_count"),
            sum_order_value("value").alias("order_value"),
        )
        .select(
            "*",
            _month_over_month_change("order_count").alias("count_change"),
            _month_over_month_change("order_value")
            .cast(ORDER_VALUE_TYPE)
            .alias("value_change"),
        )
    )


def _month_over_month_change(metric_col: str) -> Column:
    segment_window = Window.partitionBy("c_mktsegment").orderBy("month_start")
    return col(metric_col) - lag(metric_col).over(segment_window)

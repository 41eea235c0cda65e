"""Identify customers with no recent orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from acquaint.functions.times import TimestampLike, timestamp_literal
from acquaint.sources.tables import read_table


def dormant_customers(
    spark: SparkSession, data_dir: str, *, cutoff: TimestampLike = "2001-01-01"
) -> DataFrame:
    """Return customers with no order at or after ``cutoff``, including those who never ordered."""
    recent_buyers = (
        read_table(spark, data_dir, "orders")
        .filter(col("o_orderdate") >= timestamp_literal(cutoff))
        .select(col("o_custkey").alias("c_custkey"))
        .distinct()
    )
    return (
        read_table(spark, data_dir, "customer")
        .select("c_custkey", "c_name", "c_mktsegment")
        .join(recent_buyers, "c_custkey", "left_anti")
    )

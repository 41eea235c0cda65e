"""Top customers by order value in each nation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from acquaint.operators.ranking import top_n_per_group
from acquaint.plans.orders.buyers import get_buyers_with_nation


def top_customers(
    spark: SparkSession, data_dir: str, *, per_nation: int = 3
) -> DataFrame:
    """Return the customers with the highest order value in each nation.

    Every customer with an order is ranked, regardless of total. Ties are broken by ascending
    customer key.
    """
    top_buyers = top_n_per_group(
        get_buyers_with_nation(spark, data_dir),
        groups=["n_nationkey"],
        order=[desc("order_value"), "c_custkey"],
        size=per_nation,
        rank="customer_rank",
    )
    return top_buyers.select(
        "n_name", "customer_rank", "c_custkey", "c_name", "order_value"
    )

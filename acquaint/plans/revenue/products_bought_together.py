"""Market basket analysis of products bought by the same accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from acquaint.operators.cooccurrence import count_cooccurrences
from acquaint.sources.feeds import read_paid_payments
from acquaint.sources.workspace import stage_as_parquet


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_common_buyers: int = 2
) -> DataFrame:
    """Return pairs of products bought by the same accounts, with buyer counts and lift.

    An account is a buyer of a product if it has ever paid for it. ``lift`` is the number of common
    buyers divided by the number expected if the two products were bought independently.
    """
    purchases = stage_as_parquet(
        read_paid_payments(spark, data_dir)
        .select(col("account_id").alias("basket"), col("product_id").alias("item"))
        .dropna()
        .distinct()
    )
    buyer_count = purchases.select("basket").distinct().count()
    lift = (
        col("shared")
        * float(buyer_count)
        / (expr("double(baskets_a)") * col("baskets_b"))
    )
    return count_cooccurrences(purchases, min_common_buyers).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("common_buyers"),
        col("baskets_a").alias("buyers_a"),
        col("baskets_b").alias("buyers_b"),
        lift.alias("lift"),
    )

"""Trace each referral chain to its root account."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from acquaint.operators.ancestry import find_roots
from acquaint.operators.frames import union_by_name
from acquaint.operators.salting import salted_join
from acquaint.sources.tables import read_table


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root referrer, its depth in the chain and its referral tree's size.

    An account without a known referrer is its own root, at depth 0. A chain that leads into a
    cycle has no root, so all three values are null. Chains may be of any length.
    """
    hierarchy_df = find_roots(
        read_table(spark, data_dir, "accounts"), "account_id", "referrer_id"
    )
    rooted_df = hierarchy_df.filter("root IS NOT NULL")
    tree_sizes_df = rooted_df.groupBy("root").agg(count("*").alias("tree_size"))
    with_tree_size_df = salted_join(rooted_df, tree_sizes_df, ["root"])
    return union_by_name(
        [with_tree_size_df, hierarchy_df.filter("root IS NULL")]
    ).select(
        "account_id",
        col("root").alias("root_id"),
        col("depth").cast("int").alias("chain_depth"),
        "tree_size",
    )

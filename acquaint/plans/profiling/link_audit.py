"""Referential integrity checks for foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from acquaint.functions.names import quoted
from acquaint.operators.frames import create_literal_df, fan_out, union_by_name
from acquaint.plans.profiling.columns import group_columns_by_table
from acquaint.sources.tables import read_raw_table

# Maps each child column to the parent column it references.
FOREIGN_KEYS = {
    "accounts.referrer_id": "accounts.account_id",
    "account_updates.account_id": "accounts.account_id",
    "payments.account_id": "accounts.account_id",
    "activity_log.account_id": "accounts.account_id",
    "payments.product_id": "products.product_id",
    "activity_log.product_id": "products.product_id",
    "accounts.channel_id": "channels.channel_id",
}


def link_audit(
    spark: SparkSession, data_dir: str, *, links: Mapping[str, str] = FOREIGN_KEYS
) -> DataFrame:
    """Report nulls, orphans, unreferenced parents and maximum fan-out for each foreign key.

    Each child row is classified as null, matched or orphaned; rows are not deduplicated.
    ``max_fan_out`` is the largest number of child rows referencing a single existing parent.

    Each table is scanned once and no join is needed: both sides of a foreign key are counted per
    value in one aggregation, so hot keys are partially aggregated before the shuffle.
    """
    key_values = union_by_name(
        _explode_foreign_keys(name, read_raw_table(spark, data_dir, name), links)
        for name in group_columns_by_table([*links, *links.values()])
    )
    value_counts = key_values.groupBy("child_column", "value").agg(
        count_if(~col("is_parent")).alias("children"),
        count_if("is_parent").alias("parents"),
    )
    # Placeholder rows keep foreign keys in the output even when their tables are empty.
    placeholders = create_literal_df(spark, ["child_column"], zip(links))

    child_count = col("children")
    is_null = col("value").isNull()
    is_matched = ~is_null & (col("parents") > 0)
    is_orphan = ~is_null & (col("parents") == 0)
    return (
        union_by_name([value_counts, placeholders])
        .groupBy("child_column")
        .agg(
            F.sum(when(is_null, child_count)).alias("null_rows"),
            F.sum(when(is_matched, child_count)).alias("matched_rows"),
            F.sum(when(is_orphan, child_count)).alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_values"),
            F.sum(when(is_null | (child_count == 0), col("parents"))).alias(
                "unused_parents"
            ),
            F.max(when(is_matched, child_count)).alias("max_fan_out"),
        )
        .fillna(0)
    )


def _explode_foreign_keys(
    table_name: str, df: DataFrame, links: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per foreign key side (child or parent) in this table."""
    rows = [
        (child, is_parent, col(quoted(qualified_name.removeprefix(f"{table_name}."))))
        for child, parent in links.items()
        for qualified_name, is_parent in ((child, False), (parent, True))
        if qualified_name.startswith(f"{table_name}.")
    ]
    return df.select(fan_out(["child_column", "is_parent", "value"], rows))

"""Plan upgrades, downgrades and cancellations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from acquaint.functions.times import truncate_to_month
from acquaint.operators.frames import union_by_name
from acquaint.operators.ordered import with_previous_row
from acquaint.sources.feeds import read_plan_updates
from acquaint.sources.tables import read_table


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes and distinct accounts for each plan transition per month.

    Updates are ordered by effective time rather than arrival time, and count only if they change
    the plan. An account's initial plan comes from ``accounts``. Null means no plan, such as after
    a delete or before the first update of an account missing from ``accounts``.
    """
    # These rows have no timestamp, so they sort before all of the account's updates.
    initial_plans_df = read_table(spark, data_dir, "accounts").select(
        "account_id", "plan_code"
    )
    history_df = union_by_name([read_plan_updates(spark, data_dir), initial_plans_df])
    return (
        with_previous_row(history_df, "account_id", ["changed_at", "update_id"])
        .filter(
            "update_id IS NOT NULL AND plan_code IS DISTINCT FROM previous.plan_code"
        )
        .groupBy(
            truncate_to_month("changed_at").alias("month_start"),
            col("previous.plan_code").alias("from_plan"),
            col("plan_code").alias("to_plan"),
        )
        .agg(
            count("*").alias("change_count"),
            count_distinct("account_id").alias("account_count"),
        )
    )

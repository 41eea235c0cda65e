"""Monthly revenue attribution by plan."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from acquaint.functions.money import sum_revenue
from acquaint.functions.times import truncate_to_month
from acquaint.operators.asof import as_of_join
from acquaint.sources.feeds import read_paid_payments, read_plan_updates
from acquaint.sources.tables import read_table


def revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue by each account's plan as of the payment time.

    The plan comes from the account's latest update at or before the payment, and is null if that
    update is a delete. Before its first update, an account has the plan listed in ``accounts``.
    Payments without a plan are grouped under null, so every paid payment is counted exactly once.
    """
    payments = read_paid_payments(spark, data_dir).select(
        "payment_id", "account_id", "created_at", "amount"
    )
    attributed_payments = as_of_join(
        payments,
        read_plan_updates(spark, data_dir).distinct(),
        key="account_id",
        at="created_at",
        history_order=["changed_at", "update_id"],
        into="change",
    )
    # Pre-aggregate to a few rows per account so that high-volume accounts can't skew the next join.
    account_months = attributed_payments.groupBy(
        "account_id",
        truncate_to_month("created_at").alias("month_start"),
        col("change").isNotNull().alias("was_changed"),
        col("change.plan_code").alias("changed_plan"),
    ).agg(count("*").alias("payments"), F.sum("amount").alias("amount"))

    initial_plans = read_table(spark, data_dir, "accounts").select(
        "account_id", "plan_code"
    )
    plan = when(col("was_changed"), col("changed_plan")).otherwise(col("plan_code"))
    return (
        account_months.join(initial_plans, "account_id", "left")
        .groupBy("month_start", plan.alias("plan_code"))
        .agg(
            F.sum("payments").alias("payment_count"),
            sum_revenue("amount").alias("revenue"),
        )
    )

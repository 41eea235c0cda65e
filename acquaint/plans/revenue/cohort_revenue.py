"""Revenue by signup cohort and months since signup."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, months_between

from acquaint.functions.money import sum_revenue
from acquaint.functions.times import truncate_to_day, truncate_to_month
from acquaint.operators.frames import union_by_name
from acquaint.sources.feeds import get_monthly_account_payments
from acquaint.sources.tables import read_table


def cohort_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and cumulative revenue per signup for each monthly signup cohort.

    Every account with a signup time belongs to a cohort. ``is_partly_observed`` flags cohorts that
    start before the earliest payment date in the data, so their early revenue is unknown. Month 0
    always has a row; later months appear only if they have payments. Payments dated before the
    cohort month are excluded.
    """
    payments = read_table(spark, data_dir, "payments")
    first_payment_day = payments.agg(F.min(truncate_to_day("created_at"))).scalar()
    account_cohorts = (
        read_table(spark, data_dir, "accounts")
        .filter("created_at IS NOT NULL")
        .select("account_id", truncate_to_month("created_at").alias("cohort_month"))
    )
    month_number = (
        months_between("month_start", "cohort_month").cast("int").alias("month_number")
    )
    cohort_payments = (
        get_monthly_account_payments(spark, data_dir)
        .join(account_cohorts, "account_id")
        .filter("month_start >= cohort_month")
        .select("cohort_month", month_number, "amount")
    )
    signups = account_cohorts.selectExpr(
        "cohort_month", "0 AS month_number", "true AS new"
    )

    cohort_window = Window.partitionBy("cohort_month")
    cumulative_revenue = (
        F.sum("revenue").over(cohort_window.orderBy("month_number")).cast("double")
    )
    return (
        union_by_name([cohort_payments, signups])
        .groupBy("cohort_month", "month_number")
        .agg(
            count("new").alias("cohort_size"),
            count("amount").alias("payer_count"),
            sum_revenue("amount").alias("revenue"),
        )
        .withColumn("cohort_size", F.sum("cohort_size").over(cohort_window))
        .withColumn("value_per_signup", cumulative_revenue / col("cohort_size"))
        .withColumn(
            "is_partly_observed",
            (col("cohort_month") < first_payment_day).eqNullSafe(True),
        )
    )

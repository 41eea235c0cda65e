"""Weekly retention by signup cohort."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from acquaint.functions.times import truncate_to_week
from acquaint.operators.frames import union_by_name
from acquaint.sources.tables import read_table


def signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly cohort's active accounts in the signup week and every later week.

    Weeks start on Monday, and events are assigned by event time (the device clock). Week 0 always
    has a row; later weeks have one only if at least one account was active.
    """
    cohorts_df = (
        read_table(spark, data_dir, "accounts")
        .filter("created_at IS NOT NULL")
        .select("account_id", truncate_to_week("created_at").alias("cohort_week"))
    )
    # Deduplicate to one row per account and week so that high-volume accounts can't skew the join.
    active_weeks_df = (
        read_table(spark, data_dir, "activity_log")
        .select("account_id", truncate_to_week("occurred_at").alias("week"))
        .distinct()
    )
    activity_df = (
        active_weeks_df.join(cohorts_df, "account_id")
        .filter("week >= cohort_week")
        .select(
            "cohort_week",
            expr("int(datediff(week, cohort_week) div 7)").alias("week_number"),
            lit(True).alias("active"),
        )
    )
    signups_df = cohorts_df.select(
        "cohort_week", lit(0).alias("week_number"), lit(True).alias("new")
    )
    return (
        union_by_name([activity_df, signups_df])
        .groupBy("cohort_week", "week_number")
        .agg(count("new").alias("signups"), count("active").alias("active_accounts"))
        .select(
            "cohort_week",
            "week_number",
            F.sum("signups")
            .over(Window.partitionBy("cohort_week"))
            .alias("cohort_size"),
            "active_accounts",
        )
        .withColumn("retention", col("active_accounts") / col("cohort_size"))
    )

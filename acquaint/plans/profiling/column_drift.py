"""Detect month-over-month drift in column value distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    count_if,
    expr,
    lag,
    row_number,
    when,
    zeroifnull,
)

from acquaint.functions.names import quoted
from acquaint.functions.times import truncate_to_month
from acquaint.operators.frames import union_by_name
from acquaint.plans.profiling.columns import unpivot_columns, group_columns_by_table
from acquaint.sources.tables import read_raw_table
from acquaint.sources.workspace import checkpoint_dataframe

COLUMNS = (
    "activity_log.event_name",
    "activity_log.platform",
    "activity_log.product_id",
    "payments.pay_method",
    "payments.pay_status",
    "payments.product_id",
    "account_updates.plan_code",
)


def column_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = COLUMNS,
    time_column: str = "received_at",
) -> DataFrame:
    """Measure the month-over-month change in the value distribution of the given columns.

    Returns one row per column and month with data. ``new_values`` counts values not seen in any
    earlier month. ``shift`` is the total variation distance from the previous calendar month: 0 for
    identical distributions, 1 for no values in common, and null if that month has no rows. Null is
    treated as a regular value, and rows are not deduplicated.
    """
    month = truncate_to_month(quoted(time_column)).alias("month_start")
    unpivoted = union_by_name(
        read_raw_table(spark, data_dir, name).select(
            month, unpivot_columns(name, table_columns)
        )
        for name, table_columns in group_columns_by_table(columns).items()
    )
    group_keys = ["source_column", "month_start"]
    counts = checkpoint_dataframe(
        unpivoted.filter("month_start IS NOT NULL")
        .groupBy(*group_keys, "value_text")
        .count()
    )

    column_window = Window.partitionBy("source_column").orderBy("month_start")
    monthly_totals = (
        counts.groupBy(*group_keys)
        .agg(F.sum("count").alias("row_count"))
        .withColumn("rows_before", _previous_month_value("row_count", column_window))
    )
    value_window = Window.partitionBy("source_column", "value_text").orderBy(
        "month_start"
    )
    value_counts = counts.withColumns(
        {
            "count_before": zeroifnull(_previous_month_value("count", value_window)),
            "is_new": row_number().over(value_window) == 1,
        }
    )
    # Each value's change in share, scaled by row_count * rows_before to keep the sum exact.
    delta = "count::DECIMAL(18) * rows_before - count_before::DECIMAL(18) * row_count"
    # The totals are small enough to broadcast: one row per column and calendar month.
    return (
        value_counts.join(broadcast(monthly_totals), group_keys)
        .groupBy(*group_keys, "row_count", "rows_before")
        .agg(
            expr("sum(if(value_text IS NULL, count, 0)) / row_count AS null_share"),
            count_if("is_new").alias("new_values"),
            expr(
                f"double(sum(greatest({delta}, 0))) / row_count / rows_before AS shift"
            ),
        )
        .drop("rows_before")
    )


def _previous_month_value(metric_col: str, window: WindowSpec) -> Column:
    is_consecutive = lag("month_start").over(window) == add_months("month_start", -1)
    return when(is_consecutive, lag(metric_col).over(window))
